"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, least, lit, when

from marquee.llm.frames import store
from marquee.llm.groups import with_group_aggregates
from marquee.llm.kernels.forest import union_edges

# Approximate number of edges that a task contracts at a time.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the smallest in its component.

    `edges` has two bigint columns, is undirected and may contain duplicates. Between star steps,
    each task also contracts bounded chunks of edges locally, which saves most of the iterations.
    """
    edges = _contract_edges(edges.toDF("node", "root"))
    while not _has_converged(edges):
        edges = _contract_edges(_small_star(_large_star(edges)))
    return edges


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the component's minimum first_id, to nodes (node, first_id, ...)."""
    non_roots = connected_components(edges)
    roots = non_roots.select(col("root").alias("node"), "root").distinct()
    connected_nodes = store(
        non_roots.union(roots).join(nodes.select("node", "first_id"), "node")
    )
    labels = with_group_aggregates(
        connected_nodes, ["root"], "node", F.min("first_id").alias("component_id")
    )
    labelled_nodes = nodes.join(labels.select("node", "component_id"), "node", "left")
    return labelled_nodes.withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    edges_per_task = EDGES_PER_TASK

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    edges = store(edges.distinct())
    coalesced_edges = edges.coalesce(edges.count() // edges_per_task + 1)
    return store(
        coalesced_edges.mapInArrow(contract_partition, "node bigint, root bigint")
    )


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, *endpoints.reshape(2, -1))
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _has_converged(edges: DataFrame) -> bool:
    """Check that the edges form stars: no node has multiple roots or is both a leaf and a root."""
    endpoints = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("root", lit(False))
    )
    is_unconverged = (bool_or("is_leaf") & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF("centre", "node")
    edges_with_min = with_group_aggregates(
        symmetric_edges, ["centre"], "node", F.min("node").alias("lowest")
    )
    larger_neighbours = edges_with_min.filter(col("node") > col("centre"))
    return larger_neighbours.select(
        "node", least("centre", "lowest").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], "root", F.min("root").alias("lowest")
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges_with_min.select(source_node, "lowest").toDF("node", "root")
