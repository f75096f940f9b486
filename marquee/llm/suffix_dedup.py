"""Exact substring deduplication using a distributed, sparse suffix array.

Sorting every suffix of a corpus would shuffle about 100 times the corpus size. Instead:

1. Each window selects one of its suffixes as an anchor, based only on content (see
   `kernels.repeats`). Only anchor hashes are shuffled, to find anchors that occur more than once.
2. The passages around those anchors are bucketed by anchor and sorted with deep-shallow suffix
   sorting. Duplicate windows are identified exactly from common prefix lengths, never from hashes.
3. Skewed anchors are salted across several buckets. The first occurrences in each bucket go through
   a second pass, where they are bucketed by their full content and sorted the same way.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marquee.llm.frames import (
    AliasedFrame,
    id_or_content_hash,
    store,
    with_arrow_udf_columns,
)
from marquee.llm.groups import with_block_count
from marquee.llm.kernels.batches import (
    rebatch_by_bytes,
    mark_run_starts,
    to_byte_buffer,
)
from marquee.llm.kernels.repeats import (
    LOCATION_DTYPE,
    find_passages,
    hash_seeds,
    classify_windows,
    merge_spans,
    extract_substrings,
)
from marquee.session import task_count
from marquee.sources.storage import Scratch

# Anchors with more occurrences than this are salted into buckets of roughly this size.
BUCKET_ROWS = 2048
_SCAN_BYTES = 4 << 20
_PASSAGES_PER_BATCH = 10_000

# Rows with non-null text are passages awaiting classification. The rest are spans to remove.
_FINDINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "is_split": pa.bool_(),
        "doc": pa.int64(),
        "text_hash": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "lead": pa.int64(),
        "text": pa.binary(),
    }
)
_RESULT_SCHEMA = "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier.

    Earlier means in a document with a lower id, or at a lower offset in the same document.
    Substrings may overlap but never cross documents, and are matched against the original input,
    not the partially deduplicated text.

    Adds or overwrites these columns: `removed_spans`, the maximal removed ranges as byte offsets;
    `kept_bytes`; and `kept_text`, which also drops partially removed characters. Null text is
    treated as zero bytes and yields a null `kept_text`. Rows with the same id and text count as one
    document and get the same result, different texts sharing an id are ordered by hash, and null
    ids are replaced as described in `id_or_content_hash`. Empty input returns no rows.
    """
    if not 1 <= length <= 1000:
        raise ValueError("length must be between 1 and 1000")
    aliased = AliasedFrame(docs)
    text = aliased[text_col]
    texts = aliased.rows.withColumns(
        {"doc": id_or_content_hash(aliased[id_col], text), "text_hash": F.hash(text)}
    )
    text_bytes = coalesce(col(text).cast("binary"), lit(b""))

    outer_scratch = Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession):
        locations = store(
            _find_shared_anchors(texts.select("doc", text_bytes.alias("text")), length),
            into=outer_scratch,
        )

    # Both joins use all of `texts`, so Spark shuffles it once and reuses the exchange.
    findings = texts.join(locations, "doc").mapInArrow(
        partial(_extract_passages, length, text), from_arrow_schema(_FINDINGS_SCHEMA)
    )
    findings = _find_repeats_by_bucket(findings, length)
    bucket = (
        when(isnull("text"), col("doc") % 2**31).otherwise(F.hash("text")).cast("int")
    )
    findings = _find_repeats_by_bucket(findings.withColumn("bucket", bucket), length)

    spans = collect_list(struct("text_hash", "start", "end")).alias("spans")
    joined = texts.join(findings.groupBy("doc").agg(spans), "doc", "left")
    matching_spans = F.filter(
        "spans", lambda span: span["text_hash"] == col("text_hash")
    )
    affected_bytes = when(col("spans").isNotNull(), text_bytes)
    return aliased.restore(
        with_arrow_udf_columns(
            joined, _remove_spans, _RESULT_SCHEMA, affected_bytes, matching_spans
        ),
        removed_spans=col("removed_spans"),
        kept_bytes=coalesce("kept_bytes", text_bytes),
        kept_text=coalesce("kept_text", text),
    )


def _find_shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's passage locations (`places`) whose anchor repeats in the corpus.

    `pieces` holds each passage's salt: 0 if its anchor is unsalted, otherwise the bucket number.
    """
    anchors = texts.sortWithinPartitions("doc", "text").mapInArrow(
        partial(_extract_anchors, length),
        "anchor bigint, copy int, doc bigint, place bigint",
    )
    # Only an anchor's first occurrence in each batch needs to be compared with other batches.
    anchor_window = Window.partitionBy("anchor", greatest("copy", lit(1)))
    shared_anchors = store(
        anchors.withColumn("met", count("*").over(anchor_window))
        .where((col("copy") > 0) | (col("met") > 1))
        .select("anchor", "doc", "place")
    )
    # Give nearby passages the same salt, so that a long periodic region yields few spans.
    region_hash = xxhash64("doc", floor(shiftright("place", 32) / BUCKET_ROWS))
    salt = when(col("blocks") > 1, pmod(region_hash, "blocks") + 1).otherwise(0)
    locations = sort_array(
        collect_set(struct("place", salt.cast("int").alias("piece")))
    )
    by_doc = (
        with_block_count(shared_anchors, ["anchor"], BUCKET_ROWS)
        .repartition("doc")
        .groupBy("doc")
    )
    return by_doc.agg(
        locations["place"].alias("places"), locations["piece"].alias("pieces")
    )


def _extract_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's anchor. `copy` numbers in-batch duplicates from 1 and is 0 if unique."""
    for batch in rebatch_by_bytes(batches, "text", _SCAN_BYTES):
        if passages := list(find_passages(batch["text"], length)):
            rows, anchors, locations = map(np.concatenate, zip(*passages))
            order = np.argsort(anchors, kind="stable")
            _, first_indices, counts = np.unique(
                anchors[order], return_index=True, return_counts=True
            )
            copy_numbers = np.arange(len(order)) - np.repeat(
                first_indices - (counts > 1), counts
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[order],
                    "copy": copy_numbers.astype(np.int32),
                    "doc": batch["doc"].take(rows[order]),
                    "place": locations[order],
                }
            )


def _extract_passages(
    length: int, text_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = to_byte_buffer(batch[text_col].fill_null(""))
        parent_rows = np.asarray(pc.list_parent_indices(batch["places"]))
        locations = np.asarray(batch["places"].flatten()).view(LOCATION_DTYPE)
        salts = np.asarray(batch["pieces"].flatten())
        starts = bounds[parent_rows] + locations["start"]
        sizes = locations["count"] + np.int64(length - 1)
        # A location can be out of bounds only if it came from a different text with the same id.
        in_bounds = np.flatnonzero(starts + sizes <= bounds[parent_rows + 1])
        for chunk_start in range(0, len(in_bounds), _PASSAGES_PER_BATCH):
            indices = in_bounds[chunk_start : chunk_start + _PASSAGES_PER_BATCH]
            anchor_offsets = locations["lead"][indices]
            yield _build_findings_batch(
                batch,
                parent_rows[indices],
                bucket=hash_seeds(
                    data, starts[indices] + anchor_offsets, length, salts[indices]
                ),
                is_split=salts[indices] > 0,
                start=locations["start"][indices],
                lead=anchor_offsets,
                text=extract_substrings(data, starts[indices], sizes[indices]),
            )


def _find_repeats_by_bucket(findings: DataFrame, length: int) -> DataFrame:
    return (
        findings.repartition(task_count(findings.sparkSession), "bucket")
        .sortWithinPartitions("bucket", "doc", "text_hash", "start", "lead")
        .mapInArrow(partial(_classify_passages, length), findings.schema)
    )


def _classify_passages(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert sorted passages into spans to remove and unmatched windows for the second pass.

    When a bucket spans batches, only its passages containing a first occurrence are carried over.
    """
    carryover = []
    for batch in batches:
        resolved = batch.filter(batch["text"].is_null())
        yield _build_merged_spans(
            resolved, np.arange(len(resolved)), resolved["start"], resolved["end"]
        )
        if not len(pending := batch.filter(batch["text"].is_valid())):
            continue
        passages = pa.concat_batches([*carryover, pending])
        is_repeated, is_first = classify_windows(passages, length)
        buckets = np.asarray(passages["bucket"])
        carryover = [passages.filter((buckets == buckets[-1]) & is_first.any(axis=1))]
        yield _build_repeated_spans(pending, is_repeated[-len(pending) :], length)
        yield from _emit_unmatched_windows(pending, is_first[-len(pending) :], length)


def _build_repeated_spans(
    passages: pa.RecordBatch, is_repeated: np.ndarray, length: int
) -> pa.RecordBatch:
    rows, edges = np.nonzero(np.diff(is_repeated, axis=1, prepend=False, append=False))
    edges = edges + np.asarray(passages["start"])[rows]
    return _build_merged_spans(
        passages, rows[0::2], edges[0::2], edges[1::2] + length - 1
    )


def _build_merged_spans(
    source: pa.RecordBatch, rows: np.ndarray, starts, ends
) -> pa.RecordBatch:
    """Build spans for the given rows, merging them across consecutive rows of the same document."""
    is_doc_start = mark_run_starts(
        np.asarray(source["doc"]), np.asarray(source["text_hash"])
    )
    doc_rows = np.flatnonzero(is_doc_start)[np.cumsum(is_doc_start) - 1][rows]
    doc_rows, starts, ends = merge_spans(doc_rows, np.asarray(starts), np.asarray(ends))
    return _build_findings_batch(source, doc_rows, start=starts, end=ends)


def _emit_unmatched_windows(
    passages: pa.RecordBatch, is_first: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    data, bounds = to_byte_buffer(passages["text"])
    windows = np.argwhere(is_first & np.asarray(passages["is_split"])[:, None])
    for chunk_start in range(0, len(windows), _PASSAGES_PER_BATCH):
        rows, offsets = windows[chunk_start : chunk_start + _PASSAGES_PER_BATCH].T
        yield _build_findings_batch(
            passages,
            rows,
            is_split=np.zeros(len(rows), bool),
            start=np.asarray(passages["start"])[rows] + offsets,
            lead=np.zeros(len(rows), np.int64),
            text=extract_substrings(
                data, bounds[rows] + offsets, np.full(len(rows), length)
            ),
        )


def _build_findings_batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a findings batch with the document keys of the given rows. Omitted columns are null."""
    columns |= {name: source[name].take(rows) for name in ("doc", "text_hash")}
    arrays = [
        columns.get(field.name, pa.nulls(len(rows), field.type))
        for field in _FINDINGS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_FINDINGS_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    flat_spans = spans.flatten()
    columns = (
        pc.list_parent_indices(spans),
        flat_spans.field("start"),
        flat_spans.field("end"),
    )
    parent_rows, starts, ends = merge_spans(*map(np.asarray, columns))
    offsets = np.searchsorted(parent_rows, np.arange(len(texts) + 1))
    kept_bytes = [None] * len(texts)
    kept_text = [None] * len(texts)
    for row in np.unique(parent_rows).tolist():
        text, span_slice = texts[row].as_py(), slice(offsets[row], offsets[row + 1])
        segments = [
            text[a:b]
            for a, b in zip([0, *ends[span_slice]], [*starts[span_slice], len(text)])
        ]
        kept_bytes[row] = b"".join(segments)
        kept_text[row] = "".join(
            segment.decode(errors="ignore") for segment in segments
        )
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    results = {
        "removed_spans": pa.ListArray.from_arrays(offsets, removed_spans),
        "kept_bytes": pa.array(kept_bytes, pa.binary()),
        "kept_text": pa.array(kept_text, pa.string()),
    }
    return pa.record_batch(results).to_struct_array()
