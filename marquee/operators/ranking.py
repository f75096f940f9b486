"""Top-n selection, full rankings and running totals without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, row_number, spark_partition_id

from marquee.functions.numbers import sum_or_zero
from marquee.operators.joins import repartition_bounded, is_small, lookup
from marquee.session import task_count
from marquee.sources.storage import materialize

# Maximum group size to rank with a plain window function.
ROWS_PER_WINDOW = 100_000


def top_n(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top n rows of each group, with a 1-based `rank`.

    Spark applies the limit both before and after the shuffle, so a skewed group shuffles at most
    n rows per task.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def rank_within_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's `rank` within its group. Very large groups are range-partitioned."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    group_sizes = df.groupBy(*by).count()
    is_large = col("count") > ROWS_PER_WINDOW
    n_rows, n_large_groups = group_sizes.agg(
        sum_or_zero("count"), count_if(is_large)
    ).first()

    def rank_with_window(subset: DataFrame) -> DataFrame:
        partitioned = (
            subset if is_small(subset) else repartition_bounded(subset, by, n_rows)
        )
        return partitioned.withColumn("rank", rank)

    if not n_large_groups:
        return rank_with_window(df)
    large_keys = materialize(group_sizes.filter(is_large).select(*by))
    ranked_large = add_running_totals(
        lookup(df, large_keys, by, "left_semi"), order, {"rank": lit(1)}, by
    )
    ranked_small = rank_with_window(lookup(df, large_keys, by, "left_anti"))
    return ranked_large.select(*df.columns, col("rank").cast("int")).unionByName(
        ranked_small
    )


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    values: dict[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total NAME and a group total NAME_total for each entry in `values`.

    Rows are range-partitioned and each partition is summed independently. Only the subtotals are
    combined, to compute each partition's starting offset. `order` must have no ties and the `by`
    columns must not contain nulls.
    """
    range_partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    offsets = (
        range_partitioned.groupBy(*by, "_range")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *by,
            "_range",
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in values],
            *[
                (F.sum(name).over(group_window.orderBy("_range")) - col(name)).alias(
                    f"_before_{name}"
                )
                for name in values
            ],
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_by_id = range_partitioned.repartitionById(
        task_count(df.sparkSession), "_range"
    )
    return lookup(partitioned_by_id, offsets, [*by, "_range"]).select(
        *df.columns,
        *[
            (col(f"_before_{name}") + F.sum(value).over(running_window)).alias(name)
            for name, value in values.items()
        ],
        *[f"{name}_total" for name in values],
    )
