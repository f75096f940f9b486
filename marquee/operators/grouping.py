"""Bounded-memory grouping on high-cardinality keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marquee.kernels.arrays import count_copies
from marquee.operators.joins import repartition_bounded, is_small


def shuffle_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare rows for grouping by `keys`. Each output row represents `count` identical rows.

    Spark's map-side partial aggregation would hold every key in a task's input. Here duplicates are
    merged only within each Arrow batch, which is enough to stop them from overloading one task.
    """
    with_unit_count = df.withColumn("count", lit(1).cast("bigint"))
    if is_small(df):
        return with_unit_count
    return repartition_bounded(
        df.mapInArrow(count_copies, with_unit_count.schema), keys, df.count()
    )
