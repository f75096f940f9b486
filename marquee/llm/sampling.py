"""Stratified sampling of training and calibration sets for classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, min_by, pmod, struct, xxhash64

from marquee.operators.ranking import top_n

# One of these folds is held out for calibration.
NUM_FOLDS = 5
# Sample each class in shards of this many rows, so that no single task processes a whole class.
_ROWS_PER_SHARD = 32


def split_examples(
    examples: DataFrame,
    class_cols: Sequence[str],
    content_cols: Sequence[str],
    max_examples: int,
) -> tuple[DataFrame, DataFrame]:
    """Return up to `max_examples` distinct training examples and the full calibration fold.

    Rows are selected by `key`, a content hash, so the split is independent of partitioning and
    duplicates land in the same fold. Classes are sampled round-robin until the limit is reached. A
    class with only held-out rows contributes one of them, so that training covers every class.
    """
    keyed = examples.withColumn("key", xxhash64(*content_cols))
    key_cols = [*class_cols, "key"]
    is_held_out = pmod("key", lit(NUM_FOLDS)) == 0
    shard = pmod(xxhash64("key"), lit(-(-max_examples // _ROWS_PER_SHARD)))
    distinct_keys = keyed.select(*key_cols, shard.alias("shard")).distinct()
    candidates = top_n(
        distinct_keys, [*class_cols, "shard"], [is_held_out, "key"], _ROWS_PER_SHARD
    )
    first_key = min_by("key", struct(is_held_out, "key")).alias("key")
    fallback_keys = (
        candidates.groupBy(*class_cols)
        .agg(first_key, lit(0).alias("rank"))
        .filter(is_held_out)
    )
    ranked = (
        candidates.filter(~is_held_out)
        .select(fallback_keys.columns)
        .union(fallback_keys)
    )
    sampled_keys = ranked.orderBy("rank", *key_cols).limit(max_examples)
    sample = keyed.join(broadcast(sampled_keys), key_cols, "left_semi").dropDuplicates(
        key_cols
    )
    return sample, keyed.filter(is_held_out)
