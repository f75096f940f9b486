"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from marquee.session import task_count

# Broadcast a table if Spark's size estimate is at or below this threshold.
BROADCAST_BYTES = 10 << 20
# Keys with more rows than this are salted into buckets of roughly this size.
ROWS_PER_PIECE = 100_000
# Fraction of rows sampled to detect hot keys.
PROBE_FRACTION = 0.01
# Approximate maximum rows per partition when repartitioning by a known row count.
ROWS_PER_TASK = 500_000

# Keys outside the top 1,000 each hold under 0.1% of the rows and are joined without salting.
_HOT_KEYS = 1000
_MAX_PIECES = 4096


def is_small(table: DataFrame) -> bool:
    """Return whether a table can be broadcast, based on Spark's estimate from source file sizes."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= BROADCAST_BYTES
    )


def repartition_bounded(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Hash-partition by key into enough partitions to sort or group each in bounded memory.

    By default, Spark sizes partitions by compressed bytes and never exceeds the session's shuffle
    partition count.
    """
    num_partitions = max(task_count(rows.sparkSession), max_rows // ROWS_PER_TASK + 1)
    return rows.repartition(num_partitions, *keys)


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
    most_facts: int | None = None,
) -> DataFrame:
    """Join a skewed fact table to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise the facts are sampled for hot keys, which are
    salted, and the matching lookup rows are replicated to each salt bucket. Sampling only affects
    partitioning; every row is joined. `how` is inner, left, left_semi or left_anti.

    Hot keys are cached per query plan and join key. `probe` is an optional cheaper DataFrame to
    sample that has the same hot keys as the facts. If `most_facts`, an upper bound on the fact row
    count, is given, large joins are partitioned with `repartition_bounded`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_small(table):
        return facts.join(broadcast(table), keys, how)
    if is_small(facts):
        return facts.join(table, keys, how)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if most_facts is not None:
            # Repartition both sides, or Spark would reuse one side's existing partitioning.
            left, right = (
                repartition_bounded(rows, join_keys, most_facts)
                for rows in (left, right)
            )
        return left.join(right, join_keys, how)

    probe_keys = (facts if probe is None else probe).select(*keys)
    hot_keys = _detect_hot_keys(
        _HotKeyProbe(
            probe_keys.semanticHash(), PROBE_FRACTION, ROWS_PER_PIECE, probe_keys
        )
    )
    if not len(hot_keys):
        return shuffle_join(facts, table, keys)
    hot_keys_df = facts.sparkSession.createDataFrame(hot_keys)

    def with_bucket_counts(rows: DataFrame) -> DataFrame:
        return rows.join(
            broadcast(hot_keys_df), xxhash64(*keys) == col("_key_hash"), "left"
        )

    num_buckets = coalesce("_pieces", lit(1))
    # The partition ID spreads identical rows across buckets while staying stable on task retries.
    salt = pmod(
        F.hash(*facts.columns).cast("bigint") + spark_partition_id(), num_buckets
    )
    salted_facts = with_bucket_counts(facts).select(
        *facts.columns, salt.cast("int").alias("_piece")
    )
    cast_table = table.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    replicated_table = with_bucket_counts(cast_table).select(
        *table.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_piece")
    )
    return shuffle_join(salted_facts, replicated_table, [*keys, "_piece"]).drop(
        "_piece"
    )


@dataclass(frozen=True)
class _HotKeyProbe:
    """Cache key for hot-key detection. Compares by plan hash and settings, not DataFrame object."""

    plan_hash: int
    fraction: float
    rows_per_piece: int
    keys: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _detect_hot_keys(probe: _HotKeyProbe) -> pa.Table:
    num_buckets = ceil(count("*") / (probe.fraction * probe.rows_per_piece))
    return (
        probe.keys.sample(probe.fraction, seed=0)
        .groupBy(xxhash64(*probe.keys.columns).alias("_key_hash"))
        .agg(least(num_buckets, lit(_MAX_PIECES)).cast("int").alias("_pieces"))
        .filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"))
        .limit(_HOT_KEYS)
        .toArrow()
    )


def upsert_by_key(
    base: DataFrame, updates: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return all rows of `updates`, plus the rows of `base` whose key is not in `updates`."""
    keys = [on] if isinstance(on, str) else list(on)
    unchanged = lookup(base, updates.select(*keys).distinct(), keys, "left_anti")
    return unchanged.select(*base.columns).unionByName(updates.select(*base.columns))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at most `tolerance` earlier.

    Timestamp ties between right rows are broken by their remaining columns, taking the greatest.
    Unmatched left rows are dropped.

    To avoid a range join, both sides are unioned into a timeline with one row per key and
    timestamp, bucketed by minute so that a hot key spreads across tasks. A row's match is the
    running maximum within its minute, falling back to the match carried forward from earlier ones.
    """
    payload_columns = [
        right_time,
        *[name for name in right.columns if name not in (key, right_time)],
    ]
    right_events = right.select(key, right_time, struct(*payload_columns)).toDF(
        key, left_time, "_match"
    )
    left_events = left.select(key, left_time, lit(True).alias("_asked"))
    timeline = (
        right_events.unionByName(left_events, allowMissingColumns=True)
        .dropna(subset=[key, left_time])
        .groupBy(key, left_time)
        .agg(F.max("_match").alias("_match"), F.max("_asked").alias("_asked"))
        .withColumn("_minute", floor(unix_seconds(left_time) / 60))
    )
    prior_minutes_window = (
        Window.partitionBy(key)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_matches = (
        timeline.groupBy(key, "_minute")
        .agg(F.max("_match").alias("_last"))
        .select(
            key, "_minute", F.max("_last").over(prior_minutes_window).alias("_carried")
        )
    )
    minute_window = Window.partitionBy(key, "_minute").orderBy(left_time)
    lag_micros = unix_micros(left_time) - unix_micros(f"_match.{right_time}")
    matches = (
        timeline.withColumn("_match", F.max("_match").over(minute_window))
        .filter("_asked")
        .join(prior_matches, [key, "_minute"])
        .withColumn("_match", coalesce("_match", "_carried"))
        .filter(lag_micros <= tolerance // timedelta(microseconds=1))
        .select(key, left_time, "_match.*")
    )
    return lookup(left, matches, [key, left_time])
