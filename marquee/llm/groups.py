"""Skew-tolerant group operations, for when one group may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marquee.llm.frames import store
from marquee.operators.joins import lookup

# Maximum number of tasks that a group's rows are spread over when joined to its aggregates.
NUM_SALTS = 4096


def _salt(salt_col: str) -> Column:
    return pmod(xxhash64(salt_col), lit(NUM_SALTS)).cast("short")


def aggregate_with_salts(
    df: DataFrame, keys: Sequence[str], salt_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate each group and collect the salts of its rows for use by `salted_join`."""
    return df.groupBy(*keys).agg(
        *agg_exprs, collect_set(_salt(salt_col)).alias("_salts")
    )


def salted_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Left-join rows to their group's aggregates, which are replicated once per salt in use."""
    replicated_df = agg_df.withColumn("_salt", explode("_salts")).drop("_salts")
    salted_df = df.withColumn("_salt", _salt(salt_col))
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_col: str, *agg_exprs: Column
) -> DataFrame:
    """Add window-style aggregates without shuffling a whole group into one partition."""
    return salted_join(
        df, aggregate_with_salts(df, keys, salt_col, *agg_exprs), keys, salt_col
    )


def with_block_count(df: DataFrame, keys: Sequence[str], block_rows: int) -> DataFrame:
    """Add `blocks`, the number of blocks of about `block_rows` rows needed for the row's group."""
    num_blocks = ceil(count("*") / block_rows).cast("int").alias("blocks")
    large_groups = store(df.groupBy(*keys).agg(num_blocks).filter(col("blocks") > 1))
    return lookup(df, large_groups, keys, "left").withColumn(
        "blocks", coalesce("blocks", lit(1))
    )


def replicate_into_tiles(
    df: DataFrame, keys: Sequence[str], hash_col: str, block_rows: int
) -> DataFrame:
    """Replicate rows into tiles of bounded size so that every pair in a group shares a tile.

    Adds the row's own `block` and the tile's `low_block` and `high_block`. A group of up to
    `block_rows` rows forms a single tile, so its rows are not replicated.
    """
    return (
        with_block_count(df, keys, block_rows)
        .withColumn("block", pmod(xxhash64(hash_col), "blocks").cast("int"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("blocks", "partner")
    )
