"""A Parquet layout that supports key lookups without a full scan.

Keys are hashed into buckets, and rows are sorted by bucket and written in small row groups and
pages. A pushed-down bucket filter then lets Parquet skip data using statistics and dictionaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

BUCKET_COLUMN = "_cell"
# Skip the pushdown filter above this many buckets, as most row groups would be read anyway.
MAX_PUSHDOWN_BUCKETS = 100_000
ROWS_PER_PAGE = 2000
_NUM_BUCKETS = 1 << 22
_ROW_GROUP_BYTES = 4 << 20


def _cell(key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), lit(_NUM_BUCKETS)).cast("int").alias(BUCKET_COLUMN)


def write(df: DataFrame, path: str, key: Sequence[str], gather: bool) -> None:
    """Write rows sorted by bucket. If `gather` is set, shuffle so each bucket goes to one file."""
    bucketed_df = df.select("*", _cell(key))
    bucketed_df = (
        bucketed_df.hint("rebalance", BUCKET_COLUMN) if gather else bucketed_df
    )
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
    }
    bucketed_df.sortWithinPartitions(BUCKET_COLUMN).write.options(**options).parquet(
        path
    )


def key_pushdown_filter(keys: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches all rows with these keys, and maybe more."""
    buckets = (
        keys.select(_cell(keys.columns))
        .distinct()
        .limit(MAX_PUSHDOWN_BUCKETS + 1)
        .toArrow()[BUCKET_COLUMN]
    )
    if not 0 < len(buckets) <= MAX_PUSHDOWN_BUCKETS:
        return lit(len(buckets) > 0)
    return expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets.to_pylist()))})")
