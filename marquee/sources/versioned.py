"""Versioned Parquet tables with atomic appends and upserts, without a transactional table format.

Each write goes to a new VERSION-KIND-ID directory and is committed by adding a marker file, so
partial writes are never visible. Writing an existing version is a no-op, which makes micro-batch
replays idempotent. Files are never deleted. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from marquee.operators.joins import lookup, upsert_by_key
from marquee.sources import by_key, storage

# Compact a keyed table into a new snapshot after this many delta commits.
COMPACT_AFTER = 20

_MARKER = "_COMMITTED"


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._pinned: list[str] | None = None

    def exists(self) -> bool:
        return bool(self._commits())

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache the commit listing across reads and writes. Only for use by the table's writer."""
        self._pinned = self._markers()
        try:
            yield
        finally:
            self._pinned = None

    def _markers(self) -> list[str]:
        cached_markers = self._pinned
        return (
            storage.glob_paths(self.spark, self.path, f"*/{_MARKER}")
            if cached_markers is None
            else cached_markers
        )

    def _commits(self, as_of: int | None = None) -> list[_Commit]:
        commits = []
        for marker in self._markers():
            folder = marker.removesuffix(f"/{_MARKER}")
            version, kind, _ = folder.rpartition("/")[2].split("-")
            if as_of is None or int(version) <= as_of:
                commits.append(_Commit(int(version), kind == "snapshot", folder))
        return sorted(commits)

    def _next_version(self) -> int:
        return max((commit.version + 1 for commit in self._commits()), default=0)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        self._write(rows, folder, kind)
        storage.touch(self.spark, f"{folder}/{_MARKER}")
        if self._pinned is not None:
            self._pinned.append(f"{folder}/{_MARKER}")

    def _write(self, rows: DataFrame, folder: str, kind: str) -> None:
        rows.write.parquet(folder)

    def _scan(
        self, commits: Sequence[_Commit], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not commits:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols)
        paths = [storage.escape_glob(commit.path) for commit in commits]
        return self.spark.read.schema(schema).parquet(*paths)


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, version: int) -> None:
        if version >= self._next_version():
            self._commit(self._conformed(rows), version, "rows")

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._scan(self._commits(as_of))

    def added_in(self, version: int) -> DataFrame:
        return self._scan(
            [commit for commit in self._commits() if commit.version == version]
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table where an upsert replaces all rows for a key. Keys must not be null.

    An upsert writes a delta with only the changed keys. Reads apply deltas to the latest snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._change_schema = StructType(list(self.schema)).add("_removed", "boolean")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing `rows` as a new snapshot."""
        self._commit(self._conformed(rows), self._next_version(), "snapshot")

    def start_with(self, build_initial_rows: Callable[[], DataFrame]) -> None:
        """Initialize the table if it does not exist yet."""
        if not self.exists():
            self.replace(build_initial_rows())

    def upsert(
        self, rows: DataFrame, version: int | None = None, keys: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key, and delete any of `keys` that do not appear in `rows`."""
        next_version = self._next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        changes_df = self._conformed(rows).withColumn("_removed", lit(False))
        if keys is not None:
            tombstones_df = keys.select(*self.key, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, version, "changes")
        if len(self._current()[1]) >= COMPACT_AFTER:
            self._commit(self.read(), version, "snapshot")

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union `rows` with the stored rows for their keys, apply `combine` and upsert."""
        rows = storage.materialize(self._conformed(rows))
        self.upsert(combine(self.read(keys=rows).unionByName(rows)), version)

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version `as_of` (default: latest), optionally only for `keys`."""
        snapshot, deltas = self._current(as_of)
        if not snapshot + deltas:
            return self._scan([])
        if keys is not None:
            keys = keys.select(
                [col(name).cast(self.schema[name].dataType) for name in self.key]
            )
        pushdown_filter = (
            lit(True) if keys is None else by_key.key_pushdown_filter(keys)
        )
        stored_schema = StructType(list(self._change_schema)).add(
            by_key.BUCKET_COLUMN, "integer"
        )

        def scan_commit(commit: _Commit) -> DataFrame:
            commit_df = self._scan([commit], stored_schema).filter(pushdown_filter)
            return commit_df.withColumn("_version", lit(commit.version))

        df = reduce(DataFrame.union, map(scan_commit, deltas or snapshot))
        if len(deltas) > 1:
            latest_versions_df = df.groupBy(*self.key).agg(
                F.max("_version").alias("_version")
            )
            df = lookup(df, latest_versions_df, [*self.key, "_version"], "left_semi")
        if snapshot and deltas:
            df = upsert_by_key(scan_commit(*snapshot), df, self.key)
        if keys is not None:
            df = lookup(df, keys.distinct(), self.key, "left_semi")
        return df.filter(~col("_removed").eqNullSafe(True)).select(self.schema.names)

    def changed_in(self, version: int) -> DataFrame:
        """Return the rows upserted in a version, excluding tombstones."""
        commits = [
            c for c in self._commits() if c.version == version and not c.is_snapshot
        ]
        return (
            self._scan(commits, self._change_schema)
            .filter(~col("_removed"))
            .drop("_removed")
        )

    def _current(self, as_of: int | None = None) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot commit, if any, and the delta commits after it."""
        snapshot, deltas = [], []
        for commit in self._commits(as_of):
            if commit.is_snapshot:
                snapshot, deltas = [commit], []
            else:
                deltas.append(commit)
        return snapshot, deltas

    def _write(self, rows: DataFrame, folder: str, kind: str) -> None:
        by_key.write(rows, folder, self.key, gather=kind == "snapshot")
