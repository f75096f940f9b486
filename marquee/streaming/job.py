"""Shared streaming job logic: storage layout, checkpointing and exactly-once micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.ratings import is_valid_rating
from marquee.kernels.arrays import one_row_per_key
from marquee.sources.storage import Scratch
from marquee.sources.versioned import AppendTable, KeyedTable

# State outgrows the JVM heap, so use RocksDB unless the session overrides these settings.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`. No watermark is set, since duplicates may arrive arbitrarily late."""
    # Streaming deduplication has no map-side step, so reduce bursts of duplicates before the shuffle.
    locally_deduped = events.mapInArrow(
        partial(one_row_per_key, key="event_id"), events.schema
    )
    return locally_deduped.dropDuplicates(["event_id"])


def valid_events(events: DataFrame) -> DataFrame:
    return deduplicate_events(events.filter(is_valid_rating()))


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and its tables in one folder.

    Version 0 of a table is its initial state, and micro-batch n writes version n + 1. On restart,
    Spark replays the last batch with the same ID, and tables that already have that version skip
    the write. Starting a job on an existing folder therefore resumes it without loss or duplicates.

    Tables that grow with the number of users are stored by key before the first batch, and each
    batch reads only the keys it affects. Its cost therefore scales with batch size, not history.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables: list[KeyedTable | AppendTable] = []

    def prepare(self) -> None:
        """Initialize any tables that do not exist yet."""

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch of `transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or else `availableNow`."""
        with Scratch(self.spark):
            self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with _with_default_settings(self.spark, _STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        self._tables.append(
            table := KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)
        )
        return table

    def append_table(self, name: str, schema: str) -> AppendTable:
        self._tables.append(
            table := AppendTable(self.spark, f"{self.folder}/{name}", schema)
        )
        return table

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs the stateful plan exactly once, and gives downstream joins
        # accurate size statistics and adaptive query execution.
        with Scratch(self.spark) as scratch, ExitStack() as stack:
            for table in self._tables:
                stack.enter_context(table.pinned())
            self.absorb(scratch.store(batch), batch_id + 1)
