"""Hadoop FileSystem helpers and scratch space in the cluster's shared directory.

Intermediate tables are written to shared storage rather than kept only on executors, so losing an
executor only costs a task retry.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_MAX_HEADER_BYTES = 1 << 20
_current_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
# Per-session stack of shuffle cleanup values to restore, one per open `freeing_shuffles` block.
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def to_qualified_url(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URL."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _matches(spark: SparkSession, folder: str, pattern: str):
    """Return the FileStatus objects matching a glob. Each stays in the JVM until accessed."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _matches(spark, folder, pattern)
    )


def find_first_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the first path matching a glob, or None, without fetching the rest from the JVM."""
    statuses = _matches(spark, folder, pattern)
    return statuses[0].getPath().toString() if statuses else None


def require_only_matching_entries(
    spark: SparkSession, folder: str, pattern: str, description: str
) -> None:
    """Raise if the path is a file, or a directory with a non-hidden entry not matching the glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    num_visible, num_matching = (
        len(_matches(spark, folder, glob)) for glob in ("[^_.]*", pattern)
    )
    if num_visible != num_matching or file_system.isFile(hadoop_path):
        raise FileExistsError(f"{folder} holds something other than {description}")


def reads_from_folder(df: DataFrame, folder: str) -> bool:
    """Return whether any of the DataFrame's input files are under the directory."""
    folder_url = urlsplit(to_qualified_url(df.sparkSession, folder))
    prefix = unquote(folder_url.netloc + folder_url.path) + "/"
    input_urls = map(urlsplit, df.inputFiles())
    return any(unquote(url.netloc + url.path).startswith(prefix) for url in input_urls)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read only the first line of a UTF-8 file, stripping any byte order mark."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    reader = hadoop.util.LineReader(file_system.open(hadoop_path))
    line = hadoop.io.Text()
    try:
        reader.readLine(line, _MAX_HEADER_BYTES, _MAX_HEADER_BYTES)
    finally:
        reader.close()
    return line.toString().removeprefix("\N{BYTE ORDER MARK}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="marquee-")
        file_system, hadoop_path = _resolve_hadoop_path(spark, shared_dir)
        file_system.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


class Scratch:
    """A uniquely named temporary directory, deleted by `discard` or when the application exits.

    Used as a context manager, it becomes the default location for materialized DataFrames and
    nested scratch directories, and is deleted when the block exits.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        self._spark = spark
        outer_scratch = _current_scratch.get()
        parent_dir = parent_dir or (
            outer_scratch.path if outer_scratch else get_shared_dir(spark)
        )
        self.path = f"{parent_dir}/_scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        self._token = _current_scratch.set(self)
        return self

    def __exit__(self, *_) -> None:
        _current_scratch.reset(self._token)
        self.discard()

    @contextmanager
    def collecting(self) -> Iterator["Scratch"]:
        """Make this the active scratch directory for a block, without deleting it afterwards."""
        token = _current_scratch.set(self)
        try:
            yield self
        finally:
            _current_scratch.reset(token)

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back, truncating its lineage and giving it a known size."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        # Disable dictionary encoding so the on-disk size approximates the in-memory size.
        df.write.option("parquet.enable.dictionary", False).parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def discard(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame in the active `Scratch`, or in a new one kept until application exit."""
    return (_current_scratch.get() or Scratch(df.sparkSession)).store(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in the block finishes. Thread-safe."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_CONFIG_KEY, _previous_cleanup_settings[spark].pop()
            )
            if not _previous_cleanup_settings[spark]:
                del _previous_cleanup_settings[spark]


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused scratch path for output that does not need to outlive the application."""
    return f"{Scratch(spark).path}/output"
