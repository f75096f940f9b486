"""Stage tables of raw lines as delivery files.

Lines are sorted and written in parallel as part files of bounded size. A second job then
concatenates each file's parts byte for byte. All file contents are read and written on executors.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    lpad,
    when,
)

from marquee.kernels.files import assemble_folder
from marquee.operators.joins import lookup
from marquee.session import task_count
from marquee.sources import storage
from marquee.sources.deliveries import ENCODED_PREFIX, FILE_NAMES, Deliveries

# Maximum lines per part file, which splits the sort of a large file across tasks.
LINES_PER_PART = 2_000_000

_OTHER_FILE = "unrecognized.txt"
_WRITER_OPTIONS = {
    "maxRecordsPerFile": 0,
    # Tasks commit their output directly. This is safe as parts are only read once the job succeeds.
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
}


def stage_deliveries(root: str, *line_tables: DataFrame) -> Deliveries:
    """Write (folder, file_name, line_no, raw_line) tables as files and list deliveries in `root`.

    Line bytes and order are preserved, and files are never split, whatever their size. Each folder
    is published atomically and existing folders are skipped, so an interrupted run can be retried.
    """
    spark = line_tables[0].sparkSession
    lines_df = reduce(DataFrame.union, map(_cast_lines_to_string, line_tables))
    if storage.exists(spark, root):
        staged_folders_df = (
            Deliveries.below(spark, root).files.select("folder").distinct()
        )
        lines_df = lookup(lines_df, staged_folders_df, "folder", "left_anti")
    with storage.Scratch(spark, root) as scratch:
        first_lines_df = lines_df.groupBy("folder", "file_name").agg(
            F.min("line_no").alias("first")
        )
        files_df = scratch.store(first_lines_df)
        # Insert a blank line if line 1 is missing, so the next line is not mistaken for the header.
        blank_headers_df = files_df.filter(col("first") > 1).select(
            "folder", "file_name", lit(1), lit("")
        )
        _write_parts(lines_df.union(blank_headers_df), f"{scratch.path}/parts")
        _concatenate_parts(
            files_df,
            storage.to_qualified_url(spark, scratch.path),
            storage.to_qualified_url(spark, root),
        )
    return Deliveries.below(spark, root)


def _cast_lines_to_string(lines_df: DataFrame) -> DataFrame:
    is_known_file = col("file_name").isin(*chain(*FILE_NAMES.values()))
    file_name = (
        when(is_known_file, col("file_name")).otherwise(_OTHER_FILE).alias("file_name")
    )
    return lines_df.select(
        "folder", file_name, "line_no", col("raw_line").cast("string")
    )


def _write_parts(lines_df: DataFrame, path: str) -> None:
    partition_cols = ["hex_name", "file_name", "part"]
    part_index = floor((greatest("line_no", lit(1)) - 1) / LINES_PER_PART)
    (
        lines_df.withColumn("hex_name", concat(lit("x"), F.hex("folder")))
        .withColumn("part", lpad(part_index.cast("string"), 19, "0"))
        .repartition(task_count(lines_df.sparkSession), *partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "raw_line")
        .write.partitionBy(*partition_cols)
        .options(**_WRITER_OPTIONS)
        .text(path, compression="none")
    )


def _concatenate_parts(files_df: DataFrame, scratch_url: str, root_url: str) -> None:
    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, file_names in zip(*batch.to_pydict().values()):
                parts_url = (
                    f"{scratch_url}/parts/hex_name=x{folder.encode().hex().upper()}"
                )
                encoded_folder = ENCODED_PREFIX + quote(folder, safe="")
                source_urls = {
                    file_name: f"{parts_url}/file_name={file_name}"
                    for file_name in file_names
                }
                assemble_folder(
                    source_urls, scratch_url, f"{root_url}/{quote(encoded_folder)}"
                )
            yield batch

    # The rows are tiny but each triggers heavy I/O, so repartition across all cores.
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    folders_df = (
        files_df.repartition(num_partitions, "folder")
        .groupBy("folder")
        .agg(collect_list("file_name"))
    )
    folders_df.mapInArrow(assemble_partition, folders_df.schema).write.format(
        "noop"
    ).mode("append").save()
