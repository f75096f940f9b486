"""Tests for file I/O: staged deliveries, published output, saved models and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col, expr, raise_error, when

from marquee.operators.collaborative import predict
from marquee.sources import staging, storage, versioned
from marquee.sources.models import load_model, save_model
from marquee.sources.staging import stage_deliveries
from marquee.sources.tables import SCHEMAS, Tables
from marquee.sources.versioned import AppendTable, KeyedTable
from tests.support import assert_same_rows, create_dataframe, to_sorted_rows

KEY_VALUE_SCHEMA = "key int, value int"


def _create_rating_lines(spark, folder: str, file_name: str, lines: list[str]):
    rows = [
        (line_no, folder, file_name, line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]
    return create_dataframe(spark, SCHEMAS["rating_lines"], reversed(rows))


def test_staging_writes_lines_in_order_and_skips_staged_folders(spark, tmp_path):
    lines = [f"{n}::1::4" for n in range(300)]
    stage_deliveries(
        str(tmp_path), _create_rating_lines(spark, "one", "ratings.dat", lines)
    )
    second_batch = _create_rating_lines(
        spark, "one", "ratings.dat", ["changed"]
    ), _create_rating_lines(spark, "two", "notes", ["hi"])
    deliveries = stage_deliveries(str(tmp_path), *second_batch)
    assert to_sorted_rows(deliveries.choices()) == [
        ("one", "ratings.dat", None, False),
        ("two", None, None, False),
    ]
    assert (tmp_path / "folder=one/ratings.dat").read_text().splitlines() == lines
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "folder=one",
        "folder=two",
    ]


def test_large_file_is_sorted_in_parts_and_staged_as_single_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "LINES_PER_PART", 10)
    root = tmp_path / "my [own] café+100%"
    lines = ["movieId,userId,rating", *[f"1,{user},4" for user in range(114)]]
    deliveries = stage_deliveries(
        str(root), _create_rating_lines(spark, "big", "ratings.csv", lines)
    )
    (file,) = (root / "folder=big").iterdir()
    assert (file.name, file.read_text().splitlines()) == ("ratings.csv", lines)
    assert to_sorted_rows(deliveries.ratings()) == [
        ("big", user, 1, 4.0) for user in range(114)
    ]


def test_py4j_call_count_does_not_grow_with_folder_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_flags = []
    original_send_command = client.send_command

    def send_command_spy(command: str, *args, **kwargs):
        call_flags.append(command.startswith("c\n"))
        return original_send_command(command, *args, **kwargs)

    def count_py4j_calls(n_folders: int) -> int:
        lines_df = spark.range(2 * n_folders).selectExpr(
            "string(id DIV 2) AS folder",
            "'ratings.csv' AS file_name",
            "id % 2 + 1 AS line_no",
            "if(id % 2 = 0, 'userId,movieId,rating', '1,2,3') AS raw_line",
        )
        call_flags.clear()
        assert (
            stage_deliveries(f"{tmp_path}/{n_folders}", lines_df).ratings().count()
            == n_folders
        )
        return sum(call_flags)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert count_py4j_calls(10) >= count_py4j_calls(1000) > 0


def test_save_model_overwrites_existing_model(spark, tmp_path, sample_dir, awkward_dir):
    path = str(tmp_path / "model")
    model = Tables(spark, awkward_dir).model()
    save_model(Tables(spark, sample_dir).model(), path)
    save_model(model, path)
    assert_same_rows(load_model(spark, path).rows(), model.rows())


def test_mllib_model_can_be_loaded_and_overwritten(spark, tmp_path, awkward_dir):
    path = str(tmp_path / "model")
    tables = Tables(spark, awkward_dir)
    ratings_df = tables.ratings().filter(
        "user_id BETWEEN 0 AND 999 AND movie_id BETWEEN 0 AND 999"
    )
    mllib_model = ALS(rank=3, maxIter=1, userCol="user_id", itemCol="movie_id").fit(
        ratings_df
    )
    mllib_model.save(path)
    expected_df = mllib_model.transform(ratings_df).withColumn(
        "prediction", expr("double(prediction)")
    )
    assert_same_rows(
        predict(load_model(spark, path), ratings_df), expected_df, tolerance=1e-5
    )
    assert_same_rows(save_model(tables.model(), path).rows(), tables.model().rows())


def test_save_model_refuses_to_overwrite_its_source_or_unrelated_data(
    spark, tmp_path, awkward_dir
):
    path = str(tmp_path / "model")
    model = Tables(spark, awkward_dir).model()
    with pytest.raises(ValueError, match="saved elsewhere"):
        save_model(save_model(model, path), path)
    with pytest.raises(FileExistsError):
        save_model(model, str(tmp_path))
    assert_same_rows(load_model(spark, path).rows(), model.rows())


@pytest.mark.parametrize("compact_after", [2, 20])
def test_keyed_table_upsert_replaces_all_rows_for_matching_keys(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", compact_after)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert not table.exists() and table.read().isEmpty()
    table.replace(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 1), (1, 2), (2, 3), (3, 4)])
    )
    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 5), (4, 6)]))
    table.upsert(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [(4, 7), (4, 8)]),
        keys=create_dataframe(spark, "key int", [(2,), (4,)]),
    )
    table.upsert(
        create_dataframe(spark, KEY_VALUE_SCHEMA, []),
        keys=create_dataframe(spark, "key int", [(1,)]),
    )
    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [(9, 9)]), version=3)
    assert to_sorted_rows(table.read()) == [(3, 4), (4, 7), (4, 8)]
    assert to_sorted_rows(table.read(as_of=1)) == [(1, 5), (2, 3), (3, 4), (4, 6)]
    assert to_sorted_rows(table.changed_in(2)) == [(4, 7), (4, 8)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    failing_col = when(col("id") == 7, raise_error("stopped")).otherwise(col("id"))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            spark.range(8).select(col("id").alias("key"), failing_col.alias("value"))
        )
    assert to_sorted_rows(table.read()) == [(1, 1)]
    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 2)]))
    assert to_sorted_rows(table.read()) == [(1, 2)]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for version in (1, 2, 2):
        table.append(create_dataframe(spark, KEY_VALUE_SCHEMA, [(0, version)]), version)
    assert to_sorted_rows(table.read()) == [(0, 1), (0, 2)]


def test_scratch_files_are_written_to_shared_dir_and_cleaned_up(spark):
    with storage.Scratch(spark):
        files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        storage.get_shared_dir(spark).split(":")[-1] in path for path in files
    )
    assert not any(storage.exists(spark, path) for path in files)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
