"""Test the helpers shared by multiple corpus operators."""

import subprocess
import sys
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import col, greatest, lit

from marquee.llm import bpe, embedding_dedup, secret_scan, suffix_dedup
from marquee.llm.__main__ import main
from marquee.llm.groups import replicate_into_tiles
from marquee.llm.kernels.batches import rebatch_by_bytes, rebatch_by_key
from marquee.llm.sampling import split_examples
from tests.support import create_dataframe, to_sorted_rows


def test_tiles_cover_all_pairs_in_group_with_bounded_size(spark):
    df = spark.range(120).withColumn("key", greatest(col("id"), lit(99)))
    ids_by_tile = defaultdict(list)
    for row in (
        replicate_into_tiles(df, ["key"], "id", block_rows=10).orderBy("id").collect()
    ):
        ids_by_tile[row.key, row.low_block, row.high_block].append(row.id)
    covered_pairs = {
        pair for tile in ids_by_tile.values() for pair in combinations(tile, 2)
    }
    assert covered_pairs == set(combinations(range(100), 2))
    assert max(map(len, ids_by_tile.values())) < 40


def test_sample_is_bounded_balanced_distinct_and_independent_of_partitioning(spark):
    rows = [("many", f"m{n}") for n in range(500)] + [
        ("few", f"f{n}") for n in range(60)
    ]
    examples_df = create_dataframe(
        spark, "label string, text string", rows + [("copied", "c")] * 300
    )
    sample_df, holdout_df = split_examples(
        examples_df, ["label"], ["text"], max_examples=41
    )
    sampled_rows = to_sorted_rows(sample_df.select("label", "text"))
    assert Counter(label for label, _ in sampled_rows) == {
        "many": 20,
        "few": 20,
        "copied": 1,
    }
    assert set(sampled_rows) & set(
        to_sorted_rows(holdout_df.select("label", "text"))
    ) <= {("copied", "c")}
    resampled_df, _ = split_examples(
        examples_df.repartition(5), ["label"], ["text"], max_examples=41
    )
    assert to_sorted_rows(resampled_df.select("label", "text")) == sampled_rows


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["aaa", "", "b" * 20, "cc", "d", "eee"]}
    )
    for batch_size in (1, 2, 6):
        batches = table.to_batches(batch_size)
        assert [len(batch) for batch in rebatch_by_bytes(batches, "text", 10)] == [
            3,
            2,
            1,
        ]
        keys_per_batch = [
            set(batch["key"].to_pylist()) for batch in rebatch_by_key(batches, "key")
        ]
        assert sorted(key for batch_keys in keys_per_batch for key in batch_keys) == [
            1,
            2,
            3,
        ]


def test_task_code_unpickles_on_worker_without_package_installed(tmp_path):
    task_objects = [
        bpe._encode_words,
        embedding_dedup._Screen,
        suffix_dedup._classify_passages,
    ]
    pickled = cloudpickle.dumps([*task_objects, secret_scan.SecretModel])
    worker_script = "import pickle, sys; sys.modules['marquee'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script], input=pickled, cwd=tmp_path, check=True
    )


def test_cli_runs_query(spark, sample_dir, tmp_path):
    main(["nearest_embeddings", "--data", sample_dir, "--output", f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").filter("query_id = 0").count() == 10
