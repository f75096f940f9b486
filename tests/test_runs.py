"""End-to-end tests for pipeline runs and the CLI."""

import json
import logging
import subprocess
import sys
from pathlib import Path

import pytest

from marquee.cli import main
from marquee.operators.content import recommend_content
from marquee.operators.profiling import user_segments
from tests.support import group_movies_by_user

QUICK_FIT_ARGS = ["--rank", "3", "--max-iter", "2"]


def _run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def _read_json_output(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def _assert_valid_recommendations(recs_df, ratings_df) -> None:
    recs_by_user = group_movies_by_user(recs_df)
    warm_user_ids = [
        row.user_id for row in user_segments(ratings_df).filter("NOT is_cold").collect()
    ]
    assert all(
        len(movies) == len(set(movies)) <= 10 for movies in recs_by_user.values()
    )
    assert recs_df.join(ratings_df, ["user_id", "movie_id"]).isEmpty()
    assert len(recs_by_user.keys() & warm_user_ids) >= 0.9 * len(warm_user_ids)


def test_restart_can_skip_only_completed_stages(awkward_dir, tmp_path, capsys):
    run_args = ["run", "--data", awkward_dir, "--workspace", tmp_path, *QUICK_FIT_ARGS]
    assert _run_cli(*run_args, "--skip-training") == 1
    assert _run_cli(*run_args, "--skip-staging") == 1
    assert not list(tmp_path.iterdir())

    assert _run_cli(*run_args, "--hybrid") == 0
    published_files = sorted(tmp_path.glob("published/*/part-*"))
    assert _run_cli(*run_args, "--skip-staging", "--skip-training") == 0
    first_summary, second_summary = _read_json_output(capsys)
    assert first_summary == second_summary and first_summary["n_users"] > 0
    assert sorted(tmp_path.glob("published/*/part-*")) == published_files

    assert _run_cli("check", "--deliveries", tmp_path / "deliveries") == 0
    assert sum(row["ready"] for row in _read_json_output(capsys)) == 3
    merge_args = ["--data", awkward_dir, "--deliveries", tmp_path / "deliveries"]
    merge_args += ["--table", tmp_path / "catalog"]
    assert _run_cli("merge-catalog", *merge_args) == 0
    assert len(_read_json_output(capsys)) == 3


def test_invalid_input_fails_before_writing_output(awkward_dir, empty_dir, tmp_path):
    for command in ("train", "republish"):
        assert (
            _run_cli(
                command, "--data", awkward_dir, "--output", tmp_path, "--alpha", 1.5
            )
            == 1
        )
    assert _run_cli("train", "--data", empty_dir, "--output", tmp_path) == 1
    assert not list(tmp_path.iterdir())


def test_failure_sets_nonzero_exit_code(tmp_path):
    command = [
        sys.executable,
        "-m",
        "marquee",
        "train",
        "--data",
        tmp_path,
        "--output",
        tmp_path,
    ]
    spark_args = ["--master", "local[1]", "--conf", "spark.ui.enabled=false"]
    result = subprocess.run(
        [*command, *spark_args],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        timeout=120,
    )
    assert result.returncode == 1
    assert b"No ratings.csv or ratings.dat" in result.stderr
