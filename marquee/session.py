"""SparkSession setup and helpers for sizing stages and running jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def create_spark_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session for the CLI. Options not set here come from spark-submit."""
    builder = SparkSession.builder.appName("marquee").config(map=conf or {})
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a CPU-bound stage, where data size is a poor guide to cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 4
) -> list[Any]:
    """Run independent actions in a thread pool and return their results in input order.

    The actions inherit the caller's job group, so cancelling the group cancels them too. The first
    failure is re-raised, and any actions that have not started by then are cancelled.
    """
    inherit_properties = inheritable_thread_target(spark)
    calls = [
        partial(copy_context().run, inherit_properties(action)) for action in actions
    ]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda call: call(), calls))
