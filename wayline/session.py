"""SparkSession helpers for configuration, partition sizing and concurrent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single loop iteration generates more classes than the default codegen cache holds (100).
    "spark.sql.codegen.cache.maxEntries": "1000",
}

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_CONCURRENT_ACTIONS = 6


def build_session(
    app_name: str = "wayline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults; ``master`` falls back to spark-submit's."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def child_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` to that session only."""
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            child.conf.set(key, value)
    return child


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for iterative jobs and streaming state, which AQE cannot size.

    Use one partition per core once there are enough rows to justify the task overhead. Large
    inputs get additional partitions so that each one fits in memory.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently to avoid idle executors during a job's final stage."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
