"""Scratch tables on the cluster's shared storage.

Iterative algorithms and reused subplans write scratch tables to truncate their lineage. Unlike
cached blocks, these tables survive executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from wayline.session import choose_partition_count
from wayline.storage.files import OwnedFolder, join_path
from wayline.storage.output import WrittenTable, create_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scratch_scope: ContextVar[list[OwnedFolder]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_or_create_run_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _run_folders_lock:
        if app_id not in _run_folders:
            path = join_path(shared_folder(spark), f"wayline-{uuid.uuid4().hex}")
            OwnedFolder(spark, path).remove_at_exit()
            _run_folders[app_id] = path
        return _run_folders[app_id]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return join_path(_get_or_create_run_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class ScratchTable(WrittenTable):
    """A temporary table that its owner can delete before the application exits."""

    folder: OwnedFolder

    def discard(self) -> None:
        """Delete the table's files. Plans that read the table must not run afterwards."""
        self.folder.remove()


def materialize(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Write ``df`` to a scratch table, collecting the aggregate ``metrics`` during the write."""
    spark = df.sparkSession
    folder = OwnedFolder(spark, scratch_folder(spark, "table"))
    _scratch_scope.get([]).append(folder)
    table = create_table(df, folder.path, **metrics)
    return ScratchTable(spark, table.path, table.schema, table.metrics, folder)


def materialize_for_fan_out(df: DataFrame, uses_per_row: int) -> ScratchTable:
    """Materialize ``df`` for a downstream step that processes each row many times.

    Spark sizes tasks by input bytes, so a small table with a high fan-out is repartitioned and
    rewritten into enough files to use the available cores.
    """
    spark = df.sparkSession
    table = materialize(df)
    num_cores = spark.sparkContext.defaultParallelism
    target_file_count = min(
        num_cores, choose_partition_count(spark, table.rows * uses_per_row)
    )
    if len(table.frame.inputFiles()) * 2 > target_file_count:
        return table
    repartitioned_table = materialize(table.frame.repartition(target_file_count))
    table.discard()
    return repartitioned_table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables materialized in a block or decorated function when it exits.

    Use this when the final result is written elsewhere. It prevents long-running applications,
    such as streaming jobs, from filling up shared storage.
    """
    folders: list[OwnedFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()
