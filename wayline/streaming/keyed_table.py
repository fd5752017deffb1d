"""A merge-on-read Parquet table that supports streaming upserts by key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wayline.operators.upsert import latest_per_key
from wayline.storage.files import (
    OwnedFolder,
    exists,
    is_complete,
    join_path,
    list_names,
    mark_complete,
)

BATCH_ID_COLUMN = "batch_id"
CHANGES, SNAPSHOTS = "changes", "snapshots"


class KeyedTable:
    """A table with one current row per key, stored as periodic snapshots plus a changelog.

    Each batch writes only its changed rows, to a directory named after its batch ID. Write cost
    therefore scales with batch size rather than table size, and a batch replayed after a failure
    overwrites its previous attempt. The current row for a key is the one with the highest ``order``
    values, which by default is the row from the latest batch.

    An instance deletes the directories it wrote once they are superseded. Directories from earlier
    runs are retained; use :func:`list_superseded_folders` to find them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (BATCH_ID_COLUMN,),
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, {BATCH_ID_COLUMN} bigint"
        self._keys = keys
        self._order = order
        self._snapshot_every = snapshot_every
        self._written: list[tuple[int, OwnedFolder]] = []

    def fold(self, df: DataFrame) -> DataFrame:
        """Merge the stored rows into one current row per key."""
        return latest_per_key(df, self._keys, self._order)

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the current row per key, considering only batch IDs less than ``before``."""
        return self.fold(self._history(before)).drop(BATCH_ID_COLUMN)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``changes_df``, which must have at most one row per key, and read it back."""
        self._write(changes_df, CHANGES, batch_id)
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            # Exclude the current batch from the snapshot because it may still be replayed.
            snapshot_df = self.fold(self._history(batch_id))
            self._write(snapshot_df, SNAPSHOTS, batch_id - 1)
            # Retain the previous snapshot and its changes for in-flight readers.
            self._drop_written(before=batch_id - 1 - self._snapshot_every)
        return self._read_folders([_batch_folder(self._path, CHANGES, batch_id)]).drop(
            BATCH_ID_COLUMN
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _history(self, before: float) -> DataFrame:
        snapshot_id = max(
            _list_complete_batches(self._spark, self._path, SNAPSHOTS, -1, before),
            default=-1,
        )
        change_batch_ids = _list_complete_batches(
            self._spark, self._path, CHANGES, snapshot_id, before
        )
        folders = [
            _batch_folder(self._path, CHANGES, batch_id)
            for batch_id in change_batch_ids
        ]
        if snapshot_id >= 0:
            folders.append(_batch_folder(self._path, SNAPSHOTS, snapshot_id))
        return self._read_folders(folders)

    def _write(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        folder = _batch_folder(self._path, subdir, batch_id)
        if not exists(self._spark, folder):
            self._written.append((batch_id, OwnedFolder(self._spark, folder)))
        df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint")).write.mode(
            "overwrite"
        ).parquet(folder)
        mark_complete(self._spark, folder)

    def _drop_written(self, before: int) -> None:
        for batch_id, folder in self._written:
            if batch_id < before:
                folder.remove()
        self._written = [entry for entry in self._written if entry[0] >= before]


class CountTable(KeyedTable):
    """A ``count`` per key, updated by write-only deltas. Keys that sum to 0 are dropped."""

    def fold(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._keys)
            .agg(F.sum("count").alias("count"))
            .filter("count != 0")
        )


def list_superseded_folders(spark: SparkSession, job_folder: str) -> list[str]:
    """List a job's keyed table directories that are safe to delete, even while the job is running.

    These are the directories superseded by the second most recent snapshot, which is itself
    retained for in-flight readers.
    """
    superseded_folders = []
    for table_path in (
        join_path(job_folder, name) for name in list_names(spark, job_folder)
    ):
        for retained_snapshot_id in _list_complete_batches(
            spark, table_path, SNAPSHOTS, -1, math.inf
        )[-2:-1]:
            for subdir, before in (
                (CHANGES, retained_snapshot_id + 1),
                (SNAPSHOTS, retained_snapshot_id),
            ):
                superseded_folders += [
                    _batch_folder(table_path, subdir, batch_id)
                    for batch_id in _list_complete_batches(
                        spark, table_path, subdir, -1, before
                    )
                ]
    return superseded_folders


def _batch_folder(table_path: str, subdir: str, batch_id: int) -> str:
    return join_path(table_path, subdir, f"{batch_id:010d}")


def _list_complete_batches(
    spark: SparkSession, table_path: str, subdir: str, after: int, before: float
) -> list[int]:
    names = list_names(spark, join_path(table_path, subdir))
    batch_ids = (
        int(name) for name in names if name.isdigit() and after < int(name) < before
    )
    return [
        batch_id
        for batch_id in batch_ids
        if is_complete(spark, _batch_folder(table_path, subdir, batch_id))
    ]
