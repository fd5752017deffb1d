"""Tests for scratch storage, versioned output and keyed tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, frame
from wayline.session import child_session, choose_partition_count, scoped_settings
from wayline.storage.files import OwnedFolder, require_disjoint_paths
from wayline.storage.scratch import materialize, scratch_scope, shared_folder
from wayline.storage.versions import VersionStore
from wayline.streaming.keyed_table import (
    CountTable,
    KeyedTable,
    list_superseded_folders,
)

PARTITIONS = "spark.sql.shuffle.partitions"


def test_scratch_tables_persist_in_checkpoint_dir_until_discarded(spark):
    table = materialize(spark.range(5), total=F.sum("id"))
    assert (table.rows, table.metrics["total"], table.frame.count()) == (5, 10, 5)
    assert Path(table.path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    table.discard()
    assert not Path(table.path).exists()


def test_scratch_scope_discards_only_its_own_tables(spark):
    outer = materialize(spark.range(1))
    with scratch_scope():
        inner = materialize(spark.range(1))
    assert (Path(outer.path).exists(), Path(inner.path).exists()) == (True, False)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert shared_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_overlapping_input_and_output_paths_are_rejected(spark, tmp_path):
    require_disjoint_paths(spark, f"{tmp_path}/data-out", f"{tmp_path}/data")
    for output_path in (
        f"file:{tmp_path}/data/",
        str(tmp_path),
        f"{tmp_path}/data/out",
    ):
        with pytest.raises(ValueError):
            require_disjoint_paths(spark, output_path, f"{tmp_path}/data")


def test_latest_ignores_uncommitted_versions(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    assert store.latest() is None
    with store.draft() as first_path:
        spark.range(1).write.parquet(f"{first_path}/table")
    with pytest.raises(KeyboardInterrupt), store.draft() as interrupted_path:
        spark.range(2).write.parquet(f"{interrupted_path}/table")
        raise KeyboardInterrupt
    assert store.latest() == first_path
    with store.draft() as third_path:
        assert third_path != interrupted_path
    assert store.latest() == third_path


def test_drop_superseded_removes_only_versions_from_current_run(spark, tmp_path):
    with VersionStore(spark, str(tmp_path)).draft():
        pass
    current_store = VersionStore(spark, str(tmp_path))
    for _ in range(3):
        with current_store.draft():
            pass
    current_store.drop_superseded()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v000001", "v000004"]


def test_keyed_table_compacts_changes_and_handles_replayed_batches(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    assert table.read().isEmpty()
    expected = {}
    for batch_id in range(7):
        changes = {None: batch_id, f"k{batch_id % 4}": batch_id * 10}
        if batch_id in (3, 4):
            table.upsert(frame(spark, schema, [("first attempt", -1)]), batch_id)
            assert_rows(table.read(before=batch_id), expected.items())
        table.upsert(frame(spark, schema, changes.items()), batch_id)
        expected |= changes
    assert_rows(table.read(), expected.items())
    assert len(list((tmp_path / "changes").iterdir())) < 7


def test_counts_accumulate_across_restarts_and_superseded_folders_are_listed(
    spark, tmp_path
):
    schema = "key string, count bigint"
    for batch_id in range(7):
        table = CountTable(
            spark, str(tmp_path / "counts"), schema, ["key"], snapshot_every=2
        )
        table.upsert(
            frame(spark, schema, [("grows", 2), ("cancels", batch_id - 3)]), batch_id
        )
    assert_rows(table.read(), [("grows", 14)])

    superseded = [f"changes/{n:010d}" for n in range(4)] + [f"snapshots/{1:010d}"]
    assert list_superseded_folders(spark, str(tmp_path)) == [
        str(tmp_path / "counts" / name) for name in superseded
    ]
    assert not any(
        name in path for name in superseded for path in table.read().inputFiles()
    )


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1), 0)
    table.upsert(spark.range(5), 1)
    max((tmp_path / "changes").iterdir()).joinpath("_SUCCESS").unlink()
    assert_rows(table.read(), [(0,)])


def test_settings_do_not_leak_into_parent_session(spark):
    original_conf = spark.conf.getAll
    with scoped_settings(
        spark, {PARTITIONS: "3", "spark.sql.files.maxRecordsPerFile": "9"}
    ):
        child = child_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert (
        child.conf.get(PARTITIONS),
        child.conf.get("spark.sql.adaptive.enabled"),
    ) == ("3", "false")
    assert spark.conf.getAll == original_conf


def test_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        choose_partition_count(spark, rows) for rows in (0, 100_000 * cores, 10**12)
    ] == [1, cores, 500_000]
