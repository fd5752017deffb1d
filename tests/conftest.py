from __future__ import annotations

import pytest

from tests.awkward_tables import build_edge_case_tables
from tests.support import sample_data_dir, shuffle_row_counts, write_data_dir
from wayline.operators import joins
from wayline.session import build_session, scoped_settings
from wayline.storage import output


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wayline-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class _LazyDataDirs(dict):
    """Resolves the sample data directory lazily, only when a test requests it."""

    def __missing__(self, kind):
        return {"sample": sample_data_dir("sf0.01")}[kind]


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data directories keyed by kind: sample, edge-case (``awkward``) and empty tables."""
    return _LazyDataDirs(
        awkward=write_data_dir(
            tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
        ),
        empty=write_data_dir(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def beyond_broadcast(spark, monkeypatch):
    """Simulate large tables by disabling auto-broadcast joins and lowering the hot-key threshold to 20 rows."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr("wayline.session.MIN_ROWS_PER_TASK", 50)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffles_by_table(monkeypatch):
    """Record the shuffle write and read row counts for each output table."""
    shuffle_counts, original_write = [], output._write

    def count_and_write(df, *args):
        shuffle_counts.append(shuffle_row_counts(df))
        return original_write(df, *args)

    monkeypatch.setattr(output, "_write", count_and_write)
    return shuffle_counts
