"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wayline.sources import schemas

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _to_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession,
    columns: Mapping[str, str] | str,
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    return spark.createDataFrame(
        _to_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def write_parquet(
    path: Path, table_name: str, rows: Iterable[Mapping | Sequence]
) -> str:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schemas.TABLES[table_name], rows), path)
    return str(path)


def write_data_dir(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in schemas.TABLES:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write a text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def run_duckdb(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        relation = connection.sql(statement)
        return list(relation.columns), relation.fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as plain tuples."""
    return [tuple(row) for row in df.collect()]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{round(value, 6) + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
    return exact, rounded


def assert_rows(
    actual: DataFrame | list, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order unless ``ordered`` is set."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_row_counts(df: DataFrame) -> list[tuple[int, int]]:
    """Execute ``df`` and return the number of records written and read for each shuffle."""
    return shuffle_metrics(df, "shuffleRecordsWritten", "recordsRead")


def shuffle_metrics(df: DataFrame, *metric_names: str) -> list[tuple[int, ...]]:
    """Execute ``df`` and return the requested metrics for each shuffle."""
    df.collect()
    metrics_by_node = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            if node.id() in metrics_by_node:
                continue
            metrics = (node.metrics().apply(name) for name in metric_names)
            metrics_by_node[node.id()] = tuple(metric.value() for metric in metrics)
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type == "InMemoryTableScanExec":
            stack.append(node.relation().cachedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return list(metrics_by_node.values())
