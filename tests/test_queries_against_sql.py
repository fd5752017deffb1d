"""Compare every query expressible in SQL with its DuckDB reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.support import assert_rows, run_duckdb, collect_tuples
from wayline.queries import load_duckdb_sql
from wayline.queries.catalog import QUERIES

SQL_QUERY_NAMES = sorted(
    entry.name.removesuffix(".sql")
    for entry in files("wayline.queries").joinpath("sql").iterdir()
    if entry.is_file()
)
ORDERED_QUERIES = {
    "flights_per_aircraft",
    "route_carrier_counts",
    "airport_taxi_time",
    "airport_cancellation_rate",
    "departure_delay_moving_average",
    "place_name_word_counts",
}
# Row counts on empty input for queries without reference SQL. Zero counts are omitted.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_flight_percentiles": 1,
    "late_arrival_quality": 1,
    "social_graph_report": 1,
    "subscriber_model_tuning": 6,
    "subscriber_prediction_quality": 1,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Submit this module's selected queries to a thread pool up front, since each mostly waits."""

    def run_query(name: str, tables: str):
        result_df = QUERIES[name](spark.newSession(), data_dirs[tables])
        return result_df.columns, collect_tuples(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    expected_columns, expected_rows = run_duckdb(
        load_duckdb_sql(name), data_dirs[tables]
    )
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert expected_rows or tables == "empty"
    assert_rows(rows, expected_rows, ordered=name in ORDERED_QUERIES)
