"""Tests for physical plan properties that determine how the queries scale."""

from __future__ import annotations

import re

import pytest

from tests.support import final_plan
from wayline.queries.catalog import QUERIES
from wayline.session import scoped_settings
from wayline.storage import output


@pytest.fixture
def plan_of(spark, data_dirs, monkeypatch):
    """Yield a function that runs a query and returns the plans of its intermediate writes and result."""
    plans, original_write = [], output._write

    def record_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    def collect_plans(name):
        result_plan = final_plan(QUERIES[name](spark, data_dirs["sample"]))
        return "\n".join([*plans, result_plan])

    monkeypatch.setattr(output, "_write", record_and_write)
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield collect_plans


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("median_distance", "flights", "distance"),
        ("carrier_delay_p95", "flights", "carrier_delay"),
        ("airport_taxi_time", "flights", "origin dest taxi_in taxi_out"),
        ("airport_cancellation_rate", "flights", "origin cancelled"),
        ("approx_flight_percentiles", "flights", "origin distance carrier_delay"),
        ("approx_frequent_place_words", "places", "place_name"),
        ("unlisted_codes", "flights", "unique_carrier origin dest"),
        ("user_degrees", "social_links", "first_user_id second_user_id"),
        ("subscriber_evaluation", "players", "friend_count lifetime paid_subscriber"),
        ("subscriber_roc_curve", "players", "friend_count lifetime paid_subscriber"),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(plan_of, name, table, columns):
    (scan,) = find_file_scans(plan_of(name), table)
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns.split()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("security_cancellations", "EqualTo(cancellation_code,D)"),
        ("longest_weather_delay", "LessThanOrEqual(flight_month,3)"),
        ("route_carrier_counts", "EqualTo(origin,LAS)"),
        ("country_elevations", "EqualTo(country_code,FI)"),
        ("hotels_within_radius", "GreaterThanOrEqual(longitude,-122.5"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_top_k_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("country_top_words"))


def test_top_k_aggregates_ties_before_window(plan_of):
    plan_nodes = re.findall(
        r"Window |partial_count|FileScan", plan_of("worst_weather_delays")
    )
    assert "Window " in plan_nodes
    assert ("Window ", "FileScan") not in zip(plan_nodes, plan_nodes[1:])


def test_nearest_airport_query_shuffles_once(plan_of):
    assert plan_of("nearest_airport_to_hotels").count("Exchange") == 1


def test_pagerank_iteration_shuffles_one_value_per_message(plan_of):
    aggregates = re.findall(
        r"keys=\[dst#\w+\], functions=\[(partial_.*?)\]", plan_of("airport_pagerank")
    )
    assert aggregates and all(
        functions.count("partial_") == 1 for functions in aggregates
    )


@pytest.mark.parametrize(
    "name", ["hotels_near_towns", "hotels_near_airports", "nearest_airport_to_hotels"]
)
def test_spatial_queries_use_equi_joins(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize("name", ["subscriber_predict", "player_train_test_split"])
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)
