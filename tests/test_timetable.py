"""Compare earliest arrivals, connections and rebookings with brute-force and SQL references."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest

from tests.support import (
    assert_rows,
    frame,
    run_duckdb,
    shuffle_metrics,
    write_data_dir,
)
from wayline.plans.timetable import earliest_arrivals
from wayline.queries import load_duckdb_sql
from wayline.queries.catalog import QUERIES
from wayline.sources import schemas
from wayline.storage import output
from wayline.storage.scratch import materialize


def random_flights(count: int, num_airports: int) -> list[dict]:
    rng = random.Random(count)
    codes = ["LAS", *(f"A{n}" for n in range(num_airports))]
    return [
        {
            "flight_year": rng.choice([1, *[2024] * 30, 9999]),
            "flight_month": 1,
            "day_of_month": rng.randint(1, 9),
            "crs_dep_time": rng.choice([0, 145, 600, 745, 930, 2315, 2400]),
            "crs_elapsed_time": rng.choice([0, 60, 60, 61, 165, 3000]),
            "origin": rng.choice(codes),
            "dest": rng.choice(codes),
            "cancelled": rng.choice([0, 0, 0, 0, 1, None]),
        }
        for _ in range(count)
    ]


def brute_force_earliest_arrivals(flights: list[dict]):
    legs, start_dates = [], set()
    for flight in (
        row for row in flights if row["cancelled"] == 0 and row["crs_elapsed_time"] > 0
    ):
        day = date(
            flight["flight_year"], flight["flight_month"], flight["day_of_month"]
        )
        hours, minutes = divmod(flight["crs_dep_time"], 100)
        departure = day.toordinal() * 1440 + hours * 60 + minutes
        legs.append(
            (
                flight["origin"],
                flight["dest"],
                departure,
                departure + flight["crs_elapsed_time"],
            )
        )
        start_dates |= {day} if flight["origin"] == "LAS" else set()
    for start_date in start_dates:
        midnight = start_date.toordinal() * 1440
        best = {"LAS": (midnight - 45, 0)}
        for leg_count in range(1, 30):
            previous_best = dict(best)
            for origin, dest, departure, arrival in legs:
                if (
                    origin in previous_best
                    and previous_best[origin][0] + 45 <= departure
                ):
                    best[dest] = min(best.get(dest, (math.inf,)), (arrival, leg_count))
        yield from (
            (str(start_date), code, time - midnight, n)
            for code, (time, n) in best.items()
            if n
        )


@pytest.mark.parametrize(("count", "airports"), [(300, 25), (900, 8)])
def test_earliest_arrivals_and_min_leg_counts_match_brute_force(spark, count, airports):
    flights = random_flights(count, airports)
    invalid = [
        {**flights[0], "day_of_month": 32},
        {**flights[1], "crs_dep_time": 1260},
        {},
    ]
    assert_rows(
        earliest_arrivals(frame(spark, schemas.FLIGHTS, flights + invalid)),
        brute_force_earliest_arrivals(flights),
    )


def test_connections_match_sql_and_shuffle_few_rows_per_flight(
    spark, tmp_path, shuffles_by_table
):
    rng = random.Random(7)
    flights = [
        {
            **flight,
            "unique_carrier": rng.choice(["AA", "BB"]),
            "flight_num": 1,
            "crs_dep_time": rng.randrange(24) * 100 + rng.randrange(60),
            "dep_delay": rng.randint(-20, 90),
            "arr_delay": rng.randint(-20, 200),
        }
        for flight in random_flights(4000, 2)
    ]
    flights += [
        {**flight, "flight_num": rng.choice([1, 2])} for flight in flights[:400]
    ]
    data_dir = write_data_dir(tmp_path, {"flights": flights})
    result_df = materialize(QUERIES["missed_connections"](spark, data_dir)).frame
    expected_columns, expected_rows = run_duckdb(
        load_duckdb_sql("missed_connections"), data_dir
    )
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)
    assert sum(
        rows_written for table in shuffles_by_table for rows_written, _ in table
    ) < 4 * len(flights)


def make_flight(day: int, dep_time: int, route: str = "AB", **overrides) -> dict:
    return {
        "flight_year": 2024,
        "flight_month": 1,
        "day_of_month": day,
        "crs_dep_time": dep_time,
        "unique_carrier": "AA",
        "flight_num": 1,
        "origin": route[0],
        "dest": route[1],
        "crs_elapsed_time": 60,
        "dep_delay": 0,
        "arr_delay": 0,
        "cancelled": 0,
        **overrides,
    }


def hourly_flights() -> list[dict]:
    return [
        make_flight(day, 100 * n, route)
        for day in range(1, 21)
        for n in range(24)
        for route in ("AB", "BC")
    ]


def assert_matches_sql(
    spark, base_dir, query_name: str, flights: list[dict]
) -> list[tuple]:
    data_dir = write_data_dir(base_dir, {"flights": flights})
    result_df = materialize(QUERIES[query_name](spark, data_dir)).frame
    expected_columns, expected_rows = run_duckdb(load_duckdb_sql(query_name), data_dir)
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)
    return expected_rows


@pytest.fixture
def shuffles(monkeypatch):
    """Collect the row count and uncompressed byte size of every shuffle in a table write."""
    metrics, original_write = [], output._write

    def measure_and_write(df, *args):
        metrics.extend(shuffle_metrics(df, "shuffleRecordsWritten", "dataSize"))
        return original_write(df, *args)

    monkeypatch.setattr(output, "_write", measure_and_write)
    return metrics


def test_connections_distinguish_2400_from_0000_and_deduplicate_revisions(
    spark, tmp_path
):
    midnight_flights = [make_flight(1, 2400), make_flight(1, 2400), make_flight(2, 0)]
    revised = [
        make_flight(2, 10, crs_elapsed_time=1, arr_delay=2**31 - 1),
        make_flight(2, 10),
    ]
    onward = [
        make_flight(2, 200, "BC"),
        make_flight(2, 200, "BC", dep_delay=-(2**31)),
        make_flight(2, 200, "BA"),
    ]
    incomplete = [
        {**make_flight(2, 5), name: None}
        for name in make_flight(2, 5)
        if name != "cancelled"
    ]
    flights = [
        *midnight_flights,
        *revised,
        *onward,
        *incomplete,
        make_flight(32, 5),
        make_flight(2, 60),
        {},
    ]
    assert assert_matches_sql(spark, tmp_path, "missed_connections", flights) == [
        ("B", "AA", 3, 1)
    ]


def test_connections_shuffle_narrow_rows(spark, tmp_path, shuffles):
    flights = hourly_flights()
    assert_matches_sql(spark, tmp_path, "missed_connections", flights)
    assert sum(size for _, size in shuffles) < 320 * len(flights)


def test_rebooking_shuffles_most_reports_once(spark, tmp_path, shuffles):
    flights = [
        {**flight, "cancelled": int(n % 45 == 0)}
        for n, flight in enumerate(hourly_flights())
    ]
    assert_matches_sql(spark, tmp_path, "cancelled_flight_rebooking", flights)
    assert sum(rows for rows, _ in shuffles) < 1.3 * len(flights)


def test_rebooking_deduplicates_hot_key_before_shuffle(
    spark, tmp_path, shuffles, beyond_broadcast
):
    flights = [
        make_flight(1, 900, cancelled=1),
        *[make_flight(1, 1000)] * 2000,
        make_flight(1, 900, "BC", cancelled=1),
    ]
    assert_matches_sql(spark, tmp_path, "cancelled_flight_rebooking", flights)
    assert max(rows for rows, _ in shuffles) < 20


def test_rebooking_matches_sql_across_day_boundaries(spark, tmp_path):
    flights = []
    for day in range(1, 31):
        for route, cancelled in (("AB", 0), ("BC", 1)):
            flights.append(make_flight(day, 2400, route, cancelled=cancelled))
            flights.append(make_flight(day + 1, 0, route, cancelled=1 - cancelled))
            flights += [make_flight(day + 1, dep_time, route) for dep_time in (5, 6)]
    rows = assert_matches_sql(spark, tmp_path, "cancelled_flight_rebooking", flights)
    assert [row[-1] for row in rows] == [5] * 60


@pytest.mark.parametrize("crowd", [0, 1500])
def test_rebooking_matches_sql_with_ties_revisions_and_invalid_rows(
    spark, tmp_path, beyond_broadcast, crowd
):
    rng = random.Random(3)
    hot_key = {"origin": "LAS", "dest": "A0", "flight_year": 2024, "flight_month": 2}
    flights = [
        {
            **flight,
            "flight_month": rng.choice([1, 2, 3, 9]),
            "unique_carrier": rng.choice(["AA", "aa", "B", "", None]),
            "flight_num": rng.choice([1, 2, 10, None]),
            **(hot_key if n < crowd else {}),
        }
        for n, flight in enumerate(random_flights(5000, 2))
    ]
    flights += [
        {**flight, "cancelled": rng.choice([0, 0, 2])} for flight in flights[::4]
    ]
    flights += [
        make_flight(32, 900, cancelled=1),
        make_flight(1, 960, cancelled=1),
        make_flight(1, 900, cancelled=-1),
        {},
    ]
    assert_matches_sql(spark, tmp_path, "cancelled_flight_rebooking", flights)
