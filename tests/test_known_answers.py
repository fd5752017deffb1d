"""Small test cases with hand-computed expected results."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import assert_rows, frame, collect_tuples
from wayline.functions.geo import Point
from wayline.jobs.flight_sql import run_flight_sql
from wayline.plans import airlines, flights, hotels, places, quality, routes
from wayline.sources import schemas
from wayline.sources.tables import load_table


@pytest.fixture
def reports(spark):
    """Return a factory that builds a flights DataFrame from the given columns; other columns are null."""

    def build(columns: str, *rows: tuple):
        return frame(
            spark, schemas.FLIGHTS, [dict(zip(columns.split(), row)) for row in rows]
        )

    return build


@pytest.fixture
def entries(spark):
    """Return a factory that builds a places DataFrame from the given columns."""

    def build(columns: str, *rows: tuple):
        records = [
            {"place_id": n, **dict(zip(columns.split(), row))}
            for n, row in enumerate(rows)
        ]
        return frame(spark, schemas.PLACES, records)

    return build


def test_mean_taxi_time_counts_null_times_in_denominator(reports):
    flights_df = reports(
        "origin dest taxi_in taxi_out",
        ("A", "B", 4, 10),
        ("B", "A", 6, None),
        ("A", "C", 5, None),
        (None, "B", 9, 8),
    )
    expected = [(None, None), ("C", None), ("A", 3.0), ("B", 8.0)]
    assert_rows(flights.airport_taxi_time(flights_df), expected, ordered=True)
    assert ("A", 4.5) in collect_tuples(
        flights.airport_taxi_time(flights_df, timed_only=True)
    )


def test_airports_without_cancellations_are_excluded_by_default(spark, reports):
    airports_df = frame(
        spark, schemas.AIRPORTS, [("A", "Alder", "X"), ("B", "Birch", "Y")]
    )
    flights_df = reports("origin cancelled", ("A", 1), ("A", None), ("B", 0))
    assert_rows(
        flights.airport_cancellation_rate(flights_df, airports_df),
        [("Alder", "X", 0.5)],
    )
    assert (
        flights.airport_cancellation_rate(
            flights_df, airports_df, min_cancellations=0
        ).count()
        == 2
    )


def test_carriers_without_flights_handles_null_join_keys(spark, reports):
    carriers_df = frame(
        spark, schemas.CARRIERS, [("A", "Flies"), ("B", "Idle"), (None, "Codeless")]
    )
    unmatched_df = flights.carriers_without_flights(
        reports("unique_carrier", ("A",), (None,)), carriers_df
    )
    assert_rows(unmatched_df, [("Idle",), ("Codeless",)])


def test_route_carrier_counts_accepts_custom_route(spark, reports):
    carriers_df = frame(spark, schemas.CARRIERS, [("A", "Able"), ("B", "Baker")])
    flights_df = reports(
        "origin dest unique_carrier", *["XYB", "XYB", "XYA", "YXA", "YXA", "XYZ"]
    )
    counts_df = flights.route_carrier_counts(flights_df, carriers_df, "X", "Y")
    assert_rows(counts_df, [("Baker", 2), ("Able", 1)], ordered=True)


def test_least_squares_uses_one_point_per_departure_delay(reports):
    flights_df = reports(
        "dep_delay weather_delay", (0, 0), (0, 2), (1, 3), (2, 5), (-1, 90), (3, None)
    )
    assert_rows(flights.weather_delay_least_squares(flights_df), [(1.0, 2.0)])


def test_least_squares_returns_zero_coefficients_for_single_point(reports):
    flights_df = reports("dep_delay weather_delay", (58, 7), (21, None))
    assert collect_tuples(flights.weather_delay_least_squares(flights_df)) == [
        (0.0, 0.0)
    ]


def test_moving_average_weights_by_flight_count_and_skips_missing_dates(reports):
    flights_df = reports(
        "flight_year flight_month day_of_month dep_delay",
        (2024, 2, 28, 1),
        (2024, 2, 28, 3),
        (2024, 2, 29, 8),
        (2024, 2, 30, 1000),
        (2024, 6, 1, None),
        (2024, 9, 1, -2),
    )
    expected = [
        ("2024-02-28", 4.0),
        ("2024-02-29", 4.0),
        ("2024-06-01", 3.0),
        ("2024-09-01", -2.0),
    ]
    assert_rows(
        flights.departure_delay_moving_average(flights_df, radius=1),
        expected,
        ordered=True,
    )


def test_delay_propagation_does_not_pair_across_legs_with_null_delays(reports):
    common_values = ("T", 2024, 1, 1, 0)
    flights_df = reports(
        "tail_num flight_year flight_month day_of_month cancelled crs_dep_time dep_delay arr_delay",
        (*common_values, 600, 0, -1),
        (*common_values, 900, 5, 31),
        (*common_values, 900, 7, None),
        (*common_values, 1200, None, None),
        (*common_values, 1500, 40, 40),
    )
    assert_rows(routes.aircraft_delay_propagation(flights_df), [(-15, 1, 7.0)])


def test_invalid_flights_list_all_violated_rules(reports):
    flights_df = reports(
        "flight_year flight_month day_of_month tail_num dep_time",
        (2024, 2, 29, "T", 2400),
        *[(2023, 2, 29, "", 1260)] * 3,
    )
    invalid_df = quality.find_invalid_flights(flights_df).select(
        "copies", "broken_rules"
    )
    assert collect_tuples(invalid_df) == [
        (3, ["bad_date", "bad_clock", "missing_tail", "repeated_row"])
    ]


def test_flight_sql_runs_custom_statement_on_registered_views(spark, reports):
    carriers_df = frame(spark, schemas.CARRIERS, [("A", "Able")])
    airports_df = frame(spark, schemas.AIRPORTS, [("X", "Field", "Town")])
    statement = """
        SELECT description, city FROM airtraffic
        JOIN carriers ON code = unique_carrier JOIN airports ON iata = dest
    """
    flights_df = reports("unique_carrier dest", ("A", "X"))
    assert_rows(
        run_flight_sql(statement, flights_df, carriers_df, airports_df),
        [("Able", "Town")],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_arrival_delay_regression_matches_numpy(spark, data_dirs, tables):
    flights_df = load_table(spark, data_dirs[tables], "flights")
    columns = ["unique_carrier", *airlines.TAKE_OFF_FEATURES, "arr_delay"]
    complete_rows = collect_tuples(flights_df.select(*columns).dropna())
    expected = []
    for carrier in {row[0] for row in complete_rows}:
        data = np.array(
            [(1, *row[1:]) for row in complete_rows if row[0] == carrier], float
        )
        weights, _, rank, _ = np.linalg.lstsq(data[:, :4], data[:, 4])
        rmse = float(np.sqrt(np.mean((data[:, :4] @ weights - data[:, 4]) ** 2)))
        fit = [*weights.tolist(), rmse] if len(data) >= 30 and rank == 4 else [None] * 5
        expected.append((carrier, len(data), *fit))
    assert_rows(airlines.arrival_delay_regression(flights_df), expected)


def test_regression_is_null_for_small_or_rank_deficient_groups(reports):
    flights_df = reports(
        "unique_carrier dep_delay taxi_out distance arr_delay",
        *[("exact", n, n * n % 7, n % 5, 3 + 2 * n - n % 5) for n in range(30)],
        *[("short", n, n * n % 7, n % 5, n) for n in range(29)],
        *[("constant", n, n % 7, 733, n) for n in range(49)],
        *[("collinear", n, n % 7, 3 * n - n % 7 + 1, n % 4) for n in range(49)],
    )
    expected = [
        ("exact", 30, 3.0, 2.0, 0.0, -1.0, 0.0),
        *(
            (name, n, *[None] * 5)
            for name, n in [("short", 29), ("constant", 49), ("collinear", 49)]
        ),
    ]
    assert_rows(airlines.arrival_delay_regression(flights_df), expected)


def test_only_leading_and_inner_spaces_produce_empty_tokens(entries):
    places_df = entries(
        "place_name",
        ("Inn  inn Inn  ",),
        (" Inn",),
        ("",),
        ("   ",),
        (None,),
        ("a\tb",),
    )
    expected = [("", 3), ("Inn", 3), ("a\tb", 1), ("inn", 1)]
    assert_rows(places.place_name_word_counts(places_df), expected, ordered=True)


@pytest.mark.parametrize(
    ("codes", "expected"),
    [
        (["NA", "NA", "ZZ", "ZZ"], ("NA", "Dunes, Republic of", 2)),
        (["N", "N", "NA"], ("N", "", 2)),
        ([None, "", "NA"], ("", "", 2)),
    ],
)
def test_most_common_country_looks_up_name_by_exact_code(
    spark, entries, codes, expected
):
    lookup_df = frame(
        spark, schemas.COUNTRY_CODES, [("Dunes, Republic of", "NA"), ("Zed", "ZZ")]
    )
    places_df = entries("country_code", *((code,) for code in codes))
    assert_rows(places.most_common_country(places_df, lookup_df), [expected])


def test_hotel_search_radius_defaults_to_10_km(entries):
    # 10 km corresponds to 0.089932 degrees along a great circle.
    places_df = entries(
        "place_name latitude longitude",
        ("Hotel In", 0.08993, 0.0),
        ("Hotel In", 0.08993, 0.0),
        ("aparthOTEL", 0.0, -0.08993),
        ("Hotel Out", 0.08994, 0.0),
        ("Inn", 0.0, 0.0),
    )
    assert_rows(hotels.hotels_within_radius(places_df, Point(0, 0)), [(2,)])
