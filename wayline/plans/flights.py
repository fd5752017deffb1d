"""The eleven standard air traffic queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide, when

from wayline.functions.rows import explode_rows
from wayline.operators.moving_average import centered_moving_average, daily_totals
from wayline.operators.percentiles import exact_percentiles
from wayline.operators.ranking import count_by
from wayline.operators.regression import binned_least_squares

FLIGHT_MONTH = ("flight_year", "flight_month")
FLIGHT_DATE = (*FLIGHT_MONTH, "day_of_month")

# Cancellation codes by cause, and the delay causes that have a ``<cause>_delay`` column in minutes.
CANCELLATION_CODES = {"carrier": "A", "weather": "B", "nas": "C", "security": "D"}
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

LAST_WINTER_MONTH = 3
SMOOTHING_DAYS = 5

MEDIAN_DISTANCE = {"median_distance": ("distance", 0.5)}
P95_CARRIER_DELAY = {"p95_carrier_delay": ("carrier_delay", 0.95)}


def is_cancelled() -> Column:
    """Return whether a flight was cancelled; a null flag does not count as a cancellation."""
    return col("cancelled") != 0


def is_route(origin: str, dest: str) -> Column:
    """Return whether a flight goes from ``origin`` to ``dest``."""
    return (col("origin") == origin) & (col("dest") == dest)


def traffic_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``flights`` and ``cancellations``."""
    return [
        count("*").alias("flights"),
        count_if(is_cancelled()).alias("cancellations"),
    ]


def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Count flights per ``tail_num``, including null and empty values, in descending order."""
    return count_by(flights, "tail_num")


def security_cancellations(flights: DataFrame) -> DataFrame:
    """Return ``flight_num`` and ``dest`` for flights with the security cancellation code."""
    has_security_code = col("cancellation_code") == CANCELLATION_CODES["security"]
    return flights.filter(has_security_code).select("flight_num", "dest")


def longest_weather_delay(
    flights: DataFrame, last_month: int = LAST_WINTER_MONTH
) -> DataFrame:
    """Return ``max_weather_delay`` from January through ``last_month``, across all years."""
    flights_in_period = flights.filter(col("flight_month") <= last_month)
    return flights_in_period.agg(F.max("weather_delay").alias("max_weather_delay"))


def carriers_without_flights(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the ``description`` of each carrier row whose code is null or matches no flight."""
    active_codes = flights.select(col("unique_carrier").alias("code")).distinct()
    return carriers.join(active_codes, "code", "left_anti").select("description")


def route_carrier_counts(
    flights: DataFrame, carriers: DataFrame, origin: str = "LAS", dest: str = "JFK"
) -> DataFrame:
    """Return ``description`` and flight count ``num`` per carrier row on a route, highest first."""
    counts = (
        flights.filter(is_route(origin, dest))
        .groupBy(col("unique_carrier").alias("code"))
        .agg(count("*").alias("num"))
    )
    counts_with_names = carriers.join(counts, "code").select("description", "num")
    return counts_with_names.orderBy(desc("num"), "description")


def airport_taxi_time(flights: DataFrame, timed_only: bool = False) -> DataFrame:
    """Return the mean ``taxi`` minutes per ``airport`` over all its movements, shortest first.

    These reports attribute ``taxi_in`` to the origin and ``taxi_out`` to the destination. Null taxi
    times count in the denominator unless ``timed_only`` is set. The mean is null for a null airport.
    """
    movements = flights.select(
        explode_rows(
            {"airport": col("origin"), "minutes": col("taxi_in")},
            {"airport": col("dest"), "minutes": col("taxi_out")},
        )
    )
    denominator = count("minutes" if timed_only else "*")
    mean = when(col("airport").isNotNull(), try_divide(F.sum("minutes"), denominator))
    return (
        movements.groupBy("airport").agg(mean.alias("taxi")).orderBy("taxi", "airport")
    )


def median_distance(flights: DataFrame) -> DataFrame:
    """Return the exact ``median_distance``."""
    return exact_percentiles(flights, MEDIAN_DISTANCE)


def carrier_delay_p95(flights: DataFrame) -> DataFrame:
    """Return ``p95_carrier_delay``, the exact 95th percentile of non-null carrier delays."""
    return exact_percentiles(flights, P95_CARRIER_DELAY)


def airport_cancellation_rate(
    flights: DataFrame, airports: DataFrame, min_cancellations: int = 1
) -> DataFrame:
    """Rank ``airports`` with at least ``min_cancellations`` by departure cancellation rate.

    Returns ``airport``, ``city`` and ``percentage``, which is a fraction from 0 to 1.
    """
    departures = flights.groupBy(col("origin").alias("iata")).agg(*traffic_aggregates())
    return (
        airports.select("iata", "airport", "city")
        .distinct()
        .join(departures.filter(col("cancellations") >= min_cancellations), "iata")
        .select(
            "airport",
            "city",
            (col("cancellations") / col("flights")).alias("percentage"),
        )
        .orderBy(desc("percentage"), desc("airport"), desc("city"))
    )


def fit_weather_delay_regression(flights: DataFrame, *by: str) -> DataFrame:
    """Regress mean weather delay on departure delay per group, excluding early departures."""
    on_time_or_late = flights.filter(col("dep_delay") >= 0)
    return binned_least_squares(on_time_or_late, "dep_delay", "weather_delay", by)


def weather_delay_least_squares(flights: DataFrame) -> DataFrame:
    """Return ``intercept`` and ``slope`` of mean weather delay against departure delay."""
    return fit_weather_delay_regression(flights).select("intercept", "slope")


def departure_delay_moving_average(
    flights: DataFrame, radius: int = SMOOTHING_DAYS
) -> DataFrame:
    """Return the ``moving_average`` delay per ``date`` over +/- ``radius`` days that have flights."""
    totals = daily_totals(flights, FLIGHT_DATE, "dep_delay")
    averages = centered_moving_average(totals, radius, frame="rows")
    return averages.select("date", "moving_average").orderBy("date")
