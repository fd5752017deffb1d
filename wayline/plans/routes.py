"""Queries on routes and on delay propagation between an aircraft's consecutive flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, lead, rank

from wayline.operators.percentiles import exact_percentiles
from wayline.plans.airlines import carrier_names
from wayline.plans.flights import FLIGHT_DATE, P95_CARRIER_DELAY

ROUTE_KEY = ["origin", "dest"]
SERVICE_KEY = ["unique_carrier", *ROUTE_KEY]


def _drop_nulls(flights: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that allows predicate pushdown."""
    return flights.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def route_carrier_shares(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return each carrier's flight count (``num``), ``share`` and ``carrier_rank`` per route."""
    route_window = Window.partitionBy(*ROUTE_KEY)
    return (
        _drop_nulls(flights, SERVICE_KEY)
        .groupBy(*SERVICE_KEY)
        .agg(count("*").alias("num"))
        .withColumns(
            {
                "share": col("num") / F.sum("num").over(route_window),
                "carrier_rank": rank().over(route_window.orderBy(desc("num"))),
            }
        )
        .join(carrier_names(carriers), "unique_carrier", "left")
        .select(
            *ROUTE_KEY, "unique_carrier", "description", "num", "share", "carrier_rank"
        )
    )


def route_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Return the flight count and the exact median and 95th-percentile delays per route."""
    valid_flights = _drop_nulls(flights, ROUTE_KEY)
    percentile_specs = {
        "median_arr_delay": ("arr_delay", 0.5),
        "p95_arr_delay": ("arr_delay", 0.95),
    }
    percentiles = exact_percentiles(
        valid_flights, percentile_specs | P95_CARRIER_DELAY, ROUTE_KEY
    )
    return (
        valid_flights.groupBy(*ROUTE_KEY)
        .agg(count("*").alias("flights"))
        .join(percentiles, ROUTE_KEY, "left")
    )


def discontinued_routes(
    existing: DataFrame, incoming: DataFrame, new_year: int
) -> DataFrame:
    """Return the services that ended before ``new_year``, with their historical ``flights`` count.

    A service is a carrier and route pair. Incoming revisions of earlier years do not mark it active.
    """
    historical_services = (
        _drop_nulls(existing, SERVICE_KEY)
        .filter(col("flight_year") < new_year)
        .groupBy(*SERVICE_KEY)
        .agg(count("*").alias("flights"))
    )
    active_services = (
        incoming.filter(col("flight_year") == new_year).select(*SERVICE_KEY).distinct()
    )
    return historical_services.join(active_services, SERVICE_KEY, "left_anti")


def aircraft_delay_propagation(flights: DataFrame, band_minutes: int = 15) -> DataFrame:
    """Measure how an aircraft's arrival delay propagates to its next departure on the same day.

    Returns ``pairs`` and ``mean_next_dep_delay`` per arrival delay band (``inbound_band``).
    Records with the same aircraft and scheduled time are deduplicated into one leg with their
    maximum delays, so each window partition holds at most one row per scheduled time.
    """
    aircraft_day_key = ["tail_num", *FLIGHT_DATE]
    legs = (
        _drop_nulls(flights, [*aircraft_day_key, "crs_dep_time"])
        .filter((col("cancelled") == 0) & (col("tail_num") != ""))
        .groupBy(*aircraft_day_key, "crs_dep_time")
        .agg(F.max("arr_delay").alias("inbound"), F.max("dep_delay").alias("dep_delay"))
    )
    schedule_window = Window.partitionBy(*aircraft_day_key).orderBy("crs_dep_time")
    return (
        legs.select(
            "inbound", lead("dep_delay").over(schedule_window).alias("outbound")
        )
        .dropna()
        .groupBy(
            (floor(col("inbound") / band_minutes) * band_minutes).alias("inbound_band")
        )
        .agg(count("*").alias("pairs"), avg("outbound").alias("mean_next_dep_delay"))
    )
