"""Flight analytics grouped by airline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wayline.functions.rows import sum_or_zero
from wayline.operators.joins import deduplicate_lookup
from wayline.operators.percentiles import exact_percentiles
from wayline.operators.regression import least_squares
from wayline.plans.flights import (
    CANCELLATION_CODES,
    DELAY_CAUSES,
    FLIGHT_MONTH,
    MEDIAN_DISTANCE,
    P95_CARRIER_DELAY,
    traffic_aggregates,
)

# Regression features that are available at take-off.
TAKE_OFF_FEATURES = ("dep_delay", "taxi_out", "distance")


def carrier_names(carriers: DataFrame) -> DataFrame:
    """Return one ``description`` per ``unique_carrier``."""
    return deduplicate_lookup(carriers, "code", "description", as_key="unique_carrier")


def carrier_scorecard(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Summarize each airline: name, traffic, fleet size, cancellations, distance and delays."""
    carrier_flights = flights.filter(col("unique_carrier").isNotNull())
    # Pre-aggregate per aircraft to count the fleet without a distinct aggregate.
    totals = (
        carrier_flights.groupBy("unique_carrier", "tail_num")
        .agg(*traffic_aggregates(), F.max("weather_delay").alias("weather_delay"))
        .groupBy("unique_carrier")
        .agg(
            F.sum("flights").alias("flights"),
            count_if(col("tail_num") != "").alias("aircraft"),
            (F.sum("cancellations") / F.sum("flights")).alias("cancelled_share"),
            F.max("weather_delay").alias("max_weather_delay"),
        )
    )
    percentile_specs = MEDIAN_DISTANCE | P95_CARRIER_DELAY
    return (
        totals.join(
            exact_percentiles(carrier_flights, percentile_specs, ["unique_carrier"]),
            "unique_carrier",
            "left",
        )
        .join(carrier_names(carriers), "unique_carrier", "left")
        .select(
            "unique_carrier",
            "description",
            "flights",
            "aircraft",
            "cancelled_share",
            *percentile_specs,
            "max_weather_delay",
        )
    )


def carrier_disruption_causes(flights: DataFrame) -> DataFrame:
    """Break each airline's monthly cancellations and delay minutes down by cause."""
    cancellations = (
        count_if(col("cancellation_code") == code).alias(f"cancelled_{cause}")
        for cause, code in CANCELLATION_CODES.items()
    )
    delay_minutes = (
        sum_or_zero(f"{cause}_delay").alias(f"{cause}_minutes")
        for cause in DELAY_CAUSES
    )
    return flights.groupBy("unique_carrier", *FLIGHT_MONTH).agg(
        count("*").alias("flights"), *cancellations, *delay_minutes
    )


def arrival_delay_regression(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Fit a least-squares regression of arrival delay on the take-off features for each airline."""
    carrier_flights = flights.filter(col("unique_carrier").isNotNull())
    fits = least_squares(
        carrier_flights, TAKE_OFF_FEATURES, "arr_delay", ["unique_carrier"], min_flights
    )
    return fits.withColumnRenamed("rows", "flights")
