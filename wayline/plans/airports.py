"""Flight analytics grouped by airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    try_divide,
    when,
    zeroifnull,
)

from wayline.functions.rows import explode_rows, sum_or_zero
from wayline.operators.frames import union_all
from wayline.operators.graph.edges import weighted_edges
from wayline.operators.graph.pagerank import pagerank
from wayline.operators.moving_average import centered_moving_average, daily_totals
from wayline.operators.ranking import top_k_per_group
from wayline.operators.sketches import (
    merge_quantile_sketches,
    quantile_sketches,
    percentile_from_sketch,
)
from wayline.plans.flights import (
    FLIGHT_DATE,
    FLIGHT_MONTH,
    LAST_WINTER_MONTH,
    MEDIAN_DISTANCE,
    P95_CARRIER_DELAY,
    SMOOTHING_DAYS,
    traffic_aggregates,
    fit_weather_delay_regression,
)
from wayline.storage.scratch import materialize

# Sketches of 2^14 registers take at most 16 kB and have a standard error of 0.8%.
FLEET_SKETCH_PRECISION = 14


def _filter_departures(flights: DataFrame) -> DataFrame:
    return flights.filter(col("origin").isNotNull())


def airport_monthly_summary(flights: DataFrame) -> DataFrame:
    """Return each airport's monthly departures, arrivals, cancellations, destinations and taxi time.

    ``taxi`` is the mean of the non-null taxi times. Flights are pre-aggregated per route, and each
    route then counts once for its origin and once for its destination.
    """
    routes = flights.groupBy(*FLIGHT_MONTH, "origin", "dest").agg(
        *traffic_aggregates(),
        F.sum("taxi_in").alias("origin_minutes"),
        count("taxi_in").alias("origin_timed"),
        F.sum("taxi_out").alias("dest_minutes"),
        count("taxi_out").alias("dest_timed"),
    )
    endpoint_rows = (
        {
            "airport": col(endpoint),
            "departs": lit(endpoint == "origin"),
            "minutes": col(f"{endpoint}_minutes"),
            "timed": col(f"{endpoint}_timed"),
        }
        for endpoint in ("origin", "dest")
    )
    is_departure = col("departs")
    return (
        routes.select("*", explode_rows(*endpoint_rows))
        .filter(col("airport").isNotNull())
        .groupBy(*FLIGHT_MONTH, "airport")
        .agg(
            sum_or_zero(when(is_departure, col("flights"))).alias("departures"),
            sum_or_zero(when(~is_departure, col("flights"))).alias("arrivals"),
            sum_or_zero(when(is_departure, col("cancellations"))).alias(
                "cancellations"
            ),
            count(when(is_departure, col("dest"))).alias("destinations"),
            try_divide(F.sum("minutes"), F.sum("timed")).alias("taxi"),
        )
    )


def airport_delay_moving_average(
    flights: DataFrame, radius: int = SMOOTHING_DAYS
) -> DataFrame:
    """Return each origin's moving average of departure delay over +/- ``radius`` calendar days."""
    totals = daily_totals(
        _filter_departures(flights), FLIGHT_DATE, "dep_delay", ["origin"]
    )
    return centered_moving_average(totals, radius, frame="days", by=["origin"])


def airport_weather_least_squares(flights: DataFrame) -> DataFrame:
    """Regress mean weather delay on departure delay per origin to show where weather drives delays."""
    return fit_weather_delay_regression(_filter_departures(flights), "origin")


def worst_weather_delays(
    flights: DataFrame, k: int = 3, last_month: int = LAST_WINTER_MONTH
) -> DataFrame:
    """Return each origin's top ``k`` distinct flights by winter weather delay, including ties."""
    delayed = (
        _filter_departures(flights)
        .filter((col("flight_month") <= last_month) & (col("weather_delay") > 0))
        .select("origin", *FLIGHT_DATE, "unique_carrier", "flight_num", "weather_delay")
        .distinct()
    )
    return top_k_per_group(
        materialize(delayed).frame, ["origin"], "weather_delay", k, "delay_rank"
    )


def airport_pagerank(flights: DataFrame) -> DataFrame:
    """Compute airport PageRank on the route graph, weighting routes by non-cancelled flight count."""
    operated_flights = flights.filter(col("cancelled") == 0)
    routes = materialize(weighted_edges(operated_flights, "origin", "dest")).frame
    out_degrees = routes.groupBy(col("src").alias("id")).count()
    return (
        pagerank(routes, weighted=True)
        .join(out_degrees, "id", "left")
        .select(
            col("id").alias("airport"),
            zeroifnull("count").alias("out_degree"),
            "pagerank",
        )
    )


def approx_flight_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate median distance and 95th-percentile carrier delay per origin and overall.

    ``scope`` is ``origin`` or ``all``. The flights are read once, only sketches of bounded size
    are shuffled, and the overall estimates come from merging the airports' sketches.
    """
    percentile_specs = MEDIAN_DISTANCE | P95_CARRIER_DELAY
    columns = [column for column, _ in percentile_specs.values()]
    by_origin = quantile_sketches(
        flights.select("origin", *columns), columns, ["origin"]
    )
    # Referencing an aggregate prevents predicate pushdown, so both scopes reuse the same shuffle.
    has_origin = when(col("origin").isNotNull(), col("rows")) > 0
    scopes = [
        by_origin.filter(has_origin).withColumn("scope", lit("origin")),
        merge_quantile_sketches(by_origin, columns, []).withColumn("scope", lit("all")),
    ]
    estimates = (
        percentile_from_sketch(*spec).alias(name)
        for name, spec in percentile_specs.items()
    )
    return union_all(scopes).select(
        "scope", "origin", col("rows").alias("flights"), *estimates
    )


def monthly_fleet_sketches(flights: DataFrame) -> DataFrame:
    """Return ``flights`` and a HyperLogLog sketch of the aircraft, ``fleet``, per origin and month."""
    tail_num = nullif(col("tail_num"), lit(""))
    return (
        _filter_departures(flights)
        .groupBy(*FLIGHT_MONTH, "origin")
        .agg(
            count("*").alias("flights"),
            hll_sketch_agg(tail_num, FLEET_SKETCH_PRECISION).alias("fleet"),
        )
    )


def aircraft_per_airport(sketches: DataFrame) -> DataFrame:
    """Merge :func:`monthly_fleet_sketches` into ``flights`` and estimated ``aircraft`` per origin."""
    return sketches.groupBy("origin").agg(
        F.sum("flights").alias("flights"),
        hll_sketch_estimate(hll_union_agg("fleet")).alias("aircraft"),
    )
