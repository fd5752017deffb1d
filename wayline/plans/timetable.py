"""Timetable queries: earliest arrivals, missed connections and rebooking after cancellations.

Times are in minutes on a single timeline shared by all airports. Flights without a route, a valid
date or a valid scheduled departure time are excluded. A time of 2400 means the end of the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    floor,
    lag,
    last,
    make_date,
    struct,
    unix_date,
    when,
)

from wayline.functions.dates import is_bad_clock, is_real_date
from wayline.operators.frames import union_all
from wayline.operators.graph import journeys
from wayline.operators.joins import SaltingPlan, join_skewed
from wayline.operators.range_counts import count_range_pairs
from wayline.plans.flights import FLIGHT_DATE, is_cancelled
from wayline.storage.scratch import materialize

DAY_MINUTES = 1440
# Scheduled layover range for a valid connection, and the minimum time passengers need to transfer.
SHORTEST_CHANGE_MINUTES = 45
LONGEST_CHANGE_MINUTES = 180
RUNNING_MINUTES = 30
# Shorter periods reduce skew on busy routes, but retain more rows: each period's first flight is kept.
PERIOD_MINUTES = 30 * DAY_MINUTES

_ROUTE_KEY = ("origin", "dest")
# Records that match on these columns describe the same flight.
_FLIGHT_KEY = ("date", "crs_dep_time", "unique_carrier", "flight_num", *_ROUTE_KEY)
# Smaller equivalent key: departure encodes date and time; ends_day separates 2400 from next-day 0000.
_COMPACT_FLIGHT_KEY = (
    *_ROUTE_KEY,
    "unique_carrier",
    "ends_day",
    "departure",
    "flight_num",
)
_END_OF_DAY_CONDITION = "crs_dep_time = 2400"


def with_scheduled_departure(flights: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``date`` as a string, and ``midnight`` and ``departure`` as minutes since the epoch.

    Drops rows with an invalid schedule or a null in the route key or ``required_cols``.
    """
    has_valid_schedule = is_real_date(*FLIGHT_DATE) & ~is_bad_clock("crs_dep_time")
    date = when(has_valid_schedule, make_date(*FLIGHT_DATE))
    return (
        flights.dropna(subset=[*_ROUTE_KEY, *required_cols])
        .filter(has_valid_schedule)
        .withColumn("date", date)
        .withColumn("midnight", unix_date("date").cast("bigint") * DAY_MINUTES)
        .withColumn(
            "departure",
            expr("midnight + crs_dep_time div 100 * 60 + crs_dep_time % 100"),
        )
        .withColumn("date", col("date").cast("string"))
    )


def cancelled_flight_rebooking(flights: DataFrame) -> DataFrame:
    """For each cancelled flight, find the next operated flight on its route and the ``wait_minutes``.

    A flight is cancelled if any of its records is marked cancelled. Ties on departure time are
    broken by the lowest ``next_carrier``, then ``next_flight_num``. If there is no replacement, all
    three columns are null. The per-route window holds at most one row per minute, regardless of
    how many flights depart in that minute.
    """
    records = with_scheduled_departure(
        flights, "unique_carrier", "flight_num", "cancelled"
    )
    deduplicated = materialize(_cancellations_and_replacement_candidates(records)).frame

    operated_flight = when(
        ~col("is_cancelled"), struct("departure", "unique_carrier", "flight_num")
    )
    route_window = Window.partitionBy(*_ROUTE_KEY).orderBy(desc("departure"))
    later_flights_window = route_window.rowsBetween(Window.unboundedPreceding, -1)
    replacements = materialize(
        deduplicated.groupBy(*_ROUTE_KEY, "departure")
        .agg(
            F.min(operated_flight).alias("first"),
            bool_or("is_cancelled").alias("is_needed"),
        )
        .withColumn("next", last("first", ignorenulls=True).over(later_flights_window))
        .filter("is_needed")
    )
    return join_skewed(
        deduplicated.filter("is_cancelled"),
        replacements.frame,
        [*_ROUTE_KEY, "departure"],
    ).select(
        *_FLIGHT_KEY,
        col("next.unique_carrier").alias("next_carrier"),
        col("next.flight_num").alias("next_flight_num"),
        (col("next.departure") - col("departure")).alias("wait_minutes"),
    )


def _cancellations_and_replacement_candidates(records: DataFrame) -> DataFrame:
    """Deduplicate flight records, keeping cancelled flights and their candidate replacements.

    In a route's sorted records, a replacement directly follows a record whose departure minute has
    a cancellation. Each route and period is processed independently, so its first flight is also
    kept. Partitions too large for one task (hot keys) skip this filter: all their flights are kept
    and distributed by flight key.
    """
    partition_cols = [*_ROUTE_KEY, "period"]
    order_cols = ["departure", "unique_carrier", "flight_num", "ends_day"]
    period = floor(col("departure") / PERIOD_MINUTES).alias("period")
    # Only cancelled flights need date and time in the output, so avoid shuffling them for other rows.
    cancellation = when(
        is_cancelled(), struct("date", "crs_dep_time", "departure")
    ).alias("cancellation")
    records = records.withColumn("ends_day", expr(_END_OF_DAY_CONDITION)).select(
        cancellation, period, *_COMPACT_FLIGHT_KEY
    )
    is_hot_key = SaltingPlan.detect(records, partition_cols).is_hot(*partition_cols)

    period_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    cumulative_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_cancelled = last("cancellation", ignorenulls=True).over(cumulative_window)
    candidates = (
        records.filter(~is_hot_key)
        .withColumns(
            {
                "previous": lag("departure").over(period_window),
                "last_cancelled": last_cancelled,
            }
        )
        .filter("previous IS NULL OR last_cancelled.departure >= previous")
    )
    deduplicated = union_all(
        df.groupBy(*partition_cols, *order_cols).agg(
            F.max("cancellation").alias("cancellation")
        )
        for df in (candidates, records.filter(is_hot_key))
    )
    cancellation_exprs = (
        "cancellation.date",
        "cancellation.crs_dep_time",
        "cancellation IS NOT NULL AS is_cancelled",
    )
    return deduplicated.selectExpr(
        *_ROUTE_KEY, "departure", "unique_carrier", "flight_num", *cancellation_exprs
    )


def missed_connections(flights: DataFrame) -> DataFrame:
    """Count scheduled ``connections`` and those ``missed`` due to delays, per ``airport`` and carrier.

    A connection is a pair of flights on the same carrier where the second does not return to the
    origin of the first. Duplicate flight records are merged using their maximum delays and duration.
    """
    metric_cols = ("dep_delay", "arr_delay", "crs_elapsed_time")
    records = with_scheduled_departure(
        flights.filter("crs_elapsed_time > 0"),
        "unique_carrier",
        "flight_num",
        *metric_cols,
    )
    max_exprs = (F.max(name).alias(name) for name in metric_cols)
    by_flight = records.withColumn("ends_day", expr(_END_OF_DAY_CONDITION)).groupBy(
        *_COMPACT_FLIGHT_KEY
    )
    deduplicated = materialize(
        by_flight.agg(*max_exprs).drop("ends_day", "flight_num")
    ).frame

    def select_airport_events(
        airport_col: str, other_airport_col: str, time_expr: str, delay_expr: str
    ) -> DataFrame:
        endpoints = (f"{airport_col} AS airport", f"{other_airport_col} AS other")
        times = (f"{time_expr} AS time", f"{time_expr} + {delay_expr} AS value")
        return deduplicated.selectExpr("unique_carrier", *endpoints, *times)

    counts = count_range_pairs(
        select_airport_events(
            "dest",
            "origin",
            "departure + crs_elapsed_time",
            f"arr_delay + {RUNNING_MINUTES}",
        ),
        select_airport_events("origin", "dest", "departure", "dep_delay"),
        ["airport", "unique_carrier"],
        SHORTEST_CHANGE_MINUTES,
        LONGEST_CHANGE_MINUTES,
        unlike="other",
    )
    return counts.withColumnsRenamed({"pairs": "connections", "lower": "missed"})


def earliest_arrivals(flights: DataFrame, origin: str = "LAS") -> DataFrame:
    """Return the earliest arrival at each ``airport``, in ``minutes`` from the start of each ``start_date``.

    Start dates are those with a flight from ``origin``. Journeys use the scheduled times of operated
    flights and allow any number of transfers. ``legs`` is the minimum number of flights needed to
    achieve the earliest arrival.
    """
    operated_flights = with_scheduled_departure(
        flights.filter("cancelled = 0 AND crs_elapsed_time > 0")
    )
    start_times = operated_flights.filter(col("origin") == origin).selectExpr(
        "date AS start_date", "midnight AS start"
    )
    legs = operated_flights.withColumn(
        "arrival", col("departure") + col("crs_elapsed_time")
    )
    arrivals = journeys.earliest_arrivals(
        legs, start_times.distinct(), origin, SHORTEST_CHANGE_MINUTES
    )
    return arrivals.selectExpr(
        "start_date", "stop AS airport", "arrival - start AS minutes", "legs"
    )
