"""Earliest-arrival search over a timetable, for many start times at once.

The search adds one leg per pass (RAPTOR; Delling, Pajor and Werneck, 2012). An earlier start can
always wait, so each leg is assigned only to the latest start that can catch it. A pass therefore
costs one join with the timetable, regardless of the number of starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    struct,
)

from wayline.operators.frames import union_all
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import materialize

# Legs are joined to journeys on stop and time bucket, which reduces skew from busy stops.
TIME_BUCKET_MINUTES = 1440


def earliest_arrivals(
    legs: DataFrame, starts: DataFrame, source: str, transfer_time: int
) -> DataFrame:
    """Return the earliest ``arrival`` at every other reachable ``stop`` for each ``start``.

    ``legs`` has ``origin``, ``dest``, ``departure`` and ``arrival``. ``starts`` holds a small set of
    distinct earliest departure times from ``source``. Each transfer takes ``transfer_time``. The result
    includes the columns of ``starts``, and ``legs``, the fewest legs needed to arrive at that time.
    """
    grouped_legs = legs.filter(col("dest") != source).groupBy(
        "origin", "dest", "departure"
    )
    timetable = materialize(
        grouped_legs.agg(F.min("arrival").alias("arrival")).withColumn(
            "stretch", _time_bucket("departure")
        )
    ).frame
    buckets = materialize(timetable.select("origin", "stretch").distinct()).frame
    numbered_starts = materialize(
        starts.withColumn("number", row_number().over(Window.orderBy("start")))
    ).frame

    initial_columns = {
        "stop": lit(source),
        "arrival": col("start") - transfer_time,
        "legs": lit(0),
    }
    best = numbered_starts.withColumns(initial_columns).select(
        "number", *initial_columns
    )
    num_legs = 0
    while True:
        extended = _extend_journeys(
            best.filter(col("legs") == num_legs), timetable, buckets, transfer_time
        )
        num_legs += 1
        pareto_front = materialize(
            _pareto_optimal_journeys(
                best.unionByName(extended.withColumn("legs", lit(num_legs)))
            ),
            longest=F.max("legs"),
        )
        best = pareto_front.frame
        if pareto_front.metrics["longest"] != num_legs:
            break

    # A journey also covers earlier starts, back to the nearest one that has a better journey.
    first_start = (
        lag("number", default=0).over(Window.partitionBy("stop").orderBy("number")) + 1
    )
    ranges = best.filter("legs > 0").withColumn(
        "number", sequence(first_start, "number")
    )
    return join_skewed(
        ranges.withColumn("number", explode("number")), numbered_starts, ["number"]
    ).drop("number")


def _time_bucket(time_col: str) -> Column:
    return floor(col(time_col) / TIME_BUCKET_MINUTES)


def _extend_journeys(
    journeys: DataFrame, timetable: DataFrame, buckets: DataFrame, transfer_time: int
) -> DataFrame:
    """Extend ``journeys`` by one leg and return the earliest arrival per stop and start ``number``."""
    ready_times = journeys.selectExpr(
        "stop AS origin", "number", f"arrival + {transfer_time} AS ready"
    )
    earlier_buckets = (
        Window.partitionBy("origin")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    journeys_by_bucket = (
        union_all([ready_times.withColumn("stretch", _time_bucket("ready")), buckets])
        .groupBy("origin", "stretch")
        .agg(
            F.max("number").alias("latest"),
            collect_list(struct("ready", "number")).alias("coming"),
        )
        .withColumn("there", F.max("latest").over(earlier_buckets))
        .filter("coalesce(latest, there) IS NOT NULL")
    )
    feasible = F.filter("coming", lambda journey: journey["ready"] <= col("departure"))
    return (
        timetable.join(journeys_by_bucket, ["origin", "stretch"])
        .groupBy(
            expr("dest AS stop"),
            greatest("there", array_max(feasible["number"])).alias("number"),
        )
        .agg(F.min("arrival").alias("arrival"))
        .filter("number IS NOT NULL")
    )


def _pareto_optimal_journeys(journeys: DataFrame) -> DataFrame:
    """Drop journeys dominated by one with the same or a later start, comparing arrival and then legs."""
    cost = struct("arrival", "legs")
    latest_first = Window.partitionBy("stop").orderBy(desc("number"), "arrival", "legs")
    best_cost = F.min(cost).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        journeys.withColumn("beaten", best_cost <= cost)
        .filter("beaten IS NOT TRUE")
        .drop("beaten")
    )
