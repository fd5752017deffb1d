"""Airport tables partitioned by month, so that each month can be recomputed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayline.plans.airports import airport_monthly_summary, monthly_fleet_sketches
from wayline.plans.flights import FLIGHT_MONTH
from wayline.storage.output import write_partitioned

Month = tuple[int | None, int | None]


def write_airport_summary(
    flights: DataFrame, output: str, month: Month | None = None
) -> DataFrame:
    """Write ``airport_summary``, or a single ``(year, month)`` partition, and return the full table.

    If ``month`` is given, only that month's flights are read and only its partition is overwritten.
    """
    summary = airport_monthly_summary(flights)
    return write_partitioned(summary, output, "airport_summary", FLIGHT_MONTH, month)


def write_fleet_sketches(
    flights: DataFrame, output: str, month: Month | None = None
) -> DataFrame:
    """Write and return ``fleet_sketches``: a sketch of distinct aircraft per airport and month.

    If ``month`` is given, only that partition is overwritten. The sketches let
    :func:`wayline.plans.airports.aircraft_per_airport` query any period without rescanning flights.
    """
    sketches = monthly_fleet_sketches(flights)
    return write_partitioned(sketches, output, "fleet_sketches", FLIGHT_MONTH, month)
