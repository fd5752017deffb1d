"""Data quality checks on stored tables for rows and codes that would silently distort reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    lit,
    when,
)

from wayline.functions.dates import is_bad_clock, is_real_date
from wayline.functions.rows import explode_rows, sum_or_zero
from wayline.operators.frames import union_all
from wayline.plans.flights import DELAY_CAUSES, FLIGHT_DATE

CLOCK_TIME_COLUMNS = ("dep_time", "crs_dep_time", "arr_time", "crs_arr_time")
DUPLICATE_ROW_RULE = "repeated_row"


def _flight_rules() -> dict[str, Column]:
    """Return each rule's violation condition. Checks that are null due to missing inputs pass."""

    def has_sum_mismatch(component_cols: Iterable[str], total_col: str) -> Column:
        return sum(col(name).cast("bigint") for name in component_cols) != col(
            total_col
        )

    return {
        "bad_date": ~is_real_date(*FLIGHT_DATE),
        "bad_clock": reduce(operator.or_, map(is_bad_clock, CLOCK_TIME_COLUMNS)),
        "missing_tail": col("tail_num").isNull() | (col("tail_num") == ""),
        "elapsed_mismatch": has_sum_mismatch(
            ["taxi_out", "air_time", "taxi_in"], "actual_elapsed_time"
        ),
        "cause_mismatch": has_sum_mismatch(
            (f"{cause}_delay" for cause in DELAY_CAUSES), "arr_delay"
        ),
        DUPLICATE_ROW_RULE: col("copies") > 1,
    }


def find_invalid_flights(flights: DataFrame) -> DataFrame:
    """Return each distinct invalid row with its occurrence count (``copies``) and ``broken_rules``."""
    violated_rules = array(
        *(when(condition, name) for name, condition in _flight_rules().items())
    )
    return (
        flights.groupBy(*flights.columns)
        .agg(count("*").alias("copies"))
        .filter(reduce(operator.or_, _flight_rules().values()))
        .withColumn("broken_rules", array_compact(violated_rules))
    )


def count_violations_by_rule(invalid_flights: DataFrame) -> DataFrame:
    """Count violations per ``rule_name`` in the output of :func:`find_invalid_flights`.

    The first occurrence of a row is not counted as a duplicate.
    """
    totals = {}
    for name in _flight_rules():
        row_count = col("copies") - 1 if name == DUPLICATE_ROW_RULE else col("copies")
        totals[name] = sum_or_zero(
            when(array_contains("broken_rules", name), row_count)
        )
    violation_counts = invalid_flights.agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return violation_counts.unpivot([], list(totals), "rule_name", "violations")


def unlisted_codes(
    flights: DataFrame,
    places: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    country_codes: DataFrame,
) -> DataFrame:
    """Return ``column_name``, ``code`` and ``row_count`` for codes missing from the lookup tables.

    Reports that inner-join a lookup silently drop these rows. Null codes are always unmatched.
    """

    def unpivot_codes(df: DataFrame, **columns: str) -> DataFrame:
        rows = (
            {"column_name": lit(name), "code": col(c)} for name, c in columns.items()
        )
        return df.select(explode_rows(*rows))

    used_codes = union_all(
        [
            unpivot_codes(
                flights, unique_carrier="unique_carrier", origin="origin", dest="dest"
            ),
            unpivot_codes(places, country_code="country_code"),
        ]
    )
    lookup_codes = union_all(
        [
            unpivot_codes(carriers, unique_carrier="code"),
            unpivot_codes(airports, origin="iata", dest="iata"),
            unpivot_codes(country_codes, country_code="code"),
        ]
    )
    counts = used_codes.groupBy("column_name", "code").agg(
        count("*").alias("row_count")
    )
    return counts.join(lookup_codes, ["column_name", "code"], "left_anti")
