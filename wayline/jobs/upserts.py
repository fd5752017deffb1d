"""Jobs that upsert batches of new and updated records into stored tables.

The merged table is written to an output directory and the inputs are left unchanged. The result
depends only on those inputs, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.operators.upsert import latest_per_key, upsert
from wayline.plans.flights import FLIGHT_DATE
from wayline.sources import feeds
from wayline.sources.line_format import LineFormat
from wayline.sources.lines import read_lines
from wayline.sources.loading import load_lines
from wayline.sources.tables import read_table
from wayline.storage.files import require_disjoint_paths
from wayline.storage.output import write_table
from wayline.storage.scratch import scratch_scope

FLIGHT_KEY_COLUMNS = (*FLIGHT_DATE, "unique_carrier", "flight_num", "origin")


def _load_delivery(
    spark: SparkSession, path: str, line_format: LineFormat, output: str
) -> DataFrame:
    lines = read_lines(spark, path, number_by="delivery")
    return load_lines(lines, line_format, output).numbered.drop("file_name")


@scratch_scope()
def upsert_flights(
    spark: SparkSession, stored_path: str, delivery_path: str, output: str
) -> DataFrame:
    """Upsert incoming flight records, then write and return ``flights`` with an ``outcome`` column.

    The last incoming record for a flight replaces all stored records with the same date, carrier,
    flight number and origin. Malformed lines go to ``rejected_flights``.
    """
    require_disjoint_paths(spark, output, stored_path, delivery_path)
    updates = _load_delivery(spark, delivery_path, feeds.FLIGHTS, output)
    latest = latest_per_key(updates, FLIGHT_KEY_COLUMNS, ["line_id"]).drop("line_id")
    merged = upsert(
        read_table(spark, stored_path, "flights"), latest, FLIGHT_KEY_COLUMNS
    )
    return write_table(merged, output, "flights").frame


@scratch_scope()
def upsert_places(
    spark: SparkSession, stored_path: str, delivery_path: str, output: str
) -> DataFrame:
    """Upsert incoming place records, then write and return ``places`` with an ``outcome`` column.

    The most recently modified record is kept in full. On equal dates, incoming records take
    precedence over stored ones, and later lines over earlier ones. A stored row with a null date is
    replaced by any incoming match. Malformed lines go to ``rejected_places``.
    """
    require_disjoint_paths(spark, output, stored_path, delivery_path)
    updates = _load_delivery(spark, delivery_path, feeds.PLACES, output)
    latest = latest_per_key(updates, ["place_id"], ["modified_on", "line_id"]).drop(
        "line_id"
    )
    merged = upsert(
        read_table(spark, stored_path, "places"), latest, ["place_id"], "modified_on"
    )
    return write_table(merged, output, "places").frame
