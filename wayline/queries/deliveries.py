"""Entry points for loading, validating and upserting incoming feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import upserts, validation
from wayline.jobs.lookups import refresh_lookups
from wayline.operators.frames import union_all
from wayline.plans import players, quality
from wayline.session import run_concurrently
from wayline.sources import feeds, loading
from wayline.sources.tables import load_table, load_tables, table_path
from wayline.storage.scratch import scratch_folder


def flights_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming flight files into 29 typed columns, treating NA as null."""
    path = table_path(data_dir, "flight_lines")
    quarantine_dir = scratch_folder(spark, "rejected")
    return loading.load_flights(spark, path, quarantine_dir).records


def lookup_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming carrier, airport and country files and union them under a common schema."""
    path = table_path(data_dir, "lookup_lines")
    quarantine_dir = scratch_folder(spark, "rejected")
    loaders = {
        table: partial(loading.load_lookup, spark, path, table, quarantine_dir)
        for table in feeds.LOOKUPS
    }
    column_mapping = {
        "iata": "code",
        "description": "label",
        "airport": "label",
        "country_name": "label",
    }
    lookups = (result.numbered for result in run_concurrently(spark, loaders).values())
    return union_all(
        lookup.withColumnsRenamed(column_mapping) for lookup in lookups
    ).drop("line_id")


def places_tsv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the place name, country code and elevation from the incoming gazetteer lines."""
    path = table_path(data_dir, "place_lines")
    quarantine_dir = scratch_folder(spark, "rejected")
    return loading.load_places(
        spark, path, quarantine_dir, ["place_name", "country_code", "dem"]
    ).records


def players_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming player lines into the ten columns used by the subscriber model."""
    path = table_path(data_dir, "player_lines")
    quarantine_dir = scratch_folder(spark, "rejected")
    accounts = loading.load_players(
        spark, path, quarantine_dir, players.MODEL_FIELDS
    ).records
    return players.encode_gender_and_label(accounts).drop(
        "player_id", "paid_subscriber"
    )


def raw_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every incoming file, quarantine malformed lines and return a summary of all lines."""
    paths = {feed: table_path(data_dir, feed) for feed in validation.FEEDS}
    return validation.validate_feeds(
        spark, paths, scratch_folder(spark, "quarantine")
    ).drop("file_path")


def flight_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid, inconsistent and duplicate flight records, and count violations by rule."""
    output_dir = scratch_folder(spark, "audit")
    return validation.audit_flights(load_table(spark, data_dir, "flights"), output_dir)


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier, airport and country codes in use that are missing from the lookup tables."""
    table_names = ("flights", "places", "carriers", "airports", "country_codes")
    return quality.unlisted_codes(*load_tables(spark, data_dir, *table_names))


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised flight records into the existing flights."""
    existing_path = table_path(data_dir, "flights")
    incoming_path = table_path(data_dir, "flight_lines")
    return upserts.upsert_flights(
        spark, existing_path, incoming_path, scratch_folder(spark, "merged-flights")
    )


def places_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming place records into the existing places, ignoring stale versions."""
    existing_path = table_path(data_dir, "places")
    incoming_path = table_path(data_dir, "place_lines")
    merged = upserts.upsert_places(
        spark, existing_path, incoming_path, scratch_folder(spark, "merged-places")
    )
    output_cols = (
        "place_id",
        "place_name",
        "latitude",
        "longitude",
        "country_code",
        "dem",
        "modified_on",
    )
    return merged.select(*output_cols, "outcome")


def lookups_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lookup tables from the feed; return each code's change status and usage count."""
    existing_lookups = {
        table: load_table(spark, data_dir, table) for table in feeds.LOOKUPS
    }
    paths = dict.fromkeys(existing_lookups, table_path(data_dir, "lookup_lines"))
    fact_tables = load_tables(spark, data_dir, "flights", "places")
    return refresh_lookups(
        existing_lookups, paths, *fact_tables, scratch_folder(spark, "lookups")
    )
