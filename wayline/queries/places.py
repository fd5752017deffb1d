"""Gazetteer and hotel queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.functions.geo import Point
from wayline.jobs import gazetteer
from wayline.plans import hotels, places
from wayline.sources.tables import load_table, load_tables, table_path
from wayline.storage.scratch import scratch_folder

# Country filter and search centre for the predefined place queries.
COUNTRY = "FI"
CENTRE = Point(37.80626, -122.41628)


def gazetteer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all place queries on the raw input files and return summary metrics."""
    return gazetteer.gazetteer_report(
        spark,
        places_path=table_path(data_dir, "place_lines"),
        countries_path=table_path(data_dir, "lookup_lines"),
        country_code=COUNTRY,
        centre=CENTRE,
        output=scratch_folder(spark, "gazetteer"),
    )


def country_elevations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terrain elevations of all places with country code FI."""
    return places.country_elevations(load_table(spark, data_dir, "places"), COUNTRY)


def country_mean_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean terrain elevation of places per country."""
    return places.mean_elevation(load_table(spark, data_dir, "places"), "country_code")


def place_name_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in place names, most frequent first."""
    return places.place_name_word_counts(load_table(spark, data_dir, "places"))


def country_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in place names per country."""
    return places.country_top_words(load_table(spark, data_dir, "places"))


def approx_frequent_place_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the most frequent words in place names without a full word count."""
    return places.approx_frequent_place_words(load_table(spark, data_dir, "places"))


def most_common_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the most places."""
    return places.most_common_country(
        *load_tables(spark, data_dir, "places", "country_codes")
    )


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize places, hotels and elevations per country."""
    return places.country_profile(
        *load_tables(spark, data_dir, "places", "country_codes")
    )


def distinct_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated hotel directory."""
    return hotels.distinct_hotels(load_table(spark, data_dir, "places"))


def hotels_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct hotels within 10 km of ``CENTRE``."""
    return hotels.hotels_within_radius(load_table(spark, data_dir, "places"), CENTRE)


def hotels_near_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hotels within 10 km of each town."""
    return hotels.hotels_near_towns(load_table(spark, data_dir, "places"))


def hotels_near_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hotel count within 10 km of each airport with its arrival count."""
    tables = load_tables(spark, data_dir, "places", "airports", "flights")
    return hotels.hotels_near_airports(*tables)


def nearest_airport_to_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest airport with departures for each hotel."""
    tables = load_tables(spark, data_dir, "places", "airports", "flights")
    return hotels.nearest_airport_to_hotels(*tables)


def hotel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels by spatial density and identify isolated hotels."""
    return hotels.hotel_clusters(load_table(spark, data_dir, "places"))


def gazetteer_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate places listed under multiple IDs and map each ID to its canonical ID."""
    places_path = table_path(data_dir, "places")
    output_dir = scratch_folder(spark, "distinct-places")
    return gazetteer.deduplicate_gazetteer(spark, places_path, output_dir)
