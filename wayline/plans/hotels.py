"""Proximity and clustering queries for hotels in the gazetteer.

Hotels are places whose name contains "hotel", deduplicated by name and position; feature codes are
too unreliable to identify them. Places and airports without a valid position are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, when

from wayline.functions.geo import POSITION_COLUMNS, Point, has_valid_position, is_within
from wayline.functions.text import contains_ignoring_case
from wayline.operators import spatial
from wayline.storage.scratch import materialize

HOTEL_DEDUP_KEY = ("place_name", *POSITION_COLUMNS)
TOWN_CLASS = "P"
NEARBY_KM = 10.0


def is_hotel() -> Column:
    """Return whether the place name contains "hotel", ignoring case."""
    return contains_ignoring_case("place_name", "hotel")


def _airport_positions(airports: DataFrame) -> DataFrame:
    return airports.filter(col("iata").isNotNull() & has_valid_position()).select(
        "iata", *POSITION_COLUMNS
    )


def distinct_hotels(places: DataFrame) -> DataFrame:
    """Deduplicate hotels, keeping the smallest ``place_id`` and the row count as ``entries``."""
    return (
        places.filter(has_valid_position() & is_hotel())
        .groupBy(*HOTEL_DEDUP_KEY)
        .agg(F.min("place_id").alias("place_id"), count("*").alias("entries"))
        .select("place_id", *HOTEL_DEDUP_KEY, "entries")
    )


def hotels_within_radius(
    places: DataFrame, centre: Point, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Count the distinct ``hotels`` within ``radius_km`` of ``centre``."""
    nearby = places.filter(is_within(centre, radius_km) & is_hotel())
    return nearby.select(*HOTEL_DEDUP_KEY).distinct().agg(count("*").alias("hotels"))


def hotels_near_towns(places: DataFrame, radius_km: float = NEARBY_KM) -> DataFrame:
    """Return the number of ``hotels`` within ``radius_km`` and ``nearest_km`` for each town."""
    towns = places.filter((col("feature_class") == TOWN_CLASS) & has_valid_position())
    counts = spatial.count_within(towns, "place_id", distinct_hotels(places), radius_km)
    return counts.withColumnRenamed("sites", "hotels")


def hotels_near_airports(
    places: DataFrame,
    airports: DataFrame,
    flights: DataFrame,
    radius_km: float = NEARBY_KM,
) -> DataFrame:
    """Count each airport's ``arrivals`` and the ``hotels`` within ``radius_km``.

    An IATA code may have several positions; a hotel near more than one of them counts once. The
    airports table is small and does not grow with the gazetteer, so the cost is linear in the
    number of places, and only those near an airport are shuffled.
    """
    positions = _airport_positions(airports).distinct()
    hotel_records = places.filter(has_valid_position() & is_hotel()).select(
        *HOTEL_DEDUP_KEY
    )
    hotel_counts = (
        spatial.pairs_within(positions, hotel_records, radius_km)
        .groupBy("iata")
        .agg(count_distinct(*HOTEL_DEDUP_KEY).alias("hotels"))
    )
    arrivals = flights.groupBy(col("dest").alias("iata")).agg(
        count("*").alias("arrivals")
    )
    airport_codes = positions.select("iata").distinct()
    return (
        airport_codes.join(hotel_counts, "iata", "left")
        .join(arrivals, "iata", "left")
        .fillna(0)
    )


def nearest_airport_to_hotels(
    places: DataFrame, airports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return ``iata`` and ``distance_km`` of the nearest airport with departures for each hotel."""
    origins = flights.select(col("origin").alias("iata")).distinct()
    active_airports = _airport_positions(airports).join(origins, "iata", "left_semi")
    return spatial.nearest(distinct_hotels(places), "place_id", active_airports, "iata")


def hotel_clusters(
    places: DataFrame, radius_km: float = NEARBY_KM, min_hotels: int = 5
) -> DataFrame:
    """Cluster hotels with DBSCAN and return each hotel's ``role`` and ``cluster_id``.

    A ``core`` hotel has at least ``min_hotels`` within ``radius_km``, including itself. Connected core
    hotels form a cluster, identified by their smallest ``place_id``. A ``border`` hotel is within the
    radius of a core hotel and takes the smallest such cluster ID; all others are ``isolated``.
    """
    hotels = materialize(
        distinct_hotels(places).select("place_id", *POSITION_COLUMNS)
    ).frame
    neighbour_counts = spatial.count_within(hotels, "place_id", hotels, radius_km)
    hotels_with_counts = materialize(hotels.join(neighbour_counts, "place_id")).frame
    is_core = col("sites") >= min_hotels
    core_clusters = spatial.chained_groups(
        hotels_with_counts.filter(is_core), "place_id", radius_km
    )
    clustered = materialize(
        hotels_with_counts.join(core_clusters, "place_id", "left")
    ).frame

    # Non-core hotels have few neighbours, so this spatial join stays small.
    border_candidates = clustered.filter(~is_core & (col("sites") > 1)).select(
        "place_id", *POSITION_COLUMNS
    )
    border_hotels = (
        spatial.pairs_within(
            border_candidates,
            clustered.filter(is_core).select("group_id", *POSITION_COLUMNS),
            radius_km,
        )
        .groupBy("place_id")
        .agg(F.min("group_id").alias("bordered"))
    )
    role = (
        when(is_core, "core")
        .when(isnotnull("bordered"), "border")
        .otherwise("isolated")
    )
    return clustered.join(border_hotels, "place_id", "left").select(
        "place_id",
        role.alias("role"),
        coalesce("group_id", "bordered").alias("cluster_id"),
    )
