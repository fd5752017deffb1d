"""Gazetteer jobs: reporting on input files and deduplicating places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    struct,
    trim,
)

from wayline.functions.geo import Point, has_valid_position
from wayline.functions.text import lower_ascii
from wayline.operators.frames import combine_single_rows
from wayline.operators.joins import join_skewed
from wayline.operators.spatial import chained_groups
from wayline.plans import places as questions
from wayline.plans.hotels import hotels_within_radius
from wayline.session import run_concurrently
from wayline.sources.loading import load_lookup, load_places
from wayline.sources.tables import read_table
from wayline.storage.files import require_disjoint_paths
from wayline.storage.output import write_table, write_tables
from wayline.storage.scratch import materialize, scratch_scope

_FIELDS = ("place_name", "latitude", "longitude", "country_code", "dem")


@scratch_scope()
def gazetteer_report(
    spark: SparkSession,
    places_path: str,
    countries_path: str,
    country_code: str,
    centre: Point,
    output: str,
) -> DataFrame:
    """Write one country's ``elevations`` and the global ``word_counts``, and return summary metrics.

    The summary covers the country's place count and mean elevation, the most common word and
    country, and the hotels within 10 km of ``centre``. Malformed lines go to ``rejected_<table>``.
    """
    require_disjoint_paths(spark, output, places_path, countries_path)
    loaded_places, loaded_countries = run_concurrently(
        spark,
        {
            "places": lambda: load_places(spark, places_path, output, _FIELDS),
            "countries": lambda: load_lookup(
                spark, countries_path, "country_codes", output
            ),
        },
    ).values()
    places = loaded_places.records
    tables = write_tables(
        output,
        elevations=questions.country_elevations(places, country_code),
        word_counts=questions.place_name_word_counts(places),
        country_codes=loaded_countries.records,
    )
    tables["country_codes"].frame.createOrReplaceTempView("country_codes")

    prefix = country_code.lower()
    elevation_stats = questions.mean_elevation(tables["elevations"].frame).toDF(
        f"{prefix}_places", f"{prefix}_mean_dem"
    )
    top_word = (
        tables["word_counts"]
        .frame.filter(col("word") != "")
        .orderBy(desc("count"), "word")
        .limit(1)
        .toDF("top_word", "top_word_count")
    )
    top_country = questions.most_common_country(
        places, loaded_countries.records
    ).select(col("country_name").alias("top_country"))
    summary = (
        combine_single_rows(
            elevation_stats, top_word, top_country, hotels_within_radius(places, centre)
        )
        .fillna({"top_country": ""})
        .select(
            lit(loaded_places.accepted).cast("bigint").alias("places"),
            lit(loaded_places.rejected).cast("bigint").alias("rejected"),
            "*",
        )
    )
    return write_table(summary, output, "summary").frame


@scratch_scope()
def deduplicate_gazetteer(
    spark: SparkSession, stored_path: str, output: str, radius_km: float = 0.2
) -> DataFrame:
    """Write the deduplicated gazetteer as ``places``; write and return the ``kept_ids`` mapping.

    Records match if they are within ``radius_km`` and have the same name, ignoring ASCII case and
    surrounding spaces. Matches are grouped transitively, and each group keeps its most recently
    modified record, with ties broken by the smallest id. ``kept_ids`` maps every ``place_id`` to its
    canonical ``kept_id``, with the group size in ``entries``. Records without a name or a valid
    position never match.
    """
    require_disjoint_paths(spark, output, stored_path)
    places = read_table(spark, stored_path, "places")
    candidates = places.filter(has_valid_position()).withColumn(
        "name", lower_ascii(trim("place_name"))
    )
    groups = chained_groups(
        candidates.filter("name != ''"), "place_id", radius_km, ["name"]
    )
    members = places.select("place_id", "modified_on").join(groups, "place_id", "left")
    members = materialize(
        members.withColumn("group_id", coalesce("group_id", "place_id"))
    ).frame

    canonical_id = max_by(
        "place_id", struct("modified_on", bitwise_not("place_id"))
    ).alias("kept_id")
    canonical_ids = materialize(
        members.groupBy("group_id").agg(canonical_id, count("*").alias("entries"))
    )
    id_map = join_skewed(members, canonical_ids.frame, ["group_id"]).select(
        "place_id", "kept_id", "entries"
    )
    kept_ids = write_table(id_map, output, "kept_ids").frame
    write_table(
        places.join(kept_ids.filter("place_id != kept_id"), "place_id", "left_anti"),
        output,
        "places",
    )
    return kept_ids
