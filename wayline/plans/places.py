"""Gazetteer queries on place elevations, names and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, max_by

from wayline.functions.text import split_on_spaces, split_words
from wayline.operators.frames import union_all
from wayline.operators.joins import deduplicate_lookup
from wayline.operators.percentiles import exact_percentiles
from wayline.operators.ranking import count_by, top_per_group
from wayline.operators.sketches import frequent_items
from wayline.plans.hotels import HOTEL_DEDUP_KEY, is_hotel


def _with_country_name(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add ``country_name`` after ``country_code``, using an empty string for unmatched codes."""
    country_names = deduplicate_lookup(
        country_codes, "code", "country_name", as_key="country_code"
    )
    joined = df.join(country_names, "country_code", "left").fillna({"country_name": ""})
    return joined.select(
        "country_code", "country_name", *df.drop("country_code").columns
    )


def country_elevations(places: DataFrame, country_code: str) -> DataFrame:
    """Return the non-null elevations (``dem``) of the places in the given country."""
    in_country = col("country_code") == country_code
    return places.filter(in_country & col("dem").isNotNull()).select("dem")


def mean_elevation(places: DataFrame, *group_cols: str) -> DataFrame:
    """Return the non-null elevation count (``measured``) and ``mean_dem``, overall or per group."""
    return places.groupBy(*group_cols).agg(
        count("dem").alias("measured"), avg("dem").alias("mean_dem")
    )


def place_name_word_counts(places: DataFrame) -> DataFrame:
    """Count the words in place names, most frequent first.

    Names are split on every space, so leading and consecutive spaces produce empty tokens,
    which are also counted.
    """
    words = places.select(explode(split_on_spaces("place_name")).alias("word"))
    return count_by(words, "word")


def country_top_words(places: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most common non-empty words in the place names of each country."""
    word_counts = (
        places.filter(col("country_code") != "")
        .select("country_code", explode(split_words("place_name")).alias("word"))
        .groupBy("country_code", "word")
        .count()
    )
    top_words = top_per_group(
        word_counts, ["country_code"], [desc("count"), "word"], k, "word_rank"
    )
    return top_words.select("country_code", "word_rank", "word", "count")


def approx_frequent_place_words(
    places: DataFrame, support: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find words with a relative frequency above ``support``, using a frequent-items sketch."""
    words = places.select(explode(split_words("place_name")).alias("word"))
    return frequent_items(words, "word", support, error)


def most_common_country(places: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return the country with the most ``places``, treating null codes as empty strings."""
    codes = places.select("country_code").fillna("")
    top_country = (
        count_by(codes, "country_code").limit(1).withColumnRenamed("count", "places")
    )
    return _with_country_name(top_country, country_codes)


def country_profile(places: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return each country code's name, place and hotel counts, median elevation and highest place."""
    elevation_stats = (
        places.groupBy("country_code", "dem")
        .agg(count("*").alias("places"), F.min("place_id").alias("place_id"))
        .groupBy("country_code")
        .agg(
            F.sum("places").alias("places"),
            F.max("dem").alias("max_dem"),
            max_by("place_id", "dem").alias("highest_place_id"),
        )
    )
    medians = exact_percentiles(places, {"median_dem": ("dem", 0.5)}, ["country_code"])
    hotels = (
        places.filter(is_hotel()).select("country_code", *HOTEL_DEDUP_KEY).distinct()
    )
    # Union and aggregate to combine the results by country code, including null, in one shuffle.
    profiles = (
        union_all([elevation_stats, medians, hotels])
        .groupBy("country_code")
        .agg(
            F.max("places").alias("places"),
            count("place_name").alias("hotels"),
            *(
                F.max(name).alias(name)
                for name in ("median_dem", "max_dem", "highest_place_id")
            ),
        )
    )
    return _with_country_name(profiles, country_codes)
