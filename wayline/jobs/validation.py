"""Data quality jobs that quarantine malformed input lines and audit the stored flights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wayline.functions.rows import sum_or_zero
from wayline.operators.frames import union_all
from wayline.plans.quality import find_invalid_flights, count_violations_by_rule
from wayline.sources import feeds
from wayline.sources.line_format import MALFORMED, REJECT_COLUMNS, SKIPPED, WELL_FORMED
from wayline.sources.lines import read_lines
from wayline.storage.files import exists, require_disjoint_paths
from wayline.storage.output import write_table
from wayline.storage.scratch import materialize

# Feeds with a single format. In the lookup feed, the format depends on the file name.
FEED_FORMATS = {
    "flight_lines": feeds.FLIGHTS,
    "place_lines": feeds.PLACES,
    "social_lines": feeds.SOCIAL_LINKS,
    "player_lines": feeds.PLAYERS,
}
LOOKUP_FEED = "lookup_lines"
FEEDS = (*FEED_FORMATS, LOOKUP_FEED)


def validate_feeds(
    spark: SparkSession, paths: Mapping[str, str], quarantine_path: str
) -> DataFrame:
    """Validate the files at ``paths``, keyed by feed name, and report line counts per file.

    Returns one row per file with its ``feed``, ``file_name``, total ``line_count``, the
    ``well_formed``, ``skipped`` and ``malformed`` counts, the ``first_malformed`` line id and its
    ``file_path``. Malformed lines are appended unchanged to the table at ``quarantine_path``, with
    their source file and rejection reason, unless they are already quarantined.
    """
    require_disjoint_paths(spark, quarantine_path, *paths.values())
    classified = union_all(
        _classify(feed, read_lines(spark, path, "file", with_paths=True)).withColumn(
            "feed", lit(feed)
        )
        for feed, path in paths.items()
    )

    # Compute both outputs in one pass: malformed lines keep their own rows, the rest are aggregated.
    is_malformed = col("status") == MALFORMED
    detail_cols = (
        when(is_malformed, col(name)).alias(name) for name in ("line_id", "line_text")
    )
    counts = materialize(
        classified.select(
            "feed", "file_path", "file_name", "status", "reason", *detail_cols
        )
        .groupBy("feed", "file_path", "status", *REJECT_COLUMNS)
        .count()
    ).frame

    _add_to_quarantine(
        counts.filter(is_malformed).select("feed", "file_path", *REJECT_COLUMNS),
        quarantine_path,
    )
    report = counts.groupBy("feed", "file_name", "file_path").agg(
        F.sum("count").alias("line_count"),
        *(
            sum_or_zero(when(col("status") == status, col("count"))).alias(status)
            for status in (WELL_FORMED, SKIPPED, MALFORMED)
        ),
        F.min("line_id").alias("first_malformed"),
    )
    return report.selectExpr("* EXCEPT (file_path)", "file_path")


def _classify(feed: str, lines: DataFrame) -> DataFrame:
    if feed != LOOKUP_FEED:
        return FEED_FORMATS[feed].classify(lines)
    file_name = col("file_name")
    lookups = (
        feeds.LOOKUPS[table].classify(lines.filter(file_name == name))
        for table, name in feeds.LOOKUP_FILES.items()
    )
    unmatched_lines = lines.filter(~file_name.isin(*feeds.LOOKUP_FILES.values()))
    return union_all([*lookups, unmatched_lines.withColumn("status", lit(SKIPPED))])


def _add_to_quarantine(malformed: DataFrame, quarantine_path: str) -> None:
    spark = malformed.sparkSession
    if exists(spark, quarantine_path):
        quarantined = spark.read.schema(malformed.schema).parquet(quarantine_path)
        malformed = malformed.join(
            quarantined, ["feed", "file_path", "line_id", "line_text"], "left_anti"
        )
    malformed.write.mode("append").parquet(quarantine_path)


def audit_flights(flights: DataFrame, output: str) -> DataFrame:
    """Write invalid, inconsistent and duplicate flights to ``offenders`` for review.

    Each flight is written once, with its number of ``copies`` and its ``broken_rules``. Returns the
    number of ``violations`` per ``rule_name``.
    """
    invalid_flights = write_table(find_invalid_flights(flights), output, "offenders")
    return count_violations_by_rule(invalid_flights.frame)
