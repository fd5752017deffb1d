"""Load raw input into typed records, counting and quarantining malformed lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayline.sources import feeds
from wayline.sources.line_format import LineFormat, split_valid_and_rejected
from wayline.sources.lines import is_line_table, read_lines
from wayline.storage.output import write_table
from wayline.storage.scratch import materialize

logger = logging.getLogger(__name__)

FLIGHTS_VIEW = "airtraffic"


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


@dataclass(frozen=True)
class LoadResult:
    """The typed records from a load, with accepted and rejected row counts."""

    numbered: DataFrame
    accepted: int
    rejected: int

    @property
    def records(self) -> DataFrame:
        """The records in ``numbered`` without the ``file_name`` and ``line_id`` lineage columns."""
        return self.numbered.drop("file_name", "line_id")


def load_lines(
    lines: DataFrame,
    line_format: LineFormat,
    quarantine: str,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> LoadResult:
    """Parse ``lines`` and quarantine malformed lines with their rejection reasons.

    Rejected lines are written to the table ``rejected_<format name>`` under ``quarantine``. If
    there are any, a ``strict`` load then raises :class:`MalformedLineError`.

    The text is read and validated once. The fields in ``columns`` (default: all) are materialized
    as a columnar table, so downstream steps avoid reparsing and read only the columns they need.
    """
    parsed_table = materialize(line_format.parse(lines, columns))
    valid_df, rejected_df = split_valid_and_rejected(parsed_table.frame)
    rejects = write_table(rejected_df, quarantine, f"rejected_{line_format.name}")
    if rejects.rows and strict:
        first_reject = rejects.frame.orderBy("file_name", "line_id").first()
        raise MalformedLineError(
            f"{rejects.rows} malformed line(s), see {rejects.path}; "
            f"in {first_reject.file_name}: {first_reject.reason}: {first_reject.line_text!r}"
        )
    accepted_count = parsed_table.rows - rejects.rows
    logger.info(
        "loaded %d records; set %d lines aside in %s",
        accepted_count,
        rejects.rows,
        rejects.path,
    )
    return LoadResult(valid_df, accepted_count, rejects.rows)


def load_flights(
    spark: SparkSession, path: str, quarantine: str, strict: bool = False
) -> LoadResult:
    """Load flight CSV files into 29 typed columns and register the ``airtraffic`` temp view."""
    result = load_lines(
        read_lines(spark, path), feeds.FLIGHTS, quarantine, strict=strict
    )
    result.records.createOrReplaceTempView(FLIGHTS_VIEW)
    return result


def register_flights_csv_view(spark: SparkSession, path: str) -> None:
    """Register the ``airtraffic`` temp view over flight CSV files, parsed at query time."""
    records = feeds.FLIGHTS.records(read_lines(spark, path))
    records.drop("file_name", "line_id").createOrReplaceTempView(FLIGHTS_VIEW)


def load_lookup(
    spark: SparkSession, path: str, table: str, quarantine: str, strict: bool = False
) -> LoadResult:
    """Load the ``carriers``, ``airports`` or ``country_codes`` CSV and register it as a temp view.

    A line table may contain multiple files, so it is filtered to this lookup's source file.
    """
    lines = read_lines(spark, path, number_by="file")
    if is_line_table(path):
        lines = lines.filter(col("file_name") == feeds.LOOKUP_FILES[table])
    result = load_lines(lines, feeds.LOOKUPS[table], quarantine, strict=strict)
    result.records.createOrReplaceTempView(table)
    return result


def load_places(
    spark: SparkSession,
    path: str,
    quarantine: str,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load headerless gazetteer TSV files, optionally selecting only ``columns``."""
    return load_lines(
        read_lines(spark, path), feeds.PLACES, quarantine, columns, strict
    )


def load_links(
    spark: SparkSession, path: str, quarantine: str, strict: bool = False
) -> LoadResult:
    """Load console dumps of user links, skipping headers, divider lines and unrelated output."""
    return load_lines(
        read_lines(spark, path), feeds.SOCIAL_LINKS, quarantine, strict=strict
    )


def load_players(
    spark: SparkSession,
    path: str,
    quarantine: str,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load headerless player CSV files, optionally selecting only ``columns``."""
    return load_lines(
        read_lines(spark, path), feeds.PLAYERS, quarantine, columns, strict
    )
