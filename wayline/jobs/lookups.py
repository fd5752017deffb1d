"""Refresh the lookup tables and record the differences in a change log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wayline.operators.frames import union_all
from wayline.session import run_concurrently
from wayline.sources import feeds
from wayline.sources.loading import load_lookup
from wayline.storage.files import require_disjoint_paths
from wayline.storage.output import write_table
from wayline.storage.scratch import scratch_scope

# The (code, name) columns of each lookup table.
_CODE_AND_NAME_COLUMNS = {
    "carriers": ("code", "description"),
    "airports": ("iata", "airport"),
    "country_codes": ("code", "country_name"),
}


@scratch_scope()
def refresh_lookups(
    old: Mapping[str, DataFrame],
    paths: Mapping[str, str],
    flights: DataFrame,
    places: DataFrame,
    output: str,
) -> DataFrame:
    """Write the lookup tables from ``paths``, keyed by table name, and diff them against ``old``.

    Writes and returns ``codes``, with one row per ``file_name`` and ``code``. Each row holds the
    ``outcome`` (``added``, ``dropped``, ``changed``, or ``kept`` if its set of records is unchanged),
    the minimum ``old_name`` and ``new_name``, and the number of stored rows that reference the code
    in ``used_by``. Codes that are not ``kept`` are also written to ``changes``. Malformed lines go
    to ``rejected_<table>``.
    """
    spark = flights.sparkSession
    require_disjoint_paths(spark, output, *paths.values())
    references = {
        "carriers": flights.select("unique_carrier"),
        "airports": flights.select(explode(array("origin", nullif("dest", "origin")))),
        "country_codes": places.select("country_code"),
    }

    def refresh_table(table: str) -> DataFrame:
        new = write_table(
            load_lookup(spark, paths[table], table, output).records, output, table
        ).frame
        new.createOrReplaceTempView(table)
        diff = _diff_lookup(
            old[table], new, references[table], *_CODE_AND_NAME_COLUMNS[table]
        )
        return diff.select(lit(feeds.LOOKUP_FILES[table]).alias("file_name"), "*")

    diffs = run_concurrently(
        spark, {table: partial(refresh_table, table) for table in paths}
    )
    codes = write_table(union_all(diffs.values()), output, "codes").frame
    write_table(codes.filter("outcome != 'kept'"), output, "changes")
    return codes


def _diff_lookup(
    old: DataFrame, new: DataFrame, refs: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    def aggregate_by_code(snapshot: DataFrame, side: str) -> DataFrame:
        records = sort_array(collect_set(struct(*new.columns)))
        min_name = F.min(name_col).alias(f"{side}_name")
        return snapshot.groupBy(col(code_col).alias("code")).agg(
            records.alias(side), min_name
        )

    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(col("old") == col("new"), "kept")
        .otherwise("changed")
    )
    reference_count = zeroifnull("count").alias("used_by")
    return (
        aggregate_by_code(old, "old")
        .join(aggregate_by_code(new, "new"), "code", "full")
        .filter("code IS NOT NULL")
        .join(refs.toDF("code").groupBy("code").count(), "code", "left")
        .select(
            "code", outcome.alias("outcome"), "old_name", "new_name", reference_count
        )
    )
