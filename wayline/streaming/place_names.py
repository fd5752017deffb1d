"""Track the current name of each place in Spark's keyed streaming state."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright, unix_date, zeroifnull
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wayline.sources.line_format import REJECT_COLUMNS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Place IDs that differ only in this many low bits share a state key, avoiding most Python calls.
BUCKET_SHIFT_BITS = 10

_STATE_SCHEMA = (
    "places array<struct<place_id: bigint, day: int, line: bigint, name: string>>"
)
_CHANGES_SCHEMA = "file_name string, line_id bigint, line_text string, reason string, name string, replaces string"
_VERSION_ORDER = ["day", "line", "file_path", "file_block_start"]


def name_changes(parsed_df: DataFrame) -> DataFrame:
    """Return a change stream with each place's new ``name`` and the name it ``replaces``.

    ``parsed_df`` must include ``file_path`` and ``file_block_start``, which order lines that have
    no ID; for those lines, later batches take precedence. Malformed lines are passed through so
    each line is parsed only once. Versions are deduplicated before the shuffle to reduce skew from
    frequently updated places.
    """
    versions_df = parsed_df.select(
        *REJECT_COLUMNS,
        # Salt malformed lines with negative IDs to distribute them without colliding with real IDs.
        coalesce(
            "place_id", F.hash("line_id", "line_text").bitwiseOR(-(2**15))
        ).alias("place_id"),
        zeroifnull(unix_date("modified_on")).alias("day"),
        zeroifnull("line_id").alias("line"),
        "file_path",
        "file_block_start",
        "place_name",
        lit(0).alias("part"),
    )
    return (
        versions_df.mapInPandas(_deduplicate_batches, versions_df.schema)
        .withColumn("neighbours", shiftright("place_id", BUCKET_SHIFT_BITS))
        .groupBy("neighbours")
        .applyInPandasWithState(
            _update_name_state,
            _CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def _latest_per_place(versions_pdf: pd.DataFrame) -> pd.DataFrame:
    sorted_pdf = versions_pdf.sort_values([*_VERSION_ORDER, "part"], kind="stable")
    return sorted_pdf[
        (sorted_pdf["place_id"] < 0) | ~sorted_pdf.duplicated("place_id", keep="last")
    ]


def _deduplicate_batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch_index, pdf in enumerate(parts):
        yield _latest_per_place(pdf.assign(part=batch_index))


def _update_name_state(
    key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if key[0] < 0:
        yield from (
            pdf[list(REJECT_COLUMNS)].assign(name=None, replaces=None) for pdf in parts
        )
        return

    incoming_versions = {}
    for pdf in parts:
        for place_id, *version in zip(
            *(
                pdf[column]
                for column in ("place_id", *_VERSION_ORDER, "part", "place_name")
            )
        ):
            incoming_versions[place_id] = max(
                version, incoming_versions.get(place_id, version)
            )
    current_versions = {
        place[0]: tuple(place) for place in (state.get[0] if state.exists else ())
    }
    changes = []
    for place_id, (day, line_id, *_, name) in incoming_versions.items():
        _, *stored_version, previous_name = current_versions.get(
            place_id, (place_id, day, line_id, None)
        )
        if [day, line_id] >= stored_version:
            current_versions[place_id] = place_id, day, line_id, name
            changes.append([None] * len(REJECT_COLUMNS) + [name, previous_name])
    if changes:
        state.update((list(current_versions.values()),))
        yield pd.DataFrame(changes, columns=[*REJECT_COLUMNS, "name", "replaces"])
