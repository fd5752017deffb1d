"""Corpus-wide deduplication of multi-line chunks, using only built-in Spark functions.

Non-overlapping chunks would miss a duplicate passage unless two chunk boundaries fell within it. A sliding
window starts a chunk at every line, so a duplicate passage is fully covered regardless of the surrounding text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wayline.llm.frames import AliasedInput, let, materialize_and_free_shuffle
from wayline.operators.joins import SALT_COLUMN, SaltingPlan, join_skewed
from wayline.storage.scratch import materialize


def line_chunks(text: Column, min_lines: int = 2) -> Column:
    """Return every chunk of ``min_lines`` consecutive lines, in order; a shorter text has none."""
    if min_lines < 2:
        raise ValueError("min_lines must be at least 2")

    def build_chunks(lines: Column) -> Column:
        starts = F.filter(
            _line_numbers(lines), lambda start: start + min_lines <= size(lines)
        )
        return transform(starts, lambda start: _chunk_at(lines, start, min_lines))

    return let(split(text, "\n"), build_chunks)


def remove_repeated_chunks(docs: DataFrame, *, min_lines: int = 2) -> DataFrame:
    """Remove every run of ``min_lines`` or more lines that occurs earlier in the corpus.

    Returns every row of ``docs`` with the deduplicated ``text``, plus ``n_removed_chunks`` and
    ``n_removed_lines``, which replace columns of the same names. Chunks overlap (see
    :func:`line_chunks`), and a line in several removed chunks is counted once. Occurrences are ordered
    by ``doc_id`` (nulls last), then by position in the text, so the first occurrence of a line is
    always kept. Hashes only identify candidates: a chunk is removed only if its bytes equal those of
    the first occurrence.

    Texts with fewer than ``min_lines`` lines are unchanged, and whitespace-only chunks are ignored. A
    null text stays null, and a fully removed text becomes empty. Rows with the same ``doc_id`` and text
    count as one document and get the same result; different texts sharing an id are ordered by a hash.
    Empty input produces empty output.

    Chunks are pre-aggregated before the shuffle, which moves each line up to ``min_lines`` times.
    Hot chunks and heavily duplicated rows are salted to avoid skew.
    """
    source = AliasedInput(docs)
    doc_id, text = source["doc_id"], source["text"]
    chunks = line_chunks(text, min_lines)
    keyed_df = source.rows.withColumn("row_key", xxhash64(doc_id, text))

    location = struct(doc_id.isNull().alias("has_no_id"), doc_id, "row_key", "position")
    occurrences_df = (
        keyed_df.select(
            doc_id, "row_key", posexplode(chunks).alias("position", "chunk")
        )
        .filter(col("chunk").rlike(r"\S"))
        .select(xxhash64("chunk").alias("chunk_hash"), "chunk", location.alias("place"))
    )
    duplicate_chunks = materialize_and_free_shuffle(
        occurrences_df.groupBy("chunk_hash", "chunk")
        .agg(F.min("place").alias("first_place"), count("*").alias("count"))
        .filter("count > 1")
    )
    locations = materialize(occurrences_df.drop("chunk"))
    candidates_df = (
        join_skewed(locations.frame, duplicate_chunks.frame, ["chunk_hash"])
        .filter("place > first_place")
        .groupBy("place.row_key")
        .agg(
            collect_set(
                _chunk_with_position(col("chunk"), col("place.position"))
            ).alias("suspects")
        )
    )

    def deduplicate_lines(lines: Column) -> Column:
        def is_duplicate(candidate: Column) -> Column:
            return (
                _chunk_at(lines, candidate["position"], min_lines) == candidate["chunk"]
            )

        def get_line_range(duplicate: Column) -> Column:
            return sequence(
                duplicate["position"], duplicate["position"] + min_lines - 1
            )

        def remove_duplicates(duplicates: Column) -> Column:
            def build_result(retained_indices: Column) -> Column:
                retained_text = array_join(
                    transform(retained_indices, lambda index: lines[index]), "\n"
                )
                return _result_struct(
                    retained_text,
                    size(duplicates),
                    size(lines) - size(retained_indices),
                )

            removed_indices = flatten(transform(duplicates, get_line_range))
            return let(
                array_except(_line_numbers(lines), removed_indices), build_result
            )

        return let(F.filter("suspects", is_duplicate), remove_duplicates)

    unchanged_result = when(isnull("suspects"), _result_struct(text, lit(0), lit(0)))
    result = unchanged_result.otherwise(let(split(text, "\n"), deduplicate_lines))
    join_keys = ["row_key"]
    salting = SaltingPlan.detect(
        locations.frame.select("place.row_key"), join_keys, at_most=locations.rows
    )
    if salting.hot:
        keyed_df = salting.spread(keyed_df, spark_partition_id())
        candidates_df = salting.replicate(candidates_df)
        join_keys = [*join_keys, SALT_COLUMN]
    joined_df = keyed_df.join(candidates_df, join_keys, "left").select(
        "*", inline(array(result))
    )
    return source.restore(joined_df, "text", "n_removed_chunks", "n_removed_lines")


def _line_numbers(lines: Column) -> Column:
    return sequence(lit(0), size(lines) - 1)


def _chunk_at(lines: Column, start: Column, length: int) -> Column:
    # Spark's ``slice`` would copy all lines of the text for every chunk.
    return concat_ws("\n", *(get(lines, start + offset) for offset in range(length)))


def _chunk_with_position(chunk: Column, position: Column) -> Column:
    return struct(position.alias("position"), chunk.alias("chunk"))


def _result_struct(
    text: Column, n_removed_chunks: Column, n_removed_lines: Column
) -> Column:
    return struct(
        text.alias("text"),
        n_removed_chunks.cast("bigint").alias("n_removed_chunks"),
        n_removed_lines.cast("bigint").alias("n_removed_lines"),
    )
