"""Helpers to split, normalize and count words delimited by ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from wayline.llm.arrays import iter_text_chunks, iter_text_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all ``texts`` in order, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing ASCII punctuation."""
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))


def count_words(texts: DataFrame, plain: bool = False) -> DataFrame:
    """Count the words in ``text`` per group, returning ``group``, ``word`` and ``count``.

    ``group`` must be a non-null string. With ``plain``, words are normalized by
    :func:`normalize_words`. Counts are pre-aggregated per batch before the shuffle.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_text_chunks(batch["text"])
        ):
            for group in chunk["group"].unique():
                group_texts = chunk["text"].filter(pc.equal(chunk["group"], group))
                words = pa.chunked_array(
                    [
                        split_words(group_texts[text_slice])[0]
                        for text_slice in iter_text_slices(group_texts)
                    ]
                )
                words, counts = words.value_counts().flatten()
                columns = {
                    "word": normalize_words(words) if plain else words,
                    "count": counts,
                }
                yield pa.record_batch(
                    {"group": pa.repeat(group, len(words)), **columns}
                )

    partial_counts = texts.mapInArrow(
        count_batches, "group string, word string, count bigint"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("count").alias("count"))
