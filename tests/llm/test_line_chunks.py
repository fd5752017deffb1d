"""Tests for line chunk deduplication against a sequential reference implementation."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpus import (
    make_documents,
    make_skewed_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir, collect_tuples
from wayline.llm.line_chunks import line_chunks, remove_repeated_chunks
from wayline.llm.queries import line_chunk_removal
from wayline.llm.tables import load_corpus_table

RESULT_COLUMNS = ("doc_id", "text", "n_removed_chunks", "n_removed_lines")


def brute_force(rows, min_lines=2):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, n_duplicates, removed_indices = (text or "").split("\n"), 0, set()
        for start in range(len(lines) - min_lines + 1):
            chunk = "\n".join(lines[start : start + min_lines])
            if chunk in seen:
                n_duplicates += 1
                removed_indices.update(range(start, start + min_lines))
            if chunk.encode().strip():
                seen.add(chunk)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(remaining_lines),
            n_duplicates,
            len(removed_indices),
        )
    return [results[row[:2]] for row in rows]


@pytest.mark.parametrize("min_lines", [2, 4])
def test_edge_case_rows_keep_first_occurrence_of_each_chunk(spark, min_lines):
    rows = make_edge_case_rows()
    cleaned = remove_repeated_chunks(make_documents(spark, rows), min_lines=min_lines)
    assert_rows(cleaned.select(*RESULT_COLUMNS), brute_force(rows, min_lines))


def test_fully_removes_short_duplicate_passages_regardless_of_context(spark):
    rng, rows, expected = random.Random(2), [], []
    for length in range(2, 6):
        passage = [generate_text(rng, 30, line_words=30) for _ in range(length)]
        for copy_index, context_lengths in enumerate(product((2, 0, 1, 3), repeat=2)):
            prefix, suffix = (
                [generate_text(rng, 12) for _ in range(count)]
                for count in context_lengths
            )
            doc_id = len(rows)
            text = "\n".join(prefix + passage + suffix)
            rows.append((doc_id, text))
            expected.append(
                (doc_id, "\n".join(prefix + suffix), length)
                if copy_index
                else (doc_id, text, 0)
            )
    cleaned = remove_repeated_chunks(make_documents(spark, rows))
    assert_rows(cleaned.select("doc_id", "text", "n_removed_lines"), expected)


def test_removes_duplicate_chunks_within_document_but_keeps_single_lines(spark):
    rows = [(1, "a\nb\nc\na\nb"), (2, "x\nb\ny"), (3, "z\nz\nz\nz"), (4, "\n\n\n")]
    expected = [
        (1, "a\nb\nc", 1, 2),
        (2, "x\nb\ny", 0, 0),
        (3, "z", 2, 3),
        (4, "\n\n\n", 0, 0),
    ]
    assert_rows(
        remove_repeated_chunks(make_documents(spark, rows)).select(*RESULT_COLUMNS),
        expected,
    )


def test_chunk_boundaries_are_shift_invariant(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 1200)
    shifted = make_documents(
        spark, [(n, f"{generate_text(rng, 12 * n)}\n{passage}") for n in (1, 2, 5)]
    )
    first, *others = (
        row[0] for row in shifted.select(line_chunks(col("text"))).collect()
    )
    assert len(first) > 20 and all(set(first[3:]) <= set(other) for other in others)


def test_frequent_passage_is_kept_only_in_first_document(spark, beyond_broadcast):
    rng = random.Random(1)
    passage = generate_text(rng, 150)
    rows = [
        (n, f"{generate_text(rng, 12 * (n % 4 + 1))}\n{passage}\n{passage}")
        for n in range(120)
    ]
    expected = brute_force(rows)
    assert all(n_removed for _, _, n_removed, _ in expected)
    assert_rows(
        remove_repeated_chunks(make_documents(spark, rows)).select(*RESULT_COLUMNS),
        expected,
    )


def test_heavily_duplicated_row_uses_salted_join(spark, beyond_broadcast, capsys):
    rows = make_skewed_rows()
    cleaned = remove_repeated_chunks(make_documents(spark, rows))
    assert_rows(cleaned.select(*RESULT_COLUMNS), brute_force(rows))
    cleaned.explain()
    assert re.search(r"Join \[row_key#\w+, _salt#", capsys.readouterr().out)


def test_deduplicates_long_document_without_truncation(spark):
    text = "\n".join(map(str, range(200_000)))
    rows = [(1, text), (2, f"title\n{text}")]
    assert_rows(
        remove_repeated_chunks(make_documents(spark, rows)).select(*RESULT_COLUMNS),
        brute_force(rows),
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_xxhash64 = xxhash64

    def hash_with_collisions(*columns):
        return (
            lit(7).cast("bigint")
            if isinstance(columns[0], str)
            else original_xxhash64(*columns)
        )

    monkeypatch.setattr(F, "xxhash64", hash_with_collisions)
    rows = [(1, "a\nb"), (2, "a\nb"), (3, "c\nd"), (4, "e\nf"), (5, "e\nf")]
    cleaned = remove_repeated_chunks(make_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_rows(cleaned, [(1, "a\nb"), (2, ""), (3, "c\nd"), (4, "e\nf"), (5, "")])


def test_extra_columns_pass_through_despite_internal_name_conflicts(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "a\nb")]),
        "chunk",
        "row_key",
        "suspects",
        "n_removed_lines",
    )
    (row,) = remove_repeated_chunks(docs).collect()
    assert (row.text, row.chunk, row.row_key, row.suspects, row.n_removed_lines) == (
        "a\nb",
        *["mine"] * 3,
        0,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []


def test_line_chunk_removal_query_matches_brute_force(spark):
    data_dir = sample_data_dir("sf0.001")
    expected = brute_force(
        collect_tuples(load_corpus_table(spark, data_dir, "documents"))
    )
    assert_rows(line_chunk_removal(spark, data_dir), expected)
