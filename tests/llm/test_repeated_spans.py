"""Tests for repeated span removal, checked against a brute-force index of all byte windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents,
    make_skewed_rows,
    make_edge_case_rows,
    spy_on_results,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir, collect_tuples
from wayline.llm import repeated_spans
from wayline.llm.arrays import stable_argsort
from wayline.llm.fragments import Fragments
from wayline.llm.queries import repeated_span_removal
from wayline.llm.repeated_spans import remove_repeated_spans
from wayline.llm.suffix_sort import byte_bucket_pointers
from wayline.llm.tables import load_corpus_table


def brute_force(rows, length):
    """Return each row's id, remaining bytes and removed spans."""
    docs = [
        (row[0], np.inf if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, kept_bytes, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]


def assert_matches_brute_force(spark, rows, length, block_bytes):
    result = remove_repeated_spans(
        make_documents(spark, rows), length, block_bytes
    ).collect()
    actual = [
        (row.doc_id, bytes(row.kept_bytes), list(map(tuple, row.removed_spans)))
        for row in result
    ]
    assert_rows(actual, brute_force(rows, length))


@pytest.mark.parametrize("bits", [0, 3, 40, 64])
def test_argsort_is_stable_for_any_key_width(bits):
    keys = (
        np.random.default_rng(0).integers(2**bits, size=500, dtype=np.uint64).repeat(3)
    )
    assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


@pytest.mark.parametrize("depth", [1, 7, 8, 29, 50])
def test_bucket_pointers_order_suffixes_by_prefix(depth):
    rng = random.Random(depth)
    data = b"".join(
        rng.choices([b"ab" * 20, b"\x00" * 30, b"a", b"\xff", b"abb"], k=150)
    )
    pointers = byte_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    buckets = sorted(
        {
            (pointers[pos], data[pos : pos + depth])
            for pos in range(len(data) - depth + 1)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(buckets, buckets[1:]))


def test_equal_windows_share_an_anchor_and_are_covered_once():
    data = bytes(random.Random(0).choices(b"ab", k=40_000)) + b"c" * 300
    offsets = np.array([0, 0, 5, 20_000, len(data), len(data)])
    unsplit = Fragments.of(np.frombuffer(data, np.uint8), offsets, 12)
    for fragments in (unsplit, unsplit.scatter(unsplit.anchors % 3 == 0)):
        runs = zip(fragments.starts, fragments.windows, fragments.anchors)
        windows = [
            (pos, anchor)
            for start, count, anchor in runs
            for pos in range(start, start + count)
        ]
        assert [pos for pos, _ in windows] == [
            *range(5, 20_000 - 11),
            *range(20_000, len(data) - 11),
        ]
        window_anchors = {(data[pos : pos + 12], anchor) for pos, anchor in windows}
        assert len(window_anchors) == len(dict(window_anchors))


@pytest.mark.parametrize("block_bytes", [20_000, 2**22])
def test_edge_case_rows_match_brute_force(spark, block_bytes):
    assert_matches_brute_force(spark, make_edge_case_rows(), 50, block_bytes)


def test_length_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    text = "".join(map(chr, range(40, 120)))
    rows = [
        (1, text[:50]),
        (2, text[50:]),
        (3, f"#{text[:49]}#"),
        (4, f"!{text[:50]}!"),
        (5, text[25:75]),
    ]
    result_df = remove_repeated_spans(make_documents(spark, rows)).filter(
        "size(removed_spans) > 0"
    )
    assert [(row.doc_id, bytes(row.kept_bytes)) for row in result_df.collect()] == [
        (4, b"!!")
    ]


def test_splitting_skewed_anchors_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWDED_FRAGMENTS", 3)
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(150)]
    assert_matches_brute_force(spark, rows, 14, 3000)


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, monkeypatch):
    partitioned_dfs = spy_on_results(monkeypatch, repeated_spans, "deal_by_position")
    assert_matches_brute_force(spark, make_skewed_rows(), 50, 8000)
    assert (
        max(
            row_count
            for _, row_count in partitioned_dfs[0].groupBy("block").count().collect()
        )
        < 40
    )


def test_extra_columns_pass_through_despite_name_conflicts(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "x")]), "block", "address", "KEPT_bytes"
    )
    (row,) = remove_repeated_spans(docs).collect()
    assert tuple(row)[5:] == ("mine", "mine", b"x", "mine", "mine", "mine", [])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_query_counts_and_hashes_match_brute_force(spark):
    data_dir = sample_data_dir("sf0.001")
    rows = collect_tuples(load_corpus_table(spark, data_dir, "documents"))
    sizes = {row[0]: len((row[1] or "").encode()) for row in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in brute_force(rows, 50)
    ]
    assert any(row[2] for row in expected)
    assert_rows(repeated_span_removal(spark, data_dir), expected)
