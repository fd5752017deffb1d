"""Tests for sequence packing: tokenizer round trips, and bin completion checked against exhaustive search."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir, collect_tuples
from wayline.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from wayline.llm.packing import assemble_sequences, pack_documents
from wayline.llm.queries import sequence_packing, default_tokenizer_file
from wayline.llm.tables import load_corpus_table
from wayline.llm.tokenizing import Encoder, bytes_per_token


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count over all item orders, using dynamic programming on subsets."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        prev_states = (
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        next_states = (
            (n, used + size) if used + size <= capacity else (n + 1, size)
            for n, used, size in prev_states
        )
        best.append(min(next_states))
    return best[-1][0]


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, stop - capacity)
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def check_contiguous_sequences(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_bin_completion_is_optimal_for_small_inputs():
    rng, improved_count = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([7, 20, 101])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 9))]
        bins = pack_bins(sizes, capacity, 10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= capacity
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        improved_count += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert improved_count


def test_falls_back_to_best_fit_when_search_budget_is_exhausted():
    sizes = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert len(pack_bins(sizes, 100, 3)) == len(best_fit_decreasing(sizes, 100)) == 11
    assert len(pack_bins(sizes, 100, 100)) == 9
    assert pack_bins([], 100, 100) == []


@pytest.mark.parametrize(
    ("name", "in_parts"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_encoder_ids_match_tokenizer(name, in_parts):
    tokenizer_json = (
        Path(default_tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    rng = random.Random(0)
    fragments = [*"ab'sst.,.  \n\n\t\r1é×  \x85漢🙂", "<|endoftext|>", " the"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    token_sizes = bytes_per_token(tokenizer_json)
    assert (token_sizes is not None) == in_parts
    encoder = Encoder(tokenizer_json, token_sizes)
    for texts in (
        EDGE_CASE_TEXTS + fuzz_texts,
        [None, ""],
        ["long text " * 60_000, None],
    ):
        batches = encoder.encode(pa.array(texts))
        actual = [
            token_ids.tolist()
            for _, ids, offsets in batches
            for token_ids in np.split(ids, offsets[1:-1])
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_packs_each_token_exactly_once_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        make_documents(spark, rows), "length", "offset", "sequence_id"
    )
    packed_df = pack_documents(
        docs, default_tokenizer_file(), 2, capacity=256, pieces_per_group=25
    )
    pieces = packed_df.collect()
    assert_rows(
        [(*piece[:4], bytes(piece.token_ids)) for piece in pieces],
        expected_pieces(rows, 256),
    )
    check_contiguous_sequences(pieces, 256)

    expected_sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected_sequences[piece.sequence_id] += piece.token_ids
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents(spark, []), default_tokenizer_file(), 2).collect()
        == []
    )


def test_query_is_within_one_sequence_of_lower_bound(spark):
    data_dir = sample_data_dir("sf0.001")
    pieces = sequence_packing(spark, data_dir).collect()
    expected = expected_pieces(
        collect_tuples(load_corpus_table(spark, data_dir, "documents")), 1024
    )
    assert_rows(
        [piece[:5] for piece in pieces],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert (
        len(check_contiguous_sequences(pieces, 1024))
        <= lower_bound([piece.length for piece in pieces], 1024) + 1
    )
