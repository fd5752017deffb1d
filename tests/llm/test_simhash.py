"""Tests for SimHash near-duplicate grouping, checked against an all-pairs fingerprint comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    make_documents,
    make_skewed_rows,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir, collect_tuples
from wayline.llm import simhash
from wayline.llm.queries import simhash_groups
from wayline.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from wayline.llm.tables import load_corpus_table


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    """Return each row's id, fingerprint and the row indices of its connected component."""
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = [frozenset([n]) for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return [
        (row[0], fingerprint, group)
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]


def smallest_id(rows, group):
    return min(
        (rows[member][0] for member in group if rows[member][0] is not None),
        default=None,
    )


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus successive versions of a text, each with one more word edit."""
    rng = random.Random(0)
    words = generate_text(rng, 900).split()
    versions = []
    for n in range(60):
        words[rng.randrange(len(words))] = f"edit{n}"
        versions.append((5000 - n, " ".join(words)))
    return make_edge_case_rows() + versions


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_flipped_bits(distance):
    masks = covering_masks(distance)
    assert len(masks) == 2 ** (distance + 1) - 1
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32
    for bits in combinations(range(64), distance):
        assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 12)
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(34, 64), rng.randint(0, 4)))
        for _ in range(400)
    )
    fingerprints = sorted(
        {to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks}
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert_rows(
        find_near_duplicate_pairs(
            table(spark, "fingerprint bigint", [(value,) for value in fingerprints])
        ),
        expected,
    )


def test_near_duplicates_are_grouped_transitively(spark, rows, beyond_broadcast):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows), "fingerprint", "document")
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint), smallest_id(rows, group))
        for doc_id, fingerprint, group in brute_force(rows)
    ]
    assert len({row[1:] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_rows(groups_df, expected)


def test_keeps_exactly_one_row_per_component(spark, rows):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows), "copy", "document")
    )
    expected = [
        (smallest_id(rows, group), "mine")
        for group in {row[2] for row in brute_force(rows)}
    ]
    assert_rows(deduplicated_df.select("doc_id", "document"), expected)


def test_deduplicates_salted_rows(spark, beyond_broadcast):
    rows = make_skewed_rows()
    expected = [
        (smallest_id(rows, group),) for group in {row[2] for row in brute_force(rows)}
    ]
    assert_rows(
        drop_near_duplicates(make_documents(spark, rows).repartition(4)).select(
            "doc_id"
        ),
        expected,
    )


def test_texts_are_shuffled_only_once(spark, beyond_broadcast, capsys):
    drop_near_duplicates(make_documents(spark, [(1, "a"), (2, "b")])).explain()
    plan_above_join, _ = capsys.readouterr().out.split("LeftSemi")
    assert "Window" in plan_above_join and "Exchange" not in plan_above_join


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_returns_unsigned_hex_fingerprints(spark):
    data_dir = sample_data_dir("sf0.001")
    doc_rows = collect_tuples(load_corpus_table(spark, data_dir, "documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", smallest_id(doc_rows, group))
        for doc_id, fingerprint, group in brute_force(doc_rows)
    ]
    assert_rows(simhash_groups(spark, data_dir), expected)
