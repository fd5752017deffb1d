"""Tests for cross-entropy difference scoring against a brute-force reference and held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.llm.corpus import (
    make_documents,
    make_skewed_rows,
    make_edge_case_rows,
    spy_on_results,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir
from wayline.llm import cross_entropy
from wayline.llm.cross_entropy import cross_entropy_difference
from wayline.llm.tables import load_corpus_table


def shape(word):
    stripped = word.decode().rstrip(".,")
    return stripped.isupper(), stripped.isalpha()


def brute_force_scores(rows, target_ids, min_word_count, prior_weight):
    doc_words = [(row[1] or "").encode().split() for row in rows]
    word_counts = Counter(word for words in doc_words for word in words)
    vocab_size = 5 + sum(count >= min_word_count for count in word_counts.values())
    tokens = [
        [
            *(
                word if word_counts[word] >= min_word_count else shape(word)
                for word in words
            ),
            "end",
        ]
        for words in doc_words
    ]
    bigrams = [list(zip(["end", *doc_tokens], doc_tokens)) for doc_tokens in tokens]
    counts = [
        Counter(
            key for a, b in doc_bigrams for key in ((a, b), (a, ...), (..., b), ...)
        )
        for doc_bigrams in bigrams
    ]
    target, background = Counter(), Counter()
    for row, doc_counts in zip(rows, counts):
        background.update(doc_counts)
        target.update(doc_counts if row[0] in target_ids else ())

    for row, token_pairs, doc_counts in zip(rows, bigrams, counts):
        models = [
            (target, doc_counts if row[0] in target_ids else Counter()),
            (background, doc_counts),
        ]
        target_size = target[...] - models[0][1][...]
        losses = []
        for model, held_out in models:
            scale = target_size / max(1, model[...] - held_out[...])
            bits = 0
            for a, b in token_pairs:
                keys = (a, b), (a, ...), (..., b)
                bigram_count, context_count, unigram_count = (
                    scale * (model[key] - held_out[key]) for key in keys
                )
                prior = (unigram_count + 1) / (target_size + vocab_size)
                bits -= math.log2(
                    (bigram_count + prior_weight * prior)
                    / (context_count + prior_weight)
                )
            losses.append(bits / len(token_pairs))
        yield row[0], len(token_pairs), *losses, losses[0] - losses[1]


@pytest.mark.parametrize("least", [2, 4])
def test_edge_case_losses_match_brute_force(spark, least):
    rows = make_edge_case_rows()
    target_ids = {row[0] for row in rows[:30:2]}
    targets_df = table(
        spark,
        "doc_id bigint",
        [(n,) for n in [*target_ids, *target_ids, None, *range(900, 960)]],
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows), "score", "tokens", "block"
    )
    scores = cross_entropy_difference(
        docs, targets_df, min_word_count=least, prior_weight=20, block_tokens=1500
    )
    assert_rows(scores, brute_force_scores(rows, target_ids, least, 20))


def test_word_seen_twice_stays_in_vocabulary_of_large_corpus(spark):
    rows = [(1, "near"), (2, "near"), (3, "away"), (4, "away")]
    filler = [(n, "a " * 100_000) for n in range(10, 35)]
    scores = cross_entropy_difference(
        make_documents(spark, rows + filler), make_documents(spark, [(1,)])
    )
    loss = {row.doc_id: row.target_loss for row in scores.collect()}
    assert loss[2] < loss[3] == loss[4]


def test_scores_blocks_with_no_words(spark):
    rows = [(n, [None, "", " \n"][n % 3]) for n in range(12)] + [(12, "a b a")]
    scores = cross_entropy_difference(
        make_documents(spark, rows), make_documents(spark, [(0,), (12,)]), 2, 20, 2
    )
    assert_rows(scores, brute_force_scores(rows, {0, 12}, 2, 20))


@pytest.mark.parametrize(("block_tokens", "is_crowded"), [(1000, True), (2**19, False)])
def test_skewed_ids_are_split_across_blocks_and_remain_targets(
    spark, monkeypatch, block_tokens, is_crowded
):
    block_assignments = spy_on_results(monkeypatch, cross_entropy, "deal_by_position")
    rows, target_ids = make_skewed_rows(), {1, 2, 101}
    targets_df = table(spark, "doc_id bigint", zip(target_ids))
    scores = cross_entropy_difference(
        make_documents(spark, rows), targets_df, 2, 20, block_tokens
    )
    assert_rows(scores, brute_force_scores(rows, target_ids, 2, 20))
    assert bool(block_assignments) == is_crowded
    assert all(
        size < 40
        for blocks in block_assignments
        for _, size in blocks.groupBy("block").count().collect()
    )


def test_target_ids_match_documents_across_many_blocks(spark):
    rows = make_skewed_rows()[:60]
    target_ids = set(range(0, 60, 4))
    targets_df = table(spark, "doc_id bigint", zip(target_ids))
    scores = cross_entropy_difference(
        make_documents(spark, rows), targets_df, 2, 20, block_tokens=500
    )
    assert_rows(scores, brute_force_scores(rows, target_ids, 2, 20))


def test_empty_target_set_gives_zero_scores(spark):
    scores = cross_entropy_difference(
        make_documents(spark, [(1, "a b"), (2, None)]), make_documents(spark, [])
    )
    uniform_loss = math.log2(5)
    assert_rows(
        scores,
        [
            (1, 3, uniform_loss, uniform_loss, 0.0),
            (2, 1, uniform_loss, uniform_loss, 0.0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(
            make_documents(spark, []), make_documents(spark, [(1,)])
        ).collect()
        == []
    )


def test_held_out_good_documents_score_lower_than_bad_ones(spark):
    data_dir = sample_data_dir("sf0.01")
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = cross_entropy_difference(
        docs, labels.filter("quality = 1 AND doc_id % 3 != 0")
    )
    held_out = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id").select(
        "score", "quality"
    )
    score, quality = np.array(held_out.collect()).T
    assert brute_force.auc(-score, quality) > 0.9
