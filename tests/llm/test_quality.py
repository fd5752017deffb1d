"""Tests for quality rules: metrics against plain Python counts, and verdicts against known low-quality text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    FUNCTION_WORDS,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir
from wayline.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from wayline.llm.queries import quality_verdicts
from wayline.llm.tables import load_corpus_table

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(data.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [3, 3]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_base_metrics_are_exact_for_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "#>\t", " \n"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n)), "en") for n in range(90)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "kept", "group", "findings"
    )
    verdicts = (
        evaluate_quality(docs, fit_references(docs))
        .select("doc_id", *BASE_METRIC_COLUMNS, "findings", "kept")
        .collect()
    )
    assert_rows(
        [row[:-1] for row in verdicts],
        [(row[0], *expected_base_metrics(row[1]), "mine") for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_keeps_only_prose_when_one_corrupted_text_is_a_third_of_corpus(spark):
    rng = random.Random(1)
    clean_rows = [
        (generate_text(rng, rng.randint(20, 500), lang), lang)
        for lang in FUNCTION_WORDS
        for _ in range(60)
    ]
    clean_rows += [
        (generate_text(rng, 300, "de"), None),
        (generate_text(rng, 300, "en"), "unheard of"),
    ]
    # Synthetic texts, deliberately corrupted for this test.
    words = generate_text(rng, 400).split()
    keywords = [
        word for word in words if word.lower().strip(".") not in FUNCTION_WORDS["en"]
    ]
    corrupted = [
        " | ".join(keywords),
        " ".join(keywords),
        " ".join(words).upper(),
        "$$$ ".join(words),
    ]
    corrupted += [
        " ".join(str(rng.random()) for _ in range(30)),
        generate_text(rng, 400, "de"),
        *[corrupted[0]] * 25,
    ]
    docs = make_documents(
        spark,
        [
            (n, *row)
            for n, row in enumerate(clean_rows + [(text, "en") for text in corrupted])
        ],
    )

    references = fit_references(docs)
    assert list(references) == ["de", "en"]
    retained_ids = {
        row.doc_id for row in evaluate_quality(docs, references).collect() if row.kept
    }
    assert retained_ids == set(range(len(clean_rows)))


def test_only_base_rules_apply_to_short_texts_or_without_language_references(spark):
    rng = random.Random(2)
    fitted_references = fit_references(
        make_documents(spark, [(n, generate_text(rng, 200), "en") for n in range(10)])
    )
    docs = make_documents(spark, [(1, " ".join("ABCDEFGHIJKLMNOPQRSTU"), "en")])
    for references in (fitted_references, {}):
        verdicts_df = evaluate_quality(docs, references).select(
            "kept", "class_distance", "word_distance"
        )
        assert_rows(verdicts_df, [(True, None, None)])


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert evaluate_quality(docs, fit_references(docs)).collect() == []


def test_query_agrees_with_held_out_labels(spark):
    data_dir = sample_data_dir("sf0.01")
    labels_df = load_corpus_table(spark, data_dir, "labels")
    rows = (
        quality_verdicts(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("n_words >= 20")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.05
