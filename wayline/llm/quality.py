"""Evaluate document quality using heuristic rules and divergence from a per-language reference.

Prose has a stable distribution of letters, spaces and punctuation, and stable frequencies for the
most common words in its language. Menus, keyword lists, all-caps text and symbol noise do not. Each
document's character class and word histograms are compared with a reference by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    make_valid_utf8,
    percentile,
    struct,
)
from pyspark.sql.types import StructType

from wayline.llm.arrays import iter_text_slices
from wayline.llm.frames import AliasedInput, materialize_and_free_shuffle
from wayline.llm.text_profile import CHARACTER_CLASSES, TextProfile
from wayline.llm.words import count_words
from wayline.operators.ranking import top_per_group

QUALITY_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)
# Relative frequencies are quantized to this many steps before taking medians, to bound histogram size.
SHARE_STEPS = 2000


class LanguageReference(NamedTuple):
    """Reference word and character class distributions for a language.

    The empty string in ``common_words`` represents punctuation-only words. The last entry of
    ``word_shares`` covers all out-of-vocabulary words.
    """

    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]
    class_shares: tuple[float, ...]


class QualityRules(NamedTuple):
    """Thresholds for :func:`evaluate_quality`.

    A histogram is evaluated only if it covers at least ``min_compared_chars`` characters or
    ``min_compared_words`` words. Its threshold is then relaxed by ``noise_allowance`` times the
    divergence expected from sampling noise. Both histograms use the word count as the sample size
    because characters are correlated: one long number should not cause a short text to be rejected.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25
    min_compared_chars: int = 100
    min_compared_words: int = 50
    noise_allowance: float = 2.0


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    min_words: int = 100,
    min_documents: int = 10,
    max_languages: int = 1000,
) -> dict[str, LanguageReference]:
    """Fit reference distributions for each ``lang`` from the ``text`` of all documents.

    Each reference holds the median relative frequencies over documents with at least ``min_words``
    words, which makes it robust to junk and large groups of duplicates. Languages with fewer than
    ``min_documents`` such documents are skipped, and only the ``max_languages`` largest are included
    to bound the result size. Rows with a null or empty ``lang`` are ignored.
    """
    source = AliasedInput(docs)
    texts = source.rows.select(
        _language(source).alias("group"), _text(source).alias("text")
    )
    vocabularies = _common_words(
        texts.filter("group != ''"), common_words, max_languages
    )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in vocabularies.keys() & batch["group"].unique().to_pylist():
                language_texts = batch["text"].filter(
                    pc.equal(batch["group"], language)
                )
                yield _build_share_histograms(
                    language_texts, language, vocabularies[language], min_words
                )

    doc_count = F.sum("documents").alias("documents")
    medians = (
        texts.mapInArrow(
            build_histograms, "lang string, bin bigint, step bigint, documents bigint"
        )
        .groupBy("lang", "bin", "step")
        .agg(doc_count)
        .groupBy("lang", "bin")
        .agg(percentile("step", 0.5, col("documents")).alias("median"), doc_count)
        .filter(col("documents") >= min_documents)
        .groupBy("lang")
        .agg(array_sort(collect_list(struct("bin", "median")))["median"])
    )
    references = {}
    for language, steps in medians.orderBy("lang").take(max_languages):
        class_shares, word_shares = (
            tuple(_normalize_counts(part).tolist())
            for part in np.split(steps, [len(CHARACTER_CLASSES)])
        )
        references[language] = LanguageReference(
            vocabularies[language], word_shares, class_shares
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics for ``text``, replacing any columns with the same names.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line;
    * ``n_repeat_words``: number of words covered by an 8-gram that repeats within the text;
    * ``base_failed``: whether the text has too few words or too many repeated words;
    * ``class_distance`` and ``word_distance``: distances from the language reference, from 0 to 1;
    * ``kept``: whether the base rules pass and neither distance exceeds its threshold.

    If ``lang`` is null or missing from ``references``, the nearest reference is used. If there are
    no references, or the text is too short for a histogram, the distance is null and its check
    passes. Null text is treated as empty and fails the base rules. Rows are processed independently
    without a shuffle, so duplicate rows get the same result and empty input produces empty output.
    """

    @arrow_udf(QUALITY_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array, languages: pa.Array) -> pa.Array:
        results = [
            _evaluate_batch(texts[part], languages[part], references, rules)
            for part in iter_text_slices(texts)
        ]
        return pa.concat_arrays(results)

    source = AliasedInput(docs)
    # Mark the UDF nondeterministic so a downstream filter on ``kept`` does not evaluate it twice per row.
    metrics = compute_metrics.asNondeterministic()(_text(source), _language(source))
    with_metrics = source.rows.withColumn("findings", metrics).select("*", "findings.*")
    return source.restore(
        with_metrics, *StructType.fromDDL(QUALITY_METRICS_SCHEMA).names
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row of ``counts`` from the ``reference`` distribution."""

    def entropy(values: np.ndarray) -> np.ndarray:
        return -(values * np.log2(np.where(values > 0, values, 1))).sum(axis=-1)

    observed = _normalize_counts(counts)
    return np.sqrt(
        np.maximum(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
        )
    )


def _language(source: AliasedInput) -> Column:
    return coalesce(source["lang"].cast("string"), lit(""))


def _text(source: AliasedInput) -> Column:
    return make_valid_utf8(source["text"])


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _common_words(
    texts: DataFrame, top_n: int, max_languages: int
) -> dict[str, tuple[str, ...]]:
    word_counts = count_words(texts, plain=True).filter("word != ''")
    top_words = materialize_and_free_shuffle(
        top_per_group(word_counts, ["group"], [desc("count"), "word"], top_n, "place")
        .groupBy("group")
        .agg(
            array_sort(collect_list("word")).alias("words"),
            F.sum("count").alias("uses"),
        )
        .orderBy(desc("uses"), "group")
        .limit(max_languages)
    )
    vocabularies = {
        row["group"]: ("", *row["words"]) for row in top_words.frame.take(max_languages)
    }
    top_words.discard()
    return vocabularies


def _build_share_histograms(
    texts: pa.Array, language: str, words: tuple[str, ...], min_words: int
) -> pa.RecordBatch:
    """Count documents by histogram bin and quantized frequency. Character class bins precede word bins."""
    shares = []
    for part in iter_text_slices(texts):
        profile = TextProfile(texts[part])
        doc_shares = np.hstack(
            [
                _normalize_counts(profile.class_counts()),
                _normalize_counts(profile.word_counts(words)),
            ]
        )
        shares.append(doc_shares[profile.n_words >= min_words])
    steps = np.rint(np.vstack(shares) * SHARE_STEPS).astype(np.int64)
    keys, doc_counts = np.unique(
        steps + np.arange(steps.shape[1]) * (SHARE_STEPS + 1), return_counts=True
    )
    columns = [
        pa.repeat(language, len(keys)),
        *np.divmod(keys, SHARE_STEPS + 1),
        doc_counts,
    ]
    return pa.record_batch(columns, ["lang", "bin", "step", "documents"])


def _evaluate_batch(
    texts: pa.Array,
    languages: pa.Array,
    references: Mapping[str, LanguageReference],
    rules: QualityRules,
) -> pa.StructArray:
    profile = TextProfile(texts)
    class_counts = profile.class_counts()
    n_words = profile.n_words
    n_repeat_words = profile.repeated_words()
    n_chars = class_counts.sum(axis=1)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    # In both arrays, row 0 is for character classes and row 1 is for words.
    distances = np.full((2, len(texts)), np.inf)
    n_bins = np.ones((2, len(texts)))
    has_reference = pc.is_in(
        languages, pa.array(list(references), pa.string())
    ).to_numpy(zero_copy_only=False)
    for language, reference in references.items():
        is_candidate = (
            pc.equal(languages, language).to_numpy(zero_copy_only=False)
            | ~has_reference
        )
        if is_candidate.any():
            expected = [
                np.array(reference.class_shares),
                np.array(reference.word_shares),
            ]
            observed = [class_counts, profile.word_counts(reference.common_words)]
            candidate_distances = np.stack(
                [jensen_shannon_distance(*pair) for pair in zip(observed, expected)]
            )
            is_closer = is_candidate & (
                candidate_distances.sum(axis=0) < distances.sum(axis=0)
            )
            distances[:, is_closer] = candidate_distances[:, is_closer]
            n_bins[:, is_closer] = [[len(shares)] for shares in expected]

    totals = np.stack([n_chars, n_words])
    is_comparable = np.isfinite(distances) & (
        totals >= [[rules.min_compared_chars], [rules.min_compared_words]]
    )
    allowance = (
        rules.noise_allowance * (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
    )
    thresholds = np.sqrt(
        np.square([[rules.max_class_distance], [rules.max_word_distance]]) + allowance
    )
    metrics = {
        "n_words": n_words,
        "word_chars": n_chars - class_counts[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": profile.repeated_lines(),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~(is_comparable & (distances > thresholds)).any(axis=0),
        "class_distance": pa.array(distances[0], mask=~is_comparable[0]),
        "word_distance": pa.array(distances[1], mask=~is_comparable[1]),
    }
    return pa.record_batch(metrics).to_struct_array()
