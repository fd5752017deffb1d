"""Document scoring by the cross-entropy difference between a target model and a background model.

Based on Moore and Lewis, "Intelligent selection of language model training data", 2010. Both models
are bigram models over a shared vocabulary, with Dirichlet smoothing towards their unigrams.

The vocabulary and counts grow with the corpus and are never collected on one node. Documents are
partitioned into blocks and encoded as token ids. Each block sends its local count of every n-gram to that
n-gram's shard and receives the global totals, so even the most frequent n-gram costs one record per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, make_valid_utf8, when, xxhash64

from wayline.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    flatten_bytes,
    scatter_run_values,
    run_offsets,
    stable_argsort,
)
from wayline.llm.blocks import (
    assign_blocks_by_key,
    deal_by_position,
    compute_size_stats,
)
from wayline.llm.frames import AliasedInput
from wayline.llm.parcels import unpack_responses, query_shards, decompress_messages
from wayline.llm.vocabulary import MAX_VOCABULARY_SIZE, encode_texts
from wayline.llm.words import word_count
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import materialize

SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"

_NGRAM_COUNTS_DTYPE = np.dtype(
    [("gram", "<i8"), ("target", "<u4"), ("background", "<u4")]
)
_TOTALS_DTYPE = np.dtype([("target", "<i8"), ("background", "<i8")])


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    min_word_count: int = 2,
    prior_weight: float = 500.0,
    block_tokens: int = 2**19,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for every row.

    The target model is trained on the documents whose ``doc_id`` is in ``target_ids``, and the
    background model on all documents. Losses are in bits per token, and ``score`` is the target loss
    minus the background loss, so lower means closer to the target.

    The vocabulary contains every word that occurs at least ``min_word_count`` times in the corpus.
    Out-of-vocabulary words are bucketed by shape: uppercase or not, and alphabetic or not. Background
    counts are scaled to the size of the target, so that ``prior_weight`` smooths both models equally.
    Scoring is leave-one-out: a document's own counts are excluded, which avoids a bias towards target
    documents. The counts of its duplicates are not excluded, so deduplicate first.

    Every document ends in a boundary token, which is the only token of a null or empty text. Duplicate
    rows are each counted and get the same score. A null ``doc_id`` is never in the target. If the
    target is empty, both models are uniform and all scores are 0. Other columns are ignored, and empty
    input produces empty output.
    """
    texts_df = (
        AliasedInput(docs)
        .select(doc_id="bigint", text="string")
        .withColumn("text", make_valid_utf8("text"))
    )
    key = xxhash64("doc_id", when(isnull("doc_id"), col("text")))
    stats = compute_size_stats(texts_df, key, word_count(col("text")) + 1)
    block_count = stats.size // block_tokens + 1
    is_skewed = stats.heaviest_group > block_tokens
    partitioned_df = (
        deal_by_position(texts_df, block_count)
        if is_skewed
        else assign_blocks_by_key(texts_df, key, block_count)
    )
    encoded_df, vocab_size = encode_texts(partitioned_df, block_count, min_word_count)

    # Union each target id into its document's block as a marker row without tokens, to avoid joining the texts.
    markers_df = AliasedInput(target_ids).select(doc_id="bigint").dropna().distinct()
    if is_skewed:
        markers_df = materialize(
            join_skewed(
                encoded_df.drop("tokens"), markers_df, ["doc_id"], "left_semi"
            ).distinct()
        ).frame
    else:
        markers_df = assign_blocks_by_key(markers_df, xxhash64("doc_id"), block_count)
    blocks = encoded_df.unionByName(markers_df, allowMissingColumns=True).groupBy(
        "block"
    )

    totals = query_shards(
        blocks,
        lambda block: _Block(block, vocab_size, block_count).questions(),
        _NGRAM_COUNTS_DTYPE,
        _sum_ngram_counts,
        compress=True,
    )
    return blocks.cogroup(totals).applyInArrow(
        lambda block, responses: _Block(block, vocab_size, block_count).scores(
            decompress_messages(responses), prior_weight
        ),
        SCORES_SCHEMA,
    )


def _sum_ngram_counts(seen: np.ndarray) -> np.ndarray:
    """Return, for each per-block count record, that n-gram's totals across all blocks."""
    order = stable_argsort(seen["gram"])
    offsets = run_offsets(seen["gram"][order])
    totals = [
        np.diff(lengths_to_offsets(seen[model][order])[offsets])
        for model in _TOTALS_DTYPE.names
    ]
    return np.rec.fromarrays(
        [scatter_run_values(order, offsets, total) for total in totals],
        dtype=_TOTALS_DTYPE,
    )


class _NgramCounts:
    """Counts of a block's distinct n-grams of one order, built from the n-gram ending at each token."""

    def __init__(self, ngrams: np.ndarray):
        self._order = stable_argsort(ngrams)
        self._sorted = ngrams[self._order]
        self._edges = run_offsets(self._sorted)
        self.grams = self._sorted[self._edges[:-1]]

    def seen(self, in_target: np.ndarray) -> np.ndarray:
        """Count each n-gram over the block's target tokens and over all of its tokens."""
        target_counts = np.diff(lengths_to_offsets(in_target[self._order])[self._edges])
        return np.rec.fromarrays(
            [self.grams, target_counts, np.diff(self._edges)], dtype=_NGRAM_COUNTS_DTYPE
        )

    def elsewhere(
        self, totals: np.ndarray, doc_indices: np.ndarray, in_target: np.ndarray
    ) -> np.ndarray:
        """Return leave-one-out counts by model and token: occurrences of its n-gram in other documents."""
        offsets = run_offsets(self._sorted, doc_indices[self._order])
        in_doc_counts = scatter_run_values(self._order, offsets, np.diff(offsets))
        target, background = (
            scatter_run_values(self._order, self._edges, totals[model])
            for model in _TOTALS_DTYPE.names
        )
        return np.stack(
            [target - in_doc_counts * in_target, background - in_doc_counts]
        )


class _Block:
    """The tokens and n-grams of one block of documents."""

    def __init__(self, rows: pa.Table, size: int, shard_count: int):
        target_ids = rows["doc_id"].filter(rows["tokens"].is_null())
        rows = rows.filter(rows["tokens"].is_valid())
        data, offsets = flatten_bytes(rows["tokens"])
        tokens = data.view(np.int32).astype(np.int64)
        self._ids = rows["doc_id"]
        self._lengths = np.diff(offsets) // 4
        self._size = size
        self._document = np.repeat(np.arange(len(rows)), self._lengths)
        self._in_target = pc.is_in(self._ids, target_ids).to_numpy()[self._document]

        # Three orders share one id space: the empty n-gram (which counts all tokens), unigrams and bigrams.
        # Every document ends in a boundary token, so np.roll puts one before each document's first word.
        bigrams = (np.roll(tokens, 1) + 1) * MAX_VOCABULARY_SIZE + tokens + 1
        self._tallies = [
            _NgramCounts(np.zeros_like(tokens)),
            _NgramCounts(tokens + 1),
            _NgramCounts(bigrams),
        ]
        ngrams = np.concatenate([counts.grams for counts in self._tallies]).astype(
            np.uint64
        )
        self._shards = (ngrams * HASH_MULTIPLIER >> 32) % shard_count

    def questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's local n-gram counts and the destination shard of each."""
        return (
            np.concatenate([counts.seen(self._in_target) for counts in self._tallies]),
            self._shards,
        )

    def scores(self, responses: pa.Table, prior_weight: float) -> pa.Table:
        """Score the documents using the global n-gram totals in ``responses``."""
        ends = np.cumsum([len(counts.grams) for counts in self._tallies])
        totals = zip(
            self._tallies,
            np.split(
                unpack_responses(responses, self._shards, _TOTALS_DTYPE), ends[:-1]
            ),
        )
        token_counts, unigram_counts, bigram_counts = (
            counts.elsewhere(total, self._document, self._in_target)
            for counts, total in totals
        )
        # A token's context count equals its unigram count. A first word's context is its own document's boundary.
        offsets = lengths_to_offsets(self._lengths)
        context_counts = np.roll(unigram_counts, 1, axis=1)
        context_counts[:, offsets[:-1]] = unigram_counts[:, offsets[1:] - 1]

        losses = []
        for model in range(2):
            scale = token_counts[0] / np.maximum(token_counts[model], 1)
            prior = (scale * unigram_counts[model] + 1) / (token_counts[0] + self._size)
            probs = (scale * bigram_counts[model] + prior_weight * prior) / (
                scale * context_counts[model] + prior_weight
            )
            losses.append(np.bincount(self._document, -np.log2(probs)) / self._lengths)
        columns = [self._ids, self._lengths, *losses, losses[0] - losses[1]]
        return pa.table(
            columns, ["doc_id", "n_tokens", "target_loss", "background_loss", "score"]
        )
