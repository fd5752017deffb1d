"""Encoding of texts to token ids using a sharded vocabulary that is never collected on one node.

Each block of documents sends its distinct words and their counts to the shards that own them. Each
shard sums the counts, assigns ids to sufficiently frequent words and returns those ids. Words are
compared by their bytes; hashing is used only for shard assignment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    run_offsets,
    stable_argsort,
    iter_text_slices,
)
from wayline.llm.frames import materialize_and_free_shuffle
from wayline.llm.parcels import MESSAGES_SCHEMA, unpack_responses
from wayline.llm.words import split_words

# Reserved ids: one boundary token for the start and end of a document, then four shapes for rare words.
_BOUNDARY, _FIRST_SHAPE, _FIRST_WORD = 0, 1, 5
# Exclusive upper bound on ids, so that a pair of ids fits in 64 bits.
MAX_VOCABULARY_SIZE = 2**31

_WORD_MESSAGES_SCHEMA = (
    "address bigint, sender bigint, words array<string>, counts array<int>"
)
_ENCODED_SCHEMA = "doc_id bigint, block bigint, tokens binary, new_words bigint"
# is_new is set for exactly one requesting block, so each vocabulary word is counted once.
_ENTRY_DTYPE = np.dtype([("id", "<i4"), ("is_new", "?")])


def encode_texts(
    texts: DataFrame, shard_count: int, min_count: int
) -> tuple[DataFrame, int]:
    """Return ``doc_id``, ``block`` and ``tokens`` for every ``text``, along with the vocabulary size.

    Tokens are 32-bit word ids followed by a boundary token. Words that occur at least ``min_count``
    times across all texts get their own id; rarer words get the id of their word shape.
    """

    def build_requests(key, rows):
        return _BlockWords(rows, shard_count).parcels(key[0].as_py())

    def build_responses(requests):
        return _assign_word_ids(requests, shard_count, min_count)

    def encode_block(rows, responses):
        return _BlockWords(rows, shard_count).encoded(responses)

    blocks = texts.groupBy("block")
    entries = (
        blocks.applyInArrow(build_requests, _WORD_MESSAGES_SCHEMA)
        .groupBy("address")
        .applyInArrow(build_responses, MESSAGES_SCHEMA)
    )
    encoded = blocks.cogroup(entries.groupBy("address")).applyInArrow(
        encode_block, _ENCODED_SCHEMA
    )
    table = materialize_and_free_shuffle(encoded, words=F.sum("new_words"))
    return table.frame.drop("new_words"), _FIRST_WORD + (table.metrics["words"] or 0)


def _distinct(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, sorted so that retries are deterministic, and each input word's index into them."""
    encoded = words.combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _assign_shards(words: pa.Array, shard_count: int) -> np.ndarray:
    """Assign each word to a shard using a polynomial hash of its bytes."""
    hashes = np.empty(len(words), np.uint64)
    for word_slice in iter_text_slices(words):
        data, offsets = flatten_bytes(words[word_slice])
        lengths = np.diff(offsets)
        powers = np.full(lengths.max(), HASH_MULTIPLIER, np.uint64).cumprod()
        terms = data * powers[np.arange(len(data)) - np.repeat(offsets[:-1], lengths)]
        hashes[word_slice] = np.add.reduceat(terms, offsets[:-1])
    return (hashes >> 32).astype(np.int64) % shard_count


def _assign_word_ids(requests: pa.Table, shard_count: int, min_count: int) -> pa.Table:
    """Build one shard's responses, with the id of each requested word or -1 for rare words."""
    _, word_indices = _distinct(pc.list_flatten(requests["words"]))
    is_frequent = (
        np.bincount(word_indices, pc.list_flatten(requests["counts"]).to_numpy())
        >= min_count
    )
    # Ids are interleaved across shards, so no shard needs to know the others' vocabulary sizes.
    first_id = _FIRST_WORD + requests["address"][0].as_py()
    ids = np.where(
        is_frequent, first_id + (np.cumsum(is_frequent) - 1) * shard_count, -1
    )
    if ids.max() >= MAX_VOCABULARY_SIZE:
        raise OverflowError("the vocabulary has more words than 32-bit ids can number")

    lengths = pc.list_value_length(requests["words"]).to_numpy()
    senders = np.repeat(requests["sender"].to_numpy(), lengths)
    first_sender = np.full(len(ids), senders.max())
    np.minimum.at(first_sender, word_indices, senders)
    is_new = is_frequent[word_indices] & (senders == first_sender[word_indices])
    records = to_binary_array(
        np.rec.fromarrays([ids[word_indices], is_new], dtype=_ENTRY_DTYPE),
        lengths_to_offsets(lengths),
    )
    return pa.table(
        {
            "address": requests["sender"],
            "sender": requests["address"],
            "records": records,
        }
    )


class _BlockWords:
    """Dictionary-encoded words and their shard assignments for one block of documents."""

    def __init__(self, rows: pa.Table, shard_count: int):
        texts = rows["text"].combine_chunks()
        word_chunks, lengths = [], []
        for text_slice in iter_text_slices(texts):
            words, text_indices = split_words(texts[text_slice])
            word_chunks.append(words)
            lengths.append(
                np.bincount(text_indices, minlength=text_slice.stop - text_slice.start)
            )
        self._rows = rows
        self._lengths = np.concatenate(lengths)
        self._distinct, self._place = _distinct(pa.chunked_array(word_chunks))
        self._shards = _assign_shards(self._distinct, shard_count)
        pa.default_memory_pool().release_unused()

    def parcels(self, sender: int) -> pa.Table:
        """Build one request row per shard, containing the block's words for that shard and their counts."""
        order = stable_argsort(self._shards)
        offsets = run_offsets(self._shards[order]).astype(np.int32)
        counts = np.bincount(self._place).astype(np.int32)
        return pa.table(
            {
                "address": self._shards[order[offsets[:-1]]],
                "sender": np.full(len(offsets) - 1, sender),
                "words": pa.ListArray.from_arrays(offsets, self._distinct.take(order)),
                "counts": pa.ListArray.from_arrays(offsets, counts[order]),
            }
        )

    def encoded(self, responses: pa.Table) -> pa.Table:
        """Encode the documents using the shard responses. The first row holds the block's ``new_words`` count."""
        entries = (
            unpack_responses(responses, self._shards, _ENTRY_DTYPE)
            if len(self._distinct)
            else np.empty(0, _ENTRY_DTYPE)
        )
        ids = entries["id"].copy()
        is_rare = ids < 0
        rare_words = pa.chunked_array(
            [pc.ascii_rtrim(self._distinct.filter(is_rare), ".,")]
        )
        shapes = (
            2 * pc.utf8_is_upper(rare_words).to_numpy()
            + pc.utf8_is_alpha(rare_words).to_numpy()
        )
        ids[is_rare] = _FIRST_SHAPE + shapes
        tokens = np.insert(ids[self._place], np.cumsum(self._lengths), _BOUNDARY)
        new_words = np.zeros(len(self._rows), np.int64)
        new_words[0] = entries["is_new"].sum()
        columns = {
            "tokens": to_binary_array(tokens, lengths_to_offsets(self._lengths + 1)),
            "new_words": new_words,
        }
        return pa.table(
            {"doc_id": self._rows["doc_id"], "block": self._rows["block"], **columns}
        )
