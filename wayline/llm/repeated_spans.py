"""Exact substring deduplication: remove byte spans that also occur in an earlier document.

A single suffix array would be many times the size of the corpus. Instead, suffixes are partitioned
so that identical windows land in the same shard, and each shard is sorted independently. The texts
are shuffled once into blocks of bounded size, and each block is processed in three passes:

1. Look up which anchors (see ``fragments``) occur more than once. A window with a unique anchor
   cannot be a duplicate, which prunes most of the corpus before the next pass.
2. Send the remaining fragments to their anchor's shard. There, bucket-pointer refinement (see
   ``suffix_sort``) groups identical windows into buckets, and every window whose bucket contains
   a smaller ``doc_id`` is reported back.
3. Remove the reported spans from the texts.

Hashes only determine where bytes are compared, so the result is exact. When several documents in a
block share a fragment, only the first sends it. To limit skew, a hot anchor (one with very many
distinct fragments) is split by routing each of its windows to a shard individually.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from wayline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    scatter_run_values,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from wayline.llm.blocks import (
    assign_blocks_by_key,
    deal_by_position,
    compute_size_stats,
)
from wayline.llm.fragments import Fragments
from wayline.llm.frames import AliasedInput
from wayline.llm.parcels import (
    MESSAGES_SCHEMA,
    unpack_responses,
    query_shards,
    pack_messages,
    unpack_messages,
)
from wayline.llm.suffix_sort import byte_bucket_pointers

ADDED_COLUMNS_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: bigint, stop: bigint>>"
)

# A block's fragments total at most a few times its size, so this keeps each shard near the block size.
SORT_SHARDS_PER_BLOCK = 4
# An anchor with more distinct fragments than this is a hot key and is split across shards.
CROWDED_FRAGMENTS = 4096

_ANCHOR_OCCURRENCE_DTYPE = np.dtype([("outline", "<u2"), ("anchor", "<u4")])
_ANCHOR_STATUS_DTYPE = np.dtype("u1")
_ALONE, _SHARED, _CROWDED = range(3)
_FRAGMENT_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<u4"), ("windows", "u1")]
)
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("length", "<u4")])
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 2**22
) -> DataFrame:
    """Remove spans of at least ``min_bytes`` bytes from ``text`` that also occur under a smaller ``doc_id``.

    Returns every row of ``docs`` with ``kept_bytes``, the remaining UTF-8 bytes (a span boundary may
    fall inside a character), and ``removed_spans``, the maximal removed ranges as ``start`` and
    exclusive ``stop``. These replace any columns with the same names.

    Matches never cross document boundaries and are computed against the original input. Null text
    is treated as empty, and empty input produces empty output. Repeats within one ``doc_id`` are
    kept, so duplicate rows get the same result. A null ``doc_id`` sorts last.

    Memory per task is about 50 times the larger of ``block_bytes`` and the longest text, regardless
    of duplicate rows. A passage that occurs everywhere sends one fragment per block to its shard,
    so set ``block_bytes`` high enough to produce at most about a million blocks.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    source = AliasedInput(docs)
    id_column = source.name_of("doc_id")
    text_column = source.name_of("text")
    row_bytes = zeroifnull(octet_length(text_column)).cast("bigint") + 8 * len(
        docs.columns
    )
    partition_key = xxhash64(id_column, text_column)
    size_stats = compute_size_stats(source.rows, partition_key, row_bytes)
    block_count = size_stats.size // block_bytes + 1
    if size_stats.heaviest_group > block_bytes:
        with_block_ids = deal_by_position(source.rows, block_count)
    else:
        with_block_ids = assign_blocks_by_key(source.rows, partition_key, block_count)
    blocks = with_block_ids.groupBy("block")

    def load_block(rows: pa.Table) -> _Block:
        return _Block(rows, id_column, text_column, min_bytes, block_count)

    anchor_statuses = query_shards(
        blocks,
        lambda rows: load_block(rows).questions(),
        _ANCHOR_OCCURRENCE_DTYPE,
        _classify_anchors,
    )
    fragments = blocks.cogroup(anchor_statuses).applyInArrow(
        lambda key, rows, responses: load_block(rows).send_fragments(
            responses, key[0].as_py()
        ),
        f"{MESSAGES_SCHEMA}, contents binary",
    )
    spans = fragments.groupBy("address").applyInArrow(
        lambda key, messages: _find_repeats(messages, min_bytes, key[0].as_py()),
        MESSAGES_SCHEMA,
    )
    added_schema = StructType.fromDDL(ADDED_COLUMNS_SCHEMA)
    result = blocks.cogroup(spans.groupBy("address")).applyInArrow(
        lambda rows, messages: load_block(rows).without(messages),
        StructType([*with_block_ids.schema, *added_schema]),
    )
    return source.restore(result, *added_schema.names)


class _Block:
    """The documents of one block, concatenated in a deterministic order so offsets match across passes."""

    def __init__(
        self,
        rows: pa.Table,
        id_column: str,
        text_column: str,
        length: int,
        block_count: int,
    ):
        self._rows = rows.sort_by(
            [(id_column, "ascending"), (text_column, "ascending")]
        )
        self._ids = (
            self._rows[id_column].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()
        )
        self._data, self._edges = flatten_bytes(self._rows[text_column])
        self._length = length
        self._block_count = block_count

    def questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an anchor occurrence record and its destination shard for each distinct fragment."""
        _, keys, _, _ = self._sightings()
        fields = [keys.astype(np.uint16), (keys >> 16).astype(np.uint32)]
        return np.rec.fromarrays(
            fields, dtype=_ANCHOR_OCCURRENCE_DTYPE
        ), self._anchor_shards(keys)

    def send_fragments(self, responses: pa.Table, block: int) -> pa.Table:
        """Route candidate duplicate fragments to their shards.

        A fragment that also occurs in an earlier document of this block is a known duplicate and
        needs no shard lookup. It is addressed to the block itself as a span with null ``contents``.
        """
        fragments, keys, order, offsets = self._sightings()
        statuses = unpack_responses(
            responses, self._anchor_shards(keys), _ANCHOR_STATUS_DTYPE
        )
        statuses = scatter_run_values(
            order, offsets, np.maximum(statuses, (np.diff(offsets) > 1) * _SHARED)
        )
        fragments = fragments.pick(statuses != _ALONE)
        is_hot = statuses[statuses != _ALONE] == _CROWDED

        is_first = self._held_first(fragments)
        local_duplicates, fragments = [fragments.pick(~is_first)], fragments.pick(
            is_first
        )
        if is_hot.any():
            fragments = fragments.scatter(is_hot[is_first])
            is_first = self._held_first(fragments)
            local_duplicates, fragments = [
                *local_duplicates,
                fragments.pick(~is_first),
            ], fragments.pick(is_first)

        starts, stops = self._merged(
            *np.hstack([[part.starts, part.stops] for part in local_duplicates])
        )
        spans = np.rec.fromarrays([starts, stops - starts], dtype=_SPAN_DTYPE)
        messages = [
            self._parcels(fragments, block),
            pack_messages(spans, np.full(len(spans), block), block),
        ]
        return pa.concat_tables(messages, promote_options="default")

    def without(self, messages: pa.Table) -> pa.Table:
        """Remove the reported spans and return the rows with ``kept_bytes`` and ``removed_spans`` added."""
        spans, _ = unpack_messages(messages, _SPAN_DTYPE)
        reported_starts = spans["start"].astype(np.int64)
        starts, stops = self._merged(reported_starts, reported_starts + spans["length"])
        span_offsets = np.searchsorted(starts, self._edges)

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), self._edges[-1:]]
        )
        kept_bytes, _ = flatten_bytes(
            to_binary_array(self._data, boundaries).take(
                np.arange(0, len(boundaries) - 1, 2)
            )
        )
        kept_offsets = self._edges - lengths_to_offsets(stops - starts)[span_offsets]

        doc_starts = self._edges[self._row_at(starts)]
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        rows = self._rows.append_column(
            "kept_bytes", to_binary_array(kept_bytes, kept_offsets)
        )
        return rows.append_column(
            "removed_spans", pa.ListArray.from_arrays(span_offsets, removed_spans)
        )

    def _sightings(self) -> tuple[Fragments, np.ndarray, np.ndarray, np.ndarray]:
        """Return the fragments, their distinct keys, and the sort order and run offsets that group them by key.

        Each key is the top 48 bits of the anchor followed by the top 16 bits of the outline.
        """
        fragments = Fragments.of(self._data, self._edges, self._length)
        keys = (fragments.anchors >> 16 << 16) | (fragments.outlines() >> 48)
        order = stable_argsort(keys)
        keys = keys[order]
        offsets = run_offsets(keys)
        return fragments, keys[offsets[:-1]], order, offsets

    def _anchor_shards(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * self._block_count >> 32

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._edges, positions, "right") - 1

    def _held_first(self, fragments: Fragments) -> np.ndarray:
        """Return a mask of the fragments that have the smallest ``doc_id`` among those with identical bytes."""
        doc_ids = self._ids[self._row_at(fragments.starts)]
        content_ids = fragments.contents().dictionary_encode().indices.to_numpy()
        return doc_ids == _min_per_group(doc_ids, content_ids)[content_ids]

    def _parcels(self, fragments: Fragments, block: int) -> pa.Table:
        shards = (fragments.anchors >> 16) % (SORT_SHARDS_PER_BLOCK * self._block_count)
        order = stable_argsort(shards)
        fragments = fragments.pick(order)
        shards = shards[order]
        fields = [
            self._ids[self._row_at(fragments.starts)],
            fragments.starts,
            fragments.windows,
        ]
        data, offsets = flatten_bytes(fragments.contents())
        messages = pack_messages(
            np.rec.fromarrays(fields, dtype=_FRAGMENT_LOCATION_DTYPE), shards, block
        )
        return messages.append_column(
            "contents", to_binary_array(data, offsets[run_offsets(shards)])
        )

    def _merged(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each document."""
        order = stable_argsort(starts)
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        group_ids = np.cumsum(starts > np.roll(max_stops, 1))
        offsets = run_offsets(group_ids, self._row_at(starts))
        return starts[offsets[:-1]], max_stops[offsets[1:] - 1]


def _min_per_group(ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max(initial=-1) + 1, _MAX_DOC_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _classify_anchors(sightings: np.ndarray) -> np.ndarray:
    """Classify each occurrence's anchor as unique (``_ALONE``), repeated (``_SHARED``) or hot (``_CROWDED``)."""
    keys = sightings["anchor"].astype(np.uint64) << 16 | sightings["outline"]
    order = stable_argsort(keys)
    keys = keys[order]
    offsets = run_offsets(keys >> 16)
    distinct_counts = np.diff(np.searchsorted(run_offsets(keys), offsets))
    statuses = np.select(
        [distinct_counts > CROWDED_FRAGMENTS, np.diff(offsets) > 1],
        [_CROWDED, _SHARED],
        _ALONE,
    )
    return scatter_run_values(order, offsets, statuses.astype(_ANCHOR_STATUS_DTYPE))


def _find_repeats(messages: pa.Table, length: int, shard: int) -> pa.Table:
    """Suffix-sort a shard's fragments and route the duplicate spans back to their source blocks."""
    local_duplicates = messages.filter(messages["contents"].is_null()).drop_columns(
        "contents"
    )
    messages = messages.filter(messages["contents"].is_valid())
    locations, message_offsets = unpack_messages(messages, _FRAGMENT_LOCATION_DTYPE)
    doc_ids = locations["doc_id"].copy()
    window_counts = locations["windows"].astype(np.int64)
    encoded = to_binary_array(
        flatten_bytes(messages["contents"])[0],
        lengths_to_offsets(window_counts + length - 1),
    ).dictionary_encode()
    content_ids = encoded.indices.to_numpy()

    data, offsets = flatten_bytes(encoded.dictionary)
    windows_per_content = np.diff(offsets) - length + 1
    buckets = byte_bucket_pointers(data, length)[
        concat_ranges(offsets[:-1], windows_per_content)
    ]
    window_doc_ids = np.repeat(
        _min_per_group(doc_ids, content_ids), windows_per_content
    )
    min_doc_ids = _min_per_group(window_doc_ids, buckets)[buckets]

    fragment_index = np.repeat(np.arange(len(doc_ids)), window_counts)
    is_duplicate = (
        min_doc_ids[
            concat_ranges(
                lengths_to_offsets(windows_per_content)[content_ids], window_counts
            )
        ]
        < doc_ids[fragment_index]
    )
    runs = run_offsets(fragment_index, is_duplicate)
    is_duplicate_run = is_duplicate[runs[:-1]]
    run_starts = runs[:-1][is_duplicate_run]
    run_lengths = np.diff(runs)[is_duplicate_run]
    fragment_index = fragment_index[run_starts]
    starts = (
        locations["start"][fragment_index]
        + run_starts
        - lengths_to_offsets(window_counts)[fragment_index]
    )
    spans = np.rec.fromarrays([starts, run_lengths + length - 1], dtype=_SPAN_DTYPE)
    blocks = np.repeat(messages["sender"].to_numpy(), np.diff(message_offsets))[
        fragment_index
    ]
    return pa.concat_tables(
        [pack_messages(spans, blocks, shard), local_duplicates],
        promote_options="default",
    )
