"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from wayline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    iter_text_chunks,
)
from wayline.llm.bin_completion import pack_bins
from wayline.llm.frames import AliasedInput
from wayline.llm.tokenizing import Encoder, bytes_per_token
from wayline.storage.scratch import materialize

PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
# Each distinct word is encoded once per chunk. Larger chunks are faster but use more memory.
ENCODE_CHUNK_BYTES = 2**24


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    pieces_per_group: int = 8192,
    steps_per_group: int = 10_000,
) -> DataFrame:
    """Tokenize ``text`` and pack the documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``token_ids`` (little-endian 32-bit integers), ``sequence_id`` and ``offset``
    (token offset in the sequence). ``tokenizer_file`` is a ``tokenizers`` file on the driver.

    Each document is encoded as its token IDs followed by ``end_id``, so null or empty text yields
    only ``end_id``. A document is split only if it exceeds ``capacity``. Its first piece may be
    short, and each remaining piece fills a whole sequence. Short pieces are hash-partitioned into
    groups of about ``pieces_per_group`` to avoid skew by length or source. Each group is packed by
    bin completion, which stops after ``steps_per_group`` search steps with the best packing found.

    All rows are packed, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, bytes_per_token(tokenizer_json))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_text_chunks(batch["text"], ENCODE_CHUNK_BYTES)
        )
        for batch in chunks:
            encoder = encoder or Encoder(*tokenizer_broadcast.value)
            for row_slice, token_ids, offsets in encoder.encode(batch["text"]):
                terminated_ids = np.insert(token_ids, offsets[1:], end_id)
                yield _pieces(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = (
        AliasedInput(docs)
        .select(doc_id="bigint", text="string")
        .withColumn("text", make_valid_utf8("text"))
    )
    is_short = col("length") < capacity
    # Each piece starts in its own sequence. Materializing keeps the generated IDs stable across retries.
    initial_placement = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("bigint"),
    }
    pieces_with_ids = texts.mapInArrow(tokenize_and_split, PIECES_SCHEMA).withColumns(
        initial_placement
    )
    materialized = materialize(pieces_with_ids, short=count_if(is_short))

    pieces = materialized.frame
    num_groups = materialized.metrics["short"] // pieces_per_group + 1
    packed = (
        pieces.filter(is_short)
        .groupBy(pmod(xxhash64("sequence_id"), lit(num_groups)))
        .applyInArrow(
            lambda rows: _place(rows, capacity, steps_per_group), pieces.schema
        )
    )
    return packed.unionByName(pieces.filter(~is_short))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ordered ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids",
        lit(b""),
        lambda acc, piece_tokens: concat(acc, piece_tokens),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // capacity)
    doc_index = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stop = lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(stop - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": stop - start,
            "token_ids": to_binary_array(token_ids, lengths_to_offsets(stop - start)),
        }
    )


def _place(pieces: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Bin-pack a group of pieces. Each sequence inherits the ``sequence_id`` of its first piece."""
    lengths = pieces["length"].to_numpy()
    piece_ids = pieces["sequence_id"].to_numpy()
    bins = pack_bins(lengths.tolist(), capacity, max_steps)
    slot_lengths = np.concatenate(bins)
    slots_per_bin = np.array([len(items) for items in bins])
    first_slot = np.repeat(lengths_to_offsets(slots_per_bin)[:-1], slots_per_bin)
    slot_offsets = lengths_to_offsets(slot_lengths)[:-1]

    slot_to_piece = np.empty_like(piece_ids)
    slot_to_piece[stable_argsort(slot_lengths)] = np.lexsort([piece_ids, lengths])
    sequence_ids = np.empty_like(piece_ids)
    offsets = np.empty_like(piece_ids)
    sequence_ids[slot_to_piece] = piece_ids[slot_to_piece[first_slot]]
    offsets[slot_to_piece] = slot_offsets - slot_offsets[first_slot]
    base_table = pieces.drop_columns(["sequence_id", "offset"])
    return base_table.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
