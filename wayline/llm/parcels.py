"""Batch small records into binary messages to reduce shuffle overhead.

Some operators shuffle a record of a few bytes for every word in a corpus. With one row per record,
row overhead would dominate. A *message* is a single row holding all records that one group of rows
sends to another, so Spark still handles partitioning, shuffling and retries.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData

from wayline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    run_offsets,
    stable_argsort,
)

MESSAGES_SCHEMA = "address bigint, sender bigint, records binary"

# Header of a compressed payload: record count and record size in bytes.
_HEADER_FORMAT = "<IH"


def pack_messages(records: np.ndarray, addresses: np.ndarray, sender: int) -> pa.Table:
    """Build one message per address, sorted by address and preserving record order within each message."""
    order = stable_argsort(addresses)
    addresses = addresses[order].astype(np.int64)
    offsets = run_offsets(addresses)
    return pa.table(
        {
            "address": addresses[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender),
            "records": to_binary_array(records.take(order), offsets),
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all messages and the record offsets that delimit each message."""
    data, byte_offsets = flatten_bytes(messages["records"])
    return data.view(dtype), byte_offsets // dtype.itemsize


def compress_messages(messages: pa.Table, dtype: np.dtype) -> pa.Table:
    """Byte-shuffle each message's records and compress them with zstd.

    Grouping bytes by position turns the high bytes of small integers into long runs that compress well.
    """
    codec, records = pa.Codec("zstd"), []
    for payload in messages["records"].to_pylist():
        matrix = np.frombuffer(payload, np.uint8).reshape(-1, dtype.itemsize)
        records.append(
            struct.pack(_HEADER_FORMAT, *matrix.shape)
            + codec.compress(matrix.T.tobytes(), asbytes=True)
        )
    return messages.drop_columns("records").append_column(
        "records", pa.array(records, pa.binary())
    )


def decompress_messages(messages: pa.Table) -> pa.Table:
    """Decompress messages produced by :func:`compress_messages`."""
    codec, records = pa.Codec("zstd"), []
    for payload in messages["records"].to_pylist():
        count, width = struct.unpack_from(_HEADER_FORMAT, payload)
        planes = np.frombuffer(
            codec.decompress(payload[struct.calcsize(_HEADER_FORMAT) :], count * width),
            np.uint8,
        )
        records.append(planes.reshape(width, count).T.tobytes())
    return messages.drop_columns("records").append_column(
        "records", pa.array(records, pa.binary())
    )


def query_shards(
    blocks: GroupedData,
    build_requests: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    request_dtype: np.dtype,
    handle_requests: Callable[[np.ndarray], np.ndarray],
    compress: bool = False,
) -> GroupedData:
    """Run a sharded request/response exchange so each block can look up values that depend on all blocks.

    ``build_requests`` maps a block to records of ``request_dtype`` and a shard ID for each record.
    ``handle_requests`` receives all requests for one shard and returns one response per request.
    Cogroup the result with ``blocks`` and read it with :func:`unpack_responses`. Responses do not
    include the requests, so a block must be able to rebuild its requests in the same order
    regardless of row order.

    With ``compress``, messages are compressed in both directions, and the result must first be
    passed to :func:`decompress_messages`.
    """

    def send_requests(key, rows):
        messages = pack_messages(*build_requests(rows), key[0].as_py())
        return compress_messages(messages, request_dtype) if compress else messages

    def send_responses(messages):
        requests, offsets = unpack_messages(
            decompress_messages(messages) if compress else messages, request_dtype
        )
        responses = handle_requests(requests)
        records = to_binary_array(responses, offsets)
        response_messages = pa.table(
            {
                "address": messages["sender"],
                "sender": messages["address"],
                "records": records,
            }
        )
        return (
            compress_messages(response_messages, responses.dtype)
            if compress
            else response_messages
        )

    shards = blocks.applyInArrow(send_requests, MESSAGES_SCHEMA).groupBy("address")
    return shards.applyInArrow(send_responses, MESSAGES_SCHEMA).groupBy("address")


def unpack_responses(
    messages: pa.Table, shards: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Return a block's responses in request order. ``shards`` holds the destination of each request."""
    records, _ = unpack_messages(messages.sort_by("sender"), dtype)
    inverse_order = np.empty(len(shards), np.int64)
    inverse_order[stable_argsort(shards)] = np.arange(len(records))
    return records.take(inverse_order)
