"""Batch encoding of texts to token ids using a ``tokenizers`` definition.

A byte-level BPE tokenizer never merges across certain boundaries, such as the end of a word. For
these tokenizers, a batch is split at those boundaries and each distinct segment is encoded only
once, which produces the same ids several times faster. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wayline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    slice_by_size,
    iter_text_slices,
)

TOKEN_DTYPE = np.dtype("<u4")

PARTS_PER_CALL = 128
# The tokenizers library uses about 100 bytes of memory per token while encoding.
BYTES_PER_BATCH = 2**16


def bytes_per_token(tokenizer_json: str) -> np.ndarray | None:
    """Return the byte length of each token by id, or ``None`` if texts cannot be encoded in segments."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    uses_standard_split = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    is_lossless_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    preserves_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,]", token["content"])
        for token in added_tokens
    )
    if not (uses_standard_split and is_lossless_bpe and preserves_added_tokens):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int32)


class Encoder:
    """Task-local tokenizer wrapper. ``token_bytes`` is the result of :func:`bytes_per_token`."""

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray | None):
        # A task has one core, so extra threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = token_bytes

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield slices of ``texts``, each with its flattened token ids and per-text offsets into them."""
        slices = list(iter_text_slices(texts))
        if self._token_bytes is None:
            for text_slice in slices:
                yield text_slice, *self._encode_each(*flatten_bytes(texts[text_slice]))
            return

        segments, offsets_by_slice = zip(
            *(_split_into_parts(texts[text_slice]) for text_slice in slices)
        )
        encoded = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        ids_by_segment = self._encode_parts(encoded.dictionary)
        slice_starts = lengths_to_offsets([len(chunk) for chunk in segments])
        for text_slice, text_offsets, start in zip(
            slices, offsets_by_slice, slice_starts
        ):
            data, offsets = flatten_bytes(
                ids_by_segment.take(encoded.indices.slice(start, text_offsets[-1]))
            )
            yield text_slice, data.view(TOKEN_DTYPE), offsets[
                text_offsets
            ] // TOKEN_DTYPE.itemsize

    def _encode_parts(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        """Return each segment's token ids, encoding adjacent segments together if no token can span them."""
        data, offsets = flatten_bytes(segments)
        is_boundary = ~_find_safe_split_points(data)[offsets]
        is_boundary[::PARTS_PER_CALL] = True
        ids, _ = self._encode_each(data, offsets[is_boundary])
        token_ends = np.cumsum(self._token_bytes[ids], dtype=np.int32)
        return to_binary_array(
            ids, np.searchsorted(token_ends, offsets.astype(np.int32), "right")
        )

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = to_binary_array(data, offsets).view(pa.string())
        ids, counts = [np.zeros(0, TOKEN_DTYPE)], []
        for text_slice in slice_by_size(np.diff(offsets), BYTES_PER_BATCH):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            counts.extend(map(len, encodings))
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    TOKEN_DTYPE,
                )
            )
        return np.concatenate(ids), lengths_to_offsets(counts)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of offsets at which the byte-level pre-tokenizer always splits.

    These are a space or line feed after a visible one- or two-byte character, and a period or
    comma after an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > ord(" ")) & (previous <= ord("~"))
    # UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = after_visible & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_split_point[1:-1] |= after_letter & (
        (current == ord(".")) | (current == ord(","))
    )
    return is_split_point


def _split_into_parts(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at safe boundaries and return the segments with per-text offsets into them."""
    data, text_offsets = flatten_bytes(texts)
    is_split_point = _find_safe_split_points(data)
    is_split_point[text_offsets] = True
    segment_offsets = np.flatnonzero(is_split_point)
    return to_binary_array(data, segment_offsets), np.searchsorted(
        segment_offsets, text_offsets
    )
