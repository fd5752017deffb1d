"""Character, word and repetition counts for a batch of texts, computed within a task."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayline.llm.arrays import lengths_to_offsets, flatten_bytes
from wayline.llm.suffix_sort import bucket_pointers
from wayline.llm.words import normalize_words, split_words

# Explicit character lists take precedence; all other characters are classified by Unicode category.
_CHARACTERS_BY_CLASS = {
    "space": " \t\n\v\f\r",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "stop or comma": ".,",
    "symbol": "#*$%&|<>",
}
_CLASS_BY_UNICODE_CATEGORY = {
    "Lu": "upper",
    "L": "other letter",
    "M": "other letter",
    "N": "digit",
    "P": "punctuation",
}
CHARACTER_CLASSES = (
    *_CHARACTERS_BY_CLASS,
    *dict.fromkeys(_CLASS_BY_UNICODE_CATEGORY.values()),
    "other",
)

REPEAT_WINDOW_WORDS = 8


def character_class(character: str) -> str:
    """Return which of ``CHARACTER_CLASSES`` a character belongs to."""
    for name, members in _CHARACTERS_BY_CLASS.items():
        if character in members:
            return name
    category = unicodedata.category(character)
    return _CLASS_BY_UNICODE_CATEGORY.get(category) or _CLASS_BY_UNICODE_CATEGORY.get(
        category[0], "other"
    )


class TextProfile:
    """Character and word statistics for a batch of texts. Every result has one row per text."""

    def __init__(self, texts: pa.Array):
        self._texts = texts.fill_null("")
        words, self._owner = split_words(self._texts)
        encoded = words.dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._plain = normalize_words(encoded.dictionary)
        self.n_words = np.bincount(self._owner, minlength=len(texts))

    def class_counts(self) -> np.ndarray:
        """Count the characters by class."""
        concatenated = flatten_bytes(self._texts)[0].tobytes().decode()
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        class_lookup = np.bincount(code_points)
        present = np.flatnonzero(class_lookup)
        class_lookup[present] = [
            CHARACTER_CLASSES.index(character_class(chr(code_point)))
            for code_point in present
        ]
        text_indices = np.repeat(
            np.arange(len(self._texts)), pc.utf8_length(self._texts).to_numpy()
        )
        return self._histograms(
            text_indices, class_lookup[code_points], len(CHARACTER_CLASSES)
        )

    def word_counts(self, common_words: tuple[str, ...]) -> np.ndarray:
        """Count occurrences of each of ``common_words``, with a final column for all other words."""
        word_bins = pc.index_in(
            self._plain, pa.array(common_words, pa.string())
        ).fill_null(len(common_words))
        return self._histograms(
            self._owner, word_bins.to_numpy()[self._codes], len(common_words) + 1
        )

    def repeated_words(self) -> np.ndarray:
        """Count the words covered by an n-gram of ``REPEAT_WINDOW_WORDS`` words that repeats in the same text."""
        # Word codes are offset per text, so n-grams never match across or between texts.
        buckets = bucket_pointers(
            self._owner * len(self._plain) + self._codes, 1, REPEAT_WINDOW_WORDS
        )
        cumulative_repeats = lengths_to_offsets(np.bincount(buckets)[buckets] > 1)
        window_start = np.maximum(np.arange(len(buckets)) + 1 - REPEAT_WINDOW_WORDS, 0)
        is_covered = cumulative_repeats[1:] > cumulative_repeats[window_start]
        return np.bincount(self._owner[is_covered], minlength=len(self._texts))

    def repeated_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        texts = self._texts.cast(pa.binary()).to_pylist()
        nonblank_lines = (
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        )
        return np.array([len(lines) - len(set(lines)) for lines in nonblank_lines])

    def _histograms(
        self, text_indices: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            text_indices * num_bins + bins, minlength=len(self._texts) * num_bins
        ).reshape(-1, num_bins)
