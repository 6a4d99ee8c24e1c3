"""Vectorised word tokenisation and n-gram hashing over byte ranges of a shared buffer."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    positions_in_row,
    row_indices,
    mix64,
    to_bytes,
)

# Lookup tables indexed by byte value: True if the byte can be part of a word.
NOT_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])

# Base of the polynomial hash over a window's word hashes. Any large odd number works.
ROLLING_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


class WordWindows(NamedTuple):
    """Word n-gram hashes. Text i's n-grams are at ``bounds[i]:bounds[i + 1]``, in order."""

    hashes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Words:
    """Word j is ``data[starts[j]:ends[j]]``. Text i has the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITESPACE) -> "Words":
        """Tokenise into maximal runs of ``word_bytes``. Splits on ASCII whitespace by default."""
        data, text_offsets = from_bytes(texts)
        in_word = np.concatenate([[False], word_bytes[data], [False]])
        boundary = in_word[1:] != in_word[:-1]
        boundary[text_offsets] = True
        starts = np.flatnonzero(boundary & in_word[1:])
        ends = np.flatnonzero(boundary & in_word[:-1])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase alphanumeric words, ignoring case and punctuation."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]+", " ")
        return cls.split(pc.utf8_lower(cleaned), ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.StringArray:
        """Return all words as a flat string array, in text order."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_words = to_bytes(self.data, offsets)
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2)).view(
            pa.string()
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed as the sum of its 8-byte block hashes."""
        lengths = self.ends - self.starts
        offsets = lengths_to_offsets((lengths + 7) // 8)
        word_idx = row_indices(offsets)
        byte_offset = 8 * positions_in_row(offsets)
        remaining = lengths[word_idx] - byte_offset
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        blocks = uint64_view[self.starts[word_idx] + byte_offset] << excess_bits
        return np.add.reduceat(
            mix64(blocks ^ mix64(remaining + (seed << 32))), offsets[:-1]
        )

    def windows(self, width: int, seed: int = 0) -> WordWindows:
        """Return a 64-bit hash of each n-gram of ``width`` words. N-grams never span texts."""
        hashes = self.hashes(seed)
        num_windows = max(len(hashes) - width + 1, 0)
        rolling_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            rolling_hashes *= ROLLING_HASH_BASE
            rolling_hashes += hashes[offset : offset + num_windows]
        start_indices, bounds = self.window_starts(width)
        return WordWindows(mix64(rolling_hashes[start_indices]), bounds)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each ``width``-word n-gram, and the per-text bounds."""
        counts = np.maximum(self.counts - width + 1, 0)
        bounds = lengths_to_offsets(counts)
        return np.repeat(self.bounds[:-1], counts) + positions_in_row(bounds), bounds


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside any range ``starts[i]:ends[i]``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
