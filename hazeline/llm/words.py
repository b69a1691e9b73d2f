"""Whitespace tokenization of text batches into integer arrays, and word n-grams built from them."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazeline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    dictionary_encode,
    parent_indices,
    per_row,
    concat_ranges,
    mix64,
    text_bytes,
)

# The 64-bit golden ratio constant: an odd multiplier that makes combined hashes order-sensitive.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values in ``word_mask``, split at text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return starts, np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span, in 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
        return mix64(
            (blocks[positions] << unused_bits)
            + remaining.astype(np.uint64) * _GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    span_idx = np.repeat(long_spans, n_extra_blocks)
    hashes[long_spans] += per_row(
        hash_blocks(starts[span_idx] + offsets, lengths[span_idx] - offsets),
        lengths_to_offsets(n_extra_blocks),
        dtype=np.uint64,
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """A ragged array with one integer per word and per-text offsets. Words are delimited by ASCII whitespace."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array) -> "Words":
        """Encode words as 64-bit hashes that are stable across batches."""
        data, offsets = text_bytes(texts)
        starts, lengths = word_spans(is_word_byte(data), offsets)
        return cls(hash_spans(data, starts, lengths), np.searchsorted(starts, offsets))

    @classmethod
    def numbered(cls, texts: pa.Array) -> tuple["Words", pa.Array]:
        """Dictionary-encode words and return their collision-free ids with the batch-local vocabulary."""
        data, offsets = text_bytes(texts)
        word_mask = is_word_byte(data)
        starts, lengths = word_spans(word_mask, offsets)
        codes, vocabulary = dictionary_encode(
            to_binary_array(data[word_mask], lengths_to_offsets(lengths))
        )
        return cls(codes, np.searchsorted(starts, offsets)), vocabulary.cast(
            pa.large_string()
        )

    def _padded(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``values + 1`` zero-padded after each text, the window starts, and per-text window offsets."""
        lengths = np.diff(self.bounds)
        padded = np.insert(self.values + 1, np.repeat(self.bounds[1:], width - 1), 0)
        n_windows = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        return (
            padded,
            concat_ranges(lengths_to_offsets(lengths + width - 1)[:-1], n_windows),
            lengths_to_offsets(n_windows),
        )

    def hashed_windows(self, width: int) -> "Words":
        """Hash each n-gram of ``width`` hashed words; a shorter, non-empty text yields one n-gram."""
        padded, starts, offsets = self._padded(width)
        hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for step in range(width):
            hashes *= _GOLDEN_RATIO_64
            hashes += padded[step : step + len(hashes)]
        return Words(mix64(hashes[starts]), offsets)

    def numbered_windows(self, width: int) -> "Words":
        """Assign a collision-free id to each n-gram of ``width`` word ids; a shorter, non-empty text yields one."""
        padded, starts, offsets = self._padded(width)
        base = int(padded.max(initial=0)) + 1
        keys, limit = np.zeros(len(starts), np.int64), 1
        for step in range(width):
            if limit * base >= 2**63:
                keys, limit = np.unique_inverse(keys).inverse_indices, len(keys)
            keys = keys * base + padded[starts + step]
            limit = limit * base
        return Words(np.unique_inverse(keys).inverse_indices, offsets)

    def tally(self) -> tuple["Words", np.ndarray]:
        """Return each text's distinct values in ascending order, and their counts within that text."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        run_offsets = np.flatnonzero(is_run_start)
        return Words(
            values[run_offsets[:-1]], np.searchsorted(run_offsets, self.bounds)
        ), np.diff(run_offsets)

    def distinct(self) -> "Words":
        """Return each text's distinct values in ascending order."""
        return self.tally()[0]

    def occurrences(self) -> np.ndarray:
        """Return the frequency of each dictionary-encoded value within its own text."""
        keys = (
            parent_indices(self.bounds) * (int(self.values.max(initial=0)) + 1)
            + self.values
        )
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]
