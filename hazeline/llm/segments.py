"""Universe partitioning for the exact Jaccard similarity join: size bands, segments and signatures.

Sets are grouped by size into bands between consecutive powers of two, and each band hash-partitions the shingle
universe into segments. Two similar sets differ in at most H shingles. A segment where their subsets differ accounts
for at least one difference, or two if no single deletion makes the subsets equal. Each difference is one probe unit.
By the pigeonhole principle, probing H + 1 units on any segments finds every similar set at least once.

A set is indexed in its own (home) band. If it could match a smaller set in the band below, it also probes that
band, flagged as a guest.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    per_row,
    concat_ranges,
    run_offsets,
    mix64,
)
from hazeline.llm.words import Words

# Use at least 2**4 segments so that the shingles of small sets rarely fall into too few segments.
_MIN_SEGMENT_BITS = 4


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match criterion: the ``width``-word shingle sets of two texts have Jaccard similarity of at least ``threshold``."""

    threshold: Fraction
    width: int

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and self.width >= 1):
            raise ValueError(
                "the threshold must lie between 0.5 and 1, and a shingle needs at least one word"
            )

    def hashed_sets(self, texts: pa.Array) -> Words:
        """Return the shingle sets as sorted 64-bit hashes."""
        return Words.hashed(pc.ascii_lower(texts)).hashed_windows(self.width).distinct()

    def exact_sets(self, texts: pa.Array) -> Words:
        """Return the shingle sets as collision-free ids that are only valid within this batch."""
        return (
            Words.numbered(pc.ascii_lower(texts))[0]
            .numbered_windows(self.width)
            .distinct()
        )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (denominator - numerator) * (size + other_size) // (denominator + numerator)
        )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can be similar to a set of the given size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def segment_bits(self, band: np.ndarray) -> np.ndarray:
        """Return log2 of a band's segment count. The count is roughly the maximum distance within the band."""
        distance_per_shingle = max(
            (1 - self.threshold) / self.threshold, Fraction(1, 32)
        )
        return np.maximum(
            band + 1 + ceil(log2(distance_per_shingle)), _MIN_SEGMENT_BITS
        )


class SegmentPartition:
    """The non-empty segment subsets of a batch of sets. A *visit* is a (set, band) pair.

    ``set``, ``band``, ``bits`` and ``is_guest`` have one element per visit. ``visit``, ``segment`` and ``sizes``
    have one element per subset. If ``finer`` is true, each segment is split in two.
    """

    def __init__(self, sets: Words, similarity: JaccardSimilarity, finer: bool = False):
        sizes = np.diff(sets.bounds)
        home_bands = np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1
        home_sets = np.flatnonzero(sizes)
        guest_sets = home_sets[
            sizes[home_sets]
            <= similarity.largest_partner((1 << home_bands[home_sets]) - 1)
        ]
        self._similarity = similarity
        self.set = np.concatenate([home_sets, guest_sets])
        self.is_guest = np.arange(len(self.set)) >= len(home_sets)
        self.band = home_bands[self.set] - self.is_guest
        self.bits = similarity.segment_bits(self.band) + finer
        self._set_sizes = sizes[self.set]

        # The leading bits of a hash are its segment id, so sorted sets are already grouped by segment.
        shingles = sets.values[concat_ranges(sets.bounds[self.set], self._set_sizes)]
        segments = (
            shingles >> np.repeat((64 - self.bits).astype(np.uint64), self._set_sizes)
        ).view(np.int64)
        visits = parent_indices(lengths_to_offsets(self._set_sizes))
        offsets = run_offsets(visits << 40 | segments)
        self.visit = visits[offsets[:-1]]
        self.segment = segments[offsets[:-1]]
        self.sizes = np.diff(offsets)
        self._shingles = shingles
        self._sums = (
            per_row(shingles, offsets, dtype=np.uint64)
            + mix64(self.band + 1)[self.visit]
        )

    def _signatures(
        self, sums: np.ndarray, subsets: np.ndarray | slice, n_bits: int
    ) -> np.ndarray:
        """Return ``n_bits``-bit hashes with the segment id in the low bits. A hash collision only adds a candidate."""
        bits = self.bits[self.visit[subsets]]
        return (mix64(sums) >> np.uint64(64 - n_bits)).view(
            np.int64
        ) >> bits << bits | self.segment[subsets]

    def subset_signatures(
        self, n_bits: int, subsets: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the signatures of the given subsets (all subsets by default)."""
        return self._signatures(self._sums[subsets], subsets, n_bits)

    def deletion_signatures(self, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the one-deletion signatures of subsets with multiple shingles, and the parent subset of each."""
        eligible = np.flatnonzero(self.sizes > 1)
        subsets = np.repeat(eligible, self.sizes[eligible])
        shingles = self._shingles[np.repeat(self.sizes > 1, self.sizes)]
        return (
            self._signatures(self._sums[subsets] - shingles, subsets, n_bits),
            subsets,
        )

    def spare_units(self) -> np.ndarray:
        """Return how many probe units each visit can skip and still find every similar set of equal or smaller size."""
        available_units = np.bincount(
            self.visit, np.minimum(self.sizes, 2), len(self.set)
        ).astype(np.int64)
        max_match_size = np.minimum(self._set_sizes, (2 << self.band) - 1)
        return (
            available_units
            - self._similarity.max_distance(self._set_sizes, max_match_size)
            - 1
        )

    def clearing_counts(self) -> np.ndarray:
        """Return, per visit, how many subsets must be unique to the set to rule out any match in that band."""
        max_match_size = np.where(
            self.is_guest,
            (2 << self.band) - 1,
            self._similarity.largest_partner(self._set_sizes),
        )
        return self._similarity.max_distance(self._set_sizes, max_match_size) + 1
