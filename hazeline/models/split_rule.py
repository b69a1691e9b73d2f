"""Split selection shared by distributed and single-task tree training.

Splits depend only on integer sums per node, feature and candidate split, and random sampling is derived from a hash
of the series, tree and node. Results are therefore identical whether Spark or a single task aggregates the rows.
"""

import math
from typing import NamedTuple

import numpy as np

from hazeline.models.ensembles import LEAF, TreeSettings

# Fixed-point scale of a label's quantization remainder, in steps per label unit.
REMAINDER_STEPS = 2**28

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

# Number of nodes per feature-sampling batch, sized so that their hashes fit in the CPU cache.
_NODES_PER_BATCH = 1 << 9


class Splits(NamedTuple):
    """The best split of each node: its feature (or ``LEAF``), the index of the selected candidate, and the gain."""

    feature: np.ndarray
    point: np.ndarray
    gain: np.ndarray


def _hash(*keys: np.ndarray) -> np.ndarray:
    """Hash the keys by adding each to the state and applying the SplitMix64 finalizer."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = state + np.asarray(key).astype(np.uint64)
        state ^= state >> 30
        state *= 0xBF58476D1CE4E5B9
        state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return state


def bootstrap_weights(row_seeds: np.ndarray, tree_nos: np.ndarray) -> np.ndarray:
    """Return Poisson bootstrap weights: the number of times each tree samples each row."""
    return _POISSON_CDF.searchsorted(_hash(row_seeds, tree_nos) / 2.0**64)


def _lowest(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` smallest hashes in each row.

    Sorting the high 32 bits is faster, so full hashes are only compared if there is a tie at the cutoff.
    """
    high_bits = (hashes >> 32).astype(np.uint32)
    sorted_high_bits = np.sort(high_bits)
    if (sorted_high_bits[:, k - 1] == sorted_high_bits[:, k]).any():
        return hashes < np.sort(hashes)[:, k, None]
    return high_bits < sorted_high_bits[:, k, None]


def sample_features(
    seeds: np.ndarray,
    tree_nos: np.ndarray,
    nodes: np.ndarray,
    sizes: np.ndarray,
    width: int,
    settings: TreeSettings,
) -> np.ndarray:
    """Return a mask over ``width`` features marking those each node may split on.

    No features are sampled for nodes that are too small, too deep or in tree 0.
    """
    min_rows = max(settings.min_split, 2 * settings.min_leaf)
    can_split = (sizes >= min_rows) & (nodes < 2**settings.max_depth) & (tree_nos > 0)
    sampled = can_split[:, None].repeat(width, 1)
    if (k := settings.max_features or width) < width:
        splittable = np.flatnonzero(can_split)
        node_hashes = _hash(*(key.take(splittable) for key in (seeds, tree_nos, nodes)))
        for start in range(0, len(splittable), _NODES_PER_BATCH):
            batch = slice(start, start + _NODES_PER_BATCH)
            sampled[splittable[batch]] = _lowest(
                _hash(node_hashes[batch, None], np.arange(width)), k
            )
    return sampled


def node_means(
    weights: np.ndarray, labels: np.ndarray, remainders: np.ndarray
) -> np.ndarray:
    """Compute each node's mean label, in quantized units, from its weight, label and remainder sums."""
    return (labels + remainders / REMAINDER_STEPS) / weights


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.concatenate(([len(keys) > 0], keys[1:] != keys[:-1])).nonzero()[0]


def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """Return the lengths of consecutive runs, the last of which stops at ``end``."""
    return np.concatenate((starts[1:], [end])) - starts


def split_scores(weights: tuple, labels: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Compute each split's difference in means and score (gain times total weight) from its children's sums."""
    weight, other_weight = (side.astype(float) for side in weights)
    mean_diff = labels[0] / weight
    mean_diff -= labels[1] / other_weight
    score = mean_diff * mean_diff
    score *= weight
    score *= other_weight
    return mean_diff, score


def best_splits(
    groups: np.ndarray, cumsums: tuple, totals: tuple, width: int, min_leaf: int
) -> Splits:
    """Select the split that most reduces each node's squared error, taking the first candidate on ties.

    Candidates must be sorted by ``groups`` (node * ``width`` + feature), then by descending feature value.
    ``cumsums`` holds their cumulative row counts, weights and labels, and ``totals`` holds the totals per node.
    """
    starts = run_starts(groups)
    lengths, node = run_lengths(starts, len(groups)), groups[starts] // width

    def get_child_sums(
        sums: np.ndarray, node_totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        right_sums = sums - np.where(starts > 0, sums[starts - 1], 0).repeat(lengths)
        return right_sums, node_totals[node].repeat(lengths) - right_sums

    counts = get_child_sums(cumsums[0], totals[0])
    weights = (
        counts if cumsums[1] is cumsums[0] else get_child_sums(cumsums[1], totals[1])
    )
    mean_diff, score = split_scores(
        (weights[0], np.maximum(weights[1], 1)), get_child_sums(cumsums[2], totals[2])
    )
    score *= np.minimum(*counts) >= min_leaf

    max_score = np.zeros(len(totals[0]))
    np.maximum.at(max_score, node, np.maximum.reduceat(score, starts))
    best = np.flatnonzero(
        score == np.where(max_score > 0, max_score, -1)[node].repeat(lengths)
    )
    best = best[run_starts(groups[best] // width)]
    # A difference in means of at most one quantized unit is only rounding error.
    best = best[np.abs(mean_diff[best]) > 1]
    splits, node = (
        Splits(*(np.full(len(max_score), default) for default in (LEAF, 0, 0.0))),
        groups[best] // width,
    )
    splits.feature[node], splits.point[node] = groups[best] % width, best
    splits.gain[node] = score[best] / totals[1][node]
    return splits
