"""Vectorized, level-wise growth of subtrees whose rows fit in a single task."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazeline.models.design import FeatureSet
from hazeline.models.ensembles import LEAF, TreeSettings
from hazeline.models.split_rule import (
    Splits,
    best_splits,
    sample_features,
    node_means,
    run_lengths,
    run_starts,
    split_scores,
)
from hazeline.models.tree_scoring import descend, first_child_indices

# Minimum node size at which building a histogram is cheaper than sorting.
_COUNTED_ROWS = 1 << 10
# Number of (row, feature) pairs sorted per batch, sized to fit in the CPU cache.
_CELLS_AT_ONCE = 1 << 15


class Nodes(NamedTuple):
    """Fitted nodes, sorted by ``root`` index and node ``number``. Labels are still in quantized units."""

    root: np.ndarray
    number: np.ndarray
    size: np.ndarray
    mean: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray

    def take(self, indexer: np.ndarray) -> "Nodes":
        """Select nodes by index array or boolean mask."""
        return Nodes(*(column[indexer] for column in self))


class Samples(NamedTuple):
    """Training samples grouped by node into contiguous runs of length ``sizes``.

    ``rows``, ``weights``, ``labels`` and ``remainders`` are per sample; the other fields are per node.
    """

    rows: np.ndarray
    weights: np.ndarray
    labels: np.ndarray
    remainders: np.ndarray
    sizes: np.ndarray
    tree_nos: np.ndarray
    numbers: np.ndarray


class _TreeLevel(NamedTuple):
    """All nodes at one depth, with ``samples`` and ``amounts`` stored in contiguous runs at offsets ``starts``.

    ``samples`` indexes ``bins`` and ``flags``. ``amounts`` holds the weights (omitted if all are 1) and the weighted
    labels. ``sums`` has one column per node: its row count and the sum of each amount. Below the roots, the left
    children of ``parents`` come first, followed by the right children. ``histograms`` caches this level's histograms
    by (node, feature), and ``above`` holds the parent level's. ``known`` caches the bins of roots that are reused.
    """

    bins: np.ndarray
    flags: np.ndarray
    samples: np.ndarray
    amounts: list[np.ndarray]
    starts: np.ndarray
    sums: np.ndarray
    min_leaf: int
    parents: list[int]
    above: dict[tuple[int, int], np.ndarray]
    histograms: dict[tuple[int, int], np.ndarray]
    known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] | None

    def _binned(
        self, node_slice: slice, feature: int, n_bins: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin index of each sample in the slice and the sample count per bin."""
        bins = self.bins[feature].take(self.samples[node_slice]).astype(np.intp)
        return bins, np.bincount(bins, minlength=n_bins)

    def _counted(self, node: int, feature: int, n_bins: int) -> np.ndarray:
        node_slice = slice(self.starts[node], self.starts[node] + self.sums[0, node])
        bin_cache = {} if self.known is None else self.known
        if (node, feature) not in bin_cache:
            bin_cache[node, feature] = self._binned(node_slice, feature, n_bins)
        sums = np.zeros((len(self.sums), n_bins), np.int64)
        bins, sums[0] = bin_cache[node, feature]
        for index, amount in enumerate(self.amounts, 1):
            np.add.at(sums[index], bins, amount[node_slice])
        return sums

    def histogram(self, node: int, feature: int, n_bins: int) -> np.ndarray:
        """Return a node's per-bin sums, using histogram subtraction for the larger sibling where possible."""
        if (node, feature) not in self.histograms:
            n_parents, sizes = len(self.parents), self.sums[0]
            sibling = (node + n_parents) % len(sizes)
            if (
                sizes[sibling] < sizes[node]
                and (parent_key := (self.parents[node % n_parents], feature))
                in self.above
            ):
                self.histograms[node, feature] = self.above[
                    parent_key
                ] - self.histogram(sibling, feature, n_bins)
            else:
                self.histograms[node, feature] = self._counted(node, feature, n_bins)
        return self.histograms[node, feature]

    def allows(self, node: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Check whether splitting off ``counts`` rows leaves at least ``min_leaf`` rows in both children."""
        return (counts >= self.min_leaf) & (
            counts <= self.sums[0].take(node) - self.min_leaf
        )

    def contenders(
        self,
        node: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of each node's top-scoring candidate splits, given the candidates' start ``offsets``."""
        if not len(weights):
            return offsets[:0]
        node_starts = run_starts(node)
        node, offsets = node[node_starts], offsets[node_starts]
        lengths = run_lengths(offsets, len(weights))
        node, offsets, lengths = (arr[lengths > 0] for arr in (node, offsets, lengths))
        left_sums = [total.take(node).repeat(lengths) for total in self.sums[-2:]]
        left_sums[0] -= weights
        left_sums[1] -= labels
        _, score = split_scores((weights, left_sums[0]), (labels, left_sums[1]))
        max_score = np.maximum.reduceat(score, offsets)
        return (
            score == np.where(max_score > 0, max_score, -1).repeat(lengths)
        ).nonzero()[0]


def _concat_sorted_nodes(parts: list[Nodes]) -> Nodes:
    nodes = Nodes(*map(np.concatenate, zip(*parts)))
    return nodes.take(np.argsort(nodes.root << 32 | nodes.number))


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    indices = (starts - sizes.cumsum() + sizes).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def _unravel_index(indices: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    row = indices // width
    return row, indices - row * width


def _raise_malloc_threshold() -> None:
    """Make glibc reuse array memory across levels: it retains up to twice the largest block freed so far."""
    np.empty(31 << 20, np.uint8)


class BinnedRows:
    """A task's training rows, stored as quantized feature values and their bin indices.

    Numeric bins are numbered in descending order of value. An indicator has a single candidate split, which only
    needs sums over the rows where it is 1, so each row has one bin per numeric feature and calendar component.

    Candidate splits are passed as the columns of a matrix whose rows are: node, feature, last bin of the right
    (higher-valued) child, first bin of the left child, and the right child's sums.
    """

    def __init__(self, rows: pa.Table, features: FeatureSet):
        _raise_malloc_threshold()
        self.n_numeric = len(features.numeric)
        self.seeds = rows["_seed"].to_numpy()
        self.values = features.on_grid().matrix(rows, np.float32)
        width = self.values.shape[1]
        active = features.active_indicators(rows)
        uniques = [
            np.unique_inverse(-column) for column in self.values.T[: self.n_numeric]
        ]
        self.n_bins = np.array([len(unique.values) for unique in uniques], int)
        self.first_bins, max_bins = self.n_bins.cumsum() - self.n_bins, int(
            self.n_bins.max(initial=width)
        )
        self.bin_values = np.concatenate(
            [np.empty(0), *(-unique.values for unique in uniques)]
        )
        self.bin_bits = max_bins.bit_length()
        self.bins = np.array(
            [*(unique.inverse_indices for unique in uniques), *active],
            np.min_scalar_type(max_bins),
        )
        # Map each feature to its row in ``bins``.
        self.lines = np.arange(width).clip(max=len(self.bins) - 1)
        self.lines[active] = np.arange(self.n_numeric, len(self.bins))[:, None]
        # Bitmask of each row's active indicators.
        self.flags = (1 << active - self.n_numeric).sum(0)
        self._last_roots = (None, None)
        self._root_cells = ()
        self._known = {}

    def _at_roots(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict | None]:
        """Return the rows' bins and flags, plus a bin cache if the roots match the previous call, as in boosting."""
        if all(map(np.array_equal, self._last_roots, (rows, sizes))):
            return *self._root_cells, self._known
        self._last_roots, self._known = (rows.copy(), sizes.copy()), {}
        self._root_cells = self.bins.take(rows, 1), self.flags.take(rows)
        return *self._root_cells, None

    def _sorted_part(
        self, level: _TreeLevel, node: np.ndarray, feature: np.ndarray
    ) -> np.ndarray:
        sizes = level.sums[0].take(node)
        stops = sizes.cumsum()
        offset_bits = int(sizes.max()).bit_length()
        starts = stops - sizes
        node_starts = level.starts.take(node)
        flat_indices = (feature * level.bins.shape[1]).repeat(sizes)
        flat_indices += level.samples.take(runs(node_starts, sizes))
        # Each sort key packs the (node, feature) pair, bin and row offset within the node; narrower keys sort faster.
        key_dtype = (
            np.uint32
            if len(node) << self.bin_bits + offset_bits <= 1 << 32
            else np.int64
        )
        keys = (
            ((np.arange(len(node)) << self.bin_bits + offset_bits) - starts)
            .astype(key_dtype)
            .repeat(sizes)
        )
        keys += np.arange(len(keys), dtype=key_dtype)
        keys += np.left_shift(
            level.bins.take(flat_indices), offset_bits, dtype=key_dtype
        )
        keys.sort()
        order = node_starts.repeat(sizes)
        order += keys & (1 << offset_bits) - 1
        keys >>= offset_bits
        is_bin_end = np.empty(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=is_bin_end[:-1])
        is_bin_end[starts + np.arange(-level.min_leaf, level.min_leaf - 1)[:, None]] = (
            False
        )
        ends = is_bin_end.nonzero()[0]
        offsets = ends.searchsorted(starts)
        right_sums = []
        for amount, total in zip(level.amounts, level.sums[1:]):
            amount = amount.take(order)
            # Reset the cumulative sum at the start of each (node, feature) pair.
            amount[starts[1:]] -= total.take(node[:-1])
            right_sums.append(amount.cumsum().take(ends))
        if len(right_sums) == 1:
            weights = ends - (starts - 1).repeat(run_lengths(offsets, len(ends)))
        else:
            weights = right_sums[0]
        best = level.contenders(node, offsets, weights, right_sums[-1])
        ends, bin_mask = ends.take(best), (1 << self.bin_bits) - 1
        pair = keys.take(ends) >> self.bin_bits
        bins = (keys.take(ends + side) & bin_mask for side in (0, 1))
        return np.array(
            [
                node[pair],
                feature[pair],
                *bins,
                ends + 1 - starts[pair],
                *(x.take(best) for x in right_sums),
            ]
        )

    def _sorted_sums(
        self, level: _TreeLevel, node: np.ndarray, feature: np.ndarray
    ) -> list[np.ndarray]:
        """Compute :meth:`split_points` by sorting on each sampled feature, which is faster for small nodes."""
        stops = level.sums[0].take(node).cumsum()
        n_batches = int(stops[-1]) // _CELLS_AT_ONCE + 1
        bounds = sorted(
            {
                *stops.searchsorted(
                    np.arange(n_batches) * stops[-1] // n_batches
                ).tolist(),
                len(node),
            }
        )
        return [
            self._sorted_part(level, node[start:stop], feature[start:stop])
            for start, stop in pairwise(bounds)
        ]

    def _counted_sums(
        self, level: _TreeLevel, node: np.ndarray, feature: np.ndarray
    ) -> list[np.ndarray]:
        """Compute :meth:`split_points` from one histogram per (node, feature), which is faster for large nodes."""
        n_bins = self.n_bins[feature]
        sums = np.concatenate(
            list(
                map(level.histogram, node.tolist(), feature.tolist(), n_bins.tolist())
            ),
            1,
        )
        stops = n_bins.cumsum()
        starts = stops - n_bins
        nonempty_bins = (sums[0] > 0).nonzero()[0]
        offsets = nonempty_bins.searchsorted(starts)
        sums = sums.take(nonempty_bins, 1)
        sums[:, offsets[1:]] -= level.sums[:, node[:-1]]
        sums, pair = sums.cumsum(1), np.arange(len(node)).repeat(
            nonempty_bins.searchsorted(stops) - offsets
        )
        candidates = level.allows(node.take(pair), sums[0]).nonzero()[0]
        best = candidates[
            level.contenders(
                node, candidates.searchsorted(offsets), *sums[-2:].take(candidates, 1)
            )
        ]
        pair = pair[best]
        bins = (nonempty_bins[best + side] - starts[pair] for side in (0, 1))
        return [np.array([node[pair], feature[pair], *bins, *sums[:, best]])]

    def split_points(
        self, level: _TreeLevel, node: np.ndarray, feature: np.ndarray
    ) -> list[np.ndarray]:
        """Return the top-scoring candidate splits for sorted pairs of ``node`` and numeric ``feature``."""
        is_large = level.sums[0].take(node) >= _COUNTED_ROWS
        methods = (self._counted_sums, is_large), (self._sorted_sums, ~is_large)
        return [
            part
            for method, mask in methods
            if mask.any()
            for part in method(level, node[mask], feature[mask])
        ]

    def _all_indicator_sums(self, level: _TreeLevel, n_indicators: int) -> np.ndarray:
        """Compute the sums for every (node, indicator) pair."""
        sums = np.zeros((len(level.sums), len(level.starts) * n_indicators), np.int64)
        offsets = np.arange(
            -self.n_numeric, sums.shape[1] - self.n_numeric, n_indicators
        ).repeat(level.sums[0])
        for indicator_bins in level.bins[self.n_numeric :]:
            pairs = indicator_bins.take(level.samples) + offsets
            sums[0] += np.bincount(pairs, minlength=sums.shape[1])
            for total, amount in zip(sums[1:], level.amounts):
                np.add.at(total, pairs, amount)
        return sums

    def _drawn_indicator_sums(
        self, level: _TreeLevel, node: np.ndarray, indicator: np.ndarray
    ) -> np.ndarray:
        """Compute the sums for the given (node, indicator) pairs, using only rows where a sampled indicator is 1."""
        sums, bitmask = np.zeros((len(level.sums), len(node)), np.int64), np.zeros(
            len(level.starts), np.int64
        )
        np.add.at(bitmask, node, 1 << indicator)
        flags = level.flags.take(level.samples)
        flags &= bitmask.repeat(level.sums[0])
        indices, n_sampled = (flags != 0).nonzero()[0], np.bitwise_count(bitmask)
        n_matches = run_lengths(indices.searchsorted(level.starts), len(indices))
        offsets = (n_sampled.cumsum(dtype=int) - n_sampled - 1).repeat(n_matches)
        flags, bitmask = flags.take(indices), bitmask.repeat(n_matches)
        while len(indices):
            # Add each row to the sums for the indicator at its lowest set bit, then clear that bit.
            decremented = flags - 1
            pairs = offsets + np.bitwise_count((flags ^ decremented) & bitmask)
            sums[0] += np.bincount(pairs, minlength=len(node))
            for total, amount in zip(sums[1:], level.amounts):
                np.add.at(total, pairs, amount.take(indices))
            flags &= decremented
            remaining = (flags != 0).nonzero()[0]
            indices, flags, bitmask, offsets = (
                arr.take(remaining) for arr in (indices, flags, bitmask, offsets)
            )
        return sums

    def _indicator_points(self, level: _TreeLevel, sampled: np.ndarray) -> np.ndarray:
        """Return the top-scoring candidate splits among the ``sampled`` indicators."""
        if (
            2 * np.count_nonzero(sampled)
            > np.count_nonzero(sampled.any(1)) * sampled.shape[1]
        ):
            sums = self._all_indicator_sums(level, sampled.shape[1])
            pairs = (sampled.ravel() & (sums[0] >= level.min_leaf)).nonzero()[0]
            (node, indicator), sums = _unravel_index(
                pairs, sampled.shape[1]
            ), sums.take(pairs, 1)
        else:
            node, indicator = _unravel_index(np.flatnonzero(sampled), sampled.shape[1])
            sums = self._drawn_indicator_sums(level, node, indicator)
        indices = level.allows(node, sums[0]).nonzero()[0]
        indices = indices[
            level.contenders(
                node.take(indices), np.arange(len(indices)), *sums[-2:].take(indices, 1)
            )
        ]
        feature = indicator.take(indices) + self.n_numeric
        return np.array(
            [node.take(indices), feature, feature, feature, *sums.take(indices, 1)]
        )

    def _splits(
        self, level: _TreeLevel, sampled: np.ndarray
    ) -> tuple[Splits, np.ndarray]:
        """Return each node's best split and the matrix of selected candidates for the non-leaf nodes."""
        width = sampled.shape[1]
        parts = [np.empty((4 + len(level.sums), 0), np.int64)]
        if len(pairs := np.flatnonzero(sampled[:, : self.n_numeric])):
            parts += self.split_points(level, *_unravel_index(pairs, self.n_numeric))
        if width > self.n_numeric:
            parts.append(self._indicator_points(level, sampled[:, self.n_numeric :]))
        candidates = np.concatenate(parts, 1)
        groups = candidates[0] * width + candidates[1]
        order = groups.argsort(kind="stable")
        # The remaining candidates for each (node, feature) pair are tied, so keep only the first.
        order = order.take(run_starts(groups.take(order)))
        cumsums = list(candidates[4:].take(order, 1).cumsum(1))
        totals = level.sums[0], *level.sums[-2:]
        splits = best_splits(
            groups.take(order),
            (cumsums[0], *cumsums[-2:]),
            totals,
            width,
            level.min_leaf,
        )
        return splits, candidates.take(
            order.take(splits.point[splits.feature != LEAF]), 1
        )

    def _moved(self, level: _TreeLevel, splits: np.ndarray) -> np.ndarray:
        """Partition the samples into child nodes, with all left children before all right children."""
        (node, feature, last_bin), sizes = splits[:3], level.sums[0]
        offsets, is_split = np.zeros(len(sizes), int), np.zeros(len(sizes), bool)
        first_bin, span = np.zeros((2, len(sizes)), level.bins.dtype)
        offsets[node], is_split[node] = self.lines[feature] * level.bins.shape[1], True
        first_bin[node] = np.where(feature < self.n_numeric, 0, feature)
        span[node] = last_bin - first_bin[node]
        indices = offsets.repeat(sizes)
        indices += level.samples
        # Bins are unsigned, so those below ``first_bin`` wrap around and also fall outside the span.
        right, is_split = level.bins.take(indices) - first_bin.repeat(
            sizes
        ) <= span.repeat(sizes), is_split.repeat(sizes)
        return np.concatenate(
            [
                level.samples.take((is_split & side).nonzero()[0])
                for side in (~right, right)
            ]
        )

    def finish(
        self, start: Samples, settings: TreeSettings
    ) -> tuple[Nodes, np.ndarray]:
        """Grow the subtrees rooted at ``start`` and return their nodes along with each sample's leaf mean."""
        rows, weights, labels, remainders, sizes, tree_nos, numbers = start
        width, starts = self.values.shape[1], sizes.cumsum() - sizes
        (bins, flags, cache), seeds = (
            self._at_roots(rows, sizes),
            self.seeds[rows[starts]],
        )
        # Without bootstrapping, weight sums equal row counts.
        root_amounts = [labels] if (weights == 1).all() else [weights, weights * labels]
        sums = np.array(
            [sizes, *(np.add.reduceat(amount, starts) for amount in root_amounts)]
        )
        roots, samples, levels, parents, hists = (
            np.arange(len(sizes)),
            np.arange(len(rows)),
            [],
            [],
            {},
        )
        while len(roots):
            sizes = sums[0]
            nodes = Nodes(
                roots,
                numbers,
                sizes,
                *(np.full(len(sizes), default) for default in (0.0, LEAF, 0.5, 0.0)),
            )
            sampled = sample_features(
                seeds[roots], tree_nos[roots], numbers, sizes, width, settings
            )
            if not sampled.any():
                levels.append((nodes, sums, samples))
                break
            starts, amounts = sizes.cumsum() - sizes, [
                amount.take(samples) for amount in root_amounts
            ]
            level = _TreeLevel(
                bins,
                flags,
                samples,
                amounts,
                starts,
                sums,
                settings.min_leaf,
                parents,
                hists,
                {},
                cache,
            )
            (nodes.feature[:], _, nodes.gain[:]), splits = self._splits(level, sampled)
            numeric = splits.compress(splits[1] < self.n_numeric, 1)
            nodes.threshold[numeric[0]] = (
                self.bin_values[self.first_bins[numeric[1]] + numeric[2:4]].sum(0) / 2
            )
            leaves = (nodes.feature == LEAF).nonzero()[0]
            levels.append(
                (nodes, sums, samples.take(runs(starts[leaves], sizes[leaves])))
            )

            node, samples = splits[0], self._moved(level, splits)
            parents = node.tolist()
            hists = level.histograms
            cache = None
            sums = np.concatenate((sums.take(node, 1) - splits[4:], splits[4:]), 1)
            roots = np.concatenate([roots[node]] * 2)
            numbers = (2 * numbers[node] + [[0], [1]]).ravel()

        # Sum the weighted remainders in each leaf, then aggregate them bottom-up.
        weighted_remainders = weights * remainders
        fitted = np.empty(len(rows))
        child_sums = np.empty(0, np.int64)
        for nodes, sums, leaf_samples in reversed(levels):
            is_leaf = nodes.feature == LEAF
            remainder_sums = np.empty(len(nodes.size), np.int64)
            sizes = nodes.size[is_leaf]
            remainder_sums[is_leaf] = np.add.reduceat(
                weighted_remainders.take(leaf_samples), sizes.cumsum() - sizes
            )
            remainder_sums[~is_leaf] = child_sums.reshape(2, -1).sum(0)
            nodes.mean[:], child_sums = (
                node_means(*sums[-2:], remainder_sums),
                remainder_sums,
            )
            fitted[leaf_samples] = nodes.mean[is_leaf].repeat(sizes)
        return _concat_sorted_nodes([nodes for nodes, *_ in levels]), fitted

    def with_larger_leaves(
        self, trees: Nodes, start: Samples, settings: TreeSettings
    ) -> Nodes:
        """Return the trees :meth:`finish` would fit with a larger ``min_leaf``, regrowing only splits that violate it."""
        left_child = first_child_indices(trees.root, trees.feature)
        min_child_size = np.minimum(
            trees.size[left_child], trees.size.take(left_child + 1, mode="clip")
        )
        stale = (left_child > 0) & (min_child_size < settings.min_leaf)
        if not stale.any():
            return trees
        sample_nodes = np.flatnonzero(trees.number == 1).repeat(start.sizes)
        descend(
            trees.root,
            trees.feature,
            trees.threshold,
            self.values,
            start.rows,
            sample_nodes,
            ~stale,
        )
        refit_samples = np.flatnonzero(stale[sample_nodes])
        refit_samples = refit_samples[np.argsort(sample_nodes[refit_samples])]
        refit_roots, sizes = np.unique_counts(sample_nodes[refit_samples])
        node_fields = (
            sizes,
            start.tree_nos[trees.root[refit_roots]],
            trees.number[refit_roots],
        )
        subtrees, _ = self.finish(
            Samples(*(column[refit_samples] for column in start[:4]), *node_fields),
            settings,
        )
        descendants = refit_roots
        while len(descendants := left_child[descendants][left_child[descendants] > 0]):
            descendants = np.append(descendants, descendants + 1)
            stale[descendants] = True
        return _concat_sorted_nodes(
            [
                trees.take(~stale),
                subtrees._replace(root=trees.root[refit_roots][subtrees.root]),
            ]
        )
