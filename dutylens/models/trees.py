"""NumPy routines for histogram-based gradient boosting, run by each task on its own partition.

Inputs are integer matrices: the bin indices of the numeric features, followed by the hashed codes of
the categorical features. A row goes right at a split if its bin exceeds the split value, or if its code
equals it, which is equivalent to a split on a one-hot indicator. Nodes use 1-based heap indexing.

Histogram entries are complex numbers: the real part is the row count and the imaginary part is the
residual sum, so one addition updates both. Within a block, the two are stored as *packed statistics*:
a single integer with the count in its low bits, or a complex number if the integer could overflow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa

# A histogram key packs node, feature and bin or code, so sorting keys orders the bins within each node.
CODE_BITS = 48
NODE_SHIFT = 56
_CODE_MASK = (1 << CODE_BITS) - 1
_SPLIT_MASK = (1 << NODE_SHIFT) - 1

# Fixed-point resolution of targets and leaf values. Quantizing makes their sums exact, so the fitted
# trees do not depend on task completion order.
GRAIN = 2.0**-20

_MIN_GAIN = 1e-6
_ALL_LEAVES = np.uint64(2**64 - 1)
_CACHE_WORDS = 1 << 15
_TREES_PER_WALK = 64
_BUNDLE_COMBINATIONS = 512

# Fixed overhead per run, relative to the cost of processing one feature of one cell.
_RUN_COST = 10

# Typical storage size of one row-level target, and of a merged cell's statistics for one tree.
_TARGET_BYTES = 4
_MERGED_BYTES = 6

# Maps a tree's index within its batch and its packed statistics to (keys, sums by node and key).
_Counter = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]


def round_to_grain(values: np.ndarray) -> np.ndarray:
    """Round values to the nearest multiple of :data:`GRAIN`."""
    return np.rint(values / GRAIN) * GRAIN


def chosen(row_ids: np.ndarray, seed: Sequence[int], share: float) -> np.ndarray:
    """Return a deterministic, hash-based sample mask selecting about ``share`` of the 64-bit ``row_ids``."""
    offset, multiplier = (
        np.frombuffer(blake2b(repr(seed).encode(), digest_size=16).digest(), "<u8") | 1
    )
    mask = np.empty(len(row_ids), bool)
    for start in range(0, len(mask), _CACHE_WORDS):
        hashes = row_ids[start : start + _CACHE_WORDS].view(np.uint64) + offset
        hashes *= multiplier
        hashes ^= hashes >> 32
        hashes *= multiplier
        mask[start : start + _CACHE_WORDS] = hashes < int(share * 2**64)
    return mask


class Forest:
    """An ensemble of regression trees with up to 64 leaves each. A node without a split sends every row left."""

    def __init__(self, trees: int, depth: int, num_binned: int, base: float) -> None:
        self.depth = depth
        self.binned = num_binned
        self.base = base
        self.feature = np.full((trees, 1 << depth), -1, np.int8)
        self.value = np.zeros((trees, 1 << depth), np.int64)
        self.leaf_value = np.zeros((trees, 1 << depth))
        self.leaf_rows = np.zeros((trees, 1 << depth), np.float32)

    def open_leaves(
        self, feature: int, column: np.ndarray, trees: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's lookup table of reachable-leaf bitmasks per tree, and each value's row index in it."""
        tree, node = np.nonzero(self.feature[trees.start : trees.stop] == feature)
        split_values, value_idx = np.unique(
            self.value[trees.start + tree, node], return_inverse=True
        )
        subtree_width = (1 << self.depth) >> np.log2(node).astype(np.int64)
        left_mask = (
            ((1 << subtree_width // 2) - 1)
            << (node * subtree_width - (1 << self.depth))
        ).view(np.uint64)
        mask_table = np.full((len(split_values) + 1, len(trees)), _ALL_LEAVES)
        np.bitwise_and.at(mask_table, (value_idx + 1, tree), ~left_mask)
        table_idx = np.searchsorted(split_values, column)
        if feature < self.binned:
            return np.bitwise_and.accumulate(mask_table), table_idx
        return mask_table, np.where(
            np.append(split_values, -1)[table_idx] == column, table_idx + 1, 0
        )

    def leaves(self, inputs: np.ndarray, trees: int) -> np.ndarray:
        """Return the leaf index of every row in each of the first ``trees`` trees.

        Uses QuickScorer (Lucchese et al., 2015): going right at a node masks out its left subtree, and
        the exit leaf is the first one remaining. This takes one lookup per feature for all trees.
        """
        lookups = [
            self.open_leaves(feature, column, range(trees))
            for feature, column in enumerate(inputs)
        ]
        leaf_ids = np.empty((trees, inputs.shape[1]), np.uint8)
        chunk_size = max(1, _CACHE_WORDS // trees)
        for start in range(0, inputs.shape[1], chunk_size):
            chunk = slice(start, start + chunk_size)
            reachable = lookups[0][0].take(lookups[0][1][chunk], axis=0)
            for mask_table, table_idx in lookups[1:]:
                reachable &= mask_table.take(table_idx[chunk], axis=0)
            leaf_ids[:, chunk] = _lowest_set_bits(reachable).T
        return leaf_ids

    def output(self, leaf_ids: np.ndarray, first: int = 0) -> np.ndarray:
        """Predict from the ``leaf_ids`` of trees starting at ``first``, adding the base score if ``first`` is 0."""
        return self.steps(leaf_ids, first) + (0.0 if first else self.base)

    def steps(self, leaf_ids: np.ndarray, first: int) -> np.ndarray:
        """Sum the leaf values as :meth:`output` does, excluding the base score."""
        total = np.zeros(leaf_ids.shape[1])
        leaf_values = self.leaf_value[first : first + len(leaf_ids)]
        for tree in range(1, len(leaf_ids), 2):
            pair_idx = (
                leaf_ids[tree - 1].astype(np.uint16) * (1 << self.depth)
                | leaf_ids[tree]
            )
            total += _take_unchecked(
                np.add.outer(leaf_values[tree - 1], leaf_values[tree]), pair_idx
            )
        if len(leaf_ids) % 2:
            total += _take_unchecked(leaf_values[-1], leaf_ids[-1])
        return total

    def deepen(
        self,
        tree: int,
        splits: np.ndarray,
        child_sums: np.ndarray,
        learning_rate: float,
        l2_penalty: float,
    ) -> None:
        """Add one level of splits from :func:`find_best_splits`, with provisional leaf values until :meth:`finish`."""
        node, feature, value = _unpack_keys(splits)
        self.feature[tree, node], self.value[tree, node] = (
            np.where(child_sums[:, 1].real > 0, feature, -1),
            value,
        )
        children = np.zeros(1 << int(node[0]).bit_length(), complex)
        children[2 * node[:, None] + [0, 1] - len(children)] = child_sums
        self._fit_leaves(
            tree,
            np.repeat(children, (1 << self.depth) // len(children)),
            learning_rate,
            l2_penalty,
        )

    def finish(
        self,
        tree: int,
        keys: np.ndarray,
        sums: np.ndarray,
        learning_rate: float,
        l2_penalty: float,
    ) -> None:
        """Fit the final leaf values to the residuals of all earlier trees, which must already be finished.

        The histogram's residuals do not account for trees finished in the same pass. It does hold leaf
        co-occurrence counts with those trees, which is enough to subtract their predictions exactly.
        """
        node, lag, other_leaf = _unpack_keys(keys)
        correction = 1j * sums.real * self.leaf_value[tree - lag, other_leaf]
        leaf_sums = np.zeros(1 << self.depth, complex)
        np.add.at(
            leaf_sums, node - len(leaf_sums), np.where(lag > 0, -correction, sums)
        )
        self._fit_leaves(tree, leaf_sums, learning_rate, l2_penalty)

    def _fit_leaves(
        self, tree: int, sums: np.ndarray, learning_rate: float, l2_penalty: float
    ) -> None:
        self.leaf_value[tree] = round_to_grain(
            learning_rate * sums.imag / (np.maximum(sums.real, 1) + l2_penalty)
        )
        self.leaf_rows[tree] = sums.real

    def leaf_contributions(self, num_features: int) -> np.ndarray:
        """Return the change in node mean along each decision path, indexed by tree, leaf and split feature."""
        num_trees, num_leaves = self.leaf_value.shape
        leaf_counts = self.leaf_rows.astype(float)
        means = []
        for level in range(self.depth + 1):
            total = (
                (self.leaf_value * leaf_counts)
                .reshape(num_trees, 1 << level, -1)
                .sum(axis=2)
            )
            count = leaf_counts.reshape(num_trees, 1 << level, -1).sum(axis=2)
            means.append(
                np.repeat(total / np.maximum(count, 1), num_leaves >> level, axis=1)
            )
        contributions = np.zeros((num_trees, num_leaves, num_features))
        for level in range(self.depth):
            split_feature = np.repeat(
                self.feature[:, 1 << level : 2 << level], num_leaves >> level, axis=1
            )
            delta = means[level + 1] - means[level]
            contributions += delta[..., None] * (
                split_feature[..., None] == np.arange(num_features)
            )
        return contributions


@dataclass(frozen=True)
class Cells:
    """Deduplicated feature vectors, encoded so that trees are evaluated once per vector instead of per row.

    A cell is a group of rows with identical inputs. A run is a sequence of adjacent cells with the same
    ``steady`` features, such as those of a peer group. ``splits`` is the dictionary of distinct values of
    all features, and ``steady`` holds each run's indices into it. The remaining features are bundled.

    A bundle combines features with low joint cardinality, such as month and weekday, or mass and log mass.
    ``bundles`` holds each bundle's distinct combinations, and ``varying`` holds each cell's index into them.
    """

    splits: np.ndarray
    steady: np.ndarray
    bundles: Sequence[np.ndarray]
    varying: np.ndarray
    run_cells: np.ndarray

    def leaves(self, forest: Forest, trees: range) -> np.ndarray:
        """Return the leaf index of every cell in the given trees, as :meth:`Forest.leaves` does for rows."""
        run_ids = self._runs()
        feature_values = np.split(
            self.splits & _CODE_MASK, _run_starts(self.splits >> CODE_BITS)[1:]
        )
        lookups = (
            forest.open_leaves(feature, column, trees)
            for feature, column in enumerate(feature_values)
        )
        mask_table = np.concatenate(
            [masks.take(table_idx, axis=0) for masks, table_idx in lookups]
        )
        bundle_masks = [
            np.bitwise_and.reduce(mask_table.take(bundle, axis=0))
            for bundle in self.bundles
        ]
        leaf_ids = np.empty((len(trees), len(run_ids)), np.uint8)
        chunk_size = max(1, _CACHE_WORDS // len(trees))
        for start in range(0, len(run_ids), chunk_size):
            chunk_runs = run_ids[start : start + chunk_size]
            run_masks = np.bitwise_and.reduce(
                mask_table.take(
                    self.steady[:, chunk_runs[0] : chunk_runs[-1] + 1], axis=0
                )
            )
            reachable = run_masks.take(chunk_runs - chunk_runs[0], axis=0, mode="clip")
            for masks, column in zip(
                bundle_masks, self.varying[:, start : start + chunk_size]
            ):
                reachable &= masks.take(column, axis=0, mode="clip")
            leaf_ids[:, start : start + chunk_size] = _lowest_set_bits(reachable).T
        return leaf_ids

    def output(self, forest: Forest) -> np.ndarray:
        """Return the full ensemble's prediction for each cell."""
        return sum(
            forest.output(leaf_ids, first) for first, leaf_ids in self._walks(forest)
        )

    def contributions(self, forest: Forest) -> np.ndarray:
        """Return :meth:`Forest.leaf_contributions` summed over all trees, indexed by cell and feature."""
        leaf_contribs = forest.leaf_contributions(int(self.splits[-1] >> CODE_BITS) + 1)
        total = np.zeros((self.varying.shape[1], leaf_contribs.shape[2]))
        chunk_size = max(1, _CACHE_WORDS // leaf_contribs.shape[2])
        for first, leaf_ids in self._walks(forest):
            for start in range(0, len(total), chunk_size):
                for tree_contribs, tree_leaf_ids in zip(
                    leaf_contribs[first:], leaf_ids[:, start : start + chunk_size]
                ):
                    total[start : start + chunk_size] += tree_contribs.take(
                        tree_leaf_ids, axis=0
                    )
        return total

    def _walks(self, forest: Forest) -> Iterator[tuple[int, np.ndarray]]:
        trees = range(len(forest.feature))
        for first in trees[::_TREES_PER_WALK]:
            yield first, self.leaves(forest, trees[first : first + _TREES_PER_WALK])

    def _runs(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.run_cells)), self.run_cells)


def group_into_cells(
    inputs: np.ndarray, num_binned: int
) -> tuple[Cells, np.ndarray, np.ndarray]:
    """Deduplicate unsorted rows and return the cells, the row indices sorted by cell, and the cell sizes."""
    splits, encoded = _index_distinct_values(inputs)
    encoded = encoded[_sort_features_by_cardinality(encoded, num_binned)]
    order = np.lexsort(encoded[::-1])
    encoded = encoded.take(order, axis=1)

    # Row k marks where any of the first k features changes.
    is_start = np.zeros((len(encoded) + 1, len(order)), bool)
    is_start[:, 0] = True
    for index, column in enumerate(encoded):
        is_start[index + 1, 1:] = is_start[index, 1:] | (column[1:] != column[:-1])
    run_counts = np.count_nonzero(is_start, axis=1)
    prefix_lengths = np.arange(len(is_start))
    num_steady = int(
        np.argmin(
            run_counts * (_RUN_COST + 2 * prefix_lengths)
            - run_counts[-1] * prefix_lengths
        )
    )
    is_run_start = is_start[num_steady]
    is_cell_start = is_start[-1]
    bundles, varying = _bundle_features(encoded[num_steady:, is_cell_start])
    return (
        Cells(
            splits,
            encoded[:num_steady, is_run_start],
            bundles,
            varying,
            _lengths(is_run_start[is_cell_start]),
        ),
        order,
        _lengths(is_cell_start),
    )


def map_cells_to_rows(
    cell_fn: Callable[[Cells, Forest], np.ndarray], forest: Forest, inputs: np.ndarray
) -> np.ndarray:
    """Evaluate ``cell_fn`` on the deduplicated ``inputs`` and map the results back to the original rows."""
    cells, order, sizes = group_into_cells(inputs, forest.binned)
    cell_ids = np.empty_like(order)
    cell_ids[order] = np.repeat(np.arange(len(sizes)), sizes)
    return cell_fn(cells, forest).take(cell_ids, axis=0)


@dataclass(frozen=True)
class TrainingBlock(Cells):
    """Training rows grouped into cells, with fixed-point targets and a subsample for each tree.

    ``sizes`` and ``totals`` hold each cell's row count and target sum. ``targets`` holds row-level targets,
    except for the large ``merged`` cells, which are pre-aggregated. ``reach`` is the maximum absolute target.

    Subsamples contain most rows, so only the out-of-bag rows are stored. Per tree, ``left_out`` holds their
    delta-encoded indices into ``targets``, then their count and target sum in each merged cell. A pass only
    needs the entries for the trees it grows. ``explained`` caches the contribution of the first ``settled``
    trees to each cell's prediction.
    """

    sizes: np.ndarray
    totals: np.ndarray
    merged: np.ndarray
    targets: np.ndarray
    reach: int
    left_out: Mapping[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    explained: np.ndarray | int = 0
    settled: int = 0

    @classmethod
    def of(
        cls,
        row_ids: np.ndarray,
        targets: np.ndarray,
        inputs: np.ndarray,
        num_binned: int,
        trees: int,
        seed: int,
        share: float,
    ) -> TrainingBlock:
        """Build a block from unsorted rows, pre-aggregating a cell whenever that saves space."""
        cells, order, sizes = group_into_cells(inputs, num_binned)
        row_ids = row_ids.take(order)
        targets = _quantize(targets.take(order))
        is_merged_cell = sizes > _MERGED_BYTES * trees / (
            _TARGET_BYTES + trees * (1 - share)
        )
        is_merged_row = np.repeat(is_merged_cell, sizes)
        starts = _start_offsets(sizes[is_merged_cell])
        unmerged_ids = row_ids[~is_merged_row]
        merged_ids = row_ids[is_merged_row]
        merged_targets = targets[is_merged_row]
        out_of_bag = {}
        for tree in range(trees):
            unmerged_oob, merged_oob = (
                np.flatnonzero(~chosen(ids, (seed, tree, 0), share))
                for ids in (unmerged_ids, merged_ids)
            )
            bounds = np.append(np.searchsorted(merged_oob, starts), len(merged_oob))
            prefix_sums = np.append(
                0, np.cumsum(_take_unchecked(merged_targets, merged_oob))
            )[bounds]
            out_of_bag[tree] = (
                _downcast_integers(np.diff(unmerged_oob, prepend=0)),
                _downcast_integers(np.diff(bounds)),
                _downcast_integers(np.diff(prefix_sums)),
            )
        return cls(
            **vars(cells),
            sizes=sizes,
            totals=_downcast_integers(np.add.reduceat(targets, _start_offsets(sizes))),
            merged=np.flatnonzero(is_merged_cell),
            targets=_downcast_integers(targets[~is_merged_row]),
            reach=int(np.abs(targets).max()),
            left_out=out_of_bag,
        )

    def after(self, forest: Forest, num_finished: int) -> TrainingBlock:
        """Return a copy with the first ``num_finished`` trees' predictions cached, so later passes skip them."""
        increments = forest.steps(
            self.leaves(forest, range(self.settled, num_finished)), self.settled
        )
        return replace(
            self,
            explained=_downcast_integers(self.explained + _quantize(increments)),
            settled=num_finished,
        )

    def histograms(
        self, forest: Forest, tree_levels: Mapping[int, int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each unfinished tree's sparse histogram for the nodes at its given level.

        At full depth, the histogram is keyed not by feature but by the tree's own leaf and the leaf of each
        earlier tree finishing in the same pass. Residuals account for all trees that are at a later stage.
        """
        leaf_ids = self.leaves(forest, range(self.settled, max(tree_levels) + 1))
        num_applied = self.settled
        sizes = self.sizes.astype(np.int64)
        unmerged_sizes = self.sizes.copy()
        unmerged_sizes[self.merged] = 0
        cell_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), unmerged_sizes)
        predictions = self.explained + _quantize(forest.base)
        for level, (first, *rest) in groupby(tree_levels, tree_levels.get):
            predictions = predictions + _quantize(
                forest.steps(leaf_ids[: first - num_applied], num_applied)
            )
            leaf_ids = leaf_ids[first - num_applied :]
            num_applied = first
            unit = _residual_multiplier(
                int(sizes.sum()), self.reach + int(np.abs(predictions).max())
            )
            packed_totals = sizes + unit * (self.totals - sizes * predictions)
            node_ids = leaf_ids[: 1 + len(rest)] // np.uint8(1 << forest.depth - level)
            histogram_fn = (
                self._by_splits(node_ids, level)
                if level < forest.depth
                else _build_leaf_counter(node_ids, level)
            )
            for index, tree in enumerate([first, *rest]):
                splits, sums = histogram_fn(
                    index,
                    self._sample(tree, packed_totals, cell_ids, predictions, unit),
                )
                nonzero_idx = np.flatnonzero(sums.real != 0)
                node = nonzero_idx // len(splits)
                keys = (node + (1 << level)) << NODE_SHIFT | _take_unchecked(
                    splits, nonzero_idx - node * len(splits)
                )
                yield tree, keys, _to_histogram_entries(
                    _take_unchecked(sums, nonzero_idx), unit
                )

    def _sample(
        self,
        tree: int,
        packed_totals: np.ndarray,
        cell_ids: np.ndarray,
        predictions: np.ndarray,
        unit: np.number,
    ) -> np.ndarray:
        """Return each cell's packed statistics for a tree's subsample: ``packed_totals`` minus out-of-bag rows."""
        index_deltas, oob_counts, oob_sums = self.left_out[tree]
        oob_rows = index_deltas.astype(np.intp).cumsum()
        packed_stats = packed_totals.copy()
        oob_cells = _take_unchecked(cell_ids, oob_rows).astype(np.intp)
        np.subtract.at(
            packed_stats,
            oob_cells,
            1
            + unit
            * (
                _take_unchecked(self.targets, oob_rows)
                - _take_unchecked(predictions, oob_cells)
            ),
        )
        packed_stats[self.merged] -= oob_counts + unit * (
            oob_sums - oob_counts * _take_unchecked(predictions, self.merged)
        )
        return packed_stats

    def _by_splits(self, node_ids: np.ndarray, level: int) -> _Counter:
        """Return a function that aggregates by node and split, given the cells' ``node_ids`` at ``level``.

        Steady features are aggregated once per segment of a run that none of these trees splits.
        """
        is_run_start = np.zeros(len(self.sizes), bool)
        is_run_start[_start_offsets(self.run_cells)] = True
        starts = np.flatnonzero(is_run_start | _parted(node_ids))
        steady = self.steady.astype(np.intp).take(
            np.cumsum(_take_unchecked(is_run_start, starts)) - 1, axis=1, mode="clip"
        )
        varying = self.varying.astype(np.intp) << level

        def build_histogram(
            tree: int, packed_stats: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            histogram = np.zeros(len(self.splits) << level, packed_stats.dtype)
            sums = np.add.reduceat(packed_stats, starts)
            offsets = _take_unchecked(node_ids[tree], starts) * np.intp(
                len(self.splits)
            )
            for column in steady:
                np.add.at(histogram, column + offsets, sums)
            for bundle, bundle_offsets in zip(self.bundles, varying):
                joint_histogram = np.zeros(bundle.shape[1] << level, packed_stats.dtype)
                np.add.at(
                    joint_histogram, bundle_offsets + node_ids[tree], packed_stats
                )
                nonzero_idx = np.flatnonzero(joint_histogram.real != 0)
                sums = _take_unchecked(joint_histogram, nonzero_idx)
                offsets = (nonzero_idx & (1 << level) - 1) * len(self.splits)
                for column in bundle.take(nonzero_idx >> level, axis=1):
                    np.add.at(histogram, column + offsets, sums)
            return self.splits, histogram

        return build_histogram


def merge_histograms(
    histograms: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum one tree's partial sparse histograms by key."""
    if len(histograms) == 1:
        return histograms[0]
    keys, sums = (np.concatenate(arrays) for arrays in zip(*histograms))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    starts = _run_starts(keys)
    return keys.take(starts), np.add.reduceat(sums.take(order, axis=0), starts)


def get_split_feature_ids(keys: np.ndarray, num_binned: int) -> np.ndarray:
    """Return the feature ID of each histogram key: a numeric feature or a category's one-hot indicator."""
    split = keys & _SPLIT_MASK
    return np.where(split >> CODE_BITS < num_binned, split >> CODE_BITS, split)


def find_best_splits(
    keys: np.ndarray,
    sums: np.ndarray,
    candidate_mask: np.ndarray,
    num_binned: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per node, the split key that most reduces squared error and its left and right child sums.

    If no split exceeds the minimum gain, all rows go to the left child.
    """
    starts = _run_starts(keys >> CODE_BITS)
    lengths = np.diff(starts, append=len(keys))
    parent = np.repeat(np.add.reduceat(sums, starts), lengths)
    prefix_sums = np.cumsum(sums)
    feature_prefix_sums = prefix_sums - np.repeat(
        prefix_sums[starts] - sums[starts], lengths
    )
    left = np.where(
        keys & _SPLIT_MASK < num_binned << CODE_BITS, feature_prefix_sums, parent - sums
    )
    right = parent - left

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        return node_sums.imag**2 / (np.maximum(node_sums.real, 1) + l2_penalty)

    is_valid = candidate_mask & (left.real > 0) & (right.real > 0)
    gain = (score_node(left) + score_node(right) - score_node(parent)) * is_valid
    bounds = [*_run_starts(keys >> NODE_SHIFT), len(keys)]
    best_idx = [
        start + int(gain[start:end].argmax()) for start, end in zip(bounds, bounds[1:])
    ]
    best_right = np.where(gain[best_idx] > _MIN_GAIN, right[best_idx], 0)
    return keys[best_idx], np.column_stack([parent[best_idx] - best_right, best_right])


def _index_distinct_values(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the inputs, returning the sorted (feature, value) keys and the indices into them."""
    unique_indices, codes = zip(*map(_factorise, inputs))
    keys = [
        feature << CODE_BITS | inputs[feature, unique_idx]
        for feature, unique_idx in enumerate(unique_indices)
    ]
    splits = np.sort(np.concatenate(keys))
    encoded = np.empty(inputs.shape, np.min_scalar_type(len(splits)))
    for feature, feature_keys in enumerate(keys):
        encoded[feature] = _take_unchecked(
            np.searchsorted(splits, feature_keys), codes[feature]
        )
    return splits, encoded


def _bundle_features(encoded: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bundle adjacent features with low joint cardinality; return the combinations and each cell's index into them."""
    bundles, bundle_codes, first = [], [], 0
    for feature, column in enumerate(encoded):
        if bundle_codes:
            unique_idx, joint_codes = _factorise(
                bundle_codes[-1].astype(np.int64) << 32 | column
            )
            if len(unique_idx) <= max(_BUNDLE_COMBINATIONS, bundles[-1].shape[1]):
                bundles[-1], bundle_codes[-1] = (
                    encoded[first : feature + 1, unique_idx],
                    joint_codes,
                )
                continue
        first, (unique_idx, codes) = feature, _factorise(column)
        bundles.append(column[None, unique_idx])
        bundle_codes.append(codes)
    max_cardinality = max((bundle.shape[1] for bundle in bundles), default=0)
    return bundles, np.array(bundle_codes, np.min_scalar_type(max_cardinality)).reshape(
        len(bundle_codes), encoded.shape[1]
    )


def _factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and every value's dictionary code."""
    encoded = pa.array(values).dictionary_encode()
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    codes = encoded.indices.to_numpy()
    unique_idx[codes] = np.arange(len(values))
    return unique_idx, codes


def _sort_features_by_cardinality(encoded: np.ndarray, num_binned: int) -> np.ndarray:
    """Return feature indices sorted by cardinality within groups of rows with the same categorical codes."""
    radix, group_keys = int(encoded.max()) + 1, np.zeros(encoded.shape[1], np.int64)
    for column in encoded[num_binned:]:
        group_keys = (group_keys + column) * radix
    return np.argsort(
        [len(_run_starts(np.sort(group_keys + column))) for column in encoded],
        kind="stable",
    )


def _quantize(values: np.ndarray | float) -> np.ndarray:
    return np.rint(values * (1 / GRAIN)).astype(np.int64)


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that holds them."""
    return values.astype(np.min_scalar_type(-1 - np.abs(values).max(initial=0)))


def _residual_multiplier(rows: int, reach: int) -> np.number:
    """Return the multiplier for packing fixed-point residuals, given the row count and residual bound ``reach``."""
    unit = 1 << rows.bit_length()
    return np.int64(unit) if rows * (1 + unit * reach) < 2**63 else np.complex128(1j)


def _to_histogram_entries(packed_stats: np.ndarray, unit: np.number) -> np.ndarray:
    entries = np.empty(len(packed_stats), complex)
    quantized_sums = packed_stats.imag if unit.imag else packed_stats // unit
    entries.real, entries.imag = (
        packed_stats - unit * quantized_sums
    ).real, quantized_sums * GRAIN
    return entries


def _build_leaf_counter(leaf_ids: np.ndarray, depth: int) -> _Counter:
    """Return a function that aggregates by a tree's own leaf and each earlier tree's, given the cells' ``leaf_ids``."""
    starts = np.flatnonzero(_parted(leaf_ids))
    segment_leaves = leaf_ids.take(starts, axis=1).astype(np.intp)

    def build_histogram(
        tree: int, packed_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (
            np.arange(tree + 1)[:, None] << CODE_BITS | np.arange(1 << depth)
        ).ravel()
        sums = np.add.reduceat(packed_stats, starts)
        offsets = segment_leaves[tree] * len(keys)
        histogram = np.zeros(len(keys) << depth, packed_stats.dtype)
        for lag, other_leaves in enumerate(segment_leaves[tree::-1]):
            np.add.at(histogram[lag << depth :], offsets + other_leaves, sums)
        return keys, histogram

    return build_histogram


def _parted(node_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the cells whose node differs from the previous cell's in any tree."""
    return np.append(True, (node_ids[:, 1:] != node_ids[:, :-1]).any(axis=0))


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths, dtype=np.intp) - lengths


def _lowest_set_bits(bitmasks: np.ndarray) -> np.ndarray:
    """Return the index of the lowest set bit in each bitmask. Modifies ``bitmasks`` in place."""
    bitmasks ^= bitmasks - 1
    return np.bitwise_count(bitmasks) - np.uint8(1)


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values[places]`` for indices known to be valid. Clipping is three times as fast as bounds checking."""
    return values.take(places, mode="clip")


def _lengths(is_start: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
    return lengths.astype(np.min_scalar_type(lengths.max()))


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return keys >> NODE_SHIFT, (keys & _SPLIT_MASK) >> CODE_BITS, keys & _CODE_MASK


def _run_starts(ascending: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ascending[1:] != ascending[:-1]))
