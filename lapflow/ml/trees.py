"""A classification tree fitted on a bounded sample and grown level by level until its leaves are pure."""

from collections.abc import Sequence
from io import BytesIO
from typing import NamedTuple

import numpy as np

LEAF = -1
# Class probabilities are rounded to multiples of this, so summing the votes of up to 8,192 trees is order-independent.
VOTE_RESOLUTION = 2.0**-40
STEPS_PER_PASS = 4


class Tree(NamedTuple):
    """A decision tree stored as arrays: each node has a split feature (``axis``), ``threshold`` and left ``child``.

    Values up to and including the threshold go to ``child``, and the rest go to ``child + 1``.
    The classes of node n are ``labels[first_label[n]:first_label[n + 1]]``, with probabilities in ``shares``.
    Only leaves have classes. ``gains`` is the total impurity decrease per feature.
    """

    axis: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    first_label: np.ndarray
    labels: np.ndarray
    shares: np.ndarray
    gains: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        labels: np.ndarray,
        max_features: int,
        max_depth: int | None,
        rng: np.random.Generator,
        weights: np.ndarray | None = None,
    ) -> "Tree":
        """Fit a tree, splitting each node on the best Gini gain among ``max_features`` random non-constant features.

        ``weights`` are integer repeat counts per row. The rows of a node stay contiguous, because the sort order
        used to find its split already partitions them between its children.
        """
        n_rows, n_features = points.shape
        weights = (
            np.ones(n_rows, np.int64) if weights is None else weights.astype(np.int64)
        )
        labels, n_classes = (
            labels.astype(np.min_scalar_type(labels.max())),
            int(labels.max()) + 1,
        )
        ranks = np.int32(
            [np.unique(values, return_inverse=True)[1] for values in points.T]
        )
        axis = np.full(2 * n_rows, LEAF, np.int16)
        child = np.zeros(2 * n_rows, np.int32)
        threshold = np.zeros(2 * n_rows)
        gains = np.zeros(n_features)
        node_ids, rows, sizes, n_nodes = (
            np.zeros(n_rows, np.int64),
            np.arange(n_rows),
            np.array([n_rows]),
            1,
        )
        for _ in range(n_rows if max_depth is None else max_depth):
            is_eligible = (
                _varies_within_groups(ranks.take(rows, axis=1), sizes)
                & _varies_within_groups(labels.take(rows), sizes)
            ).T
            can_split = is_eligible.any(axis=1)
            if not can_split.any():
                break
            candidates = (
                np.where(is_eligible, rng.random(is_eligible.shape), np.inf)[can_split]
                .argsort(axis=1)
                .T[:max_features]
            )
            parents = n_nodes - len(sizes) + np.flatnonzero(can_split)
            rows, sizes = rows[can_split.repeat(sizes)], sizes[can_split]
            candidate_ranks = (
                ranks.take((features * n_rows).repeat(sizes) + rows)
                for features in candidates
            )
            splits = [
                _find_best_splits(feature_ranks, rows, sizes, labels, weights)
                for feature_ranks in candidate_ranks
            ]
            (gain, n_left, rows), features = splits[0], candidates[0]
            for (other_gain, other_left, other_rows), other_features in zip(
                splits[1:], candidates[1:]
            ):
                is_better = other_gain > gain
                gain = np.where(is_better, other_gain, gain)
                n_left = np.where(is_better, other_left, n_left)
                features, rows = np.where(
                    is_better, other_features, features
                ), np.where(is_better.repeat(sizes), other_rows, rows)
            first_right = sizes.cumsum() - sizes + n_left
            left_max = points[rows[first_right - 1], features]
            right_min = points[rows[first_right], features]
            midpoint = (left_max + right_min) / 2
            axis[parents], threshold[parents] = features, np.where(
                midpoint < right_min, midpoint, left_max
            )
            gains += np.bincount(features, np.maximum(gain, 0), n_features)
            sizes = np.column_stack([n_left, sizes - n_left]).ravel()
            children = n_nodes + np.arange(len(sizes))
            n_nodes = n_nodes + len(sizes)
            child[parents], node_ids[rows] = children[::2], children.repeat(sizes)

        leaf_class_keys, key_indices = np.unique(
            node_ids * n_classes + labels, return_inverse=True
        )
        leaf_ids, leaf_labels = np.divmod(leaf_class_keys, n_classes)
        first_label = np.searchsorted(leaf_ids, np.arange(n_nodes + 1)).astype(np.int32)
        shares = _quantize_votes(
            np.bincount(key_indices, weights) / np.bincount(node_ids, weights)[leaf_ids]
        )
        return cls(
            axis[:n_nodes],
            threshold[:n_nodes],
            child[:n_nodes],
            first_label,
            np.int32(leaf_labels),
            shares,
            gains,
        )

    @classmethod
    def crown(
        cls,
        axis: Sequence[int],
        threshold: Sequence[float],
        child: Sequence[int],
        gains: np.ndarray,
    ) -> "Tree":
        """Build a tree top, which routes points to its leaves but stores no class probabilities."""
        node_arrays = np.int16(axis), np.float64(threshold), np.int32(child)
        return cls(
            *node_arrays,
            np.zeros(len(axis) + 1, np.int32),
            np.int32([]),
            np.float64([]),
            gains,
        )

    @classmethod
    def leaf(cls, labels: np.ndarray, counts: np.ndarray, n_features: int) -> "Tree":
        """Build a single-leaf tree from per-class row counts."""
        label_fields = {
            "first_label": np.int32([0, len(labels)]),
            "labels": np.int32(labels),
        }
        return cls.crown([LEAF], [0], [0], np.zeros(n_features))._replace(
            **label_fields, shares=_quantize_votes(counts / counts.sum())
        )

    @classmethod
    def unpack(cls, serialized: bytes) -> "Tree":
        stream = BytesIO(serialized)
        return cls(*(np.load(stream) for _ in cls._fields))

    def packed(self) -> bytes:
        stream = BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf index. Leaves self-loop, so finished points are only filtered out once per pass."""
        is_leaf = self.axis == LEAF
        values = points.ravel()
        axis = np.maximum(self.axis, 0, dtype=np.intp)
        threshold = np.where(is_leaf, np.inf, self.threshold)
        child = np.where(is_leaf, np.arange(len(axis)), self.child)
        node_ids = np.zeros(len(points), np.intp)
        rows = np.arange(len(points))
        current = node_ids.copy()
        while len(active := np.flatnonzero(~is_leaf.take(current))):
            rows = rows.take(active)
            current = current.take(active)
            row_offsets = rows * points.shape[1]
            for _ in range(STEPS_PER_PASS):
                current = child.take(current) + (
                    values.take(row_offsets + axis.take(current))
                    > threshold.take(current)
                )
            node_ids[rows] = current
        return node_ids

    def vote(
        self, points: np.ndarray, totals: np.ndarray, rows: np.ndarray | None = None
    ) -> None:
        """Add each point's leaf class probabilities to its row of ``totals`` in place, optionally only for ``rows``."""
        rows = np.arange(len(points)) if rows is None else rows
        leaf_ids = self.leaves(points.take(rows, axis=0))
        offset = self.first_label[leaf_ids]
        end = self.first_label[leaf_ids + 1]
        while len(rows):
            totals[rows, self.labels[offset]] += self.shares[offset]
            has_next = offset + 1 < end
            rows = rows[has_next]
            offset = offset[has_next] + 1
            end = end[has_next]


def _quantize_votes(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(probabilities / VOTE_RESOLUTION) * VOTE_RESOLUTION


def _varies_within_groups(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return whether each contiguous group along the last axis contains more than one distinct value."""
    starts = sizes.cumsum() - sizes
    differs = values != np.roll(values, 1, axis=-1)
    differs[..., starts] = False
    return np.logical_or.reduceat(differs, starts, axis=-1)


def _sort_within_groups(
    ranks: np.ndarray, rows: np.ndarray, group_ids: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Sort ranks and rows by (group, rank). Bit-packing all three into one integer, if they fit, is several times faster."""
    bits = n_rows.bit_length()
    keys = group_ids << bits | ranks
    if 3 * bits > 63:
        order = keys.argsort()
        return keys.take(order), rows.take(order)
    keys = np.sort(keys << bits | rows)
    return keys >> bits, keys & ((1 << bits) - 1)


def _find_best_splits(
    ranks: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split's gain and left row count for each contiguous group of ``rows``, plus the sorted rows.

    Gini impurity is derived from each side's sum of squared class counts. Adding a row of weight c to a class
    with count k increases that sum by c(2k + c).
    """
    starts = sizes.cumsum() - sizes
    group_ids = np.arange(len(sizes)).repeat(sizes)
    ranks, rows = _sort_within_groups(ranks, rows, group_ids, len(labels))
    labels = labels.take(rows)
    weights = weights.take(rows)
    class_order = labels.argsort(kind="stable")
    sorted_labels = labels.take(class_order)
    sorted_groups = group_ids.take(class_order)
    sorted_weights = weights.take(class_order)
    is_run_start = np.concatenate(
        [
            [True],
            (sorted_labels[1:] != sorted_labels[:-1])
            | (sorted_groups[1:] != sorted_groups[:-1]),
        ]
    )
    run_ids = is_run_start.cumsum() - 1
    weight_before = sorted_weights.cumsum() - sorted_weights
    run_bounds = np.append(
        weight_before[is_run_start], weight_before[-1] + sorted_weights[-1]
    )
    sq_increments, cross_terms = np.empty((2, len(rows)), np.int64)
    sq_increments[class_order] = sorted_weights * (
        2 * (weight_before - run_bounds.take(run_ids)) + sorted_weights
    )
    cross_terms[class_order] = sorted_weights * np.diff(run_bounds).take(run_ids)
    total_sq = np.add.reduceat(cross_terms, starts)
    total_weight = np.add.reduceat(weights, starts)

    def grouped_cumsum(increments: np.ndarray, totals: np.ndarray) -> np.ndarray:
        increments[starts[1:]] -= totals[:-1]
        return increments.cumsum()

    left_sq = grouped_cumsum(sq_increments, total_sq)
    n_left = grouped_cumsum(weights, total_weight)
    right_sq = (
        total_sq.take(group_ids) - 2 * grouped_cumsum(cross_terms, total_sq) + left_sq
    )
    n_right = total_weight.take(group_ids) - n_left
    gain = (
        left_sq / n_left
        + right_sq / np.maximum(n_right, 1)
        - (total_sq / total_weight).take(group_ids)
    )
    gain[:-1][ranks[1:] == ranks[:-1]] = gain[starts + sizes - 1] = -np.inf
    best_gain = np.maximum.reduceat(gain, starts)
    best_indices = np.flatnonzero(gain == best_gain.take(group_ids))
    return best_gain, best_indices[best_indices.searchsorted(starts)] - starts + 1, rows
