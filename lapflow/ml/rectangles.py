"""Batch vote aggregation for decision trees on two features, without per-point tree traversal.

Each leaf is a rectangle whose vote applies to all points inside it. The points are sorted along the second axis and
then partitioned by each bit of their rank on the first, as in a wavelet matrix.
A rectangle covers a few contiguous ranges in each ordering, and one prefix sum per bit applies the votes of all ranges.
The cost therefore scales with points plus leaves, whereas traversal scales with points times trees times depth.
"""

from collections.abc import Sequence

import numpy as np

from lapflow.ml.trees import LEAF, VOTE_RESOLUTION, Tree


def sum_votes_2d(
    trees: Sequence[Tree], points: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the sum of ``Tree.vote`` over all trees for each point and class. Votes are accumulated as integers."""
    # Map NaN to -inf, since NaN never compares greater than a threshold.
    coords = np.where(np.isnan(points), -np.inf, points).T
    sort_indices = coords.argsort(axis=1)
    (left, low, right, high), labels, votes = _leaf_rectangles(
        trees, np.take_along_axis(coords, sort_indices, axis=1)
    )
    # Express each rectangle as the prefix up to its right edge minus the prefix up to its left edge.
    edge, votes, (low, high, labels) = (
        np.r_[right, left],
        np.r_[votes, -votes],
        np.tile([low, high, labels], 2),
    )
    rank = sort_indices[0].argsort()
    rows = sort_indices[1]
    totals = np.zeros((len(points), n_classes), np.int64)
    for bit in reversed(range(len(points).bit_length())):
        is_unset = rank.take(rows) & (1 << bit) == 0
        unset_before = np.r_[0, is_unset.cumsum()].astype(np.int32)
        rows = np.r_[rows[is_unset], rows[~is_unset]]
        n_unset = int(unset_before[-1])
        start = unset_before.take(low)
        end = unset_before.take(high)
        edge_bit_set = edge & (1 << bit) != 0
        ranges = np.flatnonzero(edge_bit_set & (start < end))
        deltas = np.zeros((n_unset + 1) * n_classes, np.int64)
        for ufunc, boundary in ((np.add, start), (np.subtract, end)):
            ufunc.at(
                deltas,
                boundary.take(ranges).astype(np.intp) * n_classes + labels.take(ranges),
                votes.take(ranges),
            )
        totals[rows[:n_unset]] += deltas.reshape(-1, n_classes)[:-1].cumsum(axis=0)
        low, high = np.where(edge_bit_set, n_unset + low - start, start), np.where(
            edge_bit_set, n_unset + high - end, end
        )
        active = np.flatnonzero(low < high)
        edge, votes, low, high, labels = (
            values.take(active) for values in (edge, votes, low, high, labels)
        )
    return totals * VOTE_RESOLUTION


def _leaf_rectangles(
    trees: Sequence[Tree], sorted_coords: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the half-open rank bounds on both axes, the label and the vote for each class of each leaf."""
    node_counts = np.array([len(tree.axis) for tree in trees])
    roots = node_counts.cumsum() - node_counts
    axis, threshold, child, labels, class_fractions = (
        np.concatenate([getattr(tree, name) for tree in trees])
        for name in ("axis", "threshold", "child", "labels", "shares")
    )
    child = child + roots.repeat(node_counts)
    split_rank = np.zeros(len(axis), np.int32)
    for dim, values in enumerate(sorted_coords):
        split_rank[axis == dim] = values.searchsorted(
            threshold[axis == dim], side="right"
        )
    bounds = np.zeros((len(axis), 4), np.int32)
    nodes = roots
    bounds[roots, 2:] = sorted_coords.shape[1]
    while len(nodes := nodes[axis[nodes] != LEAF]):
        left_child = child[nodes]
        right_child = child[nodes] + 1
        bounds[left_child] = bounds[right_child] = bounds[nodes]
        bounds[left_child, axis[nodes] + 2] = bounds[right_child, axis[nodes]] = (
            split_rank[nodes]
        )
        nodes = np.column_stack([left_child, right_child]).ravel()
    n_labels = np.concatenate([np.diff(tree.first_label) for tree in trees])
    return (
        bounds.repeat(n_labels, axis=0).T,
        labels,
        (class_fractions / VOTE_RESOLUTION).astype(np.int64),
    )
