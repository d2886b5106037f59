"""Brute-force reference implementations of the models, using full distance matrices."""

from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import numpy as np


def distance_matrix(a, b, metric="euclidean"):
    if metric == "manhattan":
        return sum(
            np.abs(a[:, None, axis] - b[None, :, axis]) for axis in range(a.shape[1])
        )
    return np.sqrt(
        sum((a[:, None, axis] - b[None, :, axis]) ** 2 for axis in range(a.shape[1]))
    )


def pca_scores(train_points, query_points=None, components=0.95):
    """Project ``query_points`` onto the principal components of the standardised ``train_points``."""
    stddevs = np.where(np.ptp(train_points, axis=0) > 0, train_points.std(axis=0), 1)
    _, singular_values, axes = np.linalg.svd(
        (train_points - train_points.mean(axis=0)) / stddevs, full_matrices=False
    )
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])
    if components < 1:
        components = 1 + np.argmax(
            np.cumsum(singular_values**2) > components * (singular_values**2).sum()
        )
    scaled = (
        (train_points if query_points is None else query_points)
        - train_points.mean(axis=0)
    ) / stddevs
    return (scaled[:, None, :] * axes[:components]).sum(axis=2)


@dataclass
class LeafClusters:
    core: np.ndarray
    cluster: np.ndarray
    formed_at: list[float]
    ends_at: list[float]


def leaf_clusters(
    points, min_cluster_size, min_samples, metric="euclidean"
) -> LeafClusters:
    """Run HDBSCAN with leaf selection, merging components along spanning tree edges in ascending weight order."""
    labels = np.full(len(points), -1)
    if len(points) <= min_samples:
        return LeafClusters(np.full(len(points), np.nan), labels, [], [])
    distances = distance_matrix(points, points, metric)
    core_distances = np.sort(distances, axis=1)[:, min_samples]
    component = np.arange(len(points))
    is_clustered = np.zeros(len(points), dtype=bool)
    leaves = []
    min_size_level = np.full(len(points), np.inf)
    for level, edges in groupby(
        _minimum_spanning_tree(
            np.maximum(distances, np.maximum.outer(core_distances, core_distances))
        ),
        lambda x: x[0],
    ):
        large_components = [
            np.flatnonzero(component == c)
            for c in np.flatnonzero(np.bincount(component) >= min_cluster_size)
        ]
        for _, a, b in edges:
            component[component == component[a]] = component[b]
        merge_counts = Counter(component[members[0]] for members in large_components)
        for members in large_components:
            if (
                merge_counts[component[members[0]]] > 1
                and not is_clustered[members].any()
            ):
                is_clustered[members] = True
                leaves.append(
                    (members[0], members, min_size_level[members].min(), level)
                )
        min_size_level[
            (np.bincount(component)[component] >= min_cluster_size)
            & np.isinf(min_size_level)
        ] = level
    leaves.sort(key=lambda leaf: leaf[0])
    for cluster_id, leaf in enumerate(leaves):
        labels[leaf[1]] = cluster_id
    return LeafClusters(
        core_distances,
        labels,
        [leaf[2] for leaf in leaves],
        [leaf[3] for leaf in leaves],
    )


def stable_clusters(
    points, min_cluster_size, min_samples, metric="euclidean"
) -> LeafClusters:
    """Run HDBSCAN with excess-of-mass selection, comparing each candidate's stability with its selected descendants'."""
    distances = distance_matrix(points, points, metric)
    core_distances = np.sort(distances, axis=1)[:, min_samples]
    component, selected = np.arange(len(points)), []
    entry_level, min_size_level = np.full((2, len(points)), np.inf)
    for level, edges in groupby(
        _minimum_spanning_tree(
            np.maximum(distances, np.maximum.outer(core_distances, core_distances))
        ),
        lambda x: x[0],
    ):
        large_components = [
            np.flatnonzero(component == c)
            for c in np.flatnonzero(np.bincount(component) >= min_cluster_size)
        ]
        for _, a, b in edges:
            component[component == component[a]] = component[b]
        merge_counts = Counter(component[members[0]] for members in large_components)
        for members in (
            members
            for members in large_components
            if merge_counts[component[members[0]]] > 1
        ):
            stability = (
                (1 / entry_level[members] - 1 / level).sum()
                if entry_level[members].all()
                else np.inf
            )
            if stability >= sum(
                child_stability
                for first_member, _, child_stability, _ in selected
                if first_member in members
            ):
                selected = [other for other in selected if other[0] not in members]
                selected.append((members[0], members, stability, level))
            entry_level[members] = level
        reached_min_size = (
            np.bincount(component)[component] >= min_cluster_size
        ) & np.isinf(entry_level)
        entry_level[reached_min_size] = min_size_level[reached_min_size] = level
    result = LeafClusters(core_distances, np.full(len(points), -1), [], [])
    for cluster_id, (_, members, _, level) in enumerate(
        sorted(selected, key=lambda candidate: candidate[0])
    ):
        result.cluster[members] = cluster_id
        result.formed_at.append(min_size_level[members].min())
        result.ends_at.append(level)
    return result


def predict_clusters(
    train_points, leaves: LeafClusters, points, min_samples, metric="euclidean"
):
    """Return the cluster and membership strength of each new point. ``train_points`` must be sorted by key."""
    predictions = []
    for distances in distance_matrix(points, train_points, metric):
        neighbours = np.argsort(distances, kind="stable")[: 2 * min_samples]
        reachability = np.maximum(
            np.maximum(distances[neighbours], leaves.core[neighbours]),
            distances[neighbours[min_samples - 1]],
        )
        cluster = leaves.cluster[neighbours[reachability.argmin()]]
        level = reachability.min()
        is_member = cluster >= 0 and level < leaves.ends_at[cluster]
        predictions.append(
            (cluster, min(1, leaves.formed_at[cluster] / level) if level else 1)
            if is_member
            else (-1, 0)
        )
    return predictions


def vote(train_points, drivers, points, k):
    """Return each point's k-NN predicted driver and its vote share. ``train_points`` must be sorted by key."""
    predictions = []
    for distances in distance_matrix(points, train_points):
        votes = Counter(np.asarray(drivers)[np.argsort(distances, kind="stable")[:k]])
        winner = min(votes, key=lambda driver: (-votes[driver], driver), default=None)
        predictions.append((winner, votes[winner] / k))
    return predictions


def silhouette_scores(points, labels):
    labels = np.asarray(labels)
    if len(set(labels)) < 2:
        return np.full(len(points), np.nan)
    distances = distance_matrix(points, points)
    scores = np.zeros(len(points))
    for row, label in enumerate(labels):
        if (cluster_size := (labels == label).sum()) > 1:
            a = distances[row, labels == label].sum() / (cluster_size - 1)
            b = min(
                distances[row, labels == other].mean()
                for other in set(labels) - {label}
            )
            scores[row] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def best_kmeans_cost(points, k, n_init):
    costs = []
    for seed in range(n_init):
        distinct_points = np.unique(points, axis=0)
        centroids = distinct_points[
            np.random.default_rng(seed).choice(len(distinct_points), k, replace=False)
        ]
        for _ in range(100):
            labels = distance_matrix(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == c].mean(axis=0) if c in labels else centroids[c]
                    for c in range(k)
                ]
            )
        costs.append((distance_matrix(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def _minimum_spanning_tree(weights):
    """Return the minimum spanning tree's edges in ascending weight order, using Prim's algorithm."""
    min_weight = weights[0].copy()
    parent = np.zeros(len(weights), dtype=int)
    visited = [0]
    edges = []
    while len(visited) < len(weights):
        min_weight[visited] = np.inf
        node = min_weight.argmin()
        edges.append((min_weight[node], parent[node], node))
        parent[weights[node] < min_weight] = node
        min_weight = np.minimum(min_weight, weights[node])
        visited.append(node)
    return sorted(edges)
