"""Nearest-neighbour search matches brute force regardless of how the work is partitioned."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapflow.ml import spatial
from lapflow.ml.neighbours import PointIndex, TaskSizes, limit_duplicates
from lapflow.ml.similarity import find_similar_laps
from lapflow.ml.spatial import MIXED, CellTree, closest_pairs
from tests.brute_force import distance_matrix
from tests.building import to_sorted_pandas, make_points_df

LAYOUTS = {
    "one cell": TaskSizes(),
    "many cells": TaskSizes(points_per_cell=60),
    "lanes and shards": TaskSizes(points_per_cell=300, max_rows=220),
}


def edge_case_points(seed, n, n_axes):
    """Return equal numbers of Gaussian points, grid points with many ties and duplicates, plus one extreme outlier."""
    rng = np.random.default_rng(seed)
    parts = [
        rng.normal(size=(n // 3, n_axes)),
        rng.integers(5, 9, (n // 3, n_axes)),
        np.ones((n // 3, n_axes)),
    ]
    return rng.permutation(np.vstack([*parts, np.full((1, n_axes), 1e7)]))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(0, 900),
    st.integers(1, 6),
    st.integers(1, 40),
    st.booleans(),
)
def test_closest_pairs_returns_k_nearest_including_ties(
    seed, n, n_axes, k, with_constraints
):
    queries = edge_case_points(seed, 200, n_axes)
    points = edge_case_points(seed + 1, n, n_axes)
    distances = distance_matrix(queries, points)
    constraints = {}
    if with_constraints:
        rng = np.random.default_rng(seed)
        core_distances = rng.random(len(queries)), rng.random(len(points))
        groups = rng.integers(0, 3, len(queries)), rng.integers(0, 3, len(points))
        constraints = {"cores": core_distances, "sides": groups}
        distances = np.where(
            np.equal.outer(*groups),
            np.inf,
            np.maximum(distances, np.maximum.outer(*core_distances)),
        )
    kth_distance = np.sort(distances, axis=1)[:, min(k, len(points)) - 1, None]
    actual = np.full(distances.shape, np.inf)
    pairs = closest_pairs(queries, points, k, **constraints)
    actual[pairs.query, pairs.point] = pairs.distance
    np.testing.assert_array_equal(
        actual, np.where(distances <= kth_distance, distances, np.inf)
    )


def test_cells_are_balanced_and_queries_skip_same_group_cells():
    points = np.random.default_rng(0).lognormal(size=(7000, 3))
    tree = CellTree.grow(points, 7)
    assert np.ptp(np.bincount(tree.home(points))) <= 2
    grouped_tree = tree.with_sides(np.array([5, 5, 5, 5, MIXED, 5, 6]))
    groups = np.full(len(points), 5)
    assert set(grouped_tree.home(points, groups)) == {4, 6}
    assert set(
        grouped_tree.within(points, np.full(len(points), np.inf), groups)[1]
    ) == {4, 6}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_nearest_breaks_ties_by_smallest_key(spark, layout):
    queries = edge_case_points(1, 700, 3)
    points = edge_case_points(2, 900, 3)
    k = 4
    index = PointIndex.build(
        limit_duplicates(make_points_df(spark, points), ["id"], k), LAYOUTS[layout]
    )
    actual = to_sorted_pandas(
        index.nearest(make_points_df(spark, queries), ["id"], k, carry=["id"]), "id"
    )
    expected = np.argsort(distance_matrix(queries, points), axis=1, kind="stable")[
        :, :k
    ]
    assert [
        [neighbour["id"] for neighbour in row] for row in actual.neighbours
    ] == expected.tolist()


def test_cross_fold_search_looks_beyond_single_fold_cells(spark):
    points = np.random.default_rng(3).normal(size=(600, 2))
    folds = (points[:, 0] > 1.5).astype(np.int32)
    df = make_points_df(spark, points, fold=folds)
    actual = to_sorted_pandas(
        PointIndex.build(df, LAYOUTS["many cells"]).nearest(
            df, ["id"], 3, ["id"], unlike="fold"
        ),
        "id",
    )
    distances = np.where(
        np.equal.outer(folds, folds), np.inf, distance_matrix(points, points)
    )
    assert [
        [neighbour["id"] for neighbour in row] for row in actual.neighbours
    ] == distances.argsort(axis=1)[:, :3].tolist()


def test_empty_queries_return_no_rows(spark):
    df = make_points_df(spark, [[0], [1]])
    assert PointIndex.build(df).nearest(df.where("id < 0"), ["id"], 1).isEmpty()


def test_approximate_search_has_90_percent_recall_across_cells(spark):
    values = np.random.default_rng(4).normal(size=(4000, 8))
    feature_cols = [f"f{axis}" for axis in range(8)]
    laps = make_points_df(spark, values).selectExpr(
        "id AS lap_id", *(f"position[{name[1]}] AS {name}" for name in feature_cols)
    )
    actual = to_sorted_pandas(
        find_similar_laps(laps, feature_cols, sizes=TaskSizes(points_per_cell=1000)),
        "lap_id",
        "neighbour_rank",
    )
    distances = distance_matrix(values, values)
    assert actual.neighbour_rank.tolist() == [1, 2, 3, 4, 5] * len(values)
    assert (actual.lap_id != actual.neighbour_lap_id).all()
    np.testing.assert_allclose(
        actual.distance, distances[actual.lap_id, actual.neighbour_lap_id]
    )
    assert (
        actual.distance <= np.partition(distances, 5, axis=1)[actual.lap_id, 5]
    ).mean() >= 0.9


def test_returns_all_other_laps_when_fewer_than_k(spark):
    laps = spark.createDataFrame(
        [(1, 0.0), (2, 0.0), (3, 2.0)], "lap_id bigint, pace double"
    )
    actual = to_sorted_pandas(
        find_similar_laps(laps, ["pace"]), "lap_id", "neighbour_rank"
    )
    assert actual.neighbour_lap_id.tolist() == [2, 3, 1, 3, 1, 2]


def test_search_prunes_most_comparisons_in_five_dimensions(monkeypatch):
    points = np.random.default_rng(0).normal(size=(16_000, 5))
    comparison_counts = []
    original = spatial._estimated_squares

    def count_comparisons(a, b, metric):
        comparison_counts.append(len(a) * len(b))
        return original(a, b, metric)

    monkeypatch.setattr(spatial, "_estimated_squares", count_comparisons)
    pairs = closest_pairs(points, points, 3)
    assert sum(comparison_counts) < 1500 * len(points)
    np.testing.assert_array_equal(
        pairs.kth(len(points), 3)[:99],
        np.sort(distance_matrix(points[:99], points))[:, 2],
    )


def test_closest_pairs_is_independent_of_query_batch_size(monkeypatch):
    queries = edge_case_points(0, 1500, 4)
    points = edge_case_points(1, 2500, 4)
    expected = closest_pairs(queries, points, 5)
    monkeypatch.setattr(spatial, "VISITS_AT_ONCE", 1)
    np.testing.assert_array_equal(closest_pairs(queries, points, 5), expected)
