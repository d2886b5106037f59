"""Tests that density clustering matches a brute-force reference, including ties and duplicate points."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapflow.ml.basins import grow_basins
from lapflow.ml.density import DensityParams, cluster_small_set, density_clusters
from lapflow.ml.neighbours import TaskSizes
from lapflow.ml.race_models import cluster_each_race
from lapflow.ml.spatial import METRICS
from tests.brute_force import leaf_clusters, pca_scores, stable_clusters
from tests.building import to_sorted_pandas, make_points_df


@pytest.mark.parametrize("metric", METRICS)
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.integers(2, 12),
    st.integers(1, 8),
    st.booleans(),
)
def test_cluster_small_set_matches_brute_force(
    metric, seed, n, min_cluster_size, min_samples, on_lattice
):
    rng = np.random.default_rng(seed)
    points = (
        rng.normal(size=(n, rng.integers(1, 5))) * 2 + rng.integers(0, 3, (n, 1)) * 5
    )
    points = points.round() if on_lattice else points
    actual = cluster_small_set(
        points, DensityParams(min_cluster_size, min_samples, metric=metric)
    )
    np.testing.assert_array_equal(
        actual, leaf_clusters(points, min_cluster_size, min_samples, metric).cluster
    )


@pytest.mark.parametrize(
    ("rules", "sizes"),
    [
        (DensityParams(8, 2), TaskSizes(200, max_rows=230)),
        (DensityParams(25, 12), TaskSizes(120)),
        (DensityParams(4, 2, "eom"), TaskSizes()),
        (DensityParams(8, 2, "eom", "manhattan"), TaskSizes(300)),
    ],
    ids=[
        "many regions",
        "many cells",
        "most stable of many leaves",
        "most stable by Manhattan distance",
    ],
)
def test_distributed_clustering_matches_brute_force(spark, rules, sizes):
    rng = np.random.default_rng(1)
    distant_lattice = np.indices((17, 17)).reshape(2, -1).T + 500
    tied_points = (rng.normal(size=(200, 2)) * 2).round() + 20
    points = rng.permutation(
        np.vstack(
            [
                rng.normal(size=(500, 2)),
                tied_points,
                distant_lattice,
                np.full((500, 2), 0.5),
            ]
        )
    )
    actual = to_sorted_pandas(
        density_clusters(make_points_df(spark, points), ["id"], rules, sizes), "id"
    )
    reference_impl = leaf_clusters if rules.selection == "leaf" else stable_clusters
    expected = reference_impl(
        points, rules.min_cluster_size, rules.min_samples, rules.metric
    )
    np.testing.assert_array_equal(actual.core_distance, expected.core)
    np.testing.assert_array_equal(actual.cluster, expected.cluster)
    clusters = actual[actual.cluster >= 0].groupby("cluster").first()
    assert (clusters.formed_at.tolist(), clusters.ends_at.tolist()) == (
        expected.formed_at,
        expected.ends_at,
    )


@pytest.mark.parametrize("selection", ["leaf", "eom"])
@pytest.mark.parametrize(
    ("n", "core"),
    [(2, np.nan), (5, 0), (40, 0)],
    ids=["no core", "no group", "one group only"],
)
def test_all_points_are_noise_without_two_large_groups(spark, n, core, selection):
    points_df = make_points_df(spark, np.zeros((n, 2)))
    actual = to_sorted_pandas(
        density_clusters(points_df, ["id"], DensityParams(selection=selection)), "id"
    )
    assert actual.cluster.tolist() == [-1] * n
    np.testing.assert_array_equal(actual.core_distance, core)


def test_chained_merges_propagate_across_regions(spark):
    nodes_df = spark.range(12).selectExpr(
        "id", "id AS basin", "0D AS level", "int(id) AS region"
    )
    edges_df = spark.range(11).selectExpr(
        "stack(2, id, id + 1, id + 1, id) AS (basin, other)", "id + 1D AS level"
    )
    actual = to_sorted_pandas(
        grow_basins(nodes_df, edges_df.selectExpr("*", "int(basin) AS region"), 4, 100),
        "id",
    )
    assert actual.basin.nunique() == 1
    assert actual.level.tolist() == [1, *range(1, 12)]
    assert actual.formed_at.min() == 3


def test_cluster_small_set_handles_many_duplicate_points():
    points = np.repeat([[0.0], [5.0], [99.0]], [30_000, 10_000, 1], axis=0)
    assert np.bincount(cluster_small_set(points, DensityParams()) + 1).tolist() == [
        1,
        30_000,
        10_000,
    ]


def test_race_exceeding_single_task_limit_matches_brute_force(spark):
    values = np.random.default_rng(2).normal(size=(361, 3)) * [1, 50, 0] + 0.1
    race_ids = np.repeat([1, 2, 3], [240, 120, 1])
    laps_df = make_points_df(spark, values, race_id=race_ids).selectExpr(
        "id AS lap_id",
        "race_id",
        "'AAA' AS driver",
        "position[0] AS a",
        "position[1] AS b",
        "position[2] AS c",
    )
    actual = to_sorted_pandas(
        cluster_each_race(laps_df, ["a", "b", "c"], max_laps_in_one_task=200), "lap_id"
    )
    expected = [
        leaf_clusters(pca_scores(values[race_ids == race]), 8, 2).cluster
        for race in (1, 2)
    ]
    assert actual.cluster.tolist() == [*np.concatenate(expected), -1]


def test_constant_feature_does_not_change_clusters_of_large_race(spark):
    """The second component explains 6% of the variance. Spurious variance in the constant feature would drop it."""
    values = np.random.default_rng(3).multivariate_normal(
        [0, 0], [[1, 0.88], [0.88, 1]], 20_000
    )
    laps_df = make_points_df(spark, values).selectExpr(
        "id AS lap_id",
        "1L AS race_id",
        "'AAA' AS driver",
        "position[0] AS a",
        "position[1] AS b",
        "0.1D AS c",
    )
    with_constant, without_constant = (
        to_sorted_pandas(cluster_each_race(laps_df, columns), "lap_id").cluster
        for columns in ("abc", "ab")
    )
    assert with_constant.equals(without_constant)


@pytest.mark.parametrize(
    ("name", "value"),
    [("min_cluster_size", 1), ("selection", "largest"), ("metric", "cosine")],
)
def test_density_params_reject_invalid_values(name, value):
    with pytest.raises(ValueError, match=name):
        DensityParams(**{name: value})
