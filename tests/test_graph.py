"""Tests that the neighbour graph has exact core distances, preserves connectivity and avoids most repeat searches."""

import numpy as np
import pytest

from lapflow.ml import density, graph, neighbours
from lapflow.ml.graph import NeighbourGraph
from lapflow.ml.neighbours import PointIndex, TaskSizes
from tests.brute_force import distance_matrix, leaf_clusters
from tests.building import to_sorted_pandas, make_points_df


@pytest.mark.parametrize(
    "sizes",
    [TaskSizes(), TaskSizes(100), TaskSizes(max_rows=150)],
    ids=["one cell", "four cells", "shards"],
)
def test_nearest_neighbour_edges_are_present_or_covered_by_minimax_paths(spark, sizes):
    positions = np.random.default_rng(0).normal(size=(400, 2)).round(1)
    index = PointIndex.lay_out(
        make_points_df(spark, positions).withColumnRenamed("id", "point"), sizes
    )
    neighbour_graph = NeighbourGraph.build(
        index, n_core=3, n_links=8, metric="euclidean"
    )
    points = to_sorted_pandas(neighbour_graph.index.points, "point")
    edges = to_sorted_pandas(neighbour_graph.links, "point")

    distances = distance_matrix(positions, positions)
    core_distances = np.sort(distances)[:, 2]
    reachability = np.maximum(
        distances, np.maximum.outer(core_distances, core_distances)
    )
    np.testing.assert_array_equal(points.core_distance, core_distances)
    np.testing.assert_array_equal(edges.level, reachability[edges.point, edges.other])
    minimax = np.where(np.eye(400), 0, np.inf)
    minimax[edges.point, edges.other] = edges.level
    for via in range(400):
        minimax = np.minimum(minimax, np.maximum.outer(minimax[:, via], minimax[via]))
    required_mask = reachability <= np.sort(reachability)[:, 7, None]
    assert (minimax[required_mask] <= reachability[required_mask]).all()
    assert (points.horizon <= np.sort(reachability)[:, 7]).all()


def test_clustering_sends_fewer_queries_than_points_and_materializes_points_twice(
    spark, monkeypatch
):
    """Three independent searches would send each point as a query three times and materialize it five times."""
    positions = np.random.default_rng(1).normal(size=(3000, 2))
    query_counts = []
    materialized_counts = []
    original_meet = PointIndex._meet

    def spy_meet(index, queries_df, *args, **kwargs):
        query_counts.append(queries_df.count())
        return original_meet(index, queries_df, *args, **kwargs)

    def track_row_counts(materialize_fn):
        def wrapper(df):
            materialized_df = materialize_fn(df)
            materialized_counts.append(materialized_df.count())
            return materialized_df

        return wrapper

    monkeypatch.setattr(PointIndex, "_meet", spy_meet)
    monkeypatch.setattr(
        neighbours, "materialize", track_row_counts(neighbours.materialize)
    )
    monkeypatch.setattr(graph, "spool", track_row_counts(graph.spool))
    actual = to_sorted_pandas(
        density.density_clusters(
            make_points_df(spark, positions), ["id"], sizes=TaskSizes(750)
        ),
        "id",
    )
    np.testing.assert_array_equal(
        actual.cluster, leaf_clusters(positions, 8, 2).cluster
    )
    assert sum(query_counts) < 3000 and sum(materialized_counts) < 2.5 * 3000
