"""Tests that basin exits (minimum outgoing edges) stay exact after merges and only cell boundary points are queried."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapflow.ml.exits import BasinGraph, boruvka_links
from lapflow.ml.neighbours import PointIndex, TaskSizes
from lapflow.ml.spatial import METRICS
from tests.brute_force import distance_matrix
from tests.building import to_sorted_pandas, make_points_df


def make_basin_inputs(positions, n_basins, metric="euclidean"):
    """Return core distances, mutual reachability distances and basin labels (nearest of the first n_basins points)."""
    distances = distance_matrix(positions, positions, metric)
    core_distances = np.sort(distances)[:, min(2, len(positions) - 1)]
    return (
        core_distances,
        np.maximum(distances, np.maximum.outer(core_distances, core_distances)),
        distances[:, :n_basins].argmin(axis=1),
    )


def build_basin_graph(spark, positions, core_distances, labels, sizes):
    points_df = make_points_df(
        spark, positions, core_distance=core_distances, basin=labels
    ).withColumnRenamed("id", "point")
    return BasinGraph.build(PointIndex.lay_out(points_df, sizes), "euclidean")


@pytest.mark.parametrize("metric", METRICS)
@settings(max_examples=100, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 250), st.integers(1, 60), st.booleans())
def test_boruvka_links_include_minimum_outgoing_edge_of_any_basin_union(
    metric, seed, n, n_basins, on_lattice
):
    rng = np.random.default_rng(seed)
    positions = (rng.normal(size=(n, 2)) * 3).round(0 if on_lattice else 9)
    core_distances, reachability, labels = make_basin_inputs(
        positions, n_basins, metric
    )
    src, dst, weights = boruvka_links(positions, core_distances, labels, metric)
    np.testing.assert_array_equal(weights, reachability[src, dst])
    assert len(weights) < 2 * n_basins
    union_masks = [
        labels == labels[0],
        positions[labels, 0] > 0,
        *(rng.random(n)[labels] < 0.5 for _ in range(5)),
    ]
    for mask in union_masks:
        assert weights[mask[src] != mask[dst]].min(initial=np.inf) == reachability[
            mask
        ][:, ~mask].min(initial=np.inf)


@pytest.mark.parametrize(
    "sizes",
    [TaskSizes(), TaskSizes(60), TaskSizes(max_rows=150)],
    ids=["one cell", "many cells", "shards"],
)
def test_exits_match_brute_force_before_and_after_merges(spark, sizes):
    positions = (
        np.random.default_rng(0).normal(size=(400, 2)).round(1)
        + np.c_[np.arange(400) % 2 * 40]
    )
    core_distances, reachability, labels = make_basin_inputs(positions, 40)
    graph = build_basin_graph(spark, positions, core_distances, labels, sizes)
    for n_basins in (40, 2):
        merged_labels = labels % n_basins
        exits = to_sorted_pandas(
            graph.exits(
                graph.index.points.withColumn("basin", F.col("basin") % n_basins)
            ),
            "basin",
        )
        assert exits.basin.tolist() == sorted(set(merged_labels))
        for src_basin, ends_at, dst_basin in exits[
            ["basin", "ends_at", "other"]
        ].itertuples(index=False):
            src_weights = reachability[merged_labels == src_basin]
            assert (
                ends_at
                == src_weights[:, merged_labels != src_basin].min()
                == src_weights[:, merged_labels == dst_basin].min()
            )
    assert graph.exits(
        graph.index.points.withColumn("basin", F.col("basin") * 0)
    ).isEmpty()


def test_exit_search_queries_small_fraction_of_points(spark, monkeypatch):
    positions = np.random.default_rng(1).normal(size=(3000, 2))
    query_counts = []
    original_meet = PointIndex._meet
    core_distances, _, labels = make_basin_inputs(positions, 100)
    graph = build_basin_graph(spark, positions, core_distances, labels, TaskSizes(750))

    def spy_meet(index, queries_df, *args, **kwargs):
        query_counts.append(queries_df.count())
        return original_meet(index, queries_df, *args, **kwargs)

    monkeypatch.setattr(PointIndex, "_meet", spy_meet)
    assert graph.exits(graph.index.points).count() == 100
    assert 0 < sum(query_counts) < 3000 / 5
