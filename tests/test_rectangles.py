"""Forests with two features score large batches without tree traversal. The points are synthetic."""

import numpy as np
import pytest

from lapflow.ml import voting
from lapflow.ml.rectangles import sum_votes_2d
from lapflow.ml.trees import Tree

N_CLASSES = 5


@pytest.fixture(scope="module")
def trees():
    """Fit trees on an integer grid, so leaves are impure and thresholds are multiples of 0.5. The first is a single leaf."""
    rng = np.random.default_rng(0)
    samples = (
        (rng.integers(12, size=(200, 2)) * 1.0, rng.integers(N_CLASSES, size=200))
        for _ in range(4)
    )
    return [
        Tree.grow(*sample, 1, depth, rng)
        for sample, depth in zip(samples, [0, 3, None, None])
    ]


def predict_by_traversal(trees, points):
    votes = np.zeros((len(points), N_CLASSES))
    for tree in trees:
        tree.vote(points, votes)
    return votes


def to_tree_parts(trees):
    return [(tree_id, 0, tuple(tree)) for tree_id, tree in enumerate(trees)]


@pytest.mark.parametrize("n_points", [1, 2, 63, 64, 65, 3000])
def test_votes_match_tree_traversal_exactly(trees, n_points):
    values = [*np.arange(-1, 13, 0.5), np.nan, np.inf, -np.inf]
    points = np.random.default_rng(n_points).choice(values, size=(n_points, 2))
    assert (
        sum_votes_2d(trees, points, N_CLASSES) == predict_by_traversal(trees, points)
    ).all()


def test_large_batches_skip_tree_traversal(trees, monkeypatch):
    points = np.random.default_rng(1).uniform(-1, 13, size=(3000, 2))
    expected = predict_by_traversal(trees, points)
    monkeypatch.delattr(Tree, "leaves")
    assert (
        voting._sum_votes(to_tree_parts(trees), points, N_CLASSES) == expected
    ).all()


def test_votes_stay_aligned_with_rows_when_batches_are_combined(
    spark, trees, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    monkeypatch.setattr(voting, "VOTES_AT_ONCE", 900 * N_CLASSES)
    points = spark.range(2000, numPartitions=2).selectExpr(
        "array(rand(1) * 12, rand(2) * 12) AS position"
    )
    votes_col = voting.broadcast_votes(
        spark.sparkContext.broadcast(to_tree_parts(trees)), N_CLASSES
    )
    positions, actual = map(
        np.array, zip(*points.select("position", votes_col).collect())
    )
    assert (actual == predict_by_traversal(trees, positions)).all()
