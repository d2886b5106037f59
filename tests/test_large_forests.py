"""Tests for trees whose samples exceed the per-task row limit and forests too large to broadcast."""

import numpy as np
import pyarrow as pa
import pytest

from lapflow.errors import TableTooLargeError
from lapflow.ml import crowns, validation
from lapflow.ml.classifiers import with_prediction
from lapflow.ml.crowns import Bootstrap
from lapflow.ml.forest import DriverForest, ForestParams
from lapflow.ml.trees import LEAF, Tree
from lapflow.ml.voting import TREE_TOP, unpack_tree_parts
from tests.building import to_sorted_pandas, make_points_df, collect_tuples

FULL_SAMPLE_RULES = ForestParams(n_trees=12, rows_per_tree=None, rows_per_task=600)
N_ROWS, CROWDED = 4500, [0.5, 0.5, 0.5, 0.5]


def examples(seed):
    """Return positions and labels where only the first feature is informative.

    A third of the rows share one position, and 75% of those have label 0.
    """
    rng = np.random.default_rng(seed)
    labels = rng.integers(4, size=3000)
    positions = np.vstack(
        [rng.normal(size=(3000, 4)) + np.outer(labels, [2, 0, 0, 0]), [CROWDED] * 1500]
    )
    return positions, np.r_[labels, np.arange(1500) % 4 // 3]


def make_labelled_points(spark, seed):
    positions, labels = examples(seed)
    return make_points_df(spark, positions, driver=labels.astype(str))


@pytest.fixture(scope="module")
def forest(spark):
    return DriverForest.fit(make_labelled_points(spark, 0), ["id"], FULL_SAMPLE_RULES)


@pytest.fixture(scope="module")
def whole_trees(spark):
    return DriverForest.fit(
        make_labelled_points(spark, 0),
        ["id"],
        ForestParams(n_trees=12, rows_per_tree=None),
    )


def test_subtrees_respect_task_row_limit_and_fit_all_sampled_rows(forest):
    (positions, labels), parts = examples(0), {
        part[:2]: Tree(*part[2]) for part in unpack_tree_parts(forest.table.toArrow())
    }
    for tree_id in range(FULL_SAMPLE_RULES.n_trees):
        weights = Bootstrap(N_ROWS, N_ROWS, FULL_SAMPLE_RULES.seed).copies(
            np.arange(N_ROWS), tree_id
        )
        leaf_ids = parts[tree_id, TREE_TOP].leaves(positions)
        votes = np.zeros((N_ROWS, 4))
        for branch in np.flatnonzero(parts[tree_id, TREE_TOP].axis == LEAF):
            parts[tree_id, branch].vote(
                positions, votes, np.flatnonzero(leaf_ids == branch)
            )
            # Only a single-leaf subtree may exceed the per-task row limit, as it is built from a histogram.
            assert (
                weights[leaf_ids == branch].sum() <= 600
                or len(parts[tree_id, branch].axis) == 1
            )
        sampled = np.flatnonzero(weights[:3000])
        assert (votes[sampled, labels[sampled]] == 1).all()
        np.testing.assert_allclose(
            votes[-1],
            np.bincount(labels[3000:], weights[3000:], 4) / weights[3000:].sum(),
        )


def test_distributed_training_preserves_accuracy_and_importances(
    spark, forest, whole_trees
):
    test_df = make_labelled_points(spark, 1)
    accuracy, baseline = (
        validation.accuracy(with_prediction(model.with_chances(test_df)))
        for model in (forest, whole_trees)
    )
    assert accuracy > 0.7 and accuracy == pytest.approx(baseline, abs=0.02)
    np.testing.assert_allclose(
        forest.component_importances(), whole_trees.component_importances(), atol=0.08
    )


@pytest.mark.parametrize("name", ["forest", "whole_trees"])
def test_sharded_and_broadcast_probabilities_are_identical(
    spark, request, name, tmp_path, monkeypatch
):
    model = request.getfixturevalue(name)
    test_df = make_labelled_points(spark, 1)
    expected = to_sorted_pandas(model.with_chances(test_df), "id")
    model.save(str(tmp_path / "forest"))
    monkeypatch.delattr(DriverForest, "_on_executors")
    monkeypatch.setattr("lapflow.ml.voting.VISITORS_PER_TASK", 2000)
    loaded = DriverForest.load(spark, str(tmp_path / "forest"), model.drivers)
    actual = to_sorted_pandas(
        loaded.with_chances(test_df, max_broadcast_bytes=loaded.n_bytes - 1), "id"
    )
    assert (
        actual.columns.equals(expected.columns)
        and actual.chances.tolist() == expected.chances.tolist()
    )


def test_max_depth_includes_tree_top_and_fit_ignores_row_order(spark):
    points = make_labelled_points(spark, 0)
    params = ForestParams(
        n_trees=2, max_depth=2, rows_per_tree=3000, rows_per_task=1000
    )
    model = DriverForest.fit(points, ["id"], params)
    parts = unpack_tree_parts(model.table.where("number = 0").toArrow())
    assert (
        sum(
            (Tree(*arrays).axis == LEAF).sum()
            for _, branch, arrays in parts
            if branch != TREE_TOP
        )
        == 4
    )
    assert collect_tuples(
        DriverForest.fit(points.repartition(5), ["id"], params).table, "*"
    ) == collect_tuples(model.table, "*")


def test_raises_when_tree_tops_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(crowns, "MAX_CROWN_NODES", 20)
    with pytest.raises(TableTooLargeError, match="raise rows_per_task"):
        DriverForest.fit(make_labelled_points(spark, 0), ["id"], FULL_SAMPLE_RULES)


def test_histogram_split_matches_exact_split():
    rng = np.random.default_rng(3)
    values = rng.integers(40, size=2000)
    labels = (values + rng.integers(15, size=2000)) // 20
    (bins, classes), counts = np.unique([values, labels], axis=1, return_counts=True)
    bounds = {"low": bins * 1.0, "high": bins * 1.0}
    split = crowns.find_best_split(
        pa.table(
            {
                "axis": bins * 0,
                "bin": bins,
                "label": classes,
                "copies": counts,
                **bounds,
            }
        ),
        rng,
    )
    stump = Tree.grow(values[:, None] * 1.0, labels, 1, 1, rng)
    assert (split["threshold"], split["gain"]) == pytest.approx(
        (stump.threshold[0], stump.gains[0])
    )


def test_bootstrap_weights_are_poisson_distributed_and_independent():
    first, second = (
        Bootstrap(10**5, 10**5, seed=1).copies(np.arange(10**5), tree_id)
        for tree_id in (0, 1)
    )
    np.testing.assert_allclose(
        np.bincount(first)[:4] / 10**5, np.exp(-1) / np.array([1, 1, 2, 6]), atol=0.005
    )
    assert (
        abs(np.corrcoef(first, second)[0, 1]) < 0.02
        and abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.02
    )


@pytest.mark.parametrize("n_axes, n_tried", [(2, 1), (5, 2)])
def test_weighted_rows_give_same_tree_as_repeated_rows(n_axes, n_tried):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(800, n_axes)).round(1)
    labels, weights = rng.integers(1, 5, size=(2, 800))
    expected = Tree.grow(
        points.repeat(weights, axis=0),
        labels.repeat(weights),
        n_tried,
        None,
        np.random.default_rng(0),
    )
    assert (
        Tree.grow(
            points, labels, n_tried, None, np.random.default_rng(0), weights
        ).packed()
        == expected.packed()
    )


def test_bootstrap_samples_are_packed_into_few_rows_without_loss(spark):
    points = make_labelled_points(spark, 0).selectExpr(
        "id AS rank", "position", "bigint(driver) AS label"
    )
    bootstrap = Bootstrap(N_ROWS, N_ROWS, seed=1)
    tree_tops = crowns.TreeTops(points, bootstrap, n_trees=1)
    tree_tops.grow(rows_per_task=N_ROWS, max_depth=None)
    samples = tree_tops.samples().collect()
    assert len(samples) <= 4
    unpacked = np.frombuffer(
        b"".join(row.examples for row in samples), crowns.example_dtype(4)
    )
    assert unpacked["copies"].sum() == bootstrap.copies(np.arange(N_ROWS), 0).sum()
