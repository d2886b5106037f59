"""Tests for PCA, k-means, silhouette scores, the manifold layout, validation and reports on small datasets."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lapflow.errors import InsufficientDataError, NotFittedError, SchemaError
from lapflow.ml import silhouette, validation
from lapflow.ml.classifiers import with_prediction
from lapflow.ml.density import DensityParams
from lapflow.ml.forest import DriverForest, ForestParams
from lapflow.ml.kmeans import Centres
from lapflow.ml.manifold import LayoutParams, with_layout
from lapflow.ml.neighbours import TaskSizes
from lapflow.ml.projection import Projection
from lapflow.ml.style_model import StyleModel, StyleSettings, cross_validate
from lapflow.ml.trees import Tree
from lapflow.operators import reports
from lapflow.plans.training import train_style_model, write_cluster_reports
from lapflow.runtime import materialize
from lapflow.sources.warehouse import Stored
from tests import brute_force
from tests.building import to_sorted_pandas, make_points_df, collect_tuples


def test_pca_is_numerically_stable_and_ignores_constant_feature(spark):
    rng = np.random.default_rng(0)
    values = np.c_[
        rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + 1e5, np.full(200, 0.1)
    ]
    df = make_points_df(spark, values).selectExpr(
        "id", *(f"position[{i}] AS {name}" for i, name in enumerate("abcd"))
    )
    projection = Projection.fit(df, "abcd")
    assert projection.deviations[3] == 1
    actual = np.stack(to_sorted_pandas(projection.place(df), "id").position)
    np.testing.assert_allclose(
        actual, brute_force.pca_scores(values), rtol=0, atol=1e-9
    )


def test_pca_handles_zero_variance_and_rejects_empty_input(spark):
    df = spark.range(3).selectExpr("0.1D AS a", "7D AS b")
    projection = Projection.fit(df, "ab")
    assert collect_tuples(projection.place(df), "position") == [([0.0],)] * 3
    assert projection.describe(spark).isEmpty()
    with pytest.raises(InsufficientDataError):
        Projection.fit(df.limit(0), "ab")


def test_kmeans_matches_multi_start_reference_and_is_reproducible(spark):
    rng = np.random.default_rng(1)
    positions = np.vstack([rng.normal(size=(4000, 2)), np.ones((2000, 2)), [[90, 90]]])
    points = make_points_df(spark, positions)
    model = Centres.fit(points, ["id"])
    centres = np.array(model.positions)
    labels = to_sorted_pandas(model.label(points), "id").cluster.to_numpy()
    distances = brute_force.distance_matrix(positions, centres)
    np.testing.assert_array_equal(labels, distances.argmin(axis=1))
    assert list(dict.fromkeys(labels)) == list(range(7)) and model.n_unconverged == 0
    np.testing.assert_allclose(
        [positions[labels == i].mean(axis=0) for i in range(7)], centres, atol=0.01
    )
    assert (distances.min(axis=1) ** 2).sum() <= 1.02 * brute_force.best_kmeans_cost(
        positions, 7, 10
    )
    np.testing.assert_allclose(
        Centres.fit(points.repartition(3), ["id"]).positions, centres
    )


def test_kmeans_reports_starts_that_did_not_converge(spark, caplog):
    points = make_points_df(spark, np.random.default_rng(1).normal(size=(500, 2)))
    assert Centres.fit(points, ["id"], k=3, starts=4, max_steps=1).n_unconverged == 4
    assert "4 of 4 k-means starts did not converge" in caplog.text


def test_over_relaxation_speeds_up_overlapping_clusters_without_slowing_separated_ones(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    separated_df = make_points_df(
        spark, rng.normal(size=(300, 1)) + np.arange(300)[:, None] % 3 * 1000
    )
    assert (
        Centres.fit(separated_df, ["id"], k=3, starts=4, max_steps=2).n_unconverged == 0
    )
    uniform_df = make_points_df(spark, np.linspace(0, 4, 2000)[:, None])
    n_unconverged = Centres.fit(uniform_df, ["id"], k=4, max_steps=15).n_unconverged
    monkeypatch.setattr("lapflow.ml.kmeans.LONG_STRIDE", 1)
    assert (
        n_unconverged
        == 0
        < Centres.fit(uniform_df, ["id"], k=4, max_steps=15).n_unconverged
    )


def test_kmeans_requires_enough_distinct_points(spark):
    with pytest.raises(InsufficientDataError, match="only 6"):
        Centres.fit(make_points_df(spark, np.arange(60)[:, None] % 6), ["id"])


@pytest.mark.parametrize("block_size", [4000, 70], ids=["one block", "many blocks"])
def test_exact_silhouettes(spark, block_size):
    rng = np.random.default_rng(2)
    labels = np.r_[np.zeros(100, int), rng.integers(1, 20, 199), 99]
    large_race = (rng.normal(size=(300, 2)) + labels[:, None] % 3).round(1)
    positions = np.vstack(
        [large_race, [[0, 0], [1, 0], [4, 0], [5, 0]], np.zeros((6, 2))]
    )
    race_ids = np.repeat([1, 2, 3, 4], [300, 4, 4, 2])
    points = make_points_df(
        spark,
        positions,
        race=race_ids,
        label=np.r_[labels, 0, 0, 1, 1, 0, 0, 1, 1, 0, 0].astype(str),
    )
    actual = to_sorted_pandas(
        silhouette.exact_silhouettes(points, "race", "label", "id", block_size), "race"
    )
    expected = [
        brute_force.silhouette_scores(large_race, labels).mean(),
        (7 / 9 + 5 / 7) / 2,
        0,
        np.nan,
    ]
    np.testing.assert_allclose(actual.silhouette, expected, rtol=0, atol=1e-12)
    assert actual.n_points.tolist() == [300, 4, 4, 2]


def test_approximate_silhouettes_are_close_to_exact(spark):
    rng = np.random.default_rng(3)
    labels = np.r_[np.full(1500, -1), rng.integers(0, 30, 900), [30] * 300, 31]
    centres = rng.normal(size=(33, 2)) * 2
    scales = np.r_[rng.random(30) / 4, 0, 0, 3]
    positions = (
        centres[labels] + rng.standard_t(3, (len(labels), 2)) * scales[labels, None]
    )
    points = make_points_df(spark, positions, label=labels)
    scores_df = materialize(
        silhouette.label_silhouettes(points, "label", TaskSizes(points_per_cell=8))
    )
    exact = brute_force.silhouette_scores(positions, labels)
    per_label = [exact[labels == label].mean() for label in np.unique(labels)]
    np.testing.assert_allclose(
        to_sorted_pandas(scores_df, "label").silhouette, per_label, rtol=0, atol=0.005
    )
    assert silhouette.overall_silhouette(scores_df) == pytest.approx(
        exact.mean(), abs=0.005
    )
    assert collect_tuples(
        silhouette.label_silhouettes(points.where("label = -1"), "label"), "*"
    ) == [(-1, 1500, None)]


def test_layout_separates_groups_that_overlap_in_2d_pca(spark):
    rng = np.random.default_rng(4)
    groups = np.repeat(np.arange(12), 50)
    values = (
        rng.normal(size=(600, 6)) * 0.25
        + np.vstack([np.eye(6), -np.eye(6)])[groups] * 2
    )
    values[1] = values[0]
    scores = brute_force.pca_scores(values, components=6)
    actual = to_sorted_pandas(
        with_layout(
            make_points_df(spark, scores), ["id"], sizes=TaskSizes(points_per_cell=200)
        ),
        "id",
    )
    layout = actual[["layout_x", "layout_y"]].to_numpy()

    def purity(coords):
        return (
            groups[brute_force.distance_matrix(coords, coords).argsort(axis=1)[:, 1:11]]
            == groups[:, None]
        ).mean()

    assert purity(layout) > 0.95 > purity(scores[:, :2])
    assert (layout[0] == layout[1]).all()


def test_layout_is_independent_of_cell_count(spark, configure):
    points = make_points_df(spark, np.random.default_rng(5).normal(size=(600, 4)))
    params = LayoutParams(epochs=3)
    expected = to_sorted_pandas(
        with_layout(points, ["id"], params).drop("position"), "id"
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    multi_cell_df = with_layout(
        points.repartition(5), ["id"], params, TaskSizes(points_per_cell=50)
    )
    assert to_sorted_pandas(multi_cell_df.drop("position"), "id").equals(expected)


def test_stratified_split_has_exact_proportions_regardless_of_row_order(
    spark, many_partitions
):
    sizes = {"hot": 700, "a": 1, "b": 1, "c": 2, "d": 5, "e": 93}
    df = make_points_df(
        spark, np.zeros((802, 1)), driver=np.repeat(list(sizes), list(sizes.values()))
    )
    split = to_sorted_pandas(validation.with_test_flag(df, ["id"]), "id")
    assert split.is_test.sum() == 201
    for driver, n_test in split.groupby("driver").is_test.sum().items():
        assert abs(n_test - sizes[driver] * 201 / 802) < 1
    assert 0.18 < split.is_test[:350].mean() < 0.32
    assert to_sorted_pandas(
        validation.with_test_flag(df.repartition(5), ["id"]), "id"
    ).is_test.equals(split.is_test)


def test_folds_are_contiguous_with_larger_folds_first(spark):
    df = make_points_df(spark, np.zeros((15, 1)), driver=["a"] * 12 + ["b"] * 3)
    folds = to_sorted_pandas(validation.with_folds(df, ["id"], n_drivers=9), "id").fold
    assert folds.tolist() == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5, 1, 2, 3]


@pytest.mark.parametrize("classifier", ["knn", "forest"])
def test_predictions_are_null_when_training_folds_are_empty(spark, classifier):
    points = make_points_df(spark, [[0], [1]], driver=["a", "b"])
    predictions = cross_validate(points, ["id"], StyleSettings(classifier=classifier))
    assert collect_tuples(predictions, "fold", "predicted_driver") == [(1, None)] * 2
    assert validation.accuracy(predictions) == 0


def test_single_class_forest_has_probability_one_and_zero_importances(spark):
    points = make_points_df(spark, [[0, 1], [1, 0]], driver=["a", "a"])
    forest = DriverForest.fit(points, ["id"], ForestParams(n_trees=3))
    assert collect_tuples(forest.with_chances(points), "chances") == [({"a": 1.0},)] * 2
    assert forest.component_importances() == [0, 0]
    assert forest.n_trees == 3


def test_full_trees_fit_training_data_and_shallow_trees_underfit(spark):
    rng = np.random.default_rng(6)
    drivers = rng.integers(22, size=3000)
    points = make_points_df(
        spark,
        rng.normal(size=(3000, 4)) + drivers[:, None] / 8,
        driver=drivers.astype(str),
    )

    def training_accuracy(**overrides):
        forest = DriverForest.fit(points, ["id"], ForestParams(n_trees=30, **overrides))
        return validation.accuracy(with_prediction(forest.with_chances(points)))

    assert training_accuracy() > 0.99
    assert training_accuracy(max_depth=6) < 0.6
    assert training_accuracy(rows_per_tree=100) < 0.6


def test_tree_splits_minimize_gini_impurity_and_duplicate_points_share_a_leaf():
    rng = np.random.default_rng(7)
    points = rng.integers(6, size=(200, 3)).astype(float)
    labels = rng.integers(4, size=200)
    tree = Tree.grow(points, labels, 3, None, rng)

    def impurity(mask, y):
        return sum(
            len(side) - (np.bincount(side) ** 2).sum() / len(side)
            for side in (y[mask], y[~mask])
        )

    queue = [(0, points, labels)]
    for node, node_points, node_labels in queue:
        if tree.axis[node] >= 0:
            is_left = node_points[:, tree.axis[node]] <= tree.threshold[node]
            best = min(
                impurity(column <= value, node_labels)
                for column in node_points.T
                for value in np.unique(column)[:-1]
            )
            assert impurity(is_left, node_labels) == pytest.approx(best)
            queue += [
                (tree.child[node] + i, node_points[side], node_labels[side])
                for i, side in enumerate((is_left, ~is_left))
            ]
    votes = np.zeros((200, 4))
    tree.vote(points, votes)
    is_equal = (points[:, None] == points).all(axis=2)
    np.testing.assert_allclose(
        votes, is_equal @ np.eye(4)[labels] / is_equal.sum(axis=1, keepdims=True)
    )


def test_forest_out_of_fold_predictions_cover_all_folds(spark):
    points = make_points_df(
        spark,
        np.arange(14)[:, None],
        driver=["a"] * 7 + ["b"] * 7,
        fold=np.arange(14) % 7,
    )
    assert (
        validation.predict_forest_out_of_fold(
            points, ["id"], ForestParams(n_trees=2)
        ).count()
        == 14
    )


def test_classification_report_and_confusion_counts(spark):
    rows = [("A", "A"), ("A", "A"), ("B", "A"), ("C", None)]
    predictions = spark.createDataFrame(rows, "driver string, predicted_driver string")
    report = {
        row.label: row[2:]
        for row in validation.classification_report(predictions).collect()
    }
    assert report["A"] == pytest.approx((2, 2 / 3, 1, 0.8))
    assert report["B"] == report["C"] == (1, 0, 0, 0)
    assert report["macro"] == pytest.approx((4, 2 / 9, 1 / 3, 0.8 / 3))
    assert report["weighted"] == pytest.approx((4, 1 / 3, 0.5, 0.4))
    assert report["accuracy"] == (4, 0.5, 0.5, 0.5)
    counts = to_sorted_pandas(
        validation.confusion_counts(predictions), "true_driver", "predicted_driver"
    )
    assert counts.n_rows.tolist() == [2, 0, 0, 1, 0, 0, 0, 0, 0]


def test_reports_are_overwritten_and_stay_in_wide_format_with_thousands_of_clusters(
    spark, tmp_path
):
    special_name = 'A,"1"\n'
    rows = [(special_name, 0, 1.0), (special_name, 0, 2.0), ("", 0, 6.0), ("", -1, 5.0)]
    df = spark.createDataFrame(rows, ["driver", "cluster", "x"])
    name = "cluster_assignment_percentage.csv"
    small_pivot = write_cluster_reports(df, ["x"], str(tmp_path)).grid(name)
    assert small_pivot.columns == ["-1", "0"]
    assert collect_tuples(small_pivot.lines, "*") == [
        ("", [100, 33.33]),
        (special_name, [0, 66.67]),
    ]

    df = spark.range(25_000).selectExpr(
        "if(id % 2 = 0, 'A', 'B') AS driver", "int(id) AS cluster", "1D AS x"
    )
    output = write_cluster_reports(df, ["x"], str(tmp_path))
    header, first_line, *_ = (
        min(Path(output.path(name)).glob("part-*")).read_text().splitlines()
    )
    assert header.split(",") == ["driver", *map(str, range(25_000))]
    assert first_line.split(",") == ["A", *["100.0", "0.0"] * 12_500]
    assert (
        output.grid(name)
        .cells()
        .where("row_label = 'B' AND int(column_label) % 2 = value / 100")
        .count()
        == 25_000
    )


def test_training_logs_first_ten_clusters_and_twenty_drivers(
    spark, folder, tmp_path, caplog
):
    caplog.set_level("INFO", "lapflow")
    settings = StyleSettings(density=DensityParams(3, 1))
    model = train_style_model(
        Stored.parquet(spark, folder), 2025, str(tmp_path), settings=settings
    )
    anchors = to_sorted_pandas(model.anchors, "race_id")
    clusters, drivers = (
        [line.split()[0] for line in message.splitlines()[2:]]
        for message in caplog.messages[-2:]
    )
    assert anchors.cluster.nunique() > 10 and clusters == [
        str(cluster) for cluster in range(-1, 9)
    ]
    assert anchors.driver.nunique() > 20 and drivers == sorted(set(anchors.driver))[:20]


def test_written_reports_are_sorted(spark, tmp_path, many_partitions):
    df = spark.range(600).selectExpr(
        "string(id % 13) AS driver", "int(id % 12 - 1) AS cluster", "1D AS x"
    )
    output = write_cluster_reports(df, ["x"], str(tmp_path))

    def read_report(name):
        files = sorted(Path(output.path(f"{name}.csv")).glob("part-*"))
        return pd.concat(pd.read_csv(file, dtype=str) for file in files)

    clusters = [str(cluster) for cluster in range(-1, 11)]
    assert read_report("cluster_summary").cluster.tolist() == clusters
    assert read_report("cluster_assignment").columns.tolist() == ["driver", *clusters]
    assert read_report("cluster_assignment").driver.tolist() == sorted(
        map(str, range(13))
    )


def test_plot_group_falls_back_to_most_frequent_drivers_without_clusters(spark):
    df = spark.createDataFrame(
        [(driver, -1) for driver in "ABCDEFGHIJJ"], ["driver", "cluster"]
    )
    groups = dict(collect_tuples(reports.with_plot_group(df), "driver", "plot_group"))
    assert groups == {
        driver: "OTHER" if driver in "HI" else driver for driver in "ABCDEFGHIJ"
    }


def test_minimal_model_loads_and_raises_descriptive_errors(spark, tmp_path):
    train_df = spark.range(41).selectExpr(
        "id", "if(id < 40, id div 20 * 100 + id / 10, NULL) AS pace"
    )
    with pytest.raises(NotFittedError, match="no style model"):
        StyleModel.load(spark, str(tmp_path))
    StyleModel.fit(train_df, ["id"], StyleSettings(["pace"], classifier=None)).save(
        str(tmp_path), with_training_rows=False
    )
    model = StyleModel.load(spark, str(tmp_path))
    assert model.training_rows is None

    test_df = spark.createDataFrame(
        [(1, 1.0), (2, 103.0), (3, 1e6), (4, None)], "id bigint, pace double"
    )
    scores = collect_tuples(
        model.score(test_df, ["id"]), "id", "cluster", "used_fallback"
    )
    assert scores == [(1, 0, False), (2, 1, False), (3, -1, False)]
    with pytest.raises(NotFittedError, match="classifier"):
        model.predict_driver(test_df, ["id"])
    with pytest.raises(SchemaError, match="pace"):
        model.predict_cluster(test_df.drop("pace"), ["id"])
    with pytest.raises(ValueError, match="classifier"):
        StyleSettings(classifier="svm")
