"""Tests for race profile queries against brute-force references. The input profiles are computed in SQL."""

from functools import cached_property

import numpy as np
import pandas as pd
import pytest

from lapflow.columns import CAR_KEY, STYLE_FEATURES
from lapflow.ml.density import DensityParams
from lapflow.ml.spatial import METRICS
from lapflow.ml.style_model import StyleModel, StyleSettings
from lapflow.queries import (
    profiles_sql,
    streams,
    styles,
    telemetry_sql,
    traffic_sql,
    warehouse_sql,
)
from lapflow.queries.profiles_sql import STYLE_FEATURE_MEANS, HAS_STYLE_FEATURES
from lapflow.sources.bundles import Bundle
from tests import brute_force
from tests.building import to_sorted_pandas
from tests.comparing import assert_same_rows, run_sql

STYLE_COLUMNS = list(STYLE_FEATURES)


class ReferenceModel:
    """Brute-force reference implementation of the style model, fitted on the 2025 season."""

    def __init__(self, folder):
        self.folder = folder
        self.profiles = self.rows(profiles_sql.DRIVER_RACE_PROFILE, CAR_KEY)
        self.training = self.profiles[self.profiles.season == 2025].reset_index(
            drop=True
        )
        self.unseen = self.profiles[self.profiles.season != 2025].reset_index(drop=True)
        self.points = self.place(self.training)
        self.leaves = brute_force.leaf_clusters(self.points, 8, 2)
        self.drivers = sorted(set(self.training.driver))

    def rows(self, sql, sort_key):
        return (
            run_sql(sql, self.folder)
            .to_pandas()
            .sort_values(sort_key, ignore_index=True)
        )

    def place(self, pdf):
        return brute_force.pca_scores(
            self.training[STYLE_COLUMNS].to_numpy(), pdf[STYLE_COLUMNS].to_numpy()
        )

    def scored(self, pdf):
        clusters = brute_force.predict_clusters(
            self.points, self.leaves, self.place(pdf), 2
        )
        knn_predictions = brute_force.vote(
            self.points, self.training.driver, self.place(pdf), 3
        )
        outputs = pd.DataFrame(clusters, columns=["cluster", "strength"]), pd.DataFrame(
            knn_predictions, columns=["vote", "share"]
        )
        pdf = pd.concat([pdf, *outputs], axis=1)
        return pdf.assign(likely_driver=pdf.vote.where(pdf.cluster < 0, None))

    @cached_property
    def out_of_fold(self):
        pdf = self.training[CAR_KEY].assign(fold=0, predicted_driver=None)
        for driver_indices in pdf.groupby("driver").indices.values():
            for fold, fold_indices in enumerate(
                np.array_split(driver_indices, 5), start=1
            ):
                pdf.loc[fold_indices, "fold"] = fold
        for fold in range(1, 6):
            is_test = (pdf.fold == fold).to_numpy()
            knn_predictions = brute_force.vote(
                self.points[~is_test], pdf.driver[~is_test], self.points[is_test], 3
            )
            pdf.loc[is_test, "predicted_driver"] = [
                driver for driver, _ in knn_predictions
            ]
        return pdf.assign(accuracy=(pdf.driver == pdf.predicted_driver).mean())

    @property
    def good_accuracy(self):
        return 0.7 * self.out_of_fold.accuracy[0]


@pytest.fixture(scope="module")
def expected(folder):
    return ReferenceModel(folder)


def compute_expected_clusters(pdf):
    return brute_force.leaf_clusters(
        brute_force.pca_scores(pdf[STYLE_COLUMNS].to_numpy()), 8, 2
    ).cluster


def test_pca_projection_and_loadings(spark, folder, expected):
    scores = to_sorted_pandas(
        styles.pca_variance_projection(spark, folder), *CAR_KEY, "component"
    )
    np.testing.assert_allclose(scores.score, expected.points.ravel(), rtol=0, atol=1e-9)

    loadings = to_sorted_pandas(styles.pca_loadings(spark, folder), "component")
    components = (
        loadings[loadings.kept]
        .pivot(index="feature", columns="component", values="loading")
        .loc[STYLE_COLUMNS]
    )
    features = expected.training[STYLE_COLUMNS]
    np.testing.assert_allclose(
        (features - features.mean()) / features.std(ddof=0) @ components,
        expected.points,
        rtol=0,
        atol=1e-9,
    )
    variance_ratios = loadings.groupby("component").variance_share.first()
    np.testing.assert_allclose(
        variance_ratios[: components.shape[1]], expected.points.var(axis=0) / 5
    )


def test_density_clusters(spark, folder, expected):
    expected_pdf = expected.training[CAR_KEY].assign(
        core_distance=expected.leaves.core, cluster=expected.leaves.cluster
    )
    assert_same_rows(styles.density_clusters(spark, folder), expected_pdf)


def test_projection_table(spark, folder, expected):
    labels, (pc1, pc2) = expected.leaves.cluster, expected.points.T[:2]
    expected_pdf = expected.training[CAR_KEY].assign(
        pc1=pc1,
        pc2=pc2,
        cluster=labels,
        n_labels=len(set(labels)),
        all_noise=False,
        plot_group=labels.astype(str),
    )
    assert_same_rows(styles.projection_table(spark, folder), expected_pdf)


def test_manifold_layout_preserves_more_neighbours_than_2d_pca(spark, folder, expected):
    actual = to_sorted_pandas(styles.style_manifold_layout(spark, folder), *CAR_KEY)

    def get_neighbour_mask(points):
        return (
            brute_force.distance_matrix(points, points).argsort(axis=1).argsort(axis=1)
            <= 10
        )

    true_neighbours = get_neighbour_mask(
        brute_force.pca_scores(
            expected.training[STYLE_COLUMNS].to_numpy(), components=5
        )
    )
    n_preserved = (
        true_neighbours
        & get_neighbour_mask(actual[["layout_x", "layout_y"]].to_numpy())
    ).sum()
    assert (
        n_preserved
        > (true_neighbours & get_neighbour_mask(expected.points[:, :2])).sum()
    )
    assert actual.cluster.tolist() == expected.leaves.cluster.tolist()


def test_single_race_models(spark, folder, expected):
    laps = expected.rows(profiles_sql.FEATURE_MATRIX, "lap_id")
    expected_pdf = pd.concat(
        race.assign(cluster=compute_expected_clusters(race))
        for _, race in laps.groupby("race_id")
    )
    assert_same_rows(
        styles.single_race_style_models(spark, folder),
        expected_pdf[["lap_id", *CAR_KEY, "cluster"]],
    )


def test_density_predict(spark, folder, expected):
    expected_pdf = expected.scored(expected.unseen)[[*CAR_KEY, "cluster", "strength"]]
    assert_same_rows(styles.density_predict(spark, folder), expected_pdf)


def test_scoring_with_fallback(spark, folder, expected):
    scored = expected.scored(expected.unseen)
    scored = scored.assign(
        used_fallback=scored.cluster < 0,
        probability=scored.share.where(scored.cluster < 0),
    )
    columns = [
        *CAR_KEY,
        "cluster",
        "strength",
        "used_fallback",
        "likely_driver",
        "probability",
    ]
    assert_same_rows(styles.style_model_scoring(spark, folder), scored[columns])


def test_stream_scoring(spark, folder, expected):
    scored = expected.scored(
        expected.rows(
            f"SELECT * FROM stored_features WHERE {HAS_STYLE_FEATURES}", "lap_id"
        )
    )
    columns = ["lap_id", "cluster", "strength", "likely_driver"]
    assert_same_rows(streams.stream_style_scoring(spark, folder), scored[columns])


def test_knn_and_forest_probabilities(spark, folder, expected):
    def check_and_get_predictions(query):
        actual = to_sorted_pandas(query(spark, folder), *CAR_KEY, "candidate")
        assert actual.candidate.tolist() == expected.drivers * len(expected.unseen)
        probabilities = actual.probability.to_numpy().reshape(len(expected.unseen), -1)
        np.testing.assert_allclose(probabilities.sum(axis=1), 1)
        assert actual.candidate[actual.is_predicted].tolist() == [
            expected.drivers[i] for i in probabilities.argmax(axis=1)
        ]
        return actual[actual.is_predicted]

    scored = expected.scored(expected.unseen)
    knn = check_and_get_predictions(styles.knn_driver_probabilities)
    assert (knn.candidate.tolist(), knn.probability.tolist()) == (
        scored.vote.tolist(),
        scored.share.tolist(),
    )
    forest = check_and_get_predictions(styles.forest_driver_probabilities)
    assert (forest.candidate == forest.driver).mean() >= 0.7 * (
        knn.candidate == knn.driver
    ).mean()


def test_knn_cross_validation(spark, folder, expected):
    assert_same_rows(styles.knn_cross_validation(spark, folder), expected.out_of_fold)


def test_confusion_matrix_and_classification_report(spark, folder, expected):
    predictions = expected.out_of_fold
    confusion = (
        pd.crosstab(predictions.driver, predictions.predicted_driver)
        .reindex(columns=expected.drivers, fill_value=0)
        .to_numpy()
    )
    counts = to_sorted_pandas(
        styles.driver_confusion_counts(spark, folder), "true_driver", "predicted_driver"
    )
    assert counts.n_profiles.tolist() == confusion.ravel().tolist()

    report = to_sorted_pandas(
        styles.driver_class_report(spark, folder), "kind", "label"
    )
    assert report.label.tolist() == [*expected.drivers, "accuracy", "macro", "weighted"]
    np.testing.assert_allclose(
        report.recall[:-3], np.diag(confusion) / confusion.sum(axis=1)
    )
    np.testing.assert_allclose(
        report.precision[:-3], np.diag(confusion) / np.maximum(confusion.sum(axis=0), 1)
    )


def test_forest_cross_validation(spark, folder, expected):
    actual = to_sorted_pandas(styles.forest_cross_validation(spark, folder), *CAR_KEY)
    assert actual.fold.tolist() == expected.out_of_fold.fold.tolist()
    np.testing.assert_allclose(
        actual.accuracy, (actual.driver == actual.predicted_driver).mean()
    )
    assert actual.accuracy[0] >= expected.good_accuracy


def test_feature_importance(spark, folder, expected):
    actual = to_sorted_pandas(
        styles.feature_importance(spark, folder), "importance_rank"
    )
    component_importances = actual.component_importances[0]
    loadings = np.stack(actual.abs_loadings)
    assert sorted(actual.feature) == sorted(STYLE_COLUMNS)
    assert (len(component_importances), component_importances.sum()) == (
        expected.points.shape[1],
        pytest.approx(1),
    )
    np.testing.assert_allclose((loadings**2).sum(axis=0), 1)
    np.testing.assert_allclose(actual.importance, loadings @ component_importances)
    assert actual.importance.is_monotonic_decreasing


def test_training_on_profiles(spark, folder, expected):
    actual = to_sorted_pandas(styles.style_model_train(spark, folder), *CAR_KEY)
    expected_pdf = expected.training[[*CAR_KEY, *STYLE_COLUMNS]].assign(
        cluster=expected.leaves.cluster
    )
    assert_same_rows(actual[expected_pdf.columns], expected_pdf)
    assert (
        (actual.driver == actual.predicted_driver).mean()
        > actual.cv_accuracy[0]
        >= expected.good_accuracy
    )


def test_training_on_laps(spark, folder, expected):
    laps = expected.rows(
        f"SELECT * FROM ({profiles_sql.FEATURE_MATRIX}) WHERE season = 2025", "lap_id"
    )
    points = brute_force.pca_scores(laps[STYLE_COLUMNS].to_numpy())
    knn_predictions = [
        driver for driver, _ in brute_force.vote(points, laps.driver, points, 3)
    ]
    expected_pdf = laps[["lap_id", *CAR_KEY]].assign(
        cluster=compute_expected_clusters(laps), predicted_driver=knn_predictions
    )
    assert_same_rows(styles.lap_style_model_train(spark, folder), expected_pdf)


def test_noise_profiles_get_a_probability_for_every_driver(spark, folder, expected):
    actual = to_sorted_pandas(
        styles.fallback_driver_probabilities(spark, folder), *CAR_KEY, "candidate"
    )
    noise = expected.scored(expected.unseen).query("cluster < 0")
    assert actual.candidate.tolist() == expected.drivers * len(noise)
    np.testing.assert_allclose(actual.groupby(CAR_KEY).probability.sum(), 1)
    expected_pdf = noise[CAR_KEY].assign(candidate=noise.vote, probability=noise.share)
    assert_same_rows(actual[actual.is_predicted][list(expected_pdf)], expected_pdf)


def test_saved_forest_returns_probabilities_only_for_fallback_rows(
    spark, folder, expected
):
    actual = to_sorted_pandas(
        styles.style_fallback_probabilities(spark, folder), *CAR_KEY
    )
    scored = expected.scored(expected.unseen)
    assert_same_rows(
        actual[[*CAR_KEY, "cluster", "strength"]],
        scored[[*CAR_KEY, "cluster", "strength"]],
    )
    assert (
        actual.used_fallback.tolist()
        == ((scored.cluster < 0) | (scored.strength == 0)).tolist()
    )
    assert (
        actual[~actual.used_fallback][["candidates", "probabilities", "likely_driver"]]
        .isna()
        .all(axis=None)
    )

    actual, scored = actual[actual.used_fallback], scored[actual.used_fallback]
    probabilities = np.stack(actual.probabilities)
    assert np.stack(actual.candidates).tolist() == [expected.drivers] * len(actual)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert actual.likely_driver.tolist() == [
        expected.drivers[i] for i in probabilities.argmax(axis=1)
    ]
    assert (actual.likely_driver == actual.driver).mean() >= 0.7 * (
        scored.vote == scored.driver
    ).mean()


def test_leaf_and_eom_cluster_selection_for_each_metric(spark, folder, expected):
    actual = to_sorted_pandas(
        styles.style_model_density_settings(spark, folder), *CAR_KEY
    )
    for metric in METRICS:
        metric_pdf = actual[actual.metric == metric]
        leaf_clustering = brute_force.leaf_clusters(expected.points, 8, 2, metric)
        np.testing.assert_allclose(
            metric_pdf.core_distance, leaf_clustering.core, rtol=0, atol=1e-9
        )
        np.testing.assert_array_equal(metric_pdf.leaf_cluster, leaf_clustering.cluster)
        eom_clustering = brute_force.stable_clusters(expected.points, 8, 2, metric)
        np.testing.assert_array_equal(metric_pdf.stable_cluster, eom_clustering.cluster)


def test_saved_model_uses_configured_metric_for_clusters_but_not_knn_fallback(
    spark, expected
):
    training_df, unseen_df = (
        spark.createDataFrame(pdf[CAR_KEY + STYLE_COLUMNS])
        for pdf in (expected.training, expected.unseen)
    )
    settings = StyleSettings(density=DensityParams(selection="eom", metric="manhattan"))
    model = styles.save_and_reload(StyleModel.fit(training_df, CAR_KEY, settings))
    actual = to_sorted_pandas(model.score(unseen_df, CAR_KEY), *CAR_KEY)
    eom_clustering = brute_force.stable_clusters(expected.points, 8, 2, "manhattan")
    expected_clusters = brute_force.predict_clusters(
        expected.points, eom_clustering, expected.place(expected.unseen), 2, "manhattan"
    )
    np.testing.assert_allclose(
        actual[["cluster", "strength"]], expected_clusters, rtol=0, atol=1e-9
    )
    assert (
        actual.likely_driver.dropna().tolist()
        == expected.scored(expected.unseen).vote[actual.used_fallback].tolist()
    )


def test_diagnostics(spark, folder, expected, tmp_path, monkeypatch):
    monkeypatch.setattr(styles, "scratch_path", lambda *_: str(tmp_path))
    actual = to_sorted_pandas(styles.style_model_diagnostics(spark, folder), "driver")
    noise_by_driver = (
        expected.training.assign(noise=expected.leaves.cluster < 0)
        .groupby("driver")
        .noise
    )
    assert (actual.support.tolist(), actual.n_noise.tolist()) == (
        noise_by_driver.size().tolist(),
        noise_by_driver.sum().tolist(),
    )
    assert actual.n_predicted.sum() == actual.support.sum()
    assert actual.n_correct.sum() / actual.support.sum() >= expected.good_accuracy

    bundle = Bundle(spark, f"{tmp_path}/diagnostics", "set of diagnostics")
    projection = expected.training[CAR_KEY].assign(
        pc1=expected.points[:, 0], pc2=expected.points[:, 1]
    )
    projection = projection.assign(cluster=expected.leaves.cluster)
    assert_same_rows(bundle.table("projection").select(*projection), projection)
    counts = pd.crosstab(projection.driver, projection.cluster)
    shares = pd.DataFrame(
        {
            "n_rows": counts.stack(),
            "pct": ((counts * 10_000 / counts.sum()).round() / 100).stack(),
        }
    )
    assert_same_rows(bundle.table("driver_cluster_shares.csv"), shares.reset_index())
    confusion = to_sorted_pandas(
        bundle.table("confusion_counts.csv"), "true_driver", "predicted_driver"
    ).n_rows.to_numpy()
    confusion = confusion.reshape(len(actual), len(actual))
    class_counts = np.c_[
        confusion.sum(axis=1), confusion.sum(axis=0), confusion.diagonal()
    ]
    np.testing.assert_array_equal(
        actual[["support", "n_predicted", "n_correct"]], class_counts
    )
    f_scores = (
        to_sorted_pandas(bundle.table("class_report.csv"), "kind", "label")
        .set_index(["kind", "label"])
        .f_score
    )
    np.testing.assert_allclose(
        f_scores["driver"],
        2 * class_counts[:, 2] / (class_counts[:, 0] + class_counts[:, 1]),
    )
    assert [f_scores["summary", "accuracy"], bundle.values["cv_accuracy"]] == [
        confusion.trace() / len(projection)
    ] * 2
    importances = bundle.table("feature_importances.csv").toPandas()
    assert (
        sorted(importances.feature) == sorted(STYLE_COLUMNS)
        and importances.importance.is_monotonic_decreasing
    )


def test_model_roundtrip_preserves_predictions(spark, folder, expected):
    actual = to_sorted_pandas(styles.model_roundtrip(spark, folder), *CAR_KEY)
    for prefix in ("cluster", "driver", "probability"):
        assert actual[f"{prefix}_before"].tolist() == actual[f"{prefix}_after"].tolist()
    assert (
        actual.cluster_after.tolist()
        == expected.scored(expected.profiles).cluster.tolist()
    )
    assert actual.training_cluster.dropna().tolist() == expected.leaves.cluster.tolist()


def test_report_export(spark, folder, expected):
    labelled = expected.training.assign(cluster=expected.leaves.cluster.astype(str))
    counts = pd.crosstab(labelled.driver, labelled.cluster)
    tables = {
        "cluster_summary": labelled.groupby("cluster")[STYLE_COLUMNS].mean(),
        "cluster_assignment": counts,
        "cluster_assignment_percentage": (counts * 10_000 / counts.sum()).round() / 100,
    }
    cells = [
        (name, *cell, value)
        for name, table in tables.items()
        for cell, value in table.stack().items()
    ]
    columns = ["report", "row_label", "column_label", "value"]
    assert_same_rows(
        styles.report_export(spark, folder), pd.DataFrame(cells, columns=columns)
    )


def test_telemetry_to_styles(spark, folder, expected):
    sql = f"""
        SELECT race_id, driver, count(*) AS n_laps, {STYLE_FEATURE_MEANS} FROM ({warehouse_sql.RACE_INGEST_WITHOUT_IDS})
        WHERE season = 2025 AND clean = 1 AND {HAS_STYLE_FEATURES} GROUP BY ALL
    """
    profiles = expected.rows(sql, CAR_KEY)
    assert_same_rows(
        styles.telemetry_to_styles(spark, folder),
        profiles.assign(cluster=compute_expected_clusters(profiles)),
    )


def test_new_race_driver_identification(spark, folder, expected):
    sql = f"""
        SELECT race_id, driver, count(*) AS n_laps, {STYLE_FEATURE_MEANS} FROM ({telemetry_sql.LAP_FEATURES})
        ANTI JOIN stored_races USING (race_id) ANTI JOIN ({traffic_sql.ATTACKING_LAPS}) USING ({telemetry_sql.LAP_KEY_SQL})
        WHERE {HAS_STYLE_FEATURES} GROUP BY ALL
    """
    scored = expected.scored(expected.rows(sql, CAR_KEY))
    expected_pdf = scored[[*CAR_KEY, "n_laps"]].assign(
        predicted_driver=scored.vote,
        probability=scored.share,
        is_known=scored.driver.isin(expected.drivers),
    )
    assert_same_rows(styles.new_race_driver_identification(spark, folder), expected_pdf)


def test_style_precedents(spark, expected):
    actual = to_sorted_pandas(
        styles.style_precedents(spark, expected.folder), *CAR_KEY, "neighbour_rank"
    )
    distances = brute_force.distance_matrix(
        expected.place(expected.unseen), expected.points
    )
    neighbour_idx = distances.argsort(axis=1, kind="stable")[:, :4].ravel()
    assert (
        actual.neighbour_race_id.tolist()
        == expected.training.race_id[neighbour_idx].tolist()
    )
    assert (
        actual.neighbour_driver.tolist()
        == expected.training.driver[neighbour_idx].tolist()
    )
    assert (
        actual.neighbour_cluster.tolist()
        == expected.leaves.cluster[neighbour_idx].tolist()
    )
