"""Tests for lap-level queries against brute-force references. The z-scored input laps are computed in SQL."""

import numpy as np
import pandas as pd
import pytest

from lapflow.columns import ALL_FEATURES
from lapflow.operators.profiles import standardized_clean_air_laps
from lapflow.queries import profiles, profiles_sql, study, telemetry, telemetry_sql
from tests import brute_force
from tests.building import to_sorted_pandas
from tests.comparing import assert_same_rows, run_sql

EIGHT, PLANE = list(ALL_FEATURES), ["pc1", "pc2"]


@pytest.fixture(scope="module")
def every_season(folder):
    sql = f"SELECT * FROM ({profiles_sql.RACE_ZSCORE}) WHERE {profiles_sql.HAS_ALL_FEATURES} ORDER BY lap_id"
    pdf = run_sql(sql, folder).to_pandas()
    pdf[PLANE] = brute_force.pca_scores(
        pdf[pdf.season == 2025][EIGHT].to_numpy(), pdf[EIGHT].to_numpy(), 2
    )
    return pdf


@pytest.fixture(scope="module")
def laps(every_season):
    season_laps = every_season[every_season.season == 2025].reset_index(drop=True)
    clustering = brute_force.leaf_clusters(season_laps[PLANE].to_numpy(), 60, 30)
    return season_laps.assign(core_distance=clustering.core, cluster=clustering.cluster)


def assert_kmeans_quality(pdf, labels):
    points = pdf[PLANE].to_numpy()
    centroids = pdf[PLANE].groupby(labels.to_numpy()).mean().to_numpy()
    assert labels.drop_duplicates().tolist() == list(range(7))
    assert (
        (points - centroids[labels]) ** 2
    ).sum() <= 1.05 * brute_force.best_kmeans_cost(points, 7, 20)
    return centroids


def assert_stratified(split):
    n_test = -(-len(split) // 4)
    assert split.is_test.sum() == n_test
    by_driver = split.groupby("driver").is_test
    assert (abs(by_driver.sum() - by_driver.size() * n_test / len(split)) < 1).all()


def check_holdout_accuracy(predictions):
    """Assert that the random forest reaches at least 70% of a 3-NN baseline's holdout accuracy, and return its accuracy."""
    assert_stratified(predictions)
    assert predictions.predicted_driver.notna().equals(predictions.is_test)
    train = predictions[~predictions.is_test]
    test = predictions[predictions.is_test]
    knn_predictions = brute_force.vote(
        train[PLANE].to_numpy(), train.driver, test[PLANE].to_numpy(), 3
    )
    accuracy = (test.predicted_driver == test.driver).mean()
    assert (
        accuracy
        >= 0.7 * (test.driver == [driver for driver, _ in knn_predictions]).mean()
    )
    return accuracy


def test_pca_two_components(spark, folder, laps):
    assert_same_rows(
        study.pca_two_components(spark, folder),
        laps[["lap_id", "race_id", "driver", *PLANE]],
    )


def test_density_clusters(spark, folder, laps):
    assert_same_rows(
        study.lap_density_clusters(spark, folder),
        laps[["lap_id", "driver", "core_distance", "cluster"]],
    )


def test_cluster_summary(spark, folder, laps):
    by_cluster = laps.groupby("cluster")
    expected = by_cluster.driver.agg(n_laps="size", n_drivers="nunique").join(
        by_cluster[EIGHT].mean()
    )
    assert_same_rows(study.cluster_summary(spark, folder), expected.reset_index())


def test_driver_cluster_shares(spark, folder, laps):
    counts = pd.crosstab(laps.driver, laps.cluster)
    expected = pd.DataFrame(
        {
            "n_laps": counts.stack(),
            "pct": ((counts * 10_000 / counts.sum()).round() / 100).stack(),
        }
    )
    assert_same_rows(study.driver_cluster_shares(spark, folder), expected.reset_index())


def test_density_silhouette(spark, folder, laps):
    scores = pd.Series(
        brute_force.silhouette_scores(laps[PLANE].to_numpy(), laps.cluster)
    )
    expected = (
        scores.groupby(laps.cluster)
        .agg(n_laps="size", silhouette="mean")
        .assign(overall_silhouette=scores.mean())
    )
    assert_same_rows(
        study.density_silhouette(spark, folder), expected.reset_index(), tolerance=0.005
    )


def test_race_driver_silhouette(spark, folder, laps):
    rows = [
        (
            race_id,
            len(race),
            race.driver.nunique(),
            brute_force.silhouette_scores(race[PLANE].to_numpy(), race.driver).mean(),
        )
        for race_id, race in laps.groupby("race_id")
    ]
    expected = pd.DataFrame(
        rows, columns=["race_id", "n_laps", "n_drivers", "silhouette"]
    )
    assert_same_rows(study.race_driver_silhouette(spark, folder), expected)


def test_kmeans_clusters_and_report(spark, folder, laps):
    actual = to_sorted_pandas(study.kmeans_clusters(spark, folder), "lap_id")
    centroids = assert_kmeans_quality(laps, actual.cluster)
    np.testing.assert_allclose(
        actual[["centre1", "centre2"]], centroids[actual.cluster], rtol=0, atol=0.01
    )

    scores = brute_force.silhouette_scores(laps[PLANE].to_numpy(), actual.cluster)
    by_cluster = laps.assign(silhouette=scores).groupby(actual.cluster)
    expected = by_cluster.driver.agg(n_laps="size", n_drivers="nunique").join(
        by_cluster[["silhouette", *EIGHT]].mean()
    )
    assert_same_rows(
        study.kmeans_cluster_report(spark, folder),
        expected.reset_index(),
        tolerance=0.005,
    )


def test_similar_laps(spark, folder, laps):
    actual = to_sorted_pandas(
        study.approx_similar_laps(spark, folder), "lap_id", "neighbour_rank"
    )
    distances = brute_force.distance_matrix(
        laps[EIGHT].to_numpy(), laps[EIGHT].to_numpy()
    )
    lap_idx, neighbour_idx = (
        np.searchsorted(laps.lap_id, ids)
        for ids in (actual.lap_id, actual.neighbour_lap_id)
    )
    assert lap_idx.tolist() == np.repeat(np.arange(len(laps)), 5).tolist()
    assert (lap_idx != neighbour_idx).all()
    np.testing.assert_allclose(
        actual.distance, distances[lap_idx, neighbour_idx], rtol=0, atol=1e-9
    )
    assert (
        distances[lap_idx, neighbour_idx] <= np.sort(distances, axis=1)[lap_idx, 5]
    ).mean() >= 0.9


def test_stratified_split(spark, folder, laps):
    actual = to_sorted_pandas(study.stratified_split(spark, folder), "lap_id")
    assert actual.lap_id.equals(laps.lap_id)
    assert_stratified(actual)


@pytest.mark.parametrize(
    "query",
    [study.forest_holdout, study.full_forest_holdout],
    ids=lambda query: query.__name__,
)
def test_forest_holdout(spark, folder, query):
    actual = to_sorted_pandas(query(spark, folder), "lap_id")
    np.testing.assert_allclose(actual.accuracy, check_holdout_accuracy(actual))


def test_season_study(spark, folder, laps):
    actual = to_sorted_pandas(study.season_study(spark, folder), "lap_id")
    np.testing.assert_allclose(actual[PLANE], laps[PLANE], rtol=0, atol=1e-9)
    assert actual.density_cluster.tolist() == laps.cluster.tolist()
    assert_kmeans_quality(laps, actual.kmeans_cluster)
    check_holdout_accuracy(actual)
    for method in ("density", "kmeans"):
        exact_silhouette = brute_force.silhouette_scores(
            laps[PLANE].to_numpy(), actual[f"{method}_cluster"]
        ).mean()
        np.testing.assert_allclose(
            actual[f"{method}_silhouette"], exact_silhouette, rtol=0, atol=0.005
        )


def test_season_study_on_race_averages(spark, folder):
    laps = run_sql(
        f"SELECT * FROM ({profiles_sql.CLEAN_AIR_LAPS}) WHERE season = 2025", folder
    ).to_pandas()
    by_race = (
        laps.dropna(subset=EIGHT)
        .groupby(["race_id", "driver"])[EIGHT]
        .mean()
        .groupby("race_id")
    )
    expected = (
        by_race.transform(lambda values: (values - values.mean()) / values.std())
        .dropna()
        .reset_index()
    )
    expected[PLANE] = brute_force.pca_scores(expected[EIGHT].to_numpy(), components=2)
    actual = to_sorted_pandas(
        study.season_study_on_averages(spark, folder), "race_id", "driver"
    )
    assert_same_rows(
        actual[["race_id", "driver", *PLANE]], expected[["race_id", "driver", *PLANE]]
    )
    assert (
        actual.density_cluster.tolist()
        == brute_force.leaf_clusters(
            expected[PLANE].to_numpy(), 60, 30
        ).cluster.tolist()
    )
    lap_counts = laps.dropna(subset=EIGHT).groupby(["race_id", "driver"]).size()
    assert (
        actual.n_laps.tolist()
        == lap_counts[list(zip(actual.race_id, actual.driver))].tolist()
    )
    assert_kmeans_quality(expected, actual.kmeans_cluster)
    check_holdout_accuracy(actual)


def test_saved_study_labels_all_seasons(spark, folder, every_season, laps):
    actual = to_sorted_pandas(study.study_bundle_reuse(spark, folder), "lap_id")
    np.testing.assert_allclose(actual[PLANE], every_season[PLANE], rtol=0, atol=1e-9)
    centroids = actual.groupby("cluster")[["centre1", "centre2"]].first().to_numpy()
    assert (
        actual.cluster
        == brute_force.distance_matrix(actual[PLANE].to_numpy(), centroids).argmin(
            axis=1
        )
    ).all()
    assert_kmeans_quality(laps, actual.cluster[actual.season == 2025])
    assert set(actual.predicted_driver) <= set(laps.driver)


def assert_quantiles(actual, readings, key_cols, count_col, percentiles):
    groups = readings.groupby(key_cols).reading
    actual = to_sorted_pandas(actual, *key_cols)
    assert actual[count_col].tolist() == groups.size().tolist()
    for (_, group), (_, row) in zip(groups, actual.iterrows()):
        for percentile in percentiles:
            ranks = 1 + np.flatnonzero(np.sort(group) == row[f"p{percentile:02d}"])
            assert (
                np.abs(ranks - percentile / 100 * len(group)).min()
                <= 0.01 * len(group) + 1
            )


def test_feature_quantiles(spark, folder):
    sql = f"""
        SELECT season, driver, feature, reading FROM ({profiles_sql.CLEAN_AIR_LAPS} AND season IS NOT NULL)
        UNPIVOT (reading FOR feature IN ({profiles_sql.EIGHT}))
    """
    actual = profiles.approx_feature_quantiles(spark, folder)
    readings = run_sql(sql, folder).to_pandas()
    assert_quantiles(
        actual, readings, ["season", "driver", "feature"], "n_values", (10, 50, 90)
    )


def test_gap_quantiles(spark, folder):
    sql = f"""
        SELECT race_id, gap_ahead AS reading FROM ({telemetry_sql.CLEAN_SAMPLES})
        WHERE gap_ahead IS NOT NULL AND car_ahead IS NOT NULL
    """
    actual = telemetry.approx_gap_quantiles(spark, folder)
    readings = run_sql(sql, folder).to_pandas()
    assert_quantiles(actual, readings, ["race_id"], "n_samples", (5, 50, 95))
    assert (
        to_sorted_pandas(actual, "race_id").n_close.tolist()
        == (readings.reading < 1).groupby(readings.race_id).sum().tolist()
    )
