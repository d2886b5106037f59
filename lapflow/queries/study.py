"""Queries for the season study and its steps, run on individual clean-air laps z-scored within each race."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.columns import ALL_FEATURES, CAR_KEY
from lapflow.defaults import SEASON
from lapflow.ml import silhouette, validation
from lapflow.ml.density import density_clusters
from lapflow.ml.kmeans import Centres
from lapflow.ml.similarity import find_similar_laps
from lapflow.operators import reports
from lapflow.operators.profiles import standardized_clean_air_laps
from lapflow.plans import study
from lapflow.plans.study import LAP_ID
from lapflow.runtime import materialize, scratch_path
from lapflow.sources.warehouse import Stored

PCA_COLUMNS = ("pc1", "pc2")
SILHOUETTE_COLUMNS = ("density_silhouette", "kmeans_silhouette")
CENTROID_EXPRS = ("centre[0] AS centre1", "centre[1] AS centre2")


def pca_two_components(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Project laps onto their first two principal components."""
    return _project_laps(spark, folder, season).select(*LAP_ID, *CAR_KEY, *PCA_COLUMNS)


def lap_density_clusters(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Group laps into driving styles using density-based clustering with a minimum cluster size of 60."""
    return _cluster_laps(spark, folder, season).select(
        *LAP_ID, "driver", "core_distance", "cluster"
    )


def cluster_summary(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return each density cluster's size and mean z-score for all eight features."""
    return reports.cluster_means(
        _cluster_laps(spark, folder, season), ALL_FEATURES
    ).withColumnRenamed("n_rows", "n_laps")


def driver_cluster_shares(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return each driver's lap count per density cluster and their share of that cluster."""
    laps = materialize(_cluster_laps(spark, folder, season).select("driver", "cluster"))
    return reports.driver_shares(laps).withColumnRenamed("n_rows", "n_laps")


def density_silhouette(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Compute per-cluster and overall silhouette scores for the density clusters. Noise counts as a cluster."""
    laps = materialize(
        _cluster_laps(spark, folder, season).select("position", "cluster")
    )
    cluster_scores = materialize(silhouette.label_silhouettes(laps, "cluster"))
    overall_score = F.lit(silhouette.overall_silhouette(cluster_scores)).cast("double")
    return cluster_scores.withColumnRenamed("n_points", "n_laps").withColumn(
        "overall_silhouette", overall_score
    )


def kmeans_clusters(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Assign each lap to one of seven k-means style clusters and include the cluster centroid."""
    points = _project_laps(spark, folder, season)
    return (
        Centres.fit(points, LAP_ID)
        .label(points)
        .selectExpr(*LAP_ID, "driver", *PCA_COLUMNS, "cluster", *CENTROID_EXPRS)
    )


def kmeans_cluster_report(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return each k-means cluster's size, silhouette score and mean z-score for all eight features."""
    points = _project_laps(spark, folder, season)
    laps = Centres.fit(points, LAP_ID).label(points)
    cluster_stats = reports.cluster_means(laps, ALL_FEATURES).join(
        silhouette.label_silhouettes(laps, "cluster"), "cluster"
    )
    return cluster_stats.selectExpr(
        "cluster", "n_rows AS n_laps", "n_drivers", "silhouette", *ALL_FEATURES
    )


def race_driver_silhouette(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Measure how well drivers' laps separate in each race, as the exact silhouette score with driver as the label."""
    race_scores = silhouette.exact_silhouettes(
        _project_laps(spark, folder, season), "race_id", "driver", "lap_id"
    )
    return race_scores.withColumnsRenamed(
        {"n_points": "n_laps", "n_labels": "n_drivers"}
    )


def approx_similar_laps(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Find each lap's five approximate nearest neighbours across all races and drivers in the season."""
    return find_similar_laps(
        standardized_clean_air_laps(Stored.parquet(spark, folder), season)
    )


def stratified_split(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Flag a reproducible random 25% of laps as the test set, stratified by driver."""
    laps = standardized_clean_air_laps(Stored.parquet(spark, folder), season).select(
        *LAP_ID, "driver"
    )
    return validation.with_test_flag(laps, LAP_ID)


def forest_holdout(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Evaluate a random forest driver classifier on held-out laps."""
    return _evaluate_holdout(
        _project_laps(spark, folder, season), study.StudySettings()
    )


def full_forest_holdout(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Run ``forest_holdout`` with each tree trained on a bootstrap sample of all training laps, with no row limit."""
    uncapped_params = replace(study.StudySettings.forest, rows_per_tree=None)
    return _evaluate_holdout(
        _project_laps(spark, folder, season),
        study.StudySettings(forest=uncapped_params),
    )


def season_study(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Run and save the full study. Return the saved laps with all their labels and both silhouette scores."""
    return _run_and_load_study(spark, folder, season, study.StudySettings())


def season_study_on_averages(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Run ``season_study`` on each driver's race averages, which are less noisy than individual laps."""
    return _run_and_load_study(
        spark, folder, season, study.StudySettings(averages=True)
    )


def study_bundle_reuse(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Save one season's study, then label laps from all seasons using its components, centroids and random forest."""
    stored = Stored.parquet(spark, folder)
    saved_study = study.run_study(
        stored, season, scratch_path(spark, "study"), study.StudySettings(density=None)
    )
    labelled = saved_study.label(standardized_clean_air_laps(stored))
    return labelled.selectExpr(
        *LAP_ID,
        "season",
        "driver",
        *PCA_COLUMNS,
        "cluster",
        *CENTROID_EXPRS,
        "predicted_driver"
    )


def _run_and_load_study(
    spark: SparkSession, folder: str, season: int, settings: study.StudySettings
) -> DataFrame:
    saved_study = study.run_study(
        Stored.parquet(spark, folder), season, scratch_path(spark, "study"), settings
    )
    label_cols = ("density_cluster", "kmeans_cluster", "is_test", "predicted_driver")
    score_cols = (
        F.lit(saved_study.values[name]).cast("double").alias(name)
        for name in SILHOUETTE_COLUMNS
    )
    base_cols = [*CAR_KEY, "n_laps"] if settings.averages else [*LAP_ID, *CAR_KEY]
    return saved_study.table("labelled_laps").select(
        *base_cols, *PCA_COLUMNS, *label_cols, *score_cols
    )


def _project_laps(spark: SparkSession, folder: str, season: int) -> DataFrame:
    points, _ = study.study_points(Stored.parquet(spark, folder), season)
    return points


def _cluster_laps(spark: SparkSession, folder: str, season: int) -> DataFrame:
    return density_clusters(
        _project_laps(spark, folder, season), LAP_ID, study.STUDY_DENSITY
    )


def _evaluate_holdout(points: DataFrame, settings: study.StudySettings) -> DataFrame:
    _, holdout = study.identify_drivers(points, settings)
    laps = study.with_holdout(points.select(*LAP_ID, "driver", *PCA_COLUMNS), holdout)
    return laps.withColumn("accuracy", F.lit(validation.accuracy(holdout)))
