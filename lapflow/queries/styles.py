"""Driving style queries on a season's race profiles: PCA, clustering, classification and model persistence.

"Unseen" profiles are those outside the training season. They are projected and scored without refitting.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, STYLE_FEATURES
from lapflow.defaults import SEASON, STYLE_VARIANCE
from lapflow.ml import validation
from lapflow.ml.classifiers import explode_candidates
from lapflow.ml.density import (
    EXCESS_OF_MASS,
    LEAVES,
    SELECTION_METHODS,
    DensityParams,
    clusters_by_selection,
)
from lapflow.ml.manifold import with_layout
from lapflow.ml.projection import Components, Projection
from lapflow.ml.race_models import cluster_each_race
from lapflow.ml.spatial import METRICS
from lapflow.ml.style_model import StyleModel, StyleSettings, cross_validate
from lapflow.operators import features, profiles, reports
from lapflow.operators.joins import races_in, with_exists_flag
from lapflow.operators.laps import green_laps
from lapflow.plans import ingest, training
from lapflow.queries.warehouse import create_empty_warehouse
from lapflow.runtime import materialize, run_concurrently, scratch_path
from lapflow.sources.exports import Exports
from lapflow.sources.warehouse import Stored

CLUSTERING_SETTINGS = StyleSettings(classifier=None)
KNN_SETTINGS = StyleSettings(density=None, classifier="knn")
FOREST_SETTINGS = StyleSettings(density=None, classifier="forest")
ROUNDTRIP_COLUMNS = {
    "cluster": "cluster",
    "driver": "predicted_driver",
    "probability": "probability",
}


def standard_scale(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Standardise all profiles using the training season's means and standard deviations."""
    profiles_df = _load_profiles_with_training_flag(spark, folder, season)
    scaler = Projection.fit(profiles_df.filter("is_training"), STYLE_FEATURES)
    return scaler.standardise(profiles_df).select(
        *CAR_KEY, "is_training", *STYLE_FEATURES
    )


def pca_variance_projection(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return each profile's scores on the fewest principal components that explain more than 95% of the variance."""
    scores = _project_profiles(spark, folder, season).select(
        *CAR_KEY, F.posexplode("position")
    )
    return scores.selectExpr(*CAR_KEY, "pos + 1 AS component", "col AS score")


def pca_loadings(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Return the feature loadings and explained variance ratio of each principal component."""
    return Projection.fit(
        _load_profiles(spark, folder, season), STYLE_FEATURES
    ).describe(spark)


def density_clusters(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Group profiles into driving styles using the leaf clusters of a density hierarchy; label outliers as noise."""
    return _fit_model(spark, folder, season, CLUSTERING_SETTINGS).anchors.select(
        *CAR_KEY, "core_distance", "cluster"
    )


def style_model_density_settings(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Each profile's leaf cluster beside its most stable cluster, by Euclidean and by Manhattan distance."""
    points = _project_profiles(spark, folder, season)

    def cluster_with_metric(metric: str) -> DataFrame:
        clusters_by_method = clusters_by_selection(
            points, CAR_KEY, SELECTION_METHODS, DensityParams(metric=metric)
        )
        leaf_clusters = clusters_by_method[LEAVES].selectExpr(
            *CAR_KEY, "core_distance", "cluster AS leaf_cluster"
        )
        stable_clusters = clusters_by_method[EXCESS_OF_MASS].selectExpr(
            *CAR_KEY, "cluster AS stable_cluster"
        )
        return leaf_clusters.join(stable_clusters, CAR_KEY).select(
            F.lit(metric).alias("metric"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(cluster_with_metric, metric) for metric in METRICS)
        ),
    )


def projection_table(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return the style scatter plot data: two principal components and a plot group for each profile."""
    return training.build_projection_table(
        _fit_model(spark, folder, season, CLUSTERING_SETTINGS)
    )


def style_manifold_layout(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Compute a neighbourhood-preserving 2D embedding of the standardised profiles, with a plot group for each."""
    points = _project_profiles(spark, folder, season, components=None)
    embedding, plot_groups = run_concurrently(
        spark,
        lambda: with_layout(points.select(*CAR_KEY, "position"), CAR_KEY),
        lambda: training.build_projection_table(
            StyleModel.fit(points, CAR_KEY, CLUSTERING_SETTINGS)
        ),
    )
    return embedding.join(plot_groups, CAR_KEY).select(
        *CAR_KEY, "layout_x", "layout_y", "cluster", "plot_group"
    )


def single_race_style_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the laps of each stored race independently, fitting scaling and PCA per race."""
    return cluster_each_race(profiles.feature_matrix(Stored.parquet(spark, folder)))


def density_predict(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Predict the style cluster and membership strength of each unseen profile."""
    model, unseen = _split_and_fit(spark, folder, season, CLUSTERING_SETTINGS)
    return model.predict_cluster(unseen, CAR_KEY).select(
        *CAR_KEY, "cluster", "strength"
    )


def knn_driver_probabilities(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return the k-NN probability (vote share) of each known driver for each unseen profile."""
    model, unseen = _split_and_fit(spark, folder, season, KNN_SETTINGS)
    return model.driver_probabilities(unseen, CAR_KEY)


def forest_driver_probabilities(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return the random forest probability of each known driver for each unseen profile."""
    model, unseen = _split_and_fit(spark, folder, season, FOREST_SETTINGS)
    return model.driver_probabilities(unseen, CAR_KEY)


def knn_cross_validation(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return each profile's out-of-fold k-NN driver prediction and the overall accuracy."""
    return _with_accuracy(
        cross_validate(_project_profiles(spark, folder, season), CAR_KEY, KNN_SETTINGS)
    )


def forest_cross_validation(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return each profile's out-of-fold random forest driver prediction and the overall accuracy."""
    return _with_accuracy(
        cross_validate(
            _project_profiles(spark, folder, season), CAR_KEY, FOREST_SETTINGS
        )
    )


def driver_confusion_counts(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return the confusion matrix counts of the cross-validated k-NN driver classifier."""
    predictions = cross_validate(
        _project_profiles(spark, folder, season), CAR_KEY, KNN_SETTINGS
    )
    return validation.confusion_counts(predictions).withColumnRenamed(
        "n_rows", "n_profiles"
    )


def driver_class_report(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return precision, recall and F-score of the cross-validated k-NN classifier, per driver and overall."""
    return validation.classification_report(
        cross_validate(_project_profiles(spark, folder, season), CAR_KEY, KNN_SETTINGS)
    )


def feature_importance(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Rank the five style features by their importance in the random forest driver classifier."""
    return _fit_model(spark, folder, season, FOREST_SETTINGS).feature_importance()


def new_race_driver_identification(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Predict each car's driver from raw telemetry for races that are exported but not yet stored."""
    exports, stored = Exports.parquet(spark, folder), Stored.parquet(spark, folder)
    exports = exports.of_races(
        races_in(
            exports.laps.select("race_id").subtract(stored.races.select("race_id"))
        )
    )
    new_laps = green_laps(exports.laps)
    model, new_profiles = run_concurrently(
        spark,
        lambda: StyleModel.fit(
            profiles.race_profiles(stored, season=season), CAR_KEY, KNN_SETTINGS
        ),
        lambda: materialize(
            features.clean_air_profiles(new_laps, exports.telemetry, exports.markers)
        ),
    )
    predictions = model.predict_driver(new_profiles, CAR_KEY).select(
        *CAR_KEY, "n_laps", "predicted_driver", "probability"
    )
    return with_exists_flag(predictions, "is_known", model.anchors, "driver").select(
        *predictions.columns, "is_known"
    )


def style_model_train(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Train and save the season's random forest model. Return its training rows with predictions and CV accuracy."""
    output_dir = scratch_path(spark, "styles")
    training.train_style_model(
        Stored.parquet(spark, folder), season, output_dir, averages=True
    )
    saved_model = StyleModel.load(spark, f"{output_dir}/model")
    return saved_model.predict_driver(saved_model.training_rows, CAR_KEY).select(
        *CAR_KEY,
        *STYLE_FEATURES,
        "cluster",
        "predicted_driver",
        F.lit(saved_model.cv_accuracy).alias("cv_accuracy"),
    )


def lap_style_model_train(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Train and save a k-NN model on individual laps. Return its training rows with predictions."""
    training_df, key_cols = training.training_rows(
        Stored.parquet(spark, folder), season, STYLE_FEATURES, averages=False
    )
    saved_model = save_and_reload(StyleModel.fit(training_df, key_cols))
    predictions = saved_model.predict_driver(saved_model.training_rows, key_cols)
    return predictions.select("lap_id", *CAR_KEY, "cluster", "predicted_driver")


def style_model_diagnostics(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Write diagnostics for the season's model and return the saved per-driver scores."""
    model = _fit_model(spark, folder, season, training.SEASON_MODEL_SETTINGS)
    scores = training.write_diagnostics(model, scratch_path(spark, "styles")).table(
        "driver_scores.csv"
    )
    return scores.select(
        "driver",
        "support",
        "n_noise",
        "n_predicted",
        "n_correct",
        *validation.METRIC_COLUMNS,
    )


def style_model_scoring(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Score unseen profiles with a saved model, falling back to a k-NN driver prediction when no cluster matches."""
    model, unseen = _split_and_fit(spark, folder, season, StyleSettings())
    return (
        save_and_reload(model).score(unseen, CAR_KEY).drop(*STYLE_FEATURES, "chances")
    )


def style_precedents(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Look up the four nearest training profiles used to score each unseen profile in a saved model's index."""
    model, unseen = _split_and_fit(spark, folder, season, StyleSettings())
    neighbours = save_and_reload(model).precedents(unseen, CAR_KEY)
    neighbour_cols = (f"neighbour_{name}" for name in (*CAR_KEY, "cluster"))
    return neighbours.select(*CAR_KEY, "neighbour_rank", "distance", *neighbour_cols)


def fallback_driver_probabilities(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return each known driver's probability for unseen profiles that match no cluster, in a single scoring pass."""
    model, unseen = _split_and_fit(spark, folder, season, StyleSettings())
    fallback_df = (
        model.score(unseen, CAR_KEY).filter("used_fallback").select(*CAR_KEY, "chances")
    )
    return explode_candidates(fallback_df, model.anchors.select("driver"))


def style_fallback_probabilities(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Score unseen profiles with a saved random forest model, listing driver probabilities when no cluster matches."""
    model, unseen = _split_and_fit(
        spark, folder, season, StyleSettings(classifier="forest")
    )
    probability_exprs = (
        "map_keys(chances) AS candidates",
        "map_values(chances) AS probabilities",
    )
    scored = save_and_reload(model).score(unseen, CAR_KEY)
    return scored.selectExpr(
        *CAR_KEY,
        "cluster",
        "strength",
        "used_fallback",
        *probability_exprs,
        "likely_driver",
    )


def model_roundtrip(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Score all profiles before and after saving and reloading the model, to show that the predictions match."""
    profiles_df = _load_profiles_with_training_flag(spark, folder, season)
    fitted_model = StyleModel.fit(
        profiles_df.filter("is_training"), CAR_KEY, training.SEASON_MODEL_SETTINGS
    )
    saved_model = save_and_reload(fitted_model)

    def predict(model: StyleModel, suffix: str) -> DataFrame:
        predictions = model.predict_driver(
            model.predict_cluster(profiles_df, CAR_KEY), CAR_KEY
        )
        return predictions.selectExpr(
            *CAR_KEY,
            *(
                f"{column} AS {name}_{suffix}"
                for name, column in ROUNDTRIP_COLUMNS.items()
            ),
        )

    before_df, after_df = run_concurrently(
        spark,
        lambda: predict(fitted_model, "before"),
        lambda: predict(saved_model, "after"),
    )
    comparison_cols = (
        f"{name}_{suffix}"
        for name in ROUNDTRIP_COLUMNS
        for suffix in ("before", "after")
    )
    return (
        before_df.join(after_df, CAR_KEY)
        .join(
            saved_model.training_rows.selectExpr(
                *CAR_KEY, "cluster AS training_cluster"
            ),
            CAR_KEY,
            "left",
        )
        .select(*CAR_KEY, "training_cluster", *comparison_cols)
    )


def report_export(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Write the three cluster reports as wide-format CSV files, then read them back and return their cells."""
    training_df = _fit_model(spark, folder, season, CLUSTERING_SETTINGS).training_rows
    bundle = training.write_cluster_reports(
        training_df, STYLE_FEATURES, scratch_path(spark, "reports")
    )
    summary, counts, shares = (
        bundle.grid(f"{name}.csv").cells().select(F.lit(name).alias("report"), "*")
        for name in reports.REPORT_NAMES
    )
    return summary.union(counts).union(shares)


def telemetry_to_styles(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Backfill a new warehouse from a season's raw exports, fit and save a model, and return its clustered profiles."""
    warehouse = create_empty_warehouse(spark)
    ingest.backfill_season(warehouse, Exports.parquet(spark, folder), season)
    model = StyleModel.fit(
        profiles.race_profiles(warehouse.stored()), CAR_KEY, CLUSTERING_SETTINGS
    )
    return save_and_reload(model).training_rows.select(
        *CAR_KEY, "n_laps", *STYLE_FEATURES, "cluster"
    )


def save_and_reload(model: StyleModel) -> StyleModel:
    """Save the model to a new folder in the session's shared scratch space and return the reloaded copy."""
    spark = model.anchors.sparkSession
    model_path = scratch_path(spark, "model")
    model.save(model_path)
    return StyleModel.load(spark, model_path)


def _load_profiles(spark: SparkSession, folder: str, season: int | None) -> DataFrame:
    return profiles.race_profiles(Stored.parquet(spark, folder), season=season)


def _load_profiles_with_training_flag(
    spark: SparkSession, folder: str, season: int
) -> DataFrame:
    return materialize(
        _load_profiles(spark, folder, None).withColumn(
            "is_training", F.col("season").eqNullSafe(season)
        )
    )


def _project_profiles(
    spark: SparkSession,
    folder: str,
    season: int,
    components: Components = STYLE_VARIANCE,
) -> DataFrame:
    profiles_df = materialize(_load_profiles(spark, folder, season))
    return Projection.fit(profiles_df, STYLE_FEATURES, components).place(profiles_df)


def _fit_model(
    spark: SparkSession, folder: str, season: int, settings: StyleSettings
) -> StyleModel:
    return StyleModel.fit(_load_profiles(spark, folder, season), CAR_KEY, settings)


def _split_and_fit(
    spark: SparkSession, folder: str, season: int, settings: StyleSettings
) -> tuple[StyleModel, DataFrame]:
    profiles_df = _load_profiles_with_training_flag(spark, folder, season)
    unseen = profiles_df.filter("NOT is_training").select(*CAR_KEY, *STYLE_FEATURES)
    return StyleModel.fit(profiles_df.filter("is_training"), CAR_KEY, settings), unseen


def _with_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("accuracy", F.lit(validation.accuracy(predictions)))
