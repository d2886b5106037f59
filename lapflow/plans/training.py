"""Train a season's style model from the warehouse and write its reports and diagnostics.

The output folder contains the subfolders ``model``, ``reports`` and, optionally, ``diagnostics``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, NOISE_LABEL
from lapflow.errors import InsufficientDataError, NotFittedError
from lapflow.ml import validation
from lapflow.ml.projection import with_top_two_components
from lapflow.ml.style_model import StyleModel, StyleSettings
from lapflow.operators import profiles, reports
from lapflow.sources.bundles import Bundle, save_bundle
from lapflow.sources.warehouse import Stored

log = logging.getLogger(__name__)

SEASON_MODEL_SETTINGS = StyleSettings(classifier="forest", validate=True)
PREVIEW_LINES = {"cluster_summary.csv": 10, "cluster_assignment.csv": 20}
PREVIEW_COLUMNS = 24


def training_rows(
    stored: Stored, season: int, features: Sequence[str], averages: bool | None = None
) -> tuple[DataFrame, list[str]]:
    """Return a season's race profiles (or individual laps, if ``averages`` is False) and their key columns.

    By default, laps are averaged unless the season has only one race, which yields too few profiles to cluster.
    """
    n_races = len(profiles.select_races(stored, season).take(2))
    if n_races == 0:
        raise InsufficientDataError(f"the warehouse has no races of season {season}")
    if averages or (averages is None and n_races > 1):
        return profiles.race_profiles(stored, features, season), CAR_KEY
    return profiles.feature_matrix(stored, features, season), ["lap_id"]


def train_style_model(
    stored: Stored,
    season: int,
    output_dir: str,
    averages: bool | None = None,
    settings: StyleSettings = SEASON_MODEL_SETTINGS,
) -> StyleModel:
    """Fit the season's model, save it and its cluster reports under ``output_dir``, and log report previews."""
    model = StyleModel.fit(
        *training_rows(stored, season, settings.features, averages), settings
    )
    model.save(f"{output_dir}/model")
    log.info(
        "saved the model of season %d; cross-validated accuracy: %s",
        season,
        model.cv_accuracy,
    )
    if settings.density:
        bundle = write_cluster_reports(
            model.training_rows, settings.features, f"{output_dir}/reports"
        )
        for name, n_lines in PREVIEW_LINES.items():
            preview = bundle.grid(name).head(n_lines)
            log.info(
                "%s\n%s",
                bundle.path(name),
                preview.to_string(index=False, max_cols=PREVIEW_COLUMNS),
            )
    return model


def write_cluster_reports(
    clustered_df: DataFrame, features: Sequence[str], folder: str
) -> Bundle:
    """Write the three cluster reports as CSV, overwriting any existing reports in ``folder``."""
    tables = {
        f"{name}.csv": report
        for name, report in reports.cluster_reports(clustered_df, features).items()
    }
    return save_bundle(
        clustered_df.sparkSession, folder, "set of cluster reports", {}, tables
    )


def build_projection_table(model: StyleModel) -> DataFrame:
    """Build the style scatter plot data: each training row's first two principal components and plot group."""
    columns = dict.fromkeys([*model.key, "driver", "pc1", "pc2", "cluster"])
    return reports.with_plot_group(
        with_top_two_components(model.anchors).select(*columns)
    )


def write_diagnostics(model: StyleModel, output_dir: str) -> Bundle:
    """Write a validated model's diagnostic tables for plotting, including its projection and confusion counts."""
    if model.out_of_fold is None or model.settings.density is None:
        raise NotFittedError(
            "diagnostics need a model with density clusters and a validated classifier"
        )
    noise_counts = model.anchors.groupBy("driver").agg(
        F.count_if(F.col("cluster") == NOISE_LABEL).alias("n_noise")
    )
    confusion_counts = validation.confusion_counts(model.out_of_fold)
    tables = {
        "projection": build_projection_table(model),
        "driver_cluster_shares.csv": reports.driver_shares(model.anchors).orderBy(
            "driver", "cluster"
        ),
        "confusion_counts.csv": confusion_counts.orderBy(
            "true_driver", "predicted_driver"
        ),
        "class_report.csv": validation.classification_report(model.out_of_fold).orderBy(
            "kind", "label"
        ),
        "driver_scores.csv": noise_counts.join(
            validation.driver_scores(model.out_of_fold), "driver"
        ).orderBy("driver"),
    }
    if model.forest:
        importances = model.feature_importance().orderBy("importance_rank")
        tables["feature_importances.csv"] = importances.select("feature", "importance")
    metrics = {"cv_accuracy": model.cv_accuracy}
    return save_bundle(
        model.anchors.sparkSession,
        f"{output_dir}/diagnostics",
        "set of diagnostics",
        metrics,
        tables,
    )
