"""Driving-style model: feature scaling, PCA, density-based clustering and a driver classifier."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.columns import NOISE_LABEL, STYLE_FEATURES
from lapflow.defaults import STYLE_VARIANCE, ENSEMBLE_SIZE
from lapflow.errors import NotFittedError
from lapflow.functions.arrays import create_literal_df
from lapflow.ml import validation
from lapflow.ml.classifiers import (
    explode_candidates,
    with_prediction,
    with_knn_probabilities,
)
from lapflow.ml.density import (
    FITTED_COLUMNS,
    DensityParams,
    density_clusters,
    with_predicted_cluster,
)
from lapflow.ml.forest import DriverForest, ForestParams
from lapflow.ml.neighbours import PointIndex, TaskSizes, limit_duplicates
from lapflow.ml.projection import Components, Projection
from lapflow.ml.spatial import EUCLIDEAN
from lapflow.runtime import materialize, run_concurrently
from lapflow.sources.bundles import Bundle, save_bundle
from lapflow.sources.schemas import require_columns

CLASSIFIERS = ("knn", "forest", None)
MODEL_KIND = "style model"


@dataclass(frozen=True)
class StyleSettings:
    """Training configuration. Set ``density`` or ``classifier`` to ``None`` to skip that stage.

    If ``validate`` is true, the classifier is also cross-validated.
    """

    features: Sequence[str] = STYLE_FEATURES
    components: Components = STYLE_VARIANCE
    density: DensityParams | None = DensityParams()
    classifier: str | None = "knn"
    forest: ForestParams = ForestParams()
    voters: int = ENSEMBLE_SIZE
    validate: bool = False
    sizes: TaskSizes = TaskSizes()

    def __post_init__(self):
        if self.classifier not in CLASSIFIERS:
            raise ValueError(
                f"classifier must be one of {CLASSIFIERS}, not {self.classifier!r}"
            )


@dataclass(frozen=True)
class StyleModel:
    """A fitted style model. Training points stay distributed in ``anchors`` and are searched via ``index`` to score.

    ``training_rows`` holds the training data with its features, ``position`` and cluster. A cross-validated
    model also has ``out_of_fold`` predictions and their ``cv_accuracy``.
    """

    settings: StyleSettings
    key: list[str]
    projection: Projection
    n_drivers: int
    anchors: DataFrame = field(repr=False)
    training_rows: DataFrame | None = field(repr=False)
    forest: DriverForest | None = None
    cv_accuracy: float | None = None
    out_of_fold: DataFrame | None = field(default=None, repr=False)
    saved_index: PointIndex | None = field(default=None, repr=False)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: Sequence[str],
        settings: StyleSettings = StyleSettings(),
    ) -> "StyleModel":
        """Fit on rows with no missing features. Requires a unique ``key`` and, for classification, a ``driver``."""
        label_cols = ["driver"] if settings.classifier else []
        require_columns(
            df.columns, [*key, *settings.features, *label_cols], "the training table"
        )
        df = materialize(df.dropna(subset=list(settings.features)))
        projection = Projection.fit(df, settings.features, settings.components)
        points = projection.place(df)
        labelled, n_drivers, forest, out_of_fold = run_concurrently(
            df.sparkSession,
            lambda: (
                materialize(density_clusters(points, key, settings.density))
                if settings.density
                else points
            ),
            lambda: (
                df.select("driver").distinct().count() if settings.classifier else 0
            ),
            lambda: (
                DriverForest.fit(points, key, settings.forest)
                if settings.classifier == "forest"
                else None
            ),
            lambda: (
                cross_validate(points, key, settings)
                if settings.classifier and settings.validate
                else None
            ),
        )
        anchor_cols = (
            name
            for name in labelled.columns
            if name in (*key, "driver", "position", *FITTED_COLUMNS)
        )
        anchors = labelled.select(*anchor_cols)
        cv_accuracy = None if out_of_fold is None else validation.accuracy(out_of_fold)
        return cls(
            settings,
            list(key),
            projection,
            n_drivers,
            anchors,
            labelled,
            forest,
            cv_accuracy,
            out_of_fold,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StyleModel":
        """Load the latest model saved in ``folder`` without refitting or rebuilding the index."""
        bundle = Bundle(spark, folder, MODEL_KIND)
        metadata = bundle.values
        settings = bundle.values["settings"]
        param_types = {
            "density": DensityParams,
            "forest": ForestParams,
            "sizes": TaskSizes,
        }
        params = {
            name: settings[name] and param_type(**settings[name])
            for name, param_type in param_types.items()
        }
        return cls(
            StyleSettings(**settings | params),
            metadata["key"],
            Projection(**metadata["projection"]),
            metadata["n_drivers"],
            bundle.table("anchors"),
            bundle.table("training_rows") if "training_rows" in bundle else None,
            (
                DriverForest.load(spark, bundle.path("forest"), metadata["drivers"])
                if "forest" in bundle
                else None
            ),
            metadata["cv_accuracy"],
            bundle.table("out_of_fold") if "out_of_fold" in bundle else None,
            PointIndex.load(spark, bundle.path("index")),
        )

    def save(self, folder: str, with_training_rows: bool = True) -> None:
        """Save the model to ``folder`` atomically. Readers see the previous version until the write completes."""
        metadata = {
            "settings": asdict(self.settings),
            "key": self.key,
            "projection": asdict(self.projection),
            "n_drivers": self.n_drivers,
            "drivers": self.forest and self.forest.drivers,
            "cv_accuracy": self.cv_accuracy,
        }
        tables = {"anchors": self.anchors}
        if with_training_rows:
            optional_tables = {
                "training_rows": self.training_rows,
                "out_of_fold": self.out_of_fold,
            }
            tables |= {
                name: df for name, df in optional_tables.items() if df is not None
            }
        writers = {"index": lambda path: self.index.save(path)} | (
            {"forest": self.forest.save} if self.forest else {}
        )
        save_bundle(
            self.anchors.sparkSession, folder, MODEL_KIND, metadata, tables, writers
        )

    @cached_property
    def index(self) -> PointIndex:
        """Spatial index of ``anchors``, with duplicate positions capped at the number a search can return."""
        if self.saved_index:
            return self.saved_index
        return PointIndex.build(
            limit_duplicates(self.anchors, self.key, self._n_neighbours),
            self.settings.sizes,
        )

    def precedents(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Explain each row's scores by returning its nearest training rows, as many as scoring uses.

        The result has one row per key and 1-based ``neighbour_rank``, with the ``distance`` and the neighbour's key
        and attributes, prefixed with ``neighbour_``. Ties are broken by the smaller key.
        """
        metric = self.settings.density.metric if self.settings.density else EUCLIDEAN
        knn_df = self._with_neighbours(df, key, self._n_neighbours, metric).select(
            *key, F.posexplode("neighbours")
        )
        neighbour_exprs = (
            f"col.{name} AS neighbour_{name}"
            for name in self.anchors.drop("position").columns
        )
        return knn_df.selectExpr(
            *key, "pos + 1 AS neighbour_rank", "col.distance", *neighbour_exprs
        )

    def predict_cluster(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the predicted ``cluster`` and membership ``strength`` (0 to 1). ``key`` must be unique."""
        self._require(self.settings.density, "density clusters")
        knn_df = self._with_neighbours(
            df, key, self.settings.density.n_candidates, self.settings.density.metric
        )
        return with_predicted_cluster(knn_df, self.settings.density).select(
            *df.columns, "cluster", "strength"
        )

    def predict_driver(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the classifier's ``predicted_driver`` and that driver's ``probability``."""
        return with_prediction(self._with_chances(df, key)).select(
            *df.columns, "predicted_driver", "probability"
        )

    def driver_probabilities(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per key and known driver (``candidate``), with ``probability`` and ``is_predicted``."""
        return explode_candidates(
            self._with_chances(df, key).select(*key, "chances"),
            self.anchors.select("driver"),
        )

    def score(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Predict clusters as in ``predict_cluster``, falling back to the classifier for rows that match no cluster.

        Fallback rows have ``used_fallback`` set, a ``likely_driver``, that driver's ``probability``, and ``chances``,
        a map of the non-zero probabilities by driver.
        """
        self._require(self.settings.density, "density clusters")
        density = self.settings.density
        knn_df = self._with_neighbours(df, key, self._n_neighbours, density.metric)
        scored = with_predicted_cluster(knn_df, density)
        if self.settings.classifier is None:
            scored = scored.withColumn(
                "chances", F.lit(None).cast("map<string, double>")
            )
        elif self.forest:
            scored = self.forest.with_chances(scored)
        elif density.metric == EUCLIDEAN:
            scored = with_knn_probabilities(scored, self._n_voters)
        else:
            scored = self._with_chances(scored.drop("position", "neighbours"), key)
        use_fallback = (
            (F.col("cluster") == NOISE_LABEL) | (F.col("strength") == 0)
        ) & F.lit(self.n_drivers > 0)
        return with_prediction(scored).select(
            *df.columns,
            "cluster",
            "strength",
            use_fallback.alias("used_fallback"),
            F.when(use_fallback, F.col("predicted_driver")).alias("likely_driver"),
            F.when(use_fallback, F.col("probability")).alias("probability"),
            F.when(use_fallback, F.col("chances")).alias("chances"),
        )

    def feature_importance(self) -> DataFrame:
        """Rank features by the forest's component importances, weighted by each feature's absolute loadings."""
        self._require(self.forest, "a forest")
        weights = self.forest.component_importances()
        rows = []
        for name, *loadings in zip(
            self.projection.features, *self.projection.loadings[: len(weights)]
        ):
            abs_loadings = [abs(loading) for loading in loadings]
            importance = sum(
                abs_loading * weight
                for abs_loading, weight in zip(abs_loadings, weights)
            )
            rows.append(
                {
                    "feature": name,
                    "abs_loadings": abs_loadings,
                    "importance": importance,
                }
            )
        rows.sort(key=lambda row: (-row["importance"], row["feature"]))
        return create_literal_df(
            self.anchors.sparkSession,
            [
                row | {"component_importances": weights, "importance_rank": rank}
                for rank, row in enumerate(rows, 1)
            ],
            "feature: string, abs_loadings: array<double>, component_importances: array<double>, "
            "importance: double, importance_rank: int",
        )

    @property
    def _n_voters(self) -> int:
        return min(self.settings.voters, self.n_drivers)

    @property
    def _n_neighbours(self) -> int:
        return max(
            self.settings.density.n_candidates if self.settings.density else 1,
            self._n_voters,
        )

    def _with_neighbours(
        self, df: DataFrame, key: Sequence[str], k: int, metric: str = EUCLIDEAN
    ) -> DataFrame:
        neighbour_cols = [*self.key, *self.anchors.drop(*self.key, "position").columns]
        return self.index.nearest(
            self._placed(df), key, k, neighbour_cols, metric=metric
        )

    def _with_chances(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        self._require(self.settings.classifier, "a classifier")
        if self.forest:
            return self.forest.with_chances(self._placed(df))
        return with_knn_probabilities(
            self._with_neighbours(df, key, self._n_voters), self._n_voters
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the projected ``position``, dropping rows that cannot be projected because a feature is missing."""
        return self.projection.place(df).dropna(subset=self.projection.features)

    @staticmethod
    def _require(stage: object, name: str) -> None:
        if stage is None:
            raise NotFittedError(f"the style model was fitted without {name}")


def cross_validate(
    points: DataFrame, key: Sequence[str], settings: StyleSettings = StyleSettings()
) -> DataFrame:
    """Return each point's key, ``driver``, ``fold`` and out-of-fold ``predicted_driver``.

    The PCA projection was fitted on all points, so there is some leakage between folds.
    """
    n_drivers = points.select("driver").distinct().count()
    folds_df = validation.with_folds(
        points.select(*dict.fromkeys([*key, "driver"]), "position"), key, n_drivers
    )
    if settings.classifier == "forest":
        return validation.predict_forest_out_of_fold(
            folds_df, key, settings.forest
        ).drop("position")
    return materialize(
        validation.predict_knn_out_of_fold(
            folds_df, key, min(settings.voters, n_drivers)
        ).drop("position")
    )
