"""Per-race style models: scaling, PCA and density clustering fitted separately for each race."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.columns import NOISE_LABEL, STYLE_FEATURES
from lapflow.defaults import STYLE_VARIANCE
from lapflow.ml.density import (
    LEAVES,
    DensityParams,
    cluster_small_set,
    density_clusters,
)
from lapflow.ml.projection import Components, Projection
from lapflow.ml.tasks import to_matrix
from lapflow.operators.joins import join_summary, keep_races
from lapflow.operators.ranking import rank_globally, rank_within_group
from lapflow.runtime import materialize, spool

MAX_LAPS_PER_TASK = 50_000
LABELLED_COLUMNS = ["lap_id", "race_id", "driver", "cluster"]


def cluster_each_race(
    laps: DataFrame,
    features: Sequence[str] = STYLE_FEATURES,
    components: Components = STYLE_VARIANCE,
    params: DensityParams = DensityParams(),
    max_laps_in_one_task: int = MAX_LAPS_PER_TASK,
) -> DataFrame:
    """Assign each lap a leaf ``cluster`` within its race. A race's clusters are numbered by their smallest ``lap_id``.

    Laps are counted per race first. Races within ``max_laps_in_one_task`` are each fitted in a single task and need
    one shuffle in total. Larger races share one run of the distributed algorithm, which gives the same result.
    """
    if params.selection != LEAVES:
        raise ValueError(
            f"races are clustered by their leaves, not by selection {params.selection!r}"
        )
    features = list(features)
    laps = materialize(laps.select(*LABELLED_COLUMNS[:-1], *features))
    large_races = spool(
        laps.groupBy("race_id").count().filter(F.col("count") > max_laps_in_one_task)
    )

    def cluster_race(race: pa.Table) -> pa.Table:
        race = race.sort_by("lap_id")
        values = np.column_stack([race[name] for name in features])
        # Subtract the first row so a constant feature centres to exactly 0; its raw mean would have rounding error.
        offsets = values - values[0]
        centred = offsets - offsets.mean(axis=0)
        model = Projection.from_moments(
            features, values.mean(axis=0), centred.T @ centred / len(values), components
        )
        positions = (
            (centred / model.deviations)[:, None] * model.loadings[: model.n_kept]
        ).sum(axis=2)
        return race.append_column(
            "cluster", [cluster_small_set(positions, params)]
        ).select(LABELLED_COLUMNS)

    small_races = join_summary(laps, large_races, "race_id", "left_anti").groupBy(
        "race_id"
    )
    labelled = small_races.applyInArrow(
        cluster_race, "lap_id bigint, race_id bigint, driver string, cluster int"
    )
    if large_races.isEmpty():
        return labelled
    return labelled.union(
        _cluster_races_jointly(
            _project_per_race(keep_races(laps, large_races), features, components),
            params,
        )
    )


def _project_per_race(
    laps: DataFrame, features: list[str], components: Components
) -> DataFrame:
    """Add ``position``, the per-race PCA scores with 0 for dropped components, and ``rank``, the race's index."""
    axes = range(len(features))

    @F.arrow_udf("array<array<double>>")
    def compute_weights(means: pa.Array, covariances: pa.Array) -> pa.Array:
        def fit_race(mean: np.ndarray, covariance: np.ndarray) -> list:
            model = Projection.from_moments(
                features, mean, covariance.reshape(len(mean), -1), components
            )
            return (
                np.divide(model.loadings, model.deviations)
                * (np.c_[axes] < model.n_kept)
            ).tolist()

        return pa.array(list(map(fit_race, to_matrix(means), to_matrix(covariances))))

    moments = laps.groupBy("race_id").agg(
        F.array(*map(F.avg, features)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a, b in product(features, features))).alias(
            "covariances"
        ),
    )
    models = moments.select(
        "race_id", "means", compute_weights("means", "covariances").alias("weights")
    )
    models, _ = rank_globally(models, ["race_id"])
    scores = (
        " + ".join(f"weights[{i}][{j}] * (`{features[j]}` - means[{j}])" for j in axes)
        for i in axes
    )
    position = f"array({', '.join(scores)}) AS position"
    return materialize(
        join_summary(laps, models, "race_id").selectExpr(
            *LABELLED_COLUMNS[:-1], "rank", position
        )
    )


def _cluster_races_jointly(points: DataFrame, params: DensityParams) -> DataFrame:
    """Cluster all races in one run, offsetting them along an extra axis by more than any within-race distance.

    Distances within a race are unchanged. A cluster that only merges with other races has no sibling in its own
    race, so it is labelled as noise.
    """
    l1_norm = F.aggregate("position", F.lit(0.0), lambda acc, score: acc + F.abs(score))
    diameter_bound = 2 * points.agg(F.max(l1_norm)).first()[0] + 1
    offset_points = points.withColumn(
        "position", F.array_append("position", F.col("rank") * (2 * diameter_bound))
    )
    clustered = density_clusters(offset_points, ["lap_id"], params)
    global_cluster = F.when(F.col("ends_at") < diameter_bound, F.col("cluster")).alias(
        "shared"
    )
    clustered = materialize(clustered.select(*LABELLED_COLUMNS[:-1], global_cluster))
    cluster_ranks = rank_within_group(
        clustered.select("race_id", "shared").dropna().distinct(), "race_id", ["shared"]
    )
    ranked = join_summary(clustered, cluster_ranks, ["race_id", "shared"], "left")
    return ranked.withColumn(
        "cluster", F.coalesce(F.col("rank").cast("int"), F.lit(NOISE_LABEL))
    ).select(*LABELLED_COLUMNS)
