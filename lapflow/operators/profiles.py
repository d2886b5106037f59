"""Build model input and driver profiles from the warehouse's lap and feature tables."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapflow.columns import ALL_FEATURES, CAR_KEY, STYLE_FEATURES
from lapflow.errors import SchemaError
from lapflow.functions.numeric import quantile_aggregates
from lapflow.operators.features import car_means
from lapflow.operators.joins import (
    Races,
    join_summary,
    keep_races,
    races_in,
    skip_other_races,
)
from lapflow.operators.ranking import with_prefix_sums
from lapflow.sources.warehouse import Stored

# Means of equal values can differ by floating-point error, which z-scoring would amplify into a style difference.
EQUAL_MEANS_TOLERANCE = 1e-9


def select_races(
    stored: Stored, season: int | None = None, races: Races | None = None
) -> DataFrame:
    """Return the stored races, optionally filtered by ``season`` and ``races``."""
    season_races = (
        stored.races
        if season is None
        else stored.races.filter(F.col("season") == season)
    )
    return season_races if races is None else keep_races(season_races, races)


def race_drivers(stored: Stored, season: int | None = None) -> DataFrame:
    """Return the drivers with stored laps in each race, along with their lap counts."""
    return (
        stored.laps.groupBy("race_id", "driver_id")
        .agg(F.count("*").alias("n_laps"))
        .join(select_races(stored, season), "race_id")
        .join(stored.drivers, "driver_id")
        .select("race_id", "driver_id", "driver", "circuit", "n_laps")
    )


def laps_with_features(
    stored: Stored, season: int | None = None, races: Races | None = None
) -> DataFrame:
    """Inner join stored laps to their season, driver code and features, dropping laps that lack any of the three.

    Bucketed laps are joined to their features before another join shuffles them. Unbucketed laps are filtered first.
    """
    selected_races = select_races(stored, season, races).select("race_id", "season")

    def join_dimensions(laps: DataFrame) -> DataFrame:
        drivers = stored.drivers.select("driver_id", "driver")
        return join_summary(
            join_summary(laps, selected_races, "race_id"), drivers, "driver_id"
        )

    laps, features = stored.laps, stored.features
    if not stored.bucketed:
        return join_dimensions(laps).join(features, "lap_id")
    if season is not None or races is not None:
        laps = skip_other_races(laps, races_in(selected_races))
        # Lap ids increase with each load, so this range filter lets the scan skip features from other loads.
        min_lap_id, max_lap_id = laps.agg(F.min("lap_id"), F.max("lap_id")).first()
        features = features.filter(F.col("lap_id").between(min_lap_id, max_lap_id))
    return join_dimensions(laps.join(features, "lap_id"))


def in_clean_air() -> Column:
    """Test that a stored lap is neither attacking nor defending. Ignores ``clean``, which legacy loads never set."""
    return (F.col("attacking") == 0) & (F.col("defending") == 0)


def feature_matrix(
    stored: Stored,
    features: Sequence[str] = STYLE_FEATURES,
    season: int | None = None,
    races: Races | None = None,
) -> DataFrame:
    """Return clean-air laps with no nulls in ``features``, optionally filtered by ``season`` and ``races``."""
    if unknown := [name for name in features if name not in ALL_FEATURES]:
        raise SchemaError(
            f"unknown features: {', '.join(unknown)}; choose from {', '.join(ALL_FEATURES)}"
        )
    return (
        laps_with_features(stored, season, races)
        .filter(in_clean_air())
        .select("lap_id", "race_id", "season", "driver", *features)
        .dropna(subset=list(features))
    )


def race_profiles(
    stored: Stored,
    features: Sequence[str] = STYLE_FEATURES,
    season: int | None = None,
    races: Races | None = None,
) -> DataFrame:
    """Average the ``feature_matrix`` per race and driver."""
    return car_means(
        feature_matrix(stored, features, season, races),
        tuple(features),
        also_by=("season",),
    )


def season_profiles(
    stored: Stored, features: Sequence[str] = STYLE_FEATURES
) -> DataFrame:
    """Average the race profiles per season and driver, so that races are weighted equally regardless of length."""
    return (
        race_profiles(stored, features)
        .filter(F.col("season").isNotNull())
        .groupBy("season", "driver")
        .agg(
            F.count("*").alias("n_races"),
            F.sum("n_laps").alias("n_laps"),
            *(F.avg(name).alias(name) for name in features),
        )
        .join(stored.drivers, "driver")
        .select("season", "driver", "team_name", "n_races", "n_laps", *features)
    )


def race_zscores(
    laps: DataFrame, features: Sequence[str] = ALL_FEATURES, tolerance: float = 0.0
) -> DataFrame:
    """Replace each feature with its z-score within the race to remove the effect of the circuit.

    Uses the sample standard deviation. A feature that is constant in a race, within ``tolerance``, becomes null.
    The statistics are aggregated and joined back because a window would put all of a race's laps in one task.
    """
    varies = {name: F.min(name) + tolerance < F.max(name) for name in features}
    race_stats = laps.groupBy("race_id").agg(
        *(F.avg(name).alias(f"{name}_mean") for name in features),
        *(
            F.when(varies[name], F.stddev_samp(name)).alias(f"{name}_spread")
            for name in features
        ),
    )
    zscores = {
        name: F.try_divide(F.col(name) - F.col(f"{name}_mean"), f"{name}_spread")
        for name in features
    }
    return (
        join_summary(laps, race_stats, "race_id")
        .withColumns(zscores)
        .select(*laps.columns)
    )


def standardized_clean_air_laps(
    stored: Stored,
    season: int | None = None,
    features: Sequence[str] = ALL_FEATURES,
    averages: bool = False,
) -> DataFrame:
    """Return race z-scores of clean-air laps, or of their ``averages`` per race and driver, dropping null scores."""
    df = (race_profiles if averages else feature_matrix)(stored, features, season)
    return race_zscores(
        df, features, EQUAL_MEANS_TOLERANCE if averages else 0.0
    ).dropna(subset=list(features))


def style_similarity(
    laps: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Return pairwise Euclidean distances between drivers' mean feature vectors per season, ranked nearest first.

    Laps are aggregated to one row per season and driver before the self-join.
    """
    styles = (
        laps.filter(F.col("season").isNotNull())
        .groupBy("season", "driver")
        .agg(F.struct(*(F.avg(name).alias(name) for name in features)).alias("style"))
    )
    other_styles = styles.withColumnsRenamed(
        {"driver": "other_driver", "style": "other_style"}
    )
    squared_diffs = (
        (F.col("style")[name] - F.col("other_style")[name]) ** 2 for name in features
    )
    rank_window = Window.partitionBy("season", "driver").orderBy(
        "distance", "other_driver"
    )
    return (
        styles.join(other_styles, "season")
        .filter(F.col("driver") != F.col("other_driver"))
        .select(
            "season",
            "driver",
            "other_driver",
            F.sqrt(reduce(add, squared_diffs)).alias("distance"),
        )
        .withColumn("similarity_rank", F.row_number().over(rank_window))
    )


def style_drift(
    laps: DataFrame, schedule: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Return each driver's feature means per race minus their means over earlier races of the season.

    ``drift`` is the Euclidean norm of the difference. Races are weighted equally and ordered by scheduled start;
    those without a start time or season are excluded. A driver's first race of a season has null differences.
    """
    styles = car_means(laps.dropna(subset="season"), features, also_by=("season",))
    scheduled = join_summary(
        styles, schedule.select("race_id", "starts_at").dropna(), "race_id"
    )
    scheduled = scheduled.withColumns(
        {"campaign": F.struct("season", "driver"), "races": F.lit(1)}
    )
    cumulative = with_prefix_sums(
        scheduled, ["races", *features], ["starts_at", "race_id"], "campaign"
    )
    deltas = (
        f"{name} - try_divide({name}_before, races_before) AS {name}"
        for name in features
    )
    drift = F.sqrt(reduce(add, (F.col(name) ** 2 for name in features))).alias("drift")
    return cumulative.selectExpr(
        *CAR_KEY, "season", "n_laps", "races_before AS n_earlier", *deltas
    ).select("*", drift)


def traffic_effect(stored: Stored, features: Sequence[str] = ALL_FEATURES) -> DataFrame:
    """Compare each driver's feature means in traffic and in clean air, using only races that have both."""
    in_traffic = (F.col("attacking") == 1) | (F.col("defending") == 1)
    clean_air = in_clean_air()
    race_means = (
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(F.when(in_traffic, F.col(name))).alias("traffic"),
            F.avg(F.when(clean_air, F.col(name))).alias("clean_air"),
        )
        for name in features
    )
    return (
        laps_with_features(stored)
        .groupBy(*CAR_KEY)
        .agg(F.array(*race_means).alias("means"))
        .select("driver", F.inline("means"))
        .dropna()
        .groupBy("driver", "feature")
        .agg(
            F.count("*").alias("n_races"),
            F.avg("traffic").alias("traffic_mean"),
            F.avg("clean_air").alias("clean_mean"),
        )
        .withColumn("difference", F.col("traffic_mean") - F.col("clean_mean"))
    )


def feature_quantiles(
    stored: Stored, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Return the count and approximate p10, p50 and p90 of the clean-air values per season, driver and feature."""
    return (
        laps_with_features(stored)
        .filter(in_clean_air() & F.col("season").isNotNull())
        .unpivot(["season", "driver"], list(features), "feature", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("season", "driver", "feature")
        .agg(
            F.count("*").alias("n_values"), *quantile_aggregates("value", (10, 50, 90))
        )
    )
