"""Warehouse queries for model input, driver profiles and audits."""

from pyspark.sql import DataFrame, SparkSession

from lapflow.columns import ALL_FEATURES, CAR_KEY
from lapflow.defaults import SEASON
from lapflow.operators import audits, profiles, reports
from lapflow.runtime import materialize
from lapflow.sources.exports import Exports
from lapflow.sources.warehouse import Stored


def race_drivers(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Return the drivers with stored laps in each race of a season."""
    return profiles.race_drivers(Stored.parquet(spark, folder), season)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model input: clean-air laps from all stored races, with all five style features non-null."""
    return profiles.feature_matrix(Stored.parquet(spark, folder))


def driver_race_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average clean-air laps into one style profile per driver and race."""
    return profiles.race_profiles(Stored.parquet(spark, folder))


def driver_season_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average race profiles per driver and season."""
    return profiles.season_profiles(Stored.parquet(spark, folder))


def race_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the eight features of clean-air laps to z-scores within each race to remove circuit effects."""
    return profiles.race_zscores(
        profiles.feature_matrix(Stored.parquet(spark, folder), ALL_FEATURES)
    )


def top_driver_groups(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Assign a season's profiles to plot legend groups: the eight most frequent drivers, or ``OTHER``."""
    profile_keys = profiles.race_profiles(
        Stored.parquet(spark, folder), season=season
    ).select(*CAR_KEY)
    return reports.with_driver_group(materialize(profile_keys))


def driver_style_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise style distances between drivers in each season, ranked by similarity."""
    return profiles.style_similarity(
        profiles.standardized_clean_air_laps(Stored.parquet(spark, folder))
    )


def driver_style_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver's overall and per-feature drift in each race from their earlier races that season."""
    laps = profiles.standardized_clean_air_laps(Stored.parquet(spark, folder))
    return profiles.style_drift(laps, Exports.parquet(spark, folder).schedule)


def traffic_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each driver's features in traffic with their clean-air laps in the same races."""
    return profiles.traffic_effect(Stored.parquet(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each feature per driver and season."""
    return profiles.feature_quantiles(Stored.parquet(spark, folder))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows whose foreign key references a missing race, driver or lap."""
    return audits.find_orphan_keys(Stored.parquet(spark, folder))


def feature_page(
    spark: SparkSession, folder: str, skip: int = 210, size: int = 30
) -> DataFrame:
    """Return one page of stored feature rows for inspection, ordered by ``lap_id``."""
    return (
        Stored.parquet(spark, folder)
        .features.orderBy("lap_id")
        .offset(skip)
        .limit(size)
    )
