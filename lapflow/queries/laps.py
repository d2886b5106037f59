"""Lap cleaning and season schedule queries."""

from pyspark.sql import DataFrame, SparkSession

from lapflow.columns import LAP_KEY
from lapflow.defaults import SEASON
from lapflow.operators import laps
from lapflow.operators.joins import with_exists_flag
from lapflow.operators.schedule import championship_races
from lapflow.sources.exports import Exports
from lapflow.sources.warehouse import Stored


def season_schedule(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return a season's races, excluding testing, flagged as exported and stored for backfill planning."""
    exports = Exports.parquet(spark, folder)
    races = championship_races(exports.schedule, season).select(
        "race_id", "series", "round_no", "circuit"
    )
    races = with_exists_flag(races, "has_export", exports.laps)
    return with_exists_flag(races, "is_stored", Stored.parquet(spark, folder).races)


def valid_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return fully timed, non-deleted laps with safety car, virtual safety car and yellow flag indicators."""
    return laps.valid_laps(Exports.parquet(spark, folder).laps)


def deleted_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return laps whose time was deleted, with their sector times and track status."""
    return laps.deleted_laps(Exports.parquet(spark, folder).laps)


def green_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid green-flag laps, enriched with the car number, name, team and colour from the entry list."""
    exports = Exports.parquet(spark, folder)
    return laps.with_entry_details(
        laps.green_laps(exports.laps).select(*LAP_KEY), exports.entries
    )


def lap_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the laps kept and dropped by cleaning, per race and drop reason."""
    return laps.cleaning_funnel(Exports.parquet(spark, folder).laps)


def race_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise valid laps per race: distinct drivers and lap numbers, and valid and green-flag lap counts."""
    return laps.race_grid_stats(Exports.parquet(spark, folder).laps)
