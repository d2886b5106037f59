"""Lap cleaning: identify laps that were fully timed, not deleted, and run under green-flag conditions.

The feed contains duplicate rows. Each function deduplicates with a ``distinct`` over only the columns it needs,
which removes duplicates before the shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, DRIVER_DETAILS, LAP_BOUNDS, LAP_KEY, SECTOR_TIMES
from lapflow.defaults import CAUTION_CODES
from lapflow.functions.numeric import percent
from lapflow.functions.rules import (
    is_green_flag_lap,
    has_valid_sector_times,
    is_valid,
    has_track_status,
)
from lapflow.operators.joins import join_summary


def all_laps(laps: DataFrame) -> DataFrame:
    """Return the key and time bounds of every lap, including invalid ones."""
    return laps.select(*LAP_KEY, *LAP_BOUNDS).distinct()


def green_laps(
    laps: DataFrame, caution_codes: Iterable[str] = CAUTION_CODES.values()
) -> DataFrame:
    """Return the key and time bounds of valid laps whose track status has none of the ``caution_codes``."""
    return all_laps(laps.filter(is_green_flag_lap(caution_codes)))


def valid_laps(laps: DataFrame) -> DataFrame:
    """Return fully timed, non-deleted laps with one flag per caution type and ``is_green`` if none applies."""
    caution_flags = (
        has_track_status(code).alias(name) for name, code in CAUTION_CODES.items()
    )
    return (
        laps.filter(is_valid())
        .select(*LAP_KEY, *caution_flags, is_green_flag_lap().alias("is_green"))
        .distinct()
    )


def deleted_laps(laps: DataFrame) -> DataFrame:
    """Return laps whose time was deleted by the stewards."""
    return (
        laps.filter("deleted")
        .select(*LAP_KEY, *SECTOR_TIMES, "track_status")
        .distinct()
    )


def cleaning_funnel(laps: DataFrame) -> DataFrame:
    """Count laps per race and ``verdict``, which is the first matching exclusion reason or ``green`` if none."""
    verdict = (
        F.when(F.col("deleted"), "deleted")
        .when(F.col("deleted").isNull(), "unreviewed")
        .when(~has_valid_sector_times().eqNullSafe(True), "untimed")
    )
    for name, code in CAUTION_CODES.items():
        verdict = verdict.when(has_track_status(code), name)
    return (
        laps.select(*LAP_KEY, verdict.otherwise("green").alias("verdict"))
        .distinct()
        .groupBy("race_id", "verdict")
        .agg(F.count("*").alias("n_laps"))
        .withColumn(
            "pct",
            percent(
                F.col("n_laps"), F.sum("n_laps").over(Window.partitionBy("race_id"))
            ),
        )
    )


def race_grid_stats(laps: DataFrame) -> DataFrame:
    """Return the dimensions of the lap-by-driver grid and the lap counts for each race that has a valid lap."""
    return (
        valid_laps(laps)
        .groupBy("race_id")
        .agg(
            F.count_distinct("driver").alias("n_drivers"),
            F.count_distinct("lap_number").alias("n_lap_numbers"),
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.count("*").alias("n_valid_laps"),
            F.count_if("is_green").alias("n_green_laps"),
        )
    )


def deduplicate_entries(
    entries: DataFrame, detail_cols: Iterable[str] = ("car_number", *DRIVER_DETAILS)
) -> DataFrame:
    """Deduplicate the entry list by race and driver code, keeping the details with the lowest ``entry_no``."""
    first_entry = F.min_by(F.struct(*detail_cols), "entry_no").alias("entry")
    return entries.groupBy(*CAR_KEY).agg(first_entry).select(*CAR_KEY, "entry.*")


def with_entry_details(
    df: DataFrame,
    entries: DataFrame,
    detail_cols: Iterable[str] = ("car_number", *DRIVER_DETAILS),
) -> DataFrame:
    """Left join entry-list details on race and driver. The details are null for unlisted drivers."""
    return join_summary(df, deduplicate_entries(entries, detail_cols), CAR_KEY, "left")
