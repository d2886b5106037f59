"""Traffic queries: attacking and defending laps, battles, trains and overtakes."""

from pyspark.sql import DataFrame, SparkSession

from lapflow.operators import traffic
from lapflow.operators.laps import green_laps
from lapflow.operators.overtakes import detect_overtakes, with_overtake_lap
from lapflow.runtime import materialize
from lapflow.sources.exports import Exports


def attacking_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return green-flag laps with a gap to the car ahead under one metre, with the numbers of the cars attacked."""
    return _load_attacking_laps(Exports.parquet(spark, folder))


def followed_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return green-flag laps under attack from behind, including those of leading cars, with the attacking drivers."""
    exports = Exports.parquet(spark, folder)
    return traffic.laps_under_attack(
        green_laps(exports.laps),
        materialize(_load_attacking_laps(exports)),
        exports.entries,
    )


def lap_context(spark: SparkSession, folder: str) -> DataFrame:
    """Label each green-flag lap as clean, attacking, or both attacking and defending."""
    exports = Exports.parquet(spark, folder)
    return traffic.lap_context(
        green_laps(exports.laps),
        materialize(_load_attacking_laps(exports)),
        exports.entries,
    )


def lap_context_with_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Extend ``lap_context`` with a fourth label, ``defending``, for cars that are under attack but not attacking."""
    exports = Exports.parquet(spark, folder)
    attacks_df = materialize(_load_attacking_laps(exports))
    return traffic.lap_context(
        green_laps(exports.laps), attacks_df, exports.entries, leaders_defend=True
    )


def lap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return every combination of lap number and driver per race, with the cars attacked on that lap."""
    exports = Exports.parquet(spark, folder)
    return traffic.lap_matrix(exports.laps, _load_attacking_laps(exports))


def battles(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive laps on which a driver attacked the same car."""
    return traffic.find_battles(_load_attacking_laps(Exports.parquet(spark, folder)))


def traffic_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Group cars running nose to tail on the same lap into trains (connected components) of any length."""
    exports = Exports.parquet(spark, folder)
    return traffic.find_traffic_trains(
        green_laps(exports.laps),
        materialize(_load_attacking_laps(exports)),
        exports.entries,
    )


def overtakes(spark: SparkSession, folder: str) -> DataFrame:
    """List on-track overtakes with both drivers, the timestamp, the lap and that lap's attacking flag."""
    exports = Exports.parquet(spark, folder)
    return with_overtake_lap(
        detect_overtakes(exports.telemetry, exports.entries),
        exports.laps,
        _load_attacking_laps(exports),
    )


def _load_attacking_laps(exports: Exports) -> DataFrame:
    return traffic.attacking_laps(green_laps(exports.laps), exports.telemetry)
