"""Telemetry queries: pedal usage, corner detection and the eight per-lap driving features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapflow.columns import LAP_KEY
from lapflow.functions.pedals import PEDAL_CHANNELS
from lapflow.operators import audits, corners, features, track, traffic
from lapflow.operators.laps import all_laps, green_laps
from lapflow.operators.samples import CHANNELS, lap_pieces, lap_traces, explode_samples
from lapflow.runtime import materialize
from lapflow.sources.exports import Exports


def lap_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lap's samples, indexed from 0 in timestamp order, with positions in metres."""
    return explode_samples(_load_lap_traces(spark, folder, CHANNELS))


def telemetry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality per car: duplicates, dropouts, invalid values, samples outside any lap and empty laps."""
    exports = Exports.parquet(spark, folder)
    return audits.audit_telemetry(all_laps(exports.laps), exports.telemetry)


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of the gap to the car ahead per race, for validating the attack threshold."""
    return audits.gap_quantiles(Exports.parquet(spark, folder).telemetry)


def pedal_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the throttle gradient and brake delta at each sample of each lap."""
    return features.pedal_deltas(_load_lap_traces(spark, folder, PEDAL_CHANNELS))


def pedal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five pedal features per lap: full and zero throttle, coasting, oscillation and brake changes."""
    exports = Exports.parquet(spark, folder)
    pieces_df = lap_pieces(
        all_laps(exports.laps), exports.telemetry, PEDAL_CHANNELS, every_lap=True
    )
    return features.pedal_features(pieces_df)


def clean_air_pedal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average the pedal features per race and driver over green-flag laps with no car close ahead."""
    exports = Exports.parquet(spark, folder)
    return features.clean_air_pedal_profile(green_laps(exports.laps), exports.telemetry)


def turn_angles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the absolute change in heading, in degrees, at each sample of each lap."""
    return features.turn_angles(_load_lap_traces(spark, folder, ("x_m", "y_m")))


def apex_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sample nearest to each corner marker on each lap, with its distance, speed and throttle."""
    return corners.find_apexes(_load_corner_pieces(spark, folder))


def corner_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the apex and entry (turn-in) sample indices for each lap and corner marker."""
    passes_df = corners.corner_passes(_load_corner_pieces(spark, folder))
    return passes_df.select(*LAP_KEY, "corner_no", "apex.apex_idx", "entry.entry_idx")


def corner_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lap's speed trace with apex and corner entry flags."""
    return corners.flag_corners(_load_corner_pieces(spark, folder))


def braking_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the braking point for each lap and corner entry, with its distance to the entry in metres."""
    return corners.braking_points(_load_corner_pieces(spark, folder))


def corner_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """List the entry-apex pairs used for the corner features, flagging pairs misaligned by a shared entry."""
    return corners.pairing_report(_load_corner_pieces(spark, folder))


def corner_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three corner features per lap: braking distance, speed drop to the apex and apex throttle."""
    return features.corner_features(_load_corner_pieces(spark, folder))


def corner_features_by_own_apex(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each lap's corner features under same-corner entry-apex pairing and the stored rank-based pairing."""
    return features.compare_pairings(_load_corner_pieces(spark, folder))


def corner_driver_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cornering metrics per race, corner and driver over green-flag laps."""
    exports = Exports.parquet(spark, folder)
    pieces_df = corners.corner_pieces(
        green_laps(exports.laps), exports.telemetry, exports.markers
    )
    return corners.corner_driver_profile(corners.corner_passes(pieces_df))


def lap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all eight driving features per green-flag lap from raw laps, telemetry and corner markers."""
    exports = Exports.parquet(spark, folder)
    return features.lap_features(
        green_laps(exports.laps), exports.telemetry, exports.markers
    ).drop("n_samples")


def driver_track_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Average each driver's clean-air speed, pedal inputs and time delta to the field at 100 points on the track."""
    exports = Exports.parquet(spark, folder)
    laps_df = green_laps(exports.laps)
    clean_air_df = materialize(
        laps_df.join(
            traffic.attacking_laps(laps_df, exports.telemetry), LAP_KEY, "left_anti"
        )
    )
    return track.driver_traces(
        track.resample_by_distance(clean_air_df, exports.telemetry)
    )


def _load_lap_traces(
    spark: SparkSession, folder: str, channels: Sequence[str]
) -> DataFrame:
    exports = Exports.parquet(spark, folder)
    return lap_traces(all_laps(exports.laps), exports.telemetry, channels)


def _load_corner_pieces(spark: SparkSession, folder: str) -> DataFrame:
    exports = Exports.parquet(spark, folder)
    return corners.corner_pieces(
        all_laps(exports.laps), exports.telemetry, exports.markers
    )
