"""Run the streaming jobs on recorded tables, replayed out of order with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapflow.columns import CAR_KEY
from lapflow.defaults import SEASON
from lapflow.ml.style_model import StyleModel
from lapflow.operators.profiles import race_profiles
from lapflow.plans.maintenance import aggregate_laps
from lapflow.queries.styles import save_and_reload
from lapflow.queries.warehouse import create_empty_warehouse
from lapflow.runtime import scratch_path
from lapflow.sources.exports import Exports
from lapflow.sources.warehouse import Stored
from lapflow.streaming import styles, timing
from lapflow.streaming.job import StreamJob
from lapflow.streaming.replay import replay


def stream_green_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Clean laps as they arrive and return the deduplicated green-flag laps with their lap times."""
    return _replay_and_get_result(
        timing.GreenLaps(spark, _new_job_folder(spark)),
        Exports.parquet(spark, folder).laps,
    )


def stream_lap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eight features for each green-flag lap with telemetry, updating them when late samples arrive."""
    exports = Exports.parquet(spark, folder)
    return _replay_and_get_result(
        timing.LapFeatures(spark, _new_job_folder(spark), exports), exports.telemetry
    )


def stream_lap_context(spark: SparkSession, folder: str) -> DataFrame:
    """Find attacking green-flag laps, updating them to defending if their attacker's samples arrive later."""
    exports = Exports.parquet(spark, folder)
    return _replay_and_get_result(
        timing.LapContext(spark, _new_job_folder(spark), exports), exports.telemetry
    )


def stream_pedal_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each car's throttle, braking and coasting percentages over one-minute tumbling windows."""
    return _replay_and_get_result(
        timing.PedalWindows(spark, _new_job_folder(spark)),
        Exports.parquet(spark, folder).telemetry,
    )


def stream_close_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize periods of close running behind the same car, merging sessions bridged by late samples."""
    return _replay_and_get_result(
        timing.CloseSpells(spark, _new_job_folder(spark)),
        Exports.parquet(spark, folder).telemetry,
    )


def stream_race_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest races as they arrive on the schedule stream, then summarise the warehouse per race and driver."""
    exports = Exports.parquet(spark, folder)
    warehouse = create_empty_warehouse(spark)
    start_query = partial(
        timing.load_announced_races,
        warehouse=warehouse,
        exports=exports,
        folder=_new_job_folder(spark),
    )
    replay(start_query, exports.schedule)
    stored = warehouse.stored()
    totals = aggregate_laps(stored, ["race_id", "driver_id"]).join(
        stored.drivers, "driver_id"
    )
    count_cols = ("n_laps", "n_attacking", "n_defending", "n_complete")
    return totals.select(*CAR_KEY, "driver_id", *count_cols, "mean_coasting_pct")


def stream_driver_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain driver race profiles from the lap and feature streams, regardless of arrival order."""
    stored = Stored.parquet(spark, folder)
    return _replay_and_get_result(
        styles.DriverProfiles(spark, _new_job_folder(spark), stored),
        stored.laps,
        stored.features,
    )


def stream_style_scoring(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Score incoming feature rows with the season's saved style model."""
    stored = Stored.parquet(spark, folder)
    model = save_and_reload(
        StyleModel.fit(race_profiles(stored, season=season), CAR_KEY)
    )
    return _replay_and_get_result(
        styles.StyleScoring(spark, _new_job_folder(spark), model), stored.features
    )


def _new_job_folder(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")


def _replay_and_get_result(job: StreamJob, *tables: DataFrame) -> DataFrame:
    replay(job.start, *tables)
    return job.result()
