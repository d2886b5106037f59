"""Streaming jobs for the live timing feed: laps, telemetry and race announcements.

These jobs accept arbitrarily late data, so they retain any state that a late row could update. Compact state lives
in Spark's state store; the rest lives in the job's own tables, from which a batch reads only the affected races.
"""

from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from lapflow.columns import ALL_FEATURES, CAR_KEY, LAP_KEY, SAMPLE_KEY, SECTOR_TIMES
from lapflow.functions.arrays import count_where, array_sorted_distinct
from lapflow.functions.numeric import percent
from lapflow.functions.pedals import PEDAL_CHANNELS, PEDAL_STATES
from lapflow.functions.rules import is_green_flag_lap
from lapflow.operators import features, traffic
from lapflow.operators.corners import with_markers
from lapflow.operators.joins import races_in
from lapflow.operators.laps import green_laps
from lapflow.operators.samples import clean_channels, lap_pieces, merge_piece_parts
from lapflow.plans.ingest import LoadConfig, load_races
from lapflow.runtime import materialize
from lapflow.sources.exports import Exports
from lapflow.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from lapflow.sources.tables import Change, TableSpec
from lapflow.sources.warehouse import Warehouse
from lapflow.streaming.job import RESULT_TABLE, StreamJob, start_foreach_batch

CAR_KEY_TYPES = {"race_id": BIGINT, "driver": STRING}
LAP_KEY_TYPES = {**CAR_KEY_TYPES, "lap_number": INT}
SAMPLE_SCHEMA = build_schema(
    sample_ts=TIMESTAMP,
    x_m=DOUBLE,
    y_m=DOUBLE,
    speed=DOUBLE,
    throttle=DOUBLE,
    brake=BOOLEAN,
)
MICROSECONDS_PER_MINUTE = 60_000_000
WINDOW_PEDAL_STATES = {**PEDAL_STATES, "braking_pct": lambda sample: sample.brake}


class GreenLaps(StreamJob):
    """Appends deduplicated green-flag laps and their lap times from a lap stream."""

    tables = {
        RESULT_TABLE: TableSpec(
            build_schema(**LAP_KEY_TYPES, lap_ms=BIGINT, track_status=STRING), LAP_KEY
        )
    }

    def transform(self, laps: DataFrame) -> DataFrame:
        lap_ms = reduce(add, map(F.col, SECTOR_TIMES)).alias("lap_ms")
        return (
            laps.filter(is_green_flag_lap())
            .select(*LAP_KEY, lap_ms, "track_status")
            .dropDuplicates(LAP_KEY)
        )


class PedalWindows(StreamJob):
    """Maintains each car's throttle, braking and coasting percentages over one-minute tumbling windows of telemetry.

    A window's state is a set with one integer per sample, which bit-packs its time and pedal states, so a single
    aggregation both deduplicates and counts. Setting ``max_lateness``, such as ``"2 hours"``, adds a watermark that
    closes old windows.
    """

    output_mode = "update"
    tables = {
        RESULT_TABLE: TableSpec(
            build_schema(
                **CAR_KEY_TYPES,
                window_start=TIMESTAMP,
                n_samples=BIGINT,
                **dict.fromkeys(WINDOW_PEDAL_STATES, DOUBLE),
            ),
            [*CAR_KEY, "window_start"],
            partitioned=True,
        )
    }

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        self._max_lateness = max_lateness

    def transform(self, telemetry: DataFrame) -> DataFrame:
        samples_df = clean_channels(telemetry, PEDAL_CHANNELS)
        if self._max_lateness:
            samples_df = samples_df.withWatermark("sample_ts", self._max_lateness)
        bitmasks = {name: 1 << index for index, name in enumerate(WINDOW_PEDAL_STATES)}
        pedals = F.struct(*PEDAL_CHANNELS)
        state_flags = (
            F.when(predicate(pedals), bitmasks[name]).otherwise(0)
            for name, predicate in WINDOW_PEDAL_STATES.items()
        )
        offset_micros = F.pmod(
            F.unix_micros("sample_ts"), MICROSECONDS_PER_MINUTE
        ).cast("int")
        packed_sample = reduce(
            add, state_flags, F.shiftleft(offset_micros, len(bitmasks))
        )

        def percent_with_flag(mask: int) -> Column:
            return percent(
                count_where(F.col("seen"), lambda sample: sample.bitwiseAND(mask) > 0),
                F.size("seen"),
            )

        windowed_df = samples_df.groupBy(
            *CAR_KEY, F.window("sample_ts", "1 minute")
        ).agg(F.collect_set(packed_sample).alias("seen"))
        return windowed_df.withColumns(
            {"window_start": F.col("window.start"), "n_samples": F.size("seen")}
            | {name: percent_with_flag(mask) for name, mask in bitmasks.items()}
        )


class CloseSpells(StreamJob):
    """Sessionizes the periods in which a car closely followed another. A late sample can merge two sessions."""

    tables = {
        RESULT_TABLE: TableSpec(
            build_schema(
                **CAR_KEY_TYPES,
                car_ahead=STRING,
                first_ts=TIMESTAMP,
                last_ts=TIMESTAMP,
                n_samples=BIGINT,
                min_gap=DOUBLE,
            ),
            traffic.FOLLOWING_KEY,
            partitioned=True,
        )
    }

    def transform(self, telemetry: DataFrame) -> DataFrame:
        return traffic.close_samples(telemetry).dropDuplicates(SAMPLE_KEY)

    def apply(self, batch_df: DataFrame, change: Change) -> None:
        samples_df = materialize(batch_df)
        existing_df = change.before.read(RESULT_TABLE, races_in(samples_df)).join(
            samples_df, traffic.FOLLOWING_KEY, "left_semi"
        )
        change.upsert(
            RESULT_TABLE, traffic.sessionize_close_samples(samples_df, existing_df)
        )


class _GreenLapTelemetryJob(StreamJob):
    """Base class for telemetry stream jobs that look up laps, entry lists and markers in static ``exports``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exports: Exports,
        rules: LoadConfig = LoadConfig(),
    ):
        super().__init__(spark, folder)
        self._exports = exports
        self._rules = rules


class LapContext(_GreenLapTelemetryJob):
    """Maintains one row per attacking green-flag lap, with its ``cars_ahead`` and a ``defending`` flag."""

    tables = {
        RESULT_TABLE: TableSpec(
            build_schema(**LAP_KEY_TYPES, cars_ahead=ArrayType(STRING), defending=INT),
            LAP_KEY,
            partitioned=True,
        )
    }

    def transform(self, telemetry: DataFrame) -> DataFrame:
        return traffic.close_samples(telemetry, self._rules.max_gap)

    def apply(self, batch_df: DataFrame, change: Change) -> None:
        races = races_in(batch_df)
        exports = self._exports.of_races(races)
        new_df = traffic.attacking_laps(
            green_laps(exports.laps, self._rules.caution_codes),
            batch_df,
            self._rules.max_gap,
        )
        new_df = new_df.select(*LAP_KEY, "cars_ahead")
        # A new attack can set the defending flag on any lap with the same lap number, so recompute all of them.
        existing_df = change.before.read(RESULT_TABLE, races).join(
            new_df, traffic.RACE_LAP_KEY, "left_semi"
        )
        attacks_df = materialize(
            existing_df.drop("defending")
            .unionByName(new_df)
            .groupBy(*LAP_KEY)
            .agg(
                array_sorted_distinct(F.flatten(F.collect_list("cars_ahead"))).alias(
                    "cars_ahead"
                )
            )
        )
        change.upsert(
            RESULT_TABLE,
            traffic.with_defending(attacks_df, attacks_df, exports.entries),
        )


class LapFeatures(_GreenLapTelemetryJob):
    """Maintains the eight features of every green-flag lap, recomputing a lap whenever more of its samples arrive.

    Accumulated samples are partitioned by blocks of races, and a batch reads and writes only the affected partitions.
    """

    tables = {
        RESULT_TABLE: TableSpec(
            build_schema(
                **LAP_KEY_TYPES, n_samples=BIGINT, **dict.fromkeys(ALL_FEATURES, DOUBLE)
            ),
            LAP_KEY,
            partitioned=True,
        ),
        "trace_pieces": TableSpec(
            build_schema(**LAP_KEY_TYPES, slot=BIGINT, piece=ArrayType(SAMPLE_SCHEMA)),
            LAP_KEY,
            partitioned=True,
        ),
    }

    def transform(self, telemetry: DataFrame) -> DataFrame:
        return telemetry.select(*SAMPLE_KEY, "x", "y", "speed", *PEDAL_CHANNELS)

    def apply(self, batch_df: DataFrame, change: Change) -> None:
        races = races_in(batch_df)
        exports = self._exports.of_races(races)
        laps_df = green_laps(exports.laps, self._rules.caution_codes)
        new_df = change.append(
            "trace_pieces", lap_pieces(laps_df, batch_df, features.FEATURE_CHANNELS)
        )
        affected_laps_df = with_markers(
            new_df.select(*LAP_KEY).distinct(), exports.markers
        )
        parts_df = (
            change.before.read("trace_pieces", races, exact=False)
            .unionByName(new_df)
            .join(affected_laps_df, LAP_KEY)
        )
        merged_piece = merge_piece_parts(F.collect_set("piece")).alias("piece")
        pieces_df = parts_df.groupBy(*LAP_KEY, "slot").agg(
            merged_piece, F.first("markers").alias("markers")
        )
        change.upsert(
            RESULT_TABLE, features.all_features(pieces_df, self._rules.corners)
        )


def load_announced_races(
    announcements: DataFrame,
    warehouse: Warehouse,
    exports: Exports,
    folder: str,
    rules: LoadConfig = LoadConfig(),
    **trigger: Any,
) -> StreamingQuery:
    """Load races from a schedule stream as they arrive. Replayed batches skip races already recorded as loaded."""

    def load_batch(races_df: DataFrame, _: int) -> None:
        load_races(warehouse, exports, races_df, rules)

    return start_foreach_batch(announcements, load_batch, folder, **trigger)
