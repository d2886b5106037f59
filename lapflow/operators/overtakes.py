"""Detect on-track overtakes from the car-ahead telemetry channel.

A driver **follows** another in a sample if ``car_ahead`` is a car number assigned only to that other driver. An
**overtake** occurs when a sample where A follows B is succeeded, within a few seconds, by one where B follows A.
Timestamps at which both follow each other are ambiguous and are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, LAP_BOUNDS, LAP_KEY
from lapflow.functions.arrays import bind, make_struct
from lapflow.functions.rules import is_green_flag_lap
from lapflow.operators.joins import join_summary
from lapflow.operators.laps import deduplicate_entries
from lapflow.operators.samples import SLOT_KEY, is_during, lap_slots, sample_slot

MAX_SWAP_SECONDS = 10.0
# Segment length as a multiple of the maximum swap time. Each segment also overlaps the end of the previous one.
SWAPS_PER_SEGMENT = 32


def detect_overtakes(
    telemetry: DataFrame, entries: DataFrame, max_seconds: float = MAX_SWAP_SECONDS
) -> DataFrame:
    """Return each overtake's ``driver``, their last ``sample_ts`` behind ``passed_driver``, and ``passed_at``.

    Only sets of timestamps are shuffled, and each driver pair is partitioned by time to spread it across tasks.
    """
    max_micros = round(max_seconds * 1_000_000)
    segment_micros = max(max_micros, 1) * SWAPS_PER_SEGMENT
    sample_micros = F.unix_micros("sample_ts")
    segments = F.sequence(
        F.floor(sample_micros / segment_micros),
        F.floor((sample_micros + max_micros) / segment_micros),
    )
    following_times = (
        telemetry.select(
            *CAR_KEY,
            "car_ahead",
            sample_micros.alias("time"),
            F.explode(segments).alias("stretch"),
        )
        .groupBy(*CAR_KEY, "car_ahead", "stretch")
        .agg(F.collect_set("time").alias("times"))
    )
    driver_pairs = (
        join_summary(
            following_times, _unambiguous_car_numbers(entries), ["race_id", "car_ahead"]
        )
        .filter("driver != holder")
        .groupBy(
            "race_id",
            "stretch",
            F.least("driver", "holder"),
            F.greatest("driver", "holder"),
        )
        .agg(F.collect_list(F.struct("driver", "times")).alias("sides"))
        .filter("size(sides) = 2")
    )

    def build_follow_events(side: Column, other: Column) -> Column:
        return F.transform(
            F.array_except(side.times, other.times),
            lambda ts: make_struct(time=ts, driver=side.driver),
        )

    def find_overtakes(events: Column) -> Column:
        def to_overtake(current: Column, i: Column) -> Column:
            previous = F.get(events, i - 1)
            is_overtake = (previous.driver != current.driver) & (
                current.time - previous.time <= max_micros
            )
            times = {
                "sample_ts": F.timestamp_micros(previous.time),
                "passed_at": F.timestamp_micros(current.time),
            }
            overtake = make_struct(
                driver=previous.driver, passed_driver=current.driver, **times
            )
            return F.when(
                is_overtake
                & (F.floor(current.time / segment_micros) == F.col("stretch")),
                overtake,
            )

        return F.array_compact(F.transform(events, to_overtake))

    side_a = F.col("sides")[0]
    side_b = F.col("sides")[1]
    sorted_events = F.sort_array(
        F.concat(
            build_follow_events(side_a, side_b), build_follow_events(side_b, side_a)
        )
    )
    return driver_pairs.select("race_id", F.inline(bind(sorted_events, find_overtakes)))


def with_overtake_lap(
    overtakes: DataFrame, raw_laps: DataFrame, attacks: DataFrame
) -> DataFrame:
    """Replace ``sample_ts`` with the ``lap_number``, ``is_green`` and ``attacking`` of the first lap containing it.

    An overtake outside every lap gets a null lap number, and both flags are false.
    """
    laps = raw_laps.select(
        *LAP_KEY, *LAP_BOUNDS, is_green_flag_lap().alias("is_green")
    ).distinct()
    matching_lap = F.when(
        is_during(F.col("sample_ts"), F.col("lap")), F.struct("lap_number", "is_green")
    )
    key = [*CAR_KEY, "passed_driver", "passed_at"]
    with_laps = overtakes.withColumn("slot", sample_slot()).join(
        lap_slots(laps), SLOT_KEY, "left"
    )
    with_laps = (
        with_laps.groupBy(*key)
        .agg(F.min(matching_lap).alias("lap"))
        .select(*key, "lap.*")
    )
    flagged = with_laps.join(
        attacks.select(*LAP_KEY, F.lit(True).alias("attacking")), LAP_KEY, "left"
    )
    return flagged.fillna(False, ["is_green", "attacking"]).select(
        *key, "lap_number", "is_green", "attacking"
    )


def _unambiguous_car_numbers(entries: DataFrame) -> DataFrame:
    """Map car numbers (``car_ahead``) to drivers (``holder``) per race, excluding numbers shared between drivers."""
    unique_entries = deduplicate_entries(
        entries.dropna(subset="driver"), ["car_number"]
    )
    by_car_number = unique_entries.groupBy(
        "race_id", F.col("car_number").alias("car_ahead")
    )
    return by_car_number.agg(
        F.when(F.count("*") == 1, F.min("driver")).alias("holder")
    ).dropna()
