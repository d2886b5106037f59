"""Tests for distance-aligned traces and overtake detection against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from lapflow.operators import track
from lapflow.operators.laps import all_laps
from lapflow.queries import telemetry, traffic
from tests.building import (
    RACE_START,
    to_sorted_pandas,
    entry,
    make_df,
    make_lap,
    sample,
    collect_tuples,
    write_tables,
)
from tests.plans import get_sample_shuffles


@pytest.mark.parametrize(
    "pace", [1, 50], ids=["in one time slot", "one or two samples to a slot"]
)
def test_readings_are_interpolated_by_distance(spark, pace):
    """A covers 10, 0 and 30 metres; B covers 40 in one step. C is stationary, D starts late and E's samples end early."""
    samples = [
        sample("A", 0, x=0, y=0, speed=100),
        sample("A", pace, x=100, y=0, speed=200, throttle=20),
        sample("A", 2 * pace, x=100, y=0, speed=0, throttle=0, brake=True),
        sample("A", 2.5 * pace, x=float("nan"), y=900, speed=999),
        sample("A", 3 * pace, x=100, y=300, speed=60, throttle=60),
        *(sample("B", 2 * i * pace, x=400 * i, y=0) for i in (0, 1)),
        *(sample("C", 2 * i * pace, x=7, y=7) for i in (0, 1)),
        *(sample("D", (2.5 + i) * pace, x=400 * i, y=0) for i in (0, 1)),
        *(sample("E", i * pace, x=400 * i, y=0) for i in (0, 1)),
    ]
    laps_df = all_laps(
        make_df(
            spark, "race_laps", [make_lap(driver, end=4 * pace) for driver in "ABCDE"]
        )
    )
    resampled_df = track.resample_by_distance(
        laps_df,
        make_df(spark, "telemetry", samples * 2),
        n_points=4,
        max_pause_seconds=2 * pace,
    )
    actual = to_sorted_pandas(track.driver_traces(resampled_df), "driver", "point")
    assert (
        actual.driver.tolist() == [*"AAAABBBB"]
        and actual.point.tolist() == [1, 2, 3, 4] * 2
    )
    assert (
        actual.speed[:4].tolist() == pytest.approx([150, 10, 30, 50])
        and actual.speed[4:].isna().all()
    )
    assert actual.throttle[:4].fillna(-1).tolist() == pytest.approx([-1, 10, 30, 50])
    assert actual.braking_pct[:4].tolist() == pytest.approx([0, 250 / 3, 50, 50 / 3])
    assert (actual.elapsed_ms / pace).tolist() == pytest.approx(
        [500, 6500 / 3, 2500, 8500 / 3, 250, 750, 1250, 1750]
    )
    assert (actual.delta_ms[::2] / pace).tolist() == pytest.approx(
        [125, 625, -125, -625]
    )


def test_traces_shuffle_samples_once(spark, folder, fixed_plans):
    assert len(get_sample_shuffles(telemetry.driver_track_traces(spark, folder))) == 1


def test_overtake_requires_position_swap_between_known_cars_within_time_limit(
    spark, tmp_path
):
    car_numbers = [
        ("A", "1"),
        ("B", "2"),
        ("C", "3"),
        ("D", "3"),
        (None, "1"),
        ("A", "9"),
    ]
    car_ahead_readings = [
        *[("A", 0, "2"), ("A", 4, "2"), ("B", 14, "1")],
        *[("A", 25, "2")],  # Too late to count as a return overtake.
        *[
            ("A", 99, "2"),
            ("A", 101, "2"),
            ("B", 101, "1"),
            ("B", 102, "1"),
            ("A", 103, "2"),
        ],
        *[
            ("A", 500, "3"),
            ("C", 501, "1"),
        ],  # Car number 3 is ambiguous: it maps to two drivers.
        *[("A", 600, "2"), ("B", 601, "9")],  # Only a driver's first entry is used.
    ]
    folder = write_tables(
        tmp_path,
        race_entries=[
            entry(driver, number, i) for i, (driver, number) in enumerate(car_numbers)
        ],
        race_laps=[
            make_lap("A", 1, 0, 50),
            make_lap("A", 2, 50, 100, track_status="4"),
            make_lap("A", 3, 90, 200),
        ],
        telemetry=[
            sample(driver, time, car_ahead=car, gap_ahead=0.5)
            for driver, time, car in car_ahead_readings
        ]
        * 2,
    )
    elapsed_seconds = F.unix_seconds("passed_at") - int(RACE_START.timestamp())
    actual = (
        traffic.overtakes(spark, folder)
        .withColumn("passed_at", elapsed_seconds)
        .drop("race_id")
    )
    expected = [
        ("A", "B", 14, 1, True, True),
        ("A", "B", 102, 2, False, False),
        ("B", "A", 103, None, False, False),
    ]
    assert sorted(collect_tuples(actual, "*")) == expected


def test_overtakes_are_not_dropped_or_duplicated_at_chunk_boundaries(spark, tmp_path):
    samples = [sample("AB"[i % 2], 10 * i, car_ahead="21"[i % 2]) for i in range(500)]
    folder = write_tables(
        tmp_path,
        race_entries=[entry("A", "1", 1), entry("B", "2", 2)],
        telemetry=samples,
    )
    assert traffic.overtakes(spark, folder).count() == 499
