"""Tests for detecting attacking and defending laps, traffic trains and battles."""

import pytest

from lapflow.operators import traffic
from lapflow.operators.laps import green_laps
from lapflow.runtime import materialize
from tests.building import entry, make_df, make_lap, sample, collect_tuples


@pytest.fixture(scope="module")
def queue(spark):
    """Return laps, attacks and entries where B closely follows leader A, C follows B, and D is exactly 1 m behind C."""
    gaps = {"A": (None, 0.2), "B": ("1", 0.5), "C": ("2", 0.8), "D": ("3", 1.0)}
    laps_df = green_laps(
        make_df(spark, "race_laps", [make_lap(driver) for driver in gaps])
    )
    samples = [
        sample(driver, 5, car_ahead=car, gap_ahead=gap)
        for driver, (car, gap) in gaps.items()
    ]
    entries = [
        entry(driver, str(number), number)
        for number, driver in enumerate("ABCDA", start=1)
    ]
    attacks_df = materialize(
        traffic.attacking_laps(laps_df, make_df(spark, "telemetry", samples))
    )
    return laps_df, attacks_df, make_df(spark, "race_entries", entries)


def test_followed_leader_is_clean_unless_leaders_defend_is_enabled(queue):
    follower_contexts = [("B", "both"), ("C", "attacking"), ("D", "clean")]
    assert collect_tuples(traffic.lap_context(*queue), "driver", "context") == [
        ("A", "clean"),
        *follower_contexts,
    ]
    leaders_defend_df = traffic.lap_context(*queue, leaders_defend=True)
    assert collect_tuples(leaders_defend_df, "driver", "context") == [
        ("A", "defending"),
        *follower_contexts,
    ]


def test_traffic_train_excludes_car_with_one_metre_gap(queue):
    assert collect_tuples(
        traffic.find_traffic_trains(*queue), "driver", "train", "n_cars"
    ) == [(driver, "A", 3) for driver in "ABC"]


def test_long_run_of_consecutive_attacking_laps_merges_into_one_battle(spark):
    attacks_df = spark.range(1, 1201).filter("id != 1001")
    attacks_df = attacks_df.selectExpr(
        "1L AS race_id",
        "'A' AS driver",
        "int(id) AS lap_number",
        "array('7') AS cars_ahead",
    )
    assert collect_tuples(
        traffic.find_battles(attacks_df), "first_lap", "last_lap", "n_laps"
    ) == [(1, 1000, 1000), (1002, 1200, 199)]
