"""Filtering a scan to thousands of races keeps the generated code small enough to JIT-compile. Race ids are synthetic."""

import re

import pytest

from lapflow.operators import features
from lapflow.operators.joins import LargeRaceSet, keep_races, races_in
from lapflow.operators.laps import green_laps
from lapflow.operators.profiles import race_profiles
from lapflow.operators.traffic import attacking_laps
from lapflow.plans.maintenance import reconcile
from lapflow.sources.exports import Exports
from lapflow.sources.warehouse import Stored
from lapflow.streaming.timing import LapFeatures
from tests.building import collect_tuples
from tests.plans import get_plan_text

MAX_COMPILED_BYTES = 8000
# A scan loop that feeds a join needs fewer null checks and is always JIT-compiled, but a large one is still slow.
SHORT_LOOP_BYTES = 3000


@pytest.fixture(scope="module")
def races(spark):
    return races_in(spark.range(0, 9000, 3).toDF("race_id"))


@pytest.fixture
def exports(spark, folder, races, fixed_plans):
    return Exports.parquet(spark, folder).of_races(races)


def max_scan_method_bytes(df):
    stages = get_plan_text(df, "codegen").split("== Subtree")
    scans = (
        stage
        for stage in stages
        if re.search(r"^\*.*\n(?:[ +-]+\*.*\n)+[ +-]+FileScan", stage, re.MULTILINE)
    )
    return max(int(re.search(r"maxMethodCodeSize:(\d+)", stage)[1]) for stage in scans)


def test_telemetry_scan_is_within_jit_limit(exports):
    assert max_scan_method_bytes(exports.telemetry) < MAX_COMPILED_BYTES


def test_range_filter_excludes_widest_gaps_and_keeps_all_selected_races(spark):
    ranges = [(-90, -80), (0, 1), (3, 4), (50, 50), (52, 60), (200, 210), (215, 220)]
    ids_df = spark.range(-100, 300).toDF("race_id")
    race_set = LargeRaceSet(ids_df.filter("race_id IN (-90, 4, 50, 220)"), ranges, [-1])
    expected_ids = [*range(-90, -79), *range(5), *range(50, 61), *range(200, 221)]
    assert sorted(collect_tuples(ids_df.filter(race_set.spans()), "race_id")) == [
        (race_id,) for race_id in expected_ids
    ]
    assert sorted(collect_tuples(keep_races(ids_df, race_set), "race_id")) == [
        (-90,),
        (4,),
        (50,),
        (220,),
    ]


def test_stored_samples_are_filtered_without_shuffle(spark, tmp_path, exports, races):
    store = LapFeatures(spark, str(tmp_path), exports).store
    transaction = store.begin()
    rows = [(race_id, "A", 1, 0, None) for race_id in (3, 6, 20_000)]
    transaction.append(
        "trace_pieces", spark.createDataFrame(rows, store.tables["trace_pieces"].schema)
    )
    transaction.commit()
    filtered_df = store.snapshot().read("trace_pieces", races, exact=False)
    assert not re.search("Exchange|Join", get_plan_text(filtered_df))
    assert collect_tuples(filtered_df, "race_id") == [(3,), (6,)]


def test_traffic_flag_scan_codegen_is_small(exports):
    assert (
        max_scan_method_bytes(
            attacking_laps(green_laps(exports.laps), exports.telemetry)
        )
        < SHORT_LOOP_BYTES
    )


def test_warehouse_profile_scan_codegen_is_small(spark, folder, fixed_plans):
    df = race_profiles(
        Stored.parquet(spark, folder),
        races=races_in(spark.range(0, 9000, 3).toDF("race_id")),
    )
    assert max_scan_method_bytes(df) < SHORT_LOOP_BYTES


def test_clean_air_profile_scan_codegen_is_small(exports):
    df = features.clean_air_profiles(
        green_laps(exports.laps), exports.telemetry, exports.markers
    )
    assert max_scan_method_bytes(df) < SHORT_LOOP_BYTES


def test_lap_feature_scan_codegen_is_small(exports):
    df = features.lap_features(
        green_laps(exports.laps), exports.telemetry, exports.markers
    )
    assert max_scan_method_bytes(df) < SHORT_LOOP_BYTES


def test_reconciliation_scan_codegen_is_small(
    spark, folder, races, fixed_plans, monkeypatch
):
    monkeypatch.setattr("lapflow.plans.maintenance.races_in", lambda _: races)
    df = reconcile(Stored.parquet(spark, folder), Exports.parquet(spark, folder))
    assert max_scan_method_bytes(df) < SHORT_LOOP_BYTES
