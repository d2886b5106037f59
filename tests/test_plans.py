"""Tests for the physical plans of telemetry jobs when no table is small enough to broadcast."""

import re

import pytest

from lapflow.operators.features import lap_features
from lapflow.operators.joins import join_summary, races_in, skip_other_races
from lapflow.operators.laps import green_laps
from lapflow.queries import profiles, telemetry, traffic
from lapflow.sources.exports import Exports


@pytest.fixture
def plan_of(no_broadcast, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_telemetry_scans(plan):
    return [
        node
        for node in plan.split("\n\n")
        if "Location:" in node and "telemetry.parquet" in node
    ]


@pytest.mark.parametrize(
    "query",
    [
        telemetry.lap_features,
        telemetry.corner_flags,
        telemetry.clean_air_pedal_profile,
        traffic.lap_matrix,
        traffic.battles,
    ],
    ids=lambda query: query.__name__,
)
def test_telemetry_is_scanned_once_and_stays_partitioned_in_the_jvm(
    spark, folder, plan_of, query
):
    plan = plan_of(query(spark, folder))
    assert len(find_telemetry_scans(plan)) == 1
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python|Arrow", plan)


def test_samples_join_laps_on_time_bucket_and_unused_columns_are_pruned(
    spark, folder, plan_of
):
    plan = plan_of(telemetry.pedal_features(spark, folder))
    assert re.search(r"Left keys \[3\]: \[race_id\S+, driver\S+, slot", plan)
    assert (
        "struct<race_id:bigint,driver:string,sample_ts:timestamp,throttle:double,brake:boolean>"
        in plan
    )


def test_gap_and_race_filters_are_pushed_down(spark, folder, plan_of):
    assert (
        "LessThan(gap_ahead,1.0)"
        in find_telemetry_scans(plan_of(traffic.attacking_laps(spark, folder)))[0]
    )
    assert "In(race_id, [1,2])" in plan_of(
        Exports.parquet(spark, folder).of_races([1, 2]).telemetry
    )


def test_large_race_filter_is_pushed_down_without_shuffling_telemetry(
    spark, folder, plan_of
):
    exports = Exports.parquet(spark, folder).of_races(
        races_in(spark.range(0, 9000, 3).toDF("race_id"))
    )
    assert not re.search("Exchange|Join", plan_of(exports.telemetry))
    (scan,) = find_telemetry_scans(
        plan_of(
            lap_features(green_laps(exports.laps), exports.telemetry, exports.markers)
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(race_id,0\)", scan)
    assert exports.laps.filter("race_id % 3 > 0").isEmpty()


def test_large_race_filter_has_few_false_positives_on_interleaved_ids(spark):
    samples = spark.range(-4500, 4500).toDF("race_id")
    filtered_df = skip_other_races(
        samples, races_in(samples.filter("race_id % 3 = 0").selectExpr("int(race_id)"))
    )
    assert filtered_df.filter("race_id % 3 = 0").count() == 3000
    assert filtered_df.filter("race_id % 3 != 0").count() < 300


def test_race_zscore_does_not_use_window_functions(spark, folder, plan_of):
    assert "Window" not in plan_of(profiles.race_zscore(spark, folder))


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, plan_of, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    laps = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS race_id", "rand(1) AS pace"
    )
    joined_df = join_summary(
        laps, laps.groupBy("race_id").avg("pace").toDF("race_id", "mean"), "race_id"
    )
    slow_lap_counts = joined_df.filter("pace > mean").groupBy("race_id").count()
    slow_lap_counts.collect()
    assert "skew=true" in plan_of(slow_lap_counts)
