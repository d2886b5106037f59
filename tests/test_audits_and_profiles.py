"""Tests for audits and driver profiles, using synthetic rows with hand-computed expected results."""

from lapflow.operators import profiles
from lapflow.operators.ranking import with_prefix_sums
from lapflow.queries.telemetry import telemetry_audit
from lapflow.queries.warehouse import warehouse_reconciliation
from lapflow.sources.warehouse import Stored
from tests.building import (
    at,
    make_df,
    make_lap,
    make_race,
    sample,
    collect_tuples,
    write_tables,
)

DRIVERS = [{"driver_id": 1, "driver": "AAA"}, {"driver_id": 2, "driver": "BBB"}]


def make_stored_lap(lap_id, **overrides):
    return {
        "lap_id": lap_id,
        "race_id": 1,
        "driver_id": 1,
        "attacking": 0,
        "defending": 0,
        **overrides,
    }


def make_warehouse(spark, folder, laps):
    """Build a single-season warehouse from (lap column overrides, coasting percentage) pairs."""
    tables = {
        "stored_races": [{"race_id": race_id, "season": 2025} for race_id in (1, 2, 3)],
        "stored_drivers": DRIVERS,
        "stored_laps": [
            make_stored_lap(n, **columns) for n, (columns, _) in enumerate(laps)
        ],
        "stored_features": [
            {"lap_id": n, "coasting_pct": value} for n, (_, value) in enumerate(laps)
        ],
    }
    return Stored.parquet(spark, write_tables(folder, **tables))


def test_telemetry_audit_counts_each_issue_type(spark, tmp_path):
    valid_values = {"x": 1, "y": 1, "throttle": 100}
    faults = {
        0: {},
        9: {"x": float("nan")},
        10: {"throttle": 104},
        20: {"throttle": None},
        200.5: {},
    }
    samples = [
        sample("AAA", seconds, **valid_values | fault)
        for seconds, fault in faults.items()
    ]
    laps = [
        make_lap("AAA", 1, 0, 10),
        make_lap("AAA", 2, 8, 20),
        make_lap("AAA", 3, 30, 40),
        make_lap("BBB", 1, None, 10),
    ]
    audit_df = telemetry_audit(
        spark,
        write_tables(tmp_path, race_laps=laps * 2, telemetry=samples + samples[:2]),
    )
    assert collect_tuples(audit_df, "*") == [
        (1, "AAA", 7, 5, 2, 1, 1, 2, 1, 180_500),
        (1, "BBB", 0, 0, 0, 0, 0, 0, 1, None),
    ]


def test_traffic_effect_weights_races_equally_and_requires_traffic_and_clean_air_laps(
    spark, tmp_path
):
    race1_laps = [
        ({}, 10),
        ({}, 20),
        ({}, None),
        ({"attacking": 1}, 30),
        ({"attacking": None}, 99),
    ]
    race2_laps = [
        ({"race_id": 2}, 5),
        ({"race_id": 2, "attacking": None, "defending": 1}, 10),
    ]
    stored = make_warehouse(
        spark, tmp_path, [*race1_laps, *race2_laps, ({"race_id": 3}, 77)]
    )
    assert collect_tuples(profiles.traffic_effect(stored), "*") == [
        ("AAA", "coasting_pct", 2, 20, 10, 10)
    ]


def test_averages_differing_only_by_rounding_error_have_no_z_scores(spark, tmp_path):
    constant_laps = [({}, 0.1)] * 3 + [({"driver_id": 2}, 0.1)]
    stored = make_warehouse(
        spark,
        tmp_path,
        [*constant_laps, ({"race_id": 2}, 1), ({"race_id": 2, "driver_id": 2}, 2)],
    )
    assert collect_tuples(
        profiles.standardized_clean_air_laps(
            stored, 2025, ["coasting_pct"], averages=True
        ),
        "race_id",
    ) == [(2,), (2,)]


def test_style_drift_compares_with_earlier_races_ordered_by_start_time(spark):
    start_times = {1: 300, 2: 100, 3: 100, 4: None}
    schedule_df = make_df(
        spark,
        "race_schedule",
        [
            make_race(race_id, starts_at=at(time))
            for race_id, time in start_times.items()
        ],
    )
    rows = [
        (race_id, "AAA", 2025, pace)
        for race_id, pace in [(1, 0.0), (2, 1.0), (2, 3.0), (3, 6.0), (4, 9.0)]
    ]
    laps_df = spark.createDataFrame(
        rows, "race_id bigint, driver string, season int, pace double"
    )
    actual = collect_tuples(
        profiles.style_drift(laps_df, schedule_df, ["pace"]),
        "race_id",
        "n_earlier",
        "pace",
        "drift",
    )
    assert actual == [(1, 2, -4, 4), (2, 0, None, None), (3, 1, 4, 4)]


def test_prefix_sums_continue_across_partitions_of_large_group(spark, many_partitions):
    df = spark.range(1000).selectExpr("id", "id >= 900 AS late", "1 AS one")
    actual = with_prefix_sums(df, ["id", "one"], ["id"], "late").orderBy("id").collect()
    preceding_ids = [range(900 if n >= 900 else 0, n) for n in range(1000)]
    assert [(row.id_before, row.one_before) for row in actual] == [
        (sum(ids), len(ids)) for ids in preceding_ids
    ]


def test_reconciliation_identifies_current_stale_missing_surplus_and_duplicate_laps(
    spark, tmp_path
):
    lap_numbers_by_id = {1: 1, 2: 1, 3: 2, 4: 4, 5: None}
    folder = write_tables(
        tmp_path,
        race_schedule=[make_race(1)],
        race_laps=[make_lap("AAA", number) for number in (1, 2, 3)],
        stored_drivers=DRIVERS,
        stored_laps=[
            make_stored_lap(n, lap_number=number, attacking=int(n > 1))
            for n, number in lap_numbers_by_id.items()
        ],
        stored_features=[{"lap_id": 3, "apex_throttle": 50}],
    )
    assert collect_tuples(
        warehouse_reconciliation(spark, folder).drop("race_id", "driver"), "*"
    ) == [
        (1, 2, 1, "current", []),
        (2, 1, 3, "stale", ["apex_throttle", "attacking"]),
        (3, 0, None, "missing", None),
        (4, 1, 4, "surplus", None),
    ]
