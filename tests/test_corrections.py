"""Tests for content-based change detection of corrected races in an export delivery."""

import re

import pytest

from lapflow.operators.audits import find_orphan_keys
from lapflow.plans.corrections import (
    compute_race_fingerprints,
    diff_laps,
    load_changed_races,
    deduplicate_export,
)
from lapflow.sources.exports import Exports
from lapflow.sources.warehouse import Warehouse
from tests.building import (
    entry,
    make_lap,
    make_race,
    sample,
    collect_tuples,
    write_tables,
)
from tests.plans import get_plan_text


@pytest.fixture
def delivery(spark, tmp_path):
    return lambda name, **tables: Exports.parquet(
        spark, write_tables(tmp_path / name, **tables)
    )


def test_fingerprint_ignores_only_row_order_duplicates_and_null_representation(
    delivery,
):
    def collect_fingerprints(name, **tables):
        return dict(
            collect_tuples(compute_race_fingerprints(delivery(name, **tables)), "*")
        )

    original_samples = [sample("A", 0, speed=float("nan")), sample("A", 1, x=0.0)]
    equivalent_samples = [sample("A", 1, x=-0.0), sample("A", 0), sample("A", 0)]
    first = collect_fingerprints(
        "first",
        telemetry=[
            *original_samples,
            sample("A", 0, 2, x=5),
            sample("A", 0, 3),
            sample("A", 0, 4, z=1),
        ],
    )
    changed_samples = [
        sample("A", 0, 2, y=5),
        sample("A", 0, 3),
        sample("A", 0, 4, z=2),
    ]
    second = collect_fingerprints(
        "second",
        telemetry=[*changed_samples, *equivalent_samples],
        race_entries=[entry("A", "7", 1, race_id=3)],
    )
    assert [first[race_id] == second[race_id] for race_id in (1, 2, 3, 4)] == [
        True,
        False,
        False,
        False,
    ]


def test_load_replaces_only_changed_races_and_is_idempotent(spark, delivery, tmp_path):
    """Race 1 is unchanged, 2 is corrected, 3 has its laps removed, 4 is not redelivered and 5 is new."""
    common_tables = {
        "race_schedule": [make_race(n) for n in range(1, 6)],
        "race_entries": [entry("A", "7", 1, race_id=3)],
    }
    common_laps = [
        make_lap("A", race_id=1),
        make_lap("A", race_id=2),
        make_lap("A", 2, 100, 200, race_id=2),
    ]
    first_laps = [make_lap("A", race_id=3), make_lap("A", race_id=4)]
    second_laps = [make_lap("B", race_id=2), make_lap("A", race_id=5)]
    first = delivery(
        "first",
        race_laps=common_laps + first_laps,
        telemetry=[sample("A", 1, 2, throttle=104)],
        **common_tables,
    )
    second = delivery(
        "second",
        race_laps=second_laps + common_laps * 2,
        telemetry=[sample("A", 1, 2, throttle=100)],
        **common_tables,
    )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_tuples(
        load_changed_races(warehouse, first), "race_id", "reloaded"
    ) == [(n, False) for n in (1, 2, 3, 4)]
    before = warehouse.stored()
    assert collect_tuples(
        load_changed_races(warehouse, second), "race_id", "reloaded"
    ) == [(2, True), (3, True), (5, False)]
    after = warehouse.stored()
    version = warehouse.snapshot().version

    assert collect_tuples(
        diff_laps(before, after),
        "race_id",
        "driver",
        "lap_number",
        "outcome",
        "full_throttle_pct",
    ) == [
        (1, "A", 1, "unchanged", None),
        (2, "A", 1, "updated", 100),
        (2, "A", 2, "unchanged", None),
        (2, "B", 1, "added", None),
        (3, "A", 1, "removed", None),
        (4, "A", 1, "unchanged", None),
        (5, "A", 1, "added", None),
    ]
    assert collect_tuples(
        after.laps.filter("race_id IN (1, 4)"), "*"
    ) == collect_tuples(before.laps.filter("race_id IN (1, 4)"), "*")
    assert collect_tuples(after.drivers.filter("driver = 'A'"), "*") == collect_tuples(
        before.drivers, "*"
    )
    assert find_orphan_keys(after).isEmpty()
    assert (
        load_changed_races(warehouse, second).isEmpty()
        and warehouse.snapshot().version == version
    )


def test_deduplication_bounds_task_size_and_keeps_time_slot_in_one_partition(
    delivery, monkeypatch
):
    for limit_name in ("ROWS_PER_TASK", "DIGESTS_PER_TASK"):
        monkeypatch.setattr(f"lapflow.plans.corrections.{limit_name}", 2)
    exports = delivery(
        "twice", telemetry=[sample("A", n / 1000, x=n) for n in reversed(range(70))] * 2
    )
    assert re.search(
        r"hashpartitioning\(digest#\w+, 70\)",
        get_plan_text(compute_race_fingerprints(exports)),
    )
    deduplicated_df = deduplicate_export(exports.telemetry)
    assert deduplicated_df.schema == exports.telemetry.schema
    rows = deduplicated_df.selectExpr("x", "spark_partition_id() AS task").collect()
    assert [row.x for row in rows] == list(range(70)) and len(
        {row.task for row in rows}
    ) == 1
