"""Test warehouse and landing zone guarantees under reruns, job failures and concurrent writes."""

import re
import shutil

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from lapflow.errors import KeyViolationError, SchemaError, WriteConflictError
from lapflow.operators import audits, profiles
from lapflow.operators.samples import clean_channels
from lapflow.plans import ingest, maintenance
from lapflow.sources.csv_files import (
    read_csv_exports,
    read_csv_export,
    write_csv_exports,
)
from lapflow.sources.exports import Exports, read_parquet
from lapflow.sources.landing import LandingZone
from lapflow.sources.schemas import EXPORT_SCHEMAS, WAREHOUSE_SCHEMAS
from lapflow.sources.warehouse import Stored, Warehouse
from tests.building import (
    entry,
    make_df,
    make_lap,
    make_race,
    sample,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def small_folder(tmp_path_factory):
    """Write a dataset where race 1 is stored from a stale export, race 2 is new and race 8 has orphaned laps."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        race_schedule=[make_race(1), make_race(2), make_race(3, is_testing=True)],
        race_entries=[
            entry("NEW", "5", 1, race_id, team_name=f"team {race_id}")
            for race_id in (1, 2)
        ],
        race_laps=[
            make_lap(driver, race_id=race_id)
            for driver in ("OLD", "NEW")
            for race_id in (1, 2, 3)
        ],
        telemetry=[
            sample("OLD", second, race_id, throttle=100)
            for second in (1, 2)
            for race_id in (1, 2)
        ],
        stored_races=[
            {"race_id": 1, "season": 2025, "circuit": "as stored"},
            {"race_id": 8},
        ],
        stored_drivers=[{"driver_id": 4, "driver": "OLD"}],
        stored_laps=[
            {"lap_id": 7, "race_id": 1, "driver_id": 4, "lap_number": 1},
            *(
                {"lap_id": 9 + n, "race_id": 8, "driver_id": 5 + n, "lap_number": 1}
                for n in range(40)
            ),
        ],
        stored_features=[
            {"lap_id": 7, "full_throttle_pct": 1.0},
            {"lap_id": 500, "full_throttle_pct": 2.0},
        ],
    )


@pytest.fixture
def exports(spark, small_folder):
    return Exports.parquet(spark, small_folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_new_warehouse_has_empty_tables_with_expected_schemas(warehouse):
    for name, schema in WAREHOUSE_SCHEMAS.items():
        assert warehouse.read(name).schema == schema
        assert warehouse.read(name).isEmpty()


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({"stored_races": [{"race_id": None}]}, "races.race_id is null"),
        ({"stored_features": [{"lap_id": 3}] * 2}, "features.lap_id repeats"),
        (
            {"stored_drivers": [{"driver_id": n, "driver": "AAA"} for n in (1, 2)]},
            "drivers.driver repeats",
        ),
    ],
)
def test_key_violation_fails_import_without_committing(
    spark, tmp_path, warehouse, tables, message
):
    with pytest.raises(KeyViolationError, match=message):
        warehouse.set_up(
            Stored.parquet(spark, write_tables(tmp_path / "dump", **tables))
        )
    assert warehouse.snapshot().version is None


def test_incremental_load_replaces_only_loaded_races(
    spark, small_folder, exports, warehouse
):
    dump = Stored.parquet(spark, small_folder)
    assert collect_tuples(
        ingest.load_races(warehouse.set_up(dump), exports), "race_id"
    ) == [(1,), (2,)]
    stored = warehouse.stored()
    version = warehouse.snapshot().version

    assert collect_tuples(stored.races, "race_id", "circuit") == [
        (1, "as stored"),
        (2, "Ring"),
        (8, None),
    ]
    assert collect_tuples(stored.drivers, "driver", "team_name") == [
        ("NEW", "team 1"),
        ("OLD", None),
    ]
    new_lap_ids = {row.lap_id for row in stored.laps.filter("race_id < 8").collect()}
    assert len(new_lap_ids) == 4
    assert min(new_lap_ids) > 500
    assert {row.lap_id for row in stored.features.collect()} == new_lap_ids | {500}
    # A new driver must not be assigned a driver_id that orphaned laps still reference.
    assert collect_tuples(audits.find_orphan_keys(stored), "*") == collect_tuples(
        audits.find_orphan_keys(dump), "*"
    )

    assert ingest.load_races(warehouse, exports).isEmpty()
    assert warehouse.snapshot().version == version


def test_failed_load_commits_nothing_and_can_be_retried(
    exports, warehouse, monkeypatch
):
    def raise_disk_error(_):
        raise OSError("disk lost")

    ingest.load_races(warehouse, exports, races=[1])
    initial_lap_ids = collect_tuples(warehouse.read("laps"), "lap_id")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(ingest.RaceLoad, "write_features", raise_disk_error)
        ingest.backfill_season(warehouse, exports, 2025)
    assert collect_tuples(warehouse.read("laps"), "lap_id") == initial_lap_ids
    assert collect_tuples(warehouse.read("races"), "race_id") == [(1,)]

    assert collect_tuples(
        ingest.backfill_season(warehouse, exports, 2025), "race_id"
    ) == [(2,)]
    assert (
        collect_tuples(warehouse.read("laps").filter("race_id = 1"), "lap_id")
        == initial_lap_ids
    )
    assert warehouse.read("features").count() == 4


def test_reload_overwrites_race_with_corrected_export(exports, warehouse):
    ingest.load_races(warehouse, exports, races=[1])
    corrected_laps_df = exports.laps.filter("driver = 'OLD'")
    corrected_exports = Exports(
        lambda name: corrected_laps_df if name == "race_laps" else exports.table(name)
    )
    ingest.load_races(warehouse, corrected_exports, races=[1], reload=True)
    assert collect_tuples(
        maintenance.summarize_races(warehouse.stored()), "race_id", "n_laps"
    ) == [(1, 1)]
    assert warehouse.read("features").count() == 1


def test_reads_are_snapshot_isolated_and_compaction_preserves_rows(
    spark, small_folder, exports, warehouse
):
    initial_snapshot = warehouse.set_up(Stored.parquet(spark, small_folder)).stored()
    maintenance.refresh_features(warehouse, exports)
    refreshed_rows = [(500, 2.0), (7, 100.0)]
    assert (
        collect_tuples(warehouse.read("features"), "lap_id", "full_throttle_pct")
        == refreshed_rows
    )
    warehouse.compact()
    assert (
        collect_tuples(warehouse.read("features"), "lap_id", "full_throttle_pct")
        == refreshed_rows
    )
    assert collect_tuples(initial_snapshot.features, "lap_id", "full_throttle_pct") == [
        (500, 2.0),
        (7, 1.0),
    ]


def test_second_concurrent_commit_raises_write_conflict(exports, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append("races", exports.schedule.filter("race_id = 1"))
    second_txn.append("races", exports.schedule.filter("race_id = 2"))
    first_txn.commit()
    with pytest.raises(WriteConflictError):
        second_txn.commit()
    assert collect_tuples(warehouse.read("races"), "race_id") == [(1,)]


def test_landing_zone_ignores_uncommitted_writes_and_prunes_partitions(
    spark, exports, tmp_path, capsys
):
    zone = LandingZone(spark, str(tmp_path))
    zone.begin().append("telemetry", exports.telemetry)
    assert zone.inventory().isEmpty()
    zone.land(exports)
    assert collect_tuples(
        zone.inventory(), "race_id", "n_samples", "landed_in_run"
    ) == [(1, 2, 1), (2, 2, 1), (3, 0, 1)]
    single_race_df = zone.exports(exports.schedule, races=[2]).telemetry
    assert collect_tuples(single_race_df, "race_id") == [(2,), (2,)]
    single_race_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*race_block.*\nPushedFilters: .*race_id,2",
        capsys.readouterr().out,
    )


def test_read_parquet_allows_only_optional_columns_to_be_missing(
    spark, exports, tmp_path
):
    schema = EXPORT_SCHEMAS["telemetry"]
    exports.telemetry.drop("z", "car_status").write.parquet(
        str(tmp_path / "lean"), partitionBy="race_id"
    )
    exports.telemetry.drop("brake").write.parquet(str(tmp_path / "broken"))
    assert collect_tuples(
        read_parquet(spark, str(tmp_path / "lean"), schema), "race_id", "z"
    )[0] == (1, None)
    with pytest.raises(SchemaError, match="lacks required columns: brake"):
        read_parquet(spark, str(tmp_path / "broken"), schema)


@pytest.mark.parametrize(
    ("broken", "max_doubtful"), [("a", 200), ("z", 200), ("z z", 0)]
)
def test_single_file_missing_required_column_fails_load_without_committing(
    spark, small_folder, tmp_path, monkeypatch, broken, max_doubtful
):
    monkeypatch.setattr("lapflow.sources.footers.MAX_DOUBTFUL_FILES", max_doubtful)
    source_dir = shutil.copytree(
        small_folder,
        tmp_path / "feed",
        ignore=shutil.ignore_patterns("telemetry.parquet"),
    )
    samples = pq.read_table(f"{small_folder}/telemetry.parquet")
    (source_dir / "telemetry.parquet").mkdir()
    pq.write_table(samples, source_dir / "telemetry.parquet" / "m.parquet")
    pq.write_table(
        samples.drop_columns("brake"),
        source_dir / "telemetry.parquet" / f"{broken}.parquet",
    )
    target = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(
        SchemaError, match=f"{broken}.parquet lacks required columns: brake"
    ):
        ingest.load_races(target, Exports.parquet(spark, str(source_dir)))
    assert target.snapshot().version is None


@pytest.mark.parametrize(
    ("left_out", "stray"), [("1.json", []), ("none", ["_SUCCESS", "9.json.tmp"])]
)
def test_latest_version_lookup_tolerates_unrelated_files_and_version_gaps(
    spark, tmp_path, left_out, stray
):
    def register_race(warehouse_dir, race_id):
        ingest.register_races(
            Warehouse(spark, str(warehouse_dir)),
            make_df(spark, "race_schedule", [make_race(race_id)]),
        )

    register_race(tmp_path / "first", 1)
    register_race(tmp_path / "first", 2)
    copy_dir = shutil.copytree(
        tmp_path / "first", tmp_path / "copy", ignore=shutil.ignore_patterns(left_out)
    )
    for name in stray:
        (copy_dir / "published" / name).touch()
    register_race(copy_dir, 3)
    assert collect_tuples(Warehouse(spark, str(copy_dir)).read("races"), "race_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_csv_round_trip_preserves_values(spark, odd_folder, tmp_path):
    exports = Exports.parquet(spark, odd_folder)
    write_csv_exports(spark, exports, str(tmp_path), ("race_entries", "telemetry"))
    csv_exports = read_csv_exports(spark, str(tmp_path))
    assert collect_tuples(csv_exports.entries, "*") == collect_tuples(
        exports.entries, "*"
    )
    assert collect_tuples(clean_channels(csv_exports.telemetry), "*") == collect_tuples(
        clean_channels(exports.telemetry), "*"
    )


def test_csv_reader_resolves_columns_by_name_and_rejects_invalid_files(spark, tmp_path):
    def parse_markers_csv(filename, content):
        (tmp_path / filename).write_text(content)
        return collect_tuples(
            read_csv_export(
                spark, str(tmp_path / filename), EXPORT_SCHEMAS["corner_markers"]
            ),
            "*",
        )

    assert parse_markers_csv(
        "reordered.csv", "y,note,x,corner_no,race_id\nNaN,hairpin,1.5,2,3\n"
    ) == [(3, 2, 1.5, None)]
    with pytest.raises(SchemaError, match="corner_no"):
        parse_markers_csv("short.csv", "race_id,x,y\n1,2,3\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        parse_markers_csv("unreadable.csv", "race_id,corner_no,x,y\n1,2,left,4\n")


def test_feature_matrix_selects_races_and_features_and_rejects_unknown_features(spark):
    laps = [
        {"lap_id": n, "race_id": n, "driver_id": 1, "attacking": 0, "defending": 0}
        for n in (1, 2)
    ]
    tables = {
        "races": [{"race_id": 1}, {"race_id": 2}],
        "drivers": [{"driver_id": 1, "driver": "AAA"}],
        "laps": laps,
        "features": [{"lap_id": n, "apex_throttle": 5.0} for n in (1, 2)],
    }
    stored = Stored(lambda name: make_df(spark, f"stored_{name}", tables[name]))
    assert collect_tuples(
        profiles.feature_matrix(stored, ["apex_throttle"], races=[2]), "*"
    ) == [(2, 2, None, "AAA", 5.0)]
    assert profiles.feature_matrix(stored).isEmpty()
    with pytest.raises(SchemaError, match="unknown features: gear"):
        profiles.feature_matrix(stored, ["gear"])
