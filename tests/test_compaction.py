"""Tests for batched imports, verified compaction and cleanup of a job's own superseded folders."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapflow.cli import main
from lapflow.errors import LapflowError, RowMismatchError
from lapflow.plans.compaction import (
    compact_and_verify,
    count_data_files,
    diff_row_counts,
)
from lapflow.plans.instalments import import_in_batches, assign_import_batches
from lapflow.plans.maintenance import remove_duplicate_laps
from lapflow.queries.warehouse import warehouse_compaction
from lapflow.sources.files import FileStore
from lapflow.sources.schemas import WAREHOUSE_SCHEMAS
from lapflow.sources.tables import Change
from lapflow.sources.warehouse import Stored, Warehouse
from tests.building import collect_tuples, write_tables
from tests.plans import get_shuffle_columns


@pytest.fixture(scope="module")
def dump_folder(tmp_path_factory):
    """Lap 5 duplicates lap 1, laps 6 and 7 have no known race, lap 2 has no features, and feature row 9 has no lap."""
    race_ids_by_lap = {1: 10, 2: 20, 3: 30, 4: 40, 5: 10, 6: None, 7: 5}
    return write_tables(
        tmp_path_factory.mktemp("dump"),
        stored_races=[
            {"race_id": race_id, "season": 2025} for race_id in (40, 10, 30, 20)
        ],
        stored_drivers=[{"driver_id": 1, "driver": "AAA"}],
        stored_laps=[
            {"lap_id": i, "race_id": race, "driver_id": 1, "lap_number": 1}
            for i, race in race_ids_by_lap.items()
        ],
        stored_features=[
            {"lap_id": i, "coasting_pct": i / 2} for i in (1, 3, 4, 5, 6, 9)
        ],
    )


@pytest.fixture
def dump(spark, dump_folder):
    return Stored.parquet(spark, dump_folder)


@pytest.fixture
def warehouse(spark, dump, tmp_path):
    return import_in_batches(Warehouse(spark, tmp_path / "warehouse", 2), dump, 2)


def collect_tables(stored):
    return {
        name: collect_tuples(stored.table(name), *schema.names)
        for name, schema in WAREHOUSE_SCHEMAS.items()
    }


def list_data_files(warehouse):
    return set(Path(warehouse.folder.root).rglob("*.parquet"))


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.folder.root)


def test_laps_and_features_are_batched_by_race_with_orphans_last(dump):
    tables = assign_import_batches(dump, 2)
    key_columns = {"races": "race_id", "laps": "lap_id", "features": "lap_id"}
    first_batch = {
        name: collect_tuples(df.filter("instalment = 0"), key_columns[name])
        for name, df in tables.items()
    }
    assert first_batch == {
        "races": [(10,), (20,)],
        "laps": [(1,), (2,), (5,)],
        "features": [(1,), (5,)],
    }
    assert collect_tuples(tables["laps"].filter("instalment = 1"), "lap_id") == [
        (3,),
        (4,),
        (6,),
        (7,),
    ]
    assert collect_tuples(tables["features"].filter("instalment = 1"), "lap_id") == [
        (3,),
        (4,),
        (6,),
        (9,),
    ]


def test_failed_import_resumes_from_last_commit(
    spark, dump, dump_folder, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", 2)
    original_commit = Change.commit

    def fail_after_first_commit(change, **metadata):
        if change.before.version:
            raise ConnectionError
        original_commit(change, **metadata)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Change, "commit", fail_after_first_commit)
        import_in_batches(warehouse, dump, 2)
    assert collect_tuples(warehouse.read("laps"), "lap_id") == [(1,), (2,), (5,)]
    with pytest.raises(LapflowError, match="begun in 2"):
        import_in_batches(warehouse, dump, 3)

    for _ in range(2):
        assert (
            main(
                [
                    "setup",
                    "--dump",
                    dump_folder,
                    "--warehouse",
                    warehouse.folder.root,
                    "--instalments",
                    "2",
                ]
            )
            == 0
        )
    assert collect_tables(warehouse.stored()) == collect_tables(dump)


def test_compaction_preserves_rows_reduces_file_count_and_is_idempotent(warehouse):
    remove_duplicate_laps(warehouse)
    rows_before = collect_tables(warehouse.stored())
    files_before = list_data_files(warehouse)
    assert compact_and_verify(warehouse) == ["races", "laps", "features"]
    warehouse.discard_superseded()
    files_after = list_data_files(warehouse)
    assert count_data_files(warehouse) == len(files_after) < len(files_before)
    assert {path.parent.name for path in files_after & files_before} == {
        "drivers-added-0"
    }
    assert (
        compact_and_verify(warehouse) == []
        and list_data_files(warehouse) == files_after
    )
    assert collect_tables(reopen_warehouse(warehouse).stored()) == rows_before


def test_failed_compaction_is_not_committed_and_next_run_cleans_up(
    warehouse, dump, monkeypatch
):
    original_append = Change.append
    files_before = list_data_files(warehouse)
    with monkeypatch.context() as patch, pytest.raises(RowMismatchError, match="laps"):
        patch.setattr(
            Change,
            "append",
            lambda change, name, df: original_append(change, name, df.limit(6)),
        )
        compact_and_verify(warehouse)
    orphan_files = list_data_files(warehouse) - files_before
    assert orphan_files and collect_tables(
        reopen_warehouse(warehouse).stored()
    ) == collect_tables(dump)

    compact_and_verify(warehouse)
    warehouse.discard_superseded()
    assert not orphan_files & list_data_files(warehouse)
    assert collect_tables(reopen_warehouse(warehouse).stored()) == collect_tables(dump)


def test_cleanup_keeps_folders_of_other_jobs_and_open_transactions(warehouse, dump):
    files_before = list_data_files(warehouse)
    other_warehouse = reopen_warehouse(warehouse)
    compact_and_verify(other_warehouse)
    change = other_warehouse.begin()
    change.append("races", dump.races.withColumn("race_id", F.col("race_id") + 1))
    other_warehouse.discard_superseded()
    change.commit()
    assert (
        files_before < list_data_files(other_warehouse)
        and other_warehouse.read("races").count() == 8
    )


def test_file_store_only_removes_folders_it_created(spark, tmp_path):
    file_store = FileStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        file_store.fill_own_folder(str(tmp_path), file_store.make_folder)
    with pytest.raises(PermissionError):
        file_store.remove_own_folder(str(tmp_path))


def test_diff_detects_missing_duplicated_and_modified_rows(spark):
    before_df = spark.sql("VALUES (1, 'a'), (2, NULL), (3, 'c'), (4, 'd'), (5, NULL)")
    after_df = spark.sql("VALUES (2, NULL), (3, 'c'), (3, 'c'), (4, 'd'), (5, 'e')")
    assert collect_tuples(diff_row_counts(before_df, after_df), "*") == [
        (1, "a", -1),
        (3, "c", 1),
        (5, "e", 1),
        (5, None, -1),
    ]


def test_bucketed_tables_are_compared_without_a_shuffle(warehouse, fixed_plans):
    features_df = warehouse.read("features")
    assert (
        get_shuffle_columns(
            diff_row_counts(
                features_df, warehouse.begin().replace("features", features_df)
            )
        )
        == []
    )


def test_migration_produces_expected_rows(spark, dump_folder):
    result_df = warehouse_compaction(spark, dump_folder, 2)
    assert collect_tuples(
        result_df,
        "lap_id",
        "has_lap",
        "has_features",
        "race_id",
        "season",
        "driver",
        "coasting_pct",
    ) == [
        (1, True, True, 10, 2025, "AAA", 0.5),
        (2, True, False, 20, 2025, "AAA", None),
        (3, True, True, 30, 2025, "AAA", 1.5),
        (4, True, True, 40, 2025, "AAA", 2.0),
        (6, True, True, None, None, "AAA", 3.0),
        (7, True, False, 5, None, "AAA", None),
        (9, False, True, None, None, None, 4.5),
    ]
    assert result_df.filter("files_after >= files_before").isEmpty()


def test_compaction_leaves_one_file_per_bucket(spark, folder):
    n_buckets = spark.sparkContext.defaultParallelism
    assert (
        warehouse_compaction(spark, folder, 3).first().files_after == 2 * n_buckets + 2
    )


def test_empty_dump_migrates_to_empty_warehouse(spark, tmp_path):
    assert warehouse_compaction(spark, write_tables(tmp_path), 2).isEmpty()
