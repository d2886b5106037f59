"""Tests for late data, crash recovery and compaction in streaming jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapflow.sources.exports import Exports
from lapflow.streaming import timing
from lapflow.streaming.job import read_file_stream
from tests.building import (
    SCHEMAS,
    make_arrow_table,
    entry,
    make_lap,
    sample,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes telemetry rows and runs a job until all available input is processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, *rows, **options):
        if rows:
            pq.write_table(
                make_arrow_table("telemetry", list(rows)),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job.start(
            read_file_stream(spark, str(input_dir), SCHEMAS["telemetry"]), **options
        ).awaitTermination()
        return job.result()

    return run_job


def close(driver, seconds, car="7"):
    return sample(driver, seconds, car_ahead=car, gap_ahead=0.5)


def test_late_sample_merges_sessions_and_duplicate_is_ignored(spark, tmp_path, feed):
    job = timing.CloseSpells(spark, str(tmp_path))
    assert (
        collect_tuples(
            feed(job, close("A", 0), close("A", 20), close("A", 30.001)), "n_samples"
        )
        == [(1,)] * 3
    )
    assert collect_tuples(feed(job, close("A", 10), close("A", 0)), "n_samples") == [
        (1,),
        (3,),
    ]


def test_lap_is_updated_to_defending_when_attacker_sample_arrives(
    spark, tmp_path, feed
):
    tables = {
        "race_laps": [make_lap("A"), make_lap("B")],
        "race_entries": [entry("A", "1", 1)],
    }
    job = timing.LapContext(
        spark,
        str(tmp_path),
        Exports.parquet(spark, write_tables(tmp_path / "static", **tables)),
    )
    assert collect_tuples(feed(job, close("A", 5)), "driver", "defending") == [("A", 0)]
    assert collect_tuples(feed(job, close("B", 2, car="1")), "driver", "defending") == [
        ("A", 1),
        ("B", 0),
    ]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, feed, committed
):
    class CrashingJob(timing.CloseSpells):
        def commit_batch(self, batch_df, batch_id):
            if committed:
                super().commit_batch(batch_df, batch_id)
            else:
                self.apply(batch_df, self.store.begin())
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        feed(CrashingJob(spark, str(tmp_path)), close("A", 0), close("A", 1))
    restarted_job = timing.CloseSpells(spark, str(tmp_path))
    assert collect_tuples(
        feed(restarted_job, close("A", 1), close("A", 2)), "n_samples"
    ) == [(3,)]


def test_closed_windows_ignore_late_samples_when_max_lateness_is_set(
    spark, tmp_path, feed
):
    job = timing.PedalWindows(spark, str(tmp_path), max_lateness="1 hour")
    feed(
        job,
        sample("A", 0, throttle=100),
        sample("A", 59.999, brake=True),
        sample("A", 10_000),
    )
    windows_df = feed(job, sample("A", 30), sample("A", 10_001))
    assert collect_tuples(
        windows_df, "n_samples", "full_throttle_pct", "braking_pct"
    ) == [(2, 0, 0), (2, 50, 50)]


def test_compaction_between_batches_preserves_rows_and_batch_ids(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr("lapflow.streaming.job.MAX_FOLDERS", 1)
    job = timing.PedalWindows(spark, str(tmp_path))
    feed(job, sample("A", 0), sample("B", 0))
    assert collect_tuples(feed(job, sample("A", 1)), "driver", "n_samples") == [
        ("A", 2),
        ("B", 1),
    ]
    assert (job.store.snapshot().n_folders, job.store.snapshot().notes) == (
        1,
        {"batch": 1},
    )


def test_state_partition_count_is_configurable(spark, tmp_path, feed):
    feed(timing.PedalWindows(spark, str(tmp_path)), sample("A", 0), state_partitions=3)
    assert sorted(path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")) == [
        "0",
        "1",
        "2",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_batch_does_not_read_or_rewrite_samples_in_other_partitions(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr("lapflow.streaming.job.MAX_FOLDERS", 1)
    static_dir = write_tables(
        tmp_path / "static", race_laps=[make_lap("A"), make_lap("A", race_id=5000)]
    )
    job = timing.LapFeatures(spark, str(tmp_path), Exports.parquet(spark, static_dir))
    feed(job, sample("A", 0))
    # Corrupt the first partition's files so that any job that reads them fails.
    corrupted_files = sorted(
        tmp_path.glob("tables/*/trace_pieces*/race_block=0/*.parquet")
    )
    for file in corrupted_files:
        file.write_bytes(b"unreadable")
    result_df = feed(job, sample("A", 0, 5000), sample("A", 1, 5000))
    assert collect_tuples(result_df, "race_id", "n_samples") == [(1, 1), (5000, 2)]
    assert (
        corrupted_files
        and sorted(tmp_path.glob("tables/*/trace_pieces*/race_block=0/*.parquet"))
        == corrupted_files
    )


def test_compaction_rewrites_only_recently_modified_partitions(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr("lapflow.streaming.job.MAX_FOLDERS", 2)
    job = timing.PedalWindows(spark, str(tmp_path))

    def get_partition_files(race_block):
        partition_df = (
            job.store.snapshot()
            .ever_added("result")
            .filter(f"race_block = {race_block}")
        )
        return set(collect_tuples(partition_df.selectExpr("input_file_name()"), "*"))

    feed(job, sample("A", 0), sample("A", 0, 5000))
    feed(job, sample("A", 1))
    cold_files = get_partition_files(0)
    hot_files = get_partition_files(4)
    feed(job, sample("A", 1, 5000))
    assert collect_tuples(feed(job, sample("A", 2, 5000)), "race_id", "n_samples") == [
        (1, 2),
        (5000, 3),
    ]
    assert (
        get_partition_files(0) == cold_files != set()
        and len(get_partition_files(4)) == 1
        and get_partition_files(4) != hot_files
    )
    assert collect_tuples(feed(job, sample("A", 2)), "race_id", "n_samples") == [
        (1, 3),
        (5000, 3),
    ]
