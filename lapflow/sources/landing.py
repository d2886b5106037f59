"""A landing zone that ingests each race's raw exports exactly once and stores them unmodified."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapflow.columns import CAR_KEY
from lapflow.operators.joins import Races, keep_races, races_in
from lapflow.operators.samples import STORED_SLOT, sample_slot
from lapflow.runtime import materialize, run_concurrently
from lapflow.sources.exports import Exports
from lapflow.sources.schemas import (
    BIGINT,
    EXPORT_SCHEMAS,
    INT,
    SESSION_TABLES,
    build_schema,
)
from lapflow.sources.tables import TableSpec, TableSet

ROW_COUNT_COLUMNS = dict(
    zip(SESSION_TABLES, ("n_entries", "n_markers", "n_laps", "n_samples"))
)


class LandingZone(TableSet):
    """Entry lists, markers, laps and telemetry of ingested races, partitioned and sorted by race.

    Telemetry also gets a derived time slot column and is bucketed into ``n_buckets`` by car and slot. It is shuffled
    only on ingestion: downstream jobs pack the samples and join them to their laps without shuffling them again.
    By default the bucket count is derived from the size of the first telemetry export.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int | None = None):
        specs = {
            name: TableSpec(EXPORT_SCHEMAS[name], ["race_id"], partitioned=True)
            for name in SESSION_TABLES
        }
        telemetry_schema = StructType(
            [*EXPORT_SCHEMAS["telemetry"], *build_schema(**{STORED_SLOT: BIGINT})]
        )
        specs["telemetry"] = TableSpec(
            telemetry_schema,
            ["race_id"],
            partitioned=True,
            bucketed_by=[*CAR_KEY, STORED_SLOT],
            derived={STORED_SLOT: sample_slot()},
        )
        specs["landed"] = TableSpec(
            build_schema(race_id=BIGINT, landed_in_run=INT), ["race_id"]
        )
        super().__init__(spark, root, specs, n_buckets)

    def land(self, source: Exports, races: Races | None = None) -> None:
        """Ingest the new races in ``source``, optionally limited to ``races``. A failed run commits nothing."""
        txn = self.begin()
        run_number = txn.before.notes.get("runs", 0) + 1
        races_df = reduce(
            DataFrame.union,
            (source.table(name).select("race_id") for name in SESSION_TABLES),
        ).distinct()
        races_df = (
            materialize(races_df)
            if races is None
            else keep_races(materialize(races_df), races)
        )
        new_races_df = races_df.join(txn.before.read("landed"), "race_id", "left_anti")
        new_races = races_in(new_races_df)
        if new_races == []:
            return
        txn.size_buckets("telemetry", source.telemetry)
        dfs = {
            name: keep_races(source.table(name), new_races) for name in SESSION_TABLES
        }
        dfs["landed"] = new_races_df.withColumn("landed_in_run", F.lit(run_number))
        run_concurrently(
            self.spark, *(partial(txn.append, name, df) for name, df in dfs.items())
        )
        txn.commit(runs=run_number)

    def exports(self, schedule: DataFrame, races: list[int] | None = None) -> Exports:
        """Return the ingested exports, optionally pruned to ``races``. The schedule is not stored, so pass it in."""
        snapshot = self.snapshot()
        return Exports(
            lambda name: (
                schedule if name == "race_schedule" else snapshot.read(name, races)
            )
        )

    def inventory(self) -> DataFrame:
        """Return each ingested race with its row count per export and the run that ingested it."""
        snapshot = self.snapshot()
        union_df = reduce(
            DataFrame.union,
            (
                snapshot.read(name).select("race_id", F.lit(name).alias("export"))
                for name in SESSION_TABLES
            ),
        )
        counts_df = union_df.groupBy("race_id").agg(
            *(
                F.count_if(F.col("export") == name).alias(count_col)
                for name, count_col in ROW_COUNT_COLUMNS.items()
            )
        )
        return counts_df.join(snapshot.read("landed"), "race_id")
