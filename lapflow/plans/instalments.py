"""Import a large warehouse dump in separately committed batches, so that a failure loses at most one batch."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.errors import LapflowError
from lapflow.operators.joins import join_summary
from lapflow.operators.ranking import rank_globally
from lapflow.runtime import run_concurrently, scratch_path
from lapflow.sources.schemas import WAREHOUSE_SCHEMAS
from lapflow.sources.warehouse import Stored, Warehouse, check_keys


def import_in_batches(warehouse: Warehouse, dump: Stored, n_batches: int) -> Warehouse:
    """Import a dump like ``Warehouse.set_up``, but in ``n_batches`` commits that each contain only complete races.

    Rerunning with the same dump and batch count resumes after the last commit, or is a no-op if the import finished.
    """
    if n_batches < 1:
        raise ValueError("an import needs at least one instalment")
    snapshot = warehouse.snapshot()
    names = list(WAREHOUSE_SCHEMAS)
    if set(names) <= set(snapshot.notes.get("imported", [])):
        return warehouse
    n_committed, n_planned = snapshot.notes.get("instalments", (0, n_batches))
    if n_planned != n_batches:
        raise LapflowError(f"this import was begun in {n_planned} instalments")
    if not n_committed and any(map(snapshot.was_written, names)):
        raise LapflowError("cannot import into tables that were already loaded")

    check_keys(dump, names)
    tables = assign_import_batches(dump, n_batches)
    for batch_id in range(n_committed, n_batches):
        change, in_batch = warehouse.begin(), F.col("instalment") == batch_id
        batch = {name: df.filter(in_batch) for name, df in tables.items()}
        if batch_id == 0:
            batch["drivers"] = dump.drivers
        run_concurrently(
            warehouse.spark,
            *(partial(change.append, name, df) for name, df in batch.items()),
        )
        change.commit(
            instalments=[batch_id + 1, n_batches],
            imported=names if batch_id + 1 == n_batches else [],
        )
    return warehouse


def assign_import_batches(dump: Stored, n_batches: int) -> dict[str, DataFrame]:
    """Return the races, laps and features with a zero-based batch number in ``instalment``.

    Races are split into roughly equal batches in id order. Laps and features inherit their race's batch and are
    staged so that each batch can be read independently. Orphaned laps and features go in the last batch.
    """

    def inherit_parent_batch(
        df: DataFrame, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        joined = join_summary(
            df, parent_df.select(join_key, "instalment"), join_key, "left"
        )
        return _stage_by_batch(joined.fillna(n_batches - 1, ["instalment"]))

    races, n_races = rank_globally(dump.races, ["race_id"])
    races = races.withColumn(
        "instalment", F.expr(f"int(rank * {n_batches} div {max(n_races, 1)})")
    ).drop("rank")
    laps = inherit_parent_batch(dump.laps, races, "race_id")
    return {
        "races": races,
        "laps": laps,
        "features": inherit_parent_batch(dump.features, laps, "lap_id"),
    }


def _stage_by_batch(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "instalments")
    df.write.parquet(path, partitionBy="instalment")
    return df.sparkSession.read.schema(df.schema).parquet(path)
