"""Change detection and incremental reloads for a feed that redelivers races without flagging the corrected ones."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.columns import LAP_KEY, SAMPLE_KEY
from lapflow.functions.numeric import nan_to_null
from lapflow.operators.joins import join_summary, races_in, with_exists_flag
from lapflow.operators.samples import SLOT_KEY, time_slot
from lapflow.operators.schedule import championship_races
from lapflow.plans.ingest import LoadConfig, RaceLoad
from lapflow.plans.maintenance import RECONCILED_COLUMNS, TOLERANCE, mismatched_fields
from lapflow.runtime import materialize
from lapflow.sources.exports import Exports
from lapflow.sources.schemas import DOUBLE, EXPORT_SCHEMAS, SESSION_TABLES
from lapflow.sources.warehouse import Stored, Warehouse

# Duplicates are rare, so map-side deduplication would only spill. Repartition into tasks of these sizes first.
DIGESTS_PER_TASK = 2_000_000
ROWS_PER_TASK = 500_000


def deduplicate_export(export: DataFrame) -> DataFrame:
    """Drop duplicate rows. Samples stay clustered by car and time slot, so they still pack and compress well."""
    if "sample_ts" not in export.columns:
        return export.distinct()
    partitioned = export.withColumn("slot", time_slot("sample_ts")).repartition(
        _n_tasks(export, ROWS_PER_TASK), *SLOT_KEY
    )
    return partitioned.distinct().drop("slot").sortWithinPartitions(*SAMPLE_KEY)


def compute_race_fingerprints(exports: Exports) -> DataFrame:
    """Compute a ``fingerprint`` per race: the distinct row count and combined hash of its four session exports.

    Row order and duplicates are ignored, and NaN is treated as null. Only row hashes are shuffled, and they are not
    partitioned by race, so a very large race causes no skew. The probability of missing a correction is 1 in 2 ** 64.
    """

    def hash_rows(name: str) -> DataFrame:
        values = [
            nan_to_null(f.name) if f.dataType == DOUBLE else F.col(f.name)
            for f in EXPORT_SCHEMAS[name]
        ]
        # xxhash64 skips nulls, so include a null indicator for each column.
        digest = F.xxhash64(F.lit(name), *values, *(value.isNull() for value in values))
        return exports.table(name).select("race_id", digest.alias("digest"))

    digests = reduce(DataFrame.union, map(hash_rows, SESSION_TABLES))
    digests = digests.repartition(
        _n_tasks(digests, DIGESTS_PER_TASK), "digest"
    ).distinct()
    return digests.groupBy("race_id").agg(
        F.expr("format_string('%d-%016x', count(*), bit_xor(digest)) AS fingerprint")
    )


def load_changed_races(
    warehouse: Warehouse, exports: Exports, config: LoadConfig = LoadConfig()
) -> DataFrame:
    """Load the championship races that are new or whose fingerprint has changed, in a single commit.

    Returns their schedule rows, with ``reloaded`` set for previously loaded races. The laps and features of a reloaded
    race are fully replaced, even if it now has none. Races with no rows in the delivery are left unchanged. A race
    loaded by ``load_races`` is treated as changed once, because that job records no fingerprint.
    """
    loads = warehouse.read("loads").selectExpr(
        "race_id", "fingerprint AS loaded_from", "true AS reloaded"
    )
    incoming = championship_races(exports.schedule)
    incoming = incoming.join(
        compute_race_fingerprints(exports.of_races(races_in(incoming))), "race_id"
    )
    joined = with_exists_flag(incoming, "has_laps", exports.laps).join(
        loads, "race_id", "left"
    )
    pending = joined.filter(
        "(has_laps OR reloaded) AND NOT fingerprint <=> loaded_from"
    )
    pending = materialize(
        pending.drop("has_laps", "loaded_from").fillna(False, ["reloaded"])
    )
    if not pending.isEmpty():
        RaceLoad(warehouse, exports, pending, config).run()
    return pending


def diff_laps(before: Stored, after: Stored, tolerance: float = TOLERANCE) -> DataFrame:
    """Compare two warehouse snapshots, returning every lap with its ``outcome`` and its new flags and features.

    The outcome is added, removed, updated or unchanged. A reload assigns new ids, so laps are joined on race, driver
    code and lap number. Duplicate laps should therefore be removed first.
    """

    def select_lap_values(stored: Stored, alias: str) -> DataFrame:
        laps = join_summary(
            stored.laps.join(stored.features, "lap_id", "left"),
            stored.drivers,
            "driver_id",
        )
        return laps.select(*LAP_KEY, F.struct(*RECONCILED_COLUMNS).alias(alias))

    old, new = F.col("old"), F.col("new")
    outcome = F.when(old.isNull(), "added").when(new.isNull(), "removed")
    outcome = outcome.when(
        F.size(mismatched_fields(old, new, tolerance)) > 0, "updated"
    ).otherwise("unchanged")
    joined = select_lap_values(before, "old").join(
        select_lap_values(after, "new"), LAP_KEY, "full"
    )
    return joined.select(*LAP_KEY, outcome.alias("outcome"), "new.*")


def _n_tasks(df: DataFrame, rows_per_task: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(df.count() / rows_per_task),
    )
