"""Repair jobs for a loaded warehouse, and reports for detecting problems and verifying the repairs."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.columns import ALL_FEATURES, LAP_KEY
from lapflow.functions.corners import CornerConfig
from lapflow.operators import traffic
from lapflow.operators.audits import find_duplicate_laps
from lapflow.operators.features import lap_features
from lapflow.operators.joins import join_summary, keep_races, races_in
from lapflow.operators.laps import green_laps
from lapflow.operators.schedule import loadable_races
from lapflow.plans.ingest import LoadConfig
from lapflow.runtime import materialize, run_concurrently
from lapflow.sources.exports import Exports
from lapflow.sources.warehouse import Stored, Warehouse

LAP_COUNT_COLUMNS = [
    "n_laps",
    "n_drivers",
    "n_attacking",
    "n_defending",
    "n_features",
    "n_complete",
]
RECONCILED_COLUMNS = sorted(["attacking", "defending", *ALL_FEATURES])
TOLERANCE = 1e-6


def recompute_features(
    stored: Stored, exports: Exports, config: CornerConfig = CornerConfig()
) -> DataFrame:
    """Compute features for stored laps that are green laps in the exports. Duplicate laps each get their own row."""
    lap_ids = stored.laps.join(stored.drivers, "driver_id").select("lap_id", *LAP_KEY)
    laps = materialize(green_laps(exports.laps).join(lap_ids, LAP_KEY, "left_semi"))
    telemetry = exports.of_races(races_in(laps)).telemetry
    features = lap_features(laps, telemetry, exports.markers, config)
    return materialize(lap_ids.join(features, LAP_KEY).select("lap_id", *ALL_FEATURES))


def upsert_features(warehouse: Warehouse, features: DataFrame) -> None:
    """Upsert feature rows by ``lap_id``. Nulls also overwrite existing values."""
    change = warehouse.begin()
    change.upsert("features", features)
    change.commit()


def refresh_features(
    warehouse: Warehouse, exports: Exports, config: CornerConfig = CornerConfig()
) -> DataFrame:
    """Recompute and upsert the features of stored laps whose telemetry is available, and return the rows written."""
    features = recompute_features(warehouse.stored(), exports, config)
    upsert_features(warehouse, features)
    return features


def remove_duplicate_laps(warehouse: Warehouse) -> DataFrame:
    """Delete duplicate laps and their features, keeping the first copy of each, and return the deleted laps."""
    change = warehouse.begin()
    feature_flags = change.before.read("features").select(
        "lap_id", F.lit(True).alias("had_features")
    )
    duplicates = find_duplicate_laps(change.before.read("laps")).join(
        feature_flags, "lap_id", "left"
    )
    duplicates = materialize(duplicates.fillna(False, ["had_features"]))
    if not duplicates.isEmpty():
        run_concurrently(
            warehouse.spark,
            *(
                partial(change.withdraw, name, duplicates)
                for name in ("laps", "features")
            ),
        )
        change.commit()
    return duplicates


def mismatched_fields(old: Column, new: Column, tolerance: float = TOLERANCE) -> Column:
    """Return the ``RECONCILED_COLUMNS`` that differ beyond the tolerance between two structs, or are null in only one."""

    def name_if_mismatched(name: str) -> Column:
        exceeds_tolerance = F.coalesce(
            F.abs(old[name] - new[name]) > tolerance, F.lit(True)
        )
        return F.when(~old[name].eqNullSafe(new[name]) & exceeds_tolerance, name)

    return F.array_compact(F.array(*map(name_if_mismatched, RECONCILED_COLUMNS)))


def reconcile(
    stored: Stored,
    exports: Exports,
    config: LoadConfig = LoadConfig(),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare the stored laps of all exported championship races with what a load would write. This is read-only.

    A lap's ``status`` is missing, surplus, stale or current, and ``differences`` lists the stale columns.
    ``n_stored`` counts the stored copies of a lap; only the one with the lowest id is compared. Stored laps without a
    lap number or a known driver cannot be matched and are excluded.
    """
    races = races_in(loadable_races(exports.schedule, exports))
    exports = exports.of_races(races)
    laps = materialize(green_laps(exports.laps, config.caution_codes))
    attacks = traffic.attacking_laps(laps, exports.telemetry, config.max_gap)
    exported_laps = (
        traffic.lap_context(laps, attacks, exports.entries, config.leaders_defend)
        .join(
            lap_features(laps, exports.telemetry, exports.markers, config.corners),
            LAP_KEY,
        )
        .select(*LAP_KEY, F.struct(*RECONCILED_COLUMNS).alias("exported"))
    )
    stored_laps = (
        join_summary(
            keep_races(stored.laps, races).dropna(subset="lap_number"),
            stored.drivers,
            "driver_id",
        )
        .groupBy(*LAP_KEY)
        .agg(
            F.count("*").alias("n_stored"),
            F.min(F.struct("lap_id", "attacking", "defending")).alias("first"),
        )
        .select(*LAP_KEY, "n_stored", "first.*")
        .join(stored.features, "lap_id", "left")
    )
    unmatched_status = F.when(F.col("lap_id").isNull(), "missing").when(
        F.col("exported").isNull(), "surplus"
    )
    stale_fields = mismatched_fields(
        F.struct(*RECONCILED_COLUMNS), F.col("exported"), tolerance
    )
    return stored_laps.join(exported_laps, LAP_KEY, "full").select(
        *LAP_KEY,
        F.coalesce("n_stored", F.lit(0)).alias("n_stored"),
        "lap_id",
        unmatched_status.when(F.size(stale_fields) > 0, "stale")
        .otherwise("current")
        .alias("status"),
        F.when(unmatched_status.isNull(), stale_fields).alias("differences"),
    )


def aggregate_laps(stored: Stored, group_cols: Sequence[str]) -> DataFrame:
    """Count laps, drivers, flags and feature rows, and compute ``mean_<feature>``, grouped by the given lap columns."""
    has_all_features = reduce(and_, (F.col(name).isNotNull() for name in ALL_FEATURES))
    return (
        stored.laps.join(
            stored.features.withColumn("described", F.lit(True)), "lap_id", "left"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_laps"),
            F.count_distinct("driver_id").alias("n_drivers"),
            F.count_if(F.col("attacking") == 1).alias("n_attacking"),
            F.count_if(F.col("defending") == 1).alias("n_defending"),
            F.count("described").alias("n_features"),
            F.count_if(has_all_features).alias("n_complete"),
            *(F.avg(name).alias(f"mean_{name}") for name in ALL_FEATURES),
        )
    )


def summarize_races(stored: Stored) -> DataFrame:
    """Return every stored race with its ``aggregate_laps`` metrics. Counts are 0 for races without laps."""
    return stored.races.join(
        aggregate_laps(stored, ["race_id"]), "race_id", "left"
    ).fillna(0, LAP_COUNT_COLUMNS)
