"""Landing, ingestion and maintenance jobs. Jobs that write use their own scratch location and report on the result."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.columns import ALL_FEATURES, DRIVER_DETAILS, LAP_FLAGS, LAP_KEY
from lapflow.defaults import SEASON
from lapflow.operators.audits import profile_columns
from lapflow.operators.features import lap_features
from lapflow.operators.joins import join_summary, with_exists_flag
from lapflow.operators.laps import green_laps
from lapflow.operators.profiles import race_profiles
from lapflow.operators.schedule import championship_races, loadable_races
from lapflow.plans import ingest, maintenance
from lapflow.plans.compaction import compact_and_verify, count_data_files
from lapflow.plans.instalments import import_in_batches
from lapflow.runtime import materialize, scratch_path
from lapflow.sources.csv_files import read_csv_exports, write_csv_exports
from lapflow.sources.exports import Exports
from lapflow.sources.landing import LandingZone
from lapflow.sources.schemas import SESSION_TABLES, WAREHOUSE_SCHEMAS
from lapflow.sources.warehouse import Stored, Warehouse

SUMMER_BREAK = datetime(SEASON, 8, 1, tzinfo=UTC)


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Import a warehouse dump with key constraints enforced, reopen it, and profile every column of the four tables."""
    dump = Stored.parquet(spark, folder)
    location = scratch_path(spark, "warehouse")
    Warehouse(spark, location).set_up(dump)
    stored = Warehouse(spark, location).set_up(dump).stored()
    return profile_columns({name: stored.table(name) for name in WAREHOUSE_SCHEMAS})


def session_landing(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Land earlier seasons, then all races twice, and return each race's row counts and the run that landed it."""
    exports = Exports.parquet(spark, folder)
    landing_zone = LandingZone(spark, scratch_path(spark, "landing"))
    for races_df in (exports.schedule.filter(F.col("season") < season), None, None):
        landing_zone.land(exports, races_df)
    return landing_zone.inventory()


def landed_lap_features(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Land earlier seasons, then the rest, and compute green-flag lap features without reshuffling the telemetry."""
    exports = Exports.parquet(spark, folder)
    landing_zone = LandingZone(spark, scratch_path(spark, "landing"))
    for races_df in (exports.schedule.filter(F.col("season") < season), None):
        landing_zone.land(exports, races_df)
    landed = landing_zone.exports(exports.schedule)
    return lap_features(green_laps(landed.laps), landed.telemetry, landed.markers).drop(
        "n_samples"
    )


def session_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exports as CSV, read them back with their declared schemas, and profile every column."""
    exports = Exports.parquet(spark, folder)
    location = scratch_path(spark, "csv")
    write_csv_exports(spark, exports, location)
    csv_exports = read_csv_exports(spark, location)
    row_counts = {name: exports.table(name).count() for name in SESSION_TABLES}
    return profile_columns(
        {name: csv_exports.table(name) for name in SESSION_TABLES}, row_counts
    )


def race_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all exported championship races into an empty warehouse, running twice to exercise idempotency.

    Returns the join of the four tables: one row per green-flag lap with its traffic flags and eight features.
    """
    warehouse = create_empty_warehouse(spark)
    exports = Exports.parquet(spark, folder)
    for _ in range(2):
        ingest.load_races(warehouse, exports)
    stored = warehouse.stored()
    return (
        stored.laps.join(stored.features, "lap_id")
        .join(stored.races, "race_id")
        .join(stored.drivers, "driver_id")
        .select(
            *LAP_KEY,
            "lap_id",
            "driver_id",
            "season",
            "circuit",
            "team_name",
            *LAP_FLAGS,
            *ALL_FEATURES
        )
    )


def season_backfill(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Backfill a season's exports into the existing warehouse and summarise every stored race."""
    warehouse = create_empty_warehouse(spark).set_up(Stored.parquet(spark, folder))
    loaded_df = ingest.backfill_season(
        warehouse, Exports.parquet(spark, folder), season
    )
    summary_df = with_exists_flag(
        maintenance.summarize_races(warehouse.stored()), "loaded", loaded_df
    )
    count_cols = ["n_laps", "n_drivers", "n_attacking", "n_defending", "n_features"]
    mean_cols = ["mean_full_throttle_pct", "mean_brake_distance"]
    return summary_df.select(
        "race_id", "season", "circuit", "loaded", *count_cols, *mean_cols
    )


def season_backfill_restart(
    spark: SparkSession,
    folder: str,
    season: int = SEASON,
    stop_at: datetime = SUMMER_BREAK,
) -> DataFrame:
    """Simulate a backfill that fails between the lap and feature writes for races from ``stop_at`` on, then resume it.

    Returns, per race, the number of laps visible to readers after the failure and the final warehouse counts.
    """
    exports = Exports.parquet(spark, folder)
    location = scratch_path(spark, "warehouse")
    races_df = materialize(
        loadable_races(championship_races(exports.schedule, season), exports)
    )
    is_before_cutoff = (F.col("starts_at") < stop_at).eqNullSafe(True)

    interrupted_warehouse = Warehouse(spark, location)
    ingest.load_races(interrupted_warehouse, exports, races_df.filter(is_before_cutoff))
    ingest.RaceLoad(
        interrupted_warehouse, exports, races_df.filter(~is_before_cutoff)
    ).write_laps()
    visible_counts_df = (
        interrupted_warehouse.read("laps")
        .groupBy("race_id")
        .agg(F.count("*").alias("laps_after_stop"))
    )

    reopened_warehouse = Warehouse(spark, location)
    resumed_df = ingest.backfill_season(reopened_warehouse, exports, season)
    return (
        with_exists_flag(
            maintenance.summarize_races(reopened_warehouse.stored()),
            "resumed",
            resumed_df,
        )
        .join(visible_counts_df, "race_id", "left")
        .fillna(0, ["laps_after_stop"])
        .select(
            "race_id",
            "laps_after_stop",
            "resumed",
            "n_laps",
            "n_features",
            "n_attacking",
            "n_defending",
        )
    )


def race_upsert(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Insert a season's new races, running twice to exercise idempotency, and return the race table with ``is_new``."""
    dump = Stored.parquet(spark, folder)
    warehouse = create_empty_warehouse(spark).set_up(dump, ["races"])
    races_df = championship_races(Exports.parquet(spark, folder).schedule, season)
    for _ in range(2):
        ingest.register_races(warehouse, races_df)
    return _with_is_new(warehouse.read("races"), dump.races, "race_id")


def driver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new drivers that have a green-flag lap, running twice to exercise idempotency.

    Returns the driver table with ``is_new``.
    """
    dump = Stored.parquet(spark, folder)
    exports = Exports.parquet(spark, folder)
    warehouse = create_empty_warehouse(spark).set_up(dump, ["drivers"])
    for _ in range(2):
        ingest.register_drivers(warehouse, exports)
    drivers_df = warehouse.read("drivers").select(
        "driver", "driver_id", *DRIVER_DETAILS
    )
    return _with_is_new(drivers_df, dump.drivers, "driver")


def lap_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored laps of exported races with newly flagged laps, running twice to exercise idempotency.

    Returns the lap table; ``kept_lap_id`` is set on laps that existed before the merge.
    """
    dump = Stored.parquet(spark, folder)
    exports = Exports.parquet(spark, folder)
    warehouse = create_empty_warehouse(spark).set_up(dump, ["drivers", "laps"])
    for _ in range(2):
        ingest.merge_laps(warehouse, exports)
    stored = warehouse.stored()
    kept_lap_id = F.when(~F.col("is_new"), F.col("lap_id")).alias("kept_lap_id")
    return (
        _with_is_new(stored.laps, dump.laps, "lap_id")
        .join(stored.drivers, "driver_id", "left")
        .select("lap_id", kept_lap_id, *LAP_KEY, *LAP_FLAGS)
    )


def feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute features for stored laps that have telemetry, and upsert them twice to exercise idempotency.

    Returns the feature table; ``outcome`` indicates whether a row was updated, inserted or kept.
    """
    dump = Stored.parquet(spark, folder)
    warehouse = create_empty_warehouse(spark).set_up(dump, ["features"])
    recomputed_df = maintenance.recompute_features(dump, Exports.parquet(spark, folder))
    for _ in range(2):
        maintenance.upsert_features(warehouse, recomputed_df)
    features_df = _with_is_new(warehouse.read("features"), dump.features, "lap_id")
    outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("refreshed"), "updated")
        .otherwise("kept")
    )
    features_df = with_exists_flag(features_df, "refreshed", recomputed_df, "lap_id")
    return features_df.select("lap_id", *ALL_FEATURES, outcome.alias("outcome"))


def repeated_load_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Remove laps and features duplicated by repeated loads, running twice, and return the laps removed by both runs."""
    warehouse = create_empty_warehouse(spark).set_up(
        Stored.parquet(spark, folder), ["laps", "features"]
    )
    removed_df = maintenance.remove_duplicate_laps(warehouse)
    return removed_df.unionByName(maintenance.remove_duplicate_laps(warehouse))


def repaired_season_profiles(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Deduplicate the warehouse's laps and return a season's race profiles."""
    warehouse = create_empty_warehouse(spark).set_up(Stored.parquet(spark, folder))
    maintenance.remove_duplicate_laps(warehouse)
    return race_profiles(warehouse.stored(), season=season)


def warehouse_compaction(
    spark: SparkSession, folder: str, n_instalments: int = 10
) -> DataFrame:
    """Migrate a dump: import it in batches, deduplicate laps, compact, and delete the superseded files.

    Compaction runs twice to exercise idempotency. Returns one row per ``lap_id`` in the reopened warehouse's laps
    or features, with race and driver details and the warehouse's data file counts before and after compaction.
    """
    warehouse = import_in_batches(
        create_empty_warehouse(spark), Stored.parquet(spark, folder), n_instalments
    )
    maintenance.remove_duplicate_laps(warehouse)
    files_before = F.lit(count_data_files(warehouse)).cast("long").alias("files_before")
    for _ in range(2):
        compact_and_verify(warehouse)
    warehouse.discard_superseded()
    files_after = F.lit(count_data_files(warehouse)).cast("long").alias("files_after")

    stored = Warehouse(spark, warehouse.folder.root).stored()
    flag_cols = ["has_lap", "has_features"]
    laps_df, features_df = (
        df.withColumn(flag, F.lit(True))
        for df, flag in zip((stored.laps, stored.features), flag_cols)
    )
    joined_df = join_summary(
        laps_df.join(features_df, "lap_id", "full").fillna(False, flag_cols),
        stored.races,
        "race_id",
        "left",
    )
    detail_cols = [
        "race_id",
        "driver_id",
        "lap_number",
        *LAP_FLAGS,
        "season",
        "circuit",
        "driver",
        *ALL_FEATURES,
    ]
    joined_df = join_summary(joined_df, stored.drivers, "driver_id", "left")
    return joined_df.select(
        "lap_id", *flag_cols, *detail_cols, files_before, files_after
    )


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the warehouse against the raw exports, reporting missing, surplus, duplicate and stale laps."""
    return maintenance.reconcile(
        Stored.parquet(spark, folder), Exports.parquet(spark, folder)
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared folder."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def _with_is_new(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    return with_exists_flag(df, "was_there", existing_df, key).select(
        *df.columns, (~F.col("was_there")).alias("is_new")
    )
