"""Command-line interface: load and repair a warehouse, train and apply style models, and run season studies."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lapflow.columns import ALL_FEATURES, CAR_KEY, STYLE_FEATURES
from lapflow.defaults import SEASON
from lapflow.errors import LapflowError
from lapflow.ml.density import SELECTION_METHODS, DensityParams
from lapflow.ml.forest import ForestParams
from lapflow.ml.spatial import METRICS
from lapflow.ml.style_model import StyleModel, StyleSettings
from lapflow.operators.audits import find_orphan_keys
from lapflow.operators.profiles import race_profiles
from lapflow.operators.schedule import championship_races
from lapflow.plans import corrections, ingest, maintenance, study, training
from lapflow.plans.compaction import compact_and_verify
from lapflow.plans.instalments import import_in_batches
from lapflow.runtime import build_session
from lapflow.sources.csv_files import read_csv_exports
from lapflow.sources.exports import Exports
from lapflow.sources.landing import LandingZone
from lapflow.sources.warehouse import Stored, Warehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def set_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialise the warehouse from the dump of a previous one."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    dump = Stored.parquet(spark, options.dump)
    if options.instalments:
        import_in_batches(warehouse, dump, options.instalments)
    else:
        warehouse.set_up(dump)


def land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write raw exports to the landing zone, skipping races that have already been landed."""
    landing_zone = LandingZone(spark, options.output, options.buckets)
    landing_zone.land(_exports(spark, options))
    return landing_zone.read("landed").groupBy("landed_in_run").count()


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load exported races into the warehouse, optionally filtered by season or race id."""
    exports = _exports(spark, options)
    if options.landed:
        exports = LandingZone(spark, options.landed).exports(
            exports.schedule, options.races
        )
    if options.races:
        exports = exports.of_races(options.races)
    races = championship_races(exports.schedule, options.only_season)
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    loaded_races = ingest.load_races(warehouse, exports, races, reload=options.reload)
    log.info("%d races loaded", loaded_races.count())


def sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally load races that are new or whose exports have changed since they were loaded."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    return (
        corrections.load_changed_races(warehouse, _exports(spark, options))
        .groupBy("reloaded")
        .count()
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the features of stored laps whose telemetry is available."""
    refreshed_laps = maintenance.refresh_features(
        _open_existing_warehouse(spark, options), _exports(spark, options)
    )
    log.info("%d laps refreshed", refreshed_laps.count())


def repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Remove duplicate laps from the warehouse."""
    removed_laps = maintenance.remove_duplicate_laps(
        _open_existing_warehouse(spark, options)
    )
    log.info("%d laps removed", removed_laps.count())
    return removed_laps


def audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count orphan rows that reference a missing race, driver or lap."""
    return (
        find_orphan_keys(_open_existing_warehouse(spark, options).stored())
        .groupBy("rule")
        .count()
    )


def reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the warehouse with the exports and count current, stale, missing and surplus laps."""
    laps = maintenance.reconcile(
        _open_existing_warehouse(spark, options).stored(), _exports(spark, options)
    )
    return laps.groupBy("status").count()


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the warehouse tables to restore read performance after many changes, or to increase the bucket count."""
    rewritten_tables = compact_and_verify(
        _open_existing_warehouse(spark, options, options.buckets)
    )
    log.info("rewritten and verified: %s", ", ".join(rewritten_tables) or "nothing")


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save a season's style model with its reports."""
    validate = options.diagnostics or options.classifier == "forest"
    density = DensityParams(
        options.min_cluster_size, options.min_samples, options.selection, options.metric
    )
    settings = StyleSettings(
        options.features,
        density=density,
        classifier=options.classifier,
        validate=validate,
    )
    settings = replace(settings, forest=_apply_forest_options(settings.forest, options))
    stored = _open_existing_warehouse(spark, options).stored()
    model = training.train_style_model(
        stored, options.season, options.output, options.averages, settings
    )
    if options.diagnostics:
        training.write_diagnostics(model, options.output)


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a season's race profiles with a saved style model and write the results to a new Parquet table."""
    model = StyleModel.load(spark, options.model)
    profiles = race_profiles(
        _open_existing_warehouse(spark, options).stored(),
        model.projection.features,
        options.season,
    )
    model.score(profiles, CAR_KEY).write.parquet(options.output)


def run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run and save a season study on individual laps or race averages."""
    settings = study.StudySettings(
        forest=_apply_forest_options(study.StudySettings.forest, options),
        averages=bool(options.averages),
    )
    study.run_study(
        _open_existing_warehouse(spark, options).stored(),
        options.season,
        options.output,
        settings,
    )


OPTIONS = {
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "dump": {"required": True, "help": "folder with the stored_*.parquet tables"},
    "exports": {"required": True, "help": "folder with the timing feed's tables"},
    "csv": {"action": "store_true", "help": "the exports are CSV instead of Parquet"},
    "landed": {"help": "take all but the schedule from this landing zone"},
    "output": {"required": True, "help": "folder to write to"},
    "model": {"required": True, "help": "the model subfolder of a training's output"},
    "season": {"type": int, "default": SEASON},
    "only-season": {"type": int, "help": "load only this season"},
    "races": {"type": int, "nargs": "+", "help": "load only these race ids"},
    "reload": {
        "action": "store_true",
        "help": "also load races that were loaded before",
    },
    "buckets": {
        "type": int,
        "help": "write in this many buckets; by default as before, and at first one per core",
    },
    "instalments": {
        "type": int,
        "help": "import in this many commits, and resume after the last one made",
    },
    "rows-per-tree": {
        "type": int,
        "default": ForestParams.rows_per_tree,
        "help": "rows that a tree draws; 0 for all",
    },
    "features": {
        "nargs": "+",
        "choices": ALL_FEATURES,
        "default": STYLE_FEATURES,
        "metavar": "FEATURE",
    },
    "classifier": {"choices": ("forest", "knn"), "default": "forest"},
    "averages": {
        "action": argparse.BooleanOptionalAction,
        "help": "use race profiles instead of laps; the default for training, unless the season has one race",
    },
    "selection": {
        "choices": SELECTION_METHODS,
        "default": DensityParams.selection,
        "help": "leaves, or excess of mass",
    },
    "metric": {
        "choices": METRICS,
        "default": DensityParams.metric,
        "help": "the distance for density clusters",
    },
    "min-cluster-size": {
        "type": int,
        "default": DensityParams.min_cluster_size,
        "help": "rows that make a cluster",
    },
    "min-samples": {
        "type": int,
        "default": DensityParams.min_samples,
        "help": "the neighbour that measures density",
    },
    "diagnostics": {
        "action": "store_true",
        "help": "also write the projection, confusion counts and importances",
    },
}
MODEL_OPTIONS = (
    "features",
    "classifier",
    "rows-per-tree",
    "selection",
    "metric",
    "min-cluster-size",
    "min-samples",
)
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "setup": (set_up, ("dump", "warehouse", "buckets", "instalments")),
    "land": (land, ("exports", "csv", "output", "buckets")),
    "load": (
        load,
        (
            "exports",
            "csv",
            "landed",
            "warehouse",
            "only-season",
            "races",
            "reload",
            "buckets",
        ),
    ),
    "sync": (sync, ("exports", "csv", "warehouse", "buckets")),
    "refresh": (refresh, ("exports", "csv", "warehouse")),
    "repair": (repair, ("warehouse",)),
    "audit": (audit, ("warehouse",)),
    "reconcile": (reconcile, ("exports", "csv", "warehouse")),
    "compact": (compact, ("warehouse", "buckets")),
    "train": (
        train,
        ("warehouse", "season", "output", "averages", "diagnostics", *MODEL_OPTIONS),
    ),
    "score": (score, ("warehouse", "season", "model", "output")),
    "study": (
        run_study,
        ("warehouse", "season", "output", "averages", "rows-per-tree"),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="lapflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("lapflow").setLevel(logging.INFO)
    try:
        summary = options.command(build_session(), options)
    except (LapflowError, FileNotFoundError, AnalysisException) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    if summary is not None:
        summary.show(truncate=False)
    return 0


def _exports(spark: SparkSession, options: argparse.Namespace) -> Exports:
    return (
        read_csv_exports(spark, options.exports)
        if options.csv
        else Exports.parquet(spark, options.exports)
    )


def _apply_forest_options(
    params: ForestParams, options: argparse.Namespace
) -> ForestParams:
    return replace(params, rows_per_tree=options.rows_per_tree or None)


def _open_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace, n_buckets: int | None = None
) -> Warehouse:
    """Open the warehouse, raising if it does not exist so that a mistyped path is not read as an empty warehouse."""
    warehouse = Warehouse(spark, options.warehouse, n_buckets)
    if warehouse.snapshot().version is None:
        raise FileNotFoundError(f"there is no warehouse in {options.warehouse}")
    return warehouse
