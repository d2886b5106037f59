"""Load race exports into the warehouse.

All requested races are loaded by one set of Spark jobs and published in one atomic commit, so readers never see a
partially loaded race. The commit also records the races as loaded, which makes the jobs idempotent.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, DRIVER_DETAILS, LAP_KEY
from lapflow.defaults import ATTACK_GAP_M, CAUTION_CODES
from lapflow.functions.corners import CornerConfig
from lapflow.operators import traffic
from lapflow.operators.features import lap_features
from lapflow.operators.joins import Races, join_summary, keep_races, races_in
from lapflow.operators.laps import green_laps, with_entry_details
from lapflow.operators.ranking import generate_unique_id
from lapflow.operators.schedule import championship_races, loadable_races
from lapflow.runtime import materialize, run_concurrently
from lapflow.sources.exports import Exports
from lapflow.sources.tables import Change, Snapshot
from lapflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DRIVER_ID_BUCKETS = 16
MAX_LOGGED_RACES = 100


@dataclass(frozen=True)
class LoadConfig:
    """Settings for lap filtering, flags and features. The defaults are the warehouse's standard definitions."""

    caution_codes: tuple[str, ...] = tuple(CAUTION_CODES.values())
    max_gap: float = ATTACK_GAP_M
    leaders_defend: bool = False
    corners: CornerConfig = CornerConfig()


class RaceLoad:
    """A transactional load of races, given as schedule rows. Writes are not visible until ``commit``.

    If the rows have a ``fingerprint`` of their exports, it is recorded with the load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        exports: Exports,
        races: DataFrame,
        config: LoadConfig = LoadConfig(),
    ):
        self._race_ids = races_in(races)
        self._exports = exports.of_races(self._race_ids)
        self._races = races
        self._rules = config
        self._change = warehouse.begin()

        # Feature rows can be orphaned, so a new lap must not reuse an id from either table.
        lap_id = generate_unique_id(
            LAP_KEY,
            above=_get_id_high_watermark(self._change, "lap_id", ["laps", "features"]),
        )
        self._laps = materialize(
            green_laps(self._exports.laps, config.caution_codes).withColumn(
                "lap_id", lap_id
            )
        )

    def write_races(self) -> None:
        self._change.append("races", _find_new_races(self._change.before, self._races))

    def write_laps(self) -> None:
        """Insert new drivers and replace the races' stored laps with the flagged green laps."""
        change = self._change
        exports = self._exports
        config = self._rules
        new_drivers = change.append(
            "drivers",
            _build_new_drivers(change, self._races, self._laps, exports.entries),
        )
        drivers = (
            change.before.read("drivers")
            .unionByName(new_drivers)
            .select("driver", "driver_id")
        )
        attacks = traffic.attacking_laps(self._laps, exports.telemetry, config.max_gap)
        flagged = traffic.lap_context(
            self._laps, attacks, exports.entries, config.leaders_defend
        )
        change.append("laps", join_summary(flagged, drivers, "driver"))
        replaced_laps = keep_races(change.before.read("laps"), self._race_ids)
        change.withdraw("laps", replaced_laps)
        change.withdraw("features", replaced_laps)

    def write_features(self) -> None:
        features = lap_features(
            self._laps,
            self._exports.telemetry,
            self._exports.markers,
            self._rules.corners,
        )
        self._change.append("features", features)

    def commit(self, with_features: bool) -> None:
        default_cols = (
            {} if "fingerprint" in self._races.columns else {"fingerprint": F.lit(None)}
        )
        self._change.upsert(
            "loads",
            self._races.withColumns(
                {"with_features": F.lit(with_features), **default_cols}
            ),
        )
        self._change.commit()

    def run(self) -> None:
        """Run all write steps concurrently, then commit."""
        run_concurrently(
            self._laps.sparkSession,
            self.write_features,
            self.write_laps,
            self.write_races,
        )
        self.commit(with_features=True)


def load_races(
    warehouse: Warehouse,
    exports: Exports,
    races: Races | None = None,
    config: LoadConfig = LoadConfig(),
    reload: bool = False,
) -> DataFrame:
    """Load championship races that have exported laps, and return the schedule rows of those loaded by this call.

    ``races`` are schedule rows or race ids; the default is the whole schedule. Laps of these races imported from an
    earlier warehouse are replaced. Races already loaded from exports are skipped unless ``reload`` is set, which
    picks up corrected exports.
    """
    if races is not None and not isinstance(races, DataFrame):
        exports = exports.of_races(list(races))
        races = None
    pending = loadable_races(exports.schedule if races is None else races, exports)
    if not reload:
        pending = pending.join(
            warehouse.read("loads").filter("with_features"), "race_id", "left_anti"
        )
    pending = materialize(pending)
    if not pending.isEmpty():
        RaceLoad(warehouse, exports, pending, config).run()
    if log.isEnabledFor(logging.INFO):
        log.info("loaded %d races", pending.count())
        for race in pending.orderBy("race_id").take(MAX_LOGGED_RACES):
            log.info(
                "loaded race %d: %s, season %d", race.race_id, race.circuit, race.season
            )
    return pending


def backfill_season(
    warehouse: Warehouse,
    exports: Exports,
    season: int,
    config: LoadConfig = LoadConfig(),
    reload: bool = False,
) -> DataFrame:
    """Load the exported races of one season. Rerunning after a failure loads the remaining races."""
    return load_races(
        warehouse, exports, championship_races(exports.schedule, season), config, reload
    )


def merge_laps(
    warehouse: Warehouse,
    exports: Exports,
    config: LoadConfig = LoadConfig(),
    reload: bool = False,
) -> None:
    """Replace the stored laps of exported races with newly flagged ones, skipping the expensive feature extraction.

    Features of the replaced laps are deleted. A later ``load_races`` or ``refresh_features`` recomputes them.
    """
    pending = loadable_races(exports.schedule, exports)
    if not reload:
        pending = pending.join(warehouse.read("loads"), "race_id", "left_anti")
    pending = materialize(pending)
    if not pending.isEmpty():
        load = RaceLoad(warehouse, exports, pending, config)
        run_concurrently(warehouse.spark, load.write_laps, load.write_races)
        load.commit(with_features=False)


def register_races(warehouse: Warehouse, races: DataFrame) -> None:
    """Insert the schedule rows whose ``race_id`` is not stored yet. Existing races are not updated."""
    change = warehouse.begin()
    new_races = _find_new_races(change.before, races)
    if not new_races.isEmpty():
        change.append("races", new_races)
        change.commit()


def register_drivers(warehouse: Warehouse, exports: Exports) -> None:
    """Insert every new driver with a green lap in a championship race. Existing drivers are not updated."""
    change = warehouse.begin()
    races = championship_races(exports.schedule)
    new_drivers = materialize(
        _build_new_drivers(change, races, green_laps(exports.laps), exports.entries)
    )
    if not new_drivers.isEmpty():
        change.append("drivers", new_drivers)
        change.commit()


def _find_new_races(snapshot: Snapshot, races: DataFrame) -> DataFrame:
    return races.join(snapshot.read("races"), "race_id", "left_anti")


def _build_new_drivers(
    change: Change, races: DataFrame, laps: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return new drivers with ``laps`` in ``races``, each with a surrogate key and the details of their first race."""
    first_races = (
        laps.select(*CAR_KEY)
        .distinct()
        .join(races, "race_id")
        .groupBy("driver")
        .agg(F.min(F.struct("season", "round_no", "race_id")).race_id.alias("race_id"))
        .join(change.before.read("drivers"), "driver", "left_anti")
    )
    # Laps can reference a missing driver, so a new driver must not reuse an id from either table.
    driver_id = generate_unique_id(
        ["driver"],
        above=_get_id_high_watermark(change, "driver_id", ["drivers", "laps"]),
        lanes=DRIVER_ID_BUCKETS,
    )
    return with_entry_details(first_races, entries, DRIVER_DETAILS).withColumn(
        "driver_id", driver_id
    )


def _get_id_high_watermark(change: Change, column: str, tables: list[str]) -> int:
    """Return the maximum id ever written to any of the tables, with a lower bound of 0.

    The watermark is saved in the commit metadata, so that the next load can skip all files with smaller ids.
    """
    snapshot = change.before
    max_id = change.before.notes.get(column, 0)
    if id_dfs := [
        snapshot.ever_added(name).select(column)
        for name in tables
        if snapshot.was_written(name)
    ]:
        new_ids = reduce(DataFrame.union, id_dfs).filter(F.col(column) > max_id)
        max_id = new_ids.agg(F.max(column)).first()[0] or max_id
    change.notes[column] = max_id
    return max_id
