"""SQL for the expected results of the landing, ingestion and maintenance jobs.

Surrogate keys generated during a load cannot be reproduced in SQL; the ``*_WITHOUT_IDS`` queries return all
other columns.
"""

from collections.abc import Iterator

from pyspark.sql.types import StructType

from lapflow.columns import ALL_FEATURES
from lapflow.queries.laps_sql import GREEN_LAPS
from lapflow.queries.profiles_sql import DRIVER_RACE_PROFILE, EIGHT, format_per_feature
from lapflow.queries.telemetry_sql import LAP_KEY_SQL, LAP_FEATURES, nan_to_null
from lapflow.queries.traffic_sql import LAP_CONTEXT
from lapflow.sources.schemas import (
    DOUBLE,
    EXPORT_SCHEMAS,
    OPTIONAL_COLUMNS,
    SESSION_TABLES,
    WAREHOUSE_SCHEMAS,
)


def _column_profile_queries(
    schemas: dict[str, StructType], prefix: str = ""
) -> Iterator[str]:
    for table, schema in schemas.items():
        for field in schema:
            if field.name not in OPTIONAL_COLUMNS:
                value_expr = (
                    nan_to_null(field.name) if field.dataType == DOUBLE else field.name
                )
                yield (
                    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows, "
                    f"count(*) - count({value_expr}) AS n_nulls, count(DISTINCT {value_expr}) AS n_distinct "
                    f"FROM {prefix}{table}"
                )


WAREHOUSE_SETUP = "\nUNION ALL ".join(
    _column_profile_queries(WAREHOUSE_SCHEMAS, "stored_")
)

SESSION_CSV_SCAN = "\nUNION ALL ".join(
    _column_profile_queries({name: EXPORT_SCHEMAS[name] for name in SESSION_TABLES})
)

SESSION_LANDING = """
SELECT race_id, count(*) FILTER (kind = 'entry') AS n_entries, count(*) FILTER (kind = 'marker') AS n_markers,
       count(*) FILTER (kind = 'lap') AS n_laps, count(*) FILTER (kind = 'sample') AS n_samples,
       CASE WHEN min(season) < 2025 THEN 1 ELSE 2 END AS landed_in_run
FROM (
    SELECT race_id, 'entry' AS kind FROM race_entries
    UNION ALL SELECT race_id, 'marker' FROM corner_markers
    UNION ALL SELECT race_id, 'lap' FROM race_laps
    UNION ALL SELECT race_id, 'sample' FROM telemetry
) LEFT JOIN race_schedule USING (race_id)
GROUP BY race_id
"""

LOADABLE_RACES = """
SELECT * FROM race_schedule WHERE NOT is_testing AND race_id IN (SELECT race_id FROM race_laps)
"""

DRIVER_DEBUTS = f"""
SELECT driver, full_name, team_name, team_colour
FROM ({GREEN_LAPS}) JOIN ({LOADABLE_RACES}) USING (race_id)
QUALIFY row_number() OVER (PARTITION BY driver ORDER BY season, round_no, race_id) = 1
"""

RACE_INGEST_WITHOUT_IDS = f"""
SELECT {LAP_KEY_SQL}, season, circuit, team_name, attacking, defending, clean, {EIGHT}
FROM ({LAP_CONTEXT})
JOIN ({LAP_FEATURES}) USING ({LAP_KEY_SQL})
JOIN ({LOADABLE_RACES}) USING (race_id)
JOIN ({DRIVER_DEBUTS}) USING (driver)
"""

FLAG_COUNTS = "count(*) FILTER (attacking = 1) AS n_attacking, count(*) FILTER (defending = 1) AS n_defending"

SEASON_BACKFILL = f"""
WITH loaded_races AS (SELECT race_id, season, circuit FROM ({LOADABLE_RACES}) WHERE season = 2025),
races AS (
    SELECT race_id, season, circuit FROM stored_races
    UNION ALL SELECT * FROM loaded_races ANTI JOIN stored_races USING (race_id)
),
laps AS (
    SELECT race_id, driver AS who, attacking, defending, true AS described, full_throttle_pct, brake_distance
    FROM ({RACE_INGEST_WITHOUT_IDS}) WHERE season = 2025
    UNION ALL
    SELECT race_id, driver_id::VARCHAR, attacking, defending, f.lap_id IS NOT NULL,
           full_throttle_pct, brake_distance
    FROM stored_laps LEFT JOIN stored_features f USING (lap_id) ANTI JOIN loaded_races USING (race_id)
)
SELECT race_id, season, circuit, race_id IN (SELECT race_id FROM loaded_races) AS loaded,
       count(described) AS n_laps, count(DISTINCT who) AS n_drivers, {FLAG_COUNTS},
       count(*) FILTER (described) AS n_features,
       avg(full_throttle_pct) AS mean_full_throttle_pct, avg(brake_distance) AS mean_brake_distance
FROM races LEFT JOIN laps USING (race_id)
GROUP BY race_id, season, circuit
"""

SEASON_BACKFILL_RESTART = f"""
WITH races AS (
    SELECT race_id, (epoch_us(starts_at) < epoch_us(TIMESTAMP '2025-08-01')) IS NOT TRUE AS resumed
    FROM ({LOADABLE_RACES}) WHERE season = 2025
)
SELECT race_id, count(driver) FILTER (NOT resumed) AS laps_after_stop, resumed,
       count(driver) AS n_laps, count(driver) AS n_features, {FLAG_COUNTS}
FROM races LEFT JOIN ({LAP_CONTEXT}) USING (race_id)
GROUP BY race_id, resumed
"""

RACE_UPSERT = """
SELECT race_id, season, circuit, false AS is_new FROM stored_races
UNION ALL
SELECT race_id, season, circuit, true
FROM race_schedule ANTI JOIN stored_races USING (race_id)
WHERE season = 2025 AND NOT is_testing
"""

DRIVER_UPSERT_WITHOUT_IDS = f"""
SELECT driver, full_name, team_name, team_colour, false AS is_new FROM stored_drivers
UNION ALL
SELECT *, true FROM ({DRIVER_DEBUTS}) ANTI JOIN stored_drivers USING (driver)
"""

LAP_MERGE_WITHOUT_IDS = f"""
SELECT lap_id AS kept_lap_id, {LAP_KEY_SQL}, attacking, defending, clean
FROM stored_laps LEFT JOIN stored_drivers USING (driver_id) ANTI JOIN ({LOADABLE_RACES}) USING (race_id)
UNION ALL
SELECT NULL, {LAP_KEY_SQL}, attacking, defending, clean FROM ({LAP_CONTEXT}) SEMI JOIN ({LOADABLE_RACES}) USING (race_id)
"""

FEATURE_REFRESH = f"""
WITH fresh AS (
    SELECT lap_id, {EIGHT}
    FROM stored_laps JOIN stored_drivers USING (driver_id) JOIN ({LAP_FEATURES}) USING ({LAP_KEY_SQL})
)
SELECT *, CASE WHEN lap_id IN (SELECT lap_id FROM stored_features) THEN 'updated' ELSE 'inserted' END AS outcome
FROM fresh
UNION ALL
SELECT lap_id, {EIGHT}, 'kept' FROM stored_features ANTI JOIN fresh USING (lap_id)
"""

REPEATED_LOAD_REPAIR = """
SELECT lap_id, race_id, driver_id, lap_number,
       min(lap_id) OVER (PARTITION BY race_id, driver_id, lap_number) AS kept_lap_id,
       lap_id IN (SELECT lap_id FROM stored_features) AS had_features
FROM stored_laps
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap_number IS NOT NULL
QUALIFY lap_id > kept_lap_id
"""

REPAIRED_SEASON_PROFILES = f"""
WITH kept AS MATERIALIZED (SELECT * FROM stored_laps ANTI JOIN ({REPEATED_LOAD_REPAIR}) USING (lap_id))
SELECT * FROM (WITH stored_laps AS (FROM kept) {DRIVER_RACE_PROFILE}) WHERE season = 2025
"""

REPAIRED_LAPS_AND_FEATURES = f"""
SELECT lap_id, lap_id IN (SELECT lap_id FROM stored_laps) AS has_lap,
       lap_id IN (SELECT lap_id FROM stored_features) AS has_features,
       race_id, driver_id, lap_number, attacking, defending, clean, season, circuit, driver, {EIGHT}
FROM (FROM stored_laps FULL JOIN stored_features USING (lap_id))
LEFT JOIN stored_races USING (race_id)
LEFT JOIN stored_drivers USING (driver_id)
WHERE lap_id NOT IN (SELECT lap_id FROM ({REPEATED_LOAD_REPAIR}))
"""

STALE_COLUMN_TEMPLATE = "CASE WHEN (held.{0} IS NULL) <> (fresh.{0} IS NULL) OR abs(held.{0} - fresh.{0}) > 1e-6 THEN '{0}' END"

WAREHOUSE_RECONCILIATION = f"""
WITH held AS (
    SELECT *, count(*) OVER lap AS n_stored
    FROM stored_laps JOIN stored_drivers USING (driver_id) LEFT JOIN stored_features USING (lap_id)
    WHERE lap_number IS NOT NULL AND race_id IN (SELECT race_id FROM ({LOADABLE_RACES}))
    WINDOW lap AS (PARTITION BY {LAP_KEY_SQL})
    QUALIFY lap_id = min(lap_id) OVER lap
),
compared AS (
    SELECT {LAP_KEY_SQL}, coalesce(n_stored, 0) AS n_stored, lap_id,
           CASE WHEN lap_id IS NOT NULL AND fresh.clean IS NOT NULL THEN
               list_sort(list_distinct([{format_per_feature(["attacking", "defending", *ALL_FEATURES], STALE_COLUMN_TEMPLATE)}]))
           END AS differences
    FROM held FULL JOIN ({RACE_INGEST_WITHOUT_IDS}) fresh USING ({LAP_KEY_SQL})
)
SELECT {LAP_KEY_SQL}, n_stored, lap_id,
       CASE WHEN lap_id IS NULL THEN 'missing' WHEN differences IS NULL THEN 'surplus'
            WHEN len(differences) > 0 THEN 'stale' ELSE 'current' END AS status,
       differences
FROM compared
"""
