"""SQL equivalents of the streaming jobs' final output, after all rows have arrived."""

from lapflow.queries.laps_sql import GREEN_LAP_ROWS
from lapflow.queries.profiles_sql import DRIVER_RACE_PROFILE, HAS_ALL_FEATURES
from lapflow.queries.telemetry_sql import (
    CLEAN_SAMPLES,
    COUNTED_LAP_FEATURES,
    LAP_KEY_SQL,
    PEDAL_SHARES,
)
from lapflow.queries.traffic_sql import ATTACKING_LAPS, LAP_CONTEXT
from lapflow.queries.warehouse_sql import FLAG_COUNTS, RACE_INGEST_WITHOUT_IDS

GREEN_LAP_TIMES = f"""
SELECT {LAP_KEY_SQL}, sector1_ms + sector2_ms + sector3_ms AS lap_ms, track_status FROM ({GREEN_LAP_ROWS})
"""

SAMPLED_LAP_FEATURES = f"SELECT * FROM ({COUNTED_LAP_FEATURES}) WHERE n_samples > 0"

ATTACKING_LAP_CONTEXT = f"""
SELECT {LAP_KEY_SQL}, cars_ahead, defending FROM ({ATTACKING_LAPS}) JOIN ({LAP_CONTEXT}) USING ({LAP_KEY_SQL})
"""

PEDAL_MINUTES = f"""
SELECT race_id, driver, to_timestamp(floor(epoch(sample_ts) / 60) * 60) AS window_start,
       count(*) AS n_samples, {PEDAL_SHARES}, (count(*) FILTER (brake)) / count(*) * 100 AS braking_pct
FROM ({CLEAN_SAMPLES})
GROUP BY ALL
"""

CLOSE_SPELLS = f"""
WITH paused AS (
    SELECT *, epoch_us(sample_ts) - (lag(epoch_us(sample_ts)) OVER duel) AS pause
    FROM ({CLEAN_SAMPLES}) WHERE gap_ahead < 1 AND car_ahead IS NOT NULL
    WINDOW duel AS (PARTITION BY race_id, driver, car_ahead ORDER BY sample_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 10000000) OVER duel AS spell FROM paused
    WINDOW duel AS (PARTITION BY race_id, driver, car_ahead ORDER BY sample_ts)
)
SELECT race_id, driver, car_ahead, min(sample_ts) AS first_ts, max(sample_ts) AS last_ts,
       count(*) AS n_samples, min(gap_ahead) AS min_gap
FROM numbered
GROUP BY race_id, driver, car_ahead, spell
"""

LOADED_CARS_WITHOUT_IDS = f"""
SELECT race_id, driver, count(*) AS n_laps, {FLAG_COUNTS}, count(*) FILTER ({HAS_ALL_FEATURES}) AS n_complete,
       avg(coasting_pct) AS mean_coasting_pct
FROM ({RACE_INGEST_WITHOUT_IDS})
GROUP BY race_id, driver
"""

RACE_PROFILES = f"SELECT * EXCLUDE (season) FROM ({DRIVER_RACE_PROFILE})"
