"""SQL equivalents of the traffic queries: attacking and defending laps, battles, trains and overtakes."""

from lapflow.queries.laps_sql import GREEN_LAP_KEYS, GREEN_LAPS, VALID_LAP_ROWS
from lapflow.queries.telemetry_sql import ALL_LAPS, CLOSE_LAP_SAMPLES, LAP_KEY_SQL

ATTACKING_LAPS = f"""
SELECT {LAP_KEY_SQL}, list_sort(list(DISTINCT car_ahead)) AS cars_ahead, count(*) AS n_close, min(gap_ahead) AS min_gap
FROM ({GREEN_LAP_KEYS}) JOIN ({CLOSE_LAP_SAMPLES}) USING ({LAP_KEY_SQL})
GROUP BY {LAP_KEY_SQL}
"""

ATTACKED_CARS = f"""
SELECT race_id, lap_number, driver AS attacker, unnest(cars_ahead) AS car_number FROM ({ATTACKING_LAPS})
"""

FOLLOWED_LAPS = f"""
SELECT {LAP_KEY_SQL}, car_number, list_sort(list(DISTINCT attacker)) AS attackers, count(n_close) > 0 AS attacking
FROM ({GREEN_LAPS})
JOIN ({ATTACKED_CARS}) USING (race_id, lap_number, car_number)
LEFT JOIN ({ATTACKING_LAPS}) USING ({LAP_KEY_SQL})
GROUP BY {LAP_KEY_SQL}, car_number
"""

LAP_CONTEXT = f"""
SELECT {LAP_KEY_SQL}, (n_close IS NOT NULL)::INT AS attacking, (followed.attacking IS TRUE)::INT AS defending,
       (n_close IS NULL)::INT AS clean,
       CASE WHEN followed.attacking THEN 'both' WHEN n_close > 0 THEN 'attacking' ELSE 'clean' END AS context
FROM ({GREEN_LAP_KEYS})
LEFT JOIN ({ATTACKING_LAPS}) USING ({LAP_KEY_SQL})
LEFT JOIN ({FOLLOWED_LAPS}) followed USING ({LAP_KEY_SQL})
"""

LAP_CONTEXT_WITH_LEADERS = f"""
SELECT {LAP_KEY_SQL}, plain.attacking, (attackers IS NOT NULL)::INT AS defending,
       (plain.clean = 1 AND attackers IS NULL)::INT AS clean,
       CASE WHEN NOT followed.attacking THEN 'defending' ELSE plain.context END AS context
FROM ({LAP_CONTEXT}) plain LEFT JOIN ({FOLLOWED_LAPS}) followed USING ({LAP_KEY_SQL})
"""

LAP_MATRIX = f"""
SELECT race_id, lap_number, driver, cars_ahead
FROM (SELECT DISTINCT race_id, lap_number FROM ({VALID_LAP_ROWS}))
JOIN (SELECT DISTINCT race_id, driver FROM ({VALID_LAP_ROWS})) USING (race_id)
LEFT JOIN ({ATTACKING_LAPS}) USING ({LAP_KEY_SQL})
"""

BATTLES = f"""
WITH duels AS (
    SELECT *, lap_number - (row_number() OVER duel) AS run FROM ({ATTACKED_CARS})
    WINDOW duel AS (PARTITION BY race_id, attacker, car_number ORDER BY lap_number)
)
SELECT race_id, attacker AS driver, car_number AS car_ahead,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*)::INT AS n_laps
FROM duels
GROUP BY race_id, attacker, car_number, run
"""

TRAFFIC_TRAINS = f"""
WITH RECURSIVE attacks AS (
    SELECT {LAP_KEY_SQL}, attacker
    FROM ({GREEN_LAPS}) JOIN ({ATTACKED_CARS}) USING (race_id, lap_number, car_number)
    WHERE driver <> attacker
),
links AS (
    SELECT {LAP_KEY_SQL}, attacker AS other FROM attacks
    UNION SELECT race_id, attacker, lap_number, driver FROM attacks
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.race_id, r.driver, r.lap_number, l.other
    FROM reached r JOIN links l ON l.race_id = r.race_id AND l.lap_number = r.lap_number AND l.driver = r.other
)
SELECT race_id, lap_number, driver, min(other) AS train, count(*)::INT AS n_cars
FROM reached
GROUP BY {LAP_KEY_SQL}
"""

OVERTAKES = f"""
WITH numbers AS (
    SELECT race_id, driver AS holder, arg_min(car_number, entry_no) AS car_ahead
    FROM race_entries WHERE driver IS NOT NULL GROUP BY race_id, driver
    QUALIFY count(*) OVER (PARTITION BY race_id, car_ahead) = 1
),
behind AS (
    SELECT race_id, driver, sample_ts, [least(driver, holder), greatest(driver, holder)] AS duel
    FROM (SELECT DISTINCT race_id, driver, sample_ts, car_ahead FROM telemetry) JOIN numbers USING (race_id, car_ahead)
    WHERE driver <> holder
    QUALIFY count(*) OVER (PARTITION BY race_id, duel, sample_ts) = 1
),
swaps AS (
    SELECT race_id, driver, sample_ts,
           lead(driver) OVER in_duel AS passed_driver, lead(sample_ts) OVER in_duel AS passed_at
    FROM behind
    WINDOW in_duel AS (PARTITION BY race_id, duel ORDER BY sample_ts)
    QUALIFY passed_driver <> driver AND epoch_us(passed_at) - epoch_us(sample_ts) <= 10000000
),
placed AS (
    SELECT s.race_id, s.driver, passed_driver, passed_at, min(lap_number) AS lap_number
    FROM swaps s LEFT JOIN ({ALL_LAPS}) l
         ON s.race_id = l.race_id AND s.driver = l.driver AND sample_ts >= lap_start AND sample_ts < lap_end
    GROUP BY ALL
)
SELECT placed.*, green IS NOT NULL AS is_green, n_close IS NOT NULL AS attacking
FROM placed
LEFT JOIN (SELECT *, true AS green FROM ({GREEN_LAP_KEYS})) USING ({LAP_KEY_SQL})
LEFT JOIN ({ATTACKING_LAPS}) USING ({LAP_KEY_SQL})
"""
