"""SQL equivalents of the telemetry queries: samples, pedal usage, corners and lap features."""

from lapflow.queries.laps_sql import GREEN_LAP_KEYS

LAP_KEY_SQL = "race_id, driver, lap_number"
LAP_WINDOW = f"WINDOW lap AS (PARTITION BY {LAP_KEY_SQL} ORDER BY sample_idx)"


def nan_to_null(column: str) -> str:
    """Return a SQL expression that replaces NaN in ``column`` with null.

    Avoids ``isnan`` because DuckDB would evaluate it from Parquet statistics, which exclude NaN.
    """
    return f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END"


CLEAN_SAMPLES = f"""
SELECT DISTINCT race_id, driver, sample_ts, {nan_to_null("x")} / 10 AS x_m, {nan_to_null("y")} / 10 AS y_m,
       {nan_to_null("speed")} AS speed, {nan_to_null("throttle")} AS throttle,
       brake, car_ahead, {nan_to_null("gap_ahead")} AS gap_ahead
FROM telemetry
"""

ALL_LAPS = f"SELECT DISTINCT {LAP_KEY_SQL}, lap_start, lap_end FROM race_laps"

LAP_TELEMETRY = f"""
SELECT {LAP_KEY_SQL}, ((row_number() OVER (PARTITION BY {LAP_KEY_SQL} ORDER BY sample_ts)) - 1)::INT AS sample_idx,
       sample_ts, x_m, y_m, speed, throttle, brake, car_ahead, gap_ahead
FROM ({ALL_LAPS}) JOIN ({CLEAN_SAMPLES}) USING (race_id, driver)
WHERE sample_ts >= lap_start AND sample_ts < lap_end
"""

TELEMETRY_AUDIT = f"""
WITH placed AS ({LAP_TELEMETRY}),
homes AS (SELECT race_id, driver, sample_ts, count(*) AS n_laps FROM placed GROUP BY ALL),
samples AS (
    SELECT *, epoch_us(sample_ts)
              - (lag(epoch_us(sample_ts)) OVER (PARTITION BY race_id, driver ORDER BY sample_ts)) AS pause
    FROM ({CLEAN_SAMPLES}) LEFT JOIN homes USING (race_id, driver, sample_ts)
),
per_car AS (
    SELECT race_id, driver, count(*) AS n_samples,
           count(*) FILTER (n_laps IS NULL) AS n_outside,
           count(*) FILTER (n_laps > 1) AS n_shared,
           count(*) FILTER (x_m IS NULL OR y_m IS NULL) AS n_no_position,
           count(*) FILTER (throttle IS NULL OR throttle < 0 OR throttle > 100) AS n_bad_throttle,
           max(pause) // 1000 AS longest_pause_ms
    FROM samples GROUP BY ALL
),
raw AS (SELECT race_id, driver, count(*) AS n_rows FROM telemetry GROUP BY ALL),
empty_laps AS (
    SELECT race_id, driver, count(*) AS n_empty_laps
    FROM ({ALL_LAPS}) ANTI JOIN placed USING ({LAP_KEY_SQL}) GROUP BY ALL
)
SELECT race_id, driver, coalesce(n_rows, 0) AS n_rows, coalesce(n_samples, 0) AS n_samples,
       coalesce(n_outside, 0) AS n_outside, coalesce(n_shared, 0) AS n_shared,
       coalesce(n_no_position, 0) AS n_no_position, coalesce(n_bad_throttle, 0) AS n_bad_throttle,
       coalesce(n_empty_laps, 0) AS n_empty_laps, longest_pause_ms
FROM (SELECT race_id, driver FROM telemetry UNION SELECT race_id, driver FROM race_laps)
LEFT JOIN raw USING (race_id, driver)
LEFT JOIN per_car USING (race_id, driver)
LEFT JOIN empty_laps USING (race_id, driver)
"""

PEDAL_TRACE = f"""
SELECT *,
       CASE WHEN sample_idx = 0 THEN (lead(throttle) OVER lap) - throttle
            WHEN (lead(sample_idx) OVER lap) IS NULL THEN throttle - (lag(throttle) OVER lap)
            ELSE ((lead(throttle) OVER lap) - (lag(throttle) OVER lap)) / 2 END AS throttle_gradient,
       brake::INT - (lag(brake::INT) OVER lap) AS brake_delta
FROM ({LAP_TELEMETRY})
{LAP_WINDOW}
"""

PEDAL_DELTAS = f"SELECT {LAP_KEY_SQL}, sample_idx, throttle_gradient, brake_delta FROM ({PEDAL_TRACE})"

PEDAL_SHARES = """
(count(*) FILTER (throttle = 100)) / count(*) * 100 AS full_throttle_pct,
(count(*) FILTER (throttle = 0)) / count(*) * 100 AS zero_throttle_pct,
(count(*) FILTER (throttle < 5 AND NOT brake)) / count(*) * 100 AS coasting_pct
"""

PEDAL_FEATURES = f"""
WITH measured AS (
    SELECT {LAP_KEY_SQL}, count(*) AS n_samples, {PEDAL_SHARES},
           CASE WHEN count(throttle) = count(*)
                THEN avg(abs(throttle_gradient)) FILTER (throttle_gradient <> 0) END AS throttle_oscillation,
           (count(*) FILTER (brake_delta <> 0))::DOUBLE AS brake_changes
    FROM ({PEDAL_TRACE}) GROUP BY {LAP_KEY_SQL}
)
SELECT {LAP_KEY_SQL}, coalesce(n_samples, 0) AS n_samples,
       full_throttle_pct, zero_throttle_pct, coasting_pct, throttle_oscillation, brake_changes
FROM ({ALL_LAPS}) LEFT JOIN measured USING ({LAP_KEY_SQL})
"""

CLOSE_LAP_SAMPLES = (
    f"SELECT * FROM ({LAP_TELEMETRY}) WHERE gap_ahead < 1 AND car_ahead IS NOT NULL"
)

CLEAN_AIR_PEDAL_PROFILE = f"""
SELECT race_id, driver, count(*) AS n_laps,
       avg(full_throttle_pct) AS full_throttle_pct, avg(zero_throttle_pct) AS zero_throttle_pct,
       avg(coasting_pct) AS coasting_pct, avg(throttle_oscillation) AS throttle_oscillation,
       avg(brake_changes) AS brake_changes
FROM ({GREEN_LAP_KEYS}) JOIN ({PEDAL_FEATURES}) pedals USING ({LAP_KEY_SQL})
ANTI JOIN ({CLOSE_LAP_SAMPLES}) USING ({LAP_KEY_SQL})
WHERE pedals.throttle_oscillation IS NOT NULL
GROUP BY race_id, driver
"""

TURN_ANGLES = f"""
WITH steps AS (
    SELECT {LAP_KEY_SQL}, sample_idx,
           (lag(x_m) OVER lap) - (lag(x_m, 2) OVER lap) AS ux, x_m - (lag(x_m) OVER lap) AS vx,
           (lag(y_m) OVER lap) - (lag(y_m, 2) OVER lap) AS uy, y_m - (lag(y_m) OVER lap) AS vy
    FROM ({LAP_TELEMETRY})
    {LAP_WINDOW}
),
cosines AS (
    SELECT *, (ux * vx + uy * vy) / (sqrt(ux * ux + uy * uy) * sqrt(vx * vx + vy * vy) + 1e-8) AS cosine
    FROM steps
)
SELECT {LAP_KEY_SQL}, sample_idx,
       degrees(acos(CASE WHEN cosine > 1 THEN 1 WHEN cosine < -1 THEN -1 ELSE cosine END)) AS angle
FROM cosines
"""

APEX_MATCH = f"""
WITH markers AS (
    SELECT DISTINCT race_id, corner_no, {nan_to_null("x")} / 10 AS mx, {nan_to_null("y")} / 10 AS my FROM corner_markers
)
SELECT {LAP_KEY_SQL}, corner_no, sample_idx AS apex_idx,
       sqrt((x_m - mx) * (x_m - mx) + (y_m - my) * (y_m - my)) AS distance_m, speed, throttle
FROM ({LAP_TELEMETRY}) JOIN markers USING (race_id)
WHERE distance_m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {LAP_KEY_SQL}, corner_no ORDER BY distance_m, sample_idx) = 1
"""

CORNER_ENTRIES = f"""
WITH turns AS (
    SELECT {LAP_KEY_SQL}, sample_idx FROM ({TURN_ANGLES})
    {LAP_WINDOW}
    QUALIFY angle - (lag(angle) OVER lap) > 2
)
SELECT {LAP_KEY_SQL}, corner_no, apex_idx,
       coalesce(max(sample_idx) FILTER (sample_idx BETWEEN 3 AND apex_idx), least(apex_idx, 2)) AS entry_idx
FROM ({APEX_MATCH}) LEFT JOIN turns USING ({LAP_KEY_SQL})
GROUP BY {LAP_KEY_SQL}, corner_no, apex_idx
"""

CORNER_FLAGS = f"""
SELECT {LAP_KEY_SQL}, sample_idx, speed,
       coalesce(bool_or(sample_idx = apex_idx), false) AS is_apex,
       coalesce(bool_or(sample_idx = entry_idx), false) AS is_entry
FROM ({LAP_TELEMETRY}) LEFT JOIN ({CORNER_ENTRIES}) USING ({LAP_KEY_SQL})
GROUP BY {LAP_KEY_SQL}, sample_idx, speed
"""

BRAKING_POINTS = f"""
WITH trace AS (
    SELECT *, ((lag(speed) OVER lap) > speed) IS TRUE AS slowing FROM ({LAP_TELEMETRY}) {LAP_WINDOW}
),
entries AS (
    SELECT * FROM trace
    SEMI JOIN (SELECT {LAP_KEY_SQL}, entry_idx AS sample_idx FROM ({CORNER_ENTRIES})) USING ({LAP_KEY_SQL}, sample_idx)
)
SELECT {LAP_KEY_SQL}, e.sample_idx AS entry_idx, b.sample_idx AS braking_idx,
       CASE WHEN e.sample_idx = b.sample_idx THEN 0
            ELSE sqrt((e.x_m - b.x_m) * (e.x_m - b.x_m) + (e.y_m - b.y_m) * (e.y_m - b.y_m)) END AS distance_m,
       b.speed AS braking_speed, e.speed AS entry_speed
FROM entries e JOIN trace b USING ({LAP_KEY_SQL})
WHERE b.sample_idx <= e.sample_idx AND NOT b.slowing
QUALIFY row_number() OVER (PARTITION BY {LAP_KEY_SQL}, e.sample_idx ORDER BY b.sample_idx DESC) = 1
"""

CORNER_PAIRING = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY {LAP_KEY_SQL} ORDER BY entry_idx) AS entry_no,
              dense_rank() OVER (PARTITION BY {LAP_KEY_SQL} ORDER BY apex_idx) AS apex_no
    FROM ({CORNER_ENTRIES})
)
SELECT {LAP_KEY_SQL}, pair_no::INT AS pair_no, entry_idx, apex_idx, one_corner IS NULL AS shifted, n_dropped
FROM (SELECT DISTINCT {LAP_KEY_SQL}, entry_no AS pair_no, entry_idx FROM ranked)
JOIN (SELECT DISTINCT {LAP_KEY_SQL}, apex_no AS pair_no, apex_idx FROM ranked) USING ({LAP_KEY_SQL}, pair_no)
JOIN (SELECT {LAP_KEY_SQL}, (max(apex_no) - max(entry_no))::INT AS n_dropped FROM ranked GROUP BY ALL) USING ({LAP_KEY_SQL})
LEFT JOIN (SELECT DISTINCT {LAP_KEY_SQL}, entry_idx, apex_idx, true AS one_corner FROM ranked)
     USING ({LAP_KEY_SQL}, entry_idx, apex_idx)
"""

CORNER_PAIR_MEANS = f"""
WITH means AS (
    SELECT {LAP_KEY_SQL}, avg(distance_m ORDER BY apex_idx) FILTER (distance_m < 150) AS braking_m,
           CASE WHEN count(braking_speed - speed) = count(*) THEN avg(braking_speed - speed) END AS speed_lost,
           CASE WHEN count(throttle) = count(*) THEN avg(throttle) END AS pedal
    FROM pairs
    JOIN ({BRAKING_POINTS}) USING ({LAP_KEY_SQL}, entry_idx)
    JOIN (SELECT *, sample_idx AS apex_idx FROM ({LAP_TELEMETRY})) USING ({LAP_KEY_SQL}, apex_idx)
    GROUP BY {LAP_KEY_SQL}
    HAVING min(distance_m) < 150
)
SELECT {LAP_KEY_SQL}, round_even(braking_m * 100, 0) / 100 AS brake_distance,
       round_even(speed_lost * 100, 0) / 100 AS corner_speed_diff,
       round_even(pedal * 100, 0) / 100 AS apex_throttle
FROM ({ALL_LAPS}) LEFT JOIN means USING ({LAP_KEY_SQL})
"""

CORNER_FEATURES = (
    f"WITH pairs AS ({CORNER_PAIRING}) SELECT * FROM ({CORNER_PAIR_MEANS})"
)

CORNER_FEATURES_BY_OWN_APEX = f"""
WITH pairs AS (SELECT DISTINCT {LAP_KEY_SQL}, entry_idx, apex_idx FROM ({CORNER_ENTRIES})),
counts AS (SELECT {LAP_KEY_SQL}, count(*) AS n_pairs, count(DISTINCT entry_idx) AS n_entries FROM pairs GROUP BY ALL)
SELECT {LAP_KEY_SQL}, coalesce(n_pairs, 0)::INT AS n_pairs, coalesce(n_entries, 0)::INT AS n_entries,
       own.brake_distance, own.corner_speed_diff, own.apex_throttle,
       ranked.brake_distance AS rank_brake_distance, ranked.corner_speed_diff AS rank_corner_speed_diff,
       ranked.apex_throttle AS rank_apex_throttle,
       round(own.brake_distance - ranked.brake_distance, 2) AS brake_distance_delta,
       round(own.corner_speed_diff - ranked.corner_speed_diff, 2) AS corner_speed_diff_delta,
       round(own.apex_throttle - ranked.apex_throttle, 2) AS apex_throttle_delta
FROM ({CORNER_PAIR_MEANS}) own JOIN ({CORNER_FEATURES}) ranked USING ({LAP_KEY_SQL}) LEFT JOIN counts USING ({LAP_KEY_SQL})
"""

CORNER_DRIVER_PROFILE = f"""
WITH entries AS MATERIALIZED ({CORNER_ENTRIES}),
apexes AS MATERIALIZED ({APEX_MATCH}),
braking AS MATERIALIZED ({BRAKING_POINTS})
SELECT race_id, corner_no, driver, count(*) AS n_laps,
       avg(braking.distance_m) FILTER (braking.distance_m < 150) AS brake_distance,
       avg(braking_speed - speed) AS speed_diff, avg(speed) AS apex_speed, avg(throttle) AS apex_throttle
FROM entries
LEFT JOIN apexes USING ({LAP_KEY_SQL}, corner_no)
LEFT JOIN braking USING ({LAP_KEY_SQL}, entry_idx)
SEMI JOIN ({GREEN_LAP_KEYS}) USING ({LAP_KEY_SQL})
GROUP BY race_id, corner_no, driver
"""

COUNTED_LAP_FEATURES = f"""
SELECT {LAP_KEY_SQL}, n_samples, full_throttle_pct, zero_throttle_pct, brake_distance, throttle_oscillation,
       coasting_pct, brake_changes, corner_speed_diff, apex_throttle
FROM ({GREEN_LAP_KEYS}) JOIN ({PEDAL_FEATURES}) USING ({LAP_KEY_SQL}) JOIN ({CORNER_FEATURES}) USING ({LAP_KEY_SQL})
"""

LAP_FEATURES = f"SELECT * EXCLUDE (n_samples) FROM ({COUNTED_LAP_FEATURES})"

DRIVER_TRACK_TRACES = f"""
WITH located AS (
    SELECT *, brake::INT * 100 AS braking_pct, (epoch_us(sample_ts) - epoch_us(lap_start)) / 1000 AS elapsed_ms
    FROM ({LAP_TELEMETRY}) JOIN ({ALL_LAPS}) USING ({LAP_KEY_SQL})
    SEMI JOIN ({GREEN_LAP_KEYS}) USING ({LAP_KEY_SQL})
    ANTI JOIN ({CLOSE_LAP_SAMPLES}) USING ({LAP_KEY_SQL})
    WHERE x_m IS NOT NULL AND y_m IS NOT NULL
),
steps AS (
    SELECT *, lag(located) OVER lap AS earlier,
           sqrt((x_m - (lag(x_m) OVER lap)) ** 2 + (y_m - (lag(y_m) OVER lap)) ** 2) AS step_m,
           greatest(epoch_us(sample_ts) - epoch_us(coalesce(lag(sample_ts) OVER lap, lap_start)),
                    epoch_us(coalesce(lead(sample_ts) OVER lap, lap_end)) - epoch_us(sample_ts)) AS pause
    FROM located {LAP_WINDOW}
),
driven AS (SELECT *, sum(step_m) OVER lap AS to_m FROM steps {LAP_WINDOW}),
places AS (
    SELECT {LAP_KEY_SQL}, point::INT AS point, (point - 0.5) * lap_m / 100 AS at_m
    FROM (SELECT {LAP_KEY_SQL}, max(to_m) AS lap_m FROM driven GROUP BY ALL HAVING lap_m > 0 AND max(pause) <= 2000000),
         range(1, 101) AS points(point)
),
readings AS (
    SELECT *, (to_m - at_m) / step_m AS back
    FROM places JOIN driven USING ({LAP_KEY_SQL})
    WHERE to_m >= at_m AND to_m - step_m < at_m + 1
    QUALIFY row_number() OVER (PARTITION BY {LAP_KEY_SQL}, point ORDER BY sample_idx) = 1
),
timed AS (SELECT * REPLACE (elapsed_ms + (earlier.elapsed_ms - elapsed_ms) * back AS elapsed_ms) FROM readings),
field AS (SELECT race_id, point, avg(elapsed_ms) AS usual_ms FROM timed GROUP BY ALL)
SELECT race_id, driver, point, count(*) AS n_laps,
       avg(speed + (earlier.speed - speed) * back) AS speed,
       avg(throttle + (earlier.throttle - throttle) * back) AS throttle,
       avg(braking_pct + (earlier.braking_pct - braking_pct) * back) AS braking_pct,
       avg(elapsed_ms) AS elapsed_ms, avg(elapsed_ms - usual_ms) AS delta_ms
FROM timed JOIN field USING (race_id, point)
GROUP BY race_id, driver, point
"""
