"""SQL equivalents of the lap cleaning and season schedule queries."""

SEASON_SCHEDULE = """
SELECT race_id, series, round_no, circuit,
       race_id IN (SELECT race_id FROM race_laps) AS has_export,
       race_id IN (SELECT race_id FROM stored_races) AS is_stored
FROM race_schedule
WHERE season = 2025 AND NOT is_testing
"""

VALID_LAP_ROWS = """
SELECT DISTINCT *, coalesce(track_status, '') AS status
FROM race_laps
WHERE sector1_ms > 0 AND sector2_ms > 0 AND sector3_ms > 0 AND NOT deleted
"""

GREEN_LAP_ROWS = (
    f"SELECT * FROM ({VALID_LAP_ROWS}) WHERE NOT regexp_matches(status, '[246]')"
)

GREEN_LAP_KEYS = f"SELECT race_id, driver, lap_number FROM ({GREEN_LAP_ROWS})"

VALID_LAPS = f"""
SELECT race_id, driver, lap_number,
       contains(status, '4') AS safety_car,
       contains(status, '6') AS virtual_safety_car,
       contains(status, '2') AS yellow_flag,
       NOT regexp_matches(status, '[246]') AS is_green
FROM ({VALID_LAP_ROWS})
"""

DELETED_LAPS = """
SELECT DISTINCT race_id, driver, lap_number, sector1_ms, sector2_ms, sector3_ms, track_status
FROM race_laps
WHERE deleted
"""

GREEN_LAPS = f"""
WITH first_entries AS (
    SELECT * FROM race_entries
    QUALIFY row_number() OVER (PARTITION BY race_id, driver ORDER BY entry_no) = 1
)
SELECT race_id, driver, lap_number, car_number, full_name, team_name, team_colour
FROM ({GREEN_LAP_KEYS}) LEFT JOIN first_entries USING (race_id, driver)
"""

LAP_CLEANING_FUNNEL = """
WITH verdicts AS (
    SELECT DISTINCT race_id, driver, lap_number,
           CASE WHEN deleted THEN 'deleted'
                WHEN deleted IS NULL THEN 'unreviewed'
                WHEN (sector1_ms > 0 AND sector2_ms > 0 AND sector3_ms > 0) IS NOT TRUE THEN 'untimed'
                WHEN contains(track_status, '4') THEN 'safety_car'
                WHEN contains(track_status, '6') THEN 'virtual_safety_car'
                WHEN contains(track_status, '2') THEN 'yellow_flag'
                ELSE 'green' END AS verdict
    FROM race_laps
)
SELECT race_id, verdict, count(*) AS n_laps,
       count(*) / (sum(count(*)) OVER (PARTITION BY race_id)) * 100 AS pct
FROM verdicts
GROUP BY race_id, verdict
"""

RACE_FIELDS = f"""
SELECT race_id, count(DISTINCT driver) AS n_drivers, count(DISTINCT lap_number) AS n_lap_numbers,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       count(*) AS n_valid_laps, count(*) FILTER (is_green) AS n_green_laps
FROM ({VALID_LAPS})
GROUP BY race_id
"""
