"""SQL equivalents of the model input, driver profile and warehouse audit queries."""

from collections.abc import Sequence

from lapflow.columns import ALL_FEATURES, STYLE_FEATURES


def format_per_feature(
    features: Sequence[str], template: str = "{0}", separator: str = ", "
) -> str:
    """Format ``template`` with each feature name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in features)


FIVE = format_per_feature(STYLE_FEATURES)
EIGHT = format_per_feature(ALL_FEATURES)
STYLE_FEATURE_MEANS = format_per_feature(STYLE_FEATURES, "avg({0}) AS {0}")
HAS_STYLE_FEATURES = format_per_feature(STYLE_FEATURES, "{0} IS NOT NULL", " AND ")
HAS_ALL_FEATURES = format_per_feature(ALL_FEATURES, "{0} IS NOT NULL", " AND ")

RACE_DRIVERS = """
SELECT race_id, driver_id, driver, circuit, count(*) AS n_laps
FROM stored_laps JOIN stored_races USING (race_id) JOIN stored_drivers USING (driver_id)
WHERE season = 2025
GROUP BY ALL
"""

ENRICHED_LAPS = """
SELECT * FROM stored_laps
JOIN stored_races USING (race_id) JOIN stored_drivers USING (driver_id) JOIN stored_features USING (lap_id)
"""

CLEAN_AIR_LAPS = f"{ENRICHED_LAPS} WHERE attacking = 0 AND defending = 0"

FEATURE_MATRIX = f"SELECT lap_id, race_id, season, driver, {FIVE} FROM ({CLEAN_AIR_LAPS}) WHERE {HAS_STYLE_FEATURES}"

DRIVER_RACE_PROFILE = f"""
SELECT race_id, driver, season, count(*) AS n_laps, {STYLE_FEATURE_MEANS} FROM ({FEATURE_MATRIX}) GROUP BY ALL
"""

DRIVER_SEASON_PROFILE = f"""
SELECT season, driver, team_name, count(*) AS n_races, sum(n_laps)::BIGINT AS n_laps, {STYLE_FEATURE_MEANS}
FROM ({DRIVER_RACE_PROFILE}) JOIN stored_drivers USING (driver)
WHERE season IS NOT NULL
GROUP BY ALL
"""

Z_SCORE_TEMPLATE = """
CASE WHEN (min({0}) OVER race) < (max({0}) OVER race)
     THEN ({0} - (avg({0}) OVER race)) / (stddev_samp({0}) OVER race) END AS {0}
"""

RACE_ZSCORE = f"""
SELECT lap_id, race_id, season, driver, {format_per_feature(ALL_FEATURES, Z_SCORE_TEMPLATE)}
FROM ({CLEAN_AIR_LAPS} AND {HAS_ALL_FEATURES})
WINDOW race AS (PARTITION BY race_id)
"""

DRIVER_STYLE_DRIFT = f"""
WITH styles AS (
    SELECT race_id, driver, season, starts_at, count(*) AS n_laps, {format_per_feature(ALL_FEATURES, "avg({0}) AS {0}")}
    FROM ({RACE_ZSCORE}) JOIN (SELECT race_id, starts_at FROM race_schedule) USING (race_id)
    WHERE {HAS_ALL_FEATURES} AND season IS NOT NULL AND starts_at IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT race_id, driver, season, n_laps, count(*) OVER earlier AS n_earlier,
           {format_per_feature(ALL_FEATURES, "{0} - (avg({0}) OVER earlier) AS {0}")}
    FROM styles
    WINDOW earlier AS (
        PARTITION BY season, driver ORDER BY starts_at, race_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, sqrt({format_per_feature(ALL_FEATURES, "{0} * {0}", " + ")}) AS drift FROM changes
"""

STANDARD_SCALE_TEMPLATE = """
({0} - (SELECT avg({0}) FROM training))
/ (SELECT CASE WHEN min({0}) < max({0}) THEN stddev_pop({0}) ELSE 1 END FROM training) AS {0}
"""

STANDARD_SCALE = f"""
WITH profiles AS ({DRIVER_RACE_PROFILE}), training AS (SELECT * FROM profiles WHERE season = 2025)
SELECT race_id, driver, (season = 2025) IS TRUE AS is_training, {format_per_feature(STYLE_FEATURES, STANDARD_SCALE_TEMPLATE)}
FROM profiles
"""

TOP_DRIVER_GROUPS = f"""
WITH counted AS (
    SELECT race_id, driver, count(*) OVER (PARTITION BY driver) AS n_profiles
    FROM ({DRIVER_RACE_PROFILE}) WHERE season = 2025
)
SELECT race_id, driver,
       CASE WHEN (dense_rank() OVER (ORDER BY n_profiles DESC, driver)) <= 8 THEN driver
            ELSE 'OTHER' END AS driver_group,
       n_profiles
FROM counted
"""

DRIVER_STYLE_SIMILARITY = f"""
WITH styles AS (
    SELECT season, driver, [{format_per_feature(ALL_FEATURES, "avg({0})")}] AS style
    FROM ({RACE_ZSCORE}) WHERE {HAS_ALL_FEATURES} GROUP BY season, driver
),
distances AS (
    SELECT season, a.driver, b.driver AS other_driver, list_distance(a.style, b.style) AS distance
    FROM styles a JOIN styles b USING (season) WHERE a.driver <> b.driver
)
SELECT *, (row_number() OVER nearest)::INT AS similarity_rank FROM distances
WINDOW nearest AS (PARTITION BY season, driver ORDER BY distance, other_driver)
"""

TRAFFIC_EFFECT = f"""
WITH race_means AS (
    SELECT race_id, driver, feature,
           avg(reading) FILTER (attacking = 1 OR defending = 1) AS traffic,
           avg(reading) FILTER (attacking = 0 AND defending = 0) AS clean_air
    FROM ({ENRICHED_LAPS}) UNPIVOT (reading FOR feature IN ({EIGHT}))
    GROUP BY ALL
)
SELECT driver, feature, count(*) AS n_races, avg(traffic) AS traffic_mean, avg(clean_air) AS clean_mean,
       avg(traffic) - avg(clean_air) AS difference
FROM race_means
WHERE traffic IS NOT NULL AND clean_air IS NOT NULL
GROUP BY ALL
"""

ORPHAN_ROWS = """
SELECT * FROM (
    SELECT 'lap_race' AS rule, lap_id, race_id AS missing_id
    FROM stored_laps ANTI JOIN stored_races USING (race_id)
    UNION ALL
    SELECT 'lap_driver', lap_id, driver_id FROM stored_laps ANTI JOIN stored_drivers USING (driver_id)
    UNION ALL
    SELECT 'feature_lap', lap_id, lap_id FROM stored_features ANTI JOIN stored_laps USING (lap_id)
)
WHERE missing_id IS NOT NULL
"""

FEATURE_PAGE = (
    f"SELECT lap_id, {EIGHT} FROM stored_features ORDER BY lap_id LIMIT 30 OFFSET 210"
)
