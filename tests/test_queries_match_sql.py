"""Every query expressible in SQL returns the same rows and column types as its reference SQL."""

import pytest

from lapflow.queries import (
    laps,
    laps_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
    styles,
    telemetry,
    telemetry_sql,
    traffic,
    traffic_sql,
    warehouse,
    warehouse_sql,
)
from tests.comparing import assert_same_rows, run_sql

REFERENCE_SQL = {
    laps.season_schedule: laps_sql.SEASON_SCHEDULE,
    laps.valid_laps: laps_sql.VALID_LAPS,
    laps.deleted_laps: laps_sql.DELETED_LAPS,
    laps.green_laps: laps_sql.GREEN_LAPS,
    laps.lap_cleaning_funnel: laps_sql.LAP_CLEANING_FUNNEL,
    laps.race_fields: laps_sql.RACE_FIELDS,
    telemetry.lap_telemetry: telemetry_sql.LAP_TELEMETRY,
    telemetry.telemetry_audit: telemetry_sql.TELEMETRY_AUDIT,
    telemetry.pedal_deltas: telemetry_sql.PEDAL_DELTAS,
    telemetry.pedal_features: telemetry_sql.PEDAL_FEATURES,
    telemetry.clean_air_pedal_profile: telemetry_sql.CLEAN_AIR_PEDAL_PROFILE,
    telemetry.turn_angles: telemetry_sql.TURN_ANGLES,
    telemetry.apex_match: telemetry_sql.APEX_MATCH,
    telemetry.corner_entries: telemetry_sql.CORNER_ENTRIES,
    telemetry.corner_flags: telemetry_sql.CORNER_FLAGS,
    telemetry.braking_points: telemetry_sql.BRAKING_POINTS,
    telemetry.corner_pairing: telemetry_sql.CORNER_PAIRING,
    telemetry.corner_features: telemetry_sql.CORNER_FEATURES,
    telemetry.corner_features_by_own_apex: telemetry_sql.CORNER_FEATURES_BY_OWN_APEX,
    telemetry.corner_driver_profile: telemetry_sql.CORNER_DRIVER_PROFILE,
    telemetry.lap_features: telemetry_sql.LAP_FEATURES,
    telemetry.driver_track_traces: telemetry_sql.DRIVER_TRACK_TRACES,
    traffic.attacking_laps: traffic_sql.ATTACKING_LAPS,
    traffic.followed_laps: traffic_sql.FOLLOWED_LAPS,
    traffic.lap_context: traffic_sql.LAP_CONTEXT,
    traffic.lap_context_with_leaders: traffic_sql.LAP_CONTEXT_WITH_LEADERS,
    traffic.lap_matrix: traffic_sql.LAP_MATRIX,
    traffic.battles: traffic_sql.BATTLES,
    traffic.traffic_trains: traffic_sql.TRAFFIC_TRAINS,
    traffic.overtakes: traffic_sql.OVERTAKES,
    profiles.race_drivers: profiles_sql.RACE_DRIVERS,
    profiles.feature_matrix: profiles_sql.FEATURE_MATRIX,
    profiles.driver_race_profile: profiles_sql.DRIVER_RACE_PROFILE,
    profiles.driver_season_profile: profiles_sql.DRIVER_SEASON_PROFILE,
    profiles.race_zscore: profiles_sql.RACE_ZSCORE,
    profiles.top_driver_groups: profiles_sql.TOP_DRIVER_GROUPS,
    profiles.driver_style_similarity: profiles_sql.DRIVER_STYLE_SIMILARITY,
    profiles.driver_style_drift: profiles_sql.DRIVER_STYLE_DRIFT,
    profiles.traffic_effect: profiles_sql.TRAFFIC_EFFECT,
    profiles.orphan_rows: profiles_sql.ORPHAN_ROWS,
    profiles.feature_page: profiles_sql.FEATURE_PAGE,
    warehouse.warehouse_setup: warehouse_sql.WAREHOUSE_SETUP,
    warehouse.session_landing: warehouse_sql.SESSION_LANDING,
    warehouse.landed_lap_features: telemetry_sql.LAP_FEATURES,
    warehouse.session_csv_scan: warehouse_sql.SESSION_CSV_SCAN,
    warehouse.race_ingest: warehouse_sql.RACE_INGEST_WITHOUT_IDS,
    warehouse.season_backfill: warehouse_sql.SEASON_BACKFILL,
    warehouse.season_backfill_restart: warehouse_sql.SEASON_BACKFILL_RESTART,
    warehouse.race_upsert: warehouse_sql.RACE_UPSERT,
    warehouse.driver_upsert: warehouse_sql.DRIVER_UPSERT_WITHOUT_IDS,
    warehouse.lap_merge: warehouse_sql.LAP_MERGE_WITHOUT_IDS,
    warehouse.feature_refresh: warehouse_sql.FEATURE_REFRESH,
    warehouse.repeated_load_repair: warehouse_sql.REPEATED_LOAD_REPAIR,
    warehouse.repaired_season_profiles: warehouse_sql.REPAIRED_SEASON_PROFILES,
    warehouse.warehouse_compaction: warehouse_sql.REPAIRED_LAPS_AND_FEATURES,
    warehouse.warehouse_reconciliation: warehouse_sql.WAREHOUSE_RECONCILIATION,
    styles.standard_scale: profiles_sql.STANDARD_SCALE,
    streams.stream_green_laps: streams_sql.GREEN_LAP_TIMES,
    streams.stream_lap_features: streams_sql.SAMPLED_LAP_FEATURES,
    streams.stream_lap_context: streams_sql.ATTACKING_LAP_CONTEXT,
    streams.stream_pedal_windows: streams_sql.PEDAL_MINUTES,
    streams.stream_close_spells: streams_sql.CLOSE_SPELLS,
    streams.stream_race_ingest: streams_sql.LOADED_CARS_WITHOUT_IDS,
    streams.stream_driver_profiles: streams_sql.RACE_PROFILES,
}
# Generated ids and file counts have no equivalent in the reference SQL.
EXCLUDED_COLUMNS = {
    warehouse.warehouse_compaction: ["files_before", "files_after"],
    warehouse.race_ingest: ["lap_id", "driver_id"],
    warehouse.driver_upsert: ["driver_id"],
    warehouse.lap_merge: ["lap_id"],
    streams.stream_race_ingest: ["driver_id"],
}
# Distances are long cumulative sums, and a short step between samples amplifies their rounding error.
TOLERANCES = {telemetry.driver_track_traces: 1e-6}


def assert_matches_sql(spark, folder, query):
    actual = query(spark, folder).drop(*EXCLUDED_COLUMNS.get(query, [])).toArrow()
    expected = run_sql(REFERENCE_SQL[query], folder)
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(actual, expected, TOLERANCES.get(query, 1e-9))


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_matches_sql_on_sample_tables(spark, folder, query):
    assert_matches_sql(spark, folder, query)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_matches_sql_on_edge_cases(spark, odd_folder, query):
    assert_matches_sql(spark, odd_folder, query)
