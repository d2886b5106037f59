"""End-to-end query tests on a minimal championship dataset with hand-computed expected values."""

import pytest

from lapflow.columns import ALL_FEATURES, STYLE_FEATURES
from lapflow.queries import laps, profiles, streams, telemetry, traffic, warehouse
from tests.building import (
    entry,
    make_lap,
    make_race,
    sample,
    collect_tuples,
    write_tables,
)

# (lap_id, race_id, driver_id, lap_number, attacking, value of all five style features). Lap 3 duplicates lap 1.
STORED_LAP_ROWS = [
    (1, 7, 1, 1, 0, 10),
    (2, 7, 1, 2, 0, 40),
    (3, 7, 1, 1, 0, 10),
    (4, 7, 2, 1, 0, 50),
    (5, 7, 2, 2, 1, 99),
    (6, 1, 1, 9, 0, 40),
]
# A straight followed by a right-angle turn, as (x, y, speed, throttle, brake) with positions in metres.
TELEMETRY_SAMPLES = [
    (0, 0, 200, 100, False),
    (10, 0, 200, 0, True),
    (20, 0, 150, 0, True),
    (20, 10, 100, 0, False),
]
TELEMETRY_SAMPLES.append((20, 20, 120, 40, False))


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    """Write a dataset where NEW attacks OLD on lap 1 of race 1, race 2 is an earlier round and race 3 is a test session."""
    lap_samples = [
        sample(
            "OLD",
            second,
            x=10 * x,
            y=10 * y,
            speed=speed,
            throttle=throttle,
            brake=brake,
        )
        for second, (x, y, speed, throttle, brake) in enumerate(TELEMETRY_SAMPLES)
    ]
    lap_columns = ("lap_id", "race_id", "driver_id", "lap_number", "attacking")
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        race_schedule=[
            make_race(1, round_no=5),
            make_race(2),
            make_race(3, is_testing=True),
            make_race(4),
            make_race(5, season=2024),
        ],
        race_entries=[
            entry("OLD", "1", 1, team_name="Renamed"),
            entry("NEW", "2", 2, team_name="Later"),
            entry("NEW", "2", 9, race_id=2, team_name="Second line"),
            entry("NEW", "2", 3, race_id=2, team_name="First"),
        ],
        corner_markers=[{"race_id": 1, "corner_no": 1, "x": 210, "y": 200}],
        race_laps=[
            *(
                make_lap("OLD"),
                make_lap("NEW"),
                make_lap("NEW", 2, 100, 200, track_status="4"),
                make_lap("OLD", 3, 200, 300, deleted=True),
            ),
            *(
                make_lap("NEW", race_id=2),
                make_lap("TST", race_id=3),
                make_lap("OLD", 3, 200, 300, deleted=True),
            ),
        ],
        telemetry=[
            *lap_samples,
            *lap_samples,
            sample("NEW", 1, car_ahead="1", gap_ahead=0.9),
        ],
        stored_races=[
            {"race_id": race_id, "season": 2025, "circuit": "Ring"}
            for race_id in (1, 7)
        ],
        stored_drivers=[
            {"driver_id": 1, "driver": "OLD", "team_name": "Kept"},
            {"driver_id": 2, "driver": "RET"},
        ],
        stored_laps=[
            dict(zip(lap_columns, row), defending=0, clean=0) for row in STORED_LAP_ROWS
        ],
        stored_features=[
            *(
                {"lap_id": row[0], **dict.fromkeys(STYLE_FEATURES, row[-1])}
                for row in STORED_LAP_ROWS
            ),
            *({"lap_id": lap_id} for lap_id in range(1000, 1300)),
        ],
    )


RACE_PROFILES = [(1, "OLD", 1, 40), (7, "OLD", 3, 20), (7, "RET", 1, 50)]
TEST_CASES = {
    laps.season_schedule: (
        "race_id has_export is_stored",
        [(1, True, True), (2, True, False), (4, False, False)],
    ),
    laps.deleted_laps: ("race_id driver lap_number", [(1, "OLD", 3)]),
    telemetry.turn_angles: (
        "driver sample_idx round(angle,2)",
        [
            ("NEW", 0, None),
            ("OLD", 0, None),
            ("OLD", 1, None),
            ("OLD", 2, 0),
            ("OLD", 3, 90),
            ("OLD", 4, 0),
        ],
    ),
    telemetry.corner_driver_profile: (
        "driver n_laps round(brake_distance,2) speed_diff apex_speed apex_throttle",
        [("OLD", 1, 14.14, 80, 120, 40)],
    ),
    telemetry.clean_air_pedal_profile: (
        "*",
        [(1, "OLD", 1, 20, 60, 20, (100 + 50 + 20 + 40) / 4, 2)],
    ),
    traffic.followed_laps: ("*", [(1, "OLD", 1, "1", ["NEW"], False)]),
    traffic.lap_matrix: (
        "*",
        [
            (1, 1, "NEW", ["1"]),
            (1, 1, "OLD", None),
            (1, 2, "NEW", None),
            (1, 2, "OLD", None),
        ]
        + [(2, 1, "NEW", None), (3, 1, "TST", None)],
    ),
    profiles.race_drivers: (
        "race_id driver n_laps",
        [(1, "OLD", 1), (7, "OLD", 3), (7, "RET", 2)],
    ),
    profiles.feature_page: ("lap_id", [(lap_id,) for lap_id in range(1204, 1234)]),
    profiles.driver_race_profile: ("race_id driver n_laps coasting_pct", RACE_PROFILES),
    streams.stream_driver_profiles: (
        "race_id driver n_laps coasting_pct",
        RACE_PROFILES,
    ),
    profiles.driver_season_profile: (
        "driver team_name n_races n_laps coasting_pct",
        [("OLD", "Kept", 2, 4, 30), ("RET", None, 1, 1, 50)],
    ),
    warehouse.driver_upsert: (
        "driver team_name is_new driver_id>2",
        [
            ("NEW", "First", True, True),
            ("OLD", "Kept", False, False),
            ("RET", None, False, False),
        ],
    ),
    warehouse.lap_merge: (
        "race_id driver lap_number kept_lap_id attacking clean",
        [
            (1, "NEW", 1, None, 1, 0),
            (1, "OLD", 1, None, 0, 1),
            (2, "NEW", 1, None, 0, 1),
        ]
        + [(7, "OLD", 1, 1, 0, 0), (7, "OLD", 1, 3, 0, 0), (7, "OLD", 2, 2, 0, 0)]
        + [(7, "RET", 1, 4, 0, 0), (7, "RET", 2, 5, 1, 0)],
    ),
    warehouse.repeated_load_repair: ("lap_id kept_lap_id had_features", [(3, 1, True)]),
    warehouse.repaired_season_profiles: (
        "race_id driver n_laps coasting_pct",
        [(1, "OLD", 1, 40), (7, "OLD", 2, 25), (7, "RET", 1, 50)],
    ),
}


@pytest.mark.parametrize("query", TEST_CASES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny, query):
    columns, expected = TEST_CASES[query]
    assert (
        collect_tuples(query(spark, tiny).selectExpr(*columns.split()), "*") == expected
    )


def test_driver_style_similarity_returns_expected_distances_and_ranks(spark, tmp_path):
    """Three laps with values 1, 2 and 3 have z-scores of -1, 0 and 1 for each of the eight features."""
    lap_defaults = {"race_id": 1, "attacking": 0, "defending": 0}
    data_dir = write_tables(
        tmp_path,
        stored_races=[{"race_id": 1, "season": 2025}],
        stored_drivers=[
            {"driver_id": n, "driver": driver} for n, driver in enumerate("ABC", 1)
        ],
        stored_laps=[{"lap_id": n, "driver_id": n, **lap_defaults} for n in (1, 2, 3)],
        stored_features=[
            {"lap_id": n, **dict.fromkeys(ALL_FEATURES, n)} for n in (1, 2, 3)
        ],
    )
    similarity_df = profiles.driver_style_similarity(spark, data_dir)
    assert collect_tuples(
        similarity_df.selectExpr(
            "driver || other_driver", "round(distance * distance)", "similarity_rank"
        ),
        "*",
    ) == [
        *[("AB", 8, 1), ("AC", 32, 2)],
        *[("BA", 8, 1), ("BC", 8, 2)],
        *[("CA", 32, 2), ("CB", 8, 1)],
    ]
