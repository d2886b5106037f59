"""Tests for lap cleaning and feature extraction against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from lapflow.columns import ALL_FEATURES, CORNER_FEATURES, PEDAL_FEATURES
from lapflow.functions.corners import CornerConfig
from lapflow.operators import corners, features, laps
from lapflow.operators.samples import lap_traces, explode_samples
from tests.building import RACE_START, make_df, make_lap, sample, collect_tuples

# A straight, a right-angle turn after sample 4, and another straight.
X_M = [0, 10, 20, 30, 40, 40, 40, 40, 40, 40]
Y_M = [0, 0, 0, 0, 0, 10, 20, 30, 40, 50]
SPEED = [300, 300, 280, 220, 150, 100, 110, 160, 220, 260]
THROTTLE = [100, 100, 0, 0, 0, 3, 40, 100, 100, 104]
BRAKE = [0, 0, 1, 1, 0, 0, 0, 0, 0, 0]

# Each case is a separate race: (marker positions in metres, circuit scale factor, throttle values, sample count).
CASES = {
    "plain": ([(41, 19)], 1, THROTTLE, 10),
    "shared entry": ([(41, 19), (41, 41)], 1, THROTTLE, 10),
    "long braking": ([(41, 19)], 5, THROTTLE, 10),
    "stuck throttle": ([(41, 19)], 1, [50] * 10, 10),
    "no turn before the apex": ([(39, -1)], 1, THROTTLE, 10),
    "apex on the line": ([(-5, 0)], 1, THROTTLE, 10),
    "no markers": ([], 1, THROTTLE, 10),
    "throttle gap at the apex": (
        [(41, 19)],
        1,
        [*THROTTLE[:6], float("nan"), *THROTTLE[7:]],
        10,
    ),
    "one sample": ([(41, 19)], 1, THROTTLE, 1),
    "no samples": ([(41, 19)], 1, THROTTLE, 0),
}


@pytest.fixture(
    scope="module", params=[1, 15, 40], ids=["in one time slot", "in three", "in six"]
)
def tables(spark, request):
    lap_rows, samples, markers = [], [], []
    for race_id, (name, (marker_positions, scale, throttle, n_samples)) in enumerate(
        CASES.items()
    ):
        unit = 10.0 * scale
        lap_rows.append(make_lap(name, end=1000, race_id=race_id))
        for corner_no, (x, y) in enumerate(marker_positions):
            markers.append(
                {
                    "race_id": race_id,
                    "corner_no": corner_no,
                    "x": x * unit,
                    "y": y * unit,
                }
            )
        for i in range(n_samples):
            pedals = {"throttle": throttle[i], "brake": bool(BRAKE[i])}
            time = i * request.param
            samples.append(
                sample(
                    name,
                    time,
                    race_id,
                    x=X_M[i] * unit,
                    y=Y_M[i] * unit,
                    speed=SPEED[i],
                    **pedals,
                )
            )
    return (
        laps.green_laps(make_df(spark, "race_laps", lap_rows * 2)),
        make_df(spark, "telemetry", samples[::-1] + samples[::3]),
        make_df(spark, "corner_markers", markers * 2),
    )


@pytest.fixture(scope="module")
def described(tables):
    return {row.driver: row for row in features.lap_features(*tables).collect()}


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("plain", [40, 30, 20, 25.75, 2]),
        ("stuck throttle", [0, 0, 0, None, 2]),
        ("throttle gap at the apex", [40, 30, 20, None, 2]),
        ("one sample", [100, 0, 0, None, 0]),
    ],
)
def test_pedal_features(described, case, expected):
    assert [described[case][name] for name in PEDAL_FEATURES] == expected


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("plain", [31.62, 190, 40]),
        ("shared entry", [31.62, 190, 40]),
        ("long braking", [None, None, None]),
        ("stuck throttle", [31.62, 190, 50]),
        ("no turn before the apex", [10, 150, 0]),
        ("apex on the line", [0, 0, 100]),
        ("no markers", [None, None, None]),
        ("throttle gap at the apex", [31.62, 190, None]),
        ("one sample", [0, 0, 100]),
    ],
)
def test_corner_features(described, case, expected):
    assert [described[case][name] for name in CORNER_FEATURES] == expected


def test_lap_without_samples_is_kept_with_null_features(described):
    assert described["no samples"].n_samples == 0
    assert {described["no samples"][name] for name in ALL_FEATURES} == {None}


def test_pairing_by_corner_keeps_every_apex(tables):
    features_df = features.lap_features(*tables, CornerConfig(pairing="corner")).filter(
        "driver = 'shared entry'"
    )
    assert collect_tuples(features_df, *CORNER_FEATURES) == [(31.62, 135, 70)]
    with pytest.raises(ValueError, match="pairing"):
        CornerConfig(pairing="nearest")


def test_pairing_strategies_differ_only_when_apexes_share_an_entry(tables):
    actual = {
        row.driver: row[3:]
        for row in features.compare_pairings(corners.corner_pieces(*tables)).collect()
    }
    assert actual["plain"] == (1, 1, 31.62, 190, 40, 31.62, 190, 40, 0, 0, 0)
    assert actual["shared entry"] == (2, 1, 31.62, 135, 70, 31.62, 190, 40, 0, -55, 30)
    assert actual["no markers"] == actual["no samples"] == (0, 0, *[None] * 9)


def test_corner_passes_locate_apex_entry_and_braking_point(tables):
    passes_df = corners.corner_passes(corners.corner_pieces(*tables)).filter(
        "driver = 'shared entry'"
    )
    assert collect_tuples(
        passes_df, "apex.apex_idx", "entry.entry_idx", "entry.braking_idx"
    ) == [(6, 5, 1), (8, 5, 1)]


def test_shared_entry_flags_both_apexes_but_pairing_drops_one(tables):
    segments_df = corners.corner_pieces(*tables).filter("driver = 'shared entry'")
    flags = collect_tuples(
        corners.flag_corners(segments_df), "sample_idx", "speed", "is_apex", "is_entry"
    )
    assert flags == [(i, SPEED[i], i in (6, 8), i == 5) for i in range(10)]
    pairs = collect_tuples(
        corners.pairing_report(segments_df),
        "pair_no",
        "entry_idx",
        "apex_idx",
        "shifted",
        "n_dropped",
    )
    assert pairs == [(1, 5, 6, False, 1)]


def test_shared_entry_shifts_subsequent_pairs(spark, tables):
    """The apexes at samples 3 and 4 share the entry at 2, so the entry at 5 gets the apex at 4 instead of its own."""
    marker_positions = [(300, 0), (400, 0), (400, 200)]
    markers = [
        {"race_id": 0, "corner_no": n, "x": x, "y": y}
        for n, (x, y) in enumerate(marker_positions)
    ]
    report_df = corners.pairing_report(
        corners.corner_pieces(*tables[:2], make_df(spark, "corner_markers", markers))
    )
    assert collect_tuples(
        report_df, "entry_idx", "apex_idx", "shifted", "n_dropped"
    ) == [(2, 3, False, 1), (5, 4, True, 1)]


def test_race_grid_stats_use_only_valid_laps(spark):
    rows = [
        make_lap("A", 2),
        make_lap("A", 2),
        make_lap("A", 5, track_status="4"),
        make_lap("B", 2),
        make_lap("C", 9, deleted=True),
    ]
    assert collect_tuples(
        laps.race_grid_stats(make_df(spark, "race_laps", rows)), "*"
    ) == [(1, 2, 2, 2, 5, 3, 2)]


def test_gradient_is_one_sided_at_lap_boundaries(tables):
    deltas_df = (
        features.pedal_deltas(lap_traces(*tables[:2]))
        .filter("driver = 'plain'")
        .orderBy("sample_idx")
    )
    assert [row.throttle_gradient for row in deltas_df.collect()] == [
        0,
        -50,
        -50,
        0,
        1.5,
        20,
        48.5,
        30,
        2,
        4,
    ]


def test_cleaning_classifies_and_filters_laps(spark):
    cases = [
        ({}, "green"),
        ({"track_status": "15"}, "green"),
        ({"track_status": None}, "green"),
        ({"sector1_ms": None}, "untimed"),
        ({"sector2_ms": 0}, "untimed"),
        ({"deleted": True, "sector1_ms": None}, "deleted"),
        ({"deleted": None}, "unreviewed"),
        ({"track_status": "124"}, "safety_car"),
        ({"track_status": "167"}, "virtual_safety_car"),
    ]
    laps_df = make_df(
        spark,
        "race_laps",
        [
            make_lap("AAA", race_id=n, **overrides)
            for n, (overrides, _) in enumerate(cases)
        ],
    )
    assert collect_tuples(laps.cleaning_funnel(laps_df), "race_id", "verdict") == [
        (n, case[1]) for n, case in enumerate(cases)
    ]
    assert collect_tuples(laps.green_laps(laps_df), "race_id") == [(0,), (1,), (2,)]
    assert collect_tuples(
        laps.green_laps(laps_df, caution_codes="2456"), "race_id"
    ) == [(0,), (2,)]


def test_sample_joins_every_lap_whose_half_open_interval_contains_it(spark):
    intervals = [(0, 10), (10, 200), (150, 160), (None, 500), (30, 20)]
    laps_df = make_df(
        spark,
        "race_laps",
        [make_lap("AAA", n, start, end) for n, (start, end) in enumerate(intervals)],
    )
    telemetry_df = make_df(
        spark,
        "telemetry",
        [sample("AAA", s, speed=s) for s in (-1, 0, 10, 25, 155, 200)],
    )
    lap_samples_df = explode_samples(lap_traces(laps.all_laps(laps_df), telemetry_df))
    expected = [(0, 0, 0), (1, 0, 10), (1, 1, 25), (1, 2, 155), (2, 0, 155)]
    assert (
        collect_tuples(lap_samples_df, "lap_number", "sample_idx", "speed") == expected
    )


def test_very_long_lap_is_fully_processed_with_bounded_row_size(spark):
    """This test would not finish if any feature took quadratic time in the lap length."""
    n_samples = 1_200_000
    telemetry_df = spark.range(n_samples).selectExpr(
        "1L AS race_id",
        "'AAA' AS driver",
        f"timestamp_seconds({int(RACE_START.timestamp())} + id) AS sample_ts",
        "double(id * 100) AS x",
        "double(id % 7 * 100) AS y",
        "double(200 - id % 5) AS speed",
        "double(id % 4 div 3 * 100) AS throttle",
        "id % 2 = 0 AS brake",
    )
    lap_df = laps.all_laps(make_df(spark, "race_laps", [make_lap("AAA", end=10**10)]))
    markers_df = make_df(
        spark,
        "corner_markers",
        [{"race_id": 1, "corner_no": n, "x": n * 5e7, "y": 0} for n in range(3)],
    )
    features_df = features.lap_features(lap_df, telemetry_df, markers_df)
    actual = collect_tuples(
        features_df,
        "n_samples",
        "full_throttle_pct",
        "brake_changes",
        F.isnotnull("brake_distance"),
    )
    assert actual == [(n_samples, 25, n_samples - 1, True)]
    assert (
        lap_traces(lap_df, telemetry_df, ()).agg(F.max(F.size("piece"))).first()[0]
        <= 68
    )
