"""Generate a small, deliberately corrupted dataset covering all tables. All names and values are synthetic."""

import math
import random

from lapflow.columns import ALL_FEATURES
from tests.building import at, entry, make_lap, make_race, sample

# Includes codes that differ only in case or whitespace, and two that sort differently in UTF-16 and code point order.
DRIVERS = ["AAA", "aaa", "AAA ", "", "Ａ", "\U0001f3c1"]
TEXTS = [
    None,
    "",
    " padded ",
    'say "box", box',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "end\\",
    "São",
    "007",
    "nan",
    '""',
]
CAR_NUMBERS = ["1", "01", "2", "3", "3", ""]
SECONDS_PER_YEAR = 365 * 86_400


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = _exports(rng) | _random_warehouse_tables(rng)
    for name in ("race_entries", "corner_markers", "race_laps", "telemetry"):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 10)
    tables["telemetry"] += [tables["telemetry"][5]] * 1000
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_corrupt(rng, value, *alternatives, chance=0.06):
    return rng.choice(alternatives) if rng.random() < chance else value


def _exports(rng):
    schedule = [
        make_race(1, circuit=None),
        make_race(2, starts_at=None),
        make_race(3, season=2024),
        make_race(4, is_testing=True),
        make_race(6, starts_at=at(SECONDS_PER_YEAR / 2)),
        make_race(7),
    ]
    entries = []
    markers = []
    laps = [make_lap("AAA", race_id=6, deleted=True)]
    telemetry = []
    # Race 3 has pre-1970 timestamps, race 2 has no corner markers, and race 5 is missing from the schedule.
    for race_id, time_offset in (
        (1, 0),
        (2, 0),
        (3, -60 * SECONDS_PER_YEAR),
        (4, 500),
        (5, 0),
    ):
        for corner_no, angle in enumerate((0, 1, 1.05, 2.5, 4, 6.2) * (race_id != 2)):
            x, y = _track_position(angle)
            markers.append(
                {
                    "race_id": race_id,
                    "corner_no": corner_no,
                    "x": _maybe_corrupt(rng, x, None, math.nan),
                    "y": y,
                }
            )
        for entry_no, driver in enumerate(rng.choices([*DRIVERS, None], k=9)):
            details = {
                name: rng.choice(TEXTS)
                for name in ("full_name", "team_name", "team_colour")
            }
            entries.append(
                entry(driver, rng.choice(CAR_NUMBERS), entry_no, race_id, **details)
            )
        for driver in DRIVERS:
            laps += (
                _random_lap(rng, race_id, driver, lap_number, time_offset)
                for lap_number in range(1, 5)
            )
            seconds = [
                second
                for second in range(-2, 83)
                if rng.random() > (0.9 if driver == "aaa" else 0.05)
            ]
            telemetry += (
                _random_sample(rng, race_id, driver, second, time_offset)
                for second in seconds
            )
    laps.append(make_lap("AAA", 9, start=-SECONDS_PER_YEAR, end=50 * SECONDS_PER_YEAR))
    table_names = (
        "race_schedule",
        "race_entries",
        "corner_markers",
        "race_laps",
        "telemetry",
    )
    return dict(zip(table_names, (schedule, entries, markers, laps, telemetry)))


def _track_position(angle):
    return float(round(900 * math.cos(angle), -1)), float(
        round(400 * math.sin(2 * angle), -1)
    )


def _random_lap(rng, race_id, driver, lap_number, time_offset):
    start = time_offset + 20 * (lap_number - 1)
    end = time_offset + 20 * lap_number
    return make_lap(
        driver,
        lap_number,
        _maybe_corrupt(rng, start, None, start - 7, end, end + 5),
        _maybe_corrupt(rng, end, None, start + 1, start + 2),
        race_id,
        sector2_ms=_maybe_corrupt(rng, 30_000, None, 0, -4),
        deleted=_maybe_corrupt(rng, False, None, True),
        track_status=_maybe_corrupt(
            rng, "1", None, "", "15", "124", "167", chance=0.25
        ),
    )


def _random_sample(rng, race_id, driver, second, time_offset):
    x, y = _track_position(second * math.tau / 10)
    readings = {
        "x": x,
        "y": y,
        "speed": float(rng.choice((90, 120, 120, 200, 280))),
        "throttle": (
            50.0 if driver == "" else float(rng.choice((0, 0, 3, 55, 100, 100, 104)))
        ),
        "gap_ahead": _maybe_corrupt(rng, 25.0, 0.0, 0.5, 1.0, -1.0, chance=0.08),
    }
    readings = {
        name: _maybe_corrupt(rng, value, None, math.nan, chance=0.015)
        for name, value in readings.items()
    }
    non_numeric_fields = {
        "brake": rng.random() < 0.3,
        "car_ahead": rng.choice([*CAR_NUMBERS, None]),
    }
    return sample(
        driver,
        time_offset + _maybe_corrupt(rng, second, second + 0.000_25),
        race_id,
        **readings,
        **non_numeric_fields,
    )


def _random_warehouse_tables(rng):
    races = [{"race_id": 1, "season": None, "circuit": "old"}]
    races += [
        {"race_id": race_id, "season": 2024 + race_id % 2, "circuit": None}
        for race_id in range(10, 16)
    ]
    drivers = [
        {"driver_id": 3 * i - 3, "driver": driver, "team_name": rng.choice(TEXTS)}
        for i, driver in enumerate(DRIVERS[:-1])
    ]
    laps = [
        {
            "lap_id": lap_id,
            "race_id": _maybe_corrupt(
                rng, rng.choice((1, 10, 11, 12, 13)), None, 2, 99
            ),
            "driver_id": _maybe_corrupt(
                rng, rng.choice(drivers)["driver_id"], None, 10, 11, 12
            ),
            "lap_number": _maybe_corrupt(rng, rng.randint(1, 12), None),
            "attacking": _maybe_corrupt(rng, 0, None, 1, 1, chance=0.3),
            "defending": _maybe_corrupt(rng, 0, None, 1),
            "clean": 0,
        }
        for lap_id in range(300)
    ]
    laps.append(
        {
            "lap_id": 300,
            "race_id": 15,
            "driver_id": 0,
            "lap_number": 1,
            "attacking": 0,
            "defending": 0,
        }
    )
    constant_feature_lap_ids = {row["lap_id"] for row in laps if row["race_id"] == 12}
    features = [
        {"lap_id": lap_id}
        | {
            name: _maybe_corrupt(rng, rng.uniform(0, 100), None, chance=0.01)
            for name in ALL_FEATURES
        }
        | ({"brake_changes": 0.1} if lap_id in constant_feature_lap_ids else {})
        for lap_id in range(10, 310)
    ]
    return {
        "stored_races": races,
        "stored_drivers": drivers,
        "stored_laps": laps,
        "stored_features": features,
    }
