"""Tests that lap chunks are processed without being regrouped and that chunk boundaries do not affect results."""

import random

import pytest

from lapflow.operators.samples import SLOT_BITS, NUM_SLOTS
from lapflow.queries import telemetry, telemetry_sql
from tests.building import make_lap, sample, write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.plans import get_plan_text, get_sample_shuffles, get_shuffle_columns

SECONDS_TO_WRAP = (NUM_SLOTS << SLOT_BITS) / 1e6
REFERENCE_SQL = {
    telemetry.lap_telemetry: telemetry_sql.LAP_TELEMETRY,
    telemetry.pedal_deltas: telemetry_sql.PEDAL_DELTAS,
    telemetry.turn_angles: telemetry_sql.TURN_ANGLES,
    telemetry.corner_entries: telemetry_sql.CORNER_ENTRIES,
    telemetry.braking_points: telemetry_sql.BRAKING_POINTS,
    telemetry.lap_features: telemetry_sql.LAP_FEATURES,
}


@pytest.fixture(scope="module")
def chopped_folder(tmp_path_factory):
    """Write laps with small chunks of varying size, empty time slots, long straights, long braking zones and nulls."""
    rng = random.Random(5)
    laps = []
    samples = []
    markers = []
    for race_id in range(300):
        time, x, y, speed, heading = 0, 0, 0, 300, (1, 0)
        intervals = (
            rng.choice([[1, 1, 1, 1, 70], [1, 30, 200]])
            if race_id > 2
            else [1, 70, SECONDS_TO_WRAP]
        )
        for _ in range(rng.randint(1, 40)):
            heading = (
                rng.choice([(1, 0), (0, 1), (1, 1), (0, 0)])
                if rng.random() < 0.12
                else heading
            )
            x = x + 90 * heading[0]
            y = y + 90 * heading[1]
            speed = speed - rng.choice([5, 5, 5, 5, 5, 5, 0, -9])
            channels = {
                "x": x,
                "y": y,
                "speed": speed,
                "throttle": rng.choice([0, 3, 40, 100]),
            }
            non_null_channels = {
                name: value for name, value in channels.items() if rng.random() > 0.01
            }
            samples.append(
                sample(
                    "AAA", time, race_id, brake=rng.random() < 0.4, **non_null_channels
                )
            )
            if rng.random() < 0.25:
                markers.append(
                    {"race_id": race_id, "corner_no": len(markers), "x": x + 10, "y": y}
                )
            time += rng.choice(intervals)
        laps += [
            make_lap("AAA", 1, 0, time, race_id),
            make_lap("AAA", 2, time / 3, time, race_id),
        ]
    return write_tables(
        tmp_path_factory.mktemp("chopped"),
        race_laps=laps,
        telemetry=samples,
        corner_markers=markers,
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_results_are_independent_of_chunk_boundaries(spark, chopped_folder, query):
    assert_same_rows(
        query(spark, chopped_folder), run_sql(REFERENCE_SQL[query], chopped_folder)
    )


@pytest.mark.parametrize(
    "query",
    [*REFERENCE_SQL, telemetry.pedal_features, telemetry.corner_features],
    ids=lambda query: query.__name__,
)
def test_samples_are_scanned_and_shuffled_once_and_only_chunk_edges_are_reshuffled(
    spark, folder, fixed_plans, query
):
    result_df = query(spark, folder)
    assert get_plan_text(result_df).count("telemetry.parquet]") == 1
    assert get_sample_shuffles(result_df) == [{"race_id", "driver", "slot", "buf"}]
    assert any(
        {"lap_number", "n_own"} <= columns for columns in get_shuffle_columns(result_df)
    )


def test_aqe_reuses_exchange_for_sample_numbering(spark, folder):
    result_df = telemetry.lap_telemetry(spark, folder)
    result_df.toArrow()
    final_plan = get_plan_text(result_df, "simple").partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("partial_collect_set") == 1 and "ReusedExchange" in final_plan
    )
