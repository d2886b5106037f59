"""Tests that a lap's samples are extracted from each time slot as one array slice. Uses synthetic data."""

from pyspark.sql import functions as F

from lapflow.functions.arrays import count_leading
from lapflow.operators.laps import green_laps
from lapflow.operators.samples import lap_pieces
from lapflow.sources.exports import Exports
from tests.building import make_lap, sample, collect_tuples, write_tables
from tests.plans import get_plan_text


def test_count_leading_binary_search_across_array_sizes_and_bounds(spark):
    cases = [
        (list(range(size)), bound)
        for size in range(19)
        for bound in range(-1, size + 2)
    ]
    df = spark.createDataFrame([*cases, (None, 0)], "numbers array<int>, bound int")
    counts = df.select(
        count_leading(F.col("numbers"), lambda x: x < F.col("bound"))
    ).collect()
    assert [count for (count,) in counts] == [
        *(min(max(bound, 0), len(numbers)) for numbers, bound in cases),
        None,
    ]


def test_slot_is_sorted_once_and_not_filtered_per_lap(spark, tmp_path):
    laps = [
        make_lap("AAA", 1, 2, 5),
        make_lap("AAA", 2, 5, 9),
        make_lap("AAA", 3, 4, 6),
        make_lap("AAA", 4, 6.2, 6.8),
    ]
    samples = [sample("AAA", second, speed=second) for second in [*range(10, 0, -1), 5]]
    exports = Exports.parquet(
        spark, write_tables(tmp_path, race_laps=laps, telemetry=samples)
    )
    chunks_df = lap_pieces(green_laps(exports.laps), exports.telemetry, ["speed"])
    speeds_df = chunks_df.select("lap_number", F.explode("piece.speed").alias("speed"))
    expected = {1: [2, 3, 4], 2: [5, 6, 7, 8], 3: [4, 5]}
    assert collect_tuples(speeds_df, "lap_number", "speed") == [
        (lap, speed) for lap, speeds in expected.items() for speed in speeds
    ]
    assert "sort_array(filter(" not in get_plan_text(chunks_df)
