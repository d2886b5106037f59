"""Tests that clean-air profiles skip feature computation for segments that disqualify a lap. Uses synthetic data."""

from lapflow.operators import features
from lapflow.operators.laps import green_laps
from lapflow.sources.exports import Exports
from tests.building import make_lap, sample, collect_tuples, write_tables


def test_segment_in_traffic_is_skipped_and_its_lap_excluded(
    spark, tmp_path, monkeypatch
):
    in_traffic = {"car_ahead": "44", "gap_ahead": 0.5}
    samples = [
        sample("AAA", time, throttle=100, **(in_traffic if time == 100 else {}))
        for time in range(0, 400, 10)
    ]
    laps = [make_lap("AAA", 1, 0, 200), make_lap("AAA", 2, 200, 400)]
    exports = Exports.parquet(
        spark, write_tables(tmp_path, race_laps=laps, telemetry=samples)
    )
    original_all_features = features.all_features
    captured_dfs = []

    def spy_all_features(segments_df, **kwargs):
        captured_dfs.append(segments_df)
        return original_all_features(segments_df, **kwargs)

    monkeypatch.setattr(features, "all_features", spy_all_features)
    laps = green_laps(exports.laps)
    profiles_df = features.clean_air_profiles(
        laps, exports.telemetry, exports.markers, ["full_throttle_pct"]
    )
    assert collect_tuples(profiles_df, "n_laps", "full_throttle_pct") == [(1, 100.0)]
    assert collect_tuples(
        captured_dfs[0].filter("n_close > 0"), "lap_number", "piece"
    ) == [(1, None)]
