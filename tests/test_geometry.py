"""Tests for nearest-point search along a path, using synthetic paths."""

import numpy as np
from pyspark.sql import functions as F

from lapflow.functions.geometry import find_nearest_index, split_path_into_segments


def test_segment_pruning_finds_first_nearest_index_with_ties_and_nulls(spark):
    rng, rows = np.random.default_rng(0), []
    for _ in range(300):
        path = rng.integers(-1, 3, size=(rng.integers(1, 60), 2)).cumsum(axis=0) % 25.0
        path[rng.random(path.shape) < rng.choice([0, 0.3, 0.9])] = np.nan
        query_point = rng.integers(25, size=2) * 1.0
        distances = np.sqrt(((path - query_point) ** 2).sum(axis=1))
        expected = None if np.isnan(distances).all() else int(np.nanargmin(distances))
        rows.append(
            (
                np.where(np.isnan(path), None, path).tolist(),
                *query_point.tolist(),
                expected,
            )
        )
    paths_df = spark.createDataFrame(
        rows,
        "path array<struct<x_m: double, y_m: double>>, x double, y double, nearest int",
    )
    results = paths_df.select(
        "nearest",
        find_nearest_index(
            split_path_into_segments(F.col("path")), F.col("x"), F.col("y")
        ),
    ).collect()
    assert [row[1] for row in results] == [row.nearest for row in results]
