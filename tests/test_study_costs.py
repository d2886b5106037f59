"""Tests that the per-lap steps of a study use efficient query plans. Uses synthetic points."""

import re

import numpy as np

from lapflow.ml.kmeans import Centres
from lapflow.ml.neighbours import limit_duplicates
from lapflow.operators.joins import join_summary
from tests.building import collect_tuples
from tests.plans import get_plan_text


def test_nearest_centroid_avoids_lambdas_and_breaks_ties_by_lowest_index(spark):
    centroids = [[0.0, 0.0], [2.0, 0.0], [-2.0, -1e-7], [0.0, 2.0]]
    grid = [[float(x), float(y)] for x in range(-3, 4) for y in range(-3, 4)]
    labelled_df = Centres(centroids).label(
        spark.createDataFrame(list(enumerate([*grid, None])), ["id", "position"])
    )
    expected_labels = [
        *((np.array(grid)[:, None] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
        .tolist(),
        0,
    ]
    assert [(row.cluster, row.centre) for row in sorted(labelled_df.collect())] == [
        (i, centroids[i]) for i in expected_labels
    ]
    assert "lambda" not in get_plan_text(labelled_df)


def test_position_hash_is_the_leading_sort_key(spark, fixed_plans):
    points_df = spark.range(6).selectExpr(
        "id", "array(if(id = 0, -0D, double(id % 2)), 1D) AS position"
    )
    joined_df = join_summary(
        points_df, points_df.groupBy("position").count(), "position"
    )
    deduplicated_df = limit_duplicates(points_df, ["id"], 1)
    assert collect_tuples(joined_df, "id", "count") == [
        (point_id, 3) for point_id in range(6)
    ]
    assert collect_tuples(deduplicated_df, "id") == [(0,), (1,)]
    for df in (joined_df, deduplicated_df):
        leading_sort_keys = re.findall(r"Sort \[(\w+)", get_plan_text(df, "simple"))
        assert leading_sort_keys and set(leading_sort_keys) <= {"key_hash", "_w0"}
