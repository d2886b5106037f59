"""Tests for the array expression helpers."""

from pyspark.sql import functions as F

from lapflow.functions.arrays import bind, bind_pair, last_set_index
from tests.building import collect_tuples
from tests.plans import get_plan_text


def test_last_set_index_evaluates_substring_once(spark):
    df = spark.range(-1, 5).select(
        "id", last_set_index(F.lit("01010"), F.col("id").cast("int")).alias("last")
    )
    assert collect_tuples(df, "id", "last") == [
        (-1, None),
        (0, None),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
    ]
    assert get_plan_text(df, "simple").count("substring(") == 1


def test_bind_and_bind_pair_handle_null_values(spark):
    value = F.nullif("id", F.lit(0))
    bind_col = bind(value, lambda x: F.coalesce(x, F.lit(7))).alias("one")
    bind_pair_col = bind_pair(
        value, F.col("id"), lambda first, second: F.coalesce(first, second - 5)
    ).alias("both")
    assert collect_tuples(spark.range(2), "id", bind_col, bind_pair_col) == [
        (0, 7, -5),
        (1, 1, 1),
    ]
