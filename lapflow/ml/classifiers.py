"""Classify points by driver.

A classifier adds ``chances``, a map from driver code to probability, from which the prediction and the full table of
candidates are derived. The k-nearest neighbours classifier is here; the random forest is in ``lapflow.ml.forest``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.functions.arrays import count_equal, count_where, make_struct
from lapflow.operators.joins import cross_join_labels


def with_knn_probabilities(df: DataFrame, k: int) -> DataFrame:
    """Add ``chances``: each driver's share of the votes among the row's first ``k`` ``neighbours``."""
    votes = F.slice("neighbours.driver", 1, k)
    drivers = F.array_distinct(votes)
    probabilities = F.transform(
        drivers,
        lambda driver: count_where(votes, lambda vote: vote == driver) / F.size(votes),
    )
    return df.withColumn("chances", F.map_from_arrays(drivers, probabilities))


def with_prediction(df: DataFrame) -> DataFrame:
    """Add the most probable driver as ``predicted_driver``, with its ``probability``. Ties go to the lowest code."""
    sort_keys = F.transform(
        F.map_entries("chances"),
        lambda entry: make_struct(doubt=-entry.value, driver=entry.key),
    )
    probabilities = F.map_values("chances")
    max_prob = F.array_max(probabilities)
    # Use the lambda only to break ties, because Spark evaluates it in interpreted mode for every driver.
    top_driver = F.get(
        F.map_keys("chances"), F.array_position(probabilities, max_prob).cast("int") - 1
    )
    prediction = F.when(
        count_equal(probabilities, max_prob) == 1, top_driver
    ).otherwise(F.array_min(sort_keys).driver)
    return df.select(
        "*", prediction.alias("predicted_driver"), max_prob.alias("probability")
    )


def explode_candidates(df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return one row per input row and ``candidate`` in ``drivers``, with its ``probability`` and ``is_predicted``."""
    return (
        cross_join_labels(
            with_prediction(df).drop("probability"), drivers.toDF("candidate")
        )
        .withColumn(
            "probability",
            F.coalesce(F.try_element_at("chances", "candidate"), F.lit(0.0)),
        )
        .withColumn("is_predicted", F.col("candidate") == F.col("predicted_driver"))
        .drop("chances", "predicted_driver")
    )
