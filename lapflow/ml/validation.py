"""Train/test splitting, cross-validation and evaluation metrics for driver classifiers."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.defaults import MAX_FOLDS, SEED, STUDY_TEST_FRACTION
from lapflow.functions.arrays import make_struct
from lapflow.functions.numeric import ratio_or_zero
from lapflow.ml.classifiers import with_prediction, with_knn_probabilities
from lapflow.ml.forest import MAX_BROADCAST_BYTES, DriverForest, ForestParams
from lapflow.ml.neighbours import PointIndex, TaskSizes, limit_duplicates
from lapflow.operators.ranking import rank_globally, rank_within_group
from lapflow.operators.reports import zero_filled_counts
from lapflow.runtime import materialize, run_concurrently

METRIC_COLUMNS = ("precision", "recall", "f_score")


def with_test_flag(
    df: DataFrame,
    key: Sequence[str],
    test_share: float = STUDY_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_share`` of the rows (rounded up), stratified by driver.

    Uses systematic sampling: rows are ordered by driver, randomly within each driver, and selected at even
    intervals. Any contiguous range, and therefore any driver, is within one row of the target fraction.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    ranked_df, n_rows = rank_globally(
        df.withColumn("lot", F.xxhash64(F.lit(seed), *key)), ["driver", "lot", *key]
    )
    n_test = ceil(n_rows * Fraction(str(test_share)))
    # Multiply as decimals, because the products would overflow a bigint at a few billion rows.
    is_test_expr = (
        f"(rank + 1) * {n_test}BD div {n_rows} > rank * {n_test}BD div {n_rows}"
    )
    return ranked_df.select(*df.columns, F.expr(is_test_expr).alias("is_test"))


def with_folds(df: DataFrame, key: Sequence[str], n_drivers: int) -> DataFrame:
    """Add a 1-based ``fold`` by splitting each driver's rows, in key order, into near-equal folds, larger ones first.

    The number of folds is ``n_drivers``, clamped between 2 and ``MAX_FOLDS``.
    """
    n_folds = min(max(n_drivers, 2), MAX_FOLDS)
    base_size = f"(group_size div {n_folds})"
    n_large = f"(group_size % {n_folds})"
    fold_expr = f"if(rank < {n_large} * ({base_size} + 1), rank div ({base_size} + 1), (rank - {n_large}) div {base_size})"
    return rank_within_group(df, "driver", key).select(
        *df.columns, F.expr(f"int({fold_expr}) + 1").alias("fold")
    )


def predict_knn_out_of_fold(
    points: DataFrame,
    key: Sequence[str],
    n_neighbours: int,
    task_sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Add ``predicted_driver`` by a vote of the nearest neighbours in other folds. One search covers all folds."""
    index = PointIndex.build(
        limit_duplicates(points, key, n_neighbours, within=["fold"]), task_sizes
    )
    neighbours_df = index.nearest(
        points,
        key,
        n_neighbours,
        carry=list(dict.fromkeys([*key, "driver"])),
        unlike="fold",
    )
    return with_prediction(with_knn_probabilities(neighbours_df, n_neighbours)).select(
        *points.columns, "predicted_driver"
    )


def predict_forest_out_of_fold(
    points: DataFrame, key: Sequence[str], params: ForestParams = ForestParams()
) -> DataFrame:
    """Add ``predicted_driver`` from a forest fitted on the other folds. The forests are fitted concurrently."""
    points = materialize(points)
    folds = [row.fold for row in points.select("fold").distinct().collect()]
    if len(folds) < 2:
        return points.withColumn("predicted_driver", F.lit(None).cast("string"))

    def predict_fold(fold: int) -> DataFrame:
        forest = DriverForest.fit(points.filter(F.col("fold") != fold), key, params)
        holdout_df = points.filter(F.col("fold") == fold)
        predictions = with_prediction(
            forest.with_chances(
                holdout_df, max_broadcast_bytes=MAX_BROADCAST_BYTES // len(folds)
            )
        )
        return materialize(predictions.select(*points.columns, "predicted_driver"))

    return reduce(
        DataFrame.union,
        run_concurrently(
            points.sparkSession, *(partial(predict_fold, fold) for fold in folds)
        ),
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of rows where ``predicted_driver`` equals ``driver``. Null predictions count as incorrect."""
    return predictions.agg(F.avg(_is_correct().cast("double"))).first()[0]


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return ``n_rows`` for every (``true_driver``, ``predicted_driver``) pair, including zero counts."""
    pairs_df = predictions.selectExpr("driver AS true_driver", "predicted_driver")
    drivers_df = predictions.selectExpr("driver AS predicted_driver")
    return zero_filled_counts(pairs_df, "true_driver", drivers_df).drop("group_size")


def driver_scores(predictions: DataFrame) -> DataFrame:
    """Return ``support``, ``n_predicted``, ``n_correct``, ``precision``, ``recall`` and ``f_score`` per driver."""
    label_entries = F.array(
        make_struct(
            driver=F.col("driver"), is_truth=F.lit(True), is_right=_is_correct()
        ),
        make_struct(
            driver=F.col("predicted_driver"),
            is_truth=F.lit(False),
            is_right=F.lit(False),
        ),
    )
    n_correct = F.col("n_correct")
    support = F.col("support")
    n_predicted = F.col("n_predicted")
    return (
        predictions.select(F.inline(label_entries))
        .groupBy("driver")
        .agg(
            F.count_if("is_truth").alias("support"),
            F.count_if(~F.col("is_truth")).alias("n_predicted"),
            F.count_if("is_right").alias("n_correct"),
        )
        .filter(support > 0)
        .withColumns(
            {
                "precision": ratio_or_zero(n_correct, n_predicted),
                "recall": n_correct / support,
                "f_score": 2 * n_correct / (support + n_predicted),
            }
        )
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return per-driver metrics plus macro average, weighted average and accuracy rows, distinguished by ``kind``."""
    scores_df = driver_scores(predictions)
    total_support = F.sum("support")
    summaries = {
        "macro": {name: F.avg(name) for name in METRIC_COLUMNS},
        "weighted": {
            name: F.sum(F.col(name) * F.col("support")) / total_support
            for name in METRIC_COLUMNS
        },
        "accuracy": dict.fromkeys(METRIC_COLUMNS, F.sum("n_correct") / total_support),
    }
    summary_rows = (
        make_struct(label=F.lit(name), support=total_support, **metrics)
        for name, metrics in summaries.items()
    )
    summary_df = scores_df.agg(F.array(*summary_rows).alias("rows")).selectExpr(
        "'summary' AS kind", "inline(rows)"
    )
    drivers_df = scores_df.selectExpr(
        "'driver' AS kind", "driver AS label", "support", *METRIC_COLUMNS
    )
    return drivers_df.unionByName(summary_df.filter("support > 0"))


def _is_correct() -> Column:
    return F.col("predicted_driver").eqNullSafe(F.col("driver"))
