"""Merge nearby events or intervals into runs (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Segment length as a multiple of ``max_gap``. Each segment is merged separately before the final merge per key.
GAPS_PER_SEGMENT = 256


def merge_runs(
    intervals: DataFrame,
    key: Sequence[str],
    max_gap: int,
    totals: dict[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's intervals, from ``first`` to ``last``, that overlap or are at most ``max_gap`` apart.

    ``totals`` maps each additional column to its aggregate function, which must be safe to apply to partial
    results, like sum or min. Short segments are merged first, so the task for a hot key receives partial runs
    rather than raw events.
    """
    segment = F.floor(F.col("first") / (max_gap * GAPS_PER_SEGMENT))
    partial_runs = _merge_intervals(
        intervals.withColumn("stretch", segment), [*key, "stretch"], max_gap, totals
    )
    return _merge_intervals(partial_runs, key, max_gap, totals)


def _merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    max_gap: int,
    totals: dict[str, Callable[[str], Column]],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn(
            "opens_run", F.col("first").cast("long") - prev_max_end > max_gap
        )
        .withColumn("run", F.count_if("opens_run").over(window))
        .groupBy(*key, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(agg_func(name).alias(name) for name, agg_func in totals.items()),
        )
        .drop("run")
    )
