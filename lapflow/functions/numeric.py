"""Numeric helpers that follow the library's conventions for missing values and rounding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null. Apply to feed values before any comparison, as Spark orders NaN above every number."""
    return F.nanvl(col_name, F.lit(None).cast("double"))


def round2(value: Column) -> Column:
    """Round half-even to two decimals."""
    return F.rint(value * 100) / 100


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the percentage of two counts, rounded half-even to two decimals. A single division keeps ties exact."""
    return F.rint(part * 10_000.0 / total) / 100


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def quantile_aggregates(col_name: str, percentiles: Sequence[int]) -> list[Column]:
    """Return approximate percentile aggregates (``p05``, ``p50``, ...) from one mergeable, bounded-size sketch."""
    quantiles = F.percentile_approx(
        col_name, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [quantiles[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)]
