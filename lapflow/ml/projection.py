"""Standard scaling and PCA, fitted with a single aggregation and applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.defaults import STYLE_VARIANCE
from lapflow.errors import InsufficientDataError
from lapflow.functions.arrays import create_literal_df
from lapflow.sources.schemas import require_columns

ROWS_FOR_ORIGIN = 25
# Means of identical values can differ by rounding error. A feature within this relative tolerance counts as constant.
ROUNDING_ERROR = 1e-13

Components = int | float | None


@dataclass(frozen=True)
class Projection:
    """Fitted scaler and PCA model that maps features to a ``position`` using the first ``n_kept`` components.

    ``deviations`` are population standard deviations, or 1 for a constant feature. Components have unit length, are
    sorted by descending variance, and are signed so that their largest loading is positive.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]
    loadings: list[list[float]]
    variance_shares: list[float]
    n_kept: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        components: Components = STYLE_VARIANCE,
    ) -> "Projection":
        """Fit to the rows with no missing features.

        ``components`` is a number of components, an explained variance ratio to exceed, or ``None`` for all.
        """
        require_columns(df.columns, features, "the training table")
        df = df.select(*features).dropna()
        first_rows = df.take(ROWS_FOR_ORIGIN)
        if not first_rows:
            raise InsufficientDataError("there are no feature rows to fit a model to")
        # Moments about a typical value avoid catastrophic cancellation and are exactly 0 for a constant feature.
        origin = np.median(np.array(first_rows, dtype=float), axis=0)
        offsets = [
            f"(`{name}` - ({value!r}D))"
            for name, value in zip(features, origin.tolist())
        ]
        terms = [*offsets, *map(" * ".join, combinations_with_replacement(offsets, 2))]
        n_rows, *sums = df.selectExpr(
            "count(*)", *(f"sum({term})" for term in terms)
        ).first()
        mean_offsets, second_moments = np.split(np.array(sums) / n_rows, [len(origin)])
        upper = np.zeros((len(origin), len(origin)))
        upper[np.triu_indices(len(origin))] = second_moments
        covariance = upper + np.triu(upper, 1).T - np.outer(mean_offsets, mean_offsets)
        return cls.from_moments(features, origin + mean_offsets, covariance, components)

    @classmethod
    def from_moments(
        cls,
        features: Sequence[str],
        means: np.ndarray,
        covariance: np.ndarray,
        components: Components,
    ) -> "Projection":
        """Fit from precomputed means and a population covariance matrix."""
        has_variance = np.diag(covariance) > (ROUNDING_ERROR * means) ** 2
        stddevs = np.sqrt(np.where(has_variance, np.diag(covariance), 1))
        variances, eigenvectors = np.linalg.eigh(
            covariance * np.outer(has_variance / stddevs, has_variance / stddevs)
        )
        variances, loadings = np.maximum(variances[::-1], 0), eigenvectors.T[::-1]
        max_indices = np.abs(loadings).round(12).argmax(axis=1)
        loadings = loadings * np.sign(
            loadings[np.arange(len(loadings)), max_indices, None]
        )
        variance_ratios = variances / (variances.sum() or 1)
        fields = (
            values.tolist() for values in (means, stddevs, loadings, variance_ratios)
        )
        return cls(
            list(features), *fields, _n_components_to_keep(variance_ratios, components)
        )

    def standardise(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score, using the fitted mean and standard deviation."""
        return df.withColumns(
            dict(zip(self.features, map(F.expr, self._standardised(df))))
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``position``, the row's scores on the retained components."""
        z_scores = self._standardised(df)
        scores = (
            " + ".join(
                f"{weight!r}D * {z_score}"
                for weight, z_score in zip(component, z_scores)
            )
            for component in self.loadings[: self.n_kept]
        )
        return df.withColumn("position", F.expr(f"array({', '.join(scores)})"))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature with its ``loading``, ``variance_share`` and ``kept`` flag."""
        records = [
            {
                "component": number,
                "feature": name,
                "loading": loading,
                "variance_share": ratio,
            }
            for number, (component, ratio) in enumerate(
                zip(self.loadings, self.variance_shares), start=1
            )
            for name, loading in zip(self.features, component)
            if any(self.variance_shares)
        ]
        df = create_literal_df(
            spark,
            records,
            "component: int, feature: string, loading: double, variance_share: double",
        )
        return df.withColumn("kept", F.col("component") <= self.n_kept)

    def _standardised(self, df: DataFrame) -> list[str]:
        require_columns(df.columns, self.features, "the table to be scored")
        return [
            f"((`{name}` - ({mean!r}D)) / {stddev!r}D)"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]


def with_top_two_components(df: DataFrame) -> DataFrame:
    """Add ``pc1`` and ``pc2``, the first two scores of ``position``. ``pc2`` is 0 if only one component is retained."""
    return df.selectExpr(
        "*", "position[0] AS pc1", "coalesce(get(position, 1), 0D) AS pc2"
    )


def _n_components_to_keep(variance_ratios: np.ndarray, components: Components) -> int:
    if components is None:
        return len(variance_ratios)
    if isinstance(components, int) and 1 <= components <= len(variance_ratios):
        return components
    if not 0 < components < 1:
        raise ValueError(
            f"components must be a share below 1 or a count up to {len(variance_ratios)}, not {components}"
        )
    return (
        min(
            int((np.cumsum(variance_ratios) <= components).sum()) + 1,
            len(variance_ratios),
        )
        if variance_ratios.any()
        else 1
    )
