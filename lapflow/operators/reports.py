"""Reports on DataFrames with ``driver`` and ``cluster`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.columns import NOISE_LABEL
from lapflow.defaults import PLOTTED_DRIVERS
from lapflow.functions.numeric import rounded_percent
from lapflow.operators.joins import join_summary, cross_join_labels
from lapflow.runtime import materialize, spool
from lapflow.sources.grids import Grid

REPORT_NAMES = (
    "cluster_summary",
    "cluster_assignment",
    "cluster_assignment_percentage",
)
OTHER_DRIVER_GROUP = "OTHER"


def cluster_means(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_drivers`` and the mean of each feature per cluster, including the noise cluster."""
    return df.groupBy("cluster").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("driver").alias("n_drivers"),
        *(F.avg(name).alias(name) for name in features),
    )


def zero_filled_counts(df: DataFrame, group_col: str, drivers: DataFrame) -> DataFrame:
    """Return zero-filled ``n_rows`` and ``group_size`` for every group and code in the single-column ``drivers``."""
    key = [group_col, *drivers.columns]
    counts = spool(df.groupBy(*key).agg(F.count("*").alias("n_rows")))
    group_sizes = counts.groupBy(group_col).agg(F.sum("n_rows").alias("group_size"))
    return (
        cross_join_labels(group_sizes, drivers)
        .join(counts, key, "left")
        .fillna(0, ["n_rows"])
    )


def driver_shares(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``pct``, the driver's share of the cluster, per driver and cluster, including zeros."""
    share = rounded_percent(F.col("n_rows"), F.col("group_size")).alias("pct")
    counts = zero_filled_counts(df, "cluster", df.select("driver"))
    return counts.select("driver", "cluster", "n_rows", share)


def cluster_reports(df: DataFrame, features: Sequence[str]) -> dict[str, Grid]:
    """Build three human-readable reports: cluster means, driver counts per cluster and driver shares per cluster.

    The last two are pivoted to one column per cluster, for any number of clusters. Only their header is collected.
    """
    shares = materialize(driver_shares(df))
    header = [
        str(cluster)
        for cluster in sorted(
            shares.select("cluster").distinct().toArrow()[0].to_pylist()
        )
    ]

    def pivot_clusters(value_col: str) -> Grid:
        cells = F.sort_array(F.collect_list(F.struct("cluster", value_col)))[value_col]
        return Grid(shares.groupBy("driver").agg(cells.alias("cells")), header)

    means = Grid(
        cluster_means(df, features).select(
            "cluster", F.array(*features).alias("cells")
        ),
        list(features),
    )
    return dict(
        zip(REPORT_NAMES, (means, pivot_clusters("n_rows"), pivot_clusters("pct")))
    )


def with_driver_group(df: DataFrame, top_n: int = PLOTTED_DRIVERS) -> DataFrame:
    """Add ``n_profiles`` and ``driver_group``: the code for the ``top_n`` most frequent drivers, else ``OTHER``."""
    counts = df.groupBy("driver").agg(F.count("*").alias("n_profiles"))
    top_drivers = [
        row.driver for row in counts.orderBy(F.desc("n_profiles"), "driver").take(top_n)
    ]
    group = F.when(F.col("driver").isin(top_drivers), F.col("driver")).otherwise(
        OTHER_DRIVER_GROUP
    )
    return join_summary(df, counts, "driver").select(
        *df.columns, group.alias("driver_group"), "n_profiles"
    )


def with_plot_group(df: DataFrame) -> DataFrame:
    """Add ``n_labels``, ``all_noise`` and ``plot_group``: the cluster, or the driver group if all rows are noise."""
    label_stats = df.agg(
        F.count_distinct("cluster").alias("n"), F.max("cluster").alias("largest")
    ).first()
    all_noise = label_stats.largest == NOISE_LABEL
    plot_df, group_col = (
        (with_driver_group(df), "driver_group") if all_noise else (df, "cluster")
    )
    return plot_df.select(
        *df.columns,
        F.lit(label_stats.n).cast("int").alias("n_labels"),
        F.lit(all_noise).alias("all_noise"),
        F.col(group_col).cast("string").alias("plot_group"),
    )
