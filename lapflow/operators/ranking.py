"""Distributed ranks and running totals that avoid moving a whole table or a large group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapflow.functions.arrays import array_literal
from lapflow.operators.joins import join_summary
from lapflow.runtime import materialize, spool

ID_BUCKETS = 1 << 16


def generate_unique_id(
    key: Sequence[str], above: int, lanes: int = ID_BUCKETS
) -> Column:
    """Generate unique ids greater than ``above`` for rows with a unique ``key``.

    Rows are hashed into ``lanes`` buckets, and bucket n assigns the ids whose offset is n modulo ``lanes``. The ids
    have gaps but, unlike hashes, cannot collide, and they are deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(lanes))
    position = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("long") - 1
    )
    return position * lanes + bucket + (above + 1)


def rank_globally(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``rank``, and its row count. ``order_by`` must be unique per row.

    A distributed sort range-partitions the rows, which get consecutive ids within each partition. Only each
    partition's first id and size are collected to convert the ids into ranks.
    """
    id_cols = {
        "serial": F.monotonically_increasing_id(),
        "band": F.spark_partition_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partitions = sorted(
        sorted_df.groupBy("band").agg(F.min("serial"), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1].band + 1 if partitions else 0)
    n_rows = 0
    for partition_id, first_id, size in partitions:
        offsets[partition_id], n_rows = n_rows - first_id, n_rows + size
    rank = F.col("serial") + array_literal(offsets, "array<bigint>")[F.col("band")]
    return sorted_df.select(*df.columns, rank.alias("rank")), n_rows


def rank_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based per-group ``rank`` and ``group_size``. Unlike a window, this splits up large groups."""
    ranked, _ = rank_globally(df, [group_col, *order_by])
    groups = ranked.groupBy(group_col).agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("group_size")
    )
    return join_summary(ranked, groups, group_col).select(
        *df.columns, F.expr("rank - first_rank AS rank"), "group_size"
    )


def with_prefix_sums(
    df: DataFrame, value_cols: Sequence[str], order_by: Sequence[str], group_col: str
) -> DataFrame:
    """Add ``<name>_before``, the exclusive prefix sum of each of ``value_cols`` per group, sorted by ``order_by``.

    Range partitioning spreads a large group across many tasks. Each partition is summed independently, and only
    one total per partition and group is combined across partitions. ``group_col`` must not contain nulls.
    """
    partitioned = spool(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "band", F.spark_partition_id()
        )
    )

    def sum_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str], suffix: str
    ) -> list[Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            F.coalesce(F.sum(name).over(window), F.lit(0)).alias(f"{name}_{suffix}")
            for name in value_cols
        ]

    totals = partitioned.groupBy(group_col, "band").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = totals.select(
        group_col, "band", *sum_preceding([group_col], ["band"], "at_start")
    )
    local_sums = partitioned.select(
        "*", *sum_preceding([group_col, "band"], order_by, "in_band")
    )
    prefix_sums = (
        f"{name}_at_start + {name}_in_band AS {name}_before" for name in value_cols
    )
    return join_summary(local_sums, offsets, [group_col, "band"]).selectExpr(
        *df.columns, *prefix_sums
    )
