"""Excess-of-mass cluster selection from a density hierarchy, without materializing the hierarchy.

A **candidate** cluster starts where a leaf forms or large components merge, and ends at the next merge. Its
**stability** is the sum of 1/entry - 1/end over its members. It replaces its selected descendants unless their total
stability is higher.

Each iteration merges every basin (component) along its minimum-weight outgoing edge, as in Boruvka's algorithm, which
at least halves the number of basins. Edge weights in a merged basin increase from its centre outwards. Up to the
level of its own minimum outgoing edge, its candidates therefore form a single nested chain, whose stabilities can be
computed from prefix sums. Merges above that level are deferred to a later iteration.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.functions.arrays import make_struct
from lapflow.operators.components import connected_components
from lapflow.operators.joins import join_summary
from lapflow.operators.ranking import with_prefix_sums
from lapflow.runtime import run_concurrently, spool


def select_stable_clusters(
    points: DataFrame, find_min_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add each point's selected cluster (``chosen``) and its end level (``ends_at``); both are null for noise.

    ``points`` is the output of ``grow_basins``, where each point represents ``size`` rows. ``find_min_edges`` takes
    such a DataFrame and returns the minimum-weight outgoing edge of each ``basin`` as ``ends_at`` and ``other``.
    The root candidate, which has no end level, is never selected.
    """
    merges = spool(
        points.groupBy("basin").agg(
            F.min("formed_at").alias("joins_at"), F.lit(0.0).alias("worth")
        )
    )
    state = join_summary(points, merges.drop("worth"), "basin").withColumns(
        {
            "joins_at": F.greatest("level", "joins_at"),
            "choice": F.lit(None).cast(
                "struct<chosen: struct<step: int, basin: bigint>, ends_at: double>"
            ),
        }
    )
    state = spool(state)
    for step in count():
        min_edges = spool(find_min_edges(state))
        chains = spool(
            _best_selection_per_chain(_chain_level_totals(state, merges, min_edges))
        )
        selection = make_struct(
            chosen=make_struct(step=F.lit(step), basin=F.col("basin")),
            ends_at=F.col("cut"),
        )
        selection = F.when(F.col("joins_at") < F.col("cut"), selection).otherwise(
            F.col("choice")
        )
        state = (
            join_summary(state, chains, "basin", "left")
            .withColumn("choice", selection)
            .select(*state.columns)
        )
        if min_edges.isEmpty():
            return spool(state.select(*points.columns, "choice.*"))

        deferred = (
            join_summary(merges, min_edges, "basin")
            .filter("joins_at >= ends_at")
            .select(*merges.columns)
        )
        merges = deferred.unionByName(chains.drop("cut"), allowMissingColumns=True)
        state, merges = _merged(min_edges, state, merges)


def _chain_level_totals(
    points: DataFrame, merges: DataFrame, min_edges: DataFrame
) -> DataFrame:
    """Sum the ``size`` and stability (``worth``) added per basin and level; ``divides`` is 1 at candidate bounds."""
    events = points.selectExpr(
        "basin", "joins_at", "size", "0D AS worth", "0 AS divides"
    )
    events = events.union(merges.selectExpr("basin", "joins_at", "0L", "worth", "1"))
    in_chain = join_summary(events, min_edges, "basin", "left").filter(
        "ends_at IS NULL OR joins_at < ends_at"
    )
    chain_events = in_chain.select(*events.columns).union(
        min_edges.selectExpr("basin", "ends_at", "0L", "0D", "1")
    )
    return chain_events.groupBy("basin", "joins_at").agg(
        F.sum("size").alias("size"),
        F.sum("worth").alias("worth"),
        F.max("divides").alias("divides"),
    )


def _best_selection_per_chain(levels: DataFrame) -> DataFrame:
    """Return each basin's best total stability (``worth``) and the end of its last selected candidate (``cut``)."""

    def divide_by_level(col_name: str) -> Column:
        return F.when(F.col(col_name) == 0, 0.0).otherwise(
            F.coalesce(F.try_divide(col_name, "joins_at"), infinity)
        )

    infinity = F.lit(float("inf"))
    levels = levels.withColumn("mass", divide_by_level("size"))
    bounds = with_prefix_sums(
        levels, ["size", "mass", "worth", "divides"], ["joins_at"], "basin"
    ).filter("divides = 1")

    # The area is the cumulative stability of all candidates in the chain below a bound.
    area = F.col("mass_before") - divide_by_level("size_before")
    candidate_idx = F.col("divides_before")
    end_row = make_struct(
        number=candidate_idx,
        area=area,
        end=F.col("joins_at"),
        rivals=F.col("worth_before"),
    )
    start_row = make_struct(
        number=candidate_idx + 1, area=-area, end=F.lit(None), rivals=F.lit(None)
    )
    candidates = bounds.select("basin", F.inline(F.array(end_row, start_row))).groupBy(
        "basin", "number"
    )
    candidates = candidates.agg(
        F.sum("area").alias("area"),
        F.max("end").alias("end"),
        F.max("rivals").alias("rivals"),
    )

    # Selecting a candidate deselects everything that merged into the chain before its end, but nothing after.
    gain = F.greatest("area", F.lit(0.0)) - F.col("rivals")
    best = F.max(F.when(gain >= 0, make_struct(gain=gain, end=F.col("end"))))
    total_stability = F.max("rivals") + F.coalesce(best["gain"], F.lit(0.0))
    bounded_candidates = candidates.filter("number > 0 AND end IS NOT NULL")
    return bounded_candidates.groupBy("basin").agg(
        total_stability.alias("worth"), best["end"].alias("cut")
    )


def _merged(
    min_edges: DataFrame, points: DataFrame, merges: DataFrame
) -> list[DataFrame]:
    """Merge each basin along its minimum-weight edge and return the updated ``points`` and ``merges``.

    ``joins_at`` is raised to at least the edge's weight, since nothing can join the new chain below that level.
    """
    roots = connected_components(
        min_edges.selectExpr("0 AS graph", "basin AS a", "other AS b"), ["graph"]
    )
    basin_mapping = spool(
        min_edges.join(roots.selectExpr("node AS basin", "root"), "basin")
    )

    def relabel(df: DataFrame) -> DataFrame:
        updates = {
            "basin": F.col("root"),
            "joins_at": F.greatest("joins_at", "ends_at"),
        }
        return spool(
            join_summary(df, basin_mapping, "basin")
            .withColumns(updates)
            .select(*df.columns)
        )

    return run_concurrently(
        min_edges.sparkSession, lambda: relabel(points), lambda: relabel(merges)
    )
