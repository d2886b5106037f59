"""Exact density-based clustering using the HDBSCAN hierarchy (Campello, Moulavi and Sander, 2013).

A point's **core distance** is the distance to its ``min_samples``-th nearest other point. At level r, two points
share an edge if their mutual reachability distance (the maximum of their distance and both core distances) is at
most r. As r increases, connected components grow and merge. When components of at least ``min_cluster_size`` points
merge, each one that contains no earlier cluster becomes a cluster, with the members it had just before the merge.
All other points are noise. Edges of equal weight are applied together, so the result is independent of row order.

Leaf clusters can be found locally, so the hierarchy above them is never built:

1. ``NeighbourGraph`` computes the core distances and enough of each point's lowest-weight edges to form a cluster.
   No other edge is needed until the point belongs to a large component.
2. ``grow_basins`` merges small components along these edges until each one (a basin) contains exactly one leaf.
3. A leaf ends at its basin's minimum outgoing edge. The graph provides a candidate, so only points whose edges are
   not known up to that level search for a lower-weight one.

``lapflow.ml.stability`` continues from there when the most stable clusters are requested instead of the leaves.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.columns import NOISE_LABEL
from lapflow.defaults import STYLE_MIN_CLUSTER_SIZE, STYLE_MIN_SAMPLES
from lapflow.functions.arrays import bind, make_struct, expand_struct
from lapflow.ml.basins import grow_basins, merge_small_basins
from lapflow.ml.exits import BasinGraph, find_leaf_exits, min_distance_per_basin
from lapflow.ml.graph import NeighbourGraph
from lapflow.ml.neighbours import PointIndex, TaskSizes, limit_duplicates
from lapflow.ml.spatial import EUCLIDEAN, METRICS, closest_pairs
from lapflow.ml.stability import select_stable_clusters
from lapflow.operators.joins import join_summary
from lapflow.operators.ranking import rank_globally

# Columns added by fitting and required for prediction: the point's core distance, its cluster, and the levels at
# which that cluster reached the minimum size and at which it merged with another large component.
FITTED_COLUMNS = ("core_distance", "cluster", "formed_at", "ends_at")
SELECTION_METHODS = LEAVES, EXCESS_OF_MASS = ("leaf", "eom")


@dataclass(frozen=True)
class DensityParams:
    """HDBSCAN parameters: minimum cluster size, core distance neighbour count, selection method and metric."""

    min_cluster_size: int = STYLE_MIN_CLUSTER_SIZE
    min_samples: int = STYLE_MIN_SAMPLES
    selection: str = LEAVES
    metric: str = EUCLIDEAN

    def __post_init__(self):
        if self.min_cluster_size < 2 or self.min_samples < 1:
            raise ValueError(
                "min_cluster_size must be at least 2 and min_samples at least 1"
            )
        if self.selection not in SELECTION_METHODS:
            raise ValueError(
                f"selection must be one of {SELECTION_METHODS}, not {self.selection!r}"
            )
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {self.metric!r}")

    @property
    def n_copies(self) -> int:
        """Duplicates to keep per position. This many have core distance 0 and form a cluster; more have no effect."""
        return max(self.min_cluster_size, self.min_samples + 1)

    @property
    def n_candidates(self) -> int:
        """Number of nearest fitted points to consider when predicting a new point's cluster."""
        return 2 * self.min_samples


def density_clusters(
    df: DataFrame,
    key_cols: Sequence[str],
    params: DensityParams = DensityParams(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Add ``FITTED_COLUMNS`` to points uniquely identified by ``key_cols``. Clusters are numbered by smallest key.

    ``df`` is read twice, so it should be materialized. The core distance is null if there are too few points.
    """
    return clusters_by_selection(df, key_cols, [params.selection], params, sizes)[
        params.selection
    ]


def clusters_by_selection(
    df: DataFrame,
    key_cols: Sequence[str],
    selections: Sequence[str],
    params: DensityParams,
    sizes: TaskSizes = TaskSizes(),
) -> dict[str, DataFrame]:
    """Return the ``density_clusters`` result for each selection method, computing core distances and basins once."""
    points_df = limit_duplicates(
        df.select(*key_cols, "position"), key_cols, params.n_copies
    )
    index = PointIndex.lay_out(
        points_df.withColumn("point", F.monotonically_increasing_id()), sizes
    )
    if index.n_points <= params.min_samples:
        fitted_df = df.withColumns(
            dict.fromkeys(FITTED_COLUMNS, F.lit(None).cast("double"))
        )
        return dict.fromkeys(
            selections, fitted_df.withColumn("cluster", F.lit(NOISE_LABEL))
        )

    graph = NeighbourGraph.build(
        index, params.min_samples + 1, params.min_cluster_size, params.metric
    )
    index = index.over(_build_basins(graph, params.min_cluster_size))
    return {
        name: _assign_cluster_labels(
            df, key_cols, index, replace(params, selection=name)
        )
        for name in selections
    }


def with_predicted_cluster(
    df: DataFrame, params: DensityParams = DensityParams()
) -> DataFrame:
    """Add ``cluster`` and ``strength`` to new points, using the ``FITTED_COLUMNS`` of their ``neighbours``.

    A new point takes the cluster of the candidate with the lowest mutual reachability distance, provided the cluster
    still exists at that level. Membership is stronger the closer that level is to the one where the cluster formed.
    """
    candidates = F.slice("neighbours", 1, params.n_candidates)
    core_distance = F.get("neighbours", params.min_samples - 1).distance
    edges = F.transform(
        candidates,
        lambda neighbour, i: make_struct(
            level=F.greatest(
                neighbour.distance, neighbour.core_distance, core_distance
            ),
            order=i,
            point=neighbour,
        ),
    )

    def compute_membership(edge: Column) -> Column:
        in_cluster = edge.level < edge.point.ends_at
        strength = F.least(F.lit(1.0), F.try_divide(edge.point.formed_at, edge.level))
        return make_struct(
            cluster=F.when(in_cluster, edge.point.cluster).otherwise(NOISE_LABEL),
            strength=F.when(in_cluster, strength).otherwise(0.0),
        )

    return df.select("*", expand_struct(bind(F.array_min(edges), compute_membership)))


def cluster_small_set(positions: np.ndarray, params: DensityParams) -> np.ndarray:
    """Run the same algorithm on a small point set within one task. Return leaf cluster labels numbered in row order."""
    unique_positions, first_idx, inverse, counts = np.unique(
        positions, axis=0, return_index=True, return_inverse=True, return_counts=True
    )
    capped_idx = np.repeat(
        first_idx.argsort(), np.minimum(counts, params.n_copies)[first_idx.argsort()]
    )
    labels = np.empty(len(unique_positions), dtype=np.int32)
    labels[capped_idx] = _fit_leaf_clusters_locally(
        unique_positions[capped_idx], params
    )
    return labels[inverse]


def _fit_leaf_clusters_locally(
    positions: np.ndarray, params: DensityParams
) -> np.ndarray:
    labels = np.full(len(positions), NOISE_LABEL)
    if len(positions) < max(2 * params.min_cluster_size, params.min_samples + 1):
        return labels
    point_ids = np.arange(len(positions))
    find_nearest = partial(closest_pairs, positions, positions, metric=params.metric)
    core_dist = find_nearest(params.min_samples + 1).smallest(
        len(point_ids), params.min_samples + 1
    )[:, -1]
    src, dst, weights = find_nearest(
        params.min_cluster_size, cores=(core_dist, core_dist)
    )
    edges = pa.table(
        {
            "basin": np.r_[src, dst],
            "other": np.r_[dst, src],
            "level": np.r_[weights, weights],
        }
    )
    merges = merge_small_basins(
        pa.table({"basin": point_ids, "level": core_dist}),
        edges,
        params.min_cluster_size,
    )
    basin_ids = merges["target"].to_numpy()
    ends_at = min_distance_per_basin(
        basin_ids,
        find_nearest(1, cores=(core_dist, core_dist), sides=(basin_ids, basin_ids)),
    )
    is_member = (np.maximum(core_dist, merges["joins_at"]) < ends_at) & np.isfinite(
        ends_at
    )
    _, first_member, leaf_idx = np.unique(
        basin_ids[is_member], return_index=True, return_inverse=True
    )
    labels[is_member] = first_member.argsort().argsort()[leaf_idx]
    return labels


def _assign_cluster_labels(
    df: DataFrame, key_cols: Sequence[str], index: PointIndex, params: DensityParams
) -> DataFrame:
    """Select and number clusters from the basins of ``index``, then join the labels to all duplicates of each point."""
    if params.selection == LEAVES:
        points_df = index.points.withColumn("chosen", F.col("basin"))
        members_df = join_summary(
            points_df, find_leaf_exits(index, params.metric), "basin"
        )
    else:
        basin_graph = BasinGraph.build(index, params.metric)
        counts_df = join_summary(
            basin_graph.index.points, df.groupBy("position").count(), "position"
        )
        points_df = members_df = select_stable_clusters(
            counts_df.withColumn("size", F.expr("if(copy = 1, count, 0)")),
            basin_graph.exits,
        )
    summary = members_df.filter("level < ends_at").groupBy("chosen", "ends_at")
    summary = summary.agg(
        F.min(F.struct(*key_cols)).alias("first_member"),
        F.min("formed_at").alias("formed_at"),
    )
    ranked_df, _ = rank_globally(summary, ["first_member"])
    clusters_df = ranked_df.selectExpr(
        "chosen", "struct(int(rank) AS cluster, formed_at, ends_at) AS found"
    )
    labels_df = join_summary(
        points_df.filter("copy = 1").drop("ends_at"), clusters_df, "chosen", "left"
    )
    labels_df = labels_df.selectExpr(
        "position", "core_distance", "if(level < found.ends_at, found, NULL) AS found"
    )
    fitted_df = join_summary(
        df, labels_df.select("position", "core_distance", "found.*"), "position"
    )
    return fitted_df.fillna(NOISE_LABEL, ["cluster"]).select(
        *df.columns, *FITTED_COLUMNS
    )


def _build_basins(graph: NeighbourGraph, min_size: int) -> DataFrame:
    max_rows = graph.index.sizes.max_rows
    region = graph.index.region("cell", "basin", max_rows)
    nodes_df = graph.index.points.selectExpr(
        "*", "point AS basin", "core_distance AS level"
    )
    edges_df = graph.links.withColumnRenamed("point", "basin")
    return grow_basins(
        nodes_df.withColumn("region", region),
        edges_df.withColumn("region", region),
        min_size,
        max_rows,
    )
