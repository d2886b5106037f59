"""Find each basin's minimum outgoing edge while skipping the neighbour search for most of its points.

This edge, the basin's **exit**, determines where a leaf cluster ends and which basins merge next in the hierarchy.
Known edges give an upper bound on its weight. Only points that may have an unknown edge below that bound are queried.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.ml.basins import resolve_roots
from lapflow.ml.neighbours import PointIndex, Search
from lapflow.ml.spatial import ESTIMATE_ERROR, Pairs, closest_pairs
from lapflow.ml.tasks import to_matrix
from lapflow.operators.joins import join_summary
from lapflow.runtime import spool

POINT_COLUMNS = ("point", "cell", "position", "core_distance", "basin")
EXIT_SCHEMA = "basin bigint, ends_at double, other bigint"
LOCAL_SCAN_SCHEMA = (
    "wall_level double, bridges array<struct<other_leaf: bigint, ends_at: double>>"
)


def find_leaf_exits(index: PointIndex, metric: str) -> DataFrame:
    """Return each basin's ``ends_at``: the weight of its exit in the graph, or a lower one found by searching."""
    points_df = index.points.select(
        *POINT_COLUMNS, _search_radius("horizon", "exit_level")
    )
    search_results_df = _search_exits(index.over(points_df), points_df, metric).drop(
        "other"
    )
    exits_df = search_results_df.union(
        index.points.select("basin", "exit_level").dropna()
    )
    return exits_df.groupBy("basin").agg(F.min("ends_at").alias("ends_at"))


@dataclass(frozen=True)
class BasinGraph:
    """Finds the exits of basins across successive merges, using a single local scan of each cell.

    Each cell contributes ``bridges``, a minimum spanning tree of its basins. Regardless of later merges, these
    include each basin's minimum outgoing edge within the cell. An edge that crosses a cell boundary weighs at least
    its point's ``wall_level``, so only points near a boundary need to be queried again.
    """

    index: PointIndex
    bridges: DataFrame
    metric: str

    @classmethod
    def build(cls, index: PointIndex, metric: str) -> "BasinGraph":
        """Scan the points from ``grow_basins``, adding ``wall_level`` and recording the initial basin as ``leaf``."""
        scanned_df = spool(
            index.survey(partial(_scan_cell, metric), LOCAL_SCAN_SCHEMA)
        ).withColumn("leaf", F.col("basin"))
        edges_df = scanned_df.selectExpr("leaf", "inline(bridges)")
        edges_df = edges_df.selectExpr(
            "stack(2, leaf, other_leaf, other_leaf, leaf) AS (leaf, other_leaf)",
            "ends_at",
        )
        return cls(index.over(scanned_df.drop("bridges")), edges_df, metric)

    def exits(self, points: DataFrame) -> DataFrame:
        """Return the exit weight (``ends_at``) and target (``other``) per current ``basin`` of the scanned ``points``.

        A basin that contains all points has no row.
        """
        leaf_to_basin_df = points.filter("point = leaf").select("leaf", "basin")
        edges_df = join_summary(self.bridges, leaf_to_basin_df, "leaf")
        edges_df = join_summary(
            edges_df, leaf_to_basin_df.toDF("other_leaf", "other"), "other_leaf"
        )
        local_exits_df = _min_exit_per_basin(edges_df.filter("basin != other"))
        if self.index.is_one_task:
            return local_exits_df
        local_exits_df = spool(local_exits_df)
        bounded_df = join_summary(
            points.select(*POINT_COLUMNS, "wall_level"), local_exits_df, "basin", "left"
        )
        queries_df = bounded_df.select(
            *POINT_COLUMNS, _search_radius("wall_level", "ends_at")
        )
        return _min_exit_per_basin(
            local_exits_df.unionByName(
                _search_exits(
                    self.index.over(points.select(*POINT_COLUMNS)),
                    queries_df,
                    self.metric,
                )
            )
        )


def boruvka_links(
    positions: np.ndarray, core_dist: np.ndarray, basin_ids: np.ndarray, metric: str
) -> Pairs:
    """Return edges that contain a minimum spanning tree of the points' basins, using Boruvka's algorithm.

    The weight of a point's minimum outgoing edge never decreases as basins merge. A point is therefore queried again
    only if its neighbour has merged into the same basin and its old edge weighs less than all the basin has left.
    """
    leaves, component = np.unique(basin_ids, return_inverse=True)
    nearest = np.arange(len(component))
    weights = np.full(len(component), -np.inf)
    edges = [Pairs(nearest[:0], nearest[:0], weights[:0])]
    while (component != component[0]).any():
        is_outgoing = component[nearest] != component
        upper_bound = np.full(len(leaves), np.inf)
        np.minimum.at(upper_bound, component[is_outgoing], weights[is_outgoing])
        if len(
            query_idx := np.flatnonzero(
                ~is_outgoing & (weights < upper_bound[component])
            )
        ):
            cores = (core_dist[query_idx], core_dist)
            components = (component[query_idx], component)
            pairs = closest_pairs(
                positions[query_idx],
                positions,
                1,
                cores=cores,
                sides=components,
                metric=metric,
            )
            nearest[query_idx[pairs.query]], weights[query_idx[pairs.query]] = (
                pairs.point,
                pairs.distance,
            )
        outgoing = np.flatnonzero(component[nearest] != component)
        outgoing = outgoing[np.argsort(weights[outgoing], kind="stable")]
        _, min_idx = np.unique(component[outgoing], return_index=True)
        selected = outgoing[min_idx]
        edges.append(Pairs(selected, nearest[selected], weights[selected]))
        component = _merge_components(
            component, selected, nearest[selected], len(leaves)
        )
    return Pairs(*map(np.concatenate, zip(*edges)))


def min_distance_per_basin(basin_ids: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Return, for each query, the minimum distance found by any query in the same basin."""
    _, basin_idx = np.unique(basin_ids, return_inverse=True)
    min_distances = np.full(len(basin_ids), np.inf)
    np.minimum.at(min_distances, basin_idx[pairs.query], pairs.distance)
    return min_distances[basin_idx]


def _merge_components(
    component: np.ndarray, src: np.ndarray, dst: np.ndarray, n_components: int
) -> np.ndarray:
    """Return each point's component after merging along the edges. Ties may form cycles, so merge into the lower ID."""
    while (is_unmerged := component[src] != component[dst]).any():
        endpoints = component[src[is_unmerged]], component[dst[is_unmerged]]
        component = resolve_roots(
            n_components, np.maximum(*endpoints), np.minimum(*endpoints)
        )[component]
    return component


def _scan_cell(metric: str, points: pa.Table, clearance: np.ndarray) -> dict:
    core_dist = points["core_distance"].to_numpy()
    basin_ids = points["basin"].to_numpy()
    src, dst, weights = boruvka_links(
        to_matrix(points["position"]), core_dist, basin_ids, metric
    )
    order = np.argsort(src, kind="stable")
    edges = pa.StructArray.from_arrays(
        [basin_ids[dst[order]], weights[order]], ["other_leaf", "ends_at"]
    )
    return {
        "wall_level": np.maximum(core_dist, clearance / (1 + ESTIMATE_ERROR)),
        "bridges": pa.ListArray.from_arrays(
            np.searchsorted(src[order], np.arange(len(points) + 1)), edges
        ),
    }


def _search_radius(known_below_col: str, bound_col: str) -> Column:
    """Return a point's search radius, or null if all its edges below the basin's ``bound_col`` are already known."""
    radius = F.coalesce(bound_col, F.lit(np.inf))
    return F.when(
        F.col(bound_col).isNull() | (F.col(known_below_col) < radius), radius
    ).alias("doubt")


def _search_exits(index: PointIndex, queries_df: DataFrame, metric: str) -> DataFrame:
    search = _ExitSearch(
        k=1, core="core_distance", unlike="basin", within="doubt", metric=metric
    )
    return index.search(queries_df, search, EXIT_SCHEMA)


def _min_exit_per_basin(exits_df: DataFrame) -> DataFrame:
    return exits_df.groupBy("basin").agg(
        F.min("ends_at").alias("ends_at"), F.min_by("other", "ends_at").alias("other")
    )


class _ExitSearch(Search):
    def radius(self, queries: pa.Table, pairs: Pairs) -> np.ndarray:
        return min_distance_per_basin(queries["basin"].to_numpy(), pairs)

    def answer(self, queries: pa.Table, points: pa.Table, pairs: Pairs) -> pa.Table:
        src_basin = queries["basin"].to_numpy()[pairs.query]
        dst_basin = points["basin"].to_numpy()[pairs.point]
        order = np.argsort(pairs.distance)
        _, min_idx = np.unique(src_basin[order], return_index=True)
        return pa.table(
            {"basin": src_basin, "ends_at": pairs.distance, "other": dst_basin}
        ).take(order[min_idx])
