"""The neighbour graph shared by all density clustering steps: each point's core distance and lowest-weight edges.

A first pass scans each cell independently. The core distances and edge weights it finds are upper bounds, so they
limit each point's search radius. If that radius stays inside the cell, the point needs no further search.
Only points near a cell boundary query other cells: once for their core distances and once for their edges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.ml.basins import minimum_spanning_forest
from lapflow.ml.neighbours import PointIndex, Search
from lapflow.ml.spatial import ESTIMATE_ERROR, Pairs, closest_pairs
from lapflow.ml.tasks import to_matrix
from lapflow.runtime import spool

LINK_SCHEMA = "point bigint, cell int, other bigint, other_cell int, level double"
LOCAL_SCAN_SCHEMA = (
    "core_distance double, horizon double, has_core boolean, has_links boolean, "
    "links array<struct<other: bigint, level: double>>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """The points of ``index`` with their ``core_distance`` and ``horizon``, and the edges (``links``) between them.

    An edge has a ``point``, that point's ``cell``, the ``other`` point and a weight (``level``): the maximum of their
    distance and both core distances. Edges are stored in both directions. Each task keeps only a spanning forest, so
    any edge below a point's ``horizon`` is either in the graph or replaced by a path of edges of no greater weight.
    """

    index: PointIndex
    links: DataFrame

    @classmethod
    def build(
        cls, index: PointIndex, n_core: int, n_links: int, metric: str
    ) -> "NeighbourGraph":
        """Build the graph from points with a unique ``point`` ID. ``n_core`` and ``n_links`` include the point itself."""
        input_cols = index.points.columns
        scanned_df = spool(
            index.survey(
                partial(_scan_cell, n_core, n_links, metric), LOCAL_SCAN_SCHEMA
            )
        )
        edges_df = scanned_df.selectExpr(
            "point", "cell", "cell AS other_cell", "inline(links)"
        )
        points_df = scanned_df.drop("links")
        if not index.is_one_task:
            boundary_df = points_df.filter("NOT has_core")
            resolved_df = index.over(points_df).kth_distance(
                boundary_df, "point", n_core, "core_distance", metric
            )
            points_df = points_df.filter("has_core").unionByName(spool(resolved_df))
            search = _LinkSearch(
                k=n_links, core="core_distance", within="horizon", metric=metric
            )
            target_index = index.over(
                points_df.select("point", "cell", "position", "core_distance")
            )
            boundary_edges_df = target_index.search_within(
                points_df.filter("NOT has_links"), search, LINK_SCHEMA
            )
            # Materialize if the points exceed one task: basins then grow in several passes that reread the edges.
            edges_df = edges_df.unionByName(
                spool(boundary_edges_df)
                if index.n_points > index.sizes.max_rows
                else boundary_edges_df
            )
        points_df = points_df.selectExpr(
            *input_cols,
            "core_distance",
            "if(has_links, horizon, core_distance) AS horizon"
        )
        symmetrize_expr = "stack(2, point, cell, other, other, other_cell, point) AS (point, cell, other)"
        return cls(
            index.over(points_df), edges_df.select(F.expr(symmetrize_expr), "level")
        )


def _scan_cell(
    n_core: int, n_links: int, metric: str, points: pa.Table, clearance: np.ndarray
) -> dict:
    positions = to_matrix(points["position"])
    n_points = len(points)
    find_nearest = partial(closest_pairs, positions, positions, metric=metric)
    core_dist = find_nearest(n_core).kth(n_points, n_core)
    pairs = find_nearest(n_links, cores=(core_dist, core_dist))
    horizon = pairs.kth(n_points, n_links)
    safe_radius = clearance / (1 + ESTIMATE_ERROR)
    # An edge's weight also depends on the other endpoint's core distance, which doubles the required radius.
    has_links = 2 * horizon <= safe_radius
    src, dst, weights = (values[has_links[pairs.query]] for values in pairs)
    forest_idx = minimum_spanning_forest(src, dst, weights)
    forest_idx = forest_idx[np.argsort(src[forest_idx], kind="stable")]
    edges = pa.StructArray.from_arrays(
        [points["point"].to_numpy()[dst[forest_idx]], weights[forest_idx]],
        ["other", "level"],
    )
    return {
        "core_distance": core_dist,
        "horizon": horizon,
        "has_core": core_dist <= safe_radius,
        "has_links": has_links,
        "links": pa.ListArray.from_arrays(
            np.searchsorted(src[forest_idx], np.arange(n_points + 1)), edges
        ),
    }


class _LinkSearch(Search):
    def answer(self, queries: pa.Table, points: pa.Table, pairs: Pairs) -> pa.Table:
        src = queries["point"].to_numpy()[pairs.query]
        dst = points["point"].to_numpy()[pairs.point]
        forest_idx = minimum_spanning_forest(src, dst, pairs.distance)
        cells = {
            "cell": queries["cell"].take(pairs.query[forest_idx]),
            "other_cell": points["cell"].take(pairs.point[forest_idx]),
        }
        return pa.table(
            {
                "point": src[forest_idx],
                "other": dst[forest_idx],
                "level": pairs.distance[forest_idx],
                **cells,
            }
        )
