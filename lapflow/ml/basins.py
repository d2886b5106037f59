"""Cluster a weighted graph into basins: components that reach a minimum size before connecting to another that has.

Each node starts as a singleton basin. A basin that is below the minimum size at the level (weight) of its lightest
outgoing edge is merged along that edge, as in Boruvka's algorithm. Otherwise it is settled and keeps its ID.
Each iteration at least halves the number of unsettled basins, and large basins are never merged with each other,
so no step needs the top of the hierarchy or any other global structure.

Each iteration merges as much as possible within bounded regions, using one task per region, and then resolves
cross-region merge chains with joins. Settled nodes are written once and excluded from later iterations.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapflow.ml.tasks import apply_cogrouped
from lapflow.runtime import materialize, spool


def grow_basins(
    nodes: DataFrame, edges: DataFrame, min_size: int, rows_per_region: int
) -> DataFrame:
    """Assign each node its final ``basin`` and the ``level`` at which it joins that basin.

    ``nodes`` has a unique ``basin``, a ``region`` and the ``level`` from which the node counts towards basin size.
    ``edges`` has ``basin``, ``other``, ``level`` and the basin's ``region``, and lists each edge in both directions.
    Some nodes of each large basin get ``formed_at``, the level at which it first reaches ``min_size`` nodes. They
    also get ``exit_level``, the level of the basin's lightest outgoing edge, if both endpoints were in the same task.
    """
    members = nodes.select("basin", "level", "region")
    null_level = F.lit(None).cast("double")
    nodes = nodes.drop("region").withColumns(
        {"formed_at": null_level, "exit_level": null_level, "settled": F.lit(False)}
    )
    settled_dfs = []
    while True:
        moves = apply_cogrouped(
            members,
            edges,
            ["region"],
            lambda region_members, region_edges: merge_small_basins(
                region_members, region_edges, min_size
            ),
            "basin bigint, target bigint, joins_at double, forms_at double, exits_at double, ends_settled boolean",
        )
        moves = _resolve_move_chains(moves)
        updated_nodes = nodes.join(moves, "basin", "left").withColumns(
            {
                "basin": F.coalesce("target", "basin"),
                "level": F.greatest("level", "joins_at"),
                "formed_at": F.coalesce("formed_at", "forms_at"),
                "exit_level": F.coalesce("exit_level", "exits_at"),
                "settled": F.coalesce("ends_settled", "settled"),
            }
        )
        updated_nodes = spool(updated_nodes.select(*nodes.columns))
        settled_dfs.append(updated_nodes.where("settled"))
        nodes = updated_nodes.where("NOT settled")
        n_unsettled = nodes.count()
        if n_unsettled == 0:
            return reduce(DataFrame.unionByName, settled_dfs).drop("settled")
        region = F.pmod(F.hash("basin"), ceil(n_unsettled / rows_per_region))
        edges = spool(_contract_links(edges, moves).withColumn("region", region))
        # Only the first min_size nodes to join a basin are needed to tell whether it is large at a given level.
        member_rank = F.row_number().over(Window.partitionBy("basin").orderBy("level"))
        members = nodes.select(
            "basin", "level", region.alias("region"), member_rank.alias("seat")
        )
        members = members.where(F.col("seat") <= min_size)


def merge_small_basins(members: pa.Table, edges: pa.Table, min_size: int) -> pa.Table:
    """Merge basins within one region, returning the ``target`` and ``joins_at`` level of each basin in ``members``.

    ``ends_settled`` is null if the target belongs to another region, where it may have been merged again.
    """
    ids, indices = np.unique(
        np.r_[members["basin"], edges["basin"], edges["other"]], return_inverse=True
    )
    member_idx, src, dst = np.split(indices, [len(members), len(members) + len(edges)])
    src, dst, level = _sort_links_by_weight(src, dst, edges["level"].to_numpy())
    is_local = np.bincount(member_idx, minlength=len(ids)) > 0
    root = np.arange(len(ids))
    joins_at = np.zeros(len(ids))
    while True:
        is_outgoing = (root[src] != root[dst]) & is_local[root[src]]
        src = src[is_outgoing]
        dst = dst[is_outgoing]
        level = level[is_outgoing]
        basins, min_edge = np.unique(root[src], return_index=True)
        exit_level = np.full(len(ids), np.inf)
        exit_level[basins] = level[min_edge]
        member_level = np.maximum(members["level"], joins_at[member_idx])
        size = np.bincount(
            root[member_idx],
            member_level < exit_level[root[member_idx]],
            minlength=len(ids),
        )
        should_merge = (size < min_size) & np.isfinite(exit_level)
        if not should_merge.any():
            break
        joins_at = np.maximum(joins_at, np.where(should_merge, exit_level, 0)[root])
        root = resolve_roots(
            len(ids),
            basins[should_merge[basins]],
            root[dst[min_edge[should_merge[basins]]]],
        )[root]

    order = np.lexsort((member_level, root[member_idx]))
    large_basins = np.flatnonzero(is_local & (size >= min_size))
    forms_at = np.full(len(ids), np.nan)
    forms_at[large_basins] = member_level[order][
        np.searchsorted(root[member_idx][order], large_basins) + min_size - 1
    ]
    exit_level[basins[~is_local[root[dst[min_edge]]]]] = np.inf
    moves = {
        "basin": ids,
        "target": ids[root],
        "joins_at": joins_at,
        "forms_at": pa.array(forms_at[root], from_pandas=True),
        "exits_at": pa.array(exit_level[root], mask=np.isinf(exit_level[root])),
        "ends_settled": pa.array(is_local[root], mask=~is_local[root]),
    }
    return pa.table(moves).filter(is_local)


def minimum_spanning_forest(
    src: np.ndarray, dst: np.ndarray, level: np.ndarray
) -> np.ndarray:
    """Return the indices of the undirected edges in a minimum spanning forest.

    The forest preserves connectivity at every level.
    """
    edge_idx = np.argsort(level)
    encoded = pa.array(np.r_[src[edge_idx], dst[edge_idx]]).dictionary_encode()
    (src, dst), n_nodes, forest_edges = (
        np.split(encoded.indices.to_numpy(), 2),
        len(encoded.dictionary),
        [edge_idx[:0]],
    )
    while len(cross_edges := np.flatnonzero(src != dst)):
        edge_idx = edge_idx.take(cross_edges)
        src = src.take(cross_edges)
        dst = dst.take(cross_edges)
        min_edge = np.full(n_nodes, len(edge_idx))
        for endpoint in (src, dst):
            np.minimum.at(min_edge, endpoint, np.arange(len(edge_idx)))
        nodes = np.flatnonzero(min_edge < len(edge_idx))
        selected = min_edge[nodes]
        forest_edges.append(edge_idx[selected])
        root = resolve_roots(
            n_nodes, nodes, src[selected] - nodes + dst[selected]
        ).astype(np.int32)
        src, dst = root.take(src), root.take(dst)
    return np.unique(np.concatenate(forest_edges))


def resolve_roots(n_nodes: int, nodes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each node's root after pointing ``nodes`` at ``targets``. In a 2-cycle, the lower index is the root."""
    node_ids = np.arange(n_nodes)
    parent = node_ids.copy()
    parent[nodes] = targets
    parent = np.where(parent[parent] == node_ids, np.minimum(parent, node_ids), parent)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def _sort_links_by_weight(
    src: np.ndarray, dst: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort edges by level, breaking ties the same way in every region so that merges can only form 2-cycles."""
    order = np.lexsort((np.maximum(src, dst), np.minimum(src, dst), level))
    return src[order], dst[order], level[order]


def _resolve_move_chains(moves: DataFrame) -> DataFrame:
    """Resolve cross-region merge chains by pointer jumping, which halves their length with every join."""
    moves = materialize(moves)
    while not (unresolved := moves.where("ends_settled IS NULL")).isEmpty():
        next_hops = moves.selectExpr(
            "basin AS target", "struct(target, joins_at, ends_settled) AS next"
        )
        is_cycle = F.col("next.target") == F.col("basin")
        # A target with no row in moves was settled in an earlier iteration.
        ends_settled = (
            F.when(F.col("next").isNull(), True)
            .when(is_cycle, False)
            .otherwise(F.col("next.ends_settled"))
        )
        updated_moves = unresolved.join(next_hops, "target", "left").withColumns(
            {
                "target": F.coalesce(
                    F.when(is_cycle, F.least("basin", "target")),
                    "next.target",
                    "target",
                ),
                "joins_at": F.greatest("joins_at", "next.joins_at"),
                "ends_settled": ends_settled,
            }
        )
        moves = spool(
            moves.where("ends_settled IS NOT NULL").unionByName(
                updated_moves.drop("next")
            )
        )
    return moves


def _contract_links(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply ``moves`` to the edges and keep the lightest edge from each unsettled basin to each of its neighbours."""
    return (
        edges.join(moves.where("NOT ends_settled").select("basin", "target"), "basin")
        .join(
            moves.selectExpr("basin AS other", "target AS other_target"),
            "other",
            "left",
        )
        .selectExpr(
            "target AS basin", "coalesce(other_target, other) AS other", "level"
        )
        .where("basin != other")
        .groupBy("basin", "other")
        .agg(F.min("level").alias("level"))
    )
