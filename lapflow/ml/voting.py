"""Vote aggregation for a forest stored as a table with one row per tree top (if any) and per subtree.

A small forest is broadcast. A large one stays distributed in shards of bounded size, and each distinct position is
routed to the shards that hold its subtrees. Vote sums are exact, so both strategies give bit-identical results.
Positions and votes are shuffled as one row per (position block, shard), since every tree votes on every position.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.ml.rectangles import sum_votes_2d
from lapflow.ml.salting import CellSalter
from lapflow.ml.tasks import (
    apply_cogrouped,
    from_matrix,
    group_indices_by_value,
    to_matrix,
)
from lapflow.ml.trees import Tree
from lapflow.operators.joins import join_summary
from lapflow.operators.ranking import with_prefix_sums
from lapflow.runtime import collect_bounded, spool

TREE_TOP = -1
# Enforced limit, because the shard list is sent to every task. Larger shards make the list shorter.
MAX_SHARDS = 1 << 18
VISITORS_PER_TASK = 200_000
VOTES_AT_ONCE = 1 << 22
BLOCKS_PER_PARTITION = 4
# In 2D, assigning votes leaf by leaf is faster than tree traversal at this many positions per tree node or more.
POSITIONS_PER_NODE = 3
# Chunk size that keeps positions in the CPU cache during tree traversal.
POSITIONS_PER_TRAVERSAL = 1 << 15

# (tree ID, tree-top node the subtree is rooted at or ``TREE_TOP`` for the top itself, the part's ``Tree`` arrays)
TreePart = tuple[int, int, tuple]


def unpack_tree_parts(parts: pa.Table) -> list[TreePart]:
    """Deserialize rows of a forest table, sorted by tree and branch."""
    parts = parts.sort_by([("number", "ascending"), ("branch", "ascending")])
    trees = (tuple(Tree.unpack(tree.as_py())) for tree in parts["tree"])
    return list(zip(parts["number"].to_pylist(), parts["branch"].to_pylist(), trees))


def broadcast_votes(parts: Broadcast, n_classes: int) -> Column:
    """Return the per-class vote totals for each row's ``position``, using a broadcast forest.

    Batches are buffered up to about ``VOTES_AT_ONCE`` totals and scored together to lower the cost per position.
    """

    @F.arrow_udf("array<double>")
    def compute_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buffered in _buffer_batches(batches, VOTES_AT_ONCE // n_classes):
            totals = _sum_votes(parts.value, np.concatenate(buffered), n_classes)
            yield from map(
                from_matrix, np.split(totals, np.cumsum(list(map(len, buffered)))[:-1])
            )

    return compute_votes("position")


def with_sharded_votes(
    points: DataFrame, forest: DataFrame, n_trees: int, n_classes: int, shard_bytes: int
) -> DataFrame:
    """Add ``chances``, the same array that ``broadcast_votes`` returns. Only the tree tops are collected and broadcast.

    ``points`` is read twice.
    """
    sc = points.sparkSession.sparkContext
    subtrees_df = forest.filter(F.col("branch") != TREE_TOP)
    tree_tops = sc.broadcast(
        unpack_tree_parts(forest.filter(F.col("branch") == TREE_TOP).toArrow())
    )
    shard_starts = _shard_boundaries(subtrees_df, shard_bytes)

    def find_shard(tree_id: np.ndarray | int, branch: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(
                shard_starts, np.int64(tree_id) << 32 | branch, side="right"
            )
            - 1
        ).astype(np.int32)

    @F.arrow_udf("int")
    def assign_shard(tree_id: pa.Array, branch: pa.Array) -> pa.Array:
        return pa.array(find_shard(tree_id.to_numpy(), branch.to_numpy()))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                positions = to_matrix(batch["position"][start : start + block_size])
                yield pa.record_batch(
                    {"n_rows": [len(positions)], "positions": [positions.tobytes()]}
                )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            positions, branch_ids = _unpack_positions(block), np.zeros(
                (block["n_rows"], n_trees), np.int64
            )
            for tree_id, _, tree_top in tree_tops.value:
                branch_ids[:, tree_id] = Tree(*tree_top).leaves(positions)
            shard_ids = find_shard(np.arange(n_trees), branch_ids)
            rows, tree_ids = np.nonzero(np.diff(shard_ids, prepend=-1))
            shard_ids, indices_by_shard = group_indices_by_value(
                shard_ids[rows, tree_ids]
            )
            rows_by_shard = [
                rows.take(indices).astype(np.int32) for indices in indices_by_shard
            ]
            yield pa.record_batch(
                {
                    "block": [block["block"]] * len(shard_ids),
                    "shard": shard_ids.astype(np.int32),
                    "n_rows": list(map(len, rows_by_shard)),
                    "rows": [shard_rows.tobytes() for shard_rows in rows_by_shard],
                    "positions": [
                        positions.take(shard_rows, axis=0).tobytes()
                        for shard_rows in rows_by_shard
                    ],
                }
            )

    def score_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        tree_ids = set(shard["number"].to_pylist())
        results = []
        parts = sorted(
            [
                *(top for top in tree_tops.value if top[0] in tree_ids),
                *unpack_tree_parts(shard),
            ],
            key=itemgetter(0),
        )
        chunk_ids = np.cumsum(queries["n_rows"]) // max(1, VOTES_AT_ONCE // n_classes)
        for indices in group_indices_by_value(chunk_ids)[1]:
            chunk = queries.take(indices).to_pylist()
            totals = _sum_votes(
                parts, np.concatenate(list(map(_unpack_positions, chunk))), n_classes
            )
            for query, query_totals in zip(
                chunk, np.split(totals, np.cumsum([query["n_rows"] for query in chunk]))
            ):
                rows = np.frombuffer(query["rows"], np.int32)
                nonzero = np.flatnonzero(query_totals > 0)
                flat_indices = (
                    rows[nonzero // n_classes] * n_classes + nonzero % n_classes
                ).astype(np.int32)
                results.append(
                    {
                        "block": query["block"],
                        "cells": flat_indices.tobytes(),
                        "votes": query_totals.take(nonzero).tobytes(),
                    }
                )
        return pa.Table.from_pylist(results)

    def merge_votes(block: pa.Table, votes: pa.Table) -> pa.Table:
        positions = _unpack_positions(block.to_pylist()[0])
        index_bytes, vote_bytes = (
            b"".join(votes[name].to_pylist()) for name in ("cells", "votes")
        )
        totals = np.bincount(
            np.frombuffer(index_bytes, np.int32),
            np.frombuffer(vote_bytes),
            len(positions) * n_classes,
        )
        return pa.table(
            {
                "position": from_matrix(positions),
                "chances": from_matrix(totals.reshape(-1, n_classes)),
            }
        )

    parallelism = sc.defaultParallelism
    block_size = max(1, VOTES_AT_ONCE // max(n_classes, n_trees))
    blocks_df = (
        points.select("position")
        .distinct()
        .mapInArrow(pack_blocks, "n_rows bigint, positions binary")
    )
    blocks_df = spool(blocks_df.withColumn("block", F.monotonically_increasing_id()))
    n_partitions = max(parallelism, ceil(blocks_df.count() / BLOCKS_PER_PARTITION))
    blocks_df = blocks_df.repartition(n_partitions, "block")
    queries_df = blocks_df.mapInArrow(
        route_to_shards,
        "block bigint, shard int, n_rows bigint, rows binary, positions binary",
    )
    shard_counts = queries_df.groupBy("shard").sum("n_rows").toArrow()
    shard_loads = np.bincount(
        shard_counts[0].to_numpy(), shard_counts[1].to_numpy(), len(shard_starts)
    )
    salter = CellSalter(
        shard_loads, np.ones_like(shard_loads), VISITORS_PER_TASK, parallelism
    )
    shards_df = salter.to_every_lane(
        subtrees_df.withColumn("shard", assign_shard("number", "branch")), "shard"
    )
    schema = "block bigint, cells binary, votes binary"
    votes_df = apply_cogrouped(
        salter.to_one_shard(queries_df, "shard"),
        shards_df,
        ["task"],
        score_shard,
        schema,
    )
    schema = "position array<double>, chances array<double>"
    totals_df = apply_cogrouped(
        blocks_df,
        votes_df.repartition(n_partitions, "block"),
        ["block"],
        merge_votes,
        schema,
    )
    points = points.drop("chances")
    return join_summary(points, spool(totals_df), "position").select(
        *points.columns, "chances"
    )


def _buffer_batches(
    batches: Iterable[pa.Array], n_rows: int
) -> Iterator[list[np.ndarray]]:
    """Buffer consecutive batches of positions, flushing once the buffer holds at least ``n_rows`` rows."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(to_matrix(batch))
        if sum(map(len, buffered)) >= n_rows:
            yield buffered
            buffered = []
    if buffered:
        yield buffered


def _unpack_positions(packed: dict) -> np.ndarray:
    return np.frombuffer(packed["positions"]).reshape(packed["n_rows"], -1)


def _shard_boundaries(subtrees_df: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the sorted start key of each shard, with the tree ID in the upper 32 bits and the branch in the lower."""
    sizes_df = subtrees_df.selectExpr(
        "0 AS forest", "shiftleft(bigint(number), 32) + branch AS address", "size"
    )
    offsets_df = with_prefix_sums(sizes_df, ["size"], ["address"], "forest")
    starts_df = offsets_df.groupBy(F.expr(f"size_before div {shard_bytes}")).agg(
        F.min("address").alias("address")
    )
    return np.sort(
        [
            row.address
            for row in collect_bounded(starts_df, MAX_SHARDS, "shards of a forest")
        ]
    )


def _sum_votes(
    parts: list[TreePart], positions: np.ndarray, n_classes: int
) -> np.ndarray:
    """Sum the subtrees' votes per position and class. In ``parts``, each tree top must precede its subtrees."""
    if positions.shape[1] == 2 and all(branch == 0 for _, branch, _ in parts):
        trees = [Tree(*arrays) for *_, arrays in parts]
        if (
            0
            < POSITIONS_PER_NODE * sum(len(tree.axis) for tree in trees)
            <= len(positions) * len(trees)
        ):
            return sum_votes_2d(trees, positions, n_classes)
    starts = range(0, len(positions), POSITIONS_PER_TRAVERSAL)
    return np.concatenate(
        [
            _sum_votes_by_traversal(
                parts, positions[start:][:POSITIONS_PER_TRAVERSAL], n_classes
            )
            for start in starts
        ]
    )


def _sum_votes_by_traversal(
    parts: list[TreePart], positions: np.ndarray, n_classes: int
) -> np.ndarray:
    totals = np.zeros((len(positions), n_classes))
    for _, tree_parts in groupby(parts, itemgetter(0)):
        rows = np.arange(len(positions))
        branch_ids = np.zeros(len(positions), np.intp)
        for _, branch, arrays in tree_parts:
            if branch == TREE_TOP:
                branch_ids = Tree(*arrays).leaves(positions)
                rows = np.argsort(branch_ids)
                branch_ids = branch_ids[rows]
            else:
                Tree(*arrays).vote(
                    positions,
                    totals,
                    rows[slice(*np.searchsorted(branch_ids, [branch, branch + 1]))],
                )
    return totals
