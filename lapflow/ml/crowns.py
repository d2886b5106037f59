"""Distributed training of the top levels of trees whose bootstrap samples are too large for one task.

A **tree top** splits its sample until every node fits in a task, where training continues as a subtree (``branch``).
All tree tops grow by one level per pass over the data. Rows are not shuffled: they are aggregated into a histogram
per frontier node, axis and class, which alone determines that node's split (Panda et al., "PLANET", 2009).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil, exp, factorial, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lapflow.ml.tasks import to_nullable_schema, group_indices_by_value, to_matrix
from lapflow.ml.trees import LEAF, Tree
from lapflow.runtime import collect_bounded, spool

NUM_BINS = 64
# Minimum fraction of samples on each side of a split, where achievable. Very unbalanced splits would cost a pass each.
MIN_SPLIT_FRACTION = 1 / 8
# Tree tops are broadcast at about 20 bytes per node. This limit is enforced; larger tasks need fewer nodes.
MAX_CROWN_NODES = 1 << 22
BATCHES_PER_CHUNK = 16
BRANCHES_PER_PARTITION = 8
# The probability that a tree samples one row more often than this is below double precision.
MAX_DRAWS = 20
BIN_SCHEMA = "slot bigint, axis bigint, bin bigint, label bigint, copies bigint, low double, high double"
SAMPLE_SCHEMA = "number int, branch int, depth int, task int, examples binary"
SPLIT_SCHEMA = (
    "slot bigint, number int, branch int, axis int, threshold double, gain double, sizes array<bigint>, "
    "lower array<double>, upper array<double>, gains array<double>, tree binary"
)


@dataclass(frozen=True)
class Bootstrap:
    """Deterministic sampling of about ``n_draws`` of ``n_rows`` ranked rows per tree, computed locally by each task."""

    n_rows: int
    n_draws: int
    seed: int

    def copies(self, ranks: np.ndarray, number: int) -> np.ndarray:
        """Return each row's Poisson sample count for tree ``number``. Every tree samples at least one row."""
        rate = self.n_draws / self.n_rows
        hashes = ranks.astype(np.uint64) + np.uint64(1)
        for multiplier in np.random.default_rng([self.seed, number]).integers(
            1 << 64, size=3, dtype=np.uint64
        ):
            hashes = (hashes ^ (hashes >> np.uint64(31))) * (multiplier | np.uint64(1))
        cdf = np.cumsum([exp(-rate) * rate**n / factorial(n) for n in range(MAX_DRAWS)])
        return np.maximum(
            np.searchsorted(cdf, (hashes >> np.uint64(11)) / 2**53),
            ranks == number % self.n_rows,
        )


@dataclass(frozen=True)
class _FrontierNode:
    """A node that is still too large for one task, with the bounding box of its rows."""

    number: int
    node: int
    depth: int
    lower: list[float]
    upper: list[float]


class TreeTops:
    """Trains a forest's top levels on a materialized DataFrame of ``rank``, ``position`` and ``label``."""

    def __init__(self, examples_df: DataFrame, bootstrap: Bootstrap, n_trees: int):
        self._examples = examples_df
        self._bootstrap = bootstrap
        bounds_df = (
            examples_df.select(F.posexplode("position"))
            .groupBy("pos")
            .agg(F.min("col"), F.max("col"))
        )
        _, lower, upper = map(list, zip(*sorted(bounds_df.collect())))
        self._open = [
            _FrontierNode(tree_id, 0, 0, lower, upper) for tree_id in range(n_trees)
        ]
        # Per tree and node: (axis, threshold, child, depth). The depth is -1 unless the node is a subtree root.
        self._nodes = [[(LEAF, 0.0, 0, -1)] for _ in range(n_trees)]
        self.n_axes = len(lower)
        self._gains = np.zeros((n_trees, self.n_axes))

    def grow(self, rows_per_task: int, max_depth: int | None) -> list[DataFrame]:
        """Split until every node fits in a task, and return DataFrames of the subtrees that are already complete.

        These are single leaves: nodes of any size that are pure, contain only identical points or are at ``max_depth``.
        """
        leaf_dfs = []
        while self._open:
            splits_df = spool(self._cuts(self._histograms(), max_depth))
            leaf_dfs.append(
                splits_df.where("tree IS NOT NULL").select(
                    "number", "branch", "gains", "tree"
                )
            )
            max_splits = max(0, (MAX_CROWN_NODES - sum(map(len, self._nodes))) // 2)
            splits = collect_bounded(
                splits_df.where("tree IS NULL"),
                max_splits,
                "further cuts in the crowns; raise rows_per_task",
            )
            self._open = [
                node
                for split in sorted(splits)
                for node in self._apply(split, rows_per_task)
            ]
        return leaf_dfs

    def trees(self) -> list[Tree]:
        """Return each tree top as a ``Tree`` with unlabeled leaves."""
        return [
            Tree.crown(*list(zip(*nodes))[:3], gains)
            for nodes, gains in zip(self._nodes, self._gains)
        ]

    def samples(self) -> DataFrame:
        """Return the samples and ``depth`` of each pending subtree (``number``, ``branch``), partitioned by ``task``.

        Each row packs many ``examples`` as ``example_dtype`` bytes. One row per example would cost more than training.
        """
        depths = [
            np.array([depth for *_, depth in nodes], np.int32) for nodes in self._nodes
        ]
        is_subtree_root = np.concatenate(depths) >= 0
        task_ids = np.split(
            np.cumsum(is_subtree_root) - 1, np.cumsum(list(map(len, depths)))[:-1]
        )
        broadcast = self._shared(depths, task_ids)
        bootstrap = self._bootstrap
        arrow_schema = to_arrow_schema(to_nullable_schema(SAMPLE_SCHEMA))

        def pack_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree_tops, depths, task_ids = broadcast.value
            for tree_id, sample, node_ids, _ in _route_examples(
                batches, bootstrap, tree_tops, depths
            ):
                roots, row_groups = group_indices_by_value(node_ids)
                metadata = [
                    np.full(len(roots), tree_id),
                    roots,
                    depths[tree_id][roots],
                    task_ids[tree_id][roots],
                ]
                yield pa.record_batch(
                    [*metadata, [sample.take(rows).tobytes() for rows in row_groups]],
                    arrow_schema,
                )

        parallelism = self._examples.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, ceil(is_subtree_root.sum() / BRANCHES_PER_PARTITION)
        )
        return self._examples.mapInArrow(pack_samples, SAMPLE_SCHEMA).repartitionById(
            n_partitions, "task"
        )

    def _shared(self, *extras: object):
        return self._examples.sparkSession.sparkContext.broadcast(
            ([tuple(tree) for tree in self.trees()], *extras)
        )

    def _histograms(self) -> DataFrame:
        """Aggregate the sample count and value range per frontier node (``slot``), axis, bin and class."""
        slots = [np.full(len(nodes), -1) for nodes in self._nodes]
        for slot, node in enumerate(self._open):
            slots[node.number][node.node] = slot
        broadcast = self._shared(
            slots, np.array([(node.lower, node.upper) for node in self._open])
        )
        bootstrap = self._bootstrap
        key_cols = ["slot", "axis", "bin", "label"]

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            *routing_args, bounds = broadcast.value
            for _, sample, _, slot in _route_examples(
                batches, bootstrap, *routing_args
            ):
                weights = pa.array(sample["copies"].astype(np.int64))
                labels = sample["label"].astype(np.int64)
                for axis, values in enumerate(
                    np.ascontiguousarray(sample["position"].T)
                ):
                    lower = bounds[:, 0, axis].take(slot)
                    upper = bounds[:, 1, axis].take(slot)
                    scaled = np.divide(
                        values - lower,
                        upper - lower,
                        out=np.zeros(len(slot)),
                        where=upper > lower,
                    )
                    keys = (
                        slot * NUM_BINS
                        + np.minimum(scaled * NUM_BINS, NUM_BINS - 1).astype(np.int64)
                    ) << 32 | labels
                    table = pa.table({"cell": keys, "copies": weights, "value": values})
                    grouped = table.group_by("cell", use_threads=False)
                    keys, *stats = grouped.aggregate(
                        [("copies", "sum"), ("value", "min"), ("value", "max")]
                    ).columns
                    slot_bin, label = np.divmod(keys.to_numpy(), 1 << 32)
                    columns = [
                        slot_bin // NUM_BINS,
                        np.full(len(slot_bin), axis),
                        slot_bin % NUM_BINS,
                        label,
                        *stats,
                    ]
                    yield from pa.table(
                        columns, [*key_cols, "copies", "low", "high"]
                    ).to_batches()

        agg_exprs = (
            F.sum("copies").alias("copies"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        return (
            self._examples.mapInArrow(build_partial_histograms, BIN_SCHEMA)
            .groupBy(*key_cols)
            .agg(*agg_exprs)
        )

    def _cuts(self, histograms_df: DataFrame, max_depth: int | None) -> DataFrame:
        frontier = np.array([(n.number, n.node, n.depth) for n in self._open], np.int32)
        seed = self._bootstrap.seed
        arrow_schema = to_arrow_schema(to_nullable_schema(SPLIT_SCHEMA))

        def select_split(histogram: pa.Table) -> pa.Table:
            slot = histogram["slot"][0].as_py()
            tree_id, node_id, depth = frontier[slot].tolist()
            split = find_best_split(
                histogram,
                np.random.default_rng([seed, tree_id, node_id]),
                may_split=depth != max_depth,
            )
            return pa.Table.from_pylist(
                [{"slot": slot, "number": tree_id, "branch": node_id, **split}],
                arrow_schema,
            )

        return histograms_df.groupBy("slot").applyInArrow(select_split, SPLIT_SCHEMA)

    def _apply(self, split: Row, rows_per_task: int) -> Iterator[_FrontierNode]:
        """Apply a split and yield the resulting nodes that are still too large for one task."""
        nodes = self._nodes[split.number]
        depth = self._open[split.slot].depth
        if split.axis is None:
            yield _FrontierNode(
                split.number, split.branch, depth, split.lower, split.upper
            )
            return
        nodes[split.branch] = (split.axis, split.threshold, len(nodes), -1)
        self._gains[split.number, split.axis] += split.gain
        for side, size in enumerate(split.sizes):
            nodes.append((LEAF, 0.0, 0, depth + 1 if size <= rows_per_task else -1))
            if size > rows_per_task:
                bounds = [list(split.lower), list(split.upper)]
                bounds[1 - side][split.axis] = split.threshold
                yield _FrontierNode(split.number, len(nodes) - 1, depth + 1, *bounds)


def find_best_split(
    histogram: pa.Table, rng: np.random.Generator, may_split: bool = True
) -> dict:
    """Return a node's best split, a single-leaf ``tree``, or just tighter bounds if all its rows fall in one bin."""
    axis = histogram["axis"].to_numpy()
    bin_idx = histogram["bin"].to_numpy()
    labels, label_idx = np.unique(histogram["label"], return_inverse=True)
    counts = np.zeros((axis.max() + 1, NUM_BINS, len(labels)))
    counts[axis, bin_idx, label_idx] = histogram["copies"]
    low = np.full(counts.shape[:2], np.inf)
    high = np.full(counts.shape[:2], -np.inf)
    np.minimum.at(low, (axis, bin_idx), histogram["low"].to_numpy())
    np.maximum.at(high, (axis, bin_idx), histogram["high"].to_numpy())
    bounds = {"lower": low.min(axis=1), "upper": high.max(axis=1)}
    class_counts = counts[0].sum(axis=0)
    nonempty = low <= high
    if not may_split or len(labels) == 1 or (bounds["lower"] == bounds["upper"]).all():
        leaf = Tree.leaf(labels, class_counts, len(counts))
        return {"gains": leaf.gains, "tree": leaf.packed()}

    candidate_axes = rng.permutation(np.flatnonzero(nonempty.sum(axis=1) > 1))[
        : isqrt(len(counts))
    ]
    if len(candidate_axes) == 0:
        return bounds
    left_counts = counts[candidate_axes].cumsum(axis=1)
    axes, bins = np.nonzero(
        nonempty[candidate_axes] & (left_counts.sum(axis=2) < class_counts.sum())
    )
    child_counts = np.stack(
        [left_counts[axes, bins], class_counts - left_counts[axes, bins]]
    )
    sizes = child_counts.sum(axis=2)
    gain = ((child_counts**2).sum(axis=2) / sizes).sum(
        axis=0
    ) - class_counts @ class_counts / class_counts.sum()
    split_fraction = sizes.min(axis=0) / class_counts.sum()
    best = np.where(
        split_fraction >= min(MIN_SPLIT_FRACTION, split_fraction.max()), gain, -np.inf
    ).argmax()
    axis = candidate_axes[axes[best]]
    left_max = high[axis, bins[best]]
    right_min = low[axis, bins[best] + 1 :].min()
    threshold = (
        midpoint if (midpoint := (left_max + right_min) / 2) < right_min else left_max
    )
    return bounds | {
        "axis": axis,
        "threshold": threshold,
        "gain": max(gain[best], 0),
        "sizes": sizes[:, best].astype(int),
    }


def example_dtype(n_axes: int) -> np.dtype:
    """Return the structured dtype used to serialize sampled examples for the shuffle to their subtree."""
    return np.dtype(
        [("position", "<f8", (n_axes,)), ("label", "<u2"), ("copies", "u1")]
    )


def _route_examples(
    batches: Iterator[pa.RecordBatch],
    bootstrap: Bootstrap,
    tree_tops: list[tuple],
    node_tags: list[np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (tree ID, examples, node IDs, tags) for the sampled examples that reach a node with a non-negative tag."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk).combine_chunks()
        positions = to_matrix(table["position"])
        ranks = table["rank"].to_numpy()
        examples = np.zeros(len(table), example_dtype(positions.shape[1]))
        examples["position"], examples["label"] = positions, table["label"].to_numpy()
        for tree_id, (tree_top, tree_tags) in enumerate(zip(tree_tops, node_tags)):
            if tree_tags.max() >= 0:
                examples["copies"] = weights = bootstrap.copies(ranks, tree_id)
                sampled_idx = np.flatnonzero(weights > 0)
                node_ids = Tree(*tree_top).leaves(positions.take(sampled_idx, axis=0))
                tags = tree_tags.take(node_ids)
                if len(selected := np.flatnonzero(tags >= 0)):
                    yield tree_id, examples.take(
                        sampled_idx.take(selected)
                    ), node_ids.take(selected), tags.take(selected)
