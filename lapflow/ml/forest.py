"""A random forest classifier of fully grown trees that predicts a point's driver.

A join assigns each tree its bootstrap sample, and the trees are trained in parallel, one per group. MLlib instead
shuffles statistics for every node, which suits shallow trees but takes minutes for trees with thousands of leaves.
When a sample is too large for one task, ``lapflow.ml.crowns`` shuffles such statistics for the top levels only.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.defaults import SEED, STYLE_TREES
from lapflow.errors import InsufficientDataError
from lapflow.functions.arrays import array_literal
from lapflow.ml.crowns import Bootstrap, TreeTops, example_dtype
from lapflow.ml.tasks import to_matrix
from lapflow.ml.trees import Tree
from lapflow.ml.voting import (
    TREE_TOP,
    unpack_tree_parts,
    broadcast_votes,
    with_sharded_votes,
)
from lapflow.operators.ranking import rank_globally
from lapflow.runtime import collect_bounded, spool

# Every scored row gets a probability per driver, so the number of drivers must be small. This limit is enforced.
MAX_DRIVERS = 50_000
MAX_BROADCAST_BYTES = 128 << 20
# A shard is copied to each task that evaluates it, so its size limit is the broadcast limit divided by this factor.
SHARDS_PER_BROADCAST = 8
DRAWS_PER_PARTITION = 2_000_000
TREE_PART_SCHEMA = "number int, branch int, gains array<double>, tree binary"


@dataclass(frozen=True)
class ForestParams:
    """Random forest parameters. Each split considers sqrt(n) of the n components and uses Gini impurity.

    Each tree independently samples the full dataset with replacement, drawing as many rows as it has, capped at
    ``rows_per_tree`` unless that is ``None``. The forest takes up to 50 bytes per tree and sampled row. No task trains
    on more than ``rows_per_task`` rows. Trees are grown until their leaves are pure, unless ``max_depth`` is set.
    """

    n_trees: int = STYLE_TREES
    max_depth: int | None = None
    seed: int = SEED
    rows_per_tree: int | None = 10_000
    rows_per_task: int = 250_000

    def __post_init__(self):
        if (
            min(
                self.n_trees,
                self.rows_per_task,
                1 if self.rows_per_tree is None else self.rows_per_tree,
            )
            < 1
        ):
            raise ValueError(
                "n_trees, rows_per_tree and rows_per_task must be at least 1"
            )


@dataclass(frozen=True)
class DriverForest:
    """A fitted forest whose classes are the sorted ``drivers``.

    ``table`` has one row per tree (``number``) and subtree (``branch``), with its ``size`` in bytes. A tree trained
    in a single task is stored as branch 0.
    """

    table: DataFrame
    drivers: list[str]

    @classmethod
    def fit(
        cls,
        points_df: DataFrame,
        key_cols: Sequence[str],
        rules: ForestParams = ForestParams(),
    ) -> "DriverForest":
        """Fit a forest that predicts ``driver`` from ``position``. The result is independent of row order."""
        ranked_df, n_rows = rank_globally(
            points_df.select(*dict.fromkeys([*key_cols, "driver"]), "position"),
            key_cols,
        )
        if n_rows == 0:
            raise InsufficientDataError("there are no rows to fit a forest to")
        drivers = sorted(
            row.driver
            for row in collect_bounded(
                ranked_df.select("driver").distinct(), MAX_DRIVERS, "drivers"
            )
        )
        label = (
            F.array_position(array_literal(drivers, "array<string>"), F.col("driver"))
            - 1
        ).alias("label")
        examples = ranked_df.select("rank", "position", label)
        bootstrap = Bootstrap(
            n_rows, min(n_rows, rules.rows_per_tree or n_rows), rules.seed
        )
        fit_trees = (
            _fit_whole_trees
            if bootstrap.n_draws <= rules.rows_per_task
            else _fit_distributed_trees
        )
        return cls(
            spool(
                fit_trees(examples, bootstrap, rules).withColumn(
                    "size", F.length("tree").cast("long")
                )
            ),
            drivers,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, drivers: list[str]) -> "DriverForest":
        return cls(
            spark.read.schema(f"{TREE_PART_SCHEMA}, size bigint").parquet(path), drivers
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @property
    def n_trees(self) -> int:
        return self._extent[0]

    @property
    def n_bytes(self) -> int:
        return self._extent[1]

    def with_chances(
        self, points_df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``chances``, a map from each driver to its predicted probability averaged over all trees.

        A forest of up to ``max_broadcast_bytes`` is broadcast. A larger one is evaluated in shards, with the
        same result.
        """
        if self.n_bytes <= max_broadcast_bytes:
            votes_df = points_df.withColumn(
                "chances", broadcast_votes(self._on_executors, len(self.drivers))
            )
        else:
            shard_bytes = max(1, max_broadcast_bytes // SHARDS_PER_BROADCAST)
            votes_df = with_sharded_votes(
                points_df, self.table, self.n_trees, len(self.drivers), shard_bytes
            )
        probabilities = F.transform("chances", lambda votes: votes / self.n_trees)
        return votes_df.withColumn(
            "chances",
            F.map_from_arrays(
                array_literal(self.drivers, "array<string>"), probabilities
            ),
        )

    def component_importances(self) -> list[float]:
        """Return each component's normalized mean decrease in impurity, or all zeros if no tree has a split."""
        gains_df = (
            self.table.select("number", F.posexplode("gains"))
            .groupBy("number", "pos")
            .sum("col")
        )
        gains = np.array([gain for *_, gain in sorted(gains_df.collect())]).reshape(
            self.n_trees, -1
        )
        importances = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        return (importances / (importances.sum() or 1)).tolist()

    @cached_property
    def _extent(self) -> tuple[int, int]:
        return self.table.agg(F.max("number") + 1, F.sum("size")).first()

    @cached_property
    def _on_executors(self) -> Broadcast:
        return self.table.sparkSession.sparkContext.broadcast(
            unpack_tree_parts(self.table.toArrow())
        )


def _fit_whole_trees(
    examples: DataFrame, bootstrap: Bootstrap, rules: ForestParams
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        _, first_idx, counts = np.unique(
            group["rank"], return_index=True, return_counts=True
        )
        sample = {
            "position": to_matrix(group["position"])[first_idx],
            "label": group["label"].to_numpy()[first_idx],
        }
        return _fit_subtree(
            sample | {"copies": counts},
            rules,
            group["number"][0].as_py(),
            branch=0,
            depth=0,
        )

    spark = examples.sparkSession
    n_draws = bootstrap.n_draws
    draws_df = spark.range(rules.n_trees * n_draws).selectExpr(
        f"int(id div {n_draws}) AS number",
        f"pmod(xxhash64({rules.seed}, id), {bootstrap.n_rows}) AS rank",
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(rules.n_trees * n_draws / DRAWS_PER_PARTITION),
    )
    samples_df = draws_df.join(spool(examples), "rank").repartitionById(
        min(rules.n_trees, n_tasks), "number"
    )
    return samples_df.groupBy("number").applyInArrow(fit_group, TREE_PART_SCHEMA)


def _fit_distributed_trees(
    examples: DataFrame, bootstrap: Bootstrap, rules: ForestParams
) -> DataFrame:
    # Range-partition by position: nearby examples reach the same few nodes, which keeps per-batch histograms small.
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    partitioned_df = examples.repartitionByRange(
        max(parallelism, ceil(bootstrap.n_rows / DRAWS_PER_PARTITION)),
        "position",
        "rank",
    )
    tree_tops = TreeTops(
        spool(partitioned_df.sortWithinPartitions("position")), bootstrap, rules.n_trees
    )
    dtype = example_dtype(tree_tops.n_axes)

    def fit_group(group: pa.Table) -> pa.Table:
        sample = np.frombuffer(b"".join(group["examples"].to_pylist()), dtype)
        return _fit_subtree(
            sample,
            rules,
            *(group[name][0].as_py() for name in ("number", "branch", "depth")),
        )

    leaf_dfs = tree_tops.grow(rules.rows_per_task, rules.max_depth)
    tops_table = pa.concat_tables(
        _tree_to_row(tree_id, TREE_TOP, tree)
        for tree_id, tree in enumerate(tree_tops.trees())
    )
    subtrees_df = (
        tree_tops.samples().groupBy("task").applyInArrow(fit_group, TREE_PART_SCHEMA)
    )
    return reduce(
        DataFrame.union,
        [subtrees_df, examples.sparkSession.createDataFrame(tops_table), *leaf_dfs],
    )


def _fit_subtree(
    sample: np.ndarray | dict,
    rules: ForestParams,
    tree_id: int,
    branch: int,
    depth: int,
) -> pa.Table:
    positions = np.ascontiguousarray(sample["position"])
    rng = np.random.default_rng([rules.seed, tree_id, branch])
    remaining_depth = None if rules.max_depth is None else rules.max_depth - depth
    tree = Tree.grow(
        positions,
        sample["label"],
        isqrt(positions.shape[1]),
        remaining_depth,
        rng,
        sample["copies"],
    )
    return _tree_to_row(tree_id, branch, tree)


def _tree_to_row(tree_id: int, branch: int, tree: Tree) -> pa.Table:
    keys = {"number": np.int32([tree_id]), "branch": np.int32([branch])}
    return pa.table(keys | {"gains": [tree.gains], "tree": [tree.packed()]})
