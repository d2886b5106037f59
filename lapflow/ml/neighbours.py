"""Exact nearest-neighbour search between tables of any size.

Space is partitioned into cells with roughly equal point counts. A query first searches one cell to get an upper bound
on its neighbour distances, then searches only the cells within that radius. A cell with many queries or many points
is salted across several tasks based on row counts, so task input stays bounded however skewed the data is.
A saved index is partitioned by cell, and a search reads only the partitions its queries need.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from lapflow.functions.arrays import array_literal
from lapflow.ml.salting import CellSalter, count_rows_per_cell
from lapflow.ml.spatial import EUCLIDEAN, MIXED, CellTree, Pairs, closest_pairs
from lapflow.ml.tasks import (
    CogroupFunction,
    apply_cogrouped,
    to_nullable_schema,
    from_matrix,
    stack_as_structs,
    to_matrix,
)
from lapflow.runtime import materialize
from lapflow.sources.files import FileStore
from lapflow.sources.schemas import DOUBLE

# The cell tree is sent to every task. These two limits cap its size and that of the sample it is built from.
MAX_CELLS = 1 << 16
MAX_SAMPLE = 1 << 20
SAMPLE_PER_CELL = 256


@dataclass(frozen=True)
class TaskSizes:
    """Target cell size and row limit per task. These do not affect the results of an exact search."""

    points_per_cell: int = 16_000
    max_rows: int = 100_000


@dataclass(frozen=True, kw_only=True)
class Search(ABC):
    """Base class that defines a neighbour search and converts the pairs found in one cell to result rows.

    ``core`` and ``unlike`` name columns in both tables: a distance is raised to at least the ``core`` of either
    endpoint, and a query only matches points with a different integer in ``unlike``. ``within`` names a column with
    each query's maximum search radius, or null to skip the query. A ``reach`` below 1 makes the search
    approximate: cells beyond that fraction of a query's radius are skipped.
    """

    k: int
    core: str | None = None
    unlike: str | None = None
    within: str | None = None
    reach: float = 1.0
    metric: str = EUCLIDEAN

    def pairs(self, queries: pa.Table, points: pa.Table) -> Pairs:
        def get_column_pair(name: str | None) -> tuple[np.ndarray, np.ndarray] | None:
            return (queries[name].to_numpy(), points[name].to_numpy()) if name else None

        query_coords = to_matrix(queries["position"])
        point_coords = to_matrix(points["position"])
        radius = queries["radius"].to_numpy()
        return closest_pairs(
            query_coords,
            point_coords,
            self.k,
            radius,
            get_column_pair(self.core),
            get_column_pair(self.unlike),
            self.metric,
        )

    def radius(self, queries: pa.Table, pairs: Pairs) -> np.ndarray:
        """Return each query's search radius, given its pairs in the first cell."""
        return pairs.kth(len(queries), self.k)

    def with_radius(self, queries: DataFrame) -> DataFrame:
        """Add the initial search ``radius`` and drop the queries that need no search."""
        return queries.withColumn(
            "radius", F.col(self.within) if self.within else F.lit(np.inf)
        ).where("radius >= 0")

    def in_cell(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        return self.answer(queries, points, self.pairs(queries, points))

    @abstractmethod
    def answer(self, queries: pa.Table, points: pa.Table, pairs: Pairs) -> pa.Table:
        """Return the result rows for one cell."""


@dataclass(frozen=True)
class PointIndex:
    """Spatial index holding ``points`` with their assigned ``cell``, and the point count of each cell."""

    points: DataFrame
    tree: CellTree | None
    cell_sizes: np.ndarray
    sizes: TaskSizes

    @classmethod
    def build(cls, points: DataFrame, sizes: TaskSizes = TaskSizes()) -> "PointIndex":
        """Build an index. Positions must not be heavily duplicated; use ``limit_duplicates`` to ensure this."""
        index = cls.lay_out(points, sizes)
        return index if index.tree is None else index.over(materialize(index.points))

    @classmethod
    def lay_out(cls, points: DataFrame, sizes: TaskSizes = TaskSizes()) -> "PointIndex":
        """Like ``build``, but for a single-use index: cell assignments are recomputed instead of materialized."""
        points = materialize(points)
        n_points = points.count()
        if n_points <= sizes.points_per_cell:
            return cls(
                points.withColumn("cell", F.lit(0)), None, np.array([n_points]), sizes
            )
        tree = build_cell_tree(points, n_points, sizes)
        points = points.withColumn("cell", home_cell(tree))
        return cls(
            points, tree, count_rows_per_cell(points, "cell", tree.n_cells), sizes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PointIndex":
        """Load a saved index without scanning its points."""
        metadata = json.loads(FileStore(spark, path).read_text(f"{path}/cells.json"))
        tree = metadata["tree"] and CellTree(
            **{name: np.array(values) for name, values in metadata["tree"].items()}
        )
        points = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/points"
        )
        return cls(
            points,
            tree,
            np.array(metadata["cell_sizes"]),
            TaskSizes(**metadata["sizes"]),
        )

    def save(self, path: str) -> None:
        """Write the points, partitioned by cell, and the cell tree to a new directory."""
        self.points.hint("rebalance", "cell").write.parquet(
            f"{path}/points", partitionBy="cell"
        )
        metadata = {
            "tree": self.tree
            and {name: values.tolist() for name, values in vars(self.tree).items()},
            "cell_sizes": self.cell_sizes.tolist(),
            "sizes": asdict(self.sizes),
            "schema": self.points.schema.jsonValue(),
        }
        FileStore(self.points.sparkSession, path).write_text(
            f"{path}/cells.json", json.dumps(metadata)
        )

    @property
    def n_points(self) -> int:
        return int(self.cell_sizes.sum())

    @property
    def is_one_task(self) -> bool:
        """Whether the index is a single unsharded cell, so that every task receives all points."""
        return self.tree is None and self.n_points <= self.sizes.max_rows

    def over(self, points: DataFrame) -> "PointIndex":
        """Return a copy of the index backed by ``points``, which must be the same points but may have new columns."""
        return replace(self, points=points)

    def region(self, cell: str, point: str, size: int) -> Column:
        """Return an ID that groups points into compact regions of about ``size``, given the cell and point ID columns."""
        cell_offset = array_literal(
            (np.cumsum(self.cell_sizes) - self.cell_sizes).tolist(), "array<bigint>"
        )[F.col(cell)]
        cell_size = array_literal(self.cell_sizes.tolist(), "array<bigint>")[
            F.col(cell)
        ]
        return F.floor(
            (cell_offset + F.pmod(F.xxhash64(point), cell_size)) / size
        ).cast("int")

    def nearest(
        self,
        queries: DataFrame,
        key: Sequence[str],
        k: int,
        carry: Sequence[str] = (),
        unlike: str | None = None,
        reach: float = 1.0,
        metric: str = EUCLIDEAN,
    ) -> DataFrame:
        """Add ``neighbours`` to queries with a unique ``key``: the ``k`` nearest points, or all if there are fewer.

        Each neighbour is a struct of ``distance`` and the point's ``carry`` columns, which break ties in that order.
        """
        neighbour_type = StructType(
            [StructField("distance", DOUBLE), *self.points.select(*carry).schema]
        )
        schema = StructType(
            [*queries.schema, StructField("neighbours", ArrayType(neighbour_type))]
        )
        search = _NearestNeighbourSearch(
            k=k,
            unlike=unlike,
            reach=reach,
            metric=metric,
            columns=queries.columns,
            carry=list(carry),
        )
        return self._merged(self.search(queries, search, schema), key, k)

    def survey(
        self, compute_columns: Callable[[pa.Table, np.ndarray], dict], columns: str
    ) -> DataFrame:
        """Add ``columns`` to the points by applying ``compute_columns`` to each cell or shard.

        The function also receives each point's clearance: the radius within which all points are in the same group.
        """
        schema = to_nullable_schema(f"{self.points.schema.toDDL()}, {columns}")
        arrow_schema = to_arrow_schema(schema)
        tree = self.tree
        is_sharded = self.cell_sizes > self.sizes.max_rows

        def process_group(points: pa.Table) -> pa.Table:
            cell = points["cell"][0].as_py()
            if tree is None or is_sharded[cell]:
                clearance = np.full(
                    len(points), -np.inf if is_sharded[cell] else np.inf
                )
            else:
                clearance = tree.clearance(to_matrix(points["position"]), cell)
            result = dict(zip(points.column_names, points.columns)) | compute_columns(
                points, clearance
            )
            return pa.table(result).select(arrow_schema.names).cast(arrow_schema)

        salter = CellSalter(
            np.ones_like(self.cell_sizes), self.cell_sizes, self.sizes.max_rows, cores=1
        )
        return (
            salter.to_one_shard(self.points, "cell")
            .groupBy("task")
            .applyInArrow(process_group, schema)
        )

    def kth_distance(
        self,
        queries: DataFrame,
        key: str,
        k: int,
        bound_col: str,
        metric: str = EUCLIDEAN,
    ) -> DataFrame:
        """Replace ``bound_col``, an upper bound on the distance to the ``k``-th nearest point, with the exact value."""
        schema = StructType(
            [*queries.schema, StructField("neighbours", ArrayType(DOUBLE))]
        )
        search = _DistanceSearch(
            k=k, within=bound_col, metric=metric, columns=queries.columns
        )
        partial_results = self.over(
            self.points.select(key, "cell", "position")
        ).search_within(queries, search, schema)
        return (
            self._merged(partial_results, [key], k)
            .withColumn(bound_col, F.col("neighbours")[k - 1])
            .drop("neighbours")
        )

    def search_within(
        self, queries: DataFrame, search: Search, schema: StructType | str
    ) -> DataFrame:
        """Run ``search`` in a single pass, for materialized queries whose ``within`` bound is already tight."""
        cells = F.array(F.lit(0)) if self.tree is None else _cells_in_radius(self.tree)
        probes = search.with_radius(queries).withColumn("visit", F.explode(cells))
        probe_counts = count_rows_per_cell(probes, "visit", len(self.cell_sizes))
        return self._meet(probes, probe_counts, search.in_cell, schema, whole_cell=True)

    def search(
        self, queries: DataFrame, search: Search, schema: StructType | str
    ) -> DataFrame:
        """Return the results from every cell that may contain one of a query's nearest points.

        The first pass probes one cell per query. Only queries whose radius extends beyond that cell, or whose cell
        is sharded, need the second pass.
        """
        schema, tree = to_nullable_schema(schema), self._tree_for(search)
        is_sharded = self.cell_sizes > self.sizes.max_rows
        probes, probe_counts = self._first_visits(queries, tree, search)
        probe_schema = probes.schema

        def search_and_route(queries: pa.Table, points: pa.Table) -> pa.Table:
            pairs = search.pairs(queries, points)
            current_cell = queries["visit"][0].as_py()
            radius = np.minimum(search.radius(queries, pairs), queries["radius"])
            sides = queries[search.unlike].to_numpy() if search.unlike else None
            rows, cells = tree.within(
                to_matrix(queries["position"]), radius * search.reach, sides
            )
            rows = rows[cells != current_cell]
            cells = cells[cells != current_cell]
            outputs = {}
            if is_sharded[current_cell]:
                # This task searched only one shard, so its queries must probe the whole cell in the second pass.
                rows = np.r_[rows, np.arange(len(queries))]
                cells = np.r_[cells, queries["visit"]]
            else:
                outputs["answer"] = search.answer(queries, points, pairs).select(
                    schema.names
                )
            next_probes = queries.drop_columns(["radius", "visit"]).take(rows)
            next_probes = next_probes.append_column(
                "radius", [radius[rows]]
            ).append_column("visit", [cells])
            return stack_as_structs(
                visitor=next_probes.select(probe_schema.names), **outputs
            )

        if tree is None:
            return self._meet(
                probes, probe_counts, search.in_cell, schema, whole_cell=True
            )
        combined_schema = (
            StructType().add("answer", schema).add("visitor", probe_schema)
        )
        first_pass = materialize(
            self._meet(
                probes,
                probe_counts,
                search_and_route,
                combined_schema,
                whole_cell=False,
            )
        )
        results, probes = (
            first_pass.where(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in combined_schema.names
        )
        probe_counts = count_rows_per_cell(probes, "visit", tree.n_cells)
        return results.union(
            self._meet(probes, probe_counts, search.in_cell, schema, whole_cell=True)
        )

    def _first_visits(
        self, queries: DataFrame, tree: CellTree | None, search: Search
    ) -> tuple[DataFrame, np.ndarray]:
        """Return the queries with their ``radius`` and first cell (``visit``), and an upper bound on queries per cell."""
        probes = search.with_radius(queries)
        if queries is self.points and tree is self.tree:
            return probes.selectExpr("*", "cell AS visit"), self.cell_sizes
        if tree is None:
            probes = materialize(probes.selectExpr("*", "0 AS visit"))
            return probes, np.array([probes.count()])
        probes = materialize(probes.withColumn("visit", home_cell(tree, search.unlike)))
        return probes, count_rows_per_cell(probes, "visit", tree.n_cells)

    def _merged(
        self, partial_results: DataFrame, key: Sequence[str], k: int
    ) -> DataFrame:
        """Merge the sorted ``neighbours`` from different tasks into one row per query, keeping the ``k`` nearest."""
        if self.is_one_task:
            return partial_results
        neighbour_lists = F.collect_list("neighbours")
        top_k = F.when(F.size(neighbour_lists) == 1, neighbour_lists[0]).otherwise(
            F.slice(F.sort_array(F.flatten(neighbour_lists)), 1, k)
        )
        other_cols = (
            F.first(name).alias(name)
            for name in partial_results.drop(*key, "neighbours").columns
        )
        return (
            partial_results.groupBy(*key)
            .agg(*other_cols, top_k.alias("neighbours"))
            .select(*partial_results.columns)
        )

    def _tree_for(self, search: Search) -> CellTree | None:
        """Return the tree with cells that hold a single ``unlike`` value marked, so queries with that value skip them."""
        if self.tree is None or search.unlike is None:
            return self.tree
        value_ranges = self.points.groupBy("cell").agg(
            F.min(search.unlike).alias("low"), F.max(search.unlike).alias("high")
        )
        uniform_cells = value_ranges.where("low = high").toArrow()
        sides = np.full(self.tree.n_cells, MIXED)
        sides[uniform_cells["cell"].to_numpy()] = uniform_cells["low"].to_numpy()
        return self.tree.with_sides(sides) if len(uniform_cells) else self.tree

    def _meet(
        self,
        probes: DataFrame,
        probe_counts: np.ndarray,
        func: CogroupFunction,
        schema: StructType | str,
        whole_cell: bool,
    ) -> DataFrame:
        """Cogroup ``probes`` with the points of each cell and apply ``func``. ``probe_counts`` is the count per cell.

        Unless ``whole_cell`` is set, a probe of an oversized cell is sent to only one of its shards.
        """
        cores = probes.sparkSession.sparkContext.defaultParallelism
        salter = CellSalter(probe_counts, self.cell_sizes, self.sizes.max_rows, cores)
        salt_probes = salter.to_every_shard if whole_cell else salter.to_one_shard
        points = (
            self.points
            if probe_counts.all()
            else self.points.where(cell_filter_sql(np.flatnonzero(probe_counts)))
        )
        return apply_cogrouped(
            salt_probes(probes, "visit"),
            salter.to_every_lane(points, "cell"),
            ["task"],
            lambda queries, points: func(queries, points) if len(points) else None,
            schema,
        )


def build_cell_tree(points: DataFrame, n_points: int, sizes: TaskSizes) -> CellTree:
    """Build a tree of cells with roughly equal point counts from a sample of bounded size."""
    n_cells = min(ceil(n_points / sizes.points_per_cell), MAX_CELLS)
    fraction = min(1.0, min(n_cells * SAMPLE_PER_CELL, MAX_SAMPLE) / n_points)
    return CellTree.grow(
        to_matrix(points.select("position").sample(fraction, seed=0).toArrow()[0]),
        n_cells,
    )


def home_cell(tree: CellTree, side: str | None = None) -> Column:
    """Return the cell ID for each row's ``position``; see ``CellTree.home``."""

    @F.arrow_udf("int")
    def assign_cell(position: pa.Array, sides: pa.Array) -> pa.Array:
        return pa.array(tree.home(to_matrix(position), sides.to_numpy()))

    return assign_cell("position", F.col(side) if side else F.lit(0))


def cell_filter_sql(cells: np.ndarray) -> str:
    """Return a predicate on ``cell`` that Spark can push down to the scan."""
    return f"cell IN ({', '.join(map(str, cells))})" if len(cells) else "false"


def limit_duplicates(
    rows: DataFrame, key: Sequence[str], n_copies: int, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first ``n_copies`` rows by key for each ``position`` and ``within``, numbered from 1 in ``copy``.

    Later duplicates can never be among a query's ``n_copies`` nearest points. Spark drops them before the shuffle.
    """
    # Leading with the hash leaves the groups unchanged and lets the sort skip nearly all array comparisons.
    copy_number = F.row_number().over(
        Window.partitionBy(F.hash("position"), "position", *within).orderBy(*key)
    )
    return rows.withColumn("copy", copy_number).where(F.col("copy") <= n_copies)


@dataclass(frozen=True, kw_only=True)
class _NearestNeighbourSearch(Search):
    columns: list[str]
    carry: list[str]

    def answer(self, queries: pa.Table, points: pa.Table, pairs: Pairs) -> pa.Table:
        fields = {
            "distance": pairs.distance,
            **{name: points[name].take(pairs.point) for name in self.carry},
        }
        matches = pa.table({"query": pairs.query, **fields})
        matches = matches.sort_by(
            [(name, "ascending") for name in matches.column_names]
        )
        counts = np.bincount(pairs.query, minlength=len(queries))
        rank = np.arange(len(matches)) - np.repeat(np.cumsum(counts) - counts, counts)
        matches = matches.filter(rank < self.k)
        structs = pa.StructArray.from_arrays(
            [matches[name].combine_chunks() for name in fields], list(fields)
        )
        neighbour_lists = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(np.minimum(counts, self.k))], structs
        )
        return queries.select(self.columns).append_column("neighbours", neighbour_lists)


@dataclass(frozen=True, kw_only=True)
class _DistanceSearch(Search):
    columns: list[str]

    def answer(self, queries: pa.Table, points: pa.Table, pairs: Pairs) -> pa.Table:
        knn_distances = from_matrix(pairs.smallest(len(queries), self.k))
        return queries.select(self.columns).append_column("neighbours", knn_distances)


def _cells_in_radius(tree: CellTree) -> Column:
    @F.arrow_udf("array<int>")
    def find_cells(position: pa.Array, radius: pa.Array) -> pa.Array:
        rows, cells = tree.within(to_matrix(position), radius.to_numpy())
        offsets = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(position)))]
        return pa.ListArray.from_arrays(offsets, cells[np.argsort(rows, kind="stable")])

    return find_cells("position", "radius")
