"""Salt skewed cells so that the queries and points of each cell are colocated in tasks of bounded size.

A cell's queries are salted into buckets called lanes, and its points into buckets called shards. Each (lane, shard)
pair is processed by a separate task, whose ID is ``first + lane * shards + shard``.
"""

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.functions.arrays import array_literal, expand_struct

MIN_QUERIES_PER_TASK = 1000


class CellSalter:
    """Split cells into tasks based on their query and point counts.

    Each method adds a ``task`` column to rows that have a cell ID and repartitions to one partition per task.
    """

    def __init__(
        self, n_queries: np.ndarray, n_points: np.ndarray, max_rows: int, cores: int
    ):
        lane_size = min(
            max(ceil(n_queries.sum() / cores), MIN_QUERIES_PER_TASK), max_rows
        )
        lanes = np.ceil(n_queries / lane_size).astype(int)
        shards = np.ceil(n_points / max_rows).astype(int)
        n_tasks = lanes * shards
        cell_layouts = np.column_stack(
            [np.cumsum(n_tasks) - n_tasks, lanes, shards]
        ).tolist()
        self._n_tasks = max(1, int(n_tasks.sum()))
        self._layout = array_literal(
            [
                dict(zip(("first", "lanes", "shards"), layout))
                for layout in cell_layouts
            ],
            "array<struct<first: int, lanes: int, shards: int>>",
        )

    def to_one_shard(self, queries: DataFrame, cell_col: str) -> DataFrame:
        return self._placed(
            queries, cell_col, "array(first + int(pmod(salt, lanes * shards)))"
        )

    def to_every_shard(self, queries: DataFrame, cell_col: str) -> DataFrame:
        tasks_expr = "transform(sequence(0, shards - 1), shard -> first + int(pmod(salt, lanes)) * shards + shard)"
        return self._placed(queries, cell_col, tasks_expr)

    def to_every_lane(self, points: DataFrame, cell_col: str) -> DataFrame:
        tasks_expr = "transform(sequence(0, lanes - 1), lane -> first + lane * shards + int(pmod(salt, shards)))"
        return self._placed(points, cell_col, tasks_expr)

    def _placed(self, df: DataFrame, cell_col: str, tasks_expr: str) -> DataFrame:
        # Hash the row's values for a deterministic salt, so task retries send each row to the same partition.
        salt = F.xxhash64(
            *(name for name, dtype in df.dtypes if "map<" not in dtype)
        ).alias("salt")
        return (
            df.select("*", salt, expand_struct(self._layout[F.col(cell_col)]))
            .filter("lanes * shards > 0")
            .selectExpr("*", f"explode({tasks_expr}) AS task")
            .drop("salt", "first", "lanes", "shards")
            .repartitionById(self._n_tasks, "task")
        )


def count_rows_per_cell(df: DataFrame, cell_col: str, n_cells: int) -> np.ndarray:
    """Return an array of row counts indexed by the cell ID in ``cell_col``."""
    counts_table = df.groupBy(cell_col).count().toArrow()
    counts = np.zeros(n_cells, dtype=np.int64)
    counts[counts_table[cell_col].to_numpy()] = counts_table["count"].to_numpy()
    return counts
