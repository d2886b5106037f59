"""Assign points to their nearest centres without scanning most of them (Kanungo et al., 2002).

Points are stored sorted by small spatial cells, each with precomputed sums and a bounding box. If the same centre
is nearest at every corner of the box, the cell's sums are assigned to it without reading the points. Only cells on
a border between centres are scanned, and only for the affected centre sets. The totals match those of a full scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.ml.neighbours import TaskSizes, build_cell_tree, home_cell, cell_filter_sql
from lapflow.ml.tasks import from_matrix, to_transposed_matrix, to_matrix
from lapflow.runtime import spool

BORDER = -1
# Relative tolerance: a cell is a border cell unless its nearest centre leads by this fraction of the squared terms.
SAFE_MARGIN = 1e-9
POINTS_PER_FILE = 1 << 22
# Partial totals are collected directly for up to this many files. Above that, they are first summed with a shuffle.
MAX_COLLECTED_FILES = 1024


@dataclass(frozen=True)
class CellSums:
    """``points`` with their ``cell``, plus the bounding box and ``totals`` of each of the ``cells``.

    Totals consist of the sum of squared norms, the point count and the sum of each coordinate.
    """

    points: DataFrame
    n_files: int
    cells: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    totals: np.ndarray

    @classmethod
    def build(
        cls, points: DataFrame, key_cols: Sequence[str], n_dims: int, sizes: TaskSizes
    ) -> "CellSums":
        """Aggregate materialized points, unique on ``key_cols``, by cell. Input that fits one task is a single cell."""
        n_points, n_files = points.count(), 1
        if n_points <= sizes.max_rows:
            points = spool(
                points.select("position", F.lit(0).alias("cell")).coalesce(1)
            )
        else:
            n_files = max(
                points.sparkSession.sparkContext.defaultParallelism,
                ceil(n_points / POINTS_PER_FILE),
            )
            points = points.withColumn(
                "cell", home_cell(build_cell_tree(points, n_points, sizes))
            )
            # Partition by the key too, so that a cell skewed by many identical points is spread over several files.
            sorted_points = points.repartitionByRange(
                n_files, "cell", *key_cols
            ).sortWithinPartitions("cell")
            points = spool(sorted_points.select("position", "cell"))
        coords = [F.col("position")[dim] for dim in range(n_dims)]
        terms = [sum(coord * coord for coord in coords), F.lit(1.0), *coords]
        agg_exprs = (
            F.array(*map(F.min, coords)),
            F.array(*map(F.max, coords)),
            F.array(*map(F.sum, terms)),
        )
        cells, *matrices = (
            points.groupBy("cell").agg(*agg_exprs).toArrow().sort_by("cell").columns
        )
        return cls(points, n_files, cells.to_numpy(), *map(to_matrix, matrices))

    def owners(self, centres: np.ndarray) -> np.ndarray:
        """Return, for each cell, the index of the centre nearest to its entire bounding box, or ``BORDER``."""
        midpoint = (self.lower + self.upper) / 2
        half_width = (self.upper - self.lower) / 2
        sq_dists = ((midpoint[:, None] - centres) ** 2).sum(axis=2)
        nearest = sq_dists.argmin(axis=1)
        # Upper bound on how much the squared-distance gap to another centre can shrink at a corner of the box.
        slack = 2 * (
            half_width[:, None] * np.abs(centres - centres[nearest, None])
        ).sum(axis=2)
        margin = SAFE_MARGIN * (
            sq_dists + (midpoint**2 + half_width**2).sum(axis=1, keepdims=True)
        )
        n_candidates = (
            sq_dists - sq_dists.min(axis=1, keepdims=True) <= slack + margin
        ).sum(axis=1)
        return np.where(n_candidates > 1, BORDER, nearest)

    def member_totals(self, centre_sets: np.ndarray) -> np.ndarray:
        """Compute per-cluster totals for several sets of centres in at most one pass over the data."""
        assignments = np.stack([self.owners(centres) for centres in centre_sets])
        totals = self._border_totals(centre_sets, assignments == BORDER)
        set_idx, cell_idx = np.nonzero(assignments != BORDER)
        np.add.at(
            totals, (set_idx, assignments[set_idx, cell_idx]), self.totals[cell_idx]
        )
        return totals

    def _border_totals(
        self, centre_sets: np.ndarray, on_border: np.ndarray
    ) -> np.ndarray:
        shape = (*centre_sets.shape[:2], self.totals.shape[1])
        needs_scan = on_border.any(axis=0)
        cells, on_border = self.cells[needs_scan], on_border[:, needs_scan]
        if len(cells) == 0:
            return np.zeros(shape)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape)
            for batch in batches:
                coords = to_transposed_matrix(batch["position"])
                cell_idx = np.searchsorted(cells, batch["cell"])
                terms = np.vstack(
                    [(coords**2).sum(axis=0), np.ones(len(batch)), coords]
                )
                for total, centres, mask in zip(totals, centre_sets, on_border):
                    total += _sum_by_nearest_centre(
                        terms if mask.all() else terms[:, mask[cell_idx]], centres
                    )
            yield pa.record_batch({"totals": from_matrix(totals.reshape(1, -1))})

        partial_totals = self.points.filter(cell_filter_sql(cells)).mapInArrow(
            sum_partition, "totals array<double>"
        )
        if self.n_files > MAX_COLLECTED_FILES:
            partial_totals = partial_totals.agg(
                vector_to_array(Summarizer.sum(array_to_vector(F.col("totals"))))
            )
        return np.sum(
            [totals for (totals,) in partial_totals.collect()], axis=0
        ).reshape(shape)


def _sum_by_nearest_centre(terms: np.ndarray, centres: np.ndarray) -> np.ndarray:
    nearest = (
        terms[1:].T @ np.vstack([(centres**2).sum(axis=1), -2 * centres.T])
    ).argmin(axis=1)
    return np.stack(
        [np.bincount(nearest, term, len(centres)) for term in terms], axis=1
    )
