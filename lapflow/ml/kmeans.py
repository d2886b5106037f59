"""Multi-start k-means in which all starts share each pass over the data.

Each start is initialised on the full dataset with k-means++ (Arthur and Vassilvitskii, 2007) and runs full-batch Lloyd
iterations until it converges. One pass updates all active starts, so twenty starts need as many passes as one.
A centre that keeps its direction overshoots the cluster mean (over-relaxation), which roughly halves the number of
passes when clusters overlap. A pass reads only the points near a cluster boundary; see ``lapflow.ml.cell_sums``.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.defaults import SEED, STUDY_KMEANS_CLUSTERS, STUDY_KMEANS_N_INIT
from lapflow.errors import InsufficientDataError
from lapflow.functions.arrays import array_literal
from lapflow.ml.cell_sums import CellSums
from lapflow.ml.neighbours import TaskSizes
from lapflow.ml.tasks import to_transposed_matrix
from lapflow.runtime import spool

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
# A start has converged when every centre is within this distance of its cluster mean, in standardised units.
TOLERANCE = 0.005
# Over-relaxation factor, as a multiple of the distance to the cluster mean. Any factor below 2 still lowers the cost.
LONG_STRIDE = 1.9
# Smaller cells leave fewer points in the cells that cross a cluster boundary.
FINE_CELLS = TaskSizes(points_per_cell=256)


@dataclass(frozen=True)
class Centres:
    """Fitted centres, in the order of their clusters' smallest keys, and how many starts did not converge."""

    positions: list[list[float]]
    n_unconverged: int = 0

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        key: Sequence[str],
        k: int = STUDY_KMEANS_CLUSTERS,
        starts: int = STUDY_KMEANS_N_INIT,
        seed: int = SEED,
        max_steps: int = MAX_ITERATIONS,
        sizes: TaskSizes = FINE_CELLS,
    ) -> "Centres":
        """Fit to standardised points with a unique ``key``, keeping the start with the lowest sum of squared distances.

        Starts that have not converged after ``max_steps`` remain candidates, and are counted and logged.
        """
        points = spool(points.select(*key, "position"))
        centres = _init_centres(points, key, k, starts, seed)
        costs = np.full(starts, np.inf)
        active = np.arange(starts)
        cell_sums = CellSums.build(points, key, centres.shape[2], sizes)
        prev_shifts = np.zeros_like(centres)
        for _ in range(max_steps):
            cluster_sizes, means, cost = _assign_to_centres(cell_sums, centres[active])
            costs[active] = np.where(cluster_sizes.all(axis=1), cost, np.inf)
            shifts = means - centres[active]
            is_unconverged = np.linalg.norm(shifts, axis=2).max(axis=1) > TOLERANCE
            active = active[is_unconverged]
            shifts = shifts[is_unconverged]
            same_direction = (shifts * prev_shifts[active]).sum(
                axis=2, keepdims=True
            ) > 0
            centres[active] += np.where(same_direction, LONG_STRIDE, 1) * shifts
            prev_shifts[active] = shifts
            if len(active) == 0:
                break
        else:
            log.warning(
                "%d of %d k-means starts did not converge in %d steps",
                len(active),
                starts,
                max_steps,
            )
        best_start = costs.argmin()
        labelled = cls(centres[best_start].tolist()).label(points)
        min_keys = (
            labelled.groupBy("cluster")
            .agg(F.min(F.struct(*key)).alias("first"))
            .take(k)
        )
        order = [row.cluster for row in sorted(min_keys, key=lambda row: row.first)]
        return cls(centres[best_start][order].tolist(), len(active))

    def label(self, points: DataFrame, name: str = "cluster") -> DataFrame:
        """Add the index of the nearest centre and its coordinates as ``centre``. Ties go to the lowest index."""
        # Unrolled expressions use codegen, whereas a lambda over the centres would be interpreted for every point.
        sq_distances = f"array({', '.join(map(_squared_distance_sql, self.positions))})"
        cluster_id = F.expr(
            f"coalesce(int(array_position({sq_distances}, array_min({sq_distances}))) - 1, 0)"
        )
        centre = array_literal(self.positions, "array<array<double>>")[cluster_id]
        return points.select("*", cluster_id.alias(name), centre.alias("centre"))


def _squared_distance_sql(centre: list[float]) -> str:
    diffs = (
        f"(get(position, {axis}) - double('{value}'))"
        for axis, value in enumerate(centre)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _init_centres(
    points: DataFrame, key: Sequence[str], k: int, starts: int, seed: int
) -> np.ndarray:
    """Return the k-means++ initial centres. Each pass samples one centre per start, weighted by squared distance.

    Weighted sampling selects the point with the highest priority: its weight divided by an exponential variate.
    The variates are derived from key hashes, so the sample does not depend on how the table is partitioned.
    """
    rng = np.random.default_rng(seed)
    centres = [[] for _ in range(starts)]
    hashed_points = points.select(
        "position", F.xxhash64(F.lit(seed), *key).alias("lot")
    )

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords, hashes, samples = (
                to_transposed_matrix(batch["position"]),
                batch["lot"].to_numpy().view(np.uint64),
                [],
            )
            for start, (chosen, multiplier) in enumerate(
                zip(centres, hash_multipliers)
            ):
                weights = np.min(
                    [((coords - np.c_[centre]) ** 2).sum(axis=0) for centre in chosen]
                    or [1.0],
                    axis=0,
                )
                priority = weights / -np.log(
                    (((hashes * multiplier) >> np.uint64(12)) + 0.5) / 2**52
                )
                samples.append(
                    {
                        "start": start,
                        "speed": priority.max(),
                        "position": coords[:, priority.argmax()],
                    }
                )
            yield pa.RecordBatch.from_pylist(samples)

    for n_chosen in range(k):
        hash_multipliers = rng.integers(
            1 << 64, size=starts, dtype=np.uint64
        ) | np.uint64(1)
        candidates = hashed_points.mapInArrow(
            sample_candidates, "start bigint, speed double, position array<double>"
        ).filter("speed > 0")
        new_centres = (
            candidates.groupBy("start").agg(F.max_by("position", "speed")).collect()
        )
        if not new_centres:
            raise InsufficientDataError(
                f"{k} clusters need {k} distinct points, but there are only {n_chosen}"
            )
        for start, position in new_centres:
            centres[start].append(position)
    return np.array(centres)


def _assign_to_centres(
    cell_sums: CellSums, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cluster sizes, cluster means and total cost for each set of centres."""
    sq_sums, counts, sums = np.split(cell_sums.member_totals(centres), [1, 2], axis=2)
    costs = sq_sums.sum(axis=(1, 2)) + (centres * (counts * centres - 2 * sums)).sum(
        axis=(1, 2)
    )
    # Round to float32 so that costs differing only by summation order tie, keeping the best start deterministic.
    return (
        counts[..., 0],
        np.divide(sums, counts, out=centres.copy(), where=counts > 0),
        costs.astype(np.float32),
    )
