"""Non-linear 2D embedding that preserves local neighbourhoods: UMAP (McInnes, Healy and Melville, 2018).

Each point is attracted to its nearest neighbours and repelled by negative samples drawn from the whole table.
An epoch looks up the current coordinates of both, sums the forces and updates all points at once.

Point pairs are never shuffled. Points are stored in blocks with their adjacency lists, and each block receives only
the coordinates it references, deduplicated across its points.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.defaults import SEED
from lapflow.ml.neighbours import PointIndex, TaskSizes, limit_duplicates
from lapflow.ml.tasks import apply_cogrouped, to_matrix
from lapflow.operators.joins import join_summary
from lapflow.operators.ranking import rank_globally
from lapflow.runtime import scratch_path, spool
from lapflow.sources.buckets import BucketSpec

# Similarity at layout distance d is 1 / (1 + A * d ** (2 * B)). These values correspond to UMAP's min_dist = 0.1.
CURVE_A, CURVE_B = 1.577, 0.895
REPULSION_RATIO = 2.5
# Added to the squared distance so that a very close negative sample cannot cause an extreme repulsive force.
SOFTENING = 0.1
MOMENTUM = 0.7
# Start with a wide layout so that neighbourhoods can form before they interfere with each other.
INITIAL_SPREAD = 0.4
# Forces are summed in fixed point with this resolution, so the result does not depend on summation order.
FORCE_UNIT = 2.0**-40
# A task holds one block in memory, at about 2 kB per point.
MIN_BLOCK_POINTS = 4_000
MAX_BLOCK_POINTS = 200_000


@dataclass(frozen=True)
class LayoutParams:
    """UMAP parameters: neighbours per point, negative samples per point and epoch (``pushers``), epochs and seed."""

    neighbours: int = 15
    pushers: int = 30
    epochs: int = 30
    seed: int = SEED


def with_layout(
    rows: DataFrame,
    key: Sequence[str],
    params: LayoutParams = LayoutParams(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Add ``layout_x`` and ``layout_y`` to points with a unique ``key``. Duplicate points get the same coordinates.

    ``position`` should hold the scores on all principal components; the layout is initialised from the first two.
    The result does not depend on how the work is partitioned into tasks.
    """
    # Round the input because the optimisation amplifies even floating-point differences due to summation order.
    rows = rows.withColumn(
        "position", F.transform("position", lambda score: F.round(score, 8))
    )
    vertices, n_points = rank_globally(
        limit_duplicates(rows.select(*key, "position"), key, 1), key
    )
    vertices = vertices.selectExpr("rank AS point", "position")
    adjacency = _bucket_adjacency_lists(
        vertices,
        _attraction_edges(PointIndex.build(vertices, sizes), params.neighbours),
        n_points,
    )

    spread = INITIAL_SPREAD * sqrt(n_points)
    init_exprs = (
        f"coalesce(get(position, {axis}), 0) * {spread}D AS {name}"
        for axis, name in enumerate("xy")
    )
    coords = vertices.selectExpr("point", *init_exprs, "0D AS step_x", "0D AS step_y")
    for epoch in range(params.epochs):
        coords = spool(_run_epoch(coords, adjacency, n_points, epoch, params))
    layout = vertices.join(coords, "point").selectExpr(
        "position", "x AS layout_x", "y AS layout_y"
    )
    return join_summary(rows, layout, "position").select(
        *rows.columns, "layout_x", "layout_y"
    )


def _run_epoch(
    coords: DataFrame,
    adjacency: DataFrame,
    n_points: int,
    epoch: int,
    params: LayoutParams,
) -> DataFrame:
    """Run one epoch. Each point's net force is divided by its total attraction coefficient to prevent overshooting."""
    negative_samples = f"transform(sequence(1, {params.pushers}), n -> pmod(xxhash64({params.seed}, {epoch}, point, n), {n_points}))"
    with_coords = _with_coordinates(
        adjacency.withColumn("others", F.concat("others", F.expr(negative_samples))),
        coords,
    )
    pairs = with_coords.selectExpr(
        "point", "x", "y", "inline(arrays_zip(chance, other_x, other_y))"
    )

    sq_distance = "(pow(x - other_x, 2) + pow(y - other_y, 2) + 1e-12)"
    similarity = f"(1 / (1 + {CURVE_A}D * pow({sq_distance}, {CURVE_B}D)))"
    attraction = f"chance * (1 - {similarity}) / {sq_distance}"
    repulsion = f"if(chance IS NULL, {similarity} / ({sq_distance} + {SOFTENING}D), 0)"

    def sum_sql(term: str) -> str:
        return f"(sum(bigint({term} / {FORCE_UNIT!r})) * {FORCE_UNIT!r})"

    def target_step_sql(axis: str) -> str:
        delta = f"({axis} - other_{axis})"
        repulsive_force = f"{sum_sql(f'{repulsion} * {delta}')} * {sum_sql('chance')} * {REPULSION_RATIO / params.pushers}D"
        return f"coalesce(try_divide({repulsive_force} - {sum_sql(f'{attraction} * {delta}')}, {sum_sql(attraction)}), 0) AS ideal_{axis}"

    learning_rate = 1 - epoch / params.epochs
    forces = (
        pairs.groupBy("point")
        .agg(*(F.expr(target_step_sql(axis)) for axis in "xy"))
        .join(coords, "point")
    )
    steps = {
        f"step_{axis}": MOMENTUM * F.col(f"step_{axis}")
        + learning_rate * F.col(f"ideal_{axis}")
        for axis in "xy"
    }
    return forces.withColumns(steps).selectExpr(
        "point", "x + step_x AS x", "y + step_y AS y", *steps
    )


def _bucket_adjacency_lists(
    vertices: DataFrame, edges: DataFrame, n_points: int
) -> DataFrame:
    """Write and read back each point's neighbours (``others``) and edge weights (``chance``), bucketed by ``block``."""
    spark = vertices.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_points // MIN_BLOCK_POINTS
    )
    n_blocks = max(1, parallelism, ceil(n_points / MAX_BLOCK_POINTS))
    edge_lists = edges.groupBy("point").agg(
        F.collect_list(F.struct("other", "chance")).alias("pulls")
    )
    array_exprs = (
        "coalesce(pulls.other, array()) AS others",
        "coalesce(pulls.chance, array()) AS chance",
    )
    adjacency = vertices.join(edge_lists, "point", "left").selectExpr(
        f"point % {n_blocks} AS block", "point", *array_exprs
    )
    # Blocks are hashed to buckets. Extra buckets reduce collisions, so fewer blocks share a task.
    bucket_spec = BucketSpec(3 * n_blocks - 2, ["block"], ["point"])
    path = scratch_path(spark, "pulls")
    bucket_spec.write(adjacency, path)
    return bucket_spec.read(spark, path, adjacency.schema)


def _with_coordinates(points: DataFrame, coords: DataFrame) -> DataFrame:
    """Add each point's ``x`` and ``y``, and replace ``others`` with the arrays ``other_x`` and ``other_y``."""

    def look_up_coords(block: pa.Table, lookup: pa.Table) -> pa.Table:
        lookup_ids = lookup["point"].combine_chunks()
        others = block["others"].combine_chunks()
        point_indices, other_indices = (
            pc.index_in(ids, lookup_ids) for ids in (block["point"], others.flatten())
        )
        result = {"point": block["point"], "chance": block["chance"]}
        offsets = np.r_[0, np.cumsum(others.value_lengths())]
        for axis in "xy":
            result[axis] = lookup[axis].take(point_indices)
            result[f"other_{axis}"] = pa.ListArray.from_arrays(
                offsets, lookup[axis].combine_chunks().take(other_indices)
            )
        return pa.table(result)

    required_ids = points.selectExpr(
        "block", "explode(array_append(others, point)) AS other"
    )
    bitmaps = required_ids.groupBy("block", F.expr("other >> 6 AS page")).agg(
        F.expr("bit_or(1L << int(other & 63)) AS asked")
    )
    block_coords = (
        coords.withColumn("page", F.expr("point >> 6"))
        .join(bitmaps, "page")
        .filter("getbit(asked, point & 63) = 1")
    )
    schema = "point bigint, x double, y double, chance array<double>, other_x array<double>, other_y array<double>"
    return apply_cogrouped(
        points,
        block_coords.select("block", "point", "x", "y"),
        ["block"],
        look_up_coords,
        schema,
    )


def _attraction_edges(index: PointIndex, n_neighbours: int) -> DataFrame:
    """Return the symmetrised kNN graph. An edge's ``chance`` is the fuzzy union of its two membership strengths."""
    knn = index.nearest(index.points, ["point"], n_neighbours + 1, carry=["point"])
    without_self = knn.selectExpr(
        "point", "filter(neighbours, other -> other.point != point) AS others"
    )
    neighbour_lists = without_self.filter("size(others) > 0").selectExpr(
        "point", "others.point AS other", "others.distance"
    )
    return (
        neighbour_lists.mapInArrow(
            _membership_strengths, "point bigint, other bigint, chance double"
        )
        .selectExpr("stack(2, point, other, other, point) AS (point, other)", "chance")
        .groupBy("point", "other")
        .agg((1 - F.product(1 - F.col("chance"))).alias("chance"))
    )


def _membership_strengths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute membership strengths that decay from 1 at the nearest neighbour and sum to log2(k) over k neighbours."""
    for batch in batches:
        distance = to_matrix(batch["distance"])
        excess_distance = distance - distance[:, :1]
        low = np.full((len(batch), 1), -30.0)
        high = np.full((len(batch), 1), 30.0)
        for _ in range(25):
            log_rate = (low + high) / 2
            strength = np.exp(-excess_distance * np.exp(log_rate))
            exceeds_target = strength.sum(axis=1, keepdims=True) > np.log2(
                distance.shape[1] + 1
            )
            low = np.where(exceeds_target, log_rate, low)
            high = np.where(exceeds_target, high, log_rate)
        point_ids = np.repeat(batch["point"], distance.shape[1])
        yield pa.record_batch(
            {
                "point": point_ids,
                "other": batch["other"].flatten(),
                "chance": strength.ravel(),
            }
        )
