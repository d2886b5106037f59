"""Silhouette scores with non-squared Euclidean distance, which MLlib's evaluator does not support.

A point's score is (b - a) / max(a, b), where a is its mean distance to the other points with the same label and b is
the smallest mean distance to the points of another label. Points in singleton clusters score 0.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapflow.functions.numeric import ratio_or_zero
from lapflow.ml.neighbours import PointIndex, Search, TaskSizes
from lapflow.ml.spatial import Pairs, closest_pairs, distances
from lapflow.ml.tasks import apply_cogrouped, from_matrix, to_matrix
from lapflow.operators.joins import join_summary
from lapflow.runtime import materialize

POINTS_PER_BLOCK = 8000
DISTANCES_PER_CHUNK = 30_000
# Width of a patch (a log-polar bin) as a fraction of its distance from the label's centroid.
PATCH_WIDTH = 0.1


def exact_silhouettes(
    points: DataFrame,
    group_col: str,
    label_col: str,
    key_col: str,
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return ``n_points``, ``n_labels`` and the exact mean ``silhouette``, computed independently for each group.

    The silhouette is null for groups with a single label. All pairwise distances within a group are computed, but
    never materialized as rows. Duplicate points within a label are collapsed into one weighted point, and each group
    is split into blocks in label order. Each pair of blocks is processed in one task, which emits only partial sums.
    For a single very large group, ``label_silhouettes`` is much cheaper.
    """
    by_position = points.groupBy(group_col, label_col, "position")
    weighted_points = materialize(
        by_position.agg(F.min(key_col).alias(key_col), F.count("*").alias("weight"))
    )
    label_window = Window.partitionBy(group_col).orderBy(label_col)
    label_stats = (
        weighted_points.groupBy(group_col, label_col)
        .agg(F.sum("weight").alias("size"), F.count("*").alias("n_sites"))
        .withColumns(
            {
                "side": F.row_number().over(label_window),
                "sites_before": F.sum("n_sites").over(label_window) - F.col("n_sites"),
                "last_block": F.floor(
                    (F.sum("n_sites").over(Window.partitionBy(group_col)) - 1)
                    / block_size
                ),
            }
        )
    )
    joined = join_summary(weighted_points, label_stats, [group_col, label_col])
    point_cols = (group_col, key_col, "side", "size", "weight")
    block_expr = f"(sites_before + pmod(xxhash64(position), n_sites)) div {block_size}"
    all_blocks_expr = "explode(sequence(0, last_block))"
    left_df = joined.selectExpr(
        *point_cols, "position", f"{block_expr} AS mine", f"{all_blocks_expr} AS theirs"
    )
    right_df = joined.selectExpr(
        *point_cols, "position", f"{all_blocks_expr} AS mine", f"{block_expr} AS theirs"
    )
    schema = (
        StructType([*left_df.select(*point_cols).schema])
        .add("towards", "integer")
        .add("mean", "double")
    )

    def compute_partial_means(left: pa.Table, right: pa.Table) -> pa.Table | None:
        if len(right) == 0:
            return None
        rows, labels, means = _partial_mean_distances(left, right)
        return (
            left.select(point_cols)
            .take(rows)
            .append_column("towards", [labels])
            .append_column("mean", [means])
        )

    same_label = F.col("towards") == F.col("side")
    n_labels = F.max("side").cast("long")
    score_sum = F.sum(
        F.when(F.col("size") > 1, _silhouette_score() * F.col("weight")).otherwise(0.0)
    )
    return (
        apply_cogrouped(
            left_df,
            right_df,
            [group_col, "mine", "theirs"],
            compute_partial_means,
            schema,
        )
        .repartition(group_col, key_col)
        .groupBy(*point_cols, "towards")
        .agg(F.sum("mean").alias("mean"))
        .groupBy(*point_cols)
        .agg(
            F.min(F.when(same_label, F.col("mean"))).alias("a"),
            F.min(F.when(~same_label, F.col("mean"))).alias("b"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("weight").alias("n_points"),
            n_labels.alias("n_labels"),
            F.when(n_labels > 1, score_sum / F.sum("weight")).alias("silhouette"),
        )
    )


def label_silhouettes(
    points: DataFrame, label_col: str, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Return ``n_points`` and the approximate mean ``silhouette`` for each integer label of a set of 2D points.

    The silhouette is null if there is only one label. Rather than sampling, this aggregates each label's points into
    patches: log-polar bins (rings and sectors) around its centroid. Each patch is narrow relative to any mean
    distance from it, so the approximation error is a few thousandths.
    """
    coords = points.selectExpr(
        f"bigint(`{label_col}`) AS side", "position[0] AS x", "position[1] AS y"
    )
    centroids = coords.groupBy("side").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy")
    )
    radial_bin = F.expr(f"floor(ln(hypot(x - cx, y - cy) + 1e-9) / {PATCH_WIDTH})")
    angular_bin = F.expr(f"floor(atan2(y - cy, x - cx) / {PATCH_WIDTH})")
    label_index = PointIndex.build(
        join_summary(coords, centroids, "side")
        .groupBy("side", "cx", "cy", radial_bin, angular_bin)
        .agg(F.array(F.avg("x"), F.avg("y"), F.count("*")).alias("patch"))
        .groupBy("side", F.array("cx", "cy").alias("position"))
        .agg(F.collect_list("patch").alias("patches")),
        sizes,
    )
    patch_schema = "side bigint, patch bigint, weight double, a double"
    patches = label_index.points.mapInArrow(
        _intra_cluster_distances, f"{patch_schema}, position array<double>"
    )
    n_points = F.sum("weight")
    mean_score = F.when(
        n_points > 1, F.sum(_silhouette_score() * F.col("weight")) / n_points
    ).otherwise(0.0)
    return (
        label_index.search(
            patches,
            _NearestLabelSearch(k=1, unlike="side"),
            f"{patch_schema}, b double",
        )
        .groupBy("side", "patch", "weight", "a")
        .agg(F.min("b").alias("b"))
        .groupBy(F.col("side").cast("int").alias(label_col))
        .agg(
            n_points.cast("long").alias("n_points"),
            F.when(F.count("b") > 0, mean_score).alias("silhouette"),
        )
    )


def overall_silhouette(label_scores: DataFrame) -> float | None:
    """Return the mean silhouette over all points, given the output of ``label_silhouettes``."""
    return label_scores.selectExpr(
        "sum(silhouette * n_points) / sum(n_points)"
    ).first()[0]


def _silhouette_score() -> Column:
    return ratio_or_zero(F.col("b") - F.col("a"), F.greatest("a", "b"))


def _iter_distance_chunks(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the pairwise distance matrix in chunks of rows."""
    b, chunk_size = np.asfortranarray(b), DISTANCES_PER_CHUNK // len(b) + 1
    for start in range(0, len(a), chunk_size):
        yield distances(a[start : start + chunk_size, None], b)


def _partial_mean_distances(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the contribution of ``right`` to the mean distance from each ``left`` row to each relevant label."""
    right = right.sort_by("side")
    labels, starts = np.unique(right["side"], return_index=True)
    weight = right["weight"].to_numpy().astype(float)
    size = right["size"].to_numpy()[starts]
    is_own = left["side"].to_numpy()[:, None] == labels
    chunks = _iter_distance_chunks(
        to_matrix(left["position"]), to_matrix(right["position"])
    )
    means = np.vstack(
        [np.add.reduceat(d * weight, starts, axis=1) for d in chunks]
    ) / np.maximum(size - is_own, 1)
    # Among the other labels fully contained in this block, only the nearest can determine a row's b.
    keep_mask = is_own | (np.add.reduceat(weight, starts) < size)
    keep_mask[
        np.arange(len(left)), np.where(keep_mask, np.inf, means).argmin(axis=1)
    ] = True
    rows, columns = np.nonzero(keep_mask)
    return rows, labels[columns], means[keep_mask]


def _weighted_distance_sums(positions: np.ndarray, patches: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            chunk @ patches[:, 2]
            for chunk in _iter_distance_chunks(positions, patches[:, :2])
        ]
    )


def _intra_cluster_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per patch with ``a``, the mean distance from its points to the others with the same label."""
    for batch in batches:
        for label, patch_list in zip(batch["side"].to_numpy(), batch["patches"]):
            patches = to_matrix(patch_list.values)
            positions, weight = patches[:, :2], patches[:, 2]
            a = _weighted_distance_sums(positions, patches) / max(weight.sum() - 1, 1)
            columns = [
                np.full(len(a), label),
                np.arange(len(a)),
                weight,
                a,
                from_matrix(positions),
            ]
            yield pa.record_batch(columns, ["side", "patch", "weight", "a", "position"])


class _NearestLabelSearch(Search):
    """Find ``b``, the mean distance to the nearest other label.

    The distance to a label's centroid is a lower bound on the mean distance to its points, which prunes most labels.
    """

    def pairs(self, queries: pa.Table, points: pa.Table) -> Pairs:
        positions = to_matrix(queries["position"])
        centroids = to_matrix(points["position"])
        sides = (queries["side"].to_numpy(), points["side"].to_numpy())

        def compute_means(k: int, radius: np.ndarray) -> Pairs:
            query_idx, point_idx, means = closest_pairs(
                positions, centroids, k, radius, sides=sides
            )
            label_order = np.argsort(point_idx)
            labels, starts = np.unique(point_idx[label_order], return_index=True)
            for label, rows in zip(labels, np.split(label_order, starts[1:])):
                patches = to_matrix(points["patches"][label].values)
                means[rows] = (
                    _weighted_distance_sums(positions[query_idx[rows]], patches)
                    / patches[:, 2].sum()
                )
            return Pairs(query_idx, point_idx, means)

        radii = queries["radius"].to_numpy()
        return compute_means(
            len(centroids) + 1,
            np.minimum(radii, self.radius(queries, compute_means(2, radii))),
        )

    def radius(self, queries: pa.Table, pairs: Pairs) -> np.ndarray:
        return pairs.smallest(len(queries), 1)[:, 0]

    def answer(self, queries: pa.Table, points: pa.Table, pairs: Pairs) -> pa.Table:
        b = self.radius(queries, pairs)
        return queries.append_column("b", pa.array(b, mask=np.isinf(b)))
