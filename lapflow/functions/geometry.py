"""2D geometry on positions, represented as structs with the fields ``x_m`` and ``y_m``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapflow.functions.arrays import bind, bind_pair, make_struct, zip_with_previous
from lapflow.functions.numeric import nan_to_null

UNITS_PER_METRE = 10
# Added to the product of two step lengths to avoid 0 / 0; a stationary car gets a turn angle of 90 degrees.
STEP_EPSILON = 1e-8
SAMPLES_PER_SEGMENT = 7
# Prevents floating-point error from pruning a segment that ties for the nearest position.
ROUNDING_MARGIN = 1 + 1e-9


def to_metres(col_name: str) -> Column:
    """Convert a timing feed coordinate from tenths of a metre to metres."""
    return nan_to_null(col_name) / UNITS_PER_METRE


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions, or null if a coordinate is missing."""
    return _euclidean_norm(a.x_m - b.x_m, a.y_m - b.y_m)


def split_path_into_segments(path: Column) -> Column:
    """Split a path into short segments for ``find_nearest_index``.

    Each segment has its start index ``first``, its coordinates ``xs`` and ``ys``, the position of its middle sample,
    and the ``radius`` of a bounding circle centred on that position.
    """

    def build_segment(start_idx: Column, xs: Column, ys: Column) -> Column:
        x, y = (
            F.get(values, F.shiftright(F.array_size(values), 1)) for values in (xs, ys)
        )
        extents = (
            F.greatest(F.array_max(values) - mid, mid - F.array_min(values))
            for values, mid in ((xs, x), (ys, y))
        )
        return make_struct(
            first=start_idx,
            xs=xs,
            ys=ys,
            x_m=x,
            y_m=y,
            radius=_euclidean_norm(*extents),
        )

    def split_coordinates(xs: Column, ys: Column) -> Column:
        def slice_segment(start_idx: Column) -> Column:
            slices = (
                F.slice(values, start_idx + 1, SAMPLES_PER_SEGMENT)
                for values in (xs, ys)
            )
            return bind_pair(
                *slices,
                lambda segment_xs, segment_ys: build_segment(
                    start_idx, segment_xs, segment_ys
                )
            )

        last_idx = F.greatest(F.array_size(xs) - 1, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last_idx, F.lit(SAMPLES_PER_SEGMENT)), slice_segment
        )

    return bind_pair(path.x_m, path.y_m, split_coordinates)


def find_nearest_index(segments: Column, x_m: Column, y_m: Column) -> Column:
    """Return the index of the path position nearest to (``x_m``, ``y_m``), or null if the path has no positions.

    ``segments`` is the output of ``split_path_into_segments``. A segment is pruned if its bounding circle is further
    away than another segment's centre. Ties go to the lowest index.
    """

    def compute_distances(xs: Column, ys: Column) -> Column:
        return F.zip_with(xs, ys, lambda x, y: _euclidean_norm(x - x_m, y - y_m))

    def prune_segments(centre_distances: Column) -> Column:
        def filter_by_bound(upper_bound: Column) -> Column:
            def is_candidate(segment: Column, i: Column) -> Column:
                return ~(
                    centre_distances[i]
                    > (upper_bound + segment.radius) * ROUNDING_MARGIN
                ).eqNullSafe(True)

            return F.filter(segments, is_candidate)

        return bind(F.array_min(centre_distances), filter_by_bound)

    def search_candidates(candidates: Column) -> Column:
        def to_path_index(flat_idx: Column) -> Column:
            return (
                F.get(candidates, (flat_idx / SAMPLES_PER_SEGMENT).cast("int")).first
                + flat_idx % SAMPLES_PER_SEGMENT
            )

        distances = compute_distances(
            F.flatten(candidates.xs), F.flatten(candidates.ys)
        )
        return bind(
            bind(
                distances,
                lambda values: F.array_position(values, F.array_min(values)).cast("int")
                - 1,
            ),
            to_path_index,
        )

    return bind(
        bind(compute_distances(segments.x_m, segments.y_m), prune_segments),
        search_candidates,
    )


def turn_angles(path: Column) -> Column:
    """Return the unsigned angle in degrees between the last two steps at each position of a path.

    The angle is null at the first two positions and wherever any of the three positions has a missing coordinate.
    """

    def compute_angle(dot_product: Column, norm_product: Column) -> Column:
        cosine = dot_product / (norm_product + STEP_EPSILON)
        # greatest and least skip nulls, so check for a missing position first.
        return F.when(
            norm_product.isNotNull(),
            F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))),
        )

    def compute_step_angles(dxs: Column, dys: Column) -> Column:
        factors = (dxs, dys, F.zip_with(dxs, dys, _euclidean_norm))
        x_products, y_products, norm_products = (
            zip_with_previous(values, lambda curr, prev: prev * curr)
            for values in factors
        )
        return F.zip_with(
            F.zip_with(x_products, y_products, lambda x, y: x + y),
            norm_products,
            compute_angle,
        )

    deltas = (
        zip_with_previous(values, lambda curr, prev: curr - prev)
        for values in (path.x_m, path.y_m)
    )
    return bind_pair(*deltas, compute_step_angles)


def _euclidean_norm(x: Column, y: Column) -> Column:
    return F.sqrt(x**2 + y**2)
