"""Resample laps by distance driven, so that drivers can be compared at the same track positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, LAP_BOUNDS, LAP_KEY
from lapflow.functions.arrays import make_struct, array_cumsum
from lapflow.functions.geometry import distance
from lapflow.functions.numeric import nan_to_null
from lapflow.operators.samples import lap_pieces, piece_boundaries, with_piece_samples

TRACK_POINTS = 100
MAX_PAUSE_SECONDS = 2.0
TRACK_CHANNELS = ("x_m", "y_m", "speed", "throttle", "brake")
READINGS = {
    "speed": lambda sample: sample.speed,
    "throttle": lambda sample: sample.throttle,
    "braking_pct": lambda sample: sample.brake.cast("int") * 100,
    "elapsed_ms": lambda sample: _micros_between(
        F.col("bounds.lap_start"), sample.sample_ts
    )
    / 1000,
}


def resample_by_distance(
    laps: DataFrame,
    telemetry: DataFrame,
    n_points: int = TRACK_POINTS,
    max_pause_seconds: float = MAX_PAUSE_SECONDS,
) -> DataFrame:
    """Interpolate the ``READINGS`` at the midpoints of ``n_points`` equal-length segments of each lap.

    Returns one row per lap and one-based ``point``. Distance is the sum of straight-line steps between samples that
    have a position. Each reading is interpolated between the first sample at or beyond the point and the previous
    sample, and is null if either value is null. A lap is dropped if the car never moved, or if its position data has
    a gap longer than ``max_pause_seconds``, including at the start or end of the lap.
    """
    positioned = telemetry.filter(
        nan_to_null("x").isNotNull() & nan_to_null("y").isNotNull()
    )
    pieces = lap_pieces(
        laps.withColumn("bounds", F.struct(*LAP_BOUNDS)), positioned, TRACK_CHANNELS
    )
    valid_pieces = _with_cumulative_distance(pieces).filter(
        (F.col("lap_m") > 0) & (F.col("pause") <= max_pause_seconds * 1_000_000)
    )
    piece = F.col("piece")
    cumulative_m = F.col("reached")

    def count_points_up_to(metres: Column) -> Column:
        return F.floor(metres * n_points / F.col("lap_m") + 0.5).cast("int")

    def get_step_points(to_m: Column, i: Column) -> Column:
        from_m = F.coalesce(F.get(cumulative_m, i - 1), "before_m", F.lit(0.0))
        prev_sample = F.coalesce(
            F.get(piece, i - 1), F.try_element_at("before", F.lit(-1))
        )

        def build_point(point: Column) -> Column:
            fraction = ((point - 0.5) * F.col("lap_m") / n_points - from_m) / (
                to_m - from_m
            )
            return make_struct(
                point=point, share=fraction, earlier=prev_sample, later=piece[i]
            )

        first = count_points_up_to(from_m) + 1
        last = count_points_up_to(to_m)
        return F.when(
            first <= last, F.transform(F.sequence(first, last), build_point)
        ).otherwise(F.array())

    distances = F.transform(
        array_cumsum(_step_distances(piece)), lambda metres: F.col("start_m") + metres
    )
    traces = with_piece_samples(valid_pieces, positioned, TRACK_CHANNELS).select(
        "*", F.explode(F.array(distances)).alias("reached")
    )
    points = traces.select(
        *LAP_KEY,
        "bounds",
        F.inline(F.flatten(F.transform(cumulative_m, get_step_points))),
    )
    endpoints = {
        name: (extract(F.col("earlier")), extract(F.col("later")))
        for name, extract in READINGS.items()
    }
    return points.select(
        *LAP_KEY,
        "point",
        *((a + (b - a) * F.col("share")).alias(n) for n, (a, b) in endpoints.items()),
    )


def driver_traces(points: DataFrame) -> DataFrame:
    """Aggregate ``n_laps`` and the mean readings per race, driver and point.

    ``delta_ms`` is the driver's mean elapsed time minus the mean over all laps of the race at that point.
    """
    means = points.groupBy(*CAR_KEY, "point").agg(
        F.count("*").alias("n_laps"), *(F.avg(n).alias(n) for n in READINGS)
    )
    window = Window.partitionBy("race_id", "point")
    race_mean_ms = F.sum(F.col("elapsed_ms") * F.col("n_laps")).over(window) / F.sum(
        "n_laps"
    ).over(window)
    return means.withColumn("delta_ms", F.col("elapsed_ms") - race_mean_ms)


def _with_cumulative_distance(pieces: DataFrame) -> DataFrame:
    """Return ``piece_boundaries`` with the lap's length, its longest ``pause`` and cumulative distances.

    ``start_m`` is the distance at the piece's first sample, and ``before_m`` the distance at the previous sample.
    """
    piece = F.col("piece")
    first = F.col("head")[0]
    last = F.element_at("tail", -1)
    pauses = F.transform(
        piece,
        lambda sample, i: _micros_between(
            F.get(piece, i - 1).sample_ts, sample.sample_ts
        ),
    )
    piece_stats = {
        "own_m": F.aggregate(
            _step_distances(piece), F.lit(0.0), lambda acc, x: acc + x
        ),
        "pause": F.array_max(pauses),
    }

    lap_window = Window.partitionBy(*LAP_KEY)
    prev_sample = F.try_element_at("before", F.lit(-1))
    ordered_window = lap_window.orderBy("slot")
    leading_pause = _micros_between(
        F.coalesce(prev_sample.sample_ts, "bounds.lap_start"), first.sample_ts
    )
    trailing_pause = F.when(
        F.size("after") == 0, _micros_between(last.sample_ts, F.col("bounds.lap_end"))
    )
    end_m = F.col("start_m") + F.col("own_m")
    return (
        piece_boundaries(pieces.withColumns(piece_stats))
        .withColumn(
            "gained_m",
            F.coalesce(
                F.lag("own_m").over(ordered_window) + distance(first, prev_sample),
                F.lit(0.0),
            ),
        )
        .withColumn("start_m", F.sum("gained_m").over(ordered_window))
        .withColumns(
            {
                "before_m": F.lag(end_m).over(ordered_window),
                "lap_m": F.max(end_m).over(lap_window),
                "pause": F.max(F.greatest("pause", leading_pause, trailing_pause)).over(
                    lap_window
                ),
            }
        )
    )


def _step_distances(piece: Column) -> Column:
    return F.transform(
        piece,
        lambda sample, i: F.coalesce(distance(sample, F.get(piece, i - 1)), F.lit(0.0)),
    )


def _micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
