"""DataFrames of apexes, corner entries and braking points. See ``lapflow.functions.corners`` for definitions."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapflow.columns import LAP_KEY
from lapflow.defaults import MAX_BRAKING_M
from lapflow.functions import corners
from lapflow.functions.arrays import bind, make_struct, expand_struct
from lapflow.functions.corners import CORNER_CHANNELS, CornerConfig
from lapflow.functions.geometry import to_metres
from lapflow.functions.traces import CHUNK_COLUMNS
from lapflow.operators.joins import join_summary
from lapflow.operators.samples import (
    preceding_pieces_window,
    lap_pieces,
    piece_boundaries,
)

# Candidates are pre-aggregated in segments of 2 ** 8 slots, so even a years-long lap collects only a few thousand.
SEGMENT_BITS = 8


def with_markers(laps: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``markers``, an array of the circuit's corner positions in metres, or null if the race has none."""
    markers_by_race = (
        markers.select(
            "race_id",
            "corner_no",
            to_metres("x").alias("x_m"),
            to_metres("y").alias("y_m"),
        )
        .dropna()
        .groupBy("race_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("corner_no", "x_m", "y_m"))).alias(
                "markers"
            )
        )
    )
    return join_summary(laps, markers_by_race, "race_id", "left")


def corner_pieces(
    laps: DataFrame,
    telemetry: DataFrame,
    markers: DataFrame,
    channels: Sequence[str] = CORNER_CHANNELS,
) -> DataFrame:
    """Join each lap to ``markers`` and then to its telemetry pieces. This order avoids shuffling samples by race."""
    return lap_pieces(with_markers(laps, markers), telemetry, channels, every_lap=True)


def searched(pieces: DataFrame, rules: CornerConfig = CornerConfig()) -> DataFrame:
    """Detect corner candidates within each piece and apply ``piece_boundaries``. Requires a ``markers`` column."""
    return piece_boundaries(
        _apply_column_steps(pieces, _piece_steps(rules)).drop(
            "markers", "turn_ins", "not_slowing"
        )
    )


def merge_passes(
    df: DataFrame,
    lap_cols: Sequence[str],
    rules: CornerConfig,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of ``searched`` to one row per lap with ``lap_cols``, ``passes`` and summed ``totals``."""
    merged = _apply_column_steps(df, _boundary_steps(rules))
    for group_cols in ([*lap_cols, F.shiftright("slot", SEGMENT_BITS)], lap_cols):
        merged = merged.groupBy(*group_cols).agg(
            _nearest_passes(), *(F.sum(name).alias(name) for name in totals)
        )
    return merged.withColumn("passes", F.array_compact(F.coalesce("passes", F.array())))


def lap_passes(pieces: DataFrame, rules: CornerConfig = CornerConfig()) -> DataFrame:
    """Return one row per lap with its lap-level columns and ``passes``, which has one element per matched marker."""
    return merge_passes(
        searched(pieces, rules), pieces.drop(*CHUNK_COLUMNS, "markers").columns, rules
    )


def find_apexes(pieces: DataFrame) -> DataFrame:
    """Return the nearest sample for each lap and marker, with its distance from the marker, speed and throttle."""
    matches = corner_passes(pieces)
    return matches.select(
        *LAP_KEY,
        "corner_no",
        "apex.apex_idx",
        "distance_m",
        "apex.speed",
        "apex.throttle",
    )


def corner_passes(pieces: DataFrame, rules: CornerConfig = CornerConfig()) -> DataFrame:
    """Return ``distance_m`` and the ``apex`` and ``entry`` (including braking point) structs per lap and marker."""
    return lap_passes(pieces, rules).select(*LAP_KEY, F.inline("passes"))


def flag_corners(pieces: DataFrame, rules: CornerConfig = CornerConfig()) -> DataFrame:
    """Return ``speed``, ``is_apex`` and ``is_entry`` for each lap and sample."""
    speeds = F.when(F.coalesce("marker", F.lit(0)) == 0, F.col("speeds")).alias(
        "speeds"
    )
    annotated_pieces = (
        _apply_column_steps(
            searched(pieces.withColumn("speeds", F.col("piece.speed")), rules),
            _boundary_steps(rules),
        )
        .select(
            *LAP_KEY,
            "speeds",
            "start",
            F.posexplode_outer("passes").alias("marker", "candidate"),
        )
        .select(*LAP_KEY, "marker", "candidate", speeds, "start")
        .withColumn(
            "nearest", F.min("candidate").over(Window.partitionBy(*LAP_KEY, "marker"))
        )
        .withColumn(
            "passes", F.collect_set("nearest").over(Window.partitionBy(*LAP_KEY))
        )
        .selectExpr(
            *LAP_KEY,
            "start",
            "speeds",
            "passes.apex.apex_idx AS apexes",
            "passes.entry.entry_idx AS entries",
        )
    )
    return annotated_pieces.select(
        "*", F.posexplode("speeds").alias("place", "speed")
    ).selectExpr(
        *LAP_KEY,
        "start + place AS sample_idx",
        "speed",
        "array_contains(apexes, start + place) AS is_apex",
        "array_contains(entries, start + place) AS is_entry",
    )


def braking_points(
    pieces: DataFrame, rules: CornerConfig = CornerConfig()
) -> DataFrame:
    """Return each lap's distinct corner entries with the braking point, braking distance and speed at both points."""
    return lap_passes(pieces, rules).select(
        *LAP_KEY, F.inline(F.array_distinct("passes.entry"))
    )


def pairing_report(
    pieces: DataFrame, rules: CornerConfig = CornerConfig()
) -> DataFrame:
    """Return each lap's rank-based pairs, flagging those whose entry and apex belong to different corners."""

    def build_report_rows(passes: Column) -> Column:
        corner_pairs = corners.pair_entries_with_apexes(passes, "corner")
        n_dropped = F.size(F.array_distinct(passes.apex.apex_idx)) - F.size(
            F.array_distinct(passes.entry.entry_idx)
        )
        return bind(
            corner_pairs,
            lambda expected_pairs: F.transform(
                corners.pair_entries_with_apexes(passes, "rank"),
                lambda pair, position: make_struct(
                    pair_no=position + 1,
                    entry_idx=pair.entry.entry_idx,
                    apex_idx=pair.apex.apex_idx,
                    shifted=~F.array_contains(expected_pairs, pair),
                    n_dropped=n_dropped,
                ),
            ),
        )

    return lap_passes(pieces, rules).select(
        *LAP_KEY, F.inline(build_report_rows(F.col("passes")))
    )


def corner_driver_profile(
    passes: DataFrame, max_braking_m: float = MAX_BRAKING_M
) -> DataFrame:
    """Average the braking distance, speed loss, apex speed and apex throttle per race, corner and driver."""
    braking_m = F.col("entry.distance_m")
    return passes.groupBy("race_id", "corner_no", "driver").agg(
        F.count("*").alias("n_laps"),
        F.avg(F.when(braking_m < max_braking_m, braking_m)).alias("brake_distance"),
        F.avg(F.col("entry.braking_speed") - F.col("apex.speed")).alias("speed_diff"),
        F.avg("apex.speed").alias("apex_speed"),
        F.avg("apex.throttle").alias("apex_throttle"),
    )


def _apply_column_steps(df: DataFrame, steps: list[list[Column]]) -> DataFrame:
    for columns in steps:
        df = df.select("*", *columns)
    return df


# Cached because these expressions take about a second to build and streaming needs them for every micro-batch.
@cache
def _piece_steps(rules: CornerConfig) -> list[list[Column]]:
    piece, end = F.col("piece"), F.array_size("piece")
    return [
        [expand_struct(corners.build_corner_masks(piece, 1, rules.turn_in_degrees))],
        [
            corners.find_candidate_passes(piece, F.col("markers")).alias("candidates"),
            corners.find_last_approach(piece, end).alias("last_approach"),
            corners.find_last_braking_point(piece, end).alias("last_braking"),
        ],
    ]


@cache
def _boundary_steps(rules: CornerConfig) -> list[list[Column]]:
    """Build the steps that derive ``passes``: candidates with lap-level indices and missing entries filled in."""
    boundary = F.col("seam")
    head_idx = F.array_size("before")
    start = F.col("start")
    offset = start - head_idx
    braking_before = F.col("braking_before")

    def forward_fill(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(preceding_pieces_window())

    def resolve_candidate(match: Column) -> Column:
        apex_idx = match.apex.apex_idx + start
        piece_entry = corners.resolve_corner_entry(
            match.approach, start, braking_before
        )
        head_entry = F.col("head_entries")[
            F.least(match.apex.apex_idx, F.size("head_entries") - 1)
        ]
        apex = match.apex.withField("apex_idx", apex_idx)
        entry = F.coalesce(piece_entry, head_entry, "entry_before")
        corner_pass = make_struct(
            distance_m=match.distance_m,
            apex=apex,
            corner_no=match.corner_no,
            entry=entry,
        )
        return F.when(match.isNotNull(), corner_pass)

    boundary_braking = corners.to_lap_index(
        corners.find_last_braking_point(boundary, head_idx), offset
    )
    last_braking = F.coalesce(
        corners.to_lap_index(F.col("last_braking"), start), boundary_braking
    )
    approaches = F.transform(
        "head", lambda _, i: corners.find_last_approach(boundary, head_idx + i)
    )
    head_entries = F.transform(
        approaches,
        lambda approach: corners.resolve_corner_entry(approach, offset, braking_before),
    )
    last_entry = corners.resolve_corner_entry(
        F.col("last_approach"), start, braking_before
    )
    return [
        [F.concat("before", "head").alias("seam")],
        [
            expand_struct(
                corners.build_corner_masks(
                    boundary, head_idx, rules.turn_in_degrees, offset
                )
            )
        ],
        [
            F.coalesce(boundary_braking, forward_fill(last_braking)).alias(
                "braking_before"
            )
        ],
        [head_entries.alias("head_entries")],
        [
            forward_fill(
                F.coalesce(last_entry, F.element_at("head_entries", -1))
            ).alias("entry_before")
        ],
        [F.transform("candidates", resolve_candidate).alias("passes")],
    ]


@cache
def _nearest_passes() -> Column:
    return bind(F.collect_list("passes"), corners.nearest_passes).alias("passes")
