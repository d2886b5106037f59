"""Lap-level driving features and the per-sample signals they are derived from."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.columns import (
    ALL_FEATURES,
    CAR_KEY,
    CORNER_FEATURES,
    LAP_KEY,
    PEDAL_FEATURES,
    STYLE_FEATURES,
)
from lapflow.defaults import ATTACK_GAP_M
from lapflow.functions import geometry, pedals
from lapflow.functions.arrays import bind, count_equal, make_struct, expand_struct
from lapflow.functions.corners import (
    CORNER_CHANNELS,
    PAIRINGS,
    CornerConfig,
    compute_corner_features,
)
from lapflow.functions.numeric import round2
from lapflow.functions.pedals import PEDAL_CHANNELS, PEDAL_TOTALS
from lapflow.functions.rules import is_close_behind
from lapflow.functions.traces import CHUNK_COLUMNS, trace
from lapflow.operators.corners import corner_pieces, lap_passes, merge_passes, searched
from lapflow.operators.samples import lap_pieces, explode_samples, piece_boundaries

FEATURE_CHANNELS = (*CORNER_CHANNELS, "brake")


def pedal_deltas(traces: DataFrame) -> DataFrame:
    """Return ``throttle_gradient`` and ``brake_delta`` for each lap and sample."""
    gradients = bind(trace(), pedals.throttle_gradients).alias("throttle_gradient")
    return explode_samples(
        traces,
        F.arrays_zip(
            gradients, bind(trace(), pedals.brake_deltas).alias("brake_delta")
        ),
    )


def turn_angles(traces: DataFrame) -> DataFrame:
    """Return ``angle``, the absolute change of heading in degrees, for each lap and sample."""
    return explode_samples(
        traces, F.arrays_zip(bind(trace(), geometry.turn_angles).alias("angle"))
    )


def pedal_features(pieces: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Return each lap's lap-level columns, ``n_samples``, five pedal features and summed ``totals``."""
    lap_cols = pieces.drop(*CHUNK_COLUMNS, *totals).columns
    feature_exprs = pedals.compute_pedal_features()
    piece_totals = piece_boundaries(pieces.select("*", _pedal_totals())).withColumns(
        _totals_with_boundaries()
    )
    lap_totals = piece_totals.groupBy(*lap_cols).agg(
        *(F.sum(name).alias(name) for name in (*PEDAL_TOTALS, *totals))
    )
    return lap_totals.withColumns(feature_exprs).select(
        *lap_cols, *feature_exprs, *totals
    )


def corner_features(
    pieces: DataFrame, rules: CornerConfig = CornerConfig()
) -> DataFrame:
    """Return each lap's lap-level columns and three corner features. Requires a ``markers`` column."""
    return lap_passes(pieces, rules).select("*", _corner_columns(rules)).drop("passes")


def compare_pairings(
    pieces: DataFrame, rules: CornerConfig = CornerConfig()
) -> DataFrame:
    """Compare each lap's corner features paired by corner and by rank (``rank_*``), with differences in ``*_delta``.

    The results can differ only when apexes share an entry, i.e. when ``n_pairs`` exceeds ``n_entries``.
    """
    results = make_struct(
        **{
            name: compute_corner_features(F.col("passes"), replace(rules, pairing=name))
            for name in PAIRINGS
        }
    )
    by_corner = F.col("corner")
    by_rank = F.col("rank")
    return (
        lap_passes(pieces, rules)
        .select("*", expand_struct(results))
        .select(
            *LAP_KEY,
            F.size(F.array_distinct("passes.apex.apex_idx")).alias("n_pairs"),
            F.size(F.array_distinct("passes.entry.entry_idx")).alias("n_entries"),
            *(by_corner[name].alias(name) for name in CORNER_FEATURES),
            *(by_rank[name].alias(f"rank_{name}") for name in CORNER_FEATURES),
            *(
                round2(by_corner[name] - by_rank[name]).alias(f"{name}_delta")
                for name in CORNER_FEATURES
            ),
        )
    )


def all_features(
    pieces: DataFrame, rules: CornerConfig = CornerConfig(), totals: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pedal_features`` and ``corner_features`` in a single pass over the pieces."""
    lap_cols = pieces.drop(*CHUNK_COLUMNS, "markers", *totals).columns
    piece_results = searched(pieces.select("*", _pedal_totals()), rules).withColumns(
        _totals_with_boundaries()
    )
    lap_results = merge_passes(piece_results, lap_cols, rules, (*PEDAL_TOTALS, *totals))
    features_df = lap_results.select("*", _corner_columns(rules)).withColumns(
        pedals.compute_pedal_features()
    )
    return features_df.select(*lap_cols, *totals, "n_samples", *ALL_FEATURES)


def lap_features(
    laps: DataFrame,
    telemetry: DataFrame,
    markers: DataFrame,
    rules: CornerConfig = CornerConfig(),
) -> DataFrame:
    """Add ``n_samples`` and the eight features to ``laps``. The features are null for laps without samples.

    The telemetry is scanned and shuffled once. The laps' time bounds are dropped from the result.
    """
    return all_features(
        corner_pieces(laps, telemetry, markers, FEATURE_CHANNELS), rules
    )


def car_means(
    rows: DataFrame, features: Sequence[str], also_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_laps`` and the mean of each feature per race and driver, excluding laps with any null feature."""
    return (
        rows.dropna(subset=list(features))
        .groupBy(*CAR_KEY, *also_by)
        .agg(
            F.count("*").alias("n_laps"),
            *(F.avg(name).alias(name) for name in features),
        )
    )


def clean_air_pedal_profile(
    laps: DataFrame, telemetry: DataFrame, max_gap: float = ATTACK_GAP_M
) -> DataFrame:
    """Average the pedal features per race and driver over laps with no sample close behind another car."""
    pieces = lap_pieces(
        laps,
        telemetry.withColumn("close", is_close_behind(max_gap)),
        (*PEDAL_CHANNELS, "close"),
    )
    return car_means(
        pedal_features(_with_close_sample_count(pieces), ["n_close"]).filter(
            "n_close = 0"
        ),
        PEDAL_FEATURES,
    )


def clean_air_profiles(
    laps: DataFrame,
    telemetry: DataFrame,
    markers: DataFrame,
    features: Sequence[str] = STYLE_FEATURES,
    max_gap: float = ATTACK_GAP_M,
) -> DataFrame:
    """Compute in one telemetry scan the style profiles that loading ``laps`` into the warehouse would produce."""
    flagged = telemetry.withColumn("close", is_close_behind(max_gap))
    pieces = _with_close_sample_count(
        corner_pieces(laps, flagged, markers, (*FEATURE_CHANNELS, "close"))
    )
    return car_means(
        all_features(pieces, totals=["n_close"]).filter("n_close = 0"), features
    )


def _with_close_sample_count(pieces: DataFrame) -> DataFrame:
    """Add ``n_close``. A close sample excludes its lap, so its piece is set to null to skip feature computation."""
    counted = pieces.withColumn("n_close", count_equal(F.col("piece.close"), True))
    return counted.withColumn("piece", F.when(F.col("n_close") == 0, F.col("piece")))


# Cached because these expressions take about a second to build and streaming needs them for every micro-batch.
@cache
def _pedal_totals() -> Column:
    return expand_struct(pedals.compute_pedal_totals(F.col("piece")))


@cache
def _totals_with_boundaries() -> dict[str, Column]:
    return pedals.boundary_adjusted_totals()


@cache
def _corner_columns(rules: CornerConfig) -> Column:
    return expand_struct(compute_corner_features(F.col("passes"), rules))
