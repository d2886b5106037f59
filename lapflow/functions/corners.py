"""Detection of the braking point, entry and apex of each corner in a lap.

* The **apex** is the sample nearest to the corner's marker.
* The **entry** is the last sample at or before the apex where the turn angle increases sharply.
* The **braking point** is the start of the continuous deceleration that ends at the entry.

Each chunk of a lap is first searched independently, using chunk-relative sample indices. An **approach** is an entry
and its braking point; a chunk may contain both, only the entry, or neither. Missing values are then filled from the
chunk boundary or from earlier chunks. See ``lapflow.functions.traces`` for chunks and their boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapflow.defaults import MAX_BRAKING_M, TURN_IN_DEGREES
from lapflow.functions.arrays import (
    array_mean,
    bind,
    last_set_index,
    build_mask,
    make_struct,
    array_sorted_distinct,
    replace_mask_prefix,
)
from lapflow.functions.geometry import (
    distance,
    find_nearest_index,
    split_path_into_segments,
    turn_angles,
)
from lapflow.functions.numeric import round2

CORNER_CHANNELS = ("x_m", "y_m", "speed", "throttle")
PAIRINGS = ("rank", "corner")
# An angle requires three positions, so the backward search for an entry stops at this index.
FIRST_ANGLE_IDX = 2


@dataclass(frozen=True)
class CornerConfig:
    """Settings for corner detection and aggregation.

    ``pairing="rank"`` pairs the n-th distinct entry with the n-th distinct apex. When corners share an entry,
    later pairs shift and the trailing apexes are dropped; stored features use this definition.
    ``pairing="corner"`` pairs every distinct apex with its own entry.
    """

    turn_in_degrees: float = TURN_IN_DEGREES
    max_braking_m: float = MAX_BRAKING_M
    pairing: str = "rank"

    def __post_init__(self):
        if self.pairing not in PAIRINGS:
            raise ValueError(f"pairing must be one of {PAIRINGS}, not {self.pairing!r}")


def build_corner_masks(
    samples: Column,
    start_idx: Column | int,
    degrees: float,
    offset: Column | None = None,
) -> Column:
    """Build masks of candidate entries (``turn_ins``) and braking points (``not_slowing``) from ``start_idx`` on.

    A candidate entry is a sample where the turn angle increases by more than ``degrees``, or one of the lap's first
    three samples; identifying those requires the ``offset`` of ``samples`` within the lap. A candidate braking point
    is a sample that is not slower than the previous one, or where either speed is null.
    """
    turn_ins = build_mask(
        turn_angles(samples), lambda angle, prev_angle: angle - prev_angle > degrees
    )
    if offset is not None:
        turn_ins = replace_mask_prefix(
            replace_mask_prefix(turn_ins, "1", FIRST_ANGLE_IDX + 1 - offset),
            "0",
            start_idx,
        )
    not_slowing = build_mask(
        samples.speed, lambda speed, prev_speed: ~(speed < prev_speed).eqNullSafe(True)
    )
    return make_struct(
        turn_ins=turn_ins, not_slowing=replace_mask_prefix(not_slowing, "0", start_idx)
    )


def find_last_braking_point(samples: Column, index: Column) -> Column:
    """Return the last braking point at or before ``index`` in the ``not_slowing`` mask, or null if there is none."""
    return bind(
        last_set_index(F.col("not_slowing"), index), lambda i: _point_at(samples, i)
    )


def find_last_approach(samples: Column, index: Column) -> Column:
    """Return the last ``entry`` at or before ``index`` in ``turn_ins``, and its ``braking`` point. Either may be null."""
    entry_idx = last_set_index(F.col("turn_ins"), index)
    return bind(
        entry_idx,
        lambda i: make_struct(
            entry=_point_at(samples, i), braking=find_last_braking_point(samples, i)
        ),
    )


def to_lap_index(point: Column, offset: Column) -> Column:
    """Convert a point's index from relative to ``offset`` to relative to the start of the lap."""
    return F.when(point.isNotNull(), make_struct(idx=point.idx + offset, at=point.at))


def resolve_corner_entry(
    approach: Column, offset: Column, fallback_braking: Column
) -> Column:
    """Return an approach's lap-relative indices, braking distance and speeds, or null if it has no entry.

    Uses ``fallback_braking`` if the approach has no braking point.
    """
    entry_idx = approach.entry.idx + offset
    entry = approach.entry.at
    braking_idx = F.coalesce(approach.braking.idx + offset, fallback_braking.idx)
    braking = F.coalesce(approach.braking.at, fallback_braking.at)
    resolved_entry = make_struct(
        entry_idx=entry_idx,
        braking_idx=braking_idx,
        distance_m=F.when(braking_idx == entry_idx, 0.0).otherwise(
            distance(entry, braking)
        ),
        braking_speed=braking.speed,
        entry_speed=entry.speed,
    )
    return F.when(entry.isNotNull(), resolved_entry)


def find_candidate_passes(chunk: Column, markers: Column) -> Column:
    """Return the chunk's nearest sample to each marker as ``distance_m``, ``apex``, ``corner_no`` and ``approach``.

    The lap's pass of a corner is its minimum candidate, so ties go to the earliest sample. A candidate is null if no
    sample has a position.
    """

    def build_candidate(marker: Column, i: Column) -> Column:
        apex = make_struct(apex_idx=i, speed=chunk[i].speed, throttle=chunk[i].throttle)
        fields = {
            "distance_m": distance(chunk[i], marker),
            "apex": apex,
            "corner_no": marker.corner_no,
        }
        return F.when(
            i.isNotNull(), make_struct(**fields, approach=find_last_approach(chunk, i))
        )

    def find_apex_indices(segments: Column) -> Column:
        return F.zip_with(
            markers.x_m,
            markers.y_m,
            lambda x_m, y_m: find_nearest_index(segments, x_m, y_m),
        )

    return F.when(
        chunk.isNotNull(),
        F.zip_with(
            markers,
            bind(split_path_into_segments(chunk), find_apex_indices),
            build_candidate,
        ),
    )


def nearest_passes(of_pieces: Column) -> Column:
    """Reduce per-chunk candidate arrays to the nearest candidate for each marker."""
    return F.aggregate(
        of_pieces,
        F.get(of_pieces, 0),
        lambda acc, candidates: F.zip_with(acc, candidates, _pick_nearest),
    )


def pair_entries_with_apexes(passes: Column, pairing: str) -> Column:
    """Return a lap's (``entry``, ``apex``) pairs in lap order. See ``CornerConfig`` for the pairing modes."""
    if pairing == "corner":
        return array_sorted_distinct(
            F.transform(
                passes, lambda corner: make_struct(entry=corner.entry, apex=corner.apex)
            )
        )
    entries = array_sorted_distinct(passes.entry)
    apexes = array_sorted_distinct(passes.apex)
    pairs = F.zip_with(
        entries, apexes, lambda entry, apex: make_struct(entry=entry, apex=apex)
    )
    return F.filter(pairs, lambda pair: pair.entry.isNotNull())


def compute_corner_features(
    passes: Column, config: CornerConfig = CornerConfig()
) -> Column:
    """Return a struct of a lap's three corner features, or null if no corner has a valid braking distance."""

    def compute_means(pairs: Column) -> Column:
        braking_m = F.filter(
            pairs.entry.distance_m, lambda metres: metres < config.max_braking_m
        )
        speed_diffs = F.transform(
            pairs, lambda pair: pair.entry.braking_speed - pair.apex.speed
        )
        features = make_struct(
            brake_distance=round2(array_mean(braking_m)),
            corner_speed_diff=round2(array_mean(speed_diffs)),
            apex_throttle=round2(array_mean(pairs.apex.throttle)),
        )
        return F.when(F.array_size(braking_m) > 0, features)

    return bind(pair_entries_with_apexes(passes, config.pairing), compute_means)


def _point_at(samples: Column, i: Column) -> Column:
    sample = F.get(samples, i)
    return F.when(
        i.isNotNull(),
        make_struct(
            idx=i, at=make_struct(x_m=sample.x_m, y_m=sample.y_m, speed=sample.speed)
        ),
    )


def _pick_nearest(one: Column, other: Column) -> Column:
    wins_tie = (other.distance_m == one.distance_m) & (
        other.apex.apex_idx < one.apex.apex_idx
    )
    return F.when(
        one.isNull() | (other.distance_m < one.distance_m) | wins_tie, other
    ).otherwise(one)
