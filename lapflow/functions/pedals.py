"""Throttle and brake metrics over a ``trace``, a time-ordered array of samples.

Percentages are based on sample counts, not elapsed time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapflow.functions.arrays import (
    bind,
    count_equal,
    count_where,
    array_lag,
    make_struct,
    zip_with_previous,
)
from lapflow.functions.numeric import percent

PEDAL_CHANNELS = ("throttle", "brake")

# Throttle positions, in percent of pedal travel.
FULL_THROTTLE = 100
ZERO_THROTTLE = 0
COASTING_THRESHOLD = 5

# Per-sample predicate for each pedal percentage. A faulty reading of 104 does not count as full throttle.
PEDAL_STATES: dict[str, Callable[[Column], Column]] = {
    "full_throttle_pct": lambda sample: sample.throttle == FULL_THROTTLE,
    "zero_throttle_pct": lambda sample: sample.throttle == ZERO_THROTTLE,
    "coasting_pct": lambda sample: (sample.throttle < COASTING_THRESHOLD)
    & ~sample.brake,
}
# Per-chunk partial aggregates that are summed per lap. The PEDAL_STATES fields hold counts here, not percentages.
PEDAL_TOTALS = (
    "n_samples",
    *PEDAL_STATES,
    "n_unknown",
    "n_changes",
    "change_sum",
    "brake_changes",
)


def throttle_gradients(trace: Column) -> Column:
    """Return the throttle gradient at each sample, using central differences (one-sided at the ends of the lap)."""

    def gradient(_: Column, index: Column) -> Column:
        prev_idx = F.greatest(index - 1, F.lit(0))
        next_idx = F.least(index + 1, F.array_size(trace) - 1)
        return F.try_divide(
            trace[next_idx].throttle - trace[prev_idx].throttle, next_idx - prev_idx
        )

    return F.transform(trace, gradient)


def brake_deltas(trace: Column) -> Column:
    """Return the brake change at each sample: 1 if applied, -1 if released, else 0. Null for the first sample."""
    return F.transform(
        trace,
        lambda sample, index: sample.brake.cast("int")
        - F.get(trace, index - 1).brake.cast("int"),
    )


def compute_pedal_totals(chunk: Column) -> Column:
    """Return a struct of a chunk's ``PEDAL_TOTALS``, excluding boundary differences, which need adjacent chunks."""

    def build_totals(throttle: Column, changes: Column) -> Column:
        brake_toggles = zip_with_previous(
            chunk.brake, lambda is_on, was_on: is_on != was_on
        )
        return make_struct(
            n_samples=F.array_size(chunk),
            full_throttle_pct=count_equal(throttle, float(FULL_THROTTLE)),
            zero_throttle_pct=count_equal(throttle, float(ZERO_THROTTLE)),
            coasting_pct=count_where(chunk, PEDAL_STATES["coasting_pct"]),
            n_unknown=count_where(throttle, lambda position: position.isNull()),
            n_changes=F.array_size(changes),
            change_sum=F.aggregate(
                changes, F.lit(0.0), lambda acc, change: acc + F.abs(change)
            ),
            brake_changes=bind(
                brake_toggles, lambda toggles: count_equal(toggles, True)
            ),
        )

    def compute_from_throttle(throttle: Column) -> Column:
        gradients = F.zip_with(
            throttle, array_lag(throttle, 2), lambda curr, lagged: (curr - lagged) / 2
        )
        return bind(
            F.array_compact(F.array_remove(gradients, 0.0)),
            lambda changes: build_totals(throttle, changes),
        )

    return bind(chunk.throttle, compute_from_throttle)


def boundary_adjusted_totals() -> dict[str, Column]:
    """Return the ``compute_pedal_totals`` fields that depend on chunk boundaries, with the boundary changes added."""
    head = F.col("head")
    tail = F.col("tail")
    after = F.col("after")
    before = F.slice("before", -1, 1)

    def abs_gradient(window: Column) -> Column:
        gradient = F.try_divide(
            F.try_element_at(window, F.lit(-1)) - F.get(window, 0),
            F.array_size(window) - 1,
        )
        return F.coalesce(F.abs(gradient), F.lit(0.0))

    first_change = abs_gradient(
        F.concat(before, F.slice(F.concat(head, after), 1, 2)).throttle
    )
    last_change = F.when(
        F.col("n_own") > 1, abs_gradient(F.concat(F.slice(tail, -2, 2), after).throttle)
    ).otherwise(0.0)
    brake_toggled = (F.get(before, 0).brake != head[0].brake).eqNullSafe(True)
    return {
        "n_changes": F.col("n_changes")
        + (first_change != 0).cast("int")
        + (last_change != 0).cast("int"),
        "change_sum": first_change + F.col("change_sum") + last_change,
        "brake_changes": F.col("brake_changes") + brake_toggled.cast("int"),
    }


def compute_pedal_features() -> dict[str, Column]:
    """Return ``n_samples`` and the five pedal features from a lap's summed ``PEDAL_TOTALS``.

    The features are null for a lap with no samples.
    """
    # Null throttle readings can hide changes, so they make the whole lap's oscillation null.
    has_complete_throttle = F.col("n_unknown") == 0
    return {
        "n_samples": F.coalesce("n_samples", F.lit(0)),
        **{name: percent(F.col(name), F.col("n_samples")) for name in PEDAL_STATES},
        "throttle_oscillation": F.when(
            has_complete_throttle, F.try_divide("change_sum", "n_changes")
        ),
        "brake_changes": F.col("brake_changes").cast("double"),
    }
