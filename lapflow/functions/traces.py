"""Helpers for processing lap telemetry in chunks.

A lap's samples are stored as one row (chunk) per time slot, with the samples in time order in the ``piece`` column.
Values that depend on a single chunk are computed locally. The rest are computed at chunk boundaries, from these
columns:

* ``n_own``, ``head`` and ``tail``: the chunk's sample count, and its leading and trailing samples;
* ``start``: the lap-relative index of its first sample;
* ``before`` and ``after``: the overlap samples that precede and follow it in the lap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_COLUMNS = ("slot", "piece")
# The change in turn angle needs a lookback of three samples, and the throttle gradient a lookahead of one.
SAMPLES_BEFORE, SAMPLES_AFTER = 3, 1


def leading_samples(samples: Column) -> Column:
    """Return the leading samples, whose lookback extends beyond their chunk."""
    return F.slice(samples, 1, SAMPLES_BEFORE)


def last_few(samples: Column) -> Column:
    """Return the trailing samples, which a later chunk needs as lookback."""
    return F.slice(
        samples,
        F.greatest(F.array_size(samples) - SAMPLES_BEFORE, F.lit(0)) + 1,
        SAMPLES_BEFORE,
    )


def trace() -> Column:
    """Return a chunk's samples with the overlap samples on both sides."""
    return F.concat("before", "piece", "after")


def trim_overlap(values: Column) -> Column:
    """Drop the overlap from an array aligned with ``trace()``, keeping only the chunk's own elements."""
    return F.slice(values, F.array_size("before") + 1, F.array_size("piece"))
