"""Assign telemetry samples to laps with a time-binned range join.

A plain range join would compare every sample of a car with every lap of that car, and send the whole car to one
task. Instead, samples are packed into one row per car and time slot of about a minute, and laps are joined on that
slot. Each sample is compared with two or three laps regardless of race length, and a long race is distributed across
the cluster. Packing uses map-side set aggregation, so duplicate packets are removed before the shuffle.

Each lap is split into one piece per slot, so row size stays bounded even if a corrupt end time makes the lap last for
days. Samples are shuffled once, by slot. Only a piece's sample count, its first and last few samples and its partial
results are shuffled again by lap; ``lapflow.functions.traces`` documents these columns.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapflow.columns import CAR_KEY, LAP_BOUNDS, LAP_KEY, SAMPLE_KEY
from lapflow.functions.arrays import bind, count_leading, make_struct, expand_struct
from lapflow.functions.geometry import to_metres
from lapflow.functions.numeric import nan_to_null
from lapflow.functions.traces import (
    SAMPLES_AFTER,
    SAMPLES_BEFORE,
    leading_samples,
    last_few,
    trim_overlap,
)

CHANNELS = ("x_m", "y_m", "speed", "throttle", "brake", "car_ahead", "gap_ahead")
SLOT_KEY = [*CAR_KEY, "slot"]
# Telemetry bucketed by car and slot stores its slot in this column, and is packed without a shuffle.
STORED_SLOT = "stored_slot"

# A slot lasts 2 ** 26 microseconds, or 67 seconds. Slot numbers wrap around after 12 days, so a lap with a corrupt
# end time spans a bounded number of slots; the exact timestamp comparison resolves wraparound collisions.
SLOT_BITS = 26
NUM_SLOTS = 1 << 14


def time_slot(timestamp: Column | str) -> Column:
    """Return the slot number of a timestamp, before wraparound."""
    return F.shiftright(F.unix_micros(timestamp), SLOT_BITS)


def wrapped(slot: Column) -> Column:
    """Return the slot number modulo ``NUM_SLOTS``, for use as a join key."""
    return F.pmod(slot, NUM_SLOTS)


def sample_slot() -> Column:
    """Return the wrapped slot number of ``sample_ts``."""
    return wrapped(time_slot("sample_ts"))


def is_during(timestamp: Column, lap: Column) -> Column:
    """Check whether a timestamp is in the half-open interval ``[lap_start, lap_end)``."""
    return (timestamp >= lap.lap_start) & (timestamp < lap.lap_end)


def clean_channels(
    telemetry: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Select the sample key and the given channels, converting positions to metres and NaN to null."""

    def clean_channel(channel: str) -> Column | str:
        if channel in ("x_m", "y_m"):
            return to_metres(channel.removesuffix("_m")).alias(channel)
        return (
            nan_to_null(channel).alias(channel)
            if channel in ("speed", "throttle", "gap_ahead")
            else channel
        )

    return telemetry.select(*SAMPLE_KEY, *map(clean_channel, channels))


def pack_samples(telemetry: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Return one row per car and ``slot``, with its deduplicated ``samples`` sorted by time."""
    slot = F.col(STORED_SLOT) if STORED_SLOT in telemetry.columns else sample_slot()
    samples = clean_channels(telemetry.withColumn("slot", slot), ["slot", *channels])
    # Build and sort the samples outside the aggregate's argument and outside any lambda, so both steps use codegen.
    samples = samples.select(
        *SLOT_KEY, F.struct("sample_ts", *channels).alias("sample")
    )
    return samples.groupBy(*SLOT_KEY).agg(
        F.sort_array(F.collect_set("sample")).alias("samples")
    )


def lap_slots(laps: DataFrame, every_lap: bool = False) -> DataFrame:
    """Explode each lap into one row per ``slot`` it overlaps, with the lap number and bounds in the ``lap`` struct.

    With ``every_lap``, laps with an empty or invalid time range are also kept, with a null slot.
    """
    first_slot = time_slot("lap_start")
    slots = F.transform(
        F.sequence(
            first_slot, F.least(time_slot("lap_end"), first_slot + (NUM_SLOTS - 1))
        ),
        wrapped,
    )
    slot = (F.explode_outer if every_lap else F.explode)(
        F.when(F.expr("lap_start < lap_end"), slots)
    )
    return laps.select(
        "*", F.struct("lap_number", *LAP_BOUNDS).alias("lap"), slot.alias("slot")
    ).drop(*LAP_BOUNDS)


def lap_pieces(
    laps: DataFrame,
    telemetry: DataFrame,
    channels: Sequence[str] = CHANNELS,
    every_lap: bool = False,
) -> DataFrame:
    """Return one row per lap and non-empty ``slot``, with its deduplicated, time-ordered samples in ``piece``.

    ``laps`` must have one row per lap. Its columns are preserved, except for the time bounds. A sample in two
    overlapping laps is assigned to both. With ``every_lap``, laps without samples are kept, so ``piece`` may be null.
    """
    packed = pack_samples(telemetry, channels)
    lap_cols = [name for name in laps.columns if name not in LAP_BOUNDS]
    if not every_lap:
        return _slice_to_lap(packed.join(lap_slots(laps), SLOT_KEY)).select(
            *lap_cols, F.inline(_pieces_of_lap())
        )
    # A sort-merge join reuses the samples' partitioning and never broadcasts them.
    joined = lap_slots(laps, every_lap).join(packed.hint("merge"), SLOT_KEY, "left")
    is_first_slot = F.col("slot").isNull() | (
        F.col("slot") == wrapped(time_slot("lap.lap_start"))
    )
    joined = joined.filter(F.col("samples").isNotNull() | is_first_slot)
    return _slice_to_lap(joined).select(*lap_cols, F.inline_outer(_pieces_of_lap()))


def preceding_pieces_window() -> WindowSpec:
    """Return a window over the preceding pieces of the same lap, excluding the current row."""
    return _lap_window().rowsBetween(Window.unboundedPreceding, -1)


def piece_boundaries(pieces: DataFrame) -> DataFrame:
    """Replace each ``piece`` with its size, offset, boundary samples and adjacent samples from the same lap."""
    boundary_cols, neighbour_cols = _boundary_columns()
    return pieces.withColumns(boundary_cols).drop("piece").withColumns(neighbour_cols)


def with_piece_samples(
    boundaries: DataFrame, telemetry: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Join ``piece`` back onto the output of ``piece_boundaries``, reusing the samples' existing shuffle."""
    ts_bounds = {
        "first_ts": F.col("head")[0].sample_ts,
        "last_ts": F.element_at("tail", -1).sample_ts,
    }
    boundaries = boundaries.withColumns({"slot": wrapped(F.col("slot")), **ts_bounds})
    piece = F.filter(
        "samples",
        lambda sample: sample.sample_ts.between(F.col("first_ts"), F.col("last_ts")),
    )
    joined = pack_samples(telemetry, channels).hint("merge").join(boundaries, SLOT_KEY)
    return joined.select(
        *boundaries.drop("slot", *ts_bounds).columns,
        expand_struct(make_struct(piece=piece))
    )


def lap_traces(
    laps: DataFrame, telemetry: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return all non-empty lap pieces with their ``piece_boundaries`` columns, for computing per-sample results."""
    return with_piece_samples(
        piece_boundaries(lap_pieces(laps, telemetry, channels)), telemetry, channels
    )


def merge_piece_parts(parts: Column) -> Column:
    """Merge an array of possibly overlapping parts into one sorted piece, deduplicated by timestamp."""

    def deduplicate_by_timestamp(trace: Column) -> Column:
        return F.filter(
            trace,
            lambda sample, i: ~sample.sample_ts.eqNullSafe(
                F.get(trace, i - 1).sample_ts
            ),
        )

    return bind(F.sort_array(F.flatten(parts)), deduplicate_by_timestamp)


def explode_samples(traces: DataFrame, values: Column | None = None) -> DataFrame:
    """Return one row per lap and sample, with a zero-based ``sample_idx`` and the sample's fields.

    If given, ``values`` is an array with one struct per sample of the ``trace``, whose fields are returned instead.
    """
    values = F.col("piece") if values is None else trim_overlap(values)
    samples = traces.select(
        *LAP_KEY, "start", F.posexplode(values).alias("place", "sample")
    )
    return samples.selectExpr(*LAP_KEY, "start + place AS sample_idx", "sample.*")


def _lap_window() -> WindowSpec:
    return Window.partitionBy(*LAP_KEY).orderBy("slot")


def _slice_to_lap(slots: DataFrame) -> DataFrame:
    """Keep the ``samples`` within the bounds of ``lap``. They are sorted by time, so they form a contiguous slice."""
    samples = F.col("samples")
    lap = F.col("lap")
    start = F.col("n_earlier")
    indexed = slots.withColumn(
        "n_earlier",
        count_leading(samples, lambda sample: sample.sample_ts < lap.lap_start),
    )
    end = count_leading(samples, lambda sample: sample.sample_ts < lap.lap_end)
    return indexed.withColumn("samples", F.slice(samples, start + 1, end - start))


# Cached because these expressions are slow to build and streaming queries need them for every micro-batch.
@cache
def _pieces_of_lap() -> Column:
    """Split a lap's ``samples`` by unwrapped slot. This yields one piece unless the lap's slots wrap around."""
    samples = F.col("samples")

    def build_piece(slot: Column) -> Column:
        return make_struct(
            slot=slot,
            piece=F.filter(samples, lambda sample: time_slot(sample.sample_ts) == slot),
        )

    first, last = (
        time_slot(F.try_element_at(samples, F.lit(index)).sample_ts)
        for index in (1, -1)
    )
    pieces_by_slot = F.transform(
        F.array_distinct(F.transform(samples.sample_ts, time_slot)), build_piece
    )
    return F.when(
        first == last, F.array(make_struct(slot=first, piece=samples))
    ).otherwise(pieces_by_slot)


@cache
def _boundary_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    piece = F.col("piece")
    tails = (
        F.lag("tail", offset).over(_lap_window())
        for offset in range(SAMPLES_BEFORE, 0, -1)
    )
    return {
        "n_own": F.array_size(piece),
        "head": leading_samples(piece),
        "tail": last_few(piece),
    }, {
        "start": F.coalesce(
            F.sum("n_own").over(preceding_pieces_window()), F.lit(0)
        ).cast("int"),
        "before": bind(
            F.concat(*(F.coalesce(tail, F.array()) for tail in tails)), last_few
        ),
        "after": F.slice(
            F.coalesce(F.lead("head").over(_lap_window()), F.array()), 1, SAMPLES_AFTER
        ),
    }
