"""Column expressions for finding and replacing text spans. Offsets are in code points, and ends are exclusive."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapflow.functions.arrays import bind, make_struct


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of an integer array. Stride doubling is O(n log n), whereas appending is O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.ceil(F.log2(F.array_size(array) + 1)).cast("int")
        )
        return F.aggregate(steps, array, scan_step)

    return bind(values.cast("array<int>"), scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches of ``pattern``.

    The pattern must not match the empty string.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.array_size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: make_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def running_max_end(spans: Column) -> Column:
    """Return the running maximum ``end`` before each span and after the last. Spans must be sorted by ``start``."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def text_between_spans(text: Column, spans: Column) -> Column:
    """Return the text before each sorted span and after the last, with null where a span overlaps an earlier one."""

    def extract_gaps(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(utf32, start * 4 + 1, (end - start) * 4)
            return F.when(
                end >= start,
                F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32"),
            )

        return F.zip_with(
            max_ends, F.array_append(spans["start"], F.length(text)), slice_text
        )

    # UTF-32 is fixed-width, so a substring can be located without scanning from the start of the text.
    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(
            running_max_end(spans), lambda max_ends: extract_gaps(utf32, max_ends)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with its ``replacement``. Overlapping spans are merged and replaced once."""
    replacements = F.array_append(spans["replacement"], "")
    return F.concat_ws(
        "",
        F.zip_with(
            text_between_spans(text, spans),
            replacements,
            lambda gap, mask: F.concat(gap, mask),
        ),
    )
