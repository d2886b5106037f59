"""Helpers for building expressions over array columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated per element."""
    # Using transform on a single-element array would make Spark re-derive the result type of ``func`` on every call.
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def bind_pair(
    left: Column, right: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(left, right)``, evaluating each argument once. See ``bind``."""
    return bind(left, lambda first: bind(right, lambda second: func(first, second)))


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns. Unlike with ``struct.*``, a downstream filter does not recompute it."""
    return F.inline(F.array(struct))


def array_lag(values: Column, offset: int = 1) -> Column:
    """Shift an array right by ``offset``, padding with nulls. Zipping with the result is faster than indexing."""
    return F.slice(
        F.concat(F.array(*[F.lit(None)] * offset), values), 1, F.array_size(values)
    )


def zip_with_previous(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(current, previous)`` to each element. ``previous`` is null for the first element."""
    return bind(values, lambda array: F.zip_with(array, array_lag(array), func))


def build_mask(values: Column, predicate: Callable[[Column, Column], Column]) -> Column:
    """Build a bit string with one digit per element: 1 if ``predicate(current, previous)`` is true, else 0."""
    return F.array_join(
        zip_with_previous(
            values, lambda curr, prev: F.when(predicate(curr, prev), "1").otherwise("0")
        ),
        "",
    )


def replace_mask_prefix(mask: Column, digit: str, length: Column | int) -> Column:
    """Overwrite the first ``length`` digits of a mask with ``digit``, without extending the mask."""
    digit, length = F.lit(digit), F.lit(length)
    return bind(
        mask,
        lambda digits: F.overlay(
            digits, F.repeat(digit, F.least(length, F.length(digits))), 1
        ),
    )


def last_set_index(mask: Column, max_index: Column) -> Column:
    """Return the index of the last set bit at or before ``max_index``, or null if there is none."""

    def find_last_set(digits: Column) -> Column:
        index = (
            F.octet_length(digits)
            - F.octet_length(F.substring_index(digits, "1", -1))
            - 1
        )
        return F.when(digits.contains("1"), index)

    return bind(F.substring(mask, 1, max_index + 1), find_last_set)


def count_equal(values: Column, value: Column | float | bool) -> Column:
    """Count the elements equal to ``value``. Returns null for a null array."""
    return F.array_size(values) - F.array_size(F.array_remove(values, value))


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``. Returns null for a null array."""
    return F.array_size(F.filter(values, predicate))


def count_leading(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate`` by binary search. All matching elements must come first."""

    def search_step(count: Column, bit: Column) -> Column:
        probe = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (probe <= F.array_size(values)) & predicate(F.get(values, probe - 1)), probe
        ).otherwise(count)

    bits = F.sequence(F.log2(F.array_size(values) + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(bits, F.lit(0), search_step)


def array_sorted_distinct(values: Column) -> Column:
    """Return the distinct elements in ascending order."""
    return F.sort_array(F.array_distinct(values))


def array_mean(values: Column) -> Column:
    """Return the mean of an array, summed in element order, or null if it is empty or contains a null."""

    def mean(array: Column) -> Column:
        return F.try_divide(
            F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x), F.array_size(array)
        )

    return bind(values, mean)


def array_cumsum(values: Column) -> Column:
    """Return the cumulative sum of an array of doubles, added in element order. Intended for short arrays."""

    def append_sum(acc: Column, value: Column) -> Column:
        return F.concat(
            acc,
            F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + value),
        )

    return F.aggregate(values, F.array().cast("array<double>"), append_sum)


def array_literal(values: list, data_type: str) -> Column:
    """Build a typed array literal, which may be nested or empty. It is sent to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. ``schema`` has the form ``"name: string, size: int"``."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"array<struct<{schema}>>"))
    )
