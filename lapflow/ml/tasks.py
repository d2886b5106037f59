"""Helpers for processing bounded groups of rows with NumPy via Arrow tables."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lapflow

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(lapflow)

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table | None]


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    func: CogroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group of ``left`` and the matching, possibly empty, group of ``right``.

    ``func`` returns a table or ``None``. Columns of ``schema`` missing from the table are filled with nulls.
    """
    schema = to_nullable_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        result = func(left_group, right_group) if len(left_group) else None
        if result is None:
            return arrow_schema.empty_table()
        columns = (
            result[name] if name in result.column_names else pa.nulls(len(result))
            for name in arrow_schema.names
        )
        return pa.table(list(columns), arrow_schema.names).cast(arrow_schema)

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    return (
        left.groupBy(*key)
        .cogroup(right.toDF(*right.columns).groupBy(*key))
        .applyInArrow(apply_to_group, schema)
    )


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Return the schema with every field marked nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def stack_as_structs(**tables: pa.Table) -> pa.Table:
    """Concatenate a task's output tables, storing each in a struct column that is null on the other tables' rows."""
    struct_tables = (
        pa.table({name: table.to_struct_array()})
        for name, table in tables.items()
        if len(table)
    )
    return pa.concat_tables([pa.table({}), *struct_tables], promote_options="default")


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy().reshape(len(column), -1)


def to_transposed_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Transpose ``to_matrix`` to one row per dimension. NumPy is several times faster on a few long rows."""
    return np.ascontiguousarray(to_matrix(column).T)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def group_indices_by_value(values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct values in an array of small non-negative integers, and the indices of each."""
    order = values.astype(np.min_scalar_type(values.max())).argsort(kind="stable")
    counts = np.bincount(values)
    distinct_values = np.flatnonzero(counts)
    return distinct_values, np.split(order, counts[distinct_values].cumsum()[:-1])
