"""Helpers for running DuckDB SQL over a folder of tables and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lapflow.sources.schemas import EXPORT_SCHEMAS, WAREHOUSE_SCHEMAS

TABLES = [*EXPORT_SCHEMAS, *(f"stored_{name}" for name in WAREHOUSE_SCHEMAS)]


def run_sql(query: str, folder: str) -> pa.Table:
    # A query that exceeds the memory limit should fail fast instead of spilling to the working directory.
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two Spark, Arrow or pandas tables have the same columns and rows, ignoring row order."""
    actual = _to_sorted_pandas(actual)
    expected = _to_sorted_pandas(expected)
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=0, atol=tolerance
    )


def _to_sorted_pandas(table) -> pd.DataFrame:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    elif isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    pdf = table.to_pandas()
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = [repr(value) for value in table[field.name].to_pylist()]
        elif pa.types.is_timestamp(field.type):
            pdf[field.name] = table[field.name].cast(pa.int64()).to_pandas()
        elif pa.types.is_floating(field.type):
            assert (
                pdf[field.name].isna().sum() == table[field.name].null_count
            ), f"NaN in {field.name}"
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pdf.sort_values(
        [field.name for field in fields_floats_last], ignore_index=True
    )
