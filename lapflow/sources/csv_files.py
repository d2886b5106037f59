"""Lossless CSV I/O that preserves whitespace, quotes, empty strings, leading zeros and microsecond precision."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapflow.functions.numeric import nan_to_null
from lapflow.runtime import run_concurrently
from lapflow.sources.exports import Exports
from lapflow.sources.schemas import (
    DOUBLE,
    EXPORT_SCHEMAS,
    OPTIONAL_COLUMNS,
    SESSION_TABLES,
    require_columns,
)

# Null is written as an empty field and an empty string as "". Embedded quotes are escaped by doubling.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Strings may contain newlines, so the files are not splittable on read and should stay small.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Sort order is preserved when files are ordered by name."""
    df.write.options(
        **CSV_OPTIONS, timestampFormat=TIMESTAMP_FORMAT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first file under ``path``."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with ``schema``, failing on a mismatched header or a malformed value."""
    return (
        spark.read.options(
            **CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
        )
        # Spark reads a quoted empty string as null unless nullValue is a sentinel that never occurs in the data.
        .option("nullValue", uuid.uuid4().hex)
        .schema(schema)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with the types in ``schema`` and convert NaN to null. Columns are matched by name, not order."""
    header = read_csv_header(spark, path)
    require_columns(header, schema.names, path)
    file_schema = StructType()
    for name in header:
        file_schema.add(
            name, schema[name].dataType if name in schema.names else "string"
        )
    return read_csv(spark, path, file_schema).select(
        *(
            (
                nan_to_null(field.name).alias(field.name)
                if field.dataType == DOUBLE
                else field.name
            )
            for field in schema
            if field.name in header
        )
    )


def read_csv_exports(spark: SparkSession, folder: str) -> Exports:
    """Load the exports stored at ``<folder>/<table>.csv``, each a single file or a directory."""
    return Exports(
        lambda name: read_csv_export(
            spark, f"{folder}/{name}.csv", EXPORT_SCHEMAS[name]
        )
    )


def write_csv_exports(
    spark: SparkSession,
    exports: Exports,
    folder: str,
    tables: tuple[str, ...] = SESSION_TABLES,
) -> None:
    """Write the export tables as CSV, dropping the optional columns."""

    def make_write_task(name: str):
        return lambda: write_csv(
            exports.table(name).drop(*OPTIONAL_COLUMNS), f"{folder}/{name}.csv"
        )

    run_concurrently(spark, *map(make_write_task, tables))
