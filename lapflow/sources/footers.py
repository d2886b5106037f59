"""Per-file schema validation for Parquet tables, since Spark silently reads a missing column as null."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import lapflow
from lapflow.sources.files import FileStore, resolve_arrow_path
from lapflow.sources.schemas import OPTIONAL_COLUMNS, require_columns

cloudpickle.register_pickle_by_value(lapflow)

MAX_DOUBTFUL_FILES = 200


def validate_file_schemas(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ``SchemaError`` if any file under ``path`` is missing a required non-partition column.

    Executors read the footers, and the driver rechecks only files that fail validation or cannot be opened. If
    there are many, as on a file system that Arrow does not support, a Spark scan narrows them down first.
    """
    file_store = FileStore(spark, path)
    if not file_store.exists(path):
        raise FileNotFoundError(path)
    if file_store.is_file(path):
        require_columns(file_store.parquet_columns(path), schema.names, path)
        return

    files_df = spark.read.format("binaryFile").load(path)
    if files_df.select("path").isEmpty():
        raise FileNotFoundError(f"{path} holds no data file")
    partition_cols = files_df.drop(
        "path", "modificationTime", "length", "content"
    ).columns
    required_cols = set(schema.names) - set(partition_cols) - set(OPTIONAL_COLUMNS)

    def has_required_columns(uri: str) -> bool:
        try:
            fs, file_path = resolve_arrow_path(uri)
            return required_cols <= set(pq.read_schema(file_path, filesystem=fs).names)
        except (OSError, pa.ArrowException):
            return False

    def find_suspect_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [not has_required_columns(uri) for uri in batch["path"].to_pylist()]
            )

    suspect_files = (
        files_df.select("path")
        .mapInArrow(find_suspect_files, "path string")
        .hint("rebalance")
        .take(MAX_DOUBTFUL_FILES + 1)
    )
    if len(suspect_files) > MAX_DOUBTFUL_FILES:
        suspect_files = _find_files_with_null_column(
            spark.read.schema(schema).parquet(path), required_cols
        ).toLocalIterator()
    for (uri,) in suspect_files:
        require_columns(file_store.parquet_columns(uri), required_cols, uri)


def _find_files_with_null_column(df: DataFrame, columns: set[str]) -> DataFrame:
    """Return the paths of files in which at least one of ``columns`` is entirely null."""
    path_col = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    ).alias("path")
    counts_df = (
        df.select(path_col, *columns)
        .groupBy("path")
        .agg(F.array(*map(F.count, columns)).alias("counts"))
    )
    return (
        counts_df.filter(F.array_contains("counts", 0)).select("path").hint("rebalance")
    )
