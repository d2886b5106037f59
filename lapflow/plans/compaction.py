"""Table compaction with verification: rewritten data is committed only if it matches the original rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapflow.errors import RowMismatchError
from lapflow.runtime import run_concurrently
from lapflow.sources.tables import Change, TableSet


def compact_and_verify(tables: TableSet) -> list[str]:
    """Rewrite each fragmented table into one directory, verify it row by row against the original, and commit.

    Returns the names of the compacted tables. Other tables are not rewritten, so a second call is a no-op. Readers
    see the old directories until the single final commit, so a job that crashes or raises ``RowMismatchError`` leaves
    the tables unchanged.
    """
    change = tables.begin()
    fragmented = [name for name in tables.tables if change.before.is_fragmented(name)]
    if fragmented:
        run_concurrently(
            tables.spark,
            *(partial(_rewrite_and_verify, change, name) for name in fragmented),
        )
        change.commit()
    return fragmented


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between two tables, with ``gained`` as the count after minus before.

    The comparison is null-safe. Identically bucketed tables are compared without a shuffle.
    """
    signed = before.withColumn("gained", F.lit(-1)).unionByName(
        after.withColumn("gained", F.lit(1))
    )
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum("gained").alias("gained"))
        .filter("gained != 0")
    )


def count_data_files(tables: TableSet) -> int:
    """Count the Parquet files under the tables' root, including unreferenced ones. Files are listed but not opened."""
    reader = tables.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load(tables.folder.root).count()


def _rewrite_and_verify(change: Change, name: str) -> None:
    df = change.before.read(name)
    if mismatch := diff_row_counts(df, change.replace(name, df)).first():
        raise RowMismatchError(
            f"the compacted {name} differ from the stored ones: {mismatch.asDict()}"
        )
