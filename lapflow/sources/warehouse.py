"""Warehouse tables: races, drivers, laps and features."""

from collections.abc import Callable, Iterable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.errors import KeyViolationError, LapflowError
from lapflow.runtime import run_concurrently
from lapflow.sources.exports import read_parquet
from lapflow.sources.schemas import (
    BIGINT,
    BOOLEAN,
    STRING,
    WAREHOUSE_SCHEMAS,
    build_schema,
)
from lapflow.sources.tables import TableSpec, TableSet

UNIQUE_COLUMNS = [(name, schema.names[0]) for name, schema in WAREHOUSE_SCHEMAS.items()]
UNIQUE_COLUMNS.append(("drivers", "driver"))


class Stored:
    """The four warehouse tables as lazily loaded DataFrames.

    ``bucketed`` indicates that laps and features share the same bucketing and can be joined without a shuffle.
    """

    def __init__(self, read_table: Callable[[str], DataFrame], bucketed: bool = False):
        self.table = cache(read_table)
        self.bucketed = bucketed

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Stored":
        """Read a plain Parquet dump of a warehouse from ``<folder>/stored_<table>.parquet``."""
        return cls(
            lambda name: read_parquet(
                spark, f"{folder}/stored_{name}.parquet", WAREHOUSE_SCHEMAS[name]
            )
        )

    @property
    def races(self) -> DataFrame:
        return self.table("races")

    @property
    def drivers(self) -> DataFrame:
        return self.table("drivers")

    @property
    def laps(self) -> DataFrame:
        return self.table("laps")

    @property
    def features(self) -> DataFrame:
        return self.table("features")


class Warehouse(TableSet):
    """A writable warehouse. A new location reads as four empty tables with their declared schemas.

    A fifth table, ``loads``, records which races were loaded from exports. It is committed atomically with
    their rows, so a restarted job needs only this table to find the pending races.

    Laps and features are both bucketed by ``lap_id`` into ``n_buckets`` buckets, so neither joining them nor
    filtering out superseded laps needs a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int | None = None):
        tables = {
            name: TableSpec(
                schema,
                schema.names[:1],
                bucketed_by=["lap_id"] if "lap_id" in schema.names else [],
            )
            for name, schema in WAREHOUSE_SCHEMAS.items()
        }
        tables["loads"] = TableSpec(
            build_schema(race_id=BIGINT, with_features=BOOLEAN, fingerprint=STRING),
            ["race_id"],
        )
        super().__init__(spark, root, tables, n_buckets)

    def stored(self) -> Stored:
        """Return a consistent snapshot of the four tables."""
        return Stored(self.snapshot().read, bucketed=True)

    def set_up(
        self, source: Stored, tables: Iterable[str] = tuple(WAREHOUSE_SCHEMAS)
    ) -> "Warehouse":
        """Import full, unmodified tables from an existing warehouse, skipping any that were already imported.

        A null or duplicate key fails the import. Foreign keys are not checked: the audit reports those violations.
        """
        change = self.begin()
        imported = change.before.notes.get("imported", [])
        pending = [name for name in tables if name not in imported]
        if already_loaded := [
            name for name in pending if change.before.was_written(name)
        ]:
            raise LapflowError(
                f"cannot import into tables that were already loaded: {', '.join(already_loaded)}"
            )
        if pending:
            write_tasks = (
                partial(change.append, name, source.table(name)) for name in pending
            )
            run_concurrently(
                self.spark, partial(check_keys, source, pending), *write_tasks
            )
            change.commit(imported=imported + pending)
        return self


def check_keys(stored: Stored, tables: list[str]) -> None:
    """Raise ``KeyViolationError`` if a primary key or a driver code is null or duplicated."""
    violation_dfs = [
        stored.table(name)
        .groupBy(F.col(column).alias("value"))
        .count()
        .filter(F.col("value").isNull() | (F.col("count") > 1))
        .select(
            F.lit(f"{name}.{column}").alias("column"), F.col("value").cast("string")
        )
        for name, column in UNIQUE_COLUMNS
        if name in tables
    ]
    if violation := reduce(DataFrame.unionByName, violation_dfs).first():
        reason = (
            "is null"
            if violation.value is None
            else f"repeats the value {violation.value!r}"
        )
        raise KeyViolationError(f"{violation.column} {reason}")
