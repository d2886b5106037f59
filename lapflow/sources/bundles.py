"""Versioned bundles of artifacts that are saved together: metadata values, Parquet tables, CSV reports and models."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapflow.errors import NotFittedError
from lapflow.runtime import run_concurrently
from lapflow.sources.csv_files import read_csv, write_csv
from lapflow.sources.grids import Grid
from lapflow.sources.versions import VersionedFolder


def save_bundle(
    spark: SparkSession,
    folder: str,
    kind: str,
    values: Mapping[str, Any],
    tables: Mapping[str, DataFrame | Grid],
    writers: Mapping[str, Callable[[str], None]] | None = None,
) -> "Bundle":
    """Write all artifacts concurrently and publish them as the latest version of the bundle in ``folder``.

    Grids and tables named ``*.csv`` are written as CSV, others as Parquet. Each writer is called with its output path.
    """
    versioned_dir = VersionedFolder(spark, folder)
    draft = versioned_dir.draft(after=versioned_dir.latest())
    write_fns = {
        name: partial(_write_table, table) for name, table in tables.items()
    } | dict(writers or {})
    run_concurrently(
        spark,
        *(
            partial(write_fn, f"{draft.path}/{name}")
            for name, write_fn in write_fns.items()
        ),
    )
    dfs = {
        name: table.lines if isinstance(table, Grid) else table
        for name, table in tables.items()
    }
    schemas = {name: df.schema.jsonValue() for name, df in dfs.items()}
    versioned_dir.publish(
        draft,
        {
            "kind": kind,
            "values": dict(values),
            "parts": list(write_fns),
            "schemas": schemas,
        },
    )
    return Bundle(spark, folder, kind)


class Bundle:
    """Reader for the latest bundle published in a directory."""

    def __init__(self, spark: SparkSession, folder: str, kind: str):
        version = VersionedFolder(spark, folder).latest()
        if version is None or version.details.get("kind") != kind:
            raise NotFittedError(f"no {kind} has been saved in {folder}")
        self._spark = spark
        self._version = version
        self.values: dict[str, Any] = version.details["values"]

    def __contains__(self, name: str) -> bool:
        return name in self._version.details["parts"]

    def path(self, name: str) -> str:
        return f"{self._version.path}/{name}"

    def table(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self._version.details["schemas"][name])
        if name.endswith(".csv"):
            return read_csv(self._spark, self.path(name), schema)
        return self._spark.read.schema(schema).parquet(self.path(name))

    def grid(self, name: str) -> Grid:
        return Grid.read_csv(
            self._spark,
            self.path(name),
            StructType.fromJson(self._version.details["schemas"][name]),
        )


def _write_table(rows: DataFrame | Grid, path: str) -> None:
    if isinstance(rows, Grid):
        rows.write_csv(path)
    elif path.endswith(".csv"):
        write_csv(rows, path)
    else:
        rows.write.parquet(path)
