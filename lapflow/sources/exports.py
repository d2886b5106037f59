"""The timing feed's exports as typed DataFrames."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapflow.operators.joins import Races, keep_races, skip_other_races
from lapflow.sources.footers import validate_file_schemas
from lapflow.sources.schemas import EXPORT_SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, validating that every file has the required columns. Missing optional ones read as null."""
    validate_file_schemas(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Exports:
    """Lazily loaded schedule, entry list, corner marker, lap and telemetry tables.

    ``load_table`` maps a table name to its raw DataFrame, which may contain duplicates, nulls and NaN.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Exports":
        """Load the exports stored at ``<folder>/<table>.parquet``, each a single file or a directory."""
        return cls(
            lambda name: read_parquet(
                spark, f"{folder}/{name}.parquet", EXPORT_SCHEMAS[name]
            )
        )

    def of_races(self, races: Races) -> "Exports":
        """Filter the exports to ``races``. The telemetry filter is approximate, as samples are later joined to laps."""
        return Exports(
            lambda name: (skip_other_races if name == "telemetry" else keep_races)(
                self.table(name), races
            )
        )

    @property
    def schedule(self) -> DataFrame:
        return self.table("race_schedule")

    @property
    def entries(self) -> DataFrame:
        return self.table("race_entries")

    @property
    def markers(self) -> DataFrame:
        return self.table("corner_markers")

    @property
    def laps(self) -> DataFrame:
        return self.table("race_laps")

    @property
    def telemetry(self) -> DataFrame:
        return self.table("telemetry")
