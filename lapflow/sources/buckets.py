"""Bucketed Parquet directories, which let joins and aggregations on the bucket key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is registered as an external table named
after its path. The catalog entry holds no state of its own and is recreated by any session that lacks it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapflow.sources.files import FileStore

_catalog_lock = Lock()


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: ``count`` buckets hashed on ``key`` and sorted by ``order``, within each ``partition``."""

    count: int
    key: Sequence[str]
    order: Sequence[str]
    partition: Sequence[str] = ()

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory with one task per bucket."""
        table_name, location = _get_table_name_and_location(df.sparkSession, path)
        # Spark optimizes away a plain repartition of identically bucketed input, then writes one file per input file.
        bucket_id = F.pmod(F.hash(*self.key), F.lit(self.count))
        writer = (
            df.repartitionById(self.count, bucket_id)
            .write.bucketBy(self.count, *self.key)
            .sortBy(*self.order)
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=list(self.partition) or None,
            path=location,
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        table_name, location = _get_table_name_and_location(spark, path)
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(self.partition)})" if self.partition else ""
        )
        bucket_ddl = f"CLUSTERED BY ({', '.join(self.key)}) SORTED BY ({', '.join(self.order)}) INTO {self.count} BUCKETS"
        escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
        with _catalog_lock:
            table_ddl = f"{table_name} ({schema.toDDL()}) USING parquet {partition_ddl} {bucket_ddl} LOCATION '{escaped_path}'"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table_ddl}")
            if self.partition:
                spark.catalog.recoverPartitions(table_name)
        # Strip table qualifiers from the columns, or a union cannot detect that its inputs share the same bucketing.
        return spark.table(table_name).toDF(*schema.names)


def drop_catalog_table(spark: SparkSession, path: str) -> None:
    """Drop the external table registered for ``path``, leaving its data files in place."""
    spark.sql(f"DROP TABLE IF EXISTS {_get_table_name_and_location(spark, path)[0]}")


def _get_table_name_and_location(spark: SparkSession, path: str) -> tuple[str, str]:
    location = FileStore(spark, path).qualified(path)
    return f"lapflow_{sha256(location.encode()).hexdigest()[:32]}", location
