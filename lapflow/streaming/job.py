"""Shared infrastructure for streaming jobs: checkpointing, a result table, and one commit per micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapflow.sources.tables import Change, TableSpec, TableSet

# State grows unbounded without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RESULT_TABLE = "result"
ROWS_PER_STATE_PARTITION = 20_000_000
# Every batch adds a folder to its tables. After this many, compact the affected data to keep batch latency low.
MAX_FOLDERS = 100


class StreamJob(ABC):
    """Base class for jobs that write input streams to a ``result`` table under ``folder``.

    A batch's rows and its batch ID are committed atomically, which makes writes idempotent: a batch that Spark
    replays after a crash is either applied for the first time or skipped as already committed.
    """

    tables: ClassVar[dict[str, TableSpec]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.store = TableSet(spark, f"{folder}/tables", self.tables)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    def apply(self, batch_df: DataFrame, change: Change) -> None:
        """Write one micro-batch of the transformed stream. By default, upsert in update mode and append otherwise."""
        write = change.upsert if self.output_mode == "update" else change.append
        write(RESULT_TABLE, batch_df)

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query or resume it from the checkpoint. Without a ``trigger`` it stops once it has caught up.

        ``state_partitions`` cannot change after the first start, so size it for the job's lifetime row count; see
        ``estimate_state_partitions``. It defaults to the session's shuffle partitions.
        """
        stream_df = self.transform(*streams)
        return start_foreach_batch(
            stream_df,
            self.commit_batch,
            self.folder,
            self.output_mode,
            state_partitions,
            **trigger,
        )

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        change = self.store.begin()
        if batch_id <= change.before.notes.get("batch", -1):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(batch_df, change)
        change.commit(batch=batch_id)
        if (batch_id + 1) % MAX_FOLDERS == 0:
            self.store.compact(last_folders=MAX_FOLDERS)

    def result(self) -> DataFrame:
        """Return the result table as of the last committed batch."""
        return self.store.read(RESULT_TABLE)


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subfolders with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def estimate_state_partitions(spark: SparkSession, expected_rows: int) -> int:
    """Return the number of state partitions needed for ``expected_rows``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(expected_rows / ROWS_PER_STATE_PARTITION),
    )


def start_foreach_batch(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    output_mode: str = "append",
    state_partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler`` and checkpoints under ``folder``."""
    spark = rows.sparkSession
    writer = rows.writeStream.outputMode(output_mode).trigger(
        **(trigger or {"availableNow": True})
    )
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in STATE_STORE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _override_settings(spark, settings):
        return (
            writer.foreachBatch(batch_handler)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .start()
        )


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored afterwards."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
