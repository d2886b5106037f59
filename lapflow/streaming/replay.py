"""Replay static tables through a streaming job to test it on historical races."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapflow.runtime import run_concurrently, scratch_path
from lapflow.sources.files import FileStore
from lapflow.streaming.job import read_file_stream, estimate_state_partitions

DEFAULT_NUM_BATCHES = 3


class ReplaySource:
    """A file stream source that splits a table's unmodified rows round-robin into batches.

    Adjacent and duplicate rows therefore arrive in different batches, which is the worst case for a streaming job.
    """

    def __init__(self, rows: DataFrame, num_batches: int):
        spark = rows.sparkSession
        self._folder = scratch_path(spark, "replay")
        self._files = FileStore(spark, self._folder)
        batched_df = rows.withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        batched_df.write.parquet(f"{self._folder}/waiting", partitionBy="delivery")
        self._files.make_folder(f"{self._folder}/inbox")
        self.stream = read_file_stream(spark, f"{self._folder}/inbox", rows.schema)

    def deliver(self, batch_index: int) -> None:
        staging_path = f"{self._folder}/waiting/delivery={batch_index}"
        if self._files.exists(staging_path):
            self._files.move(staging_path, f"{self._folder}/inbox/{batch_index}")


def replay(
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay tables through the job launched by ``start_query``, restarting it from its checkpoint for each batch.

    Each table starts at a different batch offset, so related rows of two tables can arrive in either order.
    """
    sources = run_concurrently(
        tables[0].sparkSession,
        *(partial(ReplaySource, df, num_batches) for df in tables),
    )
    state_partitions = estimate_state_partitions(
        tables[0].sparkSession, sum(df.count() for df in tables)
    )
    for step in range(num_batches):
        for offset, source in enumerate(sources):
            source.deliver((step + offset) % num_batches)
        start_query(
            *(source.stream for source in sources), state_partitions=state_partitions
        ).awaitTermination()
