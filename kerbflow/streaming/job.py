"""Shared streaming job infrastructure: query startup and exactly-once micro-batch writes."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.sources.table import Table
from kerbflow.support.scratch import staging
from kerbflow.support.session import is_local

# New and duplicate rides can arrive arbitrarily late, so state cannot be evicted by a watermark.
# RocksDB keeps state on disk instead of the heap, and changelog checkpointing uploads only deltas.
STATE_STORE_CONFIGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STATE_PARTITIONS_CONF = "spark.kerbflow.statePartitions"

Sink = Callable[[DataFrame, int], None]

_QUERY_START_LOCK = threading.Lock()


def _get_state_partitions(spark: SparkSession) -> str:
    """Return the number of state store partitions.

    In local mode the default is capped at the core count, since more partitions only add overhead.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return spark.conf.get(STATE_PARTITIONS_CONF, str(num_partitions))


@contextmanager
def _use_state_store_configs(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults and the partition count for a new query to inherit."""
    with _QUERY_START_LOCK:
        overrides = {
            key: spark.conf.get(key, value)
            for key, value in STATE_STORE_CONFIGS.items()
        }
        overrides["spark.sql.shuffle.partitions"] = _get_state_partitions(spark)
        original_configs = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_configs.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@dataclass(frozen=True)
class StreamingJob:
    """A stream of ``updates`` and the ``sink`` that writes each micro-batch to ``table``."""

    updates: DataFrame
    sink: Sink
    table: Table
    checkpoint: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is the trigger interval. If omitted, process all available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self.sink)
        with _use_state_store_configs(self.updates.sparkSession):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table contents."""
        self.start().awaitTermination()
        return self.table.read().select(*self.table.schema.names)


def create_streaming_job(
    table: Table, updates: DataFrame, process_batch: Sink
) -> StreamingJob:
    """Create a job that stages each micro-batch of ``updates`` and passes it to ``process_batch``.

    ``process_batch`` must commit the batch ID as ``batch`` with its write. Spark replays the last
    batch after a failure, and the committed ID is used to skip it if it was already applied.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        with staging(table.spark) as stage:
            # Skipped batches must still be computed so that Spark's state store advances.
            staged_df = stage(batch_df)
            if batch_id > table.progress("batch", -1):
                process_batch(staged_df, batch_id)

    return StreamingJob(updates, sink, table, f"{table.path}/_checkpoint")
