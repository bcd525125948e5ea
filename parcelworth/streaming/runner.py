"""Run streaming queries with exactly-once output across failures and restarts."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelworth.sources.tables import write_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Without an `interval`, the query processes all available data and terminates. With one, such as
    "5 minutes", it polls for new files until it is stopped.
    """

    files_per_batch: int | None = 1_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_settings: Pace,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its number, checkpointing under `output_dir`.

    After a restart, an unfinished batch is replayed with the same number and the same rows, so
    `process_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_settings.interval}
        if trigger_settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
    )
    query = _start_with_rocksdb(writer, stream_df.sparkSession)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_with_rocksdb(
    writer: DataStreamWriter, spark: SparkSession
) -> StreamingQuery:
    """Start the query with the RocksDB state store, unless the session configures a provider.

    RocksDB keeps unbounded state off the heap. The query reads this setting only at startup, so
    the session config is restored afterwards.
    """
    with _query_start_lock:
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def batch_path(table: str, batch_no: int) -> str:
    """Return a batch's partition path. A replay overwrites the partition, avoiding duplicates."""
    return f"{table}/batch={batch_no}"


def append_batch(rows: DataFrame, table: str, batch_no: int) -> None:
    write_table(rows, batch_path(table, batch_no))
