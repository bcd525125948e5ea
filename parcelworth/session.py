"""SparkSession setup with recommended settings, and helpers for running jobs concurrently."""

import pickle
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Joins already salt their hottest keys. These two settings let AQE handle the remaining skew,
    # including in chained joins and in shuffles with too many partitions for exact block sizes.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Training runs many short Python tasks, each of which would otherwise wait for a TCP ACK.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing the call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs produce the same results on any other session."""
    builder = SparkSession.builder.appName("parcelworth")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB instead of the default 64 MB, unless already configured.

    Each task holds several copies of a batch, all outside Spark-managed memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for writes run and DataFrames created in this block.

    The files are deleted after execution. By default, Spark keeps them until a later garbage
    collection, which is too late for a long-running loop.
    """
    with _shuffle_cleanup_lock:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_object[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object with its class definition, so executors don't need the package installed.

    Each Python worker deserializes it once and caches it across tasks.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [submit_action(pool, spark, action) for action in actions]
        return [future.result() for future in futures]


def submit_action[T](
    pool: Executor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    """Submit an action in the caller's job group, so that cancelling the caller cancels it too.

    Each action needs its own wrapper: threads that share one also share, and overwrite, the
    local properties that Spark uses to propagate a query's configuration to its tasks.
    """
    return pool.submit(inheritable_thread_target(spark)(action))
