"""Shared storage for intermediate results and small files.

Data that must survive executor loss is written under `spark.checkpoint.dir`. Paths are resolved
through Hadoop, so any file system accessible to the cluster is supported.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if not current_dir or (
            configured_dir and urlparse(configured_dir).path not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file://{tempfile.mkdtemp(prefix='parcelworth-')}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, *subdirs: str
) -> str:
    """Return a job's output path under `output_dir`, defaulting to a new scratch directory."""
    root = output_dir.rstrip("/") if output_dir else new_scratch_dir(spark, "output")
    return "/".join([root, *subdirs])


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it can be reused even after executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(
    rows: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize as Parquet, enabling column pruning, predicate pushdown and size statistics."""
    return ScratchTable(rows, prefix, options).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Unlike `materialize`, this leaves no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and authority Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_empty_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of a directory's zero-byte files without holding the listing in memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.getLen() == 0 and status.isFile():
            yield status.getPath().getName()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as model metadata, as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small file as text, or return None if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Not atomic: an interrupted write may leave a partial file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers see either the old or the complete new content."""
    write_bytes(spark, f"{path}.partial", content)
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.partial")
    _, target_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, target_path, rename_options)


class ScratchTable:
    """A temporary Parquet table in its own directory, which iterative jobs can delete when done."""

    def __init__(
        self, rows: DataFrame, prefix: str, options: Mapping[str, str] | None = None
    ):
        self._spark = rows.sparkSession
        self._path = new_scratch_dir(self._spark, prefix)
        rows.write.options(**(options or {})).parquet(self._path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)

    def discard(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
