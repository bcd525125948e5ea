"""Read raw source files from a table or directory as rows of `file_path` and `file_bytes`."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from parcelworth.sources.storage import list_empty_files
from parcelworth.sources.tables import create_small_dataframe

OK = "ok"

# Rows per Arrow batch that a file decoder returns to Spark.
DECODED_BATCH_ROWS = 10_000

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class FileSource:
    """The files directly inside `folder` whose names end in `suffix` (case-sensitive)."""

    folder: str
    suffix: str

    def among(self, files: DataFrame) -> DataFrame:
        """Filter a batch or streaming DataFrame of files to those belonging to this source."""
        path = col("file_path")
        pattern = rf"\A{re.escape(self.folder)}/[^/]*{re.escape(self.suffix)}\z"
        # The prefix filter is pushed down to the Parquet scan to skip other sources' row groups.
        matches_source = path.startswith(f"{self.folder}/") & path.rlike(pattern)
        return files.filter(matches_source).select("file_path", "file_bytes")

    def load(self, reader, location: str) -> DataFrame:
        """Load the non-empty files in `location` with a batch or streaming reader."""
        return (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", f"*{self.suffix}")
            .load(location)
            .select(self._relative(col("path")), col("content").alias("file_bytes"))
        )

    def empty_files(self, spark: SparkSession, location: str) -> DataFrame:
        """Return the zero-byte files in `location`, which Spark's file scan skips."""
        files = [
            (f"{self.folder}/{name}", b"")
            for name in list_empty_files(spark, location)
            if name.endswith(self.suffix) and not name.startswith(("_", "."))
        ]
        return create_small_dataframe(
            spark, files, "file_path string, file_bytes binary"
        )

    def _relative(self, path: Column) -> Column:
        name = substring_index(path, "/", -1)
        return concat(lit(f"{self.folder}/"), name).alias("file_path")


def iter_file_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield the path and content of each file in a task's Arrow batches."""
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["file_bytes"]):
            yield path.as_py(), content.as_py()


def skipped_files(decoded: DataFrame) -> DataFrame:
    """Return the `file_path` and `status` of each decoded file whose status is not OK."""
    return decoded.filter(col("status") != OK).select("file_path", "status").distinct()
