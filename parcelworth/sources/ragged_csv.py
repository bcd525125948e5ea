"""Decode many ragged CSV files in parallel on the executors.

Spark's CSV source cannot number a file's records, count their fields or skip a single file with
an unexpected header. Instead, one fast scan splits each file into chunks at record boundaries. The
chunks are then repartitioned and parsed, so that even a single large file is decoded in parallel.
"""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, nullif, sha2, size
from pyspark.sql.pandas.types import from_arrow_schema

from parcelworth.operators.joins import join_on
from parcelworth.session import limit_arrow_batch_size
from parcelworth.sources.files import DECODED_BATCH_ROWS, OK, iter_file_contents
from parcelworth.sources.storage import materialize

EMPTY = "empty"
BAD_HEADER = "bad_header"

# A quote opens a quoted field only at the start of a field. Anywhere else it is a literal.
_RECORD_PATTERN = rb"""[\r\n]*+(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"?|")++"""
_CHUNK_PATTERN = re.compile(rb"(?:%b){1,%d}+" % (_RECORD_PATTERN, DECODED_BATCH_ROWS))
_MAX_FIELD_SIZE = 2**31 - 1

_FILE_FIELDS = {
    "file_path": pa.string(),
    "status": pa.string(),
    "header_width": pa.int32(),
}
_CHUNK_SCHEMA = pa.schema(
    {**_FILE_FIELDS, "first_row_no": pa.int32(), "content": pa.binary()}
)
_DECODED_SCHEMA = pa.schema(
    {**_FILE_FIELDS, "row_no": pa.int32(), "fields": pa.list_(pa.string())}
)


def decode_csv_files(
    files: DataFrame, header: Sequence[str], encoding: str
) -> DataFrame:
    """Decode files into one row per record, numbered from 1 per file, with the header as row 0.

    `status` indicates whether the file is empty, matches `header` exactly, or has another header.
    The `encoding` must be ASCII-compatible, such as Latin-1 or UTF-8.
    """
    expected_header = list(header)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in iter_file_contents(batches):
            yield from _split_file(path, content, expected_header, encoding)

    def parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                records = list(_parse_records(chunk["content"], encoding)) or [[]]
                row_numbers = range(
                    chunk["first_row_no"], chunk["first_row_no"] + len(records)
                )
                file_metadata = [[chunk[name]] * len(records) for name in _FILE_FIELDS]
                yield pa.record_batch(
                    [*file_metadata, row_numbers, records], _DECODED_SCHEMA
                )

    limit_arrow_batch_size(files.sparkSession)
    num_partitions = max(
        files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    )
    return (
        files.mapInArrow(split_files, from_arrow_schema(_CHUNK_SCHEMA))
        .repartition(num_partitions, "file_path", "first_row_no")
        .mapInArrow(parse_chunks, from_arrow_schema(_DECODED_SCHEMA))
    )


def _split_file(
    path: str, content: bytes, expected_header: list[str], encoding: str
) -> Iterator[pa.RecordBatch]:
    header = next(_parse_records(content, encoding), [])
    status = OK if header == expected_header else BAD_HEADER if header else EMPTY
    chunks = _iter_chunks(content) if header else [b""]
    for first_row_no, chunk in zip(count(0, DECODED_BATCH_ROWS), chunks):
        yield pa.record_batch(
            [[path], [status], [len(header)], [first_row_no], [chunk]], _CHUNK_SCHEMA
        )


def _iter_chunks(content: bytes) -> Iterator[bytes]:
    offset = 0
    while match := _CHUNK_PATTERN.match(content, offset):
        yield match[0]
        offset = match.end()


def _parse_records(content: bytes, encoding: str) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding, newline="")
    return (fields for fields in csv.reader(lines) if fields)


def records_to_columns(decoded: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return the records of valid files as string columns. Missing and empty fields are null."""
    fields = [
        nullif(get("fields", position), lit("")).alias(name)
        for position, name in enumerate(header)
    ]
    valid_records = decoded.where((col("status") == OK) & (col("row_no") > 0))
    return valid_records.select("file_path", "row_no", *fields)


def record_report(decoded: DataFrame) -> DataFrame:
    """Report each file's status, record count and counts of records with extra or missing fields."""
    field_count_diff = size("fields") - col("header_width")
    return decoded.groupBy("file_path", "status").agg(
        count_if(col("row_no") > 0).alias("records"),
        count_if(field_count_diff > 0).alias("long_records"),
        count_if(field_count_diff < 0).alias("short_records"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Set each file's `copy_of` to the first path with identical content, or null if it is first."""
    digests = materialize(
        files.select("file_path", sha2("file_bytes", 256).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("file_path").alias("original"))
    return join_on(digests, originals, on="digest", few_matches=True).select(
        "file_path", nullif("original", "file_path").alias("copy_of")
    )
