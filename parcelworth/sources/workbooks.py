"""Read Excel workbooks whose title rows and column order vary between files.

Workbooks are decoded in parallel on the executors. Each is handled by a single task, since a sheet
has at most about a million rows. Every decoded row includes its file's header, so aligning columns
by name needs no join and avoids skew from large files.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parcelworth.operators.columns import (
    MissingColumnsError,
    column,
    with_columns_no_pushdown,
)
from parcelworth.session import limit_arrow_batch_size
from parcelworth.sources.files import DECODED_BATCH_ROWS, OK, iter_file_contents
from parcelworth.sources.sheet_cells import (
    CORRUPT_FILE_ERRORS,
    SheetRow,
    read_first_sheet_rows,
)

UNREADABLE = "unreadable"
NO_HEADER = "no_header"

_DECODED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "status": pa.string(),
        "header_row": pa.int32(),
        "header": pa.list_(pa.string()),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)


def decode_workbooks(files: DataFrame, header_marker: str) -> DataFrame:
    """Decode each file's first sheet into one record per non-empty row.

    The header is the first row whose first cell contains `header_marker`; its column names are
    trimmed. A file with no rows, such as a corrupt one, produces a single record with a null
    `row_no` so that its `status` can be reported.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in iter_file_contents(batches):
            yield from _decode_file(path, content, header_marker)

    limit_arrow_batch_size(files.sparkSession)
    # Workbooks are compressed and slow to decode, so even a few megabytes are worth repartitioning.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, "file_path")
    return files.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))


def _decode_file(
    path: str, content: bytes, header_marker: str
) -> Iterator[pa.RecordBatch]:
    # Buffer the whole sheet, because corruption may only be detected at the end.
    file_metadata, chunks = (path, NO_HEADER, None, None), []
    try:
        for rows in batched(read_first_sheet_rows(content), DECODED_BATCH_ROWS):
            if file_metadata[1] == NO_HEADER and (
                header := _find_header(rows, header_marker)
            ):
                file_metadata = (path, OK, *header)
            chunks.append(_rows_to_arrays(rows))
    except CORRUPT_FILE_ERRORS:
        file_metadata, chunks = (path, UNREADABLE, None, None), []
    for row_numbers, cells in chunks or [_rows_to_arrays([(None, None)])]:
        metadata_arrays = [
            pa.repeat(pa.scalar(value, field.type), len(cells))
            for value, field in zip(file_metadata, _DECODED_SCHEMA)
        ]
        yield pa.record_batch(
            [*metadata_arrays, row_numbers, cells], schema=_DECODED_SCHEMA
        )


def _find_header(rows: Sequence[SheetRow], header_marker: str) -> SheetRow | None:
    for row_no, cells in rows:
        if header_marker in (cells[0] or ""):
            return row_no, [name and name.strip() for name in cells]
    return None


def _rows_to_arrays(rows: Sequence[tuple]) -> tuple[pa.Array, pa.Array]:
    row_numbers, cells = zip(*rows)
    return pa.array(row_numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return all decoded rows, including title and header rows."""
    return decoded_df.where(col("row_no").isNotNull()).select(
        "file_path", "row_no", "cells"
    )


def header_report(decoded_df: DataFrame) -> DataFrame:
    """Return each file's status, header row number, column names and data row count."""
    column_names = array_compact("header").alias("column_names")
    return decoded_df.groupBy("file_path", "status", "header_row", column_names).agg(
        F.sum(_is_below_header().cast("int")).alias("data_rows")
    )


def flag_missing_headers(
    decoded_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Set `status` to list any required columns that are missing from a file's header."""
    missing = array_except(lit(list(required_columns)), "header")
    status = concat(lit("lacks "), array_join(missing, ", "))
    return decoded_df.withColumn(
        "status", coalesce(when(size(missing) > 0, status), "status")
    )


def require_headers(decoded_df: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise `MissingColumnsError` if headers exist but a required column is absent from all."""
    headers_df = decoded_df.where(col("row_no") == col("header_row"))
    positions = headers_df.agg(
        *(F.max(array_position("header", name)) for name in required_columns)
    ).first()
    if missing := [
        name for name, position in zip(required_columns, positions) if position == 0
    ]:
        raise MissingColumnsError("the workbooks", missing)


def rows_to_columns(
    decoded_df: DataFrame, column_mapping: Mapping[str, str], *extra_cols: Column
) -> DataFrame:
    """Return the data rows below each header, with their cells extracted into named columns.

    `column_mapping` maps header names to output column names. If a header has duplicate names, the
    leftmost is used. Columns missing from a file are null.
    """
    column_exprs = {
        name: _cell_by_header(lit(header)) for header, name in column_mapping.items()
    }
    data_df = with_columns_no_pushdown(
        decoded_df.where(_is_below_header()), column_exprs
    )
    return data_df.select(
        "file_path", "row_no", *map(column, column_exprs), *extra_cols
    )


def rows_to_columns_with_extras(
    decoded_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Like `rows_to_columns`, but also collect unmapped columns into the `other_columns` map."""
    unmapped_names = array_except(_distinct_header_names(), lit(list(column_mapping)))
    other_columns = map_from_arrays(
        unmapped_names, transform(unmapped_names, _cell_by_header)
    )
    return rows_to_columns(
        decoded_df, column_mapping, other_columns.alias("other_columns")
    )


def _is_below_header() -> Column:
    return col("row_no") > col("header_row")


def _distinct_header_names() -> Column:
    return array_remove(array_distinct(array_compact("header")), "")


def _cell_by_header(name: Column) -> Column:
    return get("cells", array_position("header", name).cast("int") - 1)
