"""Parquet table reads and idempotent writes."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelworth.operators.columns import select_columns
from parcelworth.sources.storage import exists, materialize


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = _to_struct_type(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns in `schema` from a table. Return an empty DataFrame if it does not exist."""
    schema = _to_struct_type(schema)
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return select_columns(spark.read.schema(schema).parquet(path), schema.names)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back."""
    _create_writer(rows, partition_by).mode("overwrite").parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def read_affected_partitions(
    rows: DataFrame, path: str, partition_by: str
) -> DataFrame:
    """Read only the table partitions whose values appear in `rows`."""
    partition_values = [
        row[0] for row in rows.select(partition_by).distinct().collect()
    ]
    partition_col = col(partition_by)
    partition_filter = partition_col.isin(
        [value for value in partition_values if value is not None]
    )
    if None in partition_values:
        partition_filter |= partition_col.isNull()
    return read_table(rows.sparkSession, path, rows.schema).where(partition_filter)


def append_new_rows(
    rows: DataFrame, path: str, key_cols: Sequence[str], partition_by: str
) -> DataFrame:
    """Append the rows whose keys are not already in the table, and return them.

    Existing files are never rewritten. The merge is idempotent: a rerun, even after a partial
    write, skips the keys already present and inserts only the remaining rows.
    """
    rows = materialize(rows)
    # New ids usually exceed all existing ones, so this filter lets Parquet skip nearly every file.
    in_key_range = col(key_cols[0]).between(
        *rows.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
    )
    existing_keys = (
        read_affected_partitions(rows, path, partition_by)
        .where(in_key_range)
        .select(*key_cols)
    )
    new_rows = materialize(
        rows.join(existing_keys, list(key_cols), "left_anti").select(*rows.columns)
    )
    _create_writer(new_rows, partition_by).mode("append").parquet(path)
    return new_rows


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _create_writer(rows: DataFrame, partition_by: str | None):
    if partition_by is None:
        return rows.write
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    return writer.option("partitionOverwriteMode", "static")
