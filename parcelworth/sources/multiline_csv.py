"""Parallel reads of CSV files with multiline quoted fields, which Spark reads in one task each.

Files are split at line boundaries like plain text. A first pass computes each split's final quote
state for both possible initial states (inside or outside quotes). Chaining these transitions gives
each split's actual initial state. Tasks then assemble their lines into records, and only records
that span a split boundary are shuffled.
"""

from collections.abc import Iterator, Set
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parcelworth.functions.parsing import is_full_match
from parcelworth.sources.files import DECODED_BATCH_ROWS
from parcelworth.sources.storage import materialize_parquet

_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    f'(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}'
)

_SPLIT_FIELDS = {"file": pa.string(), "split": pa.int64()}
_SPLIT_END_STATES_SCHEMA = pa.schema(
    {**_SPLIT_FIELDS, "from_outside": pa.bool_(), "from_inside": pa.bool_()}
)
_FLAG_FIELDS = dict.fromkeys(["opens", "closes", "is_header"], pa.bool_())
_FRAGMENT_SCHEMA = pa.schema({**_SPLIT_FIELDS, **_FLAG_FIELDS, "record": pa.binary()})


def has_multiline_fields(spark: SparkSession, path: str) -> bool:
    line = col("value")
    return (
        not spark.read.text(path)
        .where(line.contains('"') & _ends_in_quotes(line))
        .isEmpty()
    )


def read_headers_and_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the file headers and the data rows as binary `record` columns, without trailing LFs."""
    line = col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        (line.contains('"') & _ends_in_quotes(line)).alias("from_outside"),
        (~line.contains('"') | _ends_in_quotes(concat(lit('"'), line))).alias(
            "from_inside"
        ),
        line.cast("binary").alias("line"),
    )
    join_lines = partial(
        _join_lines, _find_splits_starting_in_quotes(lines.drop("line"))
    )
    fragments = lines.mapInArrow(join_lines, from_arrow_schema(_FRAGMENT_SCHEMA))

    is_complete_data_row = col("opens") & col("closes") & ~col("is_header")
    merged = materialize_parquet(
        _merge_fragments(fragments.where(~is_complete_data_row)), "cut-records"
    )
    records = fragments.where(is_complete_data_row).unionByName(
        merged.where("NOT is_header"), True
    )
    return merged.where("is_header").select("record"), records.select("record")


def _ends_in_quotes(line: Column) -> Column:
    return is_full_match(line, _ENDS_IN_QUOTES_PATTERN)


def _find_splits_starting_in_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    # This collects one row per split, no more than the driver already holds to plan the scan.
    end_states = lines.mapInArrow(
        _compute_split_end_states, from_arrow_schema(_SPLIT_END_STATES_SCHEMA)
    ).collect()
    starting_in_quotes = set()
    for _, splits in groupby(sorted(end_states), itemgetter("file")):
        in_quotes = False
        for file, split, *transitions in splits:
            if in_quotes:
                starting_in_quotes.add((file, split))
            in_quotes = transitions[in_quotes]
    return starting_in_quotes


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span split boundaries. Each split has at most two such fragments."""
    window = Window.partitionBy("file").orderBy("split", desc("closes"))
    numbered = fragments.withColumn("number", count_if("opens").over(window))
    parts = sort_array(collect_list(struct("split", "record"))).record.cast(
        "array<string>"
    )
    return numbered.groupBy("file", "number").agg(
        bool_or("is_header").alias("is_header"),
        array_join(parts, "\n").cast("binary").alias("record"),
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
    return groupby(lines, itemgetter(0, 1))


def _compute_split_end_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, lines in _group_by_split(batches):
        end_states = [False, True]
        for _, _, *transitions in lines:
            end_states = [transitions[in_quotes] for in_quotes in end_states]
        yield pa.record_batch(
            [[value] for value in (*split, *end_states)], _SPLIT_END_STATES_SCHEMA
        )


def _join_lines(
    starting_in_quotes: Set[tuple[str, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, lines in _group_by_split(batches):
        fragments = _iter_fragments(
            lines, split in starting_in_quotes, header_due=split[1] == 0
        )
        for rows in batched(
            ((*split, *fragment) for fragment in fragments), DECODED_BATCH_ROWS
        ):
            yield pa.record_batch(list(zip(*rows)), _FRAGMENT_SCHEMA)


def _iter_fragments(
    lines: Iterator[tuple], in_quotes: bool, header_due: bool
) -> Iterator[tuple]:
    """Yield a split's complete and partial records with their `_FLAG_FIELDS` values.

    Empty lines outside quotes are skipped.
    """
    starts_record, parts = not in_quotes, []
    for _, _, *transitions, line in lines:
        if in_quotes or line.strip(b"\r"):
            parts.append(line)
            if not (in_quotes := transitions[in_quotes]):
                yield starts_record, True, header_due, b"\n".join(parts)
                starts_record, header_due, parts = True, False, []
    if parts:
        yield starts_record, False, header_due, b"\n".join(parts)
