"""Read and write CSV with a header row. Quotes are escaped by doubling; backslashes are literal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    decode,
    from_csv,
    inline,
    lit,
    lower,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    struct,
    to_json,
    when,
)

from parcelworth.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_unparseable,
    is_full_match,
)
from parcelworth.operators.columns import column, require_columns, select_columns
from parcelworth.sources.multiline_csv import (
    has_multiline_fields,
    read_headers_and_records,
)

_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "PERMISSIVE"}

# Patterns matching how CSV writers format each type, ordered from narrowest to widest type.
_TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"[+-]?\d+",
    "double": r"(?i:nan|[+-]?(?:inf|infinity|(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?))",
}


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    encoding: str = "utf-8",
    multiline: bool | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read a file, directory or glob as string columns, selecting `columns` by header name.

    Extra fields are dropped, and missing or empty fields are null. Files with mismatched headers
    fail the read instead of being aligned by position.

    Large files are read in parallel. This takes two extra passes if fields contain line breaks.
    If `multiline` is not specified, an initial scan detects whether they do.

    In a CRLF file, a CRLF inside a field is normalized to LF. To preserve it, set `line_end` to
    the line separator used by all files.
    """
    if multiline is None:
        multiline = has_multiline_fields(spark, path)
    read_options = {"encoding": encoding, "lineSep": line_end, "multiLine": multiline}
    df = spark.read.csv(
        path, header=True, enforceSchema=False, **read_options, **_CSV_OPTIONS
    )
    if multiline:
        df = _read_csv_in_splits(df, path, encoding, keep_crlf=line_end is not None)
    return df if columns is None else select_columns(df, columns, source=path)


def _read_csv_in_splits(
    unsplit_df: DataFrame, path: str, encoding: str, keep_crlf: bool
) -> DataFrame:
    """Read the same rows with multiple tasks per file. Fall back to `unsplit_df` for CR-only files."""
    headers, records = read_headers_and_records(unsplit_df.sparkSession, path)
    is_utf_8 = encoding.lower() == "utf-8"
    text = make_valid_utf8(col("record")) if is_utf_8 else decode("record", encoding)
    cr_pattern = r"\r\z" if keep_crlf else r"\r(?=\n|\z)"
    text = when(text.endswith("\r"), regexp_replace(text, cr_pattern, "")).otherwise(
        text
    )
    names = unsplit_df.columns
    schema = ", ".join(f"field_{position} string" for position in range(len(names)))
    fields = from_csv(text, schema, {**_CSV_OPTIONS, "lineSep": "\n"}).alias("fields")

    distinct_count = count_distinct(lower(to_json(fields)))
    num_distinct_headers, has_bare_cr = headers.agg(
        distinct_count, bool_or(text.contains("\r"))
    ).first()
    if has_bare_cr:
        return unsplit_df
    if num_distinct_headers > 1:
        raise ValueError(f"The headers of the files in {path} disagree.")
    return records.select(fields).select("fields.*").toDF(*names)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with UTF-8 CSV files that have a header row, preserving values verbatim."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to `types`. An invalid value fails the job and is shown in the error."""
    require_columns(df, types)
    return df.withColumns(
        {name: _cast_or_fail(name, type_) for name, type_ in types.items()}
    )


def _cast_or_fail(name: str, data_type: str) -> Column:
    text = column(name)
    if data_type == "string":
        return text
    # Exports often format integers as floats, e.g. 1950.0.
    normalized = regexp_replace(text, r"\.0+\z", "") if data_type == "bigint" else text
    value = normalized.try_cast(data_type)
    error_message = concat(
        lit(f"Column {name} holds text that is no {data_type}: "), text
    )
    return when(is_unparseable(text, value), raise_error(error_message)).otherwise(
        value
    )


def profile_column_types(df: DataFrame) -> DataFrame:
    """Count the plain integer and decimal values in each string column and infer its type."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            count(column(name)).alias("filled"),
            count_if(is_full_match(column(name), INTEGER_PATTERN)).alias(
                "whole_values"
            ),
            count_if(is_full_match(column(name), DECIMAL_PATTERN)).alias("numbers"),
        )
        for position, name in enumerate(df.columns, 1)
    ]
    non_null_count = col("filled")
    integer_count = col("whole_values")
    numeric_count = col("numbers")
    inferred_type = (
        when((non_null_count == 0) | (numeric_count < non_null_count), "string")
        .when(integer_count < numeric_count, "double")
        .otherwise("bigint")
    )
    return (
        df.agg(array(*column_stats).alias("tallies"))
        .select(inline("tallies"))
        .withColumns(
            {
                "decimal_values": numeric_count - integer_count,
                "inferred_type": inferred_type,
            }
        )
        .drop("numbers")
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values, in one extra pass.

    Unlike `profile_column_types`, this recognizes exponents, NaN, infinities and booleans.
    All-null columns remain strings.
    """

    def infer_type(text: Column) -> Column:
        type_checks = {
            type_: is_full_match(text, pattern)
            & ~is_unparseable(text, text.try_cast(type_))
            for type_, pattern in _TYPE_PATTERNS.items()
        }
        return coalesce(
            *(
                when(bool_and(is_valid), type_)
                for type_, is_valid in type_checks.items()
            )
        )

    inferred_types = df.agg(*(infer_type(column(name)) for name in df.columns)).first()
    return cast_columns(
        df, {name: type_ or "string" for name, type_ in zip(df.columns, inferred_types)}
    )
