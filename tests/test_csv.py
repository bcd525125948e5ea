import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from parcelworth.operators.columns import MissingColumnsError
from parcelworth.sources import ragged_csv
from parcelworth.sources.csv_tables import (
    cast_columns,
    read_csv,
    with_inferred_types,
    write_csv,
)
from parcelworth.sources.files import DECODED_BATCH_ROWS, skipped_files
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows


def test_round_trip_preserves_edge_case_strings_and_numbers(spark, tmp_path):
    rng = random.Random(4)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "NULL",
        "é🏠",
        "#",
        "007",
        "\0",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3_000)]
    rows = [
        (text, rng.uniform(-1, 1) * 10 ** rng.randint(-9, 20), text) for text in texts
    ]
    rows += [
        ("x" * 200_000, float("nan"), None),
        (None, float("-inf"), "y"),
        (None, None, None),
    ]
    path = str(tmp_path / "export")
    write_csv(
        create_small_dataframe(
            spark, [("old", 0.0, "old")], "a string, b double, c string"
        ),
        path,
    )
    write_csv(
        create_small_dataframe(spark, rows, "a string, b double, c string").repartition(
            3
        ),
        path,
    )
    assert_same_rows(
        cast_columns(read_csv(spark, path), {"b": "double"}), rows, tolerance=0
    )


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    write_csv(
        create_small_dataframe(spark, [(' x "y",\\\nz ', 1)], "a string, b int"),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="") as file:
        assert list(csv.reader(file)) == [["a", "b"], [' x "y",\\\nz ', "1"]]


def test_reads_ragged_latin_1_rows_by_column_name(spark, tmp_path):
    (tmp_path / "one.CSV").write_bytes(
        "a,b,c\r\n1,Cañon,3,4,5\r\n007,2\r\n".encode("iso-8859-1")
    )
    (tmp_path / "draft.csv").write_text("a,b,c\n9,9,9\n")
    df = read_csv(spark, f"{tmp_path}/*.CSV", ["c", "b", "a"], encoding="iso-8859-1")
    assert_same_rows(df, [("3", "Cañon", "1"), (None, "2", "007")])
    with pytest.raises(MissingColumnsError, match="price"):
        read_csv(spark, f"{tmp_path}/*.CSV", ["a", "price"])


@pytest.mark.parametrize("field", ['"a, ""b"""', '"a,\n""b"""'])
def test_large_file_is_partitioned_even_with_multiline_fields(
    spark, configure, tmp_path, field
):
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    many_quotes = '"' + 'x""' * 50_000 + '"'
    (tmp_path / "one.csv").write_text(
        "a,b\n" + '1,"x"\n' * 30_000 + f"{many_quotes},{field}\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert df.count() == 30_001 and df.filter("b LIKE 'a,_\"b\"'").count() == 1


@pytest.mark.parametrize(
    "line_end, encoding", [("\n", "utf-8"), ("\r\n", "iso-8859-1"), ("\r", "utf-8")]
)
def test_records_spanning_split_boundaries_are_read_intact(
    spark, configure, tmp_path, line_end, encoding
):
    configure("spark.sql.files.maxPartitionBytes", 3_000)
    rng = random.Random(5)
    texts = ["".join(rng.choices('",\n\nñx', k=rng.randint(1, 60))) for _ in range(300)]
    rows = [*zip(texts, reversed(texts)), ("line\n" * 2_000, "last")]
    with (tmp_path / "one.csv").open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("a", "b"), (), *rows, "1", "123"]
        )
    expected = [*rows, ("1", None), ("1", "2")]
    assert_same_rows(read_csv(spark, str(tmp_path), encoding=encoding), expected)


def test_explicit_line_end_preserves_crlf_inside_fields(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'a,b\r\n1,"x\r\ny"\r\n')
    assert read_csv(spark, str(tmp_path)).collect() == [("1", "x\ny")]
    assert read_csv(spark, str(tmp_path), line_end="\r\n").collect() == [
        ("1", "x\r\ny")
    ]


def test_rejects_files_with_mismatched_header_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_csv(spark, str(tmp_path)).collect()
    (tmp_path / "two.csv").write_text('b,a\n2,"two\nlines"\n')
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path))


def test_value_in_last_row_widens_inferred_type(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "a,b,c,d\n" + "1,1,1,\n" * 20_000 + "-2,2.5,12A,\n"
    )
    typed_df = with_inferred_types(read_csv(spark, str(tmp_path)))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert typed_df.filter("a < 0").collect() == [(-2, 2.5, "12A", None)]


@pytest.mark.parametrize(
    "table, name", [("fairfax_address_points", "x"), ("nyc_tax_lots", "bbl")]
)
def test_exported_doubles_are_inferred_as_doubles(spark, small, tmp_path, table, name):
    source_df = spark.read.parquet(f"{small.path}/{table}.parquet")
    write_csv(source_df, str(tmp_path / "export"))
    typed_df = with_inferred_types(read_csv(spark, str(tmp_path / "export"))).select(
        name
    )
    assert typed_df.dtypes == [(name, "double")]
    assert_same_rows(typed_df, source_df.select(name), tolerance=0)


def test_special_numbers_and_booleans_are_inferred(spark, tmp_path):
    lines = [
        "a,b,c,d,e",
        "NaN,true,9223372036854775807,1,1",
        f"-Infinity,FALSE,+1,{'9' * 19},1d",
    ]
    (tmp_path / "one.csv").write_text("\n".join([*lines, ".5e-3,,,,"]))
    typed_df = with_inferred_types(read_csv(spark, str(tmp_path)))
    assert list(dict(typed_df.dtypes).values()) == [
        "double",
        "boolean",
        "bigint",
        "double",
        "string",
    ]
    assert typed_df.filter("NOT b").collect() == [(float("-inf"), False, 1, 1e19, "1d")]


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_cast_reports_column_and_value(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    years_df = create_small_dataframe(spark, [("1950.0",), (None,)], "year string")
    assert cast_columns(years_df, {"year": "bigint"}).collect() == [(1950,), (None,)]
    with pytest.raises(
        PySparkException, match="year holds text that is no bigint: old"
    ):
        cast_columns(
            create_small_dataframe(spark, [("old",)], "year string"), {"year": "bigint"}
        ).collect()


def decode(spark, **files: bytes):
    files_df = create_small_dataframe(
        spark, list(files.items()), "file_path string, file_bytes binary"
    )
    return ragged_csv.decode_csv_files(files_df, ["a", "b"], "iso-8859-1")


def test_decode_numbers_records_and_reports_skipped_files(spark):
    valid_csv = b'a,b\r\n\r\n"x\r\n""y""",\\\n\xf1\x85,"",surplus\n 007 '
    decoded_df = decode(spark, good=valid_csv, swapped=b"b,a\n1,2", nothing=b"\n")
    expected = [(1, 'x\r\n"y"', "\\"), (2, "ñ\x85", None), (3, " 007 ", None)]
    assert_same_rows(
        ragged_csv.records_to_columns(decoded_df, ["a", "b"]).drop("file_path"),
        expected,
    )
    assert_same_rows(
        skipped_files(decoded_df), [("swapped", "bad_header"), ("nothing", "empty")]
    )
    assert ragged_csv.record_report(decoded_df).filter("status = 'ok'").first()[2:] == (
        3,
        1,
        1,
    )


def test_long_files_and_long_fields_are_not_truncated(spark):
    row_count = 2 * DECODED_BATCH_ROWS + 5
    content = b"a,b\n" + b"".join(b"%d,\n" % row_no for row_no in range(1, row_count))
    decoded_df = decode(spark, long=content + b"%d," % row_count + b"x" * 300_000)
    records_df = ragged_csv.records_to_columns(decoded_df, ["a", "b"]).filter(
        "a = row_no"
    )
    assert records_df.selectExpr("count(*)", "max(length(b))").first() == (
        row_count,
        300_000,
    )


def test_large_file_with_arbitrary_content_is_decoded_in_parallel(spark):
    # Fuzz the input so every combination of quotes and line endings lands on a split boundary.
    tokens = random.Random(7).choices(
        ['"', '""', ",", "\n", "\r", "\r\n", "x", "ñ"], k=700_000
    )
    text = "a,b\n" + "".join(tokens)
    expected = [
        fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
    ]
    decoded_df = decode(spark, noisy=text.encode("iso-8859-1"))
    records = sorted(
        decoded_df.selectExpr("row_no", "fields", "spark_partition_id()").collect()
    )
    assert [record[:2] for record in records] == list(enumerate(expected))
    assert len({record[2] for record in records}) > 1
