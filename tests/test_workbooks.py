import random

import pytest

from parcelworth.operators.columns import MissingColumnsError
from parcelworth.plans import deliveries
from parcelworth.regions import nyc
from parcelworth.sources import workbooks
from parcelworth.sources.files import DECODED_BATCH_ROWS
from parcelworth.sources.sheet_cells import read_first_sheet_rows
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows
from tests.support.workbooks import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    MONEY,
    build_text_workbook,
    build_workbook,
)


def decode(spark, **files: bytes):
    df = create_small_dataframe(
        spark, list(files.items()), "file_path string, file_bytes binary"
    )
    return workbooks.decode_workbooks(df, "BOROUGH")


@pytest.mark.parametrize(
    "cell, text",
    [
        ("<c><v>42.0</v></c>", "42"),
        ("<c><v>4.875005E5</v></c>", "487500.5"),
        ("<c><v>1E-7</v></c>", "0.0000001"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>-1200</v></c>", "-1200"),
        ("<c><v>12345678901234567890</v></c>", "12345678901234567890"),
        (f'<c s="{MONEY}"><v>45382</v></c>', "45382"),
        (f'<c s="{BUILT_IN_DATE}"><v>45382</v></c>', "2024-03-31 00:00:00"),
        (f'<c s="{CUSTOM_DATE}"><v>45382.979166666664</v></c>', "2024-03-31 23:30:00"),
        (f'<c s="{CUSTOM_DATE}"><v>1</v></c>', "1900-01-01 00:00:00"),
        (f'<c s="{CUSTOM_DATE}"><v>99999999</v></c>', "99999999"),
        ('<c t="d"><v>2024-03-31T08:00:00Z</v></c>', "2024-03-31 08:00:00"),
        ('<c t="s"><v>0</v></c>', " rich & text\r"),
        ('<c t="inlineStr"><is><r><t>00</t></r><r><t>42 </t></r></is></c>', "0042 "),
        ('<c t="str"><f>A1</f><v>result</v></c>', "result"),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ('<c t="b"><v>1</v></c>', "true"),
    ],
)
def test_converts_cell_to_text(cell, text):
    shared_xml = "<si><r><t> rich &amp;</t></r><r><t> text_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    assert list(
        read_first_sheet_rows(build_workbook(f"<row>{cell}</row>", shared_xml))
    ) == [(1, [text])]


def test_supports_1904_date_system():
    row_xml = f'<row><c s="{BUILT_IN_DATE}"><v>1</v></c></row>'
    content = build_workbook(row_xml, options_xml='<workbookPr date1904="1"/>')
    assert list(read_first_sheet_rows(content)) == [(1, ["1904-01-02 00:00:00"])]


def test_handles_sparse_rows_and_columns():
    content = build_text_workbook([[None, "b", "", "d", ""], [], ["", None], ["a"]])
    assert list(read_first_sheet_rows(content)) == [
        (1, [None, "b", None, "d"]),
        (4, ["a"]),
    ]
    ((row_no, cells),) = read_first_sheet_rows(
        build_workbook('<row r="9"><c r="AB9"><v>1</v></c></row>')
    )
    assert (row_no, len(cells)) == (9, 28)


def test_reports_status_per_file(spark):
    # The corrupt files are synthetic.
    valid = build_text_workbook(
        [["borough sales"], [], [" BOROUGH\n", None, "LOT"], ["1"], ["Total"]]
    )
    rows_xml = "<row><c><v>1</v></c></row>" * (DECODED_BATCH_ROWS + 1)
    decoded_df = decode(
        spark,
        good=valid,
        cut=valid[:200],
        unclosed=build_workbook(rows_xml + "<row>"),
        too_wide=build_workbook('<row><c r="ZZZZZZZ1"><v>1</v></c></row>'),
        untitled=build_text_workbook([[None, "BOROUGH"]]),
        blank=build_text_workbook([]),
    )
    null_fields = (None, None, None)
    expected = [
        ("good", "ok", 3, ["BOROUGH", "LOT"], 2),
        *(
            (name, "unreadable", *null_fields)
            for name in ("cut", "unclosed", "too_wide")
        ),
        *((name, "no_header", *null_fields) for name in ("untitled", "blank")),
    ]
    assert_same_rows(workbooks.header_report(decoded_df), expected)
    files_with_rows = {
        row.file_path for row in workbooks.sheet_rows(decoded_df).collect()
    }
    assert files_with_rows == {"good", "untitled"}


@pytest.fixture
def two_layouts(spark):
    first = [["Title"], ["BOROUGH", "LOT", "LOT", "Sq. Ft"], ["1", "7", "8", "90"]]
    second = [["BOROUGH", "Sq. Ft", "lot", "LOT "], ["2", "50", "x", "9"], ["3"]]
    return decode(
        spark, first=build_text_workbook(first), second=build_text_workbook(second)
    )


def test_combining_layouts_preserves_all_named_columns(two_layouts):
    result_df = workbooks.rows_to_columns_with_extras(
        two_layouts, {"BOROUGH": "borough", "LOT": "lot"}
    )
    assert result_df.columns == [
        "file_path",
        "row_no",
        "borough",
        "lot",
        "other_columns",
    ]
    expected = [
        ("first", 3, "1", "7", {"Sq. Ft": "90"}),
        ("second", 2, "2", "9", {"Sq. Ft": "50", "lot": "x"}),
        ("second", 3, "3", None, {"Sq. Ft": None, "lot": None}),
    ]
    assert_same_rows(result_df, expected)


def test_reports_workbook_missing_required_column(spark):
    headers = list(nyc.REQUIRED_HEADERS)
    headers_without_price = [name for name in headers if name != "SALE PRICE"]
    decoded_df = decode(
        spark,
        whole=build_text_workbook([headers]),
        unpriced=build_text_workbook([headers_without_price]),
    )
    lot_columns = ["bbl", *nyc.SPEC.numerics, *nyc.SPEC.categoricals]
    lots_df = spark.range(1).selectExpr(*(f"id AS {name}" for name in lot_columns))
    skipped_df = nyc.prepare_tables(decoded_df, lots_df).unusable["skipped_files"]
    assert_same_rows(skipped_df, [("unpriced", "lacks SALE PRICE")])


def test_raises_when_header_is_missing_from_all_files(two_layouts):
    with pytest.raises(MissingColumnsError, match="workbooks: SALE PRICE$"):
        workbooks.require_headers(two_layouts, ["lot", "SALE PRICE"])


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_delivered_workbooks_match_reference_data(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rows = tables.database.table("workbook_rows").fetchall()
    assert_same_rows(deliveries.read_workbook_rows(spark, tables.path), rows)

    expected = [
        (
            path,
            "ok",
            header_row,
            [name for name in names if name is not None],
            num_data_rows,
        )
        for path, header_row, names in tables.expected("workbook_headers").fetchall()
        for num_data_rows in [
            sum(row[0] == path and row[1] > header_row for row in rows)
        ]
    ]
    report_df = deliveries.workbook_header_report(spark, tables.path)
    assert_same_rows(report_df.filter("status = 'ok'"), expected)


def test_corrupt_workbooks_do_not_fail_the_job(spark):
    # Simulate corruption by overwriting one random byte of a valid workbook.
    rng = random.Random(8)
    valid = build_text_workbook([["BOROUGH"], ["1"]])
    files = {}
    for i in range(1_000):
        content = bytearray(valid)
        content[rng.randrange(len(content))] = rng.randrange(256)
        files[str(i)] = bytes(content)
    report_df = (
        workbooks.header_report(decode(spark, **files))
        .groupBy("status", "data_rows")
        .count()
    )
    counts = {
        (status, data_rows): count for status, data_rows, count in report_df.collect()
    }
    assert (
        counts.keys() == {("ok", 1), ("unreadable", None)}
        and sum(counts.values()) == 1_000
    )
