"""Test datasets: the provided extracts, plus edge-case and empty variants."""

import random
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from parcelworth.definitions import render_sql
from parcelworth.regions import nys
from parcelworth.sources.schemas import EXTRACT_COLUMNS
from tests.support.workbooks import read_workbook_with_regex, build_text_workbook


class Tables:
    """A directory of Parquet extracts, queried with DuckDB to compute expected results."""

    def __init__(self, folder: Path):
        self.folder, self.path = folder, str(folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def expected(self, query_name: str) -> duckdb.DuckDBPyRelation:
        return self.database.sql(render_sql(query_name))

    def frame(self, query_name: str) -> pd.DataFrame:
        return self.expected(query_name).df()

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in EXTRACT_COLUMNS:
            connection.from_arrow(self.arrow(name)).create(name)
        workbooks = connection.sql(
            r"SELECT file_path, file_bytes FROM sale_files WHERE file_path ~ 'nyc/[^/]*\.xlsx'"
        )
        rows = [
            {"file_path": path, "row_no": row_no, "cells": cells}
            for path, content in workbooks.fetchall()
            for row_no, cells in read_workbook_with_regex(content)
        ]
        types = {
            "file_path": pa.string(),
            "row_no": pa.int32(),
            "cells": pa.list_(pa.string()),
        }
        connection.from_arrow(pa.Table.from_pylist(rows, pa.schema(types))).create(
            "workbook_rows"
        )
        return connection

    def with_tables(self, folder: Path, **overrides: pa.Table | None) -> "Tables":
        """Copy the extracts to `folder`, applying `overrides`. A None value omits that extract."""
        folder.mkdir(exist_ok=True)
        for name in EXTRACT_COLUMNS:
            table = overrides[name] if name in overrides else self.arrow(name)
            if table is not None:
                pq.write_table(table, folder / f"{name}.parquet")
        return Tables(folder)


def write_empty_tables(source: Tables, folder: Path) -> Tables:
    return source.with_tables(
        folder, **{name: source.arrow(name)[:0] for name in EXTRACT_COLUMNS}
    )


# All data below is synthetic, including the malformed values and corrupt files.
_EDGE_CASE_DATES = [
    "2024/02/30 00:00:00+00",
    "2024/2/29 23:59:59+00",
    "2024/03/01 24:00:00+00",
    "2024/03/01 00:00:00+00\n",
    " 2024/03/01 00:00:00+00",
    "1500/01/01 00:00:00+00",
    "",
]
_EDGE_CASE_STRINGS = ["", " ", "null", "NULL", "É.`x`", 'a,"b"\r\nc\\']
_EDGE_CASE_DOUBLES = [
    float("nan"),
    float("inf"),
    -0.0,
    -250_000.0,
    100_000.0,
    2_000_000.0,
]
_HOT_KEYS = {
    "fairfax_sales": "parid",
    "dc_residential_units": "primary_address",
    "wake_parcels": "pin_num",
}
_NON_NULL_COLUMNS = {"objectid", "recorded_at"}


def write_edge_case_tables(source: Tables, folder: Path) -> Tables:
    """Write extracts with nulls, NaN, edge-case strings, duplicates, malformed files and key skew.

    In each skewed table, one hot key holds a third of the rows.
    """
    names = EXTRACT_COLUMNS.keys() - {"sale_files"}
    overrides = {name: _inject_edge_cases(name, source.arrow(name)) for name in names}
    files = source.arrow("sale_files")
    modified_at = datetime(2024, 9, 1, tzinfo=UTC)
    extra_files = [
        {"file_path": path, "modified_at": modified_at, "file_bytes": content}
        for path, content in _edge_case_files().items()
    ]
    overrides["sale_files"] = pa.concat_tables(
        [files, pa.Table.from_pylist(extra_files, files.schema)]
    )
    return source.with_tables(folder, **overrides)


def _inject_edge_cases(name: str, table: pa.Table) -> pa.Table:
    rng, rows = random.Random(name), table.to_pylist()
    if key_column := _HOT_KEYS.get(name):
        hot_key = pd.Series(table[key_column]).mode()[0]
        for row in rows[::3]:
            row[key_column] = hot_key
    for row in rows:
        for field in table.schema:
            if field.name not in _NON_NULL_COLUMNS and rng.random() < 0.04:
                row[field.name] = rng.choice([None, *_edge_case_values(field)])
    if name.startswith("dc_"):
        rows = list({row["objectid"]: row for row in rows}.values())
    if name.startswith(("dc_", "nyc_")):
        rows += rows[::9]
    elif name != "fairfax_sales":
        rows += [{**row, "objectid": -row["objectid"]} for row in rows[::9]]
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def _edge_case_values(field: pa.Field) -> list:
    if field.name in ("saledate", "saledt", "sale_date"):
        return _EDGE_CASE_DATES
    return {pa.string(): _EDGE_CASE_STRINGS, pa.float64(): _EDGE_CASE_DOUBLES}.get(
        field.type, [0, -1]
    )


def _edge_case_files() -> dict[str, bytes]:
    header = ",".join(nys.HEADER).encode()
    ragged_rows = b'\n\n"",,\r\n1,Ca\xf1on,3,"a\\",5,6,7,8,"x\r\n""y""",10\n,'
    columns = [
        "BOROUGH",
        " LOT\n",
        "BLOCK",
        "SALE PRICE",
        "SALE DATE",
        "TAX CLASS AT TIME OF SALE",
    ]
    sale_date = "2024-01-15 00:00:00"
    workbook = build_text_workbook(
        [
            [None, "BOROUGH in the wrong column"],
            [],
            [*columns, "LOT", None, "Broker's Note"],
            [
                "5",
                "1008",
                "5742",
                "500000.50",
                sale_date,
                "2B",
                "1",
                "unnamed",
                "corner",
            ],
            ["5", "1008", "5742", "$500,000", sale_date, "1"],
            ["5", "1008", "5742", "500000", "2024-02-30 00:00:00", "1"],
            ["5", "1008", "5742", "500000", None, "1"],
            ["5", "1008", "5742", "500000", sale_date, "4"],
            [None, "1008", "5742", "500000", sale_date, "1"],
            ["5", "-8", "5742", "500000", sale_date, "1"],
            ["5", "1008", "123456789012", "500000", sale_date, "1"],
            columns,
        ]
    )
    return {
        "nyc/odd.xlsx": workbook,
        "nyc/odd.XLSX": workbook,
        "nyc/old/odd.xlsx": workbook,
        "nyc/cut.xlsx": workbook[:300],
        "nyc/blank.xlsx": build_text_workbook([]),
        "nyc/nothing.xlsx": b"",
        "nys/NOTHING.CSV": b"",
        "nys/BLANK LINES.CSV": b"\r\n\n",
        "nys/HEADER.CSV": header,
        "nys/OTHER.CSV": b"a,b\n1\n1,2,3\n",
        "nys/ODD.CSV": b"\n" + header + ragged_rows,
    }
