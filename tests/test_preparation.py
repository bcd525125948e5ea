"""Tests for preparing raw source downloads and for the side outputs that preparation writes."""

import csv
from pathlib import Path

import pyarrow.compute as pc
import pytest

from parcelworth.operators.columns import MissingColumnsError
from parcelworth.plans import deliveries, preparation, quality
from parcelworth.regions import fairfax, wake
from parcelworth.sources.extracts import Extracts
from parcelworth.sources.schemas import EXTRACT_COLUMNS
from tests.support.rows import assert_same_rows, get_executed_plan

PREPARATION_JOBS = {
    preparation.prepare_dc: "prepared_dc_sales",
    preparation.prepare_fairfax: "prepared_fairfax_sales",
    preparation.prepare_nyc: "prepared_city_sales",
    preparation.prepare_nys: "geocoded_state_sales",
    preparation.prepare_wake: "prepared_wake_sales",
}


def write_raw_extracts(tables, output_dir: Path) -> str:
    """Write the extracts as published: CSVs with uppercase headers, plus individual sale files."""
    for name in EXTRACT_COLUMNS.keys() - {"sale_files"}:
        table = tables.arrow(name)
        columns = sorted(table.column_names)
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(column.upper().replace("_", " ") for column in columns)
            writer.writerows(row.values() for row in table.select(columns).to_pylist())
    for file in tables.arrow("sale_files").to_pylist():
        (output_dir / file["file_path"]).parent.mkdir(exist_ok=True)
        (output_dir / file["file_path"]).write_bytes(file["file_bytes"])
    return str(output_dir)


@pytest.fixture(scope="module")
def without_empty_text(odd, tmp_path_factory):
    """Return the `odd` tables with empty strings as nulls, since CSV cannot distinguish the two."""

    def nullify_empty_strings(table):
        for index, field in enumerate(table.schema):
            if field.type == "string":
                values = pc.if_else(pc.equal(table[index], ""), None, table[index])
                table = table.set_column(index, field, values)
        return table

    normalized = {
        name: nullify_empty_strings(odd.arrow(name)) for name in EXTRACT_COLUMNS
    }
    return odd.with_tables(tmp_path_factory.mktemp("nulls"), **normalized)


@pytest.fixture(scope="module")
def downloads(without_empty_text, tmp_path_factory):
    return write_raw_extracts(without_empty_text, tmp_path_factory.mktemp("downloads"))


@pytest.mark.parametrize("job", PREPARATION_JOBS, ids=lambda job: job.__name__)
def test_raw_downloads_yield_same_rows_as_tables(
    spark, without_empty_text, downloads, job
):
    assert_same_rows(
        job(spark, downloads), without_empty_text.expected(PREPARATION_JOBS[job])
    )


def test_audit_reports_empty_files_in_directory(spark, odd, downloads):
    audit = deliveries.state_file_audit(spark, downloads)
    assert_same_rows(audit, odd.expected("state_file_faults").fetchall())


def test_extract_paths_can_be_overridden(spark, small, tmp_path):
    paths = {name: f"{small.path}/{name}.parquet" for name in EXTRACT_COLUMNS}
    sales = wake.prepare(Extracts(spark, str(tmp_path), paths)).sales
    assert_same_rows(sales, small.expected("prepared_wake_sales").fetchall())
    with pytest.raises(FileNotFoundError, match="wake_parcels.csv"):
        wake.prepare(Extracts(spark, str(tmp_path)))


@pytest.mark.parametrize(
    "job, extract, column",
    [
        (preparation.prepare_dc, "dc_condos", "living_gba"),
        (preparation.prepare_fairfax, "fairfax_dwellings", "user13_desc"),
        (preparation.prepare_nyc, "nyc_tax_lots", "landuse"),
        (preparation.prepare_nys, "nys_address_points", "posttype"),
        (preparation.prepare_wake, "wake_address_points", "latitude"),
        (quality.validate_sale_extracts, "wake_parcels", "totsalprice"),
    ],
)
def test_error_names_missing_column(spark, small, tmp_path, job, extract, column):
    tables = small.with_tables(
        tmp_path, **{extract: small.arrow(extract).drop_columns(column)}
    )
    with pytest.raises(MissingColumnsError, match=f"{extract}: {column}$"):
        job(spark, tables.path)


def test_records_rejected_rows_and_skipped_files(spark, odd, tmp_path, caplog):
    preparation.prepare_nyc(spark, odd.path, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/nyc/rejected_rows")
    rejected = rejected.filter("file_path = 'nyc/odd.xlsx'")
    expected = [(5, "unreadable sale_price"), (6, "unreadable sale_date")]
    assert_same_rows(rejected.select("row_no", "reason"), expected)
    skipped = dict(spark.read.parquet(f"{tmp_path}/nyc/skipped_files").collect())
    assert (
        skipped.items()
        >= {"nyc/cut.xlsx": "unreadable", "nyc/blank.xlsx": "no_header"}.items()
    )
    assert "nyc/skipped_files" in caplog.text


def test_invalid_rows_are_quarantined_with_all_columns(spark, small, tmp_path):
    problems = quality.validate_sale_extracts(spark, small.path, str(tmp_path))
    invalid_ids = {
        row.objectid
        for row in problems.filter("source_table = 'wake_parcels'").collect()
    }
    parcels = small.arrow("wake_parcels").to_pylist()
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/wake_parcels").drop(
        "problems"
    )
    assert_same_rows(
        quarantined, [row.values() for row in parcels if row["objectid"] in invalid_ids]
    )


def test_predicate_pushdown_and_column_pruning(spark, small, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_executed_plan(fairfax.prepare(Extracts(spark, small.path)).sales)
    assert "EqualTo(saleval_desc,Valid and verified sale)" in plan
    assert "GreaterThan(price,100000.0)" in plan
    assert "recorded_at" not in plan and "Python" not in plan


def test_rerunning_region_overwrites_only_its_rows(spark, small, tmp_path):
    output_dir = str(tmp_path / "output")
    before = preparation.stack_regions(
        spark, small.path, output_dir, regions=["dc", "wake"]
    ).collect()
    empty_wake = small.with_tables(
        tmp_path / "input", wake_parcels=small.arrow("wake_parcels")[:0]
    )
    after = preparation.stack_regions(
        spark, empty_wake.path, output_dir, regions=["wake"]
    )
    assert_same_rows(after, [row for row in before if row.region == "dc"])
    assert_same_rows(
        preparation.stack_regions(spark, small.path, output_dir, regions=["wake"]),
        before,
    )


def test_merge_is_resumable_and_idempotent(spark, odd, tmp_path):
    table_path = str(tmp_path / "sales")
    sales = fairfax.prepare(Extracts(spark, odd.path)).sales
    preparation.merge_prepared_sales(sales.filter("sale_id % 2 = 0"), table_path)
    initial_files = set(tmp_path.rglob("*.parquet"))

    inserted = preparation.merge_prepared_sales(sales, table_path)
    assert inserted.count() == sales.filter("sale_id % 2 = 1").count()
    assert preparation.merge_prepared_sales(sales, table_path).isEmpty()
    assert_same_rows(spark.read.parquet(table_path).drop("sale_year"), sales)
    assert initial_files < set(tmp_path.rglob("*.parquet"))
