"""Check that streams match batch results regardless of batch size, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from parcelworth.models.settings import QUICK
from parcelworth.operators import joins
from parcelworth.operators.columns import MissingColumnsError
from parcelworth.plans import valuations
from parcelworth.regions import fairfax
from parcelworth.sources import layered_tables
from parcelworth.streaming import deliveries, runner, sales
from parcelworth.streaming.runner import Pace
from tests.support.rows import assert_same_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMS = {
    sales.stream_prepare_fairfax: ("fairfax_sales", "prepared_fairfax_sales"),
    sales.stream_latest_sale_upsert: ("fairfax_sales", "latest_sale_per_parcel"),
    sales.stream_monthly_sales: ("fairfax_sales", "distinct_sales_by_month"),
    deliveries.stream_state_file_geocoding: (
        "sale_files",
        "state_sales_with_their_place",
    ),
    deliveries.stream_workbook_coverage: ("sale_files", "lot_coverage_by_borough"),
}


class IncrementalExtracts:
    """Extracts in which one table starts empty and arrives in four uneven, shuffled part files."""

    def __init__(self, tables, name: str, folder: Path):
        self.path = tables.with_tables(folder, **{name: None}).path
        self.landing = folder / f"{name}.parquet"
        self.landing.mkdir()
        table = tables.arrow(name)
        table = table.take(random.Random(6).sample(range(len(table)), len(table)))
        half = len(table) // 2
        self.parts = [table[:half], table[:0], table[half:-3], table[-3:]]

    def deliver(self, *part_indices: int) -> None:
        for index in part_indices:
            staging_path = self.landing / f"_part-{index}"
            pq.write_table(self.parts[index], staging_path)
            staging_path.rename(self.landing / f"part-{index}.parquet")


def expect_injected_failure():
    return pytest.raises(StreamingQueryException, match="stopped by the test")


def inject_failure_after_write(monkeypatch, last_batch: int) -> None:
    """Fail after `last_batch` is written but before it is committed, so a restart replays it."""

    def run_stream(stream, handle_batch, *args):
        def handle_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == last_batch:
                raise OSError("stopped by the test")

        runner.run_stream(stream, handle_then_fail, *args)

    for module in (sales, deliveries):
        monkeypatch.setattr(module, "run_stream", run_stream)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_handles_late_data_and_batch_replay(spark, odd, tmp_path, monkeypatch, job):
    table_name, query_name = STREAMS[job]
    source = IncrementalExtracts(odd, table_name, tmp_path / "input")
    output_dir = str(tmp_path / "output")
    assert job(spark, source.path, output_dir).isEmpty()

    source.deliver(0, 1, 2)
    with monkeypatch.context() as patch, expect_injected_failure():
        inject_failure_after_write(patch, last_batch=2)
        job(spark, source.path, output_dir, ONE_FILE_PER_BATCH)
    source.deliver(3)
    result = job(spark, source.path, output_dir, ONE_FILE_PER_BATCH)
    assert_same_rows(result, odd.expected(query_name).fetchall())


def test_upsert_recovers_from_partial_write(spark, small, tmp_path, monkeypatch):
    source = IncrementalExtracts(small, "fairfax_sales", tmp_path / "input")
    output_dir = str(tmp_path / "output")
    source.deliver(0)
    sales.stream_latest_sale_upsert(spark, source.path, output_dir)
    source.deliver(1, 2, 3)
    write_table = layered_tables.write_table

    def write_partially_then_fail(df, path):
        write_table(df.filter("sale_id % 10 = 0"), path)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(layered_tables, "write_table", write_partially_then_fail)
        sales.stream_latest_sale_upsert(spark, source.path, output_dir)
    result = sales.stream_latest_sale_upsert(spark, source.path, output_dir)
    assert_same_rows(result, small.expected("latest_sale_per_parcel").fetchall())


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    def make_batch(num_keys: int):
        return spark.range(num_keys).selectExpr("id", "1L AS n")

    def merge(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = layered_tables.LayeredTable(
        spark, str(tmp_path), merge(make_batch(0)).schema, merge
    )
    table.upsert(make_batch(5_000), 0)
    (base_layer,) = table.layers()
    for batch_id in (1, 2, 3, 3, 4):
        table.upsert(make_batch(100), batch_id)
    assert table.layers()[0] == base_layer and [
        layer.rows for layer in table.layers()
    ] == [5_000, 100]
    assert_same_rows(table.read().groupBy("n").count(), [(1, 4_900), (5, 100)])


def test_large_static_tables_are_read_and_sketched_once_per_stream(
    spark, small, tmp_path, like_a_cluster, monkeypatch
):
    source = IncrementalExtracts(small, "fairfax_sales", tmp_path / "input")
    source.deliver(0, 1, 2, 3)
    sketched_id_cols = []
    count_keys = joins.count_keys
    append_batch = sales.append_batch

    def spy_count_keys(df, keys):
        sketched_id_cols.append(df.columns[0])
        return count_keys(df, keys)

    def append_then_truncate_static_files(*args):
        append_batch(*args)
        for name in ("fairfax_address_points", "fairfax_dwellings"):
            (tmp_path / "input" / f"{name}.parquet").write_bytes(b"")

    monkeypatch.setattr(joins, "count_keys", spy_count_keys)
    monkeypatch.setattr(sales, "append_batch", append_then_truncate_static_files)
    result = sales.stream_prepare_fairfax(
        spark, source.path, str(tmp_path), ONE_FILE_PER_BATCH
    )
    assert_same_rows(result, small.expected("prepared_fairfax_sales").fetchall())
    assert sorted(sketched_id_cols) == ["dwelling_id", "point_id", *["sale_id"] * 4]


def test_streaming_scores_match_batch_scores(spark, odd, tmp_path, monkeypatch):
    source = IncrementalExtracts(odd, "fairfax_sales", tmp_path / "input")
    output_dir = str(tmp_path / "output")
    source.deliver(0, 1, 2, 3)
    settings = replace(QUICK, max_rounds=3)
    with monkeypatch.context() as patch, expect_injected_failure():
        inject_failure_after_write(patch, last_batch=2)
        sales.stream_score_new_sales(
            spark, source.path, output_dir, settings, ONE_FILE_PER_BATCH
        )
    scored = sales.stream_score_new_sales(
        spark, source.path, output_dir, settings, ONE_FILE_PER_BATCH
    )

    nowcast = valuations.fairfax_nowcast(spark, odd.path, settings=settings)
    new_sales = nowcast.filter("saledt > add_months(nowcast_date, -1)")
    expected = new_sales.select(*fairfax.KEY, "nowcast_prediction").collect()
    assert expected
    assert_same_rows(scored.select(*fairfax.KEY, "predictions"), expected, tolerance=0)


def test_streams_raw_files_and_reports_invalid_ones(spark, odd, tmp_path):
    tables = odd.with_tables(tmp_path / "input", sale_files=None)
    (tables.folder / "nys").mkdir()
    for file in odd.arrow("sale_files").to_pylist():
        if file["file_path"].startswith("nys/"):
            (tables.folder / file["file_path"]).write_bytes(file["file_bytes"])
    geocoded = deliveries.stream_state_file_geocoding(
        spark, tables.path, str(tmp_path), Pace(4)
    )
    assert_same_rows(geocoded, odd.expected("state_sales_with_their_place").fetchall())

    skipped = spark.read.parquet(f"{tmp_path}/geocoding/skipped_files").drop("batch")
    invalid_files = (
        odd.expected("state_file_faults")
        .filter("status <> 'ok'")
        .select("file_path, status")
    )
    assert_same_rows(skipped, invalid_files.fetchall())


def test_interval_trigger_polls_for_files_until_stopped(spark, small, tmp_path):
    source = IncrementalExtracts(small, "fairfax_sales", tmp_path / "input")
    trigger = Pace(interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            sales.stream_monthly_sales, spark, source.path, str(tmp_path), trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            source.deliver(0, 1, 2, 3)
            # The first call may return after a directory listing that began before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), small.expected("distinct_sales_by_month"))


def test_stream_error_names_missing_column(spark, small, tmp_path):
    without_price = small.arrow("fairfax_sales").drop_columns("price")
    with pytest.raises(MissingColumnsError, match="price"):
        sales.stream_monthly_sales(
            spark, small.with_tables(tmp_path, fairfax_sales=without_price).path
        )


def test_uses_rocksdb_state_store_and_restores_session_conf(spark, small, tmp_path):
    conf_before = spark.conf.getAll
    sales.stream_monthly_sales(spark, small.path, str(tmp_path))
    assert "RocksDB" in (tmp_path / "monthly_sales/progress/offsets/0").read_text()
    assert spark.conf.getAll == conf_before
