"""Tests for model jobs on edge-case input, and for the two that train a single Fairfax model."""

import inspect
from dataclasses import replace

import pyarrow as pa
import pytest

from parcelworth.cli import discover_jobs
from parcelworth.models.settings import FULL_SIZE, QUICK
from parcelworth.models.store import load_model
from parcelworth.plans import prices, valuations
from tests.support.running import run_selected_jobs

TRAINING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "settings" in inspect.signature(job).parameters
}


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_jobs_default_to_full_size_settings(name):
    default = inspect.signature(TRAINING_JOBS[name]).parameters["settings"].default
    assert replace(default, pipelines=FULL_SIZE.pipelines) == FULL_SIZE


@pytest.mark.parametrize("job", [valuations.dc_nowcast, valuations.value_all_parcels])
def test_edge_case_predictors_yield_plausible_predictions(spark, odd, job):
    predictions = job(spark, odd.path, settings=QUICK)
    assert (
        all(1e4 < row[-1] < 1e7 for row in predictions.collect())
        and not predictions.isEmpty()
    )


def test_nowcast_is_empty_without_training_rows(spark, small, tmp_path):
    sales = small.arrow("fairfax_sales")
    same_day_sales = sales.set_column(
        2, "saledt", pa.repeat("2024/03/31 00:00:00+00", len(sales))
    )
    tables = small.with_tables(tmp_path, fairfax_sales=same_day_sales)
    assert valuations.fairfax_nowcast(spark, tables.path).isEmpty()


@pytest.fixture(scope="module")
def results_without_input(request, spark, empty):
    return run_selected_jobs(request, spark, empty.path)
