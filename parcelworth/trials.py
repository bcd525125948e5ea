"""Trial runs of the model jobs on the full dataset, with lightweight settings that take seconds.

The underlying jobs train at full size by default. Use these wrappers to smoke-test new input data
or a cluster, not to publish valuations. They write to a new directory in shared storage.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from parcelworth.models.settings import FULL_SIZE_PIPELINED, QUICK
from parcelworth.plans import backtests, fairness, model_reports, releases, valuations
from parcelworth.sources.extracts import Input
from parcelworth.streaming import sales

# A learning rate of 0.01 needs several hundred trees to compete with higher rates.
QUICK_SEARCH = replace(FULL_SIZE_PIPELINED, max_rounds=400, patience=20)


def dc_valuation_run(spark: SparkSession, data_dir: Input) -> DataFrame:
    return backtests.dc_valuation_run(spark, data_dir, settings=QUICK)


def fairfax_valuation_run(spark: SparkSession, data_dir: Input) -> DataFrame:
    return backtests.fairfax_valuation_run(spark, data_dir, settings=QUICK)


def nyc_backtest_run(spark: SparkSession, data_dir: Input) -> DataFrame:
    return backtests.nyc_backtest_run(spark, data_dir, settings=QUICK)


def wake_backtest_run(spark: SparkSession, data_dir: Input) -> DataFrame:
    return backtests.wake_backtest_run(spark, data_dir, settings=QUICK)


def custom_region_backtest(spark: SparkSession, data_dir: Input) -> DataFrame:
    return backtests.custom_region_backtest(spark, data_dir, settings=QUICK)


def leak_free_backtest(spark: SparkSession, data_dir: Input) -> DataFrame:
    return backtests.leak_free_backtest(spark, data_dir, settings=QUICK)


def percentile_band_backtest(spark: SparkSession, data_dir: Input) -> DataFrame:
    return backtests.percentile_band_backtest(spark, data_dir, settings=QUICK)


def run_all_regions(spark: SparkSession, data_dir: Input) -> DataFrame:
    return backtests.run_all_regions(spark, data_dir, settings=QUICK)


def dc_nowcast(spark: SparkSession, data_dir: Input) -> DataFrame:
    return valuations.dc_nowcast(spark, data_dir, settings=QUICK)


def fairfax_nowcast(spark: SparkSession, data_dir: Input) -> DataFrame:
    return valuations.fairfax_nowcast(spark, data_dir, settings=QUICK)


def nowcast_all_regions(spark: SparkSession, data_dir: Input) -> DataFrame:
    return valuations.nowcast_all_regions(spark, data_dir, settings=QUICK)


def explain_valuations(spark: SparkSession, data_dir: Input) -> DataFrame:
    return valuations.explain_valuations(spark, data_dir, settings=QUICK)


def revalue_as_of(spark: SparkSession, data_dir: Input) -> DataFrame:
    return valuations.revalue_as_of(spark, data_dir, settings=QUICK)


def value_all_parcels(spark: SparkSession, data_dir: Input) -> DataFrame:
    return valuations.value_all_parcels(spark, data_dir, settings=QUICK)


def valuation_intervals(spark: SparkSession, data_dir: Input) -> DataFrame:
    return valuations.valuation_intervals(spark, data_dir, settings=QUICK)


def monthly_revaluation(spark: SparkSession, data_dir: Input) -> DataFrame:
    return releases.monthly_revaluation(spark, data_dir, settings=QUICK)


def valuation_ratio_study(spark: SparkSession, data_dir: Input) -> DataFrame:
    return fairness.valuation_ratio_study(spark, data_dir, settings=QUICK)


def error_by_neighbourhood(spark: SparkSession, data_dir: Input) -> DataFrame:
    return fairness.error_by_neighbourhood(spark, data_dir, settings=QUICK)


def early_stopping_report(spark: SparkSession, data_dir: Input) -> DataFrame:
    return model_reports.early_stopping_report(spark, data_dir, settings=QUICK)


def learning_curves(spark: SparkSession, data_dir: Input) -> DataFrame:
    return model_reports.learning_curves(spark, data_dir, settings=QUICK)


def predictor_importance(spark: SparkSession, data_dir: Input) -> DataFrame:
    return model_reports.predictor_importance(spark, data_dir, settings=QUICK)


def backtest_error_by_segment(spark: SparkSession, data_dir: Input) -> DataFrame:
    return model_reports.backtest_error_by_segment(spark, data_dir, settings=QUICK)


def worst_valuations(spark: SparkSession, data_dir: Input) -> DataFrame:
    return model_reports.worst_valuations(spark, data_dir, settings=QUICK)


def tree_settings_search(spark: SparkSession, data_dir: Input) -> DataFrame:
    return model_reports.tree_settings_search(spark, data_dir, settings=QUICK_SEARCH)


def stream_score_new_sales(spark: SparkSession, data_dir: Input) -> DataFrame:
    return sales.stream_score_new_sales(spark, data_dir, settings=QUICK)
