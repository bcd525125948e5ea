"""Check that each job with a SQL equivalent matches it on regular, edge-case and empty tables."""

import pytest

from parcelworth.plans import (
    deliveries,
    features,
    fold_reports,
    linkage,
    preparation,
    prices,
    quality,
    yardsticks,
)
from parcelworth.streaming import deliveries as file_streams
from parcelworth.streaming import sales as sale_streams
from tests.support.rows import assert_same_rows
from tests.support.running import CLUSTER_LIKE_CONF, run_selected_jobs

SQL_QUERY_BY_JOB = {
    preparation.prepare_dc: "prepared_dc_sales",
    preparation.prepare_fairfax: "prepared_fairfax_sales",
    preparation.prepare_nyc: "prepared_city_sales",
    preparation.prepare_nys: "geocoded_state_sales",
    preparation.prepare_wake: "prepared_wake_sales",
    preparation.stack_regions: "sales_of_all_regions",
    preparation.merge_late_sales: "monthly_rows_around_a_merge",
    deliveries.stack_workbook_sales: "stacked_workbook_sales",
    deliveries.load_state_sale_files: "state_sales",
    deliveries.state_file_audit: "state_file_faults",
    deliveries.infer_csv_column_types: "state_column_types",
    deliveries.csv_export_round_trip: "exported_parcel_columns",
    linkage.lot_lookup: "one_tax_lot",
    linkage.unmatched_lot_sales: "sales_without_a_lot",
    linkage.lot_match_coverage: "boroughs_with_unmatched_sales",
    linkage.condo_link_audit: "condo_links",
    linkage.address_match_coverage: "address_matches_by_county",
    linkage.tolerant_address_match: "near_address_matches",
    linkage.join_fanout_audit: "multiplied_parcels",
    quality.validate_sale_extracts: "sale_extract_problems",
    quality.preparation_funnel: "preparation_step_counts",
    quality.top_validity_codes: "frequent_validity_codes",
    quality.filter_code_counts: "filter_code_shares",
    quality.repeated_sale_records: "sales_entered_again",
    quality.predictor_profile: "dc_predictor_statistics",
    prices.price_band_percentile: "sales_in_percentile_band",
    prices.fixed_band_loss_by_year: "yearly_band_losses",
    prices.monthly_price_trend: "monthly_median_prices",
    prices.comparable_sales: "nearest_comparables",
    features.category_levels: "fairfax_levels",
    features.dc_feature_table: "encoded_dc_sales",
    features.encode_with_stored_levels: "encoded_dwellings",
    features.category_drift: "fairfax_level_drift",
    features.best_split_per_predictor: "best_first_splits",
    fold_reports.sale_date_bounds: "date_span_by_region",
    fold_reports.rolling_folds: "wake_fold_members",
    fold_reports.fold_summary: "dc_fold_sizes",
    fold_reports.fold_leakage_audit: "fairfax_fold_overlaps",
    yardsticks.baseline_backtest: "mean_price_errors",
    yardsticks.assessed_value_accuracy: "assessed_value_errors",
    sale_streams.stream_prepare_fairfax: "prepared_fairfax_sales",
    sale_streams.stream_latest_sale_upsert: "latest_sale_per_parcel",
    sale_streams.stream_monthly_sales: "distinct_sales_by_month",
    file_streams.stream_state_file_geocoding: "state_sales_with_their_place",
    file_streams.stream_workbook_coverage: "lot_coverage_by_borough",
}


@pytest.fixture(scope="module", params=["medium", "odd", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exact_results(request, spark, tables, odd):
    """Run the selected jobs, using cluster-like config for the `odd` tables, which are skewed."""
    conf = CLUSTER_LIKE_CONF if tables is odd else {}
    for key, value in conf.items():
        spark.conf.set(key, value)
    results = run_selected_jobs(request, spark, tables.path)
    for key in conf:
        spark.conf.unset(key)
    return results


@pytest.mark.parametrize("job", SQL_QUERY_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(tables, medium, exact_results, job):
    schema, rows = exact_results[job].result()
    expected = tables.expected(SQL_QUERY_BY_JOB[job])
    assert schema.names == expected.columns
    assert_same_rows(rows, expected)
    assert rows or tables is not medium
