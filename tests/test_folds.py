from datetime import date

from parcelworth.operators.folds import NINE_MONTH_FOLDS, RollingFolds, get_latest_date
from parcelworth.sources.tables import create_small_dataframe

LATEST_DATE = date(2024, 3, 31)


def get_fold_assignments(
    spark, folds: RollingFolds, sale_date: date | None
) -> set[tuple[int, str]]:
    sales_df = create_small_dataframe(
        spark, [(1, sale_date), (2, LATEST_DATE)], "id int, day date"
    )
    assigned_df = folds.assign(
        sales_df, "day", get_latest_date(sales_df, "day")
    ).filter("id = 1")
    return {(row.fold, row.dataset) for row in assigned_df.collect()}


def test_cutoff_date_is_in_its_train_set_and_two_test_sets(spark):
    expected = {(1, "train"), (1, "test"), (2, "test")}
    assert get_fold_assignments(spark, NINE_MONTH_FOLDS, date(2024, 2, 29)) == expected


def test_fold_boundaries_are_offset_directly_from_latest_date(spark):
    expected = {(1, "train"), (2, "train"), (3, "test")}
    assert get_fold_assignments(spark, NINE_MONTH_FOLDS, date(2024, 1, 30)) == expected


def test_disjoint_folds_assign_date_to_one_split_per_fold(spark):
    folds = RollingFolds(disjoint=True, validation_months=1)
    expected = {(1, "train"), (2, "validation"), (3, "test")}
    assert get_fold_assignments(spark, folds, date(2024, 1, 31)) == expected


def test_null_dates_are_excluded_from_all_folds(spark):
    assert get_fold_assignments(spark, NINE_MONTH_FOLDS, None) == set()


def test_summary_includes_empty_splits(spark):
    sales_df = create_small_dataframe(
        spark, [(LATEST_DATE,), (LATEST_DATE,), (None,)], "day date"
    )
    summary = NINE_MONTH_FOLDS.summary(
        sales_df, "day", get_latest_date(sales_df, "day")
    ).collect()
    assert len(summary) == 18
    non_empty_splits = [row for row in summary if row[2:] != (0, None, None)]
    assert non_empty_splits == [(1, "test", 2, LATEST_DATE, LATEST_DATE)]
