from dataclasses import replace
from datetime import date

import pytest

from parcelworth.operators.columns import MissingColumnsError
from parcelworth.operators.encoding import CategoryEncoder, count_levels, look_up_levels
from parcelworth.operators.features import FeatureSpec
from parcelworth.sources.tables import create_small_dataframe, write_table
from tests.support.rows import assert_same_rows

SPEC = FeatureSpec("price", "day", ["id"], ["k"], row_order=["id"])
LEADING_COLUMNS = ["price", "day", "sale_day", "id"]


def make_sales_with_levels(spark, *levels):
    rows = [(1, date(1970, 1, 3), row_id, level) for row_id, level in enumerate(levels)]
    return create_small_dataframe(
        spark, rows, "price int, day date, id int, k string"
    ).repartition(3)


@pytest.mark.parametrize(
    "levels, row_order, indicators",
    [
        (["b", "a", None, "c"], ["id"], ["k_a", "k_c", "k_null"]),
        (["b", "a", None, "c"], [], ["k_b", "k_c", "k_null"]),
        ([None, "a"], ["id"], ["k_a"]),
        ([None], [], []),
    ],
)
def test_drops_first_seen_level_or_smallest_if_unordered(
    spark, levels, row_order, indicators
):
    sales_df = make_sales_with_levels(spark, *levels)
    encoder = CategoryEncoder.fit(sales_df, replace(SPEC, row_order=row_order))
    assert encoder.feature_table(sales_df).columns == LEADING_COLUMNS + indicators


def test_colliding_and_special_character_levels_get_distinct_columns(spark, tmp_path):
    sales_df = make_sales_with_levels(
        spark, "first", "17A", "17a", "null", None, 'a.`b`, "é"'
    )
    encoder = CategoryEncoder.fit(sales_df, SPEC)
    stored_df = write_table(
        encoder.feature_table(sales_df), str(tmp_path / "features")
    ).orderBy("id")
    assert stored_df.columns[4:] == [
        "k_17A",
        "k_17a_2",
        'k_a.`b`, "é"',
        "k_null",
        "k_null_2",
    ]
    assert stored_df.collect()[2] == (1.0, date(1970, 1, 3), 2.0, 2.0, 0, 1, 0, 0, 0)
    labels = [row[0] for row in stored_df.select(encoder.set_labels()).collect()]
    assert labels == [
        [],
        ["k_17A"],
        ["k_17a"],
        ["k_null"],
        ["k_null"],
        ['k_a.`b`, "é"'],
    ]


def test_unseen_levels_set_no_indicator_and_are_flagged(spark):
    train_df = make_sales_with_levels(spark, "a", "b", None)
    new_df = make_sales_with_levels(spark, "a", "b", None, "B", "null")
    one_hot_df = CategoryEncoder.fit(train_df, SPEC).feature_table(new_df)
    assert one_hot_df.filter("id = 3").first()[4:] == (0, 0)
    encoded_df = look_up_levels(new_df, "id", count_levels(train_df, SPEC), SPEC)
    expected = [
        (0, [], []),
        (1, ["k_b"], []),
        (2, ["k_null"], []),
        (3, [], ["k"]),
        (4, [], ["k"]),
    ]
    assert_same_rows(encoded_df, expected)


def test_high_cardinality_column_has_no_indicator_limit(spark):
    sales_df = spark.range(12_000).selectExpr("id", "CAST(id AS STRING) AS k")
    assert len(CategoryEncoder.fit(sales_df, SPEC).indicators()) == 11_999


def test_rejects_invalid_feature_specs(spark):
    with pytest.raises(ValueError, match="more than once: price"):
        FeatureSpec("price", "day", numerics=["PRICE"])
    with pytest.raises(MissingColumnsError, match="rooms"):
        FeatureSpec("price", "day", numerics=["rooms"]).check(
            make_sales_with_levels(spark)
        )
    with pytest.raises(TypeError, match="parsed to a date"):
        FeatureSpec("price", "k").check(make_sales_with_levels(spark))
