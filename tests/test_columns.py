import pytest
from pyspark.sql.functions import cbrt, col

from parcelworth.operators import columns
from parcelworth.operators.unions import union_by_name
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows, get_executed_plan


@pytest.fixture
def homes(spark):
    return create_small_dataframe(
        spark, [(1, "a", 2.0)], "id int, `sq.ft` string, `x``y` double"
    )


@pytest.mark.parametrize(
    "operation",
    [
        columns.select_columns,
        columns.drop_columns,
        columns.rename_columns,
        columns.require_columns,
    ],
)
def test_error_lists_all_missing_columns(homes, operation):
    with pytest.raises(columns.MissingColumnsError, match="beds, baths"):
        operation(homes, {"id": "a", "beds": "b", "baths": "c"})


def test_column_names_support_special_characters(homes):
    assert columns.select_columns(homes, ["x`y", "sq.ft"]).first() == (2.0, "a")
    assert columns.drop_columns(homes, ["sq.ft"]).columns == ["id", "x`y"]
    renamed_df = columns.rename_columns(homes, {"sq.ft": "area"})
    assert renamed_df.columns == ["id", "area", "x`y"]
    assert columns.select_common_columns(homes, renamed_df).columns == ["id", "x`y"]


def test_column_names_are_normalized_and_deduplicated():
    assert (
        columns.plain_name(" Parcel Identification  Number\n")
        == "parcel_identification_number"
    )
    names = columns.deduplicate_names(["a", "A", "a_2", "b"], taken=["B"])
    assert names == ["a", "A_2", "a_2_2", "b_2"]


def test_with_columns_no_pushdown_evaluates_expression_once(spark):
    df = columns.with_columns_no_pushdown(
        spark.range(5), {"id": cbrt("id"), "next": col("id") + 1}
    )
    filtered_df = df.filter("id > 0.5 AND id < 1.1")
    assert filtered_df.collect() == [(1.0, 2)]
    assert get_executed_plan(filtered_df).count("CBRT") == 1


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    df = create_small_dataframe(spark, [(1, "x")], "a int, b string")
    assert_same_rows(union_by_name([df, df.select("b", "a")]), [(1, "x"), (1, "x")])


def test_union_requires_matching_schemas_by_default(spark):
    houses_df = create_small_dataframe(
        spark, [(11, 1, 1, 2)], "code int, area int, rooms int, floors int"
    )
    condos_df = create_small_dataframe(
        spark, [("17A", 1.5, 3)], "code string, area double, rooms bigint"
    )
    with pytest.raises(TypeError, match="code, area, rooms"):
        union_by_name([houses_df, condos_df], fill_missing=True)
    with pytest.raises(columns.MissingColumnsError, match="floors"):
        union_by_name([houses_df, condos_df], widen=True)

    homes_df = union_by_name([houses_df, condos_df], fill_missing=True, widen=True)
    assert [dtype for _, dtype in homes_df.dtypes] == [
        "string",
        "double",
        "bigint",
        "int",
    ]
    assert_same_rows(homes_df, [("11", 1.0, 1, 2), ("17A", 1.5, 3, None)])
