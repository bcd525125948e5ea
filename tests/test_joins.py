import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from parcelworth.operators.joins import (
    count_keys,
    join_on,
    plan_salt_buckets,
    with_match_count,
    filter_unmatched,
)
from parcelworth.regions import dc
from parcelworth.sources.extracts import Extracts
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows, get_executed_plan


def make_skewed_df(spark, hot_key, value_col: str, num_rows: int = 6_000):
    """Build a DataFrame in which a third of the rows are duplicates with the key `hot_key`."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, lit(hot_key)).otherwise(col("id") + 10).cast("bigint")
    return spark.range(0, num_rows, 1, 32).select(
        key.alias("key"), when(~is_hot, "id").alias(value_col)
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_duplicate_keys_fan_out_and_null_keys_never_match(spark):
    sales = create_small_dataframe(
        spark, [("a", 1), ("A", 2), (None, 3)], "key string, sale int"
    )
    points = create_small_dataframe(
        spark, [("a", 7), ("a", 8), (None, 9)], "key string, point int"
    )
    assert_same_rows(join_on(sales, points, on="key"), [("a", 1, 7), ("a", 1, 8)])
    assert_same_rows(filter_unmatched(sales, points, "key"), [("A", 2), (None, 3)])
    match_counts = with_match_count(sales, points, "key", "points")
    assert_same_rows(match_counts, [("a", 1, 2), ("A", 2, 0), (None, 3, 0)])


def test_column_name_collisions_are_suffixed_case_insensitively(spark):
    sales = create_small_dataframe(spark, [(1, "x")], "key int, BLOCK string")
    lots = create_small_dataframe(spark, [(1, 5)], "key int, block int")
    joined = join_on(sales, lots, lots, on="key")
    assert joined.columns == ["key", "BLOCK", "block_right", "block_right_2"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_left, hot_right", [(11, 12), (1, 1), (None, None)])
def test_salted_join_matches_plain_join(
    spark, like_a_cluster, how, hot_left, hot_right
):
    left = make_skewed_df(spark, hot_left, "a", 300)
    right = make_skewed_df(spark, hot_right, "b", 90)
    assert_same_rows(
        join_on(left, right, on="key", how=how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("hot_position", [0, 1, 2])
def test_hot_key_in_any_table_is_spread_across_partitions(
    spark, like_a_cluster, hot_position
):
    dfs = [spark.range(7_000).toDF("key") for _ in range(2)]
    dfs.insert(hot_position, make_skewed_df(spark, 1, "sale"))
    assert largest_task_share(dfs[0].join(dfs[1], "key").join(dfs[2], "key")) > 0.33
    assert largest_task_share(join_on(*dfs, on="key")) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rare_key_with_high_fanout_is_spread_across_partitions(
    spark, like_a_cluster, how
):
    key = when(col("id") % 50 == 0, -1).otherwise(col("id")).alias("key")
    left, right = (
        spark.range(0, 20_000, 1, 4).select(key, col("id").alias(n)) for n in "ab"
    )
    assert largest_task_share(left.join(right, "key", how)) > 0.85
    joined = join_on(left, right, on="key", how=how)
    assert largest_task_share(joined) < 0.25 and joined.count() == 400 * 400 + 19_600


def test_hot_key_in_single_input_partition_is_spread_across_partitions(
    spark, like_a_cluster
):
    key = when(col("id") < 3_000, 1).otherwise(col("id")).alias("key")
    sales = spark.range(0, 9_000, 1, 3).select(key, "id")
    lots = spark.range(9_000).toDF("key")
    assert largest_task_share(join_on(sales, lots, on="key")) < 0.25


def test_hot_null_key_is_spread_across_partitions(spark, like_a_cluster):
    sales = make_skewed_df(spark, None, "sale")
    lots = spark.range(100).toDF("key")
    assert largest_task_share(filter_unmatched(sales, lots, "key")) < 0.25


def test_uniform_keys_and_broadcast_joins_are_not_salted(spark):
    assert plan_salt_buckets([count_keys(spark.range(50_000), ["id"])] * 2, 2, 8) == [
        {},
        {},
    ]
    plan = get_executed_plan(
        join_on(make_skewed_df(spark, 1, "sale"), spark.range(9).toDF("key"), on="key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="outer"):
        join_on(spark.range(1), spark.range(1), on="id", how="outer")


def test_condos_are_joined_to_units_only_once(
    spark, small, like_a_cluster, monkeypatch
):
    sketched_files = []

    def spy_count_keys(df, keys):
        sketched_files.extend(df.inputFiles())
        return count_keys(df, keys)

    monkeypatch.setattr("parcelworth.operators.joins.count_keys", spy_count_keys)
    sales = dc.prepare(Extracts(spark, small.path)).sales
    assert (
        sum(
            "dc_residential_units" in file
            for file in [*sketched_files, *sales.inputFiles()]
        )
        == 1
    )
