import random

import numpy as np
from pyspark.sql.functions import col, desc

from parcelworth.operators.ranking import exact_quantiles, running_totals, top_per_group
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows, get_executed_plan


def test_running_totals_accumulate_across_partitions(spark, like_a_cluster):
    sizes = {"large": 500, None: 120, "single": 1}
    rows = [
        (group, step, step % 7) for group, size in sizes.items() for step in range(size)
    ]
    df = create_small_dataframe(spark, rows, "group string, step int, amount bigint")
    amounts = [step % 7 for step in range(500)]
    expected = [
        (*row, sum(amounts[: row[1]]), sum(amounts[: sizes[row[0]]])) for row in rows
    ]
    totals = running_totals(df, ["group"], "step", ["amount"])
    assert_same_rows(totals, expected)
    assert "SinglePartition" not in get_executed_plan(totals)


def test_quantiles_are_exact(spark, like_a_cluster):
    rng = random.Random(1)
    groups = {
        "spread": [rng.uniform(-5, 5) for _ in range(401)],
        "ties": [float(rng.choice([0, 0, 0, 1, 9])) for _ in range(200)],
        None: [3.0, 4.0],
        "single": [8.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_small_dataframe(
        spark, [*rows, ("no values", None)], "group string, value double"
    )
    probabilities = {"least": 0, "low": 0.05, "median": 0.5, "high": 0.95, "most": 1}
    expected = [
        (group, *np.quantile(values, list(probabilities.values())).tolist())
        for group, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["group"], col("value"), probabilities), expected
    )


def test_quantile_at_integer_rank_has_no_rounding_error(spark):
    assert 0.07 * 100 != 7
    assert exact_quantiles(
        spark.range(101), [], col("id"), {"low": 0.07}
    ).collect() == [(7.0,)]
    assert exact_quantiles(spark.range(0), [], col("id"), {"low": 0.07}).collect() == [
        (None,)
    ]


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1_000, 1, 4).withColumn("group", col("id") % 2)
    top_df = top_per_group(df, ["group"], [desc("id")], 2)
    assert_same_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[-1]
