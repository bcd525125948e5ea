"""Jobs that build, write and profile model features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    posexplode,
)

from parcelworth.functions.values import sum_if
from parcelworth.models.backtest import LATEST_FOLD
from parcelworth.models.exact_splits import best_first_splits
from parcelworth.models.settings import BoostingSettings
from parcelworth.operators.columns import unpivot_values
from parcelworth.operators.encoding import CategoryEncoder, count_levels, look_up_levels
from parcelworth.operators.folds import (
    NINE_MONTH_FOLDS,
    TEST,
    TRAIN,
    RollingFolds,
    get_latest_date,
)
from parcelworth.operators.sketches import coalesce_for_sketching
from parcelworth.regions import dc, fairfax
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import (
    materialize,
    resolve_output_dir,
    materialize_parquet,
)
from parcelworth.sources.tables import write_table

_FAIRFAX_NUMERIC_SPEC = replace(fairfax.SPEC, date=None, categoricals=())


def category_levels(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Count the levels of each Fairfax categorical and flag the level dropped by encoding."""
    sales = fairfax.prepare(Extracts.of(spark, data_dir)).sales
    categoricals_df = materialize(
        sales.select(*fairfax.KEY, *fairfax.SPEC.categoricals)
    )
    return count_levels(categoricals_df, fairfax.SPEC)


def dc_feature_table(
    spark: SparkSession, data_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Write the DC feature table to `dc/features`, with one 0/1 column per indicator.

    Returns the written rows with the active indicators collapsed into one `indicators` column.
    """
    sales = materialize_parquet(dc.prepare(Extracts.of(spark, data_dir)).sales, "sales")
    encoder = CategoryEncoder.fit(sales, dc.SPEC)
    id_columns = ["kind", "objectid"]
    path = resolve_output_dir(spark, output_dir, "dc", "features")
    return write_table(encoder.feature_table(sales, id_columns), path).select(
        *id_columns,
        "price",
        "saledate",
        "sale_day",
        *dc.SPEC.numerics,
        encoder.set_labels(id_columns).alias("indicators"),
    )


def encode_with_stored_levels(
    spark: SparkSession, data_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Encode every Fairfax dwelling with levels fitted on sold homes, and flag unseen values.

    The levels are written to `fairfax/category_levels` and read back for encoding.
    """
    path = resolve_output_dir(spark, output_dir, "fairfax", "category_levels")
    levels = write_table(category_levels(spark, data_dir), path)
    dwellings = fairfax.read_dwellings(Extracts.of(spark, data_dir))
    return look_up_levels(dwellings, "dwelling_id", levels, fairfax.SPEC)


def predictor_bin_edges(
    spark: SparkSession, data_dir: Input, bins: int = 256
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each numeric Fairfax predictor.

    Uses the latest fold's training rows. Each edge is an observed value with a rank error of at
    most 0.05%. Edges repeat when a single value spans several bins.
    """
    sales = fairfax.prepare(Extracts.of(spark, data_dir)).sales
    sales = materialize(sales.select("saledt", *fairfax.SPEC.numerics))
    split_filters = NINE_MONTH_FOLDS.sets(
        LATEST_FOLD, col("saledt"), get_latest_date(sales, "saledt")
    )
    probabilities = expr(
        f"array({', '.join(f'{edge / bins}D' for edge in range(1, bins))})"
    )
    return (
        coalesce_for_sketching(sales.filter(split_filters[TRAIN]))
        .select(
            unpivot_values(_FAIRFAX_NUMERIC_SPEC.numeric_values(), "predictor", "value")
        )
        .groupBy("predictor")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, accuracy=2_000).alias("edges"),
        )
        .select("*", posexplode("edges").alias("position", "edge"))
        .select(
            "predictor", (col("position") + 1).alias("edge_no"), "value_count", "edge"
        )
    )


def category_drift(
    spark: SparkSession, data_dir: Input, folds: RollingFolds = NINE_MONTH_FOLDS
) -> DataFrame:
    """Measure train-to-test distribution drift for each fold and Fairfax categorical.

    `drift` is the total variation distance between the two distributions, from 0 to 1.
    """
    sales = fairfax.prepare(Extracts.of(spark, data_dir)).sales
    sales = materialize(sales.select("saledt", *fairfax.SPEC.categoricals))
    latest_date = get_latest_date(sales, "saledt")
    day = folds.merge_old_days(col("saledt"), latest_date).alias("day")
    daily_counts = (
        sales.select(
            day, unpivot_values(fairfax.SPEC.category_values(), "column_name", "level")
        )
        .groupBy("day", "column_name", "level")
        .count()
    )
    group_keys = ["fold", "column_name"]
    level_counts = (
        folds.assign(daily_counts, "day", latest_date)
        .groupBy(*group_keys, "level")
        .agg(
            sum_if(col("dataset") == TRAIN, col("count")).alias(TRAIN),
            sum_if(col("dataset") == TEST, col("count")).alias(TEST),
        )
    )
    # Safe to broadcast: one row per fold and column, regardless of data volume.
    totals = (
        level_counts.groupBy(*group_keys)
        .agg(F.sum(TRAIN).alias("train_rows"), F.sum(TEST).alias("test_rows"))
        .filter("train_rows > 0 AND test_rows > 0")
    )
    frequency_diff = F.abs(
        col(TRAIN) / col("train_rows") - col(TEST) / col("test_rows")
    )
    is_new_level = (col(TRAIN) == 0) & (col(TEST) > 0)
    return (
        level_counts.join(broadcast(totals), group_keys)
        .groupBy(*group_keys)
        .agg(
            (F.sum(frequency_diff) / 2).alias("drift"),
            count_if(is_new_level).alias("new_levels"),
            sum_if(is_new_level, col(TEST)).alias("new_level_rows"),
        )
    )


def best_split_per_predictor(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Find the best single Tweedie split per numeric Fairfax predictor, for feature screening."""
    sales = fairfax.prepare(Extracts.of(spark, data_dir)).sales
    sales = sales.select("price", *fairfax.SPEC.numerics)
    return best_first_splits(
        sales, _FAIRFAX_NUMERIC_SPEC, BoostingSettings(min_child_weight=0)
    )
