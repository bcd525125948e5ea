"""Valuation jobs that score homes with the latest fold's model."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelworth.models.backtest import LATEST_FOLD, Backtest
from parcelworth.models.explanations import explain
from parcelworth.models.settings import FULL_SIZE, BoostingSettings
from parcelworth.operators.cleaning import MARKET_BAND, PriceBand
from parcelworth.operators.columns import column
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.folds import LATEST_MONTH_FOLD
from parcelworth.operators.ranking import exact_quantiles
from parcelworth.operators.unions import union_by_name
from parcelworth.plans.backtests import run_region_backtest, load_saved_model
from parcelworth.regions import REGIONS, dc, fairfax, resolve_regions, nys, wake
from parcelworth.regions.base import Region
from parcelworth.session import run_concurrently
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import resolve_output_dir
from parcelworth.sources.tables import create_small_dataframe

INTERVAL_QUANTILES = {"low": 0.1, "high": 0.9}


def dc_nowcast(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Score every prepared DC home as of its sale date and export the results as CSV."""
    extracts = Extracts.of(spark, data_dir)
    return run_region_backtest(
        dc.REGION, extracts, output_dir, settings, LATEST_MONTH_FOLD
    ).export_nowcast()


def fairfax_nowcast(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Score every prepared Fairfax sale as of its sale date and export the results as CSV."""
    extracts = Extracts.of(spark, data_dir)
    return run_region_backtest(
        fairfax.REGION, extracts, output_dir, settings, LATEST_MONTH_FOLD
    ).export_nowcast()


def nowcast_all_regions(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    regions: Sequence[str | Region] = tuple(REGIONS),
    band: PriceBand | Mapping[str, PriceBand] = MARKET_BAND,
    state_columns: FeatureSpec = nys.SPEC,
) -> DataFrame:
    """Backtest each region, export its errors and nowcast as CSV, and union the nowcasts.

    `regions` accepts built-in names and custom `Region` objects. `state_columns` is the feature
    spec for `nys`. `band` is a single price band or a mapping from region name to band. Rerunning a
    region overwrites only that region's outputs.
    """
    extracts, output_dir = Extracts.of(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )
    configured_regions = [
        nys.region_with_spec(state_columns) if r == "nys" else r for r in regions
    ]

    def run_nowcast(region: Region) -> DataFrame:
        region_band = (
            band.get(region.name, MARKET_BAND) if isinstance(band, Mapping) else band
        )
        run = run_region_backtest(
            region, extracts, output_dir, settings, band=region_band
        )
        run.publish(with_nowcast=True)
        return run.backtest.dated_for_nowcast(run.backtest.data.sales).select(
            lit(region.name).alias("region"),
            column(region.parcel).cast("string").alias("parcel"),
            column(region.spec.date).alias("sale_date"),
            column(region.spec.price).alias("price"),
            "nowcast_date",
            run.backtest.newest_prediction().alias("nowcast_prediction"),
        )

    tasks = [
        partial(run_nowcast, region) for region in resolve_regions(configured_regions)
    ]
    return union_by_name(run_concurrently(spark, *tasks))


def explain_valuations(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Compute the contribution of date, location and each attribute to every Fairfax nowcast.

    Each prediction equals `base_value * exp(sum of effects)`.
    """
    extracts = Extracts.of(spark, data_dir)
    backtest = run_region_backtest(
        fairfax.REGION, extracts, output_dir, settings, LATEST_MONTH_FOLD
    ).backtest
    if not backtest.models:
        effect_cols = [f"{name}_effect" for name in fairfax.SPEC.predictors]
        fields = [f"{name} bigint" for name in fairfax.KEY]
        fields += [
            f"{name} double"
            for name in ("nowcast_prediction", "base_value", *effect_cols)
        ]
        return create_small_dataframe(spark, [], ", ".join(fields))
    sales = backtest.data.sales
    model = backtest.models[LATEST_FOLD]
    contributions = explain(
        model, sales.filter(backtest.data.fit(LATEST_FOLD, settings).train)
    )
    explained = sales.withColumns(
        {"nowcast_prediction": model.predict(), "parts": contributions}
    )
    return explained.select(*fairfax.KEY, "nowcast_prediction", "parts.*")


def revalue_as_of(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Value each sold Fairfax home as of both its own sale date and the latest sale date."""
    extracts = Extracts.of(spark, data_dir)
    backtest = run_region_backtest(
        fairfax.REGION, extracts, output_dir, settings, LATEST_MONTH_FOLD
    ).backtest
    return backtest.dated_for_nowcast(backtest.data.sales).select(
        *fairfax.REGION.identifiers,
        "saledt",
        "nowcast_date",
        backtest.newest_prediction().alias("value_at_sale"),
        backtest.newest_prediction(as_of=col("nowcast_date")).alias("value_now"),
    )


def value_all_parcels(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Predict the current value of every geocoded Wake parcel, sold or not, with the saved model."""
    extracts = Extracts.of(spark, data_dir)
    run = run_region_backtest(
        wake.REGION, extracts, output_dir, settings, LATEST_MONTH_FOLD
    )
    saved_models = {
        fold: load_saved_model(spark, run.folder, fold) for fold in run.backtest.models
    }
    backtest = Backtest(run.backtest.data, saved_models)
    parcels = wake.geocode_parcels(
        extracts.table("wake_parcels"), extracts.table("wake_address_points")
    )
    return backtest.dated_for_nowcast(parcels).select(
        *wake.KEY,
        "pin_num",
        "nowcast_date",
        backtest.newest_prediction(as_of=col("nowcast_date")).alias("value_now"),
    )


def valuation_intervals(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Return 80% prediction intervals and a coverage flag for the latest month's Fairfax sales.

    The bounds use quantiles of the price-to-prediction ratio in the eight earlier folds.
    """
    extracts = Extracts.of(spark, data_dir)
    errors = run_region_backtest(
        fairfax.REGION, extracts, output_dir, settings
    ).write_errors()
    price = col("price")
    predicted = col("predictions")
    is_latest_fold = col("fold") == LATEST_FOLD
    ratios = exact_quantiles(
        errors.filter(~is_latest_fold), [], price / predicted, INTERVAL_QUANTILES
    )
    low, high = (predicted * lit(ratio) for ratio in ratios.first())
    return errors.filter(is_latest_fold & low.isNotNull()).select(
        *fairfax.KEY,
        "price",
        "predictions",
        low.alias("low_value"),
        high.alias("high_value"),
        price.between(low, high).alias("covered"),
    )
