"""Monthly valuation releases for all homes, using the better of the previous and retrained models.

A release is a directory containing a `model` and its predicted `values`. It is named by its date
and a hash of its inputs. It is committed only once its `release.json` exists and is immutable after
that. The `current` file points to the active release.
"""

import hashlib
import json
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelworth.functions.values import relative_error
from parcelworth.models.backtest import LATEST_FOLD, Backtest, run_backtest
from parcelworth.models.model import ValuationModel
from parcelworth.models.settings import FULL_SIZE, BoostingSettings
from parcelworth.models.store import load_model, save_model
from parcelworth.operators.folds import LATEST_MONTH_FOLD
from parcelworth.operators.joins import join_on
from parcelworth.regions import fairfax
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import (
    exists,
    resolve_output_dir,
    publish_bytes,
    materialize_parquet,
)
from parcelworth.sources.tables import create_small_dataframe, write_table

HOME_KEY = ["point_id", "dwelling_id", "parid"]
REVALUATION_SCHEMA = (
    "point_id bigint, dwelling_id bigint, parid string, old_date date, new_date date,"
    " old_value double, new_value double, value_change double, old_mape double, new_mape double,"
    " promoted boolean"
)


def monthly_revaluation(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Retrain with the latest Fairfax batch and return each home's previous and new values.

    The new model is `promoted` if its MAPE on the latest month of sales is no higher than the old
    model's. Releases are written to `fairfax/releases`.
    """
    extracts = Extracts.of(spark, data_dir)
    region_dir = resolve_output_dir(spark, output_dir, "fairfax")
    sales, in_latest_batch = fairfax.read_sales_with_latest_flag(extracts)
    points = fairfax.read_points(extracts)
    dwellings = fairfax.read_dwellings(extracts)

    def train(raw_sales: DataFrame) -> Backtest:
        prepared = fairfax.prepare_tables(raw_sales, points, dwellings).sales
        model_dir = f"{region_dir}/release_candidates"
        return run_backtest(
            prepared, fairfax.SPEC, settings, LATEST_MONTH_FOLD, model_dir
        )

    # Last month's run saved the model for the earlier sales, so it is reused without retraining.
    old_backtest = train(sales.filter(~in_latest_batch))
    new_backtest = train(sales)
    if not (old_backtest.models and new_backtest.models):
        return create_small_dataframe(spark, [], REVALUATION_SCHEMA)

    homes = materialize_parquet(join_on(dwellings, points, on="parid"), "homes")
    store = ReleaseStore(f"{region_dir}/releases", homes)
    old_date = _latest_sale_date(old_backtest)
    new_date = _latest_sale_date(new_backtest)
    old_release = store.publish(old_backtest.models[LATEST_FOLD], old_date)
    old_model = load_model(spark, f"{old_release}/model")
    new_model = new_backtest.models[LATEST_FOLD]

    test_sales = new_backtest.data.sales.filter(
        new_backtest.data.fit(LATEST_FOLD, settings).evaluate
    )
    errors = [
        relative_error(col("price"), model.predict())
        for model in (old_model, new_model)
    ]
    old_mape, new_mape = (
        test_sales.select(errors).toDF("old", "new").groupBy().avg().first()
    )
    promoted = new_mape <= old_mape
    new_release = store.publish(new_model if promoted else old_model, new_date)
    store.make_current(new_release)

    old_values, new_values = (
        spark.read.parquet(f"{release}/values").withColumnRenamed("value", name)
        for release, name in ((old_release, "old_value"), (new_release, "new_value"))
    )
    return old_values.join(new_values, HOME_KEY).select(
        *HOME_KEY,
        lit(old_date).alias("old_date"),
        lit(new_date).alias("new_date"),
        "old_value",
        "new_value",
        (col("new_value") / col("old_value") - 1).alias("value_change"),
        lit(old_mape).alias("old_mape"),
        lit(new_mape).alias("new_mape"),
        lit(promoted).alias("promoted"),
    )


@dataclass(frozen=True)
class ReleaseStore:
    """Manages the releases under `folder`. Each new release scores `homes`."""

    folder: str
    homes: DataFrame

    @cached_property
    def checksum(self) -> str:
        return str(self.homes.selectExpr("sum(CAST(hash(*) AS DECIMAL))").first()[0])

    def publish(self, model: ValuationModel, as_of: date) -> str:
        """Idempotently write the model and its valuations at `as_of`. Return the release path."""
        spark = self.homes.sparkSession
        manifest = json.dumps(
            {"date": str(as_of), "model": model.fingerprint, "homes": self.checksum}
        )
        release_dir = f"{self.folder}/{as_of}-{hashlib.sha256(manifest.encode()).hexdigest()[:12]}"
        if not exists(spark, f"{release_dir}/release.json"):
            save_model(spark, model, f"{release_dir}/model")
            values = self.homes.select(
                *HOME_KEY, model.predict(lit(as_of)).alias("value")
            )
            write_table(values, f"{release_dir}/values")
            publish_bytes(spark, f"{release_dir}/release.json", manifest.encode())
        return release_dir

    def make_current(self, release_dir: str) -> None:
        name = release_dir.removeprefix(f"{self.folder}/")
        publish_bytes(self.homes.sparkSession, f"{self.folder}/current", name.encode())


def _latest_sale_date(backtest: Backtest) -> date:
    return max(dataset.last_date for dataset in backtest.data.set_sizes)
