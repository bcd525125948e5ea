"""The valuation model as `pyspark.ml` stages, for use in pipelines and with evaluators."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasPredictionCol, HasValidationIndicatorCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from parcelworth.models.binning import Binning, find_cuts
from parcelworth.models.model import ValuationModel
from parcelworth.models.settings import FULL_SIZE, BoostingSettings
from parcelworth.models.training import FitSpec, train_models
from parcelworth.operators.columns import column
from parcelworth.operators.encoding import CategoryEncoder
from parcelworth.operators.features import FeatureSpec
from parcelworth.sources.storage import materialize


class TweedieTreesModel(Model, HasPredictionCol):
    """Transformer that adds a prediction column from a fitted or loaded `ValuationModel`."""

    def __init__(self, valuation: ValuationModel, predictionCol: str = "prediction"):
        super().__init__()
        self.valuation = valuation
        self._set(predictionCol=predictionCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.valuation.predict())


class TweedieTreesRegressor(Estimator, HasPredictionCol, HasValidationIndicatorCol):
    """Estimator that trains on raw columns, with no prior imputation or categorical encoding.

    Rows where `validationIndicatorCol` is true form the validation set used for early stopping.
    """

    def __init__(
        self, spec: FeatureSpec, settings: BoostingSettings = FULL_SIZE, **params: str
    ):
        super().__init__()
        self.spec, self.settings = spec, settings
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TweedieTreesModel:
        spec, settings = self.spec, self.settings
        spec.check(dataset)
        is_validation = lit(False)
        if self.isSet(self.validationIndicatorCol):
            is_validation = column(self.getValidationIndicatorCol()).eqNullSafe(True)
        df = materialize(dataset)
        train_df = df.filter(~is_validation)
        encoder = CategoryEncoder.fit(train_df, spec)
        binning = Binning(find_cuts(train_df, spec, settings.max_bins), encoder.levels)
        models = train_models(
            df,
            spec,
            {self.uid: FitSpec(settings, binning, ~is_validation, is_validation)},
        )
        if not models:
            raise ValueError("There are no rows to train on.")
        return TweedieTreesModel(models[self.uid], self.getPredictionCol())
