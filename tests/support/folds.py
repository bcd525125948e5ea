"""Reference pandas implementation of the rolling cross-validation folds."""

import pandas as pd

from parcelworth.regions import REGIONS
from tests.support.tables import Tables

PREPARED_QUERIES = {
    "dc": "prepared_dc_sales",
    "fairfax": "prepared_fairfax_sales",
    "nyc": "prepared_city_sales",
    "nys": "priced_state_sales",
    "wake": "prepared_wake_sales",
}


def expected_test_rows(tables: Tables, region: str) -> pd.DataFrame:
    """Return each fold's test rows with `fold`, `train_end` and the training set's `mean_price`."""
    sales = tables.frame(PREPARED_QUERIES[region])
    spec = REGIONS[region].spec
    sale_dates, folds = sales[spec.date], []
    for fold in range(1, 10):
        start, end = (
            sale_dates.max() - pd.DateOffset(months=offset)
            for offset in (fold, fold - 1)
        )
        mean_price = sales[spec.price][sale_dates <= start].mean()
        test_rows = sales[sale_dates.between(start, end)]
        folds.append(
            test_rows.assign(fold=fold, train_end=start, mean_price=mean_price)
        )
    return pd.concat(folds).dropna(subset="mean_price")


def mape(prices: pd.Series, predictions: pd.Series) -> float:
    return ((prices - predictions).abs() / prices).mean()
