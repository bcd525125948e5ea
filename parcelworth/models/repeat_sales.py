"""A repeat-sales price index, after Bailey, Muth and Nourse (1963)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, log

from parcelworth.sources.tables import create_small_dataframe


def yearly_price_index(
    sales: DataFrame, parcel_col: str, date_col: str, price_col: str
) -> DataFrame:
    """Fit a yearly price index to the log price changes of repeat sales by least squares.

    Each year in which a parcel sold is paired with its previous sale year. The earliest year of
    any pair is the base year, with index 100. Years not connected to it through pairs are excluded.

    Sales are first averaged per parcel and year, so each window partition has one row per year
    regardless of the number of sales. Only one row per pair of years is collected to the driver.
    """
    parcel_window = Window.partitionBy(parcel_col).orderBy("later")
    year_pairs = (
        sales.groupBy(parcel_col, F.year(date_col).alias("later"))
        .agg(avg(log(price_col)).alias("log_price"))
        .select(
            lag("later").over(parcel_window).alias("earlier"),
            "later",
            (col("log_price") - lag("log_price").over(parcel_window)).alias("change"),
        )
        .filter(col("earlier").isNotNull())
        .groupBy("earlier", "later")
        .agg(count("*").alias("pairs"), F.sum("change").alias("change"))
        .collect()
    )
    schema = "sale_year int, price_index double, pair_count bigint"
    return create_small_dataframe(
        sales.sparkSession, _solve_price_index(year_pairs) if year_pairs else [], schema
    )


def _solve_price_index(year_pairs: Sequence[Row]) -> list[tuple[int, float, int]]:
    years = _find_connected_years(year_pairs)
    year_to_index = {year: i for i, year in enumerate(years)}
    normal_matrix = np.zeros((len(years), len(years)))
    rhs = np.zeros(len(years))
    for earlier, later, pair_count, log_change in year_pairs:
        if earlier in year_to_index:
            indices = [year_to_index[earlier], year_to_index[later]]
            normal_matrix[np.ix_(indices, indices)] += [
                [pair_count, -pair_count],
                [-pair_count, pair_count],
            ]
            rhs[indices] += [-log_change, log_change]
    log_levels = [0.0, *np.linalg.solve(normal_matrix[1:, 1:], rhs[1:])]
    pair_counts = normal_matrix.diagonal().astype(np.int64)
    return list(zip(years, (100 * np.exp(log_levels)).tolist(), pair_counts.tolist()))


def _find_connected_years(year_pairs: Sequence[Row]) -> list[int]:
    edges = [{pair.earlier, pair.later} for pair in year_pairs]
    connected, expanded = set(), {min(map(min, edges))}
    while expanded != connected:
        connected = expanded
        expanded = connected.union(*(edge for edge in edges if edge & connected))
    return sorted(connected)
