"""The common interface for regions: prepared sales and their column metadata."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from parcelworth.operators.cleaning import PriceBand
from parcelworth.operators.features import FeatureSpec
from parcelworth.session import run_concurrently
from parcelworth.sources.extracts import Extracts
from parcelworth.sources.tables import write_table

log = logging.getLogger(__name__)

REJECTED_ROWS = "rejected_rows"
SKIPPED_FILES = "skipped_files"


@dataclass(frozen=True)
class PreparedSales:
    """Valid sales, plus tables of rejected rows and skipped files keyed by table name."""

    sales: DataFrame
    unusable: Mapping[str, DataFrame]

    def set_aside(self, output_dir: str) -> DataFrame:
        """Quarantine rejected inputs in tables under `output_dir` and return the valid sales."""
        tasks = [
            partial(report, df, f"{output_dir}/{name}")
            for name, df in self.unusable.items()
        ]
        run_concurrently(self.sales.sparkSession, *tasks)
        return self.sales


def report(problems: DataFrame, path: str) -> None:
    """Write the `problems` table to `path` and log a warning if it is not empty."""
    if count := write_table(problems, path).count():
        log.warning("Could not use %d inputs. They are listed in %s", count, path)


@dataclass(frozen=True)
class Region:
    """The configuration needed to backtest a region.

    `identifiers` are the columns that identify a sale in the error table, and `parcel` is the
    column that identifies the property.
    """

    name: str
    prepare: Callable[[Extracts, PriceBand], PreparedSales]
    spec: FeatureSpec
    identifiers: Sequence[str]
    parcel: str
