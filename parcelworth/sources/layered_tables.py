"""A merge-on-read keyed table that accepts streaming upserts without a full rewrite per batch.

Each batch is written as a layer of Parquet files, and readers merge the layers. A new layer is
compacted with the most recent layers that are not much larger than it. Sizes therefore at least
double from layer to layer, which keeps the layer count low and write amplification logarithmic.

The `layers.json` manifest lists the active layers. It is committed last and atomically, so an
interrupted write leaves the table unchanged. Directories that are not in the manifest are never
read and can be cleaned up later.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelworth.sources.storage import cached, publish_bytes, read_text
from parcelworth.sources.tables import write_table


class Layer(NamedTuple):
    folder: str
    last_batch: int
    rows: int


@dataclass(frozen=True)
class LayeredTable:
    """A keyed table. `merge` must reduce rows of `schema` to one per key, regardless of order."""

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]

    def layers(self) -> list[Layer]:
        """Return the active layers, oldest first."""
        manifest = read_text(self.spark, f"{self.path}/layers.json") or "[]"
        return [Layer(*layer) for layer in json.loads(manifest)]

    def read(self) -> DataFrame:
        layers = self.layers()
        df = self._rows_of(layers)
        return self.merge(df).select(self.schema.names) if len(layers) > 1 else df

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently: replaying an already committed `batch_id` is a no-op."""
        layers, layers_to_compact = self.layers(), []
        if layers and layers[-1].last_batch >= batch_id:
            return
        with cached(self.merge(batch)) as changes:
            if not (row_count := changes.count()):
                return
            while layers and layers[-1].rows < 2 * row_count:
                layers_to_compact.append(layers.pop())
                row_count += layers_to_compact[-1].rows
            layer_df = (
                self.merge(changes.unionByName(self._rows_of(layers_to_compact)))
                if layers_to_compact
                else changes
            )
            folder = f"{batch_id:08d}-{uuid.uuid4().hex}"
            written_df = write_table(layer_df, f"{self.path}/{folder}")
        manifest = json.dumps([*layers, Layer(folder, batch_id, written_df.count())])
        publish_bytes(self.spark, f"{self.path}/layers.json", manifest.encode())

    def _rows_of(self, layers: Sequence[Layer]) -> DataFrame:
        folders = [f"{self.path}/{layer.folder}" for layer in layers]
        return self.spark.read.schema(self.schema).parquet(*folders)
