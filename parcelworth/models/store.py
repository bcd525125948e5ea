"""Save and load finished models and training checkpoints.

A model's folder has one subfolder per fingerprint, which identifies the training data and settings.
The `current` file points to the most recently finished version, so a trial run or a run in progress
never overwrites another model.

Each subfolder holds the trees as Parquet files and a `model.json` manifest listing them. The
manifest is published last and atomically, so partial files from an interrupted run are never read.
"""

import json
import uuid
from dataclasses import asdict, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from parcelworth.models import trees
from parcelworth.models.binning import Binning
from parcelworth.models.model import ValuationModel
from parcelworth.models.settings import BoostingSettings
from parcelworth.operators.features import FeatureSpec
from parcelworth.sources.storage import (
    publish_bytes,
    read_bytes,
    read_text,
    write_bytes,
)

TREE_SCHEMA = (
    "tree int, node int, depth int, predictor string, threshold double, missing_left boolean,"
    " level string, left_child int, right_child int, leaf_value double, gain double, cover double"
)

_TREES_PER_FILE = 200


def save_model(
    spark: SparkSession, model: ValuationModel, folder: str, growth: bytes | None = None
) -> None:
    """Save any new trees, along with `growth`, the serialized state of the trees in progress.

    A finished model becomes the folder's current version.
    """
    version = f"{folder}/{model.fingerprint}"
    previous = _read_metadata(spark, version)
    files, saved_rounds = [], 0
    if (
        previous
        and model.train_mapes[: len(previous["train_mapes"])] == previous["train_mapes"]
    ):
        files = previous["trees"]
        saved_rounds = len(previous["train_mapes"])
    for start in range(saved_rounds, model.rounds, _TREES_PER_FILE):
        table = trees.to_table(
            model.trees[start : start + _TREES_PER_FILE], model.binning, start
        )
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, compression="zstd")
        files.append(f"trees/{start:05d}-{uuid.uuid4().hex}.parquet")
        write_bytes(spark, f"{version}/{files[-1]}", buffer.getvalue().to_pybytes())
    metadata = asdict(replace(model, trees=files))
    if growth:
        metadata["growth"] = f"growth/{model.rounds:05d}-{uuid.uuid4().hex}.npz"
        write_bytes(spark, f"{version}/{metadata['growth']}", growth)
    publish_bytes(spark, f"{version}/model.json", json.dumps(metadata).encode())
    if model.is_finished:
        make_current(spark, model, folder)


def make_current(spark: SparkSession, model: ValuationModel, folder: str) -> None:
    """Mark this model as the version `load_model` returns. It must already be saved in `folder`."""
    publish_bytes(spark, f"{folder}/current", model.fingerprint.encode())


def load_model(spark: SparkSession, folder: str) -> ValuationModel:
    """Load the folder's current model, including its predictor order, bin edges and levels."""
    return load_version(spark, folder, _get_current_version(spark, folder))


def load_version(
    spark: SparkSession, folder: str, fingerprint: str
) -> ValuationModel | None:
    """Load the possibly unfinished model with this fingerprint, or None if it was never saved."""
    version = f"{folder}/{fingerprint}"
    metadata = _read_metadata(spark, version)
    if metadata is None:
        return None
    metadata.pop("growth", None)
    tables = [
        pq.read_table(pa.BufferReader(read_bytes(spark, f"{version}/{filename}")))
        for filename in metadata.pop("trees")
    ]
    return ValuationModel(
        spec=FeatureSpec(**metadata.pop("spec")),
        binning=Binning(**metadata.pop("binning")),
        settings=BoostingSettings(**metadata.pop("settings")),
        trees=[tree for table in tables for tree in trees.from_table(table)],
        **metadata,
    )


def load_training_state(
    spark: SparkSession, folder: str, fingerprint: str
) -> bytes | None:
    """Load the `growth` state saved with the trees that `load_version` returns, if any."""
    filename = (_read_metadata(spark, f"{folder}/{fingerprint}") or {}).get("growth")
    return filename and read_bytes(spark, f"{folder}/{fingerprint}/{filename}")


def read_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current model's trees as a DataFrame with one row per node.

    A numeric split sends values below `threshold` to `left_child`, along with missing values if
    `missing_left`. A categorical split has no threshold and sends its `level` left. A prediction
    is the mean training price times exp of the sum of the `leaf_value` reached in each tree.
    `gain` is a split's loss reduction and `cover` is a node's sum of hessians.
    """
    version = f"{folder}/{_get_current_version(spark, folder)}"
    paths = [
        f"{version}/{filename}" for filename in _read_metadata(spark, version)["trees"]
    ]
    is_split = col("predictor").isNotNull()
    return spark.read.parquet(*paths).select(
        "tree",
        "node",
        col("depth").cast("int"),
        "predictor",
        "threshold",
        "missing_left",
        "level",
        when(is_split, col("left")).alias("left_child"),
        when(is_split, col("left") + 1).alias("right_child"),
        when(~is_split, col("value")).alias("leaf_value"),
        when(is_split, col("gain").cast("double")).alias("gain"),
        col("cover").cast("double"),
    )


def _get_current_version(spark: SparkSession, folder: str) -> str:
    if fingerprint := read_text(spark, f"{folder}/current"):
        return fingerprint
    raise FileNotFoundError(f"No finished model is saved in {folder}.")


def _read_metadata(spark: SparkSession, version: str) -> dict | None:
    text = read_text(spark, f"{version}/model.json")
    return json.loads(text) if text else None
