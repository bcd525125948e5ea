"""Limit the cost of the final sketch merge in approximate aggregations."""

from pyspark.sql import DataFrame

MAX_SKETCH_PARTITIONS = 4_096


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to at most `MAX_SKETCH_PARTITIONS` partitions, without a shuffle.

    Each partition produces a sketch of about 100 kB, and a single task merges all of a group's
    sketches. With a million input splits, that task would have to read 100 GB.
    """
    return df.coalesce(MAX_SKETCH_PARTITIONS)
