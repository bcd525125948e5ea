"""Row selection helpers that do not rely on unique ids or on the names of other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, count, lit, pmod, struct, xxhash64

from parcelworth.operators.columns import column
from parcelworth.sources.storage import materialize_parquet

BROADCAST_IDENTITIES = 500_000


def identity(id_column: str, text_column: str) -> Column:
    """Build a key from a row's id and text hash. It is never null and distinguishes texts."""
    text_hash = xxhash64(column(text_column)).alias("text_hash")
    return struct(column(id_column).alias("id"), text_hash).alias("identity")


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows marked `kept`, with all their columns and with duplicate rows removed.

    `decisions` has one row per row of `docs`, keyed by `identity`. If few rows are dropped or
    duplicated, their identities are broadcast to avoid a shuffle. Otherwise texts are shuffled once.
    """
    decision_counts = decisions.groupBy("identity", "kept").count()
    excluded_keys = materialize_parquet(
        decision_counts.filter("NOT kept OR count > 1"), "rows-to-drop"
    )
    num_excluded, has_duplicates = excluded_keys.agg(
        count("*"), bool_or("kept")
    ).first()
    if num_excluded <= BROADCAST_IDENTITIES:
        excluded_keys = broadcast(excluded_keys)

    keyed_docs = docs.select(identity(id_column, text_column), struct("*").alias("row"))
    deduplicated = keyed_docs.join(excluded_keys, "identity", "left_anti")
    if has_duplicates:
        duplicates = keyed_docs.join(
            excluded_keys.filter("kept"), "identity", "left_semi"
        )
        deduplicated = deduplicated.union(duplicates.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic uniform sample of at most `limit` rows by hashing the unique `key`."""
    sample_hash = pmod(xxhash64(key, lit("sample")), lit(2**53))
    # Pre-filtering keeps the final sort small regardless of the number of partitions.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash < fraction * 2**53).orderBy(sample_hash, key).limit(limit)
    )
