"""Equi-joins that handle data skew by salting hot keys."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from parcelworth.operators.columns import (
    column,
    deduplicate_names,
    quoted,
    rename_columns,
    require_columns,
)
from parcelworth.session import run_concurrently, get_shuffle_partitions
from parcelworth.sources.storage import materialize_parquet

# Only a table's most frequent keys are candidates for salting. Any other key accounts for under 1%
# of the rows and is left to Spark's adaptive skew join handling.
MAX_SALTED_KEYS = 100
_MAX_TRACKED_KEYS = 4_000
_SKETCH_GROUPS = 1_024


class KeyCounts(NamedTuple):
    """A table's total row count and the estimated counts of its most frequent keys, by key hash."""

    total: int
    frequent: dict[int, int]


class Lookup:
    """A lookup table reused across batches, cached by join key with key counts computed once.

    Use it as a context manager, and pass it to `join_on` in place of the DataFrame.
    """

    def __init__(self, rows: DataFrame, on: str):
        self.is_small = _fits_broadcast(rows)
        self._key = on
        rows = rows.filter(column(on).isNotNull())
        if not self.is_small:
            partitioned_df = rows.repartition(
                get_shuffle_partitions(rows.sparkSession), column(on)
            )
            rows = partitioned_df.sortWithinPartitions(column(on))
        self.rows = rows

    def __enter__(self) -> "Lookup":
        self.rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    @cached_property
    def counts(self) -> KeyCounts:
        return count_keys(self.rows, [self._key])

    def needed_by(self, batch_df: DataFrame) -> DataFrame:
        """Prefilter a large lookup with a semi-join that shuffles only distinct batch keys."""
        if self.is_small:
            return self.rows
        return self.rows.join(
            batch_df.select(column(self._key)).distinct(), self._key, "left_semi"
        )


JoinSource = DataFrame | Lookup


def join_on(
    rows: DataFrame,
    *right_tables: JoinSource,
    on: str | Sequence[str],
    how: str = "inner",
    few_matches: bool = False,
    compute_once: bool = False,
) -> DataFrame:
    """Join `rows` to each of `right_tables` in order, using the shared join keys `on`.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Null keys never match, and duplicate keys
    multiply rows. Conflicting right-side column names (case-insensitive) get a `_right` suffix.

    Broadcast joins need no skew handling. Otherwise an extra pass detects hot keys whose input or
    output would overload a task. Their rows are salted, their matches are replicated to each salt
    bucket, and all tables are joined in one shuffle. `few_matches` skips that pass for right tables
    known to have few rows per key, and `compute_once` materializes `rows` first to avoid an
    expensive recomputation. Neither option changes the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported kind of join: {how}")
    keys = [on] if isinstance(on, str) else list(on)
    salt_cols = []
    require_columns(rows, keys, "a table to join")
    needs_shuffle = _needs_shuffle(rows, right_tables, how)
    if needs_shuffle and compute_once:
        rows = materialize_parquet(rows, "rows-to-join")
    tables = [
        rows,
        *(t.needed_by(rows) if isinstance(t, Lookup) else t for t in right_tables),
    ]
    for table in tables[1:]:
        require_columns(table, keys, "a table to join")
    if needs_shuffle:
        # Null keys can also cause skew, so drop them unless the join may keep unmatched rows.
        keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
        left_df = rows.filter(keys_not_null) if how == "inner" else rows
        tables = [left_df, *(table.filter(keys_not_null) for table in tables[1:])]

        def get_key_counts(index: int) -> KeyCounts:
            source = (rows, *right_tables)[index]
            return (
                source.counts
                if isinstance(source, Lookup)
                else count_keys(tables[index], keys)
            )

        num_profiled = (
            len(tables) if how in ("inner", "left") and not few_matches else 1
        )
        spark = rows.sparkSession
        counts = run_concurrently(
            spark, *(partial(get_key_counts, i) for i in range(num_profiled))
        )
        # Salting a right table replicates `rows`, which is only correct for an inner join.
        num_saltable = len(counts) if how == "inner" else 1
        tables, salt_cols = _salt(
            tables,
            keys,
            plan_salt_buckets(counts, num_saltable, get_shuffle_partitions(spark)),
        )

    joined_df = tables[0]
    for right_df in tables[1:]:
        joined_df = joined_df.join(
            _rename_conflicting_columns(right_df, joined_df, keys + salt_cols),
            keys + salt_cols,
            how,
        )
    return joined_df.drop(*salt_cols) if salt_cols else joined_df


def count_by_key(rows: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count rows per non-null key. Joining these counts gives a join's size without running it."""
    return (
        rows.filter(column(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias(count_col))
    )


def with_match_count(
    rows: DataFrame, right_df: DataFrame, on: str, count_col: str
) -> DataFrame:
    """Add a column with the number of matching rows in `right_df`, or 0 if there are none."""
    counts = count_by_key(right_df, on, count_col)
    return join_on(rows, counts, on=on, how="left", few_matches=True).fillna(
        0, [count_col]
    )


def filter_unmatched(rows: DataFrame, right_df: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key is null or missing from `right_df`."""
    return join_on(rows, right_df.select(column(on)).distinct(), on=on, how="left_anti")


def count_keys(rows: DataFrame, keys: Sequence[str]) -> KeyCounts:
    """Estimate a table's most frequent keys in one pass, without shuffling the keys.

    Each partition produces a frequent-items sketch. The sketches are merged into a bounded number
    of groups, and only each group's top keys are collected to the driver.
    """
    top_k = expr(
        f"approx_top_k({_key_hash_sql(keys)}, {MAX_SALTED_KEYS}, {_MAX_TRACKED_KEYS})"
    )
    group_stats = rows.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        count("*"), top_k
    )
    total, counts = 0, Counter()
    for _, size, top_keys in group_stats.collect():
        total += size
        counts.update(dict(top_keys))
    return KeyCounts(total, dict(counts.most_common(MAX_SALTED_KEYS)))


def plan_salt_buckets(
    counts: Sequence[KeyCounts], num_saltable: int, num_tasks: int
) -> list[dict[int, int]]:
    """Return the salt bucket count per hot key for each of the first `num_saltable` tables."""
    rows_by_key = {
        key: [table.frequent.get(key, 1) for table in counts]
        for key in set().union(*(table.frequent for table in counts))
    }
    output_rows = counts[0].total + sum(
        math.prod(rows) - rows[0] for rows in rows_by_key.values()
    )
    # Size buckets at a quarter of the average task, since several may hash to the same task.
    input_bucket_sizes = [
        max(table.total / num_tasks / 4, 1) for table in counts[:num_saltable]
    ]
    output_bucket_size = max(output_rows / num_tasks / 4, *input_bucket_sizes)

    plan = [{} for _ in range(num_saltable)]
    for key, rows in rows_by_key.items():
        buckets = [
            _count_salt_buckets(size, bucket_size)
            for size, bucket_size in zip(rows, input_bucket_sizes)
        ]
        min_buckets = min(
            _count_salt_buckets(math.prod(rows), output_bucket_size),
            math.prod(rows[:num_saltable]),
        )
        while math.prod(buckets) < min_buckets:
            # Splitting the table with the largest buckets minimizes replication of the others.
            largest_index = max(range(num_saltable), key=lambda i: rows[i] / buckets[i])
            buckets[largest_index] += math.ceil(buckets[largest_index] / 8)
        for buckets_by_key, num_buckets in zip(plan, buckets):
            if num_buckets > 1:
                buckets_by_key[key] = num_buckets
    return plan


def _count_salt_buckets(size: int, bucket_size: float) -> int:
    return math.ceil(size / bucket_size) if size > 2 * bucket_size else 1


def _salt(
    tables: list[DataFrame], keys: list[str], salt_plan: list[dict[int, int]]
) -> tuple[list[DataFrame], list[str]]:
    """Add a salt column to the join key for each table that has hot keys."""
    salt_cols = []
    for skewed_index, buckets_by_key in enumerate(salt_plan):
        if not buckets_by_key:
            continue
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in buckets_by_key.items()
        )
        num_buckets = expr(
            f"coalesce(try_element_at(map({entries}), {_key_hash_sql(keys)}), 1)"
        )
        row_salt = when(
            num_buckets > 1, pmod(_row_hash(tables[skewed_index]), num_buckets)
        ).otherwise(0)
        exploded_salts = explode(sequence(lit(0), num_buckets - 1))
        salt_cols.append(f"_salt_{skewed_index}")
        tables = [
            table.withColumn(
                salt_cols[-1], row_salt if index == skewed_index else exploded_salts
            )
            for index, table in enumerate(tables)
        ]
    return tables, salt_cols


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. The partition ID spreads duplicates."""
    hashable_cols = [
        column(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    return F.hash(spark_partition_id(), *hashable_cols)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _needs_shuffle(
    rows: DataFrame, right_tables: Sequence[JoinSource], how: str
) -> bool:
    if all(
        t.is_small if isinstance(t, Lookup) else _fits_broadcast(t)
        for t in right_tables
    ):
        return False
    return how != "inner" or not _fits_broadcast(rows)


def _fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's own size estimate is within `spark.sql.autoBroadcastJoinThreshold`.

    PySpark has no public way to ask. Where this one fails, the table counts as large, which costs
    a pass and changes no result.
    """
    try:
        threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
        return (
            int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
            <= threshold
        )
    except (AttributeError, Py4JError):
        return False


def _rename_conflicting_columns(
    right_df: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame:
    left_names = {name.casefold() for name in rows.columns}
    conflicts = [
        name
        for name in right_df.columns
        if name not in keys and name.casefold() in left_names
    ]
    if not conflicts:
        return right_df
    new_names = deduplicate_names(
        (f"{name}_right" for name in conflicts), [*left_names, *right_df.columns]
    )
    return rename_columns(right_df, dict(zip(conflicts, new_names)))
