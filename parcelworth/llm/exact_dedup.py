"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its hash. The directory maps a key prefix to a bucket. A bucket that would
overflow is split on the next bit, and the directory doubles when the local depth exceeds the global
depth. Each task processes a range of buckets and resolves hash collisions by chaining and bytewise
comparison. Duplicates are pre-aggregated before the shuffle, so large groups cause little skew.

Adding documents writes the affected buckets to a new folder and then publishes the new directory.
An interrupted write leaves the index unchanged.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from parcelworth.llm.rows import identity, apply_dedup_decisions
from parcelworth.operators.columns import column
from parcelworth.operators.joins import join_on
from parcelworth.session import get_shuffle_partitions, limit_arrow_batch_size
from parcelworth.sources.storage import (
    new_scratch_dir,
    publish_bytes,
    read_text,
    materialize_parquet,
)

BUCKET_BYTES = 4 << 20
# The directory is collected and broadcast, so it is capped at about a million slots. Beyond that,
# buckets grow instead, which is safe because tasks stream their entries.
MAX_DEPTH = 20
_KEY_BITS = 63
_ENTRY_BYTES = 64
_ENTRIES_PER_BATCH = 256
_COMBINED_BYTES = 16 << 20
_BYTES_IN_MEMORY = 600
_FREQUENT_TEXTS = 32
_ENTRY_SCHEMA = (
    "bucket long, key long, sha256 string, text binary, keep_id long, group_size long"
)


@dataclass(frozen=True)
class Directory:
    """Hash directory mapping each slot to its bucket's local depth and folder (-1 if none)."""

    local_depths: np.ndarray
    folder_numbers: np.ndarray
    folders: list[str]

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return each slot's bucket id: a leading 1 bit followed by the bucket's key prefix."""
        tagged_slots = np.arange(1 << self.depth, 2 << self.depth)
        return tagged_slots >> (self.depth - self.local_depths)

    def bucket_totals(self, loads: np.ndarray) -> np.ndarray:
        """Return each slot's total bucket load, given loads by key prefix at any finer depth."""
        slot_loads = loads.reshape(len(self.local_depths), -1).sum(axis=1)
        return np.bincount(self.buckets(), slot_loads)[self.buckets()]

    def split_overfull(self, loads: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until none exceeds `capacity`, limited by the prefix depth of `loads`."""
        directory = self
        max_depth = len(loads).bit_length() - 1
        while True:
            needs_split = (directory.bucket_totals(loads) > capacity) & (
                directory.local_depths < max_depth
            )
            if not needs_split.any():
                return directory
            depths = directory.local_depths + needs_split
            folder_numbers = directory.folder_numbers
            if depths.max() > directory.depth:
                depths = np.repeat(depths, 2)
                folder_numbers = np.repeat(folder_numbers, 2)
            directory = Directory(depths, folder_numbers, self.folders)


class TextIndex:
    """Persistent index of distinct texts, storing the maximum id and row count for each.

    The index is stored at `path` (by default a new folder in shared storage) and supports one
    writer at a time. `hash_bits` truncates the keys, which affects the collision rate but never the
    result; it must stay the same for the lifetime of an index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = _KEY_BITS,
    ):
        self.path = path or new_scratch_dir(spark, "text-index")
        self._spark = spark
        self._bucket_bytes = bucket_bytes
        self._hash_bits = hash_bits
        directory_json = read_text(spark, f"{self.path}/directory.json")
        depths, folder_numbers, folders = (
            json.loads(directory_json) if directory_json else ([0], [-1], [])
        )
        self.directory = Directory(np.array(depths), np.array(folder_numbers), folders)

    def entries(self) -> DataFrame:
        """Return one row per distinct text.

        Columns include `bucket`, `key`, `sha256`, `text`, `keep_id` and `group_size`.
        """
        folder_numbers = self.directory.folder_numbers
        active_folders = [
            self.directory.folders[i]
            for i in np.unique(folder_numbers[folder_numbers >= 0])
        ]
        reader = self._spark.read.schema(f"{_ENTRY_SCHEMA}, bytes long, folder long")
        stored_df = reader.parquet(
            *(f"{self.path}/{folder}" for folder in active_folders)
        )
        if len(self.directory.folders) < 2:
            return stored_df
        # Older folders may contain stale versions of buckets that have since been rewritten.
        slots_df = self._slot_table(
            slot=np.arange(len(folder_numbers)), folder=folder_numbers
        )
        with_slot_df = stored_df.withColumn("slot", _key_prefix(self.directory.depth))
        return with_slot_df.join(slots_df, ["slot", "folder"], "left_semi").drop("slot")

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Index rows with integer ids and return their duplicate status among all indexed rows.

        Texts are compared bytewise. The result has one row per input row: its id, `keep_id`
        (the largest id with that text), `group_size`, `kept`, `text_sha256` and `identity`.

        Null text is treated as empty, and texts are never truncated. Repeated rows are each counted
        and get the same result. A row with a null id is kept only if all its duplicates also have
        null ids. Other columns are ignored. Empty input returns no rows.
        """
        text = coalesce(column(text_column), lit("")).cast("binary")
        texts_df = docs.select(
            identity(id_column, text_column),
            self._key(text).alias("key"),
            text.alias("text"),
        ).withColumn("sha256", sha2("text", 256))
        keys_df = materialize_parquet(
            texts_df.withColumn("bytes", _estimate_entry_bytes()).drop("text"),
            "text-keys",
        )
        self._insert(texts_df, keys_df)

        # Join on both key and digest: the digest distinguishes entries whose keys collide.
        groups_df = self.entries().select("key", "sha256", "keep_id", "group_size")
        return join_on(
            keys_df, groups_df, on=["key", "sha256"], few_matches=True
        ).select(
            col("identity.id").alias(id_column),
            "keep_id",
            "group_size",
            col("identity.id").eqNullSafe(col("keep_id")).alias("kept"),
            col("sha256").alias("text_sha256"),
            "identity",
        )

    def _key(self, text: Column) -> Column:
        hash_prefix = shiftrightunsigned(xxhash64(text), 64 - self._hash_bits)
        return shiftleft(hash_prefix, _KEY_BITS - self._hash_bits)

    def _insert(self, texts_df: DataFrame, rows: DataFrame) -> None:
        stored_df = self.entries()
        loads, has_new_rows = self._loads(stored_df, rows)
        is_affected = self.directory.bucket_totals(has_new_rows) > 0
        if not is_affected.any():
            return
        loads *= np.repeat(is_affected, len(loads) // len(is_affected))
        new_directory = self.directory.split_overfull(loads, self._bucket_bytes)
        is_affected = np.repeat(
            is_affected, len(new_directory.local_depths) // len(is_affected)
        )

        limit_arrow_batch_size(self._spark)
        singleton_exprs = ["CAST(identity.id AS BIGINT) AS keep_id", "1L AS group_size"]
        new_df = texts_df.selectExpr("key", "sha256", "text", *singleton_exprs)
        new_df = new_df.mapInArrow(
            _make_arrow_mapper(_pre_aggregate_duplicates), new_df.schema
        )
        partitioned_df = self._to_owners(
            new_df.unionByName(stored_df.select(new_df.columns)),
            new_directory,
            is_affected,
        )
        folder = f"buckets-{uuid.uuid4().hex}"
        folder_number = len(new_directory.folders)
        buckets_df = partitioned_df.mapInArrow(
            _make_arrow_mapper(_merge_sorted_entries), _ENTRY_SCHEMA
        ).withColumns(
            {
                "bytes": _estimate_entry_bytes(),
                "folder": lit(folder_number).cast("long"),
            }
        )
        buckets_df.write.parquet(f"{self.path}/{folder}", compression="zstd")

        folder_numbers = np.where(
            is_affected, folder_number, new_directory.folder_numbers
        )
        manifest = [
            new_directory.local_depths.tolist(),
            folder_numbers.tolist(),
            [*new_directory.folders, folder],
        ]
        publish_bytes(
            self._spark, f"{self.path}/directory.json", json.dumps(manifest).encode()
        )
        self.directory = Directory(
            new_directory.local_depths, folder_numbers, manifest[2]
        )

    def _loads(
        self, stored_df: DataFrame, rows: DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of distinct texts and a has-new-rows flag per fine-grained key prefix."""
        keys_df = rows.selectExpr("key", "bytes", "1 AS is_new").union(
            stored_df.selectExpr("key", "bytes", "0 AS is_new")
        )
        num_buckets = (
            keys_df.agg(F.sum("bytes")).first()[0] or 0
        ) // self._bucket_bytes
        prefix_bits = min(
            max(num_buckets.bit_length() + 2, self.directory.depth), MAX_DEPTH
        )
        prefix_stats_df = (
            keys_df.groupBy("key", "bytes")
            .agg(F.max("is_new").alias("is_new"))
            .groupBy(_key_prefix(prefix_bits))
            .agg(F.sum("bytes"), F.max("is_new"))
        )
        prefixes, *totals = (
            values.to_numpy() for values in prefix_stats_df.toArrow().columns
        )
        loads = np.zeros((2, 1 << prefix_bits), np.int64)
        loads[:, prefixes] = totals
        return loads[0], loads[1]

    def _to_owners(
        self, entries: DataFrame, grown: Directory, is_affected: np.ndarray
    ) -> DataFrame:
        """Range-partition the entries of affected buckets and sort each partition by key."""
        slots = np.flatnonzero(is_affected)
        buckets = grown.buckets()[slots]
        bucket_ranks = np.cumsum(np.diff(buckets, prepend=buckets[0]) != 0)
        num_partitions = min(
            get_shuffle_partitions(self._spark), int(bucket_ranks[-1]) + 1
        )
        partition_ids = (
            bucket_ranks * num_partitions // (bucket_ranks[-1] + 1)
        ).astype(np.int32)
        assignments_df = self._slot_table(
            slot=slots, bucket=buckets, owner=partition_ids
        )
        assigned_df = entries.withColumn("slot", _key_prefix(grown.depth)).join(
            assignments_df, "slot"
        )
        partitioned_df = assigned_df.repartitionById(
            num_partitions, "owner"
        ).sortWithinPartitions("key")
        return partitioned_df.select("bucket", *entries.columns)

    def _slot_table(self, **columns: np.ndarray) -> DataFrame:
        return broadcast(self._spark.createDataFrame(pa.table(columns)))


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and preserving all columns."""
    groups_df = TextIndex(docs.sparkSession).add(docs, id_column, text_column)
    return apply_dedup_decisions(docs, groups_df, id_column, text_column)


def _key_prefix(depth: int) -> Column:
    return shiftright("key", _KEY_BITS - depth)


def _estimate_entry_bytes() -> Column:
    return octet_length("text").cast("long") + _ENTRY_BYTES


def _make_arrow_mapper(step: Callable[[Iterator[dict]], Iterator[dict]]):
    """Wrap `step` for `mapInArrow`, streaming a partition's entries to keep memory use low."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            entries = (
                entry
                for batch in chain([first_batch], batches)
                for entry in batch.to_pylist()
            )
            for chunk in batched(step(entries), _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), first_batch.schema)

    return map_batches


def _pre_aggregate_duplicates(entries: Iterator[dict]) -> Iterator[dict]:
    """Combine duplicates map-side, before the shuffle, using a size-bounded chained hash table.

    When the table is full, all but the most frequent texts are flushed, so a hot key is emitted
    only once per task.
    """
    chains, buffered_bytes = defaultdict(list), 0
    for entry in entries:
        if _upsert_into_chain(chains[entry["key"]], entry):
            buffered_bytes += len(entry["text"]) + _BYTES_IN_MEMORY
        if buffered_bytes > _COMBINED_BYTES:
            ranked = sorted(chains.items(), key=lambda item: -item[1][0]["group_size"])
            yield from (
                evicted
                for _, key_chain in ranked[_FREQUENT_TEXTS:]
                for evicted in key_chain
            )
            chains = defaultdict(list, ranked[:_FREQUENT_TEXTS])
            buffered_bytes = 0
    yield from chain.from_iterable(chains.values())


def _merge_sorted_entries(entries: Iterator[dict]) -> Iterator[dict]:
    """Merge a partition's key-sorted entries, holding one collision chain in memory at a time."""
    for _, key_entries in groupby(entries, itemgetter("key")):
        key_chain = []
        for entry in key_entries:
            _upsert_into_chain(key_chain, entry)
        yield from key_chain


def _upsert_into_chain(links: list[dict], entry: dict) -> bool:
    """Upsert `entry` into a collision chain, matching on text. Return True if it was inserted."""
    for existing in links:
        if existing["text"] == entry["text"]:
            existing["keep_id"] = max(
                {existing["keep_id"], entry["keep_id"]} - {None}, default=None
            )
            existing["group_size"] += entry["group_size"]
            return False
    links.append(entry)
    return True
