"""A corpus tokenised once and stored in blocks, for computing corpus-wide n-gram statistics."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from parcelworth.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    sizes_to_offsets,
)
from parcelworth.llm.packets import RESPONSE_SCHEMA, REQUEST_SCHEMA, KeyAggregator
from parcelworth.llm.texts import Words, chunk_texts, sanitise_text
from parcelworth.session import (
    freeing_shuffles,
    get_shuffle_partitions,
    limit_arrow_batch_size,
)
from parcelworth.sources.storage import ScratchTable

BLOCK_BYTES = 6 << 20
_BYTES_PER_SHARD_KEY = 8
_GROUPS_PER_TASK, _MOST_TASKS = 2, 100_000
# A block id encodes the source partition, the index within that partition, and the `apart` flag.
_PARTITION = "shiftright(block, 34)"
_PLACE = f"shiftright(block, 1) % {2**33}"
# Small row groups keep a file splittable across readers when each row takes megabytes.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Block:
    """A batch of whole documents within a task, with the aggregation responses for its keys."""

    number: int
    documents: pa.StructArray
    words: Words
    replies: pa.Table | None

    def totals(self, aggregator: KeyAggregator, keys: np.ndarray) -> np.ndarray:
        """Return corpus-wide totals for `keys`, which must be those sent to `aggregator`."""
        return aggregator.totals(
            self.replies.filter(pc.equal(self.replies["tally"], aggregator.name)), keys
        )


class WordBlocks:
    """A tokenised text column and its `passthrough_columns`, materialised in shared storage.

    Stored blocks keep the same documents even if executors fail, so every pass derives the same
    keys. Documents that match `apart` go into separate blocks, which a pass can read on their own.
    Use as a context manager: exiting frees all stored data except the outputs of `result`.
    """

    def __init__(
        self,
        docs: DataFrame,
        text: Column,
        passthrough_columns: Sequence[Column],
        lower_case: bool = False,
        apart: Column | bool = False,
        block_bytes: int = BLOCK_BYTES,
    ):
        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for documents in _pack_blocks(batches, block_bytes):
                yield _serialise_block(documents, lower_case)

        limit_arrow_batch_size(docs.sparkSession)
        df = docs.select(struct(*passthrough_columns), sanitise_text(text), lit(apart))
        df = df.toDF("document", "text", "apart")
        schema = (
            f"documents array<{df.dtypes[0][1]}>, sizes array<long>, spellings binary, "
            "word_lengths binary, codes binary, apart int"
        )
        blocks = df.mapInArrow(to_blocks, schema)
        blocks_with_ids = blocks.withColumn(
            "block", 2 * monotonically_increasing_id() + col("apart")
        )
        self._blocks = ScratchTable(
            blocks_with_ids, "word-blocks", _LARGE_ROW_PARQUET_OPTIONS
        )
        self._replies: dict[str, ScratchTable] = {}
        self._shard_keys = block_bytes / _BYTES_PER_SHARD_KEY

    def __enter__(self) -> "WordBlocks":
        return self

    def __exit__(self, *_) -> None:
        for table in (self._blocks, *self._replies.values()):
            table.discard()

    def documents(self) -> DataFrame:
        """Return the passthrough columns and `n_words` of every document."""
        df = self._blocks.rows.select(inline(arrays_zip("documents", "sizes")))
        return df.select("documents.*", col("sizes").alias("n_words"))

    def shards_for(self, num_keys: int) -> int:
        """Return the shard count for `num_keys` keys, at about one block's memory per shard."""
        return max(math.ceil(num_keys / self._shard_keys), 1)

    def gather(
        self,
        aggregator: KeyAggregator,
        extract_entries: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        dependencies: Sequence[KeyAggregator] = (),
    ) -> None:
        """Aggregate the keys and values extracted from each block, and store the responses."""
        requests = self.map(
            lambda b: aggregator.request(b.number, *extract_entries(b)),
            REQUEST_SCHEMA,
            dependencies,
        )
        by_shard = _group_round_robin(requests, col("shard"), aggregator.shards)
        responses = by_shard.applyInArrow(
            lambda shard_requests: aggregator.reply(shard_requests), RESPONSE_SCHEMA
        )
        with freeing_shuffles(responses.sparkSession):
            self._replies[aggregator.name] = ScratchTable(
                responses, aggregator.name, {"compression": "zstd"}
            )

    def nonzero_keys(self, aggregator: KeyAggregator) -> int:
        """Count the distinct keys whose first aggregated value is nonzero."""
        return (
            self._replies[aggregator.name].rows.agg(F.sum("nonzero_keys")).first()[0]
            or 0
        )

    def map(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        dependencies: Sequence[KeyAggregator] = (),
        only_apart: bool = False,
    ) -> DataFrame:
        """Apply `func` to each block. It may read totals from the aggregators in `dependencies`."""
        block_filter = col("block") % 2 == 1 if only_apart else lit(True)
        blocks = self._blocks.rows.filter(block_filter)
        if not dependencies:

            def map_blocks(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for row in range(len(batch)):
                        yield from func(
                            _deserialise_block(batch.slice(row, 1), None)
                        ).to_batches()

            return blocks.mapInArrow(map_blocks, schema)

        responses = reduce(
            DataFrame.union,
            (
                self._replies[agg.name].rows.withColumn("tally", lit(agg.name))
                for agg in dependencies
            ),
        )
        by_block = (
            _group_round_robin(df, *self._slots)
            for df in (blocks, responses.filter(block_filter))
        )
        cogrouped = GroupedData.cogroup(*by_block)
        return cogrouped.applyInArrow(
            lambda row, block_responses: func(_deserialise_block(row, block_responses)),
            schema,
        )

    def result(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        dependencies: Sequence[KeyAggregator],
    ) -> DataFrame:
        """Like `map`, but materialise the output so that it outlives the blocks."""
        df = self.map(func, schema, dependencies)
        with freeing_shuffles(df.sparkSession):
            return ScratchTable(df, "result", {"compression": "zstd"}).rows

    @cached_property
    def _slots(self) -> tuple[Column, int]:
        """A nearly contiguous block index and its exclusive upper bound."""
        bounds = self._blocks.rows.selectExpr(
            f"max({_PARTITION}) + 1", f"max({_PLACE}) + 1"
        )
        num_partitions, blocks_per_partition = (size or 1 for size in bounds.first())
        return (
            expr(f"{_PARTITION} * {blocks_per_partition} + {_PLACE}"),
            num_partitions * blocks_per_partition,
        )


def _group_round_robin(df: DataFrame, group_id: Column, num_groups: int) -> GroupedData:
    """Assign large groups to tasks round-robin, avoiding the skew of hash partitioning."""
    required_tasks = min(math.ceil(num_groups / _GROUPS_PER_TASK), _MOST_TASKS)
    num_tasks = max(get_shuffle_partitions(df.sparkSession), required_tasks)
    keyed_df = df.withColumn("group", group_id.cast("int"))
    return keyed_df.repartitionById(num_tasks, "group").groupBy("group")


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into full blocks, regardless of the input batch size."""
    buffers = {False: [], True: []}
    for batch in batches:
        for is_apart, buffer in buffers.items():
            rows = pa.concat_batches(
                [*buffer, batch.filter(pc.equal(batch["apart"], is_apart))]
            )
            blocks = [rows[chunk] for chunk in chunk_texts(rows["text"], block_bytes)]
            yield from blocks[:-1]
            buffer[:] = blocks[-1:]
    yield from buffers[False] + buffers[True]


def _serialise_block(batch: pa.RecordBatch, lower_case: bool) -> pa.RecordBatch:
    words = Words.of(pc.ascii_lower(batch["text"]) if lower_case else batch["text"])
    vocabulary_bytes, word_offsets = get_binary_buffers(words.vocabulary)
    block_offsets = np.array([0, len(batch)])
    return pa.record_batch(
        {
            "documents": list_array(batch["document"], block_offsets),
            "sizes": list_array(np.diff(words.offsets), block_offsets),
            "spellings": [zstandard.compress(vocabulary_bytes.tobytes(), 1)],
            "word_lengths": [_compress(np.diff(word_offsets))],
            "codes": [_compress(words.codes)],
            "apart": batch["apart"][:1].cast(pa.int32()),
        }
    )


def _deserialise_block(
    row: pa.Table | pa.RecordBatch, responses: pa.Table | None
) -> Block:
    vocabulary_bytes = np.frombuffer(
        zstandard.decompress(row["spellings"][0].as_py()), np.uint8
    )
    word_offsets = sizes_to_offsets(_decompress(row["word_lengths"][0].as_py()))
    words = Words(
        binary_array(vocabulary_bytes, word_offsets).cast(pa.string()),
        _decompress(row["codes"][0].as_py()),
        sizes_to_offsets(row["sizes"][0].values.to_numpy()),
    )
    return Block(row["block"][0].as_py(), row["documents"][0].values, words, responses)


def _compress(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffling them first for a better compression ratio."""
    byte_planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.ascontiguousarray(byte_planes).tobytes(), 1)


def _decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.column_stack(list(byte_planes)).view("<i4").ravel()
