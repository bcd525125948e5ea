"""Substring deduplication: remove passages that already appear in an earlier document.

Most word windows are unique, and grouping all of them would shuffle several times the corpus size.
The first pass therefore builds a count-min sketch (Cormode and Muthukrishnan, 2005) per block and
merges them. The merged sketch can only overestimate, so a window with an estimated count of one is
unique. The second pass groups the remaining windows exactly, by 128-bit digest, to find the first
document that contains each.

The sketch width scales with the corpus, so it filters equally well at any size. It is merged by
counter range and never broadcast: each block receives only the counters that it incremented.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from parcelworth.llm.arrays import (
    list_array,
    combine_hashes,
    sizes_to_offsets,
    concat_ranges,
)
from parcelworth.llm.packets import KeyAggregator
from parcelworth.llm.word_blocks import BLOCK_BYTES, Block, WordBlocks
from parcelworth.operators.columns import column

_MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    sketch_depth: int = 2,
    counters_per_window: float = 4.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every span of `window` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, not the deduplicated text. The result has one
    row per input row: its integer id, `n_words`, `n_removed`, `removed` (end-exclusive ranges of
    word positions) and `kept_text` (the remaining words joined by a single space). The sketch has
    `sketch_depth` rows, each with `counters_per_window` counters per window in the corpus. Its size
    affects performance only, never the result.

    Null and empty texts have no words. Texts shorter than a window lose no words, and long texts
    are never truncated. Duplicates within a document, or across rows with the same id, are kept.
    Null ids sort last. Other columns are ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    passthrough_columns = [column(id_column).cast("long").alias("id")]
    blocks = WordBlocks(
        docs, column(text_column), passthrough_columns, block_bytes=block_bytes
    )
    windows_per_doc = greatest(col("n_words") - window + 1, lit(0))
    num_windows = blocks.documents().agg(F.sum(windows_per_doc)).first()[0] or 0

    width = max(round(num_windows * counters_per_window), 1)
    num_shards = blocks.shards_for(num_windows)
    search = _DuplicateWindowSearch(
        window,
        sketch_depth,
        sketch=KeyAggregator(
            "window-sketch", num_shards * sketch_depth, key_space=width * sketch_depth
        ),
        first_ids=KeyAggregator("first-ids", num_shards, np.minimum, key_columns=2),
    )
    blocks.gather(search.sketch, search.increments)
    blocks.gather(
        search.first_ids, lambda block: search.suspects(block)[1:], [search.sketch]
    )
    schema = (
        "id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, "
        "kept_text string"
    )
    deduplicated = blocks.map(
        partial(_remove_block_passages, search),
        schema,
        [search.sketch, search.first_ids],
    )
    return deduplicated.withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class _DuplicateWindowSearch:
    window: int
    depth: int
    sketch: KeyAggregator
    first_ids: KeyAggregator

    def increments(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sketch updates: each window increments one counter per sketch row."""
        counters = self._counters(self._digests(block, self._starts(block), seed=0))
        return counters, np.ones(len(counters), np.int8)

    def suspects(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, digest and document id of windows with an estimated count above one."""
        starts = self._starts(block)
        digests = self._digests(block, starts, seed=0)
        counts = block.totals(self.sketch, self._counters(digests))
        is_candidate = counts.reshape(self.depth, -1).min(axis=0) > 1
        starts = starts[is_candidate]
        keys = np.column_stack(
            [digests[is_candidate], self._digests(block, starts, seed=1)]
        )
        doc_ids = block.documents.field("id").fill_null(_MAX_ID).to_numpy()
        return (
            starts,
            keys,
            doc_ids[np.searchsorted(block.words.offsets, starts, "right") - 1],
        )

    def _starts(self, block: Block) -> np.ndarray:
        offsets = block.words.offsets
        return concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.window + 1, 0)
        )

    def _digests(self, block: Block, starts: np.ndarray, seed: int) -> np.ndarray:
        """Hash the window at each start position by combining spans that double in length."""
        hashes, span = block.words.hashes(seed), 1
        while span < self.window:
            step = min(span, self.window - span)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            span = span + step
        return hashes[starts]

    def _counters(self, digests: np.ndarray) -> np.ndarray:
        width = np.uint64(self.sketch.key_space // self.depth)
        rows = np.arange(self.depth, dtype=np.uint64)
        return np.concatenate(
            [row * width + combine_hashes(digests, row) % width for row in rows]
        )


def _remove_block_passages(search: _DuplicateWindowSearch, block: Block) -> pa.Table:
    words, offsets = block.words, block.words.offsets
    starts, keys, doc_ids = search.suspects(block)
    duplicate_starts = starts[block.totals(search.first_ids, keys)[:, 0] < doc_ids]
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + search.window] -= 1
    is_kept = np.cumsum(coverage_deltas[:-1]) == 0

    kept_offsets = sizes_to_offsets(is_kept)[offsets]
    kept_words = words.vocabulary.take(words.codes[is_kept])
    return pa.table(
        {
            "id": block.documents.field("id"),
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets - kept_offsets),
            "removed": _merge_windows(duplicate_starts, search.window, offsets),
            "kept_text": pc.binary_join(list_array(kept_words, kept_offsets), " "),
        }
    )


def _merge_windows(
    starts: np.ndarray, window: int, offsets: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent windows into word ranges per document."""
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_range_start = (np.diff(starts, prepend=0) > window) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    relative_starts = starts - offsets[doc_indices]
    bounds = [
        relative_starts[is_range_start],
        relative_starts[np.roll(is_range_start, -1)] + window,
    ]
    ranges_per_doc = np.bincount(
        doc_indices[is_range_start], minlength=len(offsets) - 1
    )
    passages = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return list_array(passages, sizes_to_offsets(ranges_per_doc))
