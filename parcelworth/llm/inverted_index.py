"""Set-similarity self-join using an inverted index with prefix and count filtering.

Every item has the same number of tokens, sorted ascending. An item is added to the posting list of
each token that could be its first match with another item. Within a posting list, the remaining
tokens are indexed, overlap is counted per pair, and pairs that reach the minimum are verified. A
pair is evaluated only in the posting list of its first shared tokens, and therefore exactly once.

Posting lists are never truncated. An oversized list is refined by the next shared token when that
reduces its pair count enough. Lists that remain oversized, such as large near-duplicate groups, are
split into tiles processed by separate tasks. Pairs are never shuffled: each task emits only a
spanning forest and link counts.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    xxhash64,
)

from parcelworth.llm.arrays import (
    elements_of,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    chunk_by_cost,
)
from parcelworth.llm.components import merge_labels
from parcelworth.operators.joins import join_on
from parcelworth.sources.storage import materialize_parquet

MAX_POSTING_LIST_SIZE = 2_048
_COUNT_BATCH_SIZE = 1 << 20

# Takes item payloads and returns a vectorised predicate over pairs of indices into them.
Verifier = Callable[[pa.ChunkedArray], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def link_by_shared_tokens(
    items_df: DataFrame,
    min_shared: int,
    verifier: Verifier,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Link items in the same `scope` that share at least `min_shared` `tokens` and pass `verifier`.

    `items_df` must also have a unique long `node`, the number of `copies` it represents, and a
    `payload` for the verifier. The result has one or more rows per linked `node`. The `parent`
    edges form the same connected components as the full link graph, and a node's `links` sum to the
    number of copies it is linked to.
    """
    if min_shared < 2:
        raise ValueError("Count filtering needs at least two shared tokens.")
    initial_df = items_df.select(
        "node",
        "copies",
        "payload",
        xxhash64("scope").alias("list"),
        F.slice("tokens", 1, 0).alias("skipped"),
        col("tokens").alias("later"),
        lit(min_shared).alias("needed"),
    )
    tiles_df = _assign_tiles(
        _build_bounded_posting_lists(
            _extend_prefixes(initial_df), min_shared - 1, max_list_size
        )
    )
    partitioned_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    links_df = partitioned_df.mapInArrow(
        partial(_link_tiles, verifier), "node long, parent long, links long"
    )
    # Materialize so all readers see the same result: a retry may pick a different spanning forest.
    return materialize_parquet(links_df, "links")


def _extend_prefixes(postings_df: DataFrame) -> DataFrame:
    """Extend each posting's prefix with every token that leaves enough suffix tokens to match."""
    max_skips = size("later") - col("needed")
    prefix_tokens = posexplode(F.slice("later", 1, max_skips + 1)).alias(
        "position", "token"
    )
    position = col("position")
    return postings_df.select("*", prefix_tokens).select(
        "node",
        "copies",
        "payload",
        xxhash64("list", "token").alias("list"),
        concat("skipped", F.slice("later", 1, position)).alias("skipped"),
        F.slice("later", position + 2, size("later")).alias("later"),
        (col("needed") - 1).alias("needed"),
    )


def _build_bounded_posting_lists(
    postings_df: DataFrame, required_overlap: int, max_list_size: int
) -> DataFrame:
    """Refine oversized posting lists, setting `parts` to the split count for any that remain."""
    finalized_dfs = []
    while True:
        sizes_df = postings_df.groupBy("list").agg(count("*").alias("size"))
        oversized_df = materialize_parquet(
            sizes_df.filter(col("size") > max_list_size), "crowded-lists"
        )
        if oversized_df.isEmpty():
            return reduce(
                DataFrame.unionByName,
                finalized_dfs,
                postings_df.withColumn("parts", lit(1)),
            )
        if required_overlap > 1:
            oversized_df = materialize_parquet(
                _flag_lists_to_refine(oversized_df, postings_df), "crowded-lists"
            )
        else:
            oversized_df = oversized_df.withColumn("thins_out", lit(False))
        flagged_df = join_on(
            postings_df, oversized_df, on="list", how="left", few_matches=True
        )
        should_refine = coalesce("thins_out", lit(False))
        num_parts = coalesce(ceil(2 * col("size") / max_list_size), lit(1)).cast("int")
        finalized_dfs.append(
            flagged_df.filter(~should_refine).select(
                *postings_df.columns, num_parts.alias("parts")
            )
        )
        postings_df = _extend_prefixes(flagged_df.filter(should_refine))
        required_overlap = required_overlap - 1


def _flag_lists_to_refine(oversized_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Flag the posting lists where refinement would cut the pair count by more than half."""
    members_df = join_on(postings_df, oversized_df, on="list", few_matches=True)
    token = explode(F.slice("later", 1, size("later") - col("needed") + 1)).alias(
        "token"
    )
    sublists_df = (
        members_df.select("list", "size", token)
        .groupBy("list", "size", "token")
        .count()
    )
    pair_fraction = F.sum(F.pow(col("count") / col("size"), 2))
    return sublists_df.groupBy("list", "size").agg(
        (pair_fraction < 0.5).alias("thins_out")
    )


def _assign_tiles(postings_df: DataFrame) -> DataFrame:
    """Replicate postings so each pair of a list's parts, including self-pairs, gets one tile."""
    own_part = pmod(F.hash("node"), "parts")
    other_part = col("other")
    all_parts = explode(sequence(lit(0), col("parts") - 1)).alias("other")
    return postings_df.select("*", all_parts).select(
        xxhash64(
            "list", least(own_part, other_part), greatest(own_part, other_part)
        ).alias("tile"),
        signum(own_part - other_part).cast("byte").alias("side"),
        *(name for name in postings_df.columns if name not in ("list", "parts")),
    )


def _link_tiles(
    verifier: Verifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        nodes, node_indices = np.unique(table["node"].to_numpy(), return_inverse=True)
        copies = table["copies"].to_numpy()
        verify_pairs = verifier(table["payload"])
        labels = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for left, right in _generate_candidate_pairs(table):
            is_match = verify_pairs(left, right)
            left, right = left[is_match], right[is_match]
            labels = merge_labels(labels, node_indices[left], node_indices[right])
            np.add.at(link_counts, node_indices[left], copies[right])
            np.add.at(link_counts, node_indices[right], copies[left])
        result = pa.record_batch(
            {"node": nodes, "parent": nodes[labels], "links": link_counts}
        )
        yield result.filter(link_counts > 0)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup tile-sorted batches so that no tile spans a batch boundary."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        tiles = table["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        pending_batches = table.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _generate_candidate_pairs(
    table: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within a tile that share enough suffix tokens and no skipped token."""
    (skipped, skipped_offsets), (suffix, suffix_offsets) = map(
        elements_of, (table["skipped"], table["later"])
    )
    row_ids = np.concatenate(
        [
            offsets_to_parent_indices(skipped_offsets),
            offsets_to_parent_indices(suffix_offsets),
        ]
    )
    tile_numbers = np.cumsum(run_start_mask(table["tile"].to_numpy()))
    list_keys = tile_numbers[row_ids] << 32 | np.concatenate([skipped, suffix])

    # Build the index by sorting on (tile, token, row). Each entry is paired with its successors in
    # the same posting list.
    order = np.lexsort((row_ids, list_keys))
    row_ids = row_ids[order]
    list_keys = list_keys[order]
    is_suffix = order >= len(skipped)
    num_successors = np.searchsorted(list_keys, list_keys, "right") - np.arange(
        1, len(list_keys) + 1
    )
    row_order = np.argsort(row_ids, kind="stable")
    row_offsets = sizes_to_offsets(np.bincount(row_ids))

    required_overlap = table["needed"].to_numpy()
    sides = table["side"].to_numpy()
    row_costs = np.add.reduceat(num_successors[row_order], row_offsets[:-1])
    for start, stop in chunk_by_cost(row_costs, _COUNT_BATCH_SIZE):
        entries = row_order[row_offsets[start] : row_offsets[stop]]
        # Pack each token match as two row ids, with the lowest bit set for a suffix token.
        matches = np.repeat(
            row_ids[entries] << 32 | is_suffix[entries], num_successors[entries]
        )
        matches |= row_ids[concat_ranges(entries + 1, num_successors[entries])] << 1
        matches.sort()
        pair_starts = np.flatnonzero(run_start_mask(matches >> 1))
        overlaps = np.diff(pair_starts, append=len(matches))
        pairs = matches[pair_starts]
        left = pairs >> 32
        right = (pairs & 0xFFFFFFFF) >> 1
        is_candidate = (
            (pairs & 1 == 1)
            & (overlaps >= required_overlap[left])
            & (sides[left] == -sides[right])
        )
        yield left[is_candidate], right[is_candidate]
