"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. An inverted
index on (position, byte) counts the bytes each pair shares, and only candidate pairs that reach
this threshold are compared bit by bit. There are no false negatives. Identical fingerprints are
indexed once.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, shiftrightunsigned

from parcelworth.llm.components import label_components
from parcelworth.llm.inverted_index import MAX_POSTING_LIST_SIZE, link_by_shared_tokens
from parcelworth.llm.rows import identity, apply_dedup_decisions
from parcelworth.llm.texts import map_texts
from parcelworth.operators.columns import column
from parcelworth.operators.joins import join_on
from parcelworth.sources.storage import materialize_parquet

SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is `shingle_words` ASCII-lowercased words joined by a single space, and every
    occurrence counts. A shorter text forms one shingle. Null text or text without words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_posting_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Group texts into connected components, linking fingerprints within `max_distance` bits.

    The result has one row per input row: its id, `fingerprint`, `component_id` (the smallest id in
    its component), `kept` (whether the row has that id) and `identity`.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are never
    truncated. Duplicate rows get the same result. Rows with a null id are linked, but `component_id`
    is null only if every id in the component is. Other columns are ignored. Empty input returns no
    rows.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("The distance must lie between 0 and 6 bits.")
    node = fingerprint(column(text_column), shingle_words).alias("node")
    fingerprints = materialize_parquet(
        docs.select(identity(id_column, text_column), node), "fingerprints"
    )
    first_id = F.min("identity.id").alias("first_id")
    nodes = materialize_parquet(
        fingerprints.groupBy("node").agg(first_id), "distinct-fingerprints"
    )
    components = label_components(
        nodes, link_fingerprints(nodes, max_distance, max_posting_list_size)
    )
    return join_on(fingerprints, components, on="node", few_matches=True).select(
        col("identity.id").alias(id_column),
        col("node").alias("fingerprint"),
        "component_id",
        col("identity.id").eqNullSafe(col("component_id")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows `find_near_duplicates` keeps, with all columns and without duplicate rows."""
    decisions = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return apply_dedup_decisions(docs, decisions, id_column, text_column)


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int,
    max_posting_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return (`node`, `parent`) edges that connect the distinct fingerprints in the `node` column.

    The edges form the same connected components as all pairs within `max_distance` bits.
    """
    positional_bytes = [
        (
            shiftrightunsigned("node", 8 * position).bitwiseAND(255) + 256 * position
        ).cast("int")
        for position in range(8)
    ]
    items = nodes.select(
        "node",
        lit(1).cast("long").alias("copies"),
        col("node").alias("payload"),
        lit(0).alias("scope"),
        array(*positional_bytes).alias("tokens"),
    )
    verifier_factory = partial(_make_hamming_verifier, max_distance)
    return link_by_shared_tokens(
        items, 8 - max_distance, verifier_factory, max_posting_list_size
    )


def _make_hamming_verifier(max_distance: int, fingerprints: pa.ChunkedArray):
    bits = fingerprints.to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only recognise ASCII letters and ASCII whitespace.
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        majority_bits[row] = 2 * _count_set_bits(hashes) > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _count_set_bits(hashes: np.ndarray) -> np.ndarray:
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        counts += (
            np.unpackbits(batch, bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return counts
