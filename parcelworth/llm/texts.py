"""Word tokenisation, and helpers that pass whole texts to NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from parcelworth.llm.arrays import (
    hash_values,
    combine_hashes,
    sizes_to_offsets,
    chunk_by_cost,
)
from parcelworth.session import limit_arrow_batch_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_CHUNK_BYTES = 2 << 20
_ROW_BYTES = 32
_BOS_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" start"))


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def chunk_texts(texts: pa.Array, max_bytes: int = TEXT_CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of at most `max_bytes`. An oversized text gets its own slice."""
    for start, stop in chunk_by_cost(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes
    ):
        yield slice(start, stop)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to one chunk of texts at a time, as an Arrow UDF that returns `return_type`."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield func(texts[chunk])

    # Mark the UDF nondeterministic, or Spark would duplicate the call in each filter on its result.
    return map_chunks.asNondeterministic()(sanitise_text(text))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of many texts: text `i` is `codes[offsets[i] : offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = sizes_to_offsets(is_word)[
            sizes_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word. Different seeds give independent hashes."""
        return hash_values(self.vocabulary, seed).take(self.codes)


def lag_tokens(values: np.ndarray, offsets: np.ndarray, fill_value) -> np.ndarray:
    """Return the previous token's value for each token, or `fill_value` at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = fill_value
    return shifted


def ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hash of the n-gram that ends at each token, for n from 1 to `order`.

    N-grams never cross text boundaries: they are padded with a beginning-of-sequence marker.
    """
    hashes = tokens
    yield hashes
    for _ in range(order - 1):
        hashes = combine_hashes(lag_tokens(hashes, offsets, _BOS_HASH), tokens)
        yield hashes
