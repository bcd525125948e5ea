"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

`pretokenizer` splits texts into pieces. Within a piece, the adjacent pair whose concatenated bytes
have the lowest rank is merged, leftmost first, until no pair is in the vocabulary. Each distinct
piece in a batch is looked up once, and each Python worker caches its merge results. Neither
encoding nor decoding requires a shuffle.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from parcelworth.llm.arrays import (
    binary_array,
    get_binary_buffers,
    elements_of,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    chunk_by_cost,
)
from parcelworth.llm.pretokenizer import Pretokenizer
from parcelworth.llm.texts import map_texts
from parcelworth.session import broadcast_object
from parcelworth.sources.storage import read_bytes

ENCODING_FIELDS = {
    "ids": "array<int>",
    "offsets": "array<int>",  # byte offset of each token within the text
    "packed": "binary",  # ids as little-endian 32-bit integers, the layout trainers memory-map
    "decoded": "binary",  # same result as `decode` on the ids, without a second Python worker
}
CACHED_PIECES = 200_000
# Pieces up to this length are merged in vectorized rounds, one pair per piece per round. That takes
# quadratic time, so longer pieces use a heap instead. Both paths produce the same tokens.
_SHORT_PIECE_LENGTH = 48
_TOKEN_BATCH_SIZE = 1 << 20
_NO_RANK = np.iinfo(np.int32).max


class BytePairTokenizer:
    """BPE tokenizer for Spark columns. A token's merge rank is also its token id."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        # The broadcast size scales with the vocabulary (a few megabytes), not with the corpus.
        self._shared = broadcast_object(spark, Vocabulary(ranks))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "BytePairTokenizer":
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        lines = [line.split() for line in read_bytes(spark, path).splitlines() if line]
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self, text: Column | str, fields: Sequence[str] = ("ids", "offsets")
    ) -> Column:
        """Encode the full text into a struct of the requested `ENCODING_FIELDS`.

        No special tokens are added, and null or empty text yields no tokens. Rows are encoded
        independently, so duplicate rows, extra columns and empty DataFrames are all supported.
        """
        broadcast_vocab = self._shared

        def encode(texts: pa.Array) -> pa.StructArray:
            ids, offsets = broadcast_vocab.value.encode(texts)
            builders = {
                "ids": lambda: ids,
                "offsets": lambda: offsets,
                "packed": lambda: _pack_token_ids(*elements_of(ids)).cast(pa.binary()),
                "decoded": lambda: broadcast_vocab.value.decode(ids),
            }
            return pa.StructArray.from_arrays(
                [builders[name]() for name in fields], list(fields)
            )

        fields_ddl = ", ".join(f"{name}: {ENCODING_FIELDS[name]}" for name in fields)
        return map_texts(encode, text, f"struct<{fields_ddl}>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null yields empty bytes, and an unknown id raises an error.

        Decoding a slice of the ids returns the bytes between the corresponding token offsets.
        """
        broadcast_vocab = self._shared

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                sizes = id_lists.value_lengths().fill_null(0).to_numpy()
                for start, stop in chunk_by_cost(sizes, _TOKEN_BATCH_SIZE):
                    yield broadcast_vocab.value.decode(id_lists[start:stop])

        return decode(ids)


class Vocabulary:
    """Executor-side BPE lookup tables and a cache of merged pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._pretokenizer = Pretokenizer()
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._token_sizes = np.array([len(token) for token in tokens], np.int32)
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, _NO_RANK)]
        ).T.copy()
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids of each text and the byte offset at which each token starts."""
        data, text_offsets = get_binary_buffers(texts)
        starts = self._pretokenizer.piece_starts(data, text_offsets)
        pieces = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = get_binary_buffers(
            self._packed_tokens(unique_pieces).take(pieces.indices)
        )[0].view("<i4")

        token_offsets = sizes_to_offsets(self._token_sizes.take(ids))
        bounds = np.searchsorted(token_offsets, text_offsets)
        relative_offsets = token_offsets[:-1] - np.repeat(
            text_offsets[:-1], np.diff(bounds)
        )
        return list_array(ids, bounds), list_array(
            relative_offsets.astype(np.int32), bounds
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, bounds = elements_of(id_lists)
        if (
            not ((ids >= 0) & (ids < len(self._tokens))).all()
            or not self._token_sizes[ids].all()
        ):
            raise ValueError("A token id is not in the vocabulary.")
        data, offsets = get_binary_buffers(self._tokens.take(ids))
        return binary_array(data, offsets[bounds]).cast(pa.binary())

    def _packed_tokens(self, pieces: list[bytes]) -> pa.Array:
        """Return the packed token ids of each piece."""
        if len(self._cache) > CACHED_PIECES:
            self._cache.clear()
        encoded = list(map(self._cache.get, pieces))
        short_indices = []
        for i in [i for i, packed in enumerate(encoded) if packed is None]:
            piece = pieces[i]
            if piece in self._ranks:
                encoded[i] = self._cache[piece] = self._ranks[piece].to_bytes(
                    4, "little"
                )
            elif len(piece) > _SHORT_PIECE_LENGTH:
                encoded[i] = np.array(self._merge_by_heap(piece), "<i4").tobytes()
            else:
                short_indices.append(i)
        for i, packed in zip(
            short_indices, self._merge_in_rounds([pieces[i] for i in short_indices])
        ):
            encoded[i] = self._cache[pieces[i]] = packed
        return pa.array(encoded, pa.large_binary())

    def _merge_in_rounds(self, pieces: list[bytes]) -> list[bytes]:
        if not pieces:
            return []
        data, offsets = get_binary_buffers(pa.array(pieces, pa.large_binary()))
        ids = self._byte_ids[data]
        piece_indices = offsets_to_parent_indices(offsets)
        # ranks[i] is the rank of the pair starting at token i. A merge sets the right id to -1.
        ranks = self._rank_of(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = _NO_RANK
        active = np.arange(len(ids))
        while len(active):
            starts = np.flatnonzero(run_start_mask(piece_indices[active]))
            ends = np.append(starts[1:], len(active))
            best_pairs = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), starts
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            pos = best_pairs[can_merge] & 0xFFFFFFFF
            ids[active[pos]], ids[active[pos + 1]] = best_pairs[can_merge] >> 32, -1
            ranks[active[pos]] = _NO_RANK
            with_prev = pos[pos > starts[can_merge]]
            with_next = pos[pos + 2 < ends[can_merge]]
            left = active[np.concatenate([with_prev - 1, with_next])]
            right = active[np.concatenate([with_prev, with_next + 2])]
            ranks[left] = self._rank_of(ids[left], ids[right])
            still_active = np.repeat(can_merge, ends - starts)
            still_active[pos + 1] = False
            active = active[still_active]
        packed = _pack_token_ids(ids[ids >= 0], sizes_to_offsets(ids >= 0)[offsets])
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left << 32 | right).dictionary_encode()
        unique_pairs = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self._pairs, unique_pairs)
        ranks = np.where(
            self._pairs[indices] == unique_pairs, self._pair_ranks[indices], _NO_RANK
        )
        return ranks.take(pairs.indices.to_numpy())

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        size = len(piece)
        # Tokens are indexed by start offset. A merge sets the right token's end to None.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size - 1))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self._ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle] = end, None
                if end < size:
                    prev_starts[end] = start
                push_pair(prev_starts[start])
                push_pair(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.astype("<u4").view(np.uint8), offsets * 4)
