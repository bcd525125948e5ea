import base64
import os
import struct
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworth.llm.arrays import get_binary_buffers
from parcelworth.llm.byte_pairs import ENCODING_FIELDS, Vocabulary
from parcelworth.llm.jobs import RANK_FILE, load_tokenizer
from parcelworth.llm.pretokenizer import Pretokenizer
from tests.llm.support import documents, edge_case_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("''''  \n\t \x1cstrevmldS1²é中.😀", max_size=14), max_size=5
)
thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def reference_encoder(ranks: dict):
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def encode(ranks):
    return reference_encoder(ranks)


@pytest.fixture(scope="module")
def vocabulary(ranks) -> Vocabulary:
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def pretokenizer() -> Pretokenizer:
    return Pretokenizer()


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return vocabulary.encode(pa.array(texts, pa.string()))[0].to_pylist()


@thorough_settings
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    data, offsets = get_binary_buffers(pa.array(texts, pa.string()))
    bounds = [*pretokenizer.piece_starts(data, offsets), len(data)]
    pieces = [data[start:end].tobytes().decode() for start, end in pairwise(bounds)]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@thorough_settings
@given(EDGE_CASE_TEXTS | st.lists(st.text(), max_size=3))
def test_token_ids_match_reference_encoder(vocabulary, encode, texts):
    assert encode_texts(vocabulary, texts) == list(map(encode, texts))


def test_long_pieces_match_reference_encoder(vocabulary, encode):
    texts = [
        unit * repeats
        for unit in ("a", "the", "=-", " ", "é7")
        for repeats in (16, 47, 49, 3001)
    ]
    assert encode_texts(vocabulary, texts) == list(map(encode, texts))


def test_supports_ranks_out_of_merge_order():
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"aba",
        b"bab",
        b"ab",
        b"abab",
        b"bbb",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["ababab", "bbb", "bbbb", "babababb" * 9]
    assert encode_texts(Vocabulary(ranks), texts) == list(
        map(reference_encoder(ranks), texts)
    )


def test_edge_case_rows_round_trip_with_correct_offsets(spark, ranks, encode):
    tokenizer = load_tokenizer(spark)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    tokens = tokenizer.encode("text", list(ENCODING_FIELDS))
    encoded_df = documents(spark, edge_case_rows()).withColumn("tokens", tokens)
    results = encoded_df.select(
        "text", "tokens.*", tokenizer.decode("tokens.ids")
    ).collect()
    assert len(results) == len(edge_case_rows())
    for text, ids, offsets, packed, decoded, decoded_from_ids in results:
        assert (
            ids == encode(text or "")
            and decoded == decoded_from_ids == (text or "").encode()
        )
        assert offsets == [0, *accumulate(token_lengths[token] for token in ids)][:-1]
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_decode_rejects_unknown_ids_and_treats_null_as_empty(vocabulary):
    assert vocabulary.decode(
        pa.array([None, []], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b""]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([[10**6]]))
