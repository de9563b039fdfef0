import base64
import random
import re
import struct
import sys
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthbook.llm import byte_bpe
from hearthbook.llm.pretokens import (
    SPLIT_PATTERN,
    ByteLevelTokenizer,
    Memo,
    get_tokenizer_path,
)
from hearthbook.llm.queries import MULTILINGUAL_RANKS, TOKENIZER
from hearthbook.llm.token_counts import count_tokens
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    rows_of,
    build_rows_with_edge_cases,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u1680\u2003\u3000'sdé漢1.|«…",
    "  ",
    "ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=4
)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def codecs():
    path = get_tokenizer_path(MULTILINGUAL_RANKS)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return byte_bpe.Codec.load(path), build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@cache
def tokenizers():
    path = get_tokenizer_path(TOKENIZER)
    return ByteLevelTokenizer(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return build_rows_with_edge_cases(
        " ".join(generate_words(rng, size)) for size in (40, 300, 20_000, 5)
    )


@settings(deadline=None, max_examples=400)
@given(TEXTS)
@example(["\n\n", "next"])
def test_pretokenization_preserves_token_ids(texts):
    text_array = pa.array(texts, pa.string())
    encoder, reference = tokenizers()
    expected = [
        pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode(text_array).to_pylist() == expected
    encoder, reference = codecs()
    assert encoder.encode(text_array).to_pylist() == [
        pack_token_ids(reference.encode_ordinary(t)) for t in texts
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=30),
)
def test_backtracking_encoder_matches_tiktoken_for_arbitrary_ranks(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    [ids] = byte_bpe.Codec(ranks).encode(pa.array([text])).to_pylist()
    assert ids == pack_token_ids(build_tiktoken_encoding(ranks).encode_ordinary(text))


def test_edge_cases_match_tiktoken_and_round_trip(spark, rows):
    ranks_path = get_tokenizer_path(MULTILINGUAL_RANKS)
    reference = codecs()[1]
    docs_df = create_documents_df(spark, rows, "fields", "token_ids")
    expected = Counter(
        (
            doc_id,
            pack_token_ids(reference.encode_ordinary(text or "")),
            (text or "").encode(),
            "mine",
        )
        for doc_id, text in rows
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs_df, ranks_path), ranks_path)
    for result_df in (decoded_df, byte_bpe.round_trip(docs_df, ranks_path)):
        assert (
            rows_of(result_df, "doc_id", "token_ids", "decoded", "fields") == expected
        )


def test_decode_returns_null_for_invalid_ids():
    codec, reference = codecs()
    valid_ids = pack_token_ids(reference.encode_ordinary("fine"))
    ids = pa.array(
        [None, valid_ids + b"\x01", pack_token_ids([5, 2**32 - 1]), b"", valid_ids]
    )
    assert codec.decode(ids).to_pylist() == [None, None, None, b"", b"fine"]


@pytest.mark.parametrize("max_broadcast_rows", [0, 50, 250_000])
def test_token_counts_match_reference_for_any_broadcast_limit(
    spark, rows, max_broadcast_rows
):
    reference = tokenizers()[1]
    docs_df = create_documents_df(spark, rows, "row", "common", "n_tokens")
    result_df = count_tokens(docs_df, get_tokenizer_path(TOKENIZER), max_broadcast_rows)
    assert rows_of(result_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(reference.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert count_tokens(empty_df, get_tokenizer_path(TOKENIZER)).collect() == []
    assert (
        byte_bpe.round_trip(empty_df, get_tokenizer_path(MULTILINGUAL_RANKS)).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_memo_enforces_capacity_and_key_length_limits():
    memo = Memo(str.upper, capacity=3, longest=2)
    assert [memo[key] for key in ["a", "b", "c", "d", "long"]] == [
        "A",
        "B",
        "C",
        "D",
        "LONG",
    ]
    assert memo == {"d": "D"}


def test_split_pattern_matches_tiktoken_for_every_code_point():
    # Every byte pair is mergeable, so any extra or missing split changes the token IDs.
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(bytes(divmod(n, 256)) for n in range(1 << 16)),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = byte_bpe.Codec(ranks)
    reference = build_tiktoken_encoding(ranks)
    pretokenize = re.compile(codec.split_pattern).findall
    characters = map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    text = "".join(f"a{char} 1{char} !{char} " for char in characters)
    actual_ids = [
        token
        for piece in pretokenize(text)
        for token in reference._encode_single_piece(piece)
    ]
    assert pack_token_ids(actual_ids) == pack_token_ids(reference.encode_ordinary(text))
    recent_unicode_text = "a\u088f's a\u0c5c's"
    assert codec.encode(pa.array([recent_unicode_text]))[0].as_py() == pack_token_ids(
        reference.encode_ordinary(recent_unicode_text)
    )
