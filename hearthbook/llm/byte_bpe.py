"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of its own bytes (van Antwerpen and Neubeck, 2024). The encoder therefore picks the longest
token compatible with the previous one and backtracks when there is none. Every prefix has a unique
encoding, so no position is visited twice.
"""

from __future__ import annotations

import base64
import re
import struct
import sys
from functools import cache, cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from hearthbook.llm import arrays
from hearthbook.llm.batches import with_batch_columns
from hearthbook.llm.pretokens import SPLIT_PATTERN, TOKEN_ID, Memo, Segments


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column of packed little-endian uint32 values.

    ``ranks_path`` points to a file with one base64 token and its rank per line. Each match of
    ``SPLIT_PATTERN`` is encoded separately, and special tokens are treated as ordinary text. Null
    or empty text yields no ids, and there is no length limit. Rows, including duplicates, are
    processed independently without a shuffle. Other columns are preserved unless an output column
    has the same name. Empty input returns an empty DataFrame.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec.load(ranks_path))
    return with_batch_columns(
        docs, ["text"], lambda texts: [codec.value.encode(texts)], "token_ids BINARY"
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    The result is null if the input is null, is truncated mid-id, or has an out-of-vocabulary id.
    """
    codec = df.sparkSession.sparkContext.broadcast(Codec.load(ranks_path))
    return with_batch_columns(
        df, ["token_ids"], lambda ids: [codec.value.decode(ids)], "decoded BINARY"
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Run ``encode`` then ``decode`` in one pass, for verifying that tokenization is lossless."""
    codec = docs.sparkSession.sparkContext.broadcast(Codec.load(ranks_path))

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids = codec.value.encode(texts)
        return ids, codec.value.decode(ids)

    return with_batch_columns(
        docs, ["text"], encode_and_decode, "token_ids BINARY, decoded BINARY"
    )


class Codec:
    """A broadcastable BPE vocabulary; each worker builds its automaton and caches once.

    Tokens are stored as Latin-1 strings (one character per byte), as the automaton expects strings.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._longest = max(map(len, ranks))
        self.split_pattern = _build_explicit_split_pattern()

    @classmethod
    def load(cls, ranks_path: str) -> Codec:
        """Read a file with one base64 token and its rank per line."""
        lines = map(
            bytes.split, filter(None, Path(ranks_path).read_bytes().splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ``TOKEN_ID`` values."""
        return Segments(texts).replaced(self._segment_ids)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes, returning null for invalid rows."""
        aligned = pc.equal(
            pc.bit_wise_and(pc.binary_length(token_ids), TOKEN_ID.itemsize - 1), 0
        )
        data, offsets = arrays.unpack_bytes(pc.if_else(aligned, token_ids, None))
        offsets = offsets // TOKEN_ID.itemsize
        tokens = self._tokens.take(
            np.minimum(data.view(TOKEN_ID), len(self._tokens) - 1)
        )
        in_vocab = (
            arrays.row_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets)
            == 0
        )
        data, token_offsets = arrays.unpack_bytes(tokens)
        decoded = arrays.pack_bytes(data, token_offsets[offsets])
        return pc.if_else(pc.and_(aligned, in_vocab), decoded, None)

    def tokenize(self, pretoken: str) -> list[str]:
        """Split one pre-token, given as a Latin-1 string, into BPE tokens."""
        if pretoken in self._ranks:
            return [pretoken]
        compatible = self._compatible
        matches = self._matches
        max_token_length = self._longest
        longest_prefix = self._automaton.longest_prefix
        tokens, candidate_stack, position = [""], [], 0
        while position < len(pretoken):
            if len(candidate_stack) < len(tokens):
                lookahead = pretoken[position : position + max_token_length]
                candidate_stack.append(
                    iter(matches[lookahead[: longest_prefix(lookahead)]])
                )
            prev_token = tokens[-1]
            for token in candidate_stack[-1]:
                if compatible[prev_token, token]:
                    tokens.append(token)
                    position += len(token)
                    break
            else:
                candidate_stack.pop()
                position -= len(tokens.pop())
        return tokens[1:]

    @cached_property
    def _matches(self) -> Memo:
        """Cache of the tokens that are prefixes of a given text, longest first."""

        def find_prefix_tokens(text: str) -> list[str]:
            return [
                text[:end]
                for end in range(len(text), 0, -1)
                if text[:end] in self._ranks
            ]

        return Memo(find_prefix_tokens, longest=self._longest)

    @cached_property
    def _segment_ids(self) -> Memo:
        pretokenize = re.compile(self.split_pattern).findall

        def encode_segment(segment: bytes) -> bytes:
            ids = [
                self._ranks[token]
                for pretoken in pretokenize(segment.decode(errors="replace"))
                for token in self.tokenize(pretoken.encode().decode("latin-1"))
            ]
            return struct.pack(f"<{len(ids)}I", *ids)

        return Memo(encode_segment)

    @cached_property
    def _compatible(self) -> Memo:
        """Cache of whether BPE on a token pair's bytes reproduces the pair; "" means no token."""
        get_rank, no_merge = self._ranks.get, float("inf")

        def is_compatible(pair: tuple[str, str]) -> bool:
            parts = list("".join(pair))
            ranks = [
                get_rank(left + right, no_merge)
                for left, right in zip(parts, parts[1:])
            ]
            while (min_rank := min(ranks, default=no_merge)) != no_merge:
                merge_idx = ranks.index(min_rank)
                parts[merge_idx] += parts.pop(merge_idx + 1)
                del ranks[merge_idx]
                for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))):
                    ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
            return parts == [token for token in pair if token]

        return Memo(is_compatible, capacity=300_000)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes by id, with nulls for unused ids and a trailing null for out-of-range ids."""
        tokens: list[bytes | None] = [None] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            tokens[rank] = token.encode("latin-1")
        return pa.array(tokens, pa.large_binary())


@cache
def _build_explicit_split_pattern() -> str:
    """Expand the letter, number and whitespace classes in ``SPLIT_PATTERN`` to explicit ranges.

    Regex engines use different Unicode versions, and a character that they classify differently
    would change the token ids. To match the rank files, each class is derived once from tiktoken.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def get_char_ranges(pattern: str) -> str:
        enc = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        code_points = np.array(
            list(map(ord, bytes(enc.encode_ordinary(all_chars)).decode()))
        )
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    letters, numbers, spaces = map(get_char_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    replacements = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    class_pattern = "|".join(map(re.escape, replacements))
    return re.sub(class_pattern, lambda match: replacements[match[0]], SPLIT_PATTERN)
