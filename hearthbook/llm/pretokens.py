"""Split texts at pre-token boundaries so that each distinct segment is tokenized only once.

A byte-level tokenizer first splits text into pre-tokens with a regex and never merges across them.
Most of those boundaries can be detected from two adjacent bytes. This module finds them for a whole
batch at once, so the regex only runs on the distinct segments between them.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthbook.llm.arrays import pack_bytes, unpack_bytes
from hearthbook.llm.words import is_space

# The pre-tokenization regex used by byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as contiguous little-endian uint32 values.
TOKEN_ID = np.dtype("<u4")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Memo(dict):
    """A cache of ``compute`` results for keys up to length ``longest``, cleared when full."""

    def __init__(
        self, compute: Callable, capacity: int = 600_000, longest: int = 48
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest = longest

    def __missing__(self, key: Any) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value

    def each(self, keys: pa.Array) -> pa.Array:
        """Return the binary value for each key, computing it on a cache miss."""
        key_list = keys.to_numpy(zero_copy_only=False).tolist()
        return pa.array(list(map(self.__getitem__, key_list)), pa.large_binary())


class Segments:
    """A batch of texts, split at guaranteed ``SPLIT_PATTERN`` boundaries and dictionary-encoded.

    Text ``t`` consists of the segments ``distinct[c] for c in codes[offsets[t]:offsets[t + 1]]``.
    Texts are never split inside or just before a ``special_pattern`` match. Nulls count as empty.
    """

    def __init__(
        self, texts: pa.Array, special_pattern: re.Pattern[bytes] | None = None
    ) -> None:
        data, text_offsets = unpack_bytes(texts)
        # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
        is_non_space = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        # Split before the last space preceding a word in the same text, and after an ASCII word.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_space(data[:-1]) & is_non_space[1:]
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for match in special_pattern.finditer(data.data) if special_pattern else ():
            is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pack_bytes(data, boundaries).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: pa.Array = encoded.indices
        self.offsets = np.searchsorted(boundaries, text_offsets)

    def replaced(self, cache: Memo) -> pa.Array:
        """Return the texts with each segment replaced by its value in ``cache``."""
        data, offsets = unpack_bytes(cache.each(self.distinct).take(self.codes))
        return pack_bytes(data, offsets[self.offsets])


class ByteLevelTokenizer:
    """A broadcastable wrapper around a byte-level tokenizer file from the ``tokenizers`` library.

    Each worker loads it once and reuses its caches across tasks. Special tokens in the text are
    recognized, matching the library default. None are added, and there is no truncation or padding.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        special_tokens = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, special_tokens)))
            if added_tokens
            else None
        )

    def segments(self, texts: pa.Array) -> Segments:
        """Split the texts into segments, keeping special tokens intact."""
        return Segments(texts, self._special)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed ``TOKEN_ID`` values."""
        return self.segments(texts).replaced(self._ids)

    def count_pieces(self, pre_token: str) -> int:
        """Return the token count for a single pre-token produced by ``pre_tokens``."""
        return len(self._library.model.tokenize(pre_token)) if pre_token else 1

    def pre_tokens(self, segments: pa.Array) -> pa.Array:
        """Return each segment's space-separated pre-tokens; special tokens become empty strings.

        Pre-tokens use the byte-level alphabet, which has no space character. Plain ASCII words, which
        make up most segments, are converted in Arrow without creating Python objects.
        """
        needs_split = pc.invert(pc.match_substring_regex(segments, r"\A ?[A-Za-z]+\z"))
        words = pc.replace_substring(segments, " ", "Ġ").cast(pa.large_binary())
        split_segments = self._split_segments.each(segments.filter(needs_split))
        return pc.replace_with_mask(words, needs_split, split_segments).cast(
            pa.string()
        )

    @cached_property
    def _split_segments(self) -> Memo:
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str

        def split_segment(segment: bytes) -> bytes:
            tokens = []
            for part in self._special.split(segment) if self._special else [segment]:
                tokens += [
                    "",
                    *(
                        token
                        for token, _ in pre_tokenize(part.decode(errors="replace"))
                    ),
                ]
            return " ".join(tokens[1:]).encode()

        return Memo(split_segment)

    @cached_property
    def _ids(self) -> Memo:
        encode = self._library.encode
        tokenize = self._library.model.tokenize

        def encode_segment(segment: bytes) -> bytes:
            if pre_token := _to_ascii_pretoken(segment):
                ids = [token.id for token in tokenize(pre_token)]
            else:
                ids = encode(
                    segment.decode(errors="replace"), add_special_tokens=False
                ).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        return Memo(encode_segment)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _to_ascii_pretoken(segment: bytes) -> str | None:
    """Return the pre-token for an ASCII word with an optional leading space (as U+0120), or None."""
    return (
        segment.decode().replace(" ", "Ġ")
        if segment.removeprefix(b" ").isalpha()
        else None
    )
