"""Detection of email addresses, IP addresses, card and phone numbers, and their context terms."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthbook.llm import arrays


class Span(NamedTuple):
    """A labelled range ``[start, end)`` of code points in a text."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_email(match: re.Match) -> bool:
    return bool(match["rest"])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match["rest"]) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Regex and validator for each identifier type. The ``rest`` group is optional so that an incomplete
# match is consumed once instead of being retried from each of its characters.
_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        _is_email,
    ),
    "ip": (r"[0-9]+(?P<rest>(?:\.[0-9]+){3})?", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

# Prefilter: skip a type's regex if the text contains none of its trigger characters.
_TRIGGER_CHARS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+"}

IDENTIFIER_TYPES = tuple(_RULES)


def find_identifiers(text: str) -> list[Span]:
    """Return each type's leftmost matches that pass validation, ordered by start and then type.

    Matches of the same type never overlap, but matches of different types may.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if any(character in text for character in _TRIGGER_CHARS[kind])
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span.start)


def normalise_identifier(text: str, span: Span) -> str:
    """Return the canonical form of an identifier, such as ``phone:15550100123``."""
    raw_value = text[span.start : span.end]
    is_number = span.kind in ("card", "phone")
    return f"{span.kind}:{re.sub('[^0-9]', '', raw_value) if is_number else raw_value.lower()}"


class Terms:
    """The terms (runs of letters, marks and digits) in a batch of texts, excluding identifiers.

    Terms are indexed across the batch. Term ``i`` spans code points ``starts[i]:ends[i]`` of text
    ``owners[i]``, and its lowercase form is ``vocabulary[codes[i]]``. Text ``t`` contains terms
    ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[str], identifiers: Sequence[Sequence[Span]]
    ) -> None:
        joined = "\n".join(texts)
        self._origins = arrays.lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        is_term_char = _build_term_char_mask()[
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ]
        for text_offset, spans in zip(self._origins, identifiers):
            for span in spans:
                is_term_char[text_offset + span.start : text_offset + span.end] = False
        bounds = np.flatnonzero(np.diff(is_term_char, prepend=False, append=False))
        self._places = bounds[::2]
        self.offsets = np.searchsorted(self._places, self._origins)
        self.owners = arrays.owners(np.diff(self.offsets))
        self.starts, self.ends = bounds.reshape(-1, 2).T - self._origins[self.owners]

        data = np.frombuffer(f"{joined}\n".encode(), np.uint8)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[np.append(0, bounds)]
        raw_terms = arrays.pack_bytes(data, byte_offsets).take(
            np.arange(1, len(bounds), 2)
        )
        encoded = pc.utf8_lower(raw_terms.cast(pa.string())).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def first_from(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of the first term starting at or after each (text, position) pair."""
        return np.searchsorted(self._places, self._origins[text_indices] + positions)


@cache
def _build_term_char_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LMN" for category in categories), bool)
