"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
import time
import unicodedata
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm.identifiers import find_identifiers
from hearthbook.llm.sanitising import SanitisationPolicy, sanitise, term_disclosures
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    build_rows_with_edge_cases,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_expected_identifiers(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.sub("[^0-9]", "", candidate)][::-1]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(
            pattern, text if kind != "email" or "@" in text else ""
        )
        if is_valid(kind, match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


class ReferenceSanitiser:
    """Reference implementation that applies the sanitisation policy one term at a time."""

    def __init__(self, texts, policy):
        self.policy = policy
        doc_frequencies = Counter()
        contexts_by_pair = defaultdict(list)
        for text in texts:
            words = {word for word, _, _ in self.terms(text)}
            entities = {entity for entity, _ in self.mentions(text)}
            doc_frequencies.update(words | set(map(self.broader, words)) | entities)
            for pair, context in self.pairs(text).items():
                contexts_by_pair[pair].append(context)
        self.disclosures, self.support = {}, Counter()
        for (entity, term), contexts in contexts_by_pair.items():
            n_contexts = len(set(contexts))
            n_unpaired = doc_frequencies[term] - len(contexts)
            prior = doc_frequencies[entity] / len(texts)
            pmi = math.log2(n_contexts / (n_contexts + n_unpaired) / prior)
            disclosure = round(pmi / -math.log2(prior), 9) if prior < 1 else 0
            self.disclosures[entity, term] = disclosure
            if disclosure >= policy.threshold:
                self.support[term] = max(self.support[term], n_contexts)

    def broader(self, word):
        hypernym = self.policy.broader.get(word)
        return f"<{hypernym}>" if hypernym else word[: self.policy.stem_length] + "*"

    def terms(self, text):
        word_mask = ["x" if unicodedata.category(c)[0] in "LMN" else " " for c in text]
        for _, start, end in find_expected_identifiers(text):
            word_mask[start:end] = " " * (end - start)
        spans = [match.span() for match in re.finditer("x+", "".join(word_mask))]
        return [(text[start:end].lower(), start, end) for start, end in spans]

    def mentions(self, text):
        for kind, start, end in find_expected_identifiers(text):
            strip_pattern = "[^0-9]" if kind in ("card", "phone") else "^$"
            yield f"{kind}:{re.sub(strip_pattern, '', text[start:end].lower())}", start

    def pairs(self, text):
        terms = self.terms(text)
        mentions = list(self.mentions(text))
        context_by_pair = {}
        padded_words = ["", *(word for word, _, _ in terms), ""]
        positions = [
            0,
            *(sum(term[1] < offset for term in terms) for _, offset in mentions),
            len(terms),
        ]
        for (entity, _), prev_pos, pos, next_pos in zip(
            mentions, positions, positions[1:], positions[2:]
        ):
            for i in range(prev_pos, next_pos):
                if pos - self.policy.reach <= i < pos + self.policy.reach:
                    for term in (
                        padded_words[i + 1],
                        self.broader(padded_words[i + 1]),
                    ):
                        context_by_pair.setdefault(
                            (entity, term), tuple(padded_words[i : i + 3])
                        )
        return context_by_pair

    def spans(self, text):
        nearby_terms = {term for _, term in self.pairs(text)}
        term_spans = [
            (
                "removed" if self.support[self.broader(word)] else "generalised",
                start,
                end,
            )
            for word, start, end in self.terms(text)
            if self.support[word]
            >= (1 if word in nearby_terms else self.policy.established_by)
        ]
        return tuple(
            sorted(
                find_expected_identifiers(text) + term_spans, key=lambda span: span[1]
            )
        )


TEXT_FRAGMENTS = [
    *"a@.-_+ (1é",
    "0",
    "255",
    "256",
    "0000",
    "1.2.3",
    "4111 1111",
    "x.org",
    "+1 (555) 010",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert find_identifiers(text) == find_expected_identifiers(text)


def test_pathological_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for text in ("a" * 200_000 + "@x", "7" * 200_000 + ".1", "+1" + "(" * 200_000):
        assert find_identifiers(text) == []
    assert find_identifiers("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007)]
    assert time.process_time() - start_time < 3


def test_disclosures_and_spans_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(4)
    identifiers_by_name = {
        "Quenby": ["ZQ@mail.example", "zq@mail.example"],
        "Ötzli": ["+1 (555) 010-0199", "+15550100199"],
        "thereon": ["4111 1111 1111 1111"],
        "Lyon": ["192.0.2.7", "192.0.2.7 198.51.100.2", "+1 192.0.2.77"],
    }
    texts = []
    for _ in range(260):
        words = generate_words(rng, rng.randrange(40))
        name = rng.choice(list(identifiers_by_name))
        for phrase in rng.choices(
            [[], [name], [name, rng.choice(identifiers_by_name[name])]], [40, 1, 9], k=2
        ):
            pos = rng.randint(0, len(words))
            words[pos:pos] = phrase
        texts.append(" ".join(words))
    rows = build_rows_with_edge_cases(
        ["ask Zed: zed@mail.example", "192.0.2.9", *texts, *texts[:9] * 5]
    )
    policy = SanitisationPolicy(
        threshold=0.7, reach=4, broader={"lyon": "city", "er": "city"}
    )
    reference = ReferenceSanitiser([text or "" for _, text in rows], policy)

    docs_df = create_documents_df(spark, rows, "row_key", "rulings", "spans", "term")
    disclosure_rows = term_disclosures(docs_df, policy).collect()
    assert {row[:2]: row.disclosure for row in disclosure_rows} == pytest.approx(
        reference.disclosures
    )
    result_rows = sanitise(docs_df, policy).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in result_rows
    ) == Counter((doc_id, reference.spans(text or "")) for doc_id, text in rows)
    assert {span.kind for row in result_rows for span in row.spans} > {
        "generalised",
        "removed",
    }
    assert {(row.row_key, row.rulings, row.term) for row in result_rows} == {
        ("mine",) * 3
    }


def test_redacts_linked_names_everywhere_without_counting_duplicates_as_support(spark):
    expected_by_text = {
        "write to Quenby at zq@mail.example": "write to que* at [email]",
        "ask Quenby: ZQ@mail.example": "ask que*: [email]",
        "zq@mail.example is Quenby": "[email] is que*",
        "Quenby is ill": "que* is ill",
        "ask Xylo +1 555 010 0199": "ask [removed] [phone]",
        "write to +1 192.0.2.777, ask": "write to [phone], ask",
        "the queen is ill, write to ask at once": "the queen is ill, write to ask at once",
        None: None,
    }
    duplicate_texts = [
        "ask Xylo +1 555 010 0199",
        "the queen is ill, write to ask at once",
    ]
    rows = list(enumerate([*expected_by_text, *duplicate_texts * 200]))
    result_rows = sanitise(create_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.text for row in result_rows} == {
        doc_id: expected_by_text[text] for doc_id, text in rows
    }

    with_mention_df = sanitise(create_documents_df(spark, [*rows, (-1, "Xylo is ill")]))
    assert with_mention_df.filter("doc_id = -1").first().text == "Xylo is ill"


@pytest.mark.parametrize("texts", [[], [None], ["only Quenby zq@mail.example"]])
def test_redacts_only_direct_identifiers_in_tiny_corpus(spark, texts):
    result_rows = sanitise(create_documents_df(spark, enumerate(texts))).collect()
    assert [row.text for row in result_rows] == [
        text and "only Quenby [email]" for text in texts
    ]
