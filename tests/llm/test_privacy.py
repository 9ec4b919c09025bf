"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import identifiers, privacy
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_same_multiset, documents
from tests.support import rows

CARD = "4111 1111-11111111"
PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()][::-1]
    luhn_sum = sum(
        int(c) for i, digit in enumerate(digits) for c in str(digit * (1 + i % 2))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


PIECES = [
    *"a@._+- (é٣07",
    "255.",
    "256.",
    "001.",
    "1.2.3.4",
    "b@c.d",
    "+1 (555) 01",
    CARD,
]


@settings(deadline=None, database=None, derandomize=True, max_examples=1_000)
@given(st.lists(st.sampled_from(PIECES)).map("".join))
def test_identifier_spans_equal_valid_reference_regex_matches(text):
    expected = [
        (kind, *match.span())
        for kind, pattern in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]

    assert [span[:3] for span in identifiers.find_spans(text)] == expected


def test_long_non_matching_input_is_scanned_in_linear_time():
    assert (
        identifiers.find_spans(
            f"{'a' * 300_000} @ {'1' * 300_000}.1.1.1 {'1' * 300_000}"
        )
        == []
    )


def test_quasi_identifiers_are_generalised_or_removed(spark):
    filler = [(n, f"please write to marketing, day {n}") for n in range(40)]
    signed = [
        (n, f"write to Marlowe Zyxt Q@a.example day {n - 100}") for n in range(100, 103)
    ]
    duplicates = [(n, f"🚢 unique {CARD}") for n in (200, 200, None)]
    overlapping = [(300, "+1.22.33.44 55 and x1.2.3.4@b.example")]
    records = [*EDGE_CASE_DOCUMENTS, *filler, *signed, *duplicates, *overlapping]

    result = rows(
        privacy.redact_pii(documents(spark, records, "id", "doc", "spans")).drop(
            "spans"
        )
    )

    assert_same_multiset(
        result,
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS + filler]
        + [(n, f"write to Mar* <REMOVED> <EMAIL> day {n - 100}") for n, _ in signed]
        + [(doc_id, "🚢 unique <CARD>") for doc_id, _ in duplicates]
        + [(300, "<PHONE> and <EMAIL>")],
    )


@pytest.mark.parametrize("near", [0, 2])
def test_quasi_identifier_is_detected_hundreds_of_words_from_entity(spark, near):
    def make_letter(n, name, address):
        body = f"day {'and so on ' * (100 + n)}"
        return f"{body}{name} {address}" if n < near else f"{name} {body}{address}"

    filler = [(n, "market day and so on") for n in range(10, 60)]
    letters = [(n, make_letter(n, "Marlowe", "q@a.example")) for n in range(10)]

    result = rows(privacy.redact_pii(documents(spark, letters + filler)).drop("spans"))

    assert_same_multiset(
        result, [(n, make_letter(n, "Mar*", "<EMAIL>")) for n in range(10)] + filler
    )


def test_removed_terms_match_brute_force_pmi_scoring(spark):
    rng = random.Random(0)
    texts = [
        [f"w{rng.randrange(90)}" for _ in range(6)]
        + [f"w{rng.randrange(25)}@a.example" for _ in range(n % 3)]
        + ["x@b.example", "y@b.example", "xy"] * (n < 3)
        for n in range(80)
    ]
    texts += texts[:10]

    def is_quasi_identifier(term, entity):
        cooccurrences = [
            tuple(text) for text in texts if term in text and entity in text
        ]
        term_doc_count, entity_doc_count = (
            sum(word in text for text in texts) for word in (term, entity)
        )
        pmi = math.log(
            len(cooccurrences) * len(texts) / (term_doc_count * entity_doc_count)
        )
        return len(set(cooccurrences)) >= 2 and pmi > 0.7 * math.log(
            len(texts) / entity_doc_count
        )

    def redact(word, text):
        if "@" in word:
            return "<EMAIL>"
        return (
            "<REMOVED>"
            if any(is_quasi_identifier(word, token) for token in text if "@" in token)
            else word
        )

    df = documents(spark, list(enumerate(map(" ".join, texts))))
    result = rows(privacy.redact_pii(df, max_disclosure=0.7).drop("spans"))

    assert result == [
        (n, " ".join(redact(w, text) for w in text)) for n, text in enumerate(texts)
    ]


def test_entity_in_every_document_has_no_quasi_identifiers(spark):
    records = [(n, f"🚢 signed q@a.example {'x' * n}") for n in range(4)]

    spans = privacy.redact_pii(documents(spark, records)).selectExpr("inline(spans)")

    assert rows(spans) == [("email", 9, 20, "<EMAIL>")] * 4


def test_empty_input_returns_no_rows(spark):
    assert rows(privacy.redact_pii(documents(spark, []))) == []
