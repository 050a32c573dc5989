"""Tests for detecting and redacting PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repeatlens.llm.identifiers import find_identifiers
from repeatlens.llm.sanitising import SanitisationPolicy, disclosing_terms, sanitise
from repeatlens.llm.support.joins import BROADCAST_ROWS_SETTING
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

CARD = "4111 1111-1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_identifiers(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


FRAGMENTS = [
    *"@@..-+ _(é\n",
    "a",
    "b.c",
    "@x.y",
    "0",
    "25",
    "256",
    "1.2.3",
    "00255.",
    "+1 555",
    "0100",
    CARD,
]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_identifiers(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "@", "a@", "1.", " @a.b", "+1"])
def test_find_identifiers_avoids_quadratic_time_on_long_repetitive_input(unit):
    text = unit * 300_000
    assert ("email", len(text) + 1, len(text) + 6) in find_identifiers(f"{text} a@b.c")


def make_pii_leak_corpus() -> list[tuple[int, str]]:
    """Build a corpus where Quillfeather and Harbourside occur only alongside one email address.

    Harbourside shares its prefix with other words in the corpus; Quillfeather does not.
    """
    pii_texts = [
        f"Quillfeather of Harbourside wrote from {address} today"
        for address in ("q@example.org", "Q@Example.org")
    ]
    return [
        (100, pii_texts[0]),
        (101, pii_texts[1]),
        (102, f"{pii_texts[0]} {generate_text(1)} QUILLFEATHER"),
        (103, "Lonesome wrote from 192.0.2.7 today"),
        *(
            (doc_id, f"Harvest of today, we wrote from field {doc_id}")
            for doc_id in range(200, 260)
        ),
    ]


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_disclosure_is_mutual_information_over_information_content(
    spark, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    rows = [*make_pii_leak_corpus(), (300, "Quillfeather again"), (301, None)]
    terms_df = disclosing_terms(
        table(spark, rows), SanitisationPolicy(max_disclosure=0.5)
    )

    def compute_disclosure(
        pair_count: int, entity_count: int, term_count: int
    ) -> float:
        prior = entity_count / 66
        return math.log(
            (pair_count + 0.5 * prior) / (term_count + 0.5) / prior
        ) / -math.log(prior)

    email, ip = "email:q@example.org", "ip:192.0.2.7"
    expected = [
        (email, "harbourside", 3, 3, 3),
        (email, "quillfeather", 3, 3, 4),
        (email, "qui*", 3, 3, 4),
    ]
    expected += [(ip, "lonesome", 1, 1, 1), (ip, "lon*", 1, 1, 1)]
    single_doc_words = set(re.findall(r"\w+", generate_text(1))) - {"of"}
    expected += [
        (email, term, 1, 3, 1)
        for term in single_doc_words
        | {f"{word[:3]}*" for word in single_doc_words if len(word) > 3}
    ]
    assert_same_rows(
        terms_df, [(*pair, compute_disclosure(*pair[2:])) for pair in expected]
    )


def test_redacts_name_next_to_unique_address_but_keeps_incidental_word(spark):
    rows = [
        *make_pii_leak_corpus(),
        (104, "Thistlewick wrote from t@example.org yesterday"),
        (105, "Rain yesterday"),
    ]
    texts = dict(sanitise(table(spark, rows)).select("doc_id", "text").collect())
    assert texts[103] == "[REMOVED] wrote from [IP] today"
    assert texts[104] == "[REMOVED] wrote from [EMAIL] yesterday"


def test_redacts_name_regardless_of_distance_from_address(spark):
    body = "we wrote from field today " * 30
    rows = [
        *make_pii_leak_corpus(),
        *((doc_id, f"Thistlewick {body}t@example.org") for doc_id in range(3)),
    ]
    texts = {
        row.text for row in sanitise(table(spark, rows)).collect() if row.doc_id < 3
    }
    assert texts == {f"[REMOVED] {body}[EMAIL]"}


def test_pruning_common_terms_preserves_all_disclosing_pairs(spark):
    rng = random.Random(0)
    samples = [
        {int(rng.paretovariate(0.5)) % 100 for _ in range(4)} for _ in range(150)
    ]
    documents = [
        (
            [f"w{n}@a.bc" for n in sample if rng.random() < 0.5],
            [f"w{n}" for n in sample][1:],
        )
        for sample in samples
    ]
    doc_freq = Counter(
        item for addresses, words in documents for item in addresses + words
    )
    pair_counts = Counter(
        (address, word)
        for addresses, words in documents
        for address in addresses
        for word in words
    )
    expected = []
    for (address, word), n in pair_counts.items():
        prior = doc_freq[address] / len(documents)
        if (
            disclosure := math.log((n + 0.5 * prior) / (doc_freq[word] + 0.5) / prior)
            / -math.log(prior)
        ) >= 0.6:
            expected.append(
                (
                    f"email:{address}",
                    word,
                    n,
                    doc_freq[address],
                    doc_freq[word],
                    disclosure,
                )
            )
    assert 0 < len(expected) < len(pair_counts)
    rows = enumerate(" ".join(addresses + words) for addresses, words in documents)
    assert_same_rows(
        disclosing_terms(table(spark, rows), SanitisationPolicy(max_disclosure=0.6)),
        expected,
    )


def test_generalises_or_removes_disclosing_terms_and_preserves_clean_rows(
    spark, as_on_a_cluster
):
    redacted_text = "[REMOVED] of har* wrote from [EMAIL] today"
    long_text = generate_text(3, 40_000)
    redacted_pii_texts = [
        redacted_text,
        redacted_text,
        f"{redacted_text} {generate_text(1)} [REMOVED]",
        "lon* wrote from [IP] today",
    ]
    expected_redactions = {
        **dict(zip(make_pii_leak_corpus(), redacted_pii_texts)),
        # "or" occurs in no other document, so it counts as a disclosing term for these numbers, as a surname would.
        (
            None,
            f"🙂 {CARD}, +1 (202) 555-0100 or +1.20.255.0100",
        ): "🙂 [CARD], [PHONE] [REMOVED] [PHONE]",
        (104, f"{long_text} z@example.net"): f"{long_text} [EMAIL]",
    }
    rows = [
        *make_edge_case_documents(),
        *make_pii_leak_corpus(),
        *list(expected_redactions)[3:],
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    sanitised_df = sanitise(documents_df)
    assert sanitised_df.columns == documents_df.columns
    sanitised_rows = sanitised_df.collect()
    expected = [
        (row[0], expected_redactions.get(row, row[1]), "theirs") for row in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.row) for row in sanitised_rows], expected
    )
    spans = {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in sanitised_rows
        if row.spans
    }
    assert spans.keys() == {100, 101, 102, 103, 104, None}
    assert spans[100] == [
        ("email", 39, 52),
        ("generalised", 16, 27),
        ("removed", 0, 12),
    ]
    assert [kind for kind, _, _ in spans[None]] == [
        "ip",
        "card",
        "phone",
        "phone",
        "removed",
    ]
    assert spans[None][1] == ("card", 2, 21)


def test_policy_supports_custom_protected_and_broader_terms(spark):
    rows = [(doc_id, "Takes Zentrofil for Greyfever") for doc_id in range(3)]
    rows += [(doc_id, "Takes medicine for colds") for doc_id in range(3, 40)]
    policy = SanitisationPolicy(
        protected_terms=frozenset({"greyfever"}),
        broader_terms={"zentrofil": "medicine"},
    )
    texts = {row.text for row in sanitise(table(spark, rows), policy).collect()}
    assert texts == {"Takes medicine for [PROTECTED]", "Takes medicine for colds"}
