"""Tests for anchor-based PII detection. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import collect_by_id, create_documents_df, generate_text
from tests.support.spark import collect_rows
from tidegate.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
    scan_personal_data,
)
from tidegate.llm.queries import document_personal_data


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_valid_card_number(digits):
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: is_valid_card_number(extract_digits(candidate)),
    ),
    (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
]


def reference_spans(text):
    """Return the spans of the base PII kinds using one full-text regex scan per kind."""
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (BASE_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def test_anchor_expansion_matches_full_text_scan():
    rng, seen_kinds = Random(6), set()
    fragments = [
        "a",
        "b.c",
        "@",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "İ",
        "😀",
        "٣",
        "1",
        "25",
        "256",
        "007",
    ]
    fragments += [
        "1.2",
        ".3.4",
        "4242 4242",
        "42424242",
        "+1 555",
        "555-0100",
        "tel:",
        "%40",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        actual = [
            span[:3] for span in find_personal_data(text) if span.kind in BASE_KINDS
        ]
        assert actual == reference_spans(text), text
        seen_kinds.update(span[0] for span in actual)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("kind", "before", "found", "after"),
    [
        ("email", "mailto:", "ann@example.org", "."),
        ("masked_email", "write to ", "ann [at] example (dot) org", " soon"),
        ("ipv6", "from ", "2001:db8::8a2e:370:7334", ", then"),
        ("url_login", "ftp://", "ann:madeup", "@host/"),
        ("local_phone", "Telephone: ", "(555) 555-0100", "."),
        ("iban", "pay ", "GB82 WEST 1234 5698 7654 32", " now"),
        ("iban", "", "DE89370400440532013000", ""),
        ("account", "Account no. ", "12345-678", ","),
        ("ssn", "Social Security Number: ", "123-45-6789", ""),
        ("passport", "passport #", "X1234567", " expires"),
        ("street", "lives at ", "221 Made Up Street", ", London"),
    ],
)
def test_detects_span_boundaries_for_each_pii_kind(kind, before, found, after):
    expected = (kind, len(before), len(before + found), "")
    assert find_personal_data(before + found + after) == [expected]


@pytest.mark.parametrize(
    "text",
    [
        "follow @ann, or ann@localhost",
        "version 1.2.3 and 1.2.3.400 at 12:30:45 in std::vector",
        "4242 4242 4242 4243 and +49 30 and GB83 WEST 1234 5698 7654 32",
        "the hotel 5550100123, on account of 12345678 and a passport CONTROL",
        "SSN 000-12-3456, 20 miles down the road, https://example.org/a@b",
    ],
)
def test_no_false_positives_on_near_matches(text):
    assert find_personal_data(text) == []


@pytest.mark.parametrize(
    "unit", ["9", "1.", "@", "a@", "+1", "1 ", ":", "a", "+1((", "%40"]
)
def test_long_runs_of_anchors_do_not_stall_the_scan(unit):
    assert find_personal_data(f"{unit * 60_000} ann@example.org")[-1].kind == "email"


def test_redacts_and_scans_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        None,
        "",
        f"{long_text} 😀 ann@example.org",
        (None, "at 10.0.0.1"),
        (None, "at 10.0.0.1"),
    ]
    docs_df = create_documents_df(spark, texts, "spans", "kind")
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = {
        (0, None): 1,
        (1, ""): 1,
        (2, f"{long_text} 😀 [EMAIL]"): 1,
        (None, "at [IP]"): 2,
    }
    assert collect_rows(redacted_df, "doc_id", "text") == expected
    scanned_rows = scan_personal_data(docs_df).collect()
    assert sorted(len(row["spans"]) for row in scanned_rows) == [0, 0, 1, 1, 1]
    assert scan_personal_data(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_on_sample_documents(spark, sample_dir, sample_texts):
    rows_by_id = collect_by_id(document_personal_data(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        assert rows_by_id[doc_id] == (
            doc_id,
            *counts,
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )
