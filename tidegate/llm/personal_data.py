"""Detect personal data (PII) in documents by matching patterns around anchors.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and keywords
that precede an identifier. At each anchor, parsers match left and right to find the boundaries of a
candidate, then validate it. Each kind resumes at the end of its previous match, valid or not, so
matches of one kind are leftmost and never overlap.

Edge cases: null text has no spans. Each row is scanned independently, in linear time. An empty
table produces no rows, and invalid UTF-8 bytes are treated as U+FFFD.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegate.llm.spans import Span, find_spans, sort_spans, redact_spans


class _Parser(NamedTuple):
    """Patterns that match one ``kind`` of personal data around any of its ``anchors``.

    ``left`` is matched backwards from the anchor's start, and ``right`` forwards from there. If
    ``right`` has a capture group, only that group is reported and the rest is context.
    """

    kind: str
    anchors: Iterable[str]
    left: str
    right: str
    is_valid: Callable[[str], bool] = bool


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(_extract_digits(text)) >= 4


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(_extract_digits(text)) <= max_digits


_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]+"
_STREETS = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")
_WORD_START, _CUE_END = r"(?![A-Za-z0-9])", r"(?i: (?:number|no\.?))?[ :#=]{1,4}"

_PARSERS = (
    _Parser("email", "@", f"{_LOCAL}+", rf"@{_LABEL}(?:\.{_LABEL})+"),
    _Parser("ip", string.digits, "(?![0-9])", r"[0-9]++(?:\.[0-9]++){3}", _is_ip),
    _Parser("card", string.digits, "", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    _Parser(
        "phone", "+", "", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count_validator(10, 15)
    ),
    _Parser(
        "masked_email",
        ("[at]", "(at)", "%40"),
        f" ?{_LOCAL}{{1,64}}",
        rf"(?i:(?:.at. ?|%40){_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_LABEL})+)",
    ),
    _Parser(
        "ipv6",
        ":",
        r"[0-9A-Fa-f]{1,4}(?![\w:])",
        r"(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
    _Parser("url_login", ("://",), "(?=[A-Za-z])", r"://([\w.%+~:!$&*=-]+)@"),
    _Parser(
        "local_phone",
        ("tel", "phone", "mobile", "fax", "sms"),
        _WORD_START,
        rf"(?i:tel\.?|telephone|phone|mobile|fax|sms){_CUE_END}(\(?[0-9][ ()./0-9-]{{5,20}}[0-9])",
        _digit_count_validator(7, 15),
    ),
    _Parser(
        "iban",
        string.digits,
        f"[A-Z]{{2}}{_WORD_START}",
        r"[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?\b",
        _is_iban,
    ),
    _Parser(
        "account",
        ("account", "acct"),
        _WORD_START,
        rf"(?i:account|acct\.?){_CUE_END}([0-9][0-9-]{{6,24}}[0-9])\b",
        _digit_count_validator(8, 20),
    ),
    _Parser(
        "ssn",
        ("ssn", "social security"),
        _WORD_START,
        rf"(?i:ssn|social security){_CUE_END}((?!000|666|9)\d{{3}}-?(?!00)\d\d-?(?!0000)\d{{4}})\b",
    ),
    _Parser(
        "passport",
        ("passport",),
        _WORD_START,
        rf"(?i:passport){_CUE_END}([A-Z0-9]{{6,9}})\b",
        _digit_count_validator(4, 9),
    ),
    # The left pattern matches in reverse: up to three capitalised words, then the house number.
    _Parser(
        "street",
        [f" {street.lower()}" for street in _STREETS],
        r"(?:[a-z]{1,20}[A-Z] ){1,3}[0-9]{1,5}(?![\w.])",
        rf" (?:{'|'.join(_STREETS)})\b",
    ),
)

KINDS = tuple(parser.kind for parser in _PARSERS)
BASE_KINDS = KINDS[:4]


def _compile_anchors() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for parser in _PARSERS:
        for anchor in parser.anchors:
            patterns = (
                re.compile(pattern, re.ASCII) for pattern in (parser.left, parser.right)
            )
            parsers_by_anchor[anchor].append((parser.kind, *patterns, parser.is_valid))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


_ANCHOR_AUTOMATON = _compile_anchors()


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of personal data for each row."""
    return find_spans(docs, _find_in_batch)


def redact_personal_data(docs: DataFrame, placeholder: str = "[{kind}]") -> DataFrame:
    """Replace personal data in ``text`` with ``placeholder``, preserving all other columns."""
    return redact_spans(docs, _find_in_batch, placeholder)


def find_personal_data(text: str) -> list[Span]:
    """Return the spans of personal data in ``text``."""
    # Anchors are ASCII. Unlike str.lower, this preserves character offsets.
    lowercased = text.encode("ascii", "replace").lower().decode()
    reversed_text, size = text[::-1], len(text)
    resume_at = dict.fromkeys(KINDS, 0)
    spans = []
    for last_index, (anchor_length, parsers) in _ANCHOR_AUTOMATON.iter(lowercased):
        anchor_start = last_index + 1 - anchor_length
        for kind, left, right, is_valid in parsers:
            if anchor_start < resume_at[kind]:
                continue
            prefix = left.match(
                reversed_text, size - anchor_start, size - resume_at[kind]
            )
            if not (match := prefix and right.match(text, anchor_start)):
                continue
            resume_at[kind] = match.end()
            start, end = (
                match.span(1) if right.groups else (size - prefix.end(), match.end())
            )
            if is_valid(text[start:end]):
                spans.append(Span(kind, start, end))
    return sort_spans(spans, KINDS)


def _find_in_batch(texts: pa.Array) -> list[list[Span]]:
    return [find_personal_data(text or "") for text in texts.to_pylist()]
