"""Utilities for finding, summarising and redacting text spans in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.llm.batches import map_column


class Span(NamedTuple):
    """A match at code point offsets ``[start, end)``, with its enclosing encodings in ``under``."""

    kind: str
    start: int
    end: int
    under: str = ""


# Returns the spans for each text in a batch, sorted by start offset.
SpanFinder = Callable[[pa.Array], list[list[Span]]]

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, under: string>>"


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort ``spans`` by start, then in the order of ``kinds``, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def find_spans(docs: DataFrame, finder: SpanFinder) -> DataFrame:
    """Return the ``doc_id`` and ``spans`` for each row of ``docs``."""
    return map_column(
        docs.select("doc_id", "text"),
        "text",
        lambda texts: [finder(texts)],
        _SPANS_SCHEMA,
    )


def redact_spans(docs: DataFrame, finder: SpanFinder, placeholder: str) -> DataFrame:
    """Replace each span in the ``text`` column with ``placeholder``, which may contain ``{kind}``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """

    def redact(text: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return text
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += text[cursor : span.start], placeholder.format(
                    kind=span.kind.upper()
                )
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        return [list(map(redact, texts.to_pylist(), finder(texts)))]

    return map_column(docs, "text", redact_batch, "text string")


def summarise_spans(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Flatten the output of :func:`find_spans` into summary columns.

    Base spans are unencoded spans whose kind is in ``base_kinds``. ``n_<kind>`` counts them and
    ``base_sha256`` is the digest of their serialized list. ``spans`` lists all spans as
    comma-separated ``kind:start:end`` entries.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_unencoded(*kinds: str) -> Column:
        return F.filter(
            "spans", lambda span: span["kind"].isin(*kinds) & (span["under"] == "")
        )

    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_unencoded(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_unencoded(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
