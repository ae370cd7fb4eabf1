"""Near-duplicate detection with SimHash: similar texts have fingerprints that differ in few bits.

Words are split on ASCII whitespace, with A to Z lowercased. Each of the 64 bits is a majority vote
over the XXH64 hashes of all three-word shingles, and a tie gives 0. A shorter text is a single
shingle. A null or empty text has fingerprint zero, which is matched like any other. Texts are read
in full as bytes, in bounded-size chunks, so long texts and invalid UTF-8 are both supported.

Each input row produces one output row, so empty input returns no rows and duplicates are preserved.
Rows with the same id but different texts are clustered independently. A row with a null id still
connects other rows, and a component of only such rows has a null id. Columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.batches import map_column
from tidegate.llm.components import components
from tidegate.llm.vantage_trees import find_spanning_pairs
from tidegate.operators.joins import lookup
from tidegate.storage import materialize

_SEED = 42
_CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and its 64-bit SimHash ``fingerprint`` as a long."""

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        )
        return [np.frombuffer(packed, "<i8")]

    binary_docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_column(binary_docs, "text", fingerprint_batch, "fingerprint long")


def simhash_components(
    docs: DataFrame, max_distance: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are
    deduplicated before the search, so duplicates add no search cost, and no text is shuffled.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    agg_exprs = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs), "distinct-prints"
    )
    connected = components(find_spanning_pairs(unique_fingerprints, max_distance)).toDF(
        "fingerprint", "component"
    )
    duplicates = materialize(
        unique_fingerprints.join(connected, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.ifnull("component", "fingerprint")),
        "shared-prints",
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup(duplicates, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, assignments, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.ifnull("component_id", "doc_id").alias("component_id"),
    )


def _fingerprint(text: bytes, width: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text, width):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of ``text`` one chunk at a time, splitting chunks at whitespace."""
    start, words, is_short = 0, [], True
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[i:] for i in range(width))))
            words, is_short = words[len(words) - width + 1 :], False
        start = end
    if words and is_short:
        yield iter([b" ".join(words)])
