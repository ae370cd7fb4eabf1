"""Near-duplicate detection and removal using a Jaccard self-join on word n-grams.

Two documents are *linked* if the Jaccard similarity of their shingle sets (``width`` consecutive
words, split on whitespace, case-insensitive) meets the threshold. A *class* is a connected component
of the link graph.

1. Documents with identical word sequences collapse into one set, so exact duplicates add no work.
2. The chosen-path search groups potentially similar sets into candidate clusters.
3. Every link is verified against the documents' full shingle sets, so there are no false positives.

Edge cases: a text with fewer than ``width`` words is a single shingle. A null or blank text has no
shingles or links. Rows that share a ``doc_id`` count as one document, represented by the text with
the highest hash. Rows with a null id are excluded. Texts are never truncated, and an empty table
produces no rows. Other columns are not read.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.batches import to_list_array, map_column, concat_ranges
from tidegate.llm.chosen_path import (
    SAMPLE_SIZE,
    SearchConfig,
    candidate_edges,
    sample_tokens,
)
from tidegate.llm.components import components
from tidegate.llm.exact_links import count_links
from tidegate.llm.frames import semi_join_by_doc_id, anti_join_by_doc_id
from tidegate.llm.key_filter import KeyFilter
from tidegate.llm.words import HASH_BASE, TokenizedTexts, fold_non_whitespace
from tidegate.operators.joins import lookup
from tidegate.operators.ordering import top_row_per_key
from tidegate.storage import materialize

SHINGLE_WORDS = 5
DEFAULT_SEARCH_CONFIG = SearchConfig()


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``class_id`` is the smallest id in the class. ``n_links`` counts the other documents directly
    linked to this one, including its exact duplicates.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    sketch_fn = partial(_compute_sketches, width=width)
    all_sketches_df = map_column(
        texts, "text", sketch_fn, "digest binary, sample array<short>"
    )
    sketches_df = materialize(
        top_row_per_key(all_sketches_df, ["id"], ["version"]), "sketches"
    )
    sets_df = materialize(
        sketches_df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            *(F.min(name).alias(name) for name in ("id", "sample")),
        ),
        "sets",
    )

    clusters_df = components(candidate_edges(sets_df, search)).toDF("id", "cluster")
    shingled_df = _shingle_members(
        clusters_df.join(sets_df.select("id", "copies"), "id"), texts, width
    )
    links_df = materialize(count_links(shingled_df, search.threshold), "links")
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = link_counts_df.join(components(links_df), "node")

    classes_df = sets_df.join(
        components_df.withColumnRenamed("node", "id"), "id", "left"
    ).select(
        "digest",
        F.coalesce("component", "id").alias("class_id"),
        (F.col("copies") - 1 + F.ifnull("links", F.lit(0))).alias("n_links"),
    )
    return lookup(
        sketches_df.select("id", "digest"), classes_df, "digest", "left"
    ).select(
        F.col("id").alias("doc_id"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.ifnull("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns.

    Rows with the same id and text are deduplicated. All other rows with a null id are kept.
    """
    duplicates_df = jaccard_join(docs, width, search).filter(
        F.col("doc_id") != F.col("class_id")
    )
    canonical_df = anti_join_by_doc_id(
        docs, materialize(duplicates_df.select("doc_id"), "copies")
    )
    # Duplicate rows must share an id, so only compare texts for ids that occur more than once.
    id_counts_df = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    duplicate_ids_df = materialize(
        id_counts_df.filter(F.col("rows") > 1).select("doc_id"), "shared-ids"
    )
    if duplicate_ids_df.isEmpty():
        return canonical_df
    deduplicated_df = semi_join_by_doc_id(
        canonical_df, duplicate_ids_df
    ).dropDuplicates(["doc_id", "text"])
    return anti_join_by_doc_id(canonical_df, duplicate_ids_df).union(deduplicated_df)


def _shingle_members(members_df: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Materialize the cluster members with their shingle ``tokens`` and ``cluster_size``."""
    members_df = materialize(members_df, "clusters")
    cluster_sizes_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("cluster_size")
    )
    prefiltered_df = texts.filter(
        KeyFilter.of(members_df, F.xxhash64("id")).may_hold(F.xxhash64("id"))
    )
    deduplicated_df = top_row_per_key(prefiltered_df, ["id"], ["version"]).drop(
        "version"
    )
    member_texts_df = lookup(members_df, cluster_sizes_df, "cluster").join(
        deduplicated_df, "id"
    )
    shingle_fn = partial(_shingle_sets, width=width)
    return materialize(
        map_column(member_texts_df, "text", shingle_fn, "tokens array<long>"),
        "shingles",
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the offsets that delimit each text's shingles."""
    words = TokenizedTexts(texts, fold_non_whitespace)
    n_words = np.diff(words.bounds)
    # Zero-pad each text to complete short shingles and keep shingles from spanning two texts.
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(words.bounds[-1] + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = hashes * np.uint64(HASH_BASE) + padded[offset : offset + len(hashes)]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return hashes[concat_ranges(starts, n_shingles)].view(np.int64), np.cumsum(
        [0, *n_shingles]
    )


def _compute_sketches(texts: pa.Array, width: int) -> list:
    shingles, offsets = _hash_shingles(texts, width)
    has_words = np.diff(offsets) > 0
    digests = [
        xxhash.xxh128_digest(shingles[start:end]) if start < end else None
        for start, end in pairwise(offsets)
    ]
    samples = sample_tokens(shingles, offsets[:-1][has_words])
    return [
        digests,
        to_list_array(samples.ravel(), np.cumsum([0, *has_words]) * SAMPLE_SIZE),
    ]


def _shingle_sets(texts: pa.Array, width: int) -> list:
    shingles, offsets = _hash_shingles(texts, width)
    return [[np.unique(shingles[start:end]) for start, end in pairwise(offsets)]]
