"""Detect benchmark contamination in training documents using spaced-seed hashing.

A document overlaps a benchmark item if they share ``window`` consecutive words with at most
``substitutions`` mismatches. Case and punctuation are ignored.

A *seed* hashes only the words selected by a mask, so it tolerates substitutions that would break a
plain n-gram match. Both sides are joined on their seeds, and the context of each hit is then
verified word by word. The masks are lossless: wherever the substitutions fall in a window, at least
one mask avoids them all, so there are no false negatives.

A phrase shared by many items, such as a prompt, produces *hot* seeds with many distinct contexts.
Instead of comparing each hit with every context, both sides hash each window around a hot seed once
per combination of ignored words, and matching hashes indicate an overlap.

Edge cases: null or empty text matches nothing, and an empty benchmark leaves all documents clean.
An item shorter than a window must match over its full length; see :class:`SeedDesign`. Rows with
the same ``doc_id``, including null, count as one document. Text is never truncated, and empty input
produces empty output. Other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.batches import to_list_array, map_column
from tidegate.llm.frames import (
    with_columns_evaluated_once,
    left_join_by_doc_id,
    anti_join_by_doc_id,
)
from tidegate.llm.key_filter import KeyFilter
from tidegate.llm.words import HASH_BASE, TokenizedTexts, fold_alphanumeric, mix64
from tidegate.operators.joins import lookup
from tidegate.storage import materialize

# Each seed includes its surrounding words so that hits can be verified without a second join.
_SEEDS = (
    "n_words int, seeds array<struct<seed: long, position: int, context: array<int>>>"
)
_KEYS = "keys array<long>"

# Maximum number of benchmark contexts compared with a hit. Seeds with more are treated as hot keys.
_MAX_CONTEXTS = 8


@dataclass(frozen=True)
class SeedDesign:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    Attributes:
        window: Overlap length in words.
        substitutions: Maximum number of mismatched words. Reduced by one for each word by which
            an item is shorter than the window.
        masks: Bit patterns where 1 marks a hashed word and 0 an ignored word. Items shorter than
            the shortest mask are not evidence of leakage and never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1100101111", "11011001011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "A window has up to 32 words, and more than may be substituted"
            )
        placements = [
            {start + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(hashed.isdisjoint(substituted) for hashed in placements):
                raise ValueError(
                    f"No mask fits around substitutions of the words {substituted}"
                )


STANDARD_SEEDS = SeedDesign()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = STANDARD_SEEDS
) -> DataFrame:
    """Return verified overlaps as ``doc_id``, ``start`` and ``length`` in words, and ``item_id``.

    If a window matches multiple items, only the smallest id is reported. This avoids a Cartesian
    product when a phrase is shared by many items and many documents.
    """
    seeds = materialize(
        _generate_seeds(benchmark.select("item_id", "text"), design)
        .groupBy(
            "seed", "context", F.least("n_words", F.lit(design.window)).alias("length")
        )
        .agg(F.min("item_id").alias("item_id"))
        .withColumnRenamed("context", "item_context"),
        "benchmark-seeds",
    )
    seed_filter = KeyFilter.of(seeds, F.col("seed"))
    hits = _generate_seeds(docs.select("doc_id", "text"), design, seed_filter).drop(
        "n_words"
    )
    hits = materialize(hits, "seed-hits")
    seed_stats = seeds.groupBy("seed").agg(F.count("*"), F.collect_set("length"))
    hot_seeds = seed_stats.toDF("seed", "contexts", "lengths").filter(
        f"contexts > {_MAX_CONTEXTS}"
    )
    hot_seeds = materialize(hot_seeds, "crowded-seeds")
    if hot_seeds.isEmpty():
        windows = _verify_windows(lookup(hits, seeds, "seed"), design)
    else:
        unskewed = lookup(hits, lookup(seeds, hot_seeds, "seed", "left_anti"), "seed")
        skewed_inputs = lookup(hits, hot_seeds, "seed"), lookup(
            seeds, hot_seeds, "seed", "left_semi"
        )
        windows = _verify_windows(unskewed, design).unionByName(
            _join_windows_by_key(*skewed_inputs, design)
        )
    return windows.groupBy("doc_id", "start", "length").agg(
        F.min("item_id").alias("item_id")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = STANDARD_SEEDS
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``overlap_words`` and ``items`` per row of ``docs``.

    ``items`` is a comma-separated list of the ids from :func:`find_overlaps`, in ascending order.
    """
    word_position = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    overlap_stats = (
        find_overlaps(docs, benchmark, design)
        .withColumn("word", word_position)
        .groupBy("doc_id")
        .agg(
            F.count_distinct("word").alias("words"),
            F.collect_set("item_id").alias("items"),
        )
    )
    return left_join_by_doc_id(docs.select("doc_id"), overlap_stats).select(
        "doc_id",
        F.col("words").isNotNull().alias("contaminated"),
        F.ifnull("words", F.lit(0)).alias("overlap_words"),
        F.concat_ws(",", F.sort_array("items").cast("array<string>")).alias("items"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = STANDARD_SEEDS
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, preserving all columns."""
    contaminated_ids = (
        find_overlaps(docs, benchmark, design).select("doc_id").distinct()
    )
    return anti_join_by_doc_id(docs, materialize(contaminated_ids, "contaminated"))


def _generate_seeds(
    texts: DataFrame, design: SeedDesign, known: KeyFilter | None = None
) -> DataFrame:
    """Generate one seed row per text, mask and position, prefiltered by ``known`` if given."""
    hashed = map_column(
        texts, "text", partial(_hash_seeds, design=design, known=known), _SEEDS
    )
    return hashed.select("*", F.inline("seeds")).drop("seeds")


def _hash_seeds(
    texts: pa.Array, design: SeedDesign, known: KeyFilter | None
) -> list[pa.Array]:
    words = TokenizedTexts(texts, fold_alphanumeric)
    num_words = len(words.starts)
    radius = design.window - 1
    hashes = np.pad(words.hashes(), (0, design.window))
    seeds_per_mask = []
    for mask in design.masks:
        seeds = np.full(num_words, int(mask, 2), np.uint64)
        for offset in (i for i, bit in enumerate(mask) if bit == "1"):
            seeds *= np.uint64(HASH_BASE)
            seeds += hashes[offset : offset + num_words]
        starts = np.arange(num_words) if known is None else known.passing(seeds)
        starts = starts[
            starts + len(mask)
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        ]
        seeds_per_mask.append(np.stack([starts, seeds[starts].view(np.int64)]))
    unsorted_seeds = np.hstack(seeds_per_mask)
    starts, seeds = unsorted_seeds[:, np.argsort(unsorted_seeds[0])]

    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]
    context_indices = starts[:, None] + np.arange(-radius, radius + 1)
    in_bounds = (context_indices >= text_starts[:, None]) & (
        context_indices < text_ends[:, None]
    )
    # Zero is the sentinel for out-of-bounds positions, so force word hashes to be odd.
    context = np.where(
        in_bounds, hashes[context_indices].astype(np.int32) | 1, 0
    ).ravel()
    fields = {
        "seed": seeds,
        "position": (starts - text_starts).astype(np.int32),
        "context": to_list_array(
            context, np.arange(len(starts) + 1) * context_indices.shape[1]
        ),
    }
    rows = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [
        np.diff(words.bounds),
        to_list_array(rows, np.searchsorted(starts, words.bounds)),
    ]


def _verify_windows(hits: DataFrame, design: SeedDesign) -> DataFrame:
    """Return the windows that cover a hit's first word and have enough matching words."""
    radius = design.window - 1
    doc_words = F.col("context")
    item_words = F.col("item_context")
    offsets = range(2 * radius + 1)
    compared = with_columns_evaluated_once(
        hits,
        in_both=sum(
            F.when((doc_words[i] != 0) & (item_words[i] != 0), 1 << i).otherwise(0)
            for i in offsets
        ),
        equal=sum(
            F.when(doc_words[i] == item_words[i], 1 << i).otherwise(0) for i in offsets
        ),
    )
    length = F.col("length")
    window_mask = F.expr("shiftleft(shiftleft(1L, length) - 1, place)")
    min_matches = F.least(length, F.lit(design.window - design.substitutions))
    return (
        compared.withColumn(
            "place", F.explode(F.sequence(radius - length + 1, F.lit(radius)))
        )
        .filter(F.col("in_both").bitwiseAND(window_mask) == window_mask)
        .filter(F.bit_count(F.col("equal").bitwiseAND(window_mask)) >= min_matches)
        .withColumn("start", F.col("position") + F.col("place") - radius)
        .select("doc_id", "start", "length", "item_id")
    )


def _join_windows_by_key(
    hits: DataFrame, seeds: DataFrame, design: SeedDesign
) -> DataFrame:
    """Find overlaps around hot seeds, deduplicating the benchmark side by join key."""
    hash_windows = partial(_hash_masked_windows, design=design)
    min_item_id = F.min("item_id").alias("item_id")
    item_keys = (
        _explode_windows(seeds, "item_context", design)
        .groupBy("words")
        .agg(min_item_id)
    )
    item_keys = map_column(item_keys, "words", hash_windows, _KEYS)
    item_keys = (
        item_keys.select(F.explode("keys").alias("key"), "item_id")
        .groupBy("key")
        .agg(min_item_id)
    )
    item_keys = materialize(item_keys, "benchmark-keys")

    start = (F.col("position") + F.col("place") - design.window + 1).alias("start")
    doc_windows = _explode_windows(
        hits.withColumn("length", F.explode("lengths")), "context", design
    )
    doc_windows = doc_windows.select("doc_id", start, "length", "words").distinct()
    doc_windows = materialize(
        doc_windows.withColumn("window", F.xxhash64("words")), "crowded-windows"
    )
    hash_and_filter = partial(hash_windows, known=KeyFilter.of(item_keys, F.col("key")))
    doc_keys = map_column(
        doc_windows.select("window", "words").distinct(),
        "words",
        hash_and_filter,
        _KEYS,
    )
    matched = lookup(
        doc_keys.select("window", F.explode("keys").alias("key")), item_keys, "key"
    )
    verified = materialize(
        matched.groupBy("window").agg(min_item_id), "verified-windows"
    )
    return lookup(doc_windows.drop("words"), verified, "window").drop("window")


def _explode_windows(seeds: DataFrame, context: str, design: SeedDesign) -> DataFrame:
    """Emit ``words`` and ``place`` for each window of ``length`` covering a seed's first word."""
    radius = design.window - 1
    length = F.col("length")
    exploded = seeds.withColumn(
        "place", F.explode(F.sequence(radius - length + 1, F.lit(radius)))
    )
    windows = exploded.withColumn("words", F.slice(context, F.col("place") + 1, length))
    return windows.filter(~F.array_contains("words", 0))


def _hash_masked_windows(
    windows: pa.ListArray, design: SeedDesign, known: KeyFilter | None = None
) -> list[pa.Array]:
    """Hash each window once per way of masking out the allowed number of substituted words."""
    lengths = np.diff(windows.offsets)
    words = windows.flatten().to_numpy().astype(np.uint32)
    row_chunks, key_chunks = [], []
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        positions = np.arange(length, dtype=np.uint64)
        terms = mix64(
            words[np.repeat(lengths, lengths) == length].reshape(-1, length)
            | positions << 32
        )
        num_masked = max(length - design.window + design.substitutions, 0)
        full_hashes = terms.sum(axis=1) + np.uint64(length)
        for masked_positions in combinations(range(length), num_masked):
            keys = (full_hashes - terms[:, list(masked_positions)].sum(axis=1)).view(
                np.int64
            )
            selected = slice(None) if known is None else known.passing(keys)
            row_chunks.append(rows[selected])
            key_chunks.append(keys[selected])
    row_indices = np.hstack(row_chunks)
    offsets = np.cumsum([0, *np.bincount(row_indices, minlength=len(windows))])
    return [to_list_array(np.hstack(key_chunks)[np.argsort(row_indices)], offsets)]
