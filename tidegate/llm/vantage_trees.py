"""Exact self-join of 64-bit fingerprints by Hamming distance, using vantage-point trees.

Each node partitions fingerprints by their distance from its vantage point. By the triangle
inequality, this distance differs by at most ``reach`` for two fingerprints within ``reach`` of each
other. The inner branch therefore overlaps the outer one by that margin, so no close pair is lost.

Distances over all 64 bits concentrate around 32, where a margin of three covers almost a third of
all fingerprints. Two trees are used instead, each measuring distance on one half of the bits. One
half holds at most half of a close pair's differing bits, so a narrow margin is enough. When a half
no longer gives a useful split, the tree falls back to the full 64-bit distance.

The top levels of each tree are built from a sample of at most about ``MAX_SAMPLE`` fingerprints and
assign *all* fingerprints to overlapping shards. Tasks build the remaining levels. The sample only
affects load balancing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.components import EDGES_SCHEMA, label_components
from tidegate.operators.joins import lookup
from tidegate.operators.sizing import shuffle_partitions
from tidegate.storage import materialize

MAX_SAMPLE = 1 << 20
SHARD_SIZE = 1 << 12

_HALVES = (2**32 - 1, 2**64 - 2**32)
_WHOLE = 2**64 - 1
_SAMPLE_PER_SHARD = 32
_CANDIDATES = 8
_LEAF_SIZE = 256
_COMPARISON_BATCH_SIZE = 1 << 20

# Split a node only if its branches hold at most this fraction of its candidate pairs.
_MAX_SPLIT_COST_RATIO = 0.9

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class Split(NamedTuple):
    """A tree node that splits at ``radius`` from ``vantage``, measured on the bits of ``mask``."""

    vantage: int
    mask: int
    radius: int
    reach: int

    def branches(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks over ``fingerprints`` for the inner and outer branches."""
        distances = np.bitwise_count((fingerprints ^ self.vantage) & self.mask)
        return distances <= self.radius + self.reach, distances > self.radius


@dataclass(frozen=True)
class ShardTree:
    """The top levels of both trees. Nodes 0 and 1 are the roots, and each leaf is a shard.

    Attributes:
        splits: One row of :class:`Split` fields per node.
        inner: The index of each node's inner child, or 0 for a leaf. The outer child comes next.
        trees: The tree that each node belongs to.
    """

    splits: np.ndarray
    inner: np.ndarray
    trees: np.ndarray

    @classmethod
    def grown_on(cls, sample: np.ndarray, max_distance: int) -> ShardTree:
        """Build both trees by splitting ``sample`` until each leaf holds one shard's share."""
        splits = []
        inner = []
        trees = [0, 1]
        pending = {0: sample, 1: sample}
        while pending:
            values = pending.pop(len(splits))
            tree = trees[len(splits)]
            split = len(values) > _SAMPLE_PER_SHARD and find_best_split(
                values, tree, max_distance
            )
            splits.append(split or (0, 0, 0, 0))
            inner.append(len(trees) if split else 0)
            for branch in split.branches(values) if split else ():
                pending[len(trees)] = values[branch]
                trees.append(tree)
        return cls(
            np.array(splits, np.uint64), np.array(inner), np.array(trees, np.int8)
        )

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each fingerprint through both trees to every shard that may contain a match."""
        for batch in batches:
            fingerprints = np.repeat(batch["fingerprint"].to_numpy().view(np.uint64), 2)
            nodes = np.arange(len(fingerprints)) % 2
            while len(fingerprints):
                done = self.inner[nodes] == 0
                columns = [
                    self.trees[nodes[done]],
                    nodes[done],
                    fingerprints[done].view(np.int64),
                ]
                yield pa.record_batch(columns, ["tree", "shard", "fingerprint"])
                fingerprints = fingerprints[~done]
                nodes = nodes[~done]
                inner, outer = Split(*self.splits[nodes].T).branches(fingerprints)
                fingerprints = np.concatenate(
                    [fingerprints[inner], fingerprints[outer]]
                )
                nodes = np.concatenate(
                    [self.inner[nodes[inner]], self.inner[nodes[outer]] + 1]
                )


def find_close_pairs(
    df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each pair within ``max_distance`` once, as ``node``, ``partner`` and ``distance``.

    ``df`` must be a materialized table of distinct, non-null ``fingerprint`` values.
    """
    pairs_df = _search_tiles(
        df, max_distance, shard_size, lambda _, pairs: pairs
    ).distinct()
    return pairs_df.withColumn(
        "distance", F.bit_count(F.col("node").bitwiseXOR(F.col("partner")))
    )


def find_spanning_pairs(
    df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return spanning edges with the same connected components as :func:`find_close_pairs`.

    Each tile of a shard produces fewer edges than it has rows.
    """
    return _search_tiles(df, max_distance, shard_size, _spanning_forest)


def find_best_split(
    fingerprints: np.ndarray, tree: int, max_distance: int
) -> Split | None:
    """Return the split that leaves the fewest candidate pairs, or None if none saves enough.

    Tries every radius for a few vantage points.
    """
    vantages = fingerprints[
        np.linspace(0, len(fingerprints) - 1, _CANDIDATES).astype(int), None
    ]
    for mask, margin in ((_HALVES[tree], max_distance // 2), (_WHOLE, max_distance)):
        distances = np.bitwise_count((fingerprints ^ vantages) & np.uint64(mask))
        cum_counts = np.cumsum(
            [np.bincount(row, minlength=65 + margin) for row in distances], axis=1
        )
        costs = (
            cum_counts[:, margin:] ** 2 + (len(fingerprints) - cum_counts[:, :65]) ** 2
        )
        best, radius = np.unravel_index(costs.argmin(), costs.shape)
        if costs[best, radius] <= _MAX_SPLIT_COST_RATIO * len(fingerprints) ** 2:
            return Split(int(vantages[best, 0]), mask, int(radius), margin)
    return None


def iter_leaves(
    fingerprints: np.ndarray, tree: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Build ``tree`` over one shard and yield the indices of the fingerprints in each leaf."""
    stack = [np.arange(len(fingerprints))]
    while stack:
        indices = stack.pop()
        if len(indices) > _LEAF_SIZE and (
            split := find_best_split(fingerprints[indices], tree, max_distance)
        ):
            stack += [
                indices[branch] for branch in split.branches(fingerprints[indices])
            ]
        else:
            yield indices


def _search_tiles(
    df: DataFrame,
    max_distance: int,
    shard_size: int,
    reduce_pairs: Callable[[int, Pairs], Pairs],
) -> DataFrame:
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must lie between 0 and 64")

    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        fingerprints = np.sort(tile["fingerprint"].to_numpy())
        pairs = _find_leaf_pairs(
            fingerprints.view(np.uint64), key[0].as_py(), max_distance
        )
        left, right = np.hstack(
            [np.zeros((2, 0), int), *reduce_pairs(len(fingerprints), pairs)]
        )
        return pa.table({"node": fingerprints[left], "partner": fingerprints[right]})

    tiles_df = assign_shard_tiles(df, max_distance, shard_size)
    keys = ["tree", "shard", "tile"]
    # Rows are small but expensive to process, so stop Spark from coalescing partitions by size.
    partitioned_df = tiles_df.repartition(shuffle_partitions(tiles_df), *keys)
    return partitioned_df.groupBy(*keys).applyInArrow(search_tile, EDGES_SCHEMA)


def assign_shard_tiles(
    df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Assign ``tree``, ``shard`` and ``tile`` keys that co-locate every close fingerprint pair.

    A shard is a single tile, unless it is too dense to split or the sample underestimated its size.
    An oversized shard is hashed into blocks, with one tile per pair of blocks, so that no task
    holds more than a few shards' worth of rows.
    """
    df, count = df.select("fingerprint"), df.count()
    sample_modulus = max(shard_size // _SAMPLE_PER_SHARD, count // MAX_SAMPLE + 1)
    sample_df = df.filter(F.pmod(F.xxhash64("fingerprint"), sample_modulus) == 0).limit(
        2 * MAX_SAMPLE
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    shard_tree = ShardTree.grown_on(sample, max_distance)
    sharded_df = df.mapInArrow(
        shard_tree.deal, "tree byte, shard long, fingerprint long"
    )
    sharded_df = materialize(sharded_df, "shards")

    required_blocks = F.ceil(
        F.count("*") / (4 * sample_modulus * _SAMPLE_PER_SHARD)
    ).alias("blocks")
    oversized_df = materialize(
        sharded_df.groupBy("shard").agg(required_blocks).filter("blocks > 1"), "crowded"
    )
    num_blocks = F.ifnull("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("shard", "fingerprint"), num_blocks)
    other_block = F.col("other")
    return (
        lookup(sharded_df, oversized_df, "shard", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            F.least(block, other_block) * num_blocks + F.greatest(block, other_block),
        )
        .select("tree", "shard", "tile", "fingerprint")
    )


def _find_leaf_pairs(fingerprints: np.ndarray, tree: int, max_distance: int) -> Pairs:
    """Yield each leaf's close pairs by full 64-bit distance, as indices with the smaller first."""
    for indices in iter_leaves(fingerprints, tree, max_distance):
        values = fingerprints[indices]
        step = max(_COMPARISON_BATCH_SIZE // len(indices), 1)
        for start in range(0, len(indices), step):
            distances = np.bitwise_count(
                values[start : start + step, None] ^ values[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), len(values) - start
            )
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _spanning_forest(count: int, pairs: Pairs) -> Pairs:
    roots = np.arange(count)
    left_roots, right_roots, num_buffered = [], [], 0
    for left, right in pairs:
        disconnected = roots[left] != roots[right]
        left_roots.append(roots[left[disconnected]])
        right_roots.append(roots[right[disconnected]])
        if (num_buffered := num_buffered + len(left_roots[-1])) > count:
            roots = label_components(
                count, np.hstack(left_roots), np.hstack(right_roots)
            )[roots]
            left_roots, right_roots, num_buffered = [], [], 0
    if num_buffered:
        roots = label_components(count, np.hstack(left_roots), np.hstack(right_roots))[
            roots
        ]
    non_roots = np.flatnonzero(roots != np.arange(count))
    yield roots[non_roots], non_roots
