"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature (the ``sample`` column) with one token per hash
function. Two signatures match in proportion to the Jaccard similarity of their sets. Each run
builds a random tree whose nodes pick an average of 1 / threshold signature positions and partition
their sets by the token at each. Two sets at the threshold are therefore expected to share one path
at any depth, while less similar sets quickly diverge.

A bucket stops splitting when it is small enough for brute-force comparison, or when its sets are
so similar that its children would hold more rows than it does. Runs are repeated until a pair at
the threshold is found with probability ``recall``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.llm.batches import to_list_array, map_column
from tidegate.llm.components import label_components
from tidegate.llm.words import mix64
from tidegate.operators.joins import lookup
from tidegate.storage import materialize

SAMPLE_SIZE = 128

# Number of tree levels traversed between shuffles, and the tree depth assumed when planning runs.
_STRIDE, _USUAL_DEPTH = 4, 16

# Approximate number of sets sampled to estimate the similarity within a large bucket.
_PROBES = 32


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the similarity search.

    Attributes:
        threshold: Minimum Jaccard similarity for two sets to be linked.
        recall: Probability of finding a pair at the threshold. It is higher for more similar pairs.
        small_bucket: Maximum number of sets in a bucket that is compared by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 250

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.small_bucket >= 2
        ):
            raise ValueError(
                "Threshold and recall lie between 0 and 1; buckets hold two or more"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum signature matches for a candidate pair. Uses 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 10)
        )

    def recall_of(self, depths: Sequence[int]) -> float:
        """Return a lower bound on the recall of runs with the given maximum tree ``depths``."""
        match_rate = np.arange(SAMPLE_SIZE + 1) / SAMPLE_SIZE
        extra_prob, num_branches = math.modf(1 / self.threshold)
        miss_probs = [np.zeros_like(match_rate)]
        for _ in range(max(depths, default=0)):
            branch_miss_prob = 1 - match_rate * (1 - miss_probs[-1])
            miss_probs.append(
                branch_miss_prob**num_branches
                * (1 - extra_prob + extra_prob * branch_miss_prob)
            )
        hit_probs = self._agreements() * (
            1 - math.prod(miss_probs[depth] for depth in depths)
        )
        return float(hit_probs[self.min_agreement :].sum())

    def further_runs(self, depths: Sequence[int]) -> int:
        """Return how many more runs the target recall needs, given completed runs' ``depths``."""
        planned_depths = list(depths)
        while self.recall_of(planned_depths) < self.recall:
            planned_depths.append(max([_USUAL_DEPTH, *depths]))
        return len(planned_depths) - len(depths)

    def _agreements(self) -> np.ndarray:
        """Return the binomial distribution of signature matches for a pair at the threshold."""
        n, p = SAMPLE_SIZE, self.threshold
        counts = range(n + 1)
        probabilities = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in counts)
        return np.fromiter(probabilities, float)


def sample_tokens(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a row of 16-bit MinHash values for each non-empty set beginning at ``starts``."""
    tokens32 = tokens.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, SAMPLE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = [
        np.minimum.reduceat(tokens32 * multiplier, starts) for multiplier in multipliers
    ]
    return mix64(np.stack(min_hashes, axis=1).astype(np.uint64)).astype(np.int16)


def candidate_edges(sets: DataFrame, config: SearchConfig) -> DataFrame:
    """Return edges (``node``, ``partner``) between the IDs of potentially similar sets.

    ``sets`` is a materialized DataFrame with each set's ``id`` and ``sample``. A bucket emits at
    most one edge per member, enough to connect all of its candidate pairs without enumerating them.
    """
    depths: list[int] = []
    edges: list[DataFrame] = []
    while num_runs := config.further_runs(depths):
        new_edges, depth = _grow_trees(
            sets, range(len(depths), len(depths) + num_runs), config
        )
        edges += new_edges
        depths += [depth] * num_runs
    return reduce(DataFrame.unionByName, edges)


def _grow_trees(
    sets: DataFrame, runs: range, config: SearchConfig
) -> tuple[list[DataFrame], int]:
    """Build the trees for all ``runs`` together and return their edges and the depth reached."""
    roots = F.explode(F.array(*(F.xxhash64(F.lit(run)) for run in runs)))
    frontier = sets.select("id", "sample", roots.alias("path"))
    edges, depth = [], 0
    while True:
        members = _drop_singleton_buckets(_extend_paths(frontier, config), sets)
        depth = depth + _STRIDE
        is_small = F.col("size") <= config.small_bucket
        edges.append(_brute_force_edges(members.filter(is_small), config))
        large_bucket_members = members.filter(~is_small)
        density_flags = materialize(
            _flag_dense_buckets(large_bucket_members, config), "densities"
        )
        distinct_flags = {
            row["dense"] for row in density_flags.select("dense").distinct().collect()
        }
        if not distinct_flags:
            return edges, depth
        flagged_df = lookup(large_bucket_members, density_flags, "path")
        edges.append(
            flagged_df.filter("dense").selectExpr("id AS node", "first AS partner")
        )
        if all(distinct_flags):
            return edges, depth
        frontier = materialize(
            flagged_df.filter("NOT dense").select("id", "sample", "path"), "paths"
        )


def _extend_paths(paths: DataFrame, config: SearchConfig) -> DataFrame:
    """Extend each path by ``_STRIDE`` tokens. Sets on a path use the same signature positions."""
    uniform_hash = F.pmod("path", F.lit(1 << 30)) / (1 << 30)
    branch = F.explode(
        F.sequence(F.lit(1), F.floor(1 / config.threshold + uniform_hash))
    )
    node = F.xxhash64("path", "branch")
    token = F.get("sample", F.pmod(node, F.lit(SAMPLE_SIZE)).cast("int"))
    for _ in range(_STRIDE):
        paths = paths.withColumn("branch", branch).withColumn(
            "path", F.xxhash64(node, token)
        )
    return paths.select("path", "id")


def _drop_singleton_buckets(paths: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop single-row buckets and add the bucket's ``size`` and ``first`` ID to the other rows.

    Most rows are singletons, so signatures are joined only after filtering.
    """
    buckets = paths.groupBy("path").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    shared_paths = lookup(
        paths, materialize(buckets.filter("size > 1"), "buckets"), "path", exploded=True
    )
    # Spark sizes an array as one element, so it would broadcast signatures far above its threshold.
    signatures = sets.select("id", "sample").hint("merge")
    return materialize(shared_paths.join(signatures, "id"), "members")


def _brute_force_edges(members: DataFrame, config: SearchConfig) -> DataFrame:
    bucket = F.sort_array(F.collect_list(F.struct("id", "sample")))
    buckets = members.groupBy("path").agg(bucket.alias("bucket")).select("bucket")
    connect = partial(_connect_buckets, min_agreement=config.min_agreement)
    edges_schema = "edges array<struct<node: long, partner: long>>"
    edges_df = map_column(buckets, "bucket", connect, edges_schema)
    return edges_df.select(F.inline("edges")).filter("node != partner")


def _connect_buckets(buckets: pa.ListArray, min_agreement: int) -> list[pa.Array]:
    """Compare all pairs per bucket and link each member to the first in its connected component."""
    offsets = buckets.offsets.to_numpy() - buckets.offsets[0].as_py()
    id_column, signature_column = buckets.flatten().flatten()
    ids = id_column.to_numpy()
    signatures = signature_column.flatten().to_numpy().reshape(-1, SAMPLE_SIZE)
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    left = roots = np.arange(len(ids))
    for gap in range(1, np.diff(offsets).max()):
        left = left[left + gap < bucket_ends[left]]
        unlinked = left[roots[left] != roots[left + gap]]
        matched = unlinked[
            (signatures[unlinked] == signatures[unlinked + gap]).sum(axis=1)
            >= min_agreement
        ]
        if len(matched):
            roots = label_components(len(ids), roots[matched], roots[matched + gap])[
                roots
            ]
    return [
        to_list_array(
            pa.StructArray.from_arrays([ids, ids[roots]], ["node", "partner"]), offsets
        )
    ]


def _flag_dense_buckets(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Flag a bucket as ``dense`` if splitting would multiply its rows instead of shrinking it.

    Sets that each share a fraction t of their tokens with all others stay together on one path per
    level, and their Jaccard similarity is t / (2 - t).
    """
    row_hash = F.xxhash64("path", "id")
    sampled_df = members.filter(
        (F.pmod(row_hash, "size") < _PROBES) | (F.col("id") == F.col("first"))
    )
    in_random_order = F.sort_array(F.collect_list(F.struct(row_hash, "sample")))[
        "sample"
    ]
    signatures = F.col("samples")
    num_pairs = F.size("samples") - 1

    def count_matches(left: Column, right: Column) -> Column:
        return F.size(
            F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
        )

    match_counts = F.zip_with(
        F.slice(signatures, 1, num_pairs),
        F.slice(signatures, 2, num_pairs),
        count_matches,
    )
    total_matches = F.aggregate(match_counts, F.lit(0), lambda acc, x: acc + x)
    is_dense = total_matches >= num_pairs * SAMPLE_SIZE * config.threshold / (
        2 - config.threshold
    )
    bucket_samples = sampled_df.groupBy("path").agg(in_random_order.alias("samples"))
    return bucket_samples.select("path", is_dense.alias("dense"))
