"""Count exact Jaccard similarity links within candidate clusters without materializing the pairs.

For sets x and y, their symmetric differences X and Y from any reference set, and a threshold p / q,

    jaccard(x, y) >= p / q   if and only if   slack(x) + slack(y) + 2 (q + p) |X & Y| >= 0,

where slack(x) = (q - p) |x| - (q + p) |X|. Large clusters use their majority tokens as the
reference set, which reduces near-duplicates to a few tokens each. Pairs linked by slack alone are
counted from a slack histogram. All other links require tokens common to both differences, so only
sets with enough tokens shared within their cluster can take part, either as the *leader* (the probe
side, with the greater slack) or as the *follower* (the indexed side). Texts that fill in the same
template with unique values take neither role. Leaders and followers are compared in *tiles* of
bounded size, so no task has to hold an entire cluster.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.llm.batches import concat_ranges
from tidegate.operators.joins import SkewProfile, lookup
from tidegate.operators.sizing import shuffle_partitions
from tidegate.storage import materialize

# Maximum number of sets for a cluster to be processed as a single tile. Also the approximate
# sample size used to compute the centre of a larger cluster.
_SMALL_CLUSTER = 32
_BLOCK_SETS, _BLOCK_TOKENS = 2048, 1 << 20

_TILE = ("cluster", "row", "column")
_MEMBER = ("leads", "follows", "id", "copies", "slack", "tokens")


def count_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Count links between similar sets in each cluster, as ``node``, ``links`` and ``partner``.

    ``sets`` is a materialized table of ``id``, distinct ``tokens``, ``copies`` (the number of
    occurrences of the set), ``cluster`` and ``cluster_size``. A node's ``links`` sum to the total
    copies of all other sets linked to it. The ``node``-``partner`` edges have the same connected
    components as the full similarity graph.
    """
    p, q = Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    skew = SkewProfile(sets, "cluster")
    is_small = F.col("cluster_size") <= _SMALL_CLUSTER

    def with_slack(df: DataFrame, difference: Column) -> DataFrame:
        slack = (q - p) * F.size("tokens").cast("long") - (q + p) * F.size(
            difference
        ).cast("long")
        return df.withColumns({"slack": slack, "tokens": difference})

    large_clusters = sets.filter(~is_small)
    with_centres = lookup(
        large_clusters,
        _compute_cluster_centres(large_clusters),
        "cluster",
        "left",
        skew,
    )
    tokens = F.col("tokens")
    centre = F.ifnull("centre", F.array())
    symmetric_diff = F.concat(
        F.array_except(tokens, centre), F.array_except(centre, tokens)
    )
    differences = materialize(
        with_slack(with_centres, symmetric_diff).drop("centre"), "differences"
    )
    small_clusters = with_slack(sets.filter(is_small), tokens)
    token_weight = 2 * (q + p)
    single_tile_cols = {
        "row": F.lit(0),
        "column": F.lit(0),
        "leads": F.lit(True),
        "follows": F.lit(True),
    }

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, token_weight)

    tile_links = (
        small_clusters.withColumns(single_tile_cols)
        .select(*_TILE, *_MEMBER)
        .unionByName(_tiles(_assign_join_roles(differences, token_weight)))
        .groupBy(*_TILE)
        .applyInArrow(compare, "node long, links long, partner long")
    )
    return tile_links.unionByName(_find_links_by_slack(differences))


def _compute_cluster_centres(sets: DataFrame) -> DataFrame:
    """Return the majority tokens in a sample of each cluster. Results are exact for any centre."""
    sample = sets.filter(F.pmod(F.xxhash64("id"), "cluster_size") < _SMALL_CLUSTER)
    sample_sizes = sample.groupBy("cluster").agg(F.count("*").alias("voters"))
    return (
        sample.join(sample_sizes, "cluster")
        .withColumn("token", F.explode("tokens"))
        .groupBy("cluster", "voters", "token")
        .agg(F.count("*").alias("votes"))
        .filter("2 * votes > voters")
        .groupBy("cluster")
        .agg(F.collect_list("token").alias("centre"))
    )


def _find_links_by_slack(sets: DataFrame) -> DataFrame:
    """Count links with a non-negative slack sum. All connect to the set with the maximum slack."""
    slack, copies = F.col("slack"), F.col("copies")
    representative = F.min(F.struct(-slack, "id")).alias("best")
    histogram = sets.groupBy("cluster", "slack").agg(
        F.sum(copies).alias("copies"), representative
    )
    lower_bounds = histogram.select("cluster", (-slack).alias("slack"))
    slack_desc_window = Window.partitionBy("cluster").orderBy(slack.desc())
    cumulative = (
        histogram.unionByName(lower_bounds, allowMissingColumns=True)
        .withColumn("reached", F.sum(copies).over(slack_desc_window))
        .withColumn("partner", F.min("best").over(slack_desc_window)["id"])
        .filter("copies IS NULL AND reached > 0")
        .select("cluster", (-slack).alias("slack"), "reached", "partner")
    )
    link_count = F.col("reached") - F.when(slack >= 0, copies).otherwise(0)
    joined = lookup(
        sets.drop("tokens"), materialize(cumulative, "reached"), ["cluster", "slack"]
    )
    return joined.select(
        F.col("id").alias("node"), link_count.alias("links"), "partner"
    )


def _assign_join_roles(sets: DataFrame, token_weight: int) -> DataFrame:
    """Materialize the sets that have shared tokens, adding ``leads`` and ``follows`` flags."""
    postings = sets.select("cluster", "id", F.explode("tokens").alias("token"))
    token_counts = postings.groupBy("cluster", "token").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    unshared_counts = (
        token_counts.filter("n = 1").groupBy("id").agg(F.count("*").alias("unshared"))
    )
    max_gain = token_weight * (F.size("tokens") - F.zeroifnull("unshared"))
    candidates = (
        sets.join(unshared_counts, "id", "left")
        .withColumn("gain", max_gain)
        .filter("gain > 0")
    )
    roles = {"leads": F.expr("2 * slack + gain >= 0"), "follows": F.expr("slack < 0")}
    return materialize(
        candidates.withColumns(roles).select("cluster", *_MEMBER), "roles"
    )


def _tiles(sets: DataFrame) -> DataFrame:
    """Replicate each leader across a row of its cluster's tiles, and each follower down a column."""
    # Split blocks further than memory limits require so that every task gets a tile.
    target_blocks = F.lit(math.ceil(math.sqrt(shuffle_partitions(sets))))

    def count_blocks(role: str) -> Column:
        num_sets = F.count_if(role)
        num_tokens = F.sum(F.when(F.col(role), F.size("tokens")))
        min_blocks = F.least(num_sets / _SMALL_CLUSTER, target_blocks)
        return F.ceil(
            F.greatest(min_blocks, num_sets / _BLOCK_SETS, num_tokens / _BLOCK_TOKENS)
        ).cast("int")

    layouts = sets.groupBy("cluster").agg(
        count_blocks("leads"), count_blocks("follows")
    )
    layouts = layouts.toDF("cluster", "rows", "columns").filter(
        "rows > 0 AND columns > 0"
    )
    with_layouts = lookup(sets, materialize(layouts, "layouts"), "cluster")

    def replicate(role: str, hash_axis: str, copy_axis: str) -> DataFrame:
        role_flags = {name: F.lit(name == role) for name in ("leads", "follows")}
        return (
            with_layouts.filter(role)
            .withColumns(
                {
                    hash_axis: F.pmod(F.hash("cluster", "id"), F.col(f"{hash_axis}s")),
                    **role_flags,
                }
            )
            .withColumn(
                copy_axis, F.explode(F.sequence(F.lit(0), F.col(f"{copy_axis}s") - 1))
            )
            .select(*_TILE, *_MEMBER)
        )

    return replicate("leads", "row", "column").unionByName(
        replicate("follows", "column", "row")
    )


def _compare_tile(tile: pa.Table, token_weight: int) -> pa.Table:
    """Find a tile's leader-follower links not implied by slack alone, using an inverted index."""
    leads, follows, ids, copies, slack = (
        tile[name].to_numpy() for name in _MEMBER[:-1]
    )
    tokens = pc.list_flatten(tile["tokens"]).to_numpy()
    sizes = pc.list_value_length(tile["tokens"]).to_numpy()
    rows = np.arange(len(ids))
    end_offsets = np.cumsum(sizes)
    token_rows = np.repeat(rows, sizes)
    follower_positions = np.flatnonzero(follows[token_rows])
    follower_positions = follower_positions[np.argsort(tokens[follower_positions])]
    index = tokens[follower_positions]
    postings = token_rows[follower_positions]

    # A set may appear twice, once per role, in which case both rows start with the same partner.
    link_counts = np.zeros(len(ids), np.int64)
    partner = ids.copy()
    for leader in rows[leads]:
        probes = tokens[end_offsets[leader] - sizes[leader] : end_offsets[leader]]
        starts = np.searchsorted(index, probes)
        hits = postings[
            concat_ranges(starts, np.searchsorted(index, probes, "right") - starts)
        ]
        overlap = np.bincount(hits, minlength=len(ids))
        ranks_lower = (slack < slack[leader]) | (
            (slack == slack[leader]) & (ids < ids[leader])
        )
        deficit = -(slack[leader] + slack)
        is_linked = (
            follows & ranks_lower & (deficit > 0) & (token_weight * overlap >= deficit)
        )
        link_counts[leader] += copies[is_linked].sum()
        link_counts[is_linked] += copies[leader]
        if len(labels_to_merge := partner[is_linked & (partner != partner[leader])]):
            partner[np.isin(partner, labels_to_merge)] = partner[leader]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": ids[has_links],
            "links": link_counts[has_links],
            "partner": partner[has_links],
        }
    )
