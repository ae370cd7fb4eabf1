"""Resolve chains of links, such as multi-hop redirects, to their final targets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.operators.joins import lookup
from tidegate.storage import materialize

RESOLVED = "resolved"
BROKEN = "broken"
CYCLE = "cycle"


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Return the ``status``, final ``target`` and number of ``hops`` for each ``node``.

    ``edges`` has one row per node. ``status`` is set on terminal edges; where it is null,
    ``target`` is another node in ``edges``. Non-terminating chains get the status ``CYCLE``.

    Uses pointer jumping: each iteration advances every pending node to its target's target, so a
    chain of n edges takes log2(n) iterations, and finished nodes are not rewritten. While any
    pending node can reach a terminal edge, the closest one finishes in the next iteration, so the
    loop can stop as soon as an iteration finishes no nodes.
    """
    is_pending = F.col("status").isNull()
    finished_dfs: list[DataFrame] = []
    current = materialize(edges.withColumn("hops", F.lit(1).cast("long")), "chains")
    pending_count = current.filter(is_pending).count()
    previous_count = None
    while pending_count not in (0, previous_count):
        all_nodes = reduce(DataFrame.unionByName, finished_dfs, current)
        finished_dfs.append(current.filter(~is_pending))
        current = materialize(
            _advance_pointers(current.filter(is_pending), all_nodes), "chains"
        )
        pending_count, previous_count = (
            current.filter(is_pending).count(),
            pending_count,
        )
    return reduce(DataFrame.unionByName, finished_dfs, current.fillna(CYCLE, "status"))


def _advance_pointers(nodes: DataFrame, known: DataFrame) -> DataFrame:
    paths = nodes.select(
        "node", F.col("target").alias("via"), F.col("hops").alias("hops_before")
    )
    return lookup(paths, known.withColumnRenamed("node", "via"), "via").select(
        "node", "target", "status", (F.col("hops_before") + F.col("hops")).alias("hops")
    )


def resolve_redirects(item_pages: DataFrame) -> DataFrame:
    """Return each redirect's ``status`` and, if resolved, its ``final_qid`` and ``hops``."""
    redirects = item_pages.filter("is_redirect").select(
        F.col("qid").alias("node"), F.col("redirect_to").alias("target")
    )
    targets = item_pages.select(F.col("qid").alias("target"), "is_redirect")
    target_is_redirect = F.col("is_redirect")
    status = F.when(target_is_redirect.isNull(), BROKEN).when(
        ~target_is_redirect, RESOLVED
    )
    edges = lookup(redirects, targets, "target", "left")
    is_resolved = F.col("status") == RESOLVED
    return resolve_chains(
        edges.select("node", "target", status.alias("status"))
    ).select(
        F.col("node").alias("qid"),
        "status",
        F.when(is_resolved, F.col("target")).alias("final_qid"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )
