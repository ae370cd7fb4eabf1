"""Extract root-to-leaf paths from reply trees and rank them by score.

Ancestors are found by pointer jumping: each self-join doubles the distance covered towards the
root, so paths of n messages take log2(n) passes. The passes carry only ids and sums. They first
assign each message to its *thread*, a chain of messages with no branches, and then traverse the
smaller tree of threads. After the leaves are ranked, the jumps are replayed in reverse order to
list the threads of the selected paths only.

Edge cases: messages with a null ``conv_id`` or ``message_id`` are dropped. Rows are deduplicated on
those columns, keeping the greatest parent and score. A message with a missing parent is a root.
Messages in a cycle have no root, so they and their replies appear on no path. A null or NaN score
is treated as 0. Empty input returns no rows, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegate.operators.joins import lookup
from tidegate.operators.ordering import top_row_per_key
from tidegate.session import eager_shuffle_cleanup
from tidegate.storage import materialize

MESSAGE_KEY = ("conv_id", "message_id")
PATH = ("conv_id", "leaf_id", "rank", "score")

_THREAD_KEY = ("conv_id", "top")


def select_best_paths(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the messages on the top ``per_tree`` paths of each tree, or on all paths if ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``. A path is identified
    by its ``leaf_id``. Its ``rank`` is based on its mean ``score``; ties go to the longer path, then
    to the smaller leaf id. The output has one row per path and ``message_id``, with a zero-based
    ``position``.
    """
    score = F.nanvl(F.ifnull("score", F.lit(0)).cast("double"), F.lit(0.0)).alias(
        "score"
    )
    valid_messages = messages.select(*MESSAGE_KEY, "parent_id", score).dropna(
        subset=list(MESSAGE_KEY)
    )
    with eager_shuffle_cleanup(messages.sparkSession):
        edges = materialize(
            top_row_per_key(valid_messages, MESSAGE_KEY, ["parent_id", "score"]),
            "replies",
        )
        # No two messages in a thread point to the same ancestor, so these joins have no hot keys.
        members = _get_rooted_nodes(
            _build_ancestor_levels(_split_at_branches(edges), DataFrame.join)
        )
        # A thread is identified by its last message, which is the one its child threads reply to.
        threads = top_row_per_key(members, _THREAD_KEY, ["length"]).withColumn(
            "above", F.col("top.fork")
        )
        levels = _build_ancestor_levels(threads, lookup)
        paths = _rank_leaves(levels)
        if per_tree is not None:
            paths = paths.filter(F.col("rank") <= per_tree)
        paths = materialize(paths, "paths")
        for level in reversed(levels[:-1]):
            paths = materialize(_with_ancestors(paths, level), "paths")
        return materialize(
            _expand_threads(paths, levels[0], members, per_tree), "paths"
        )


def _split_at_branches(edges: DataFrame) -> DataFrame:
    """Build the first ancestor level within threads: ``above`` is null for messages with siblings."""
    parent_key = ["conv_id", "parent_id"]
    branch_points = edges.groupBy(*parent_key).count().filter(F.col("count") > 1)
    branch_parent = F.when(F.col("count").isNotNull(), F.col("parent_id"))
    return lookup(edges, branch_points, parent_key, "left").select(
        *MESSAGE_KEY,
        F.when(branch_parent.isNull(), F.col("parent_id")).alias("above"),
        F.struct("message_id", branch_parent.alias("fork")).alias("top"),
        "score",
        F.lit(1).cast("long").alias("length"),
    )


def _build_ancestor_levels(
    edges: DataFrame, join_fn: Callable[..., DataFrame]
) -> list[DataFrame]:
    """Return, per level k, the nodes unresolved at earlier levels with their 2^k-th ancestor.

    ``above`` is that ancestor, or null past the root. ``length`` and ``score`` are summed over the
    path below it, and ``top`` is the highest node on that path. Each pass resolves at least one
    node as long as any can still reach a root.
    """
    is_unresolved = F.col("above").isNotNull()
    levels = [materialize(edges, "replies")]
    remaining = levels[0].filter(is_unresolved).count()
    prev_remaining = None
    while remaining not in (0, prev_remaining):
        resolved = (level.filter(~is_unresolved) for level in levels[:-1])
        ancestors = reduce(DataFrame.unionByName, resolved, levels[-1]).select(
            "conv_id",
            F.col("message_id").alias("above"),
            F.struct("above", "top", "score", "length").alias("upper"),
        )
        next_level = join_fn(
            levels[-1].filter(is_unresolved), ancestors, ["conv_id", "above"], "left"
        ).select(
            *MESSAGE_KEY,
            "upper.above",
            F.coalesce("upper.top", "top").alias("top"),
            *(
                (F.col(c) + F.ifnull(f"upper.{c}", F.lit(0))).alias(c)
                for c in ("score", "length")
            ),
        )
        levels.append(materialize(next_level, "replies"))
        remaining, prev_remaining = levels[-1].filter(is_unresolved).count(), remaining
    return levels


def _get_rooted_nodes(levels: list[DataFrame]) -> DataFrame:
    """Return every node that reaches a root, with its cumulative score and length."""
    return reduce(DataFrame.unionByName, levels).filter(F.col("above").isNull())


def _rank_leaves(levels: list[DataFrame]) -> DataFrame:
    """Return the leaf message of each path, with the path's rank within its tree."""
    parents = (
        levels[0]
        .select("conv_id", F.col("above").alias("message_id"))
        .dropna()
        .distinct()
    )
    leaves = (
        _get_rooted_nodes(levels)
        .join(parents, list(MESSAGE_KEY), "left_anti")
        .withColumn("score", F.col("score") / F.col("length"))
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("length"), "message_id"
    )
    return leaves.select(
        "conv_id",
        F.col("message_id").alias("leaf_id"),
        F.row_number().over(rank_window).alias("rank"),
        "score",
        (F.col("length") - 1).alias("position"),
        "message_id",
    )


def _with_ancestors(paths: DataFrame, level: DataFrame) -> DataFrame:
    """For each thread in ``paths``, add a row for its ancestor at this ``level``."""
    position = F.col("position")
    ancestor_cols = (position - F.col("length")).alias("position"), F.col(
        "above"
    ).alias("message_id")
    return (
        lookup(
            paths, level.select(*MESSAGE_KEY, "above", "length"), MESSAGE_KEY, "left"
        )
        .select(
            *PATH,
            F.inline(
                F.array(F.struct(position, "message_id"), F.struct(*ancestor_cols))
            ),
        )
        .filter(position >= 0)
    )


def _expand_threads(
    paths: DataFrame, threads: DataFrame, members: DataFrame, per_tree: int | None
) -> DataFrame:
    """Expand each thread in ``paths`` from its last message to one row per message."""
    offset = (F.col("position") - F.col("length")).alias("before")
    path_threads = lookup(
        paths, threads.select(*MESSAGE_KEY, "top", "length"), MESSAGE_KEY
    )
    join_sides = [
        members.select(*MESSAGE_KEY, "top", "length"),
        path_threads.select(*PATH, "top", offset),
    ]
    # With few paths per tree, the hot key is a long thread. With all paths, it is one near the root.
    facts, dimension = reversed(join_sides) if per_tree is None else join_sides
    position = (F.col("before") + F.col("length")).alias("position")
    return lookup(facts, dimension, _THREAD_KEY).select(*PATH, position, "message_id")
