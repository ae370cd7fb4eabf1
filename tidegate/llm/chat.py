"""Format conversations for training, with a loss mask over the assistant's text.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special token
injection, a backslash is inserted after every ``<`` followed by ``|`` or a backslash, and removed
when parsing. Roles are URL-encoded, which leaves the standard ones unchanged.

Edge cases: a null role or text is treated as an empty string. Each conversation is a single value,
so a task holds one full path at a time, but never a full tree. See :mod:`tidegate.llm.reply_trees`
for malformed trees. Empty input produces no rows, and extra columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.llm.frames import with_columns_evaluated_once, bind_once
from tidegate.llm.reply_trees import MESSAGE_KEY, PATH, select_best_paths
from tidegate.operators.joins import lookup
from tidegate.operators.ordering import Timelines, top_row_per_key

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LEARNED_ROLE = "assistant"

_LAST_TURN = 2**63 - 1


def format_trees(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Format the top ``per_tree`` paths of each reply tree, one conversation per path.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.
    The result has ``conv_id``, ``leaf_id``, ``rank``, ``score``, the ``formatted`` text and its
    ``loss_mask``: the ``start`` and exclusive ``end`` of each assistant text, in code points. Rows
    are deduplicated by message key, keeping the greatest role and text.
    """
    deduped_df = top_row_per_key(
        messages.select(*MESSAGE_KEY, "role", "text"), MESSAGE_KEY, ["role", "text"]
    )
    return _format_paths(
        lookup(select_best_paths(messages, per_tree), deduped_df, MESSAGE_KEY)
    )


def format_turns(turns: DataFrame, score: Column | None = None) -> DataFrame:
    """Format flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as format_trees does.

    Each turn's position comes from the tree built by :func:`link_turns`. Rows of the same turn are
    ordered by role and text. Only rows with a null ``conv_id`` are dropped.
    """
    path_position = F.struct(*PATH[1:], "position").alias("place")
    positions_df = select_best_paths(link_turns(turns, score)).select(
        *MESSAGE_KEY, path_position
    )
    messages = turns.select("conv_id", _turn_id(), "role", "text").dropna(
        subset=["conv_id"]
    )
    # Attach positions in the task that formats the text. A join would shuffle the text again.
    combined_df = messages.unionByName(
        positions_df, allowMissingColumns=True
    ).repartition("conv_id")
    positioned_df = combined_df.withColumn(
        "found", F.max("place").over(Window.partitionBy(*MESSAGE_KEY))
    )
    texts_df = positioned_df.filter(F.col("place").isNull())
    return _format_paths(texts_df.select("conv_id", "found.*", "role", "text"))


def link_turns(turns: DataFrame, score: Column | None = None) -> DataFrame:
    """Convert flat conversations to reply trees in which each turn's parent is the previous turn.

    A null turn sorts last. Each message gets the mean ``score`` of its rows, or null if unscored.
    """
    scored_df = turns.select(
        "conv_id", _turn_id(), F.lit(score).cast("double").alias("score")
    )
    messages = (
        scored_df.dropna(subset=["conv_id"])
        .groupBy(*MESSAGE_KEY)
        .agg(F.avg("score").alias("score"))
    )
    linked_df = (
        Timelines.of(messages, "conv_id", ["message_id"])
        .with_previous("message_id")
        .rows()
    )
    return linked_df.select(
        *MESSAGE_KEY, F.col("previous.message_id").alias("parent_id"), "score"
    )


def summarize_conversations(conversations: DataFrame) -> DataFrame:
    """Compute statistics and hashes of the training content in each formatted conversation.

    These are derived only from ``formatted`` and ``loss_mask``, which are returned along with the
    path's ``rank`` and ``score``. ``turns_sha256`` hashes each turn's role and text, each followed
    by a newline; ``loss_sha256`` hashes the text selected by the loss mask.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    parsed_df = with_columns_evaluated_once(
        conversations.select("conv_id", "rank", "score", formatted, "loss_mask"),
        turns=parse_turns(formatted),
        learned=extract_masked_text(formatted, F.col("loss_mask")),
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "rank",
        "score",
        formatted,
        "loss_mask",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Extract the spans in ``loss_mask``, unescaped and concatenated without a separator."""

    def extract_span(encoded: Column, span: Column) -> Column:
        # Include one extra leading character, or the decoder would drop a leading U+FEFF.
        span_bytes = F.substr(
            encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # Use fixed-width UTF-32: UTF-8 needs a scan from the start per span, quadratic in turn count.
    utf32 = F.encode(F.concat(F.lit(" "), formatted), "UTF-32")
    span_texts = bind_once(
        utf32,
        lambda encoded: F.transform(loss_mask, lambda s: extract_span(encoded, s)),
    )
    return F.array_join(span_texts, "")


def escape(text: Column) -> Column:
    """Escape ``text`` so that it never contains ``<|``, the prefix of all special tokens."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _turn_id() -> Column:
    return F.ifnull(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("message_id")


def _format_paths(messages: DataFrame) -> DataFrame:
    """Build one conversation per path from its messages' ``position``, ``role`` and ``text``."""
    role = F.ifnull("role", F.lit(""))
    text = F.ifnull("text", F.lit(""))
    turns = messages.withColumns(
        {
            "head": F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")),
            "body": escape(text),
        }
    )
    sort_cols = map(F.asc_nulls_last, ("position", "role", "text"))
    path_window = Window.partitionBy("conv_id", "leaf_id").orderBy(*sort_cols)
    running_window = path_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(
        running_window
    ) - len(TURN_END)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    turn = F.struct("end", F.concat("head", "body", F.lit(TURN_END)).alias("written"))
    return (
        turns.withColumn("end", end)
        .groupBy(*PATH)
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["written"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(F.when(role == LEARNED_ROLE, span))).alias(
                "loss_mask"
            ),
        )
    )
