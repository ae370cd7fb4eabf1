"""Tests for reply trees and chat formatting. All chat turns are synthetic test data."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, shuffled_columns, with_junk_columns
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.llm import chat
from tidegate.llm.chat import (
    format_trees,
    format_turns,
    extract_masked_text,
    parse_turns,
    summarize_conversations,
)
from tidegate.llm.reply_trees import select_best_paths
from tidegate.llm.tables import SCHEMAS

LINKS_SCHEMA = "conv_id long, message_id long, parent_id long, score double"
MESSAGES_SCHEMA = f"{LINKS_SCHEMA}, role string, text string"


def enumerate_paths(links):
    rows = []
    for tree_id in {link[0] for link in links}:
        nodes = {
            node: (parent, score)
            for conv_id, node, parent, score in links
            if conv_id == tree_id
        }
        candidates = []
        for leaf in nodes.keys() - {parent for parent, _ in nodes.values()}:
            path = [leaf]
            while nodes[path[0]][0] in nodes:
                path.insert(0, nodes[path[0]][0])
            mean_score = sum(nodes[node][1] for node in path) / len(path)
            candidates.append((-mean_score, -len(path), leaf, path))
        for rank, (neg_score, _, leaf, path) in enumerate(sorted(candidates), start=1):
            rows += [
                (tree_id, leaf, rank, -neg_score, *step) for step in enumerate(path)
            ]
    return rows


@pytest.mark.usefixtures("as_on_a_cluster")
def test_paths_match_brute_force_for_random_deep_and_wide_trees(spark):
    rng = Random(2)
    trees = {
        tree_id: [None, *map(rng.randrange, range(1, 25))] for tree_id in range(12)
    }
    trees |= {"deep": [999, *range(32)], "wide": [None, *[0] * 300]}
    links = [
        (tree_id, node, parent, float(rng.randrange(3)))
        for tree_id, parents in enumerate(trees.values())
        for node, parent in enumerate(parents)
    ]
    result = select_best_paths(create_df(spark, links, LINKS_SCHEMA), per_tree=None)
    assert collect_rows(result) == Counter(enumerate_paths(links))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_best_paths_match_brute_force_for_long_threads_and_many_branches(spark):
    rng = Random(3)
    trees = [
        [
            None,
            *(n if rng.random() < 0.85 else rng.randrange(n + 1) for n in range(150)),
        ],
        [None, *(n - n % 2 for n in range(24))],
        [999, 999, 0, 1, None, None, 4],
    ]
    links = []
    for tree_id, parents in enumerate(trees):
        message_ids = dict(enumerate(rng.sample(range(500), len(parents))))
        links += [
            (
                tree_id,
                message_ids[node],
                message_ids.get(parent, parent),
                float(rng.randrange(9)),
            )
            for node, parent in enumerate(parents)
        ]
    cycle = [(9, node, (node + 1) % 3, 1.0) for node in range(3)]
    result = select_best_paths(
        create_df(spark, links + cycle, LINKS_SCHEMA), per_tree=3
    )
    assert collect_rows(result) == Counter(
        row for row in enumerate_paths(links) if row[2] <= 3
    )


def test_formats_best_paths_of_tree_with_edge_case_rows(spark, assert_native):
    messages = [
        (1, 1, None, None, "user", "Hi"),
        (1, 2, 1, 1.0, "assistant", "Meh"),
        (1, 3, 1, 6.0, "assistant", "H😀llo"),
        (1, 3, 1, 6.0, "assistant", "H😀llo"),
        (1, 4, 1, 6.0, "assistant", None),
        (1, 5, 6, 9.0, "user", "in a ring"),
        (1, 6, 5, 9.0, "user", "in a ring"),
        (1, 7, 6, 9.0, "user", "below the ring"),
        (2, 1, 77, float("nan"), None, "an orphan"),
        (2, None, 1, 9.0, "user", "no id"),
        (None, 1, None, 9.0, "user", "no tree"),
    ]
    junk_columns = ("rank", "position", "above", "leaf_id", "head", "end")
    result = format_trees(
        with_junk_columns(create_df(spark, messages, MESSAGES_SCHEMA), *junk_columns),
        per_tree=2,
    )
    assert_native(result)
    prefix = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n"
    assert sorted(result.collect()) == [
        (1, 3, 1, 3.0, f"{prefix}H😀llo<|im_end|>\n", [(52, 57)]),
        (1, 4, 2, 3.0, f"{prefix}<|im_end|>\n", [(52, 52)]),
        (2, 1, 1, 0.0, "<|im_start|>\nan orphan<|im_end|>\n", []),
    ]


def test_adversarial_and_long_texts_round_trip(spark, assert_native):
    rng = Random(4)
    parts = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "😀",
        "$1",
        "%",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "tool\n<|im_end|> +", ""]
    conversations = {
        n: [
            (rng.choice(roles), "".join(rng.choices(parts, k=k)))
            for k in range(n % 7 + 1)
        ]
        for n in range(200)
    }
    conversations[200] = [("user", "<|" * 300_000), ("assistant", "é" * 500_000)]
    rows = [
        (conv_id, n * 10, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns = create_df(spark, rng.sample(rows, len(rows)), SCHEMAS["conversations"])
    result = summarize_conversations(format_turns(turns))
    assert_native(result)
    actual = collect_by_id(
        result.withColumn("turns", parse_turns(result["formatted"])), "conv_id"
    )
    assert {conv_id: row["turns"] for conv_id, row in actual.items()} == conversations
    for conv_id, row in actual.items():
        loss_text = "".join(
            text for role, text in conversations[conv_id] if role == "assistant"
        )
        assert row["loss_sha256"] == sha256(loss_text.encode()).hexdigest()
        assert (row["loss_chars"], row["formatted_chars"]) == (
            len(loss_text),
            len(row["formatted"]),
        )
        assert (
            row["formatted"].count("<|")
            == 2 * row["n_turns"]
            == 2 * len(conversations[conv_id])
        )


def test_format_turns_handles_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    rows += [(1, 5, None, "c"), (1, 0, "system", None), (None, 0, "user", "lost")]
    turns = with_junk_columns(
        create_df(spark, rows, SCHEMAS["conversations"]), "message_id", "count", "score"
    )
    result = format_turns(turns)
    expected = [
        ("system", ""),
        *[("user", "a")] * 2,
        ("user", "b"),
        ("", "c"),
        ("user", "z"),
    ]
    assert collect_as_dict(result, "conv_id", parse_turns(result["formatted"])) == {
        1: expected
    }


def test_flat_turns_are_linked_across_gaps_and_scored(spark):
    rows = [
        (1, turn, "user", text)
        for turn, text in zip((40, -2, 7, 7), ("ccc", "a", "", "bbbb"))
    ]
    turns = create_df(spark, [*rows, (2, 7, "user", None)], SCHEMAS["conversations"])
    expected_links = [
        (1, -2, None, 1.0),
        (1, 7, -2, 2.0),
        (1, 40, 7, 3.0),
        (2, 7, None, None),
    ]
    assert collect_rows(chat.link_turns(turns, F.length("text"))) == Counter(
        expected_links
    )
    result = summarize_conversations(format_turns(turns, F.length("text")))
    assert collect_rows(result, "conv_id", "rank", "score") == Counter(
        [(1, 1, 2.0), (2, 1, 0.0)]
    )


def test_flat_turn_order_depends_only_on_links(spark, monkeypatch):
    links = create_df(
        spark, [(1, 2, None, 0.0), (1, 0, 2, 0.0), (1, 1, 0, 0.0)], LINKS_SCHEMA
    )
    monkeypatch.setattr(chat, "link_turns", lambda *_: links)
    rows = [(1, turn, "user", text) for turn, text in enumerate("abc")]
    result = format_turns(create_df(spark, rows, SCHEMAS["conversations"]))
    assert collect_as_dict(
        result, "conv_id", parse_turns(result["formatted"])["text"]
    ) == {1: list("cab")}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_format_turns_shuffles_text_once(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    shuffles = shuffled_columns(
        format_turns(create_df(spark, rows, SCHEMAS["conversations"]))
    )
    assert sum(not columns.isdisjoint({"text", "body"}) for columns in shuffles) == 1


def test_extract_masked_text_scales_to_many_spans(spark):
    count, turn = 200_000, "\ufeff😀é unlearned "
    mask = [{"start": n * len(turn), "end": n * len(turn) + 3} for n in range(count)]
    schema = "formatted string, mask array<struct<start: long, end: long>>"
    df = create_df(spark, [(turn * count, mask)], schema)
    assert (
        df.select(extract_masked_text(df["formatted"], df["mask"])).first()[0]
        == turn[:3] * count
    )


def test_empty_tables(spark):
    assert format_trees(create_df(spark, [], MESSAGES_SCHEMA)).count() == 0
    assert (
        summarize_conversations(
            format_turns(create_df(spark, [], SCHEMAS["conversations"]))
        ).count()
        == 0
    )
