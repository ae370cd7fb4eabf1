"""Tests that the chosen-path join matches an all-pairs comparison on classes and link counts."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_columns_match_sql,
    create_documents_df,
    generate_text,
    shuffled_columns,
    words,
)
from tests.support.spark import (
    get_broadcast_plan_lines,
    create_df,
    collect_as_dict,
    collect_rows,
)
from tidegate.llm import exact_links
from tidegate.llm.chosen_path import SearchConfig, candidate_edges, sample_tokens
from tidegate.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tidegate.llm.queries import near_duplicate_classes
from tidegate.session import override_conf
from tidegate.sql_statements import build_statement


def brute_force_classes(texts):
    shingles = [set(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    links = [
        [m for m, b in enumerate(shingles) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in shingles
    ]
    classes = {}
    for root_id in range(len(texts)):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in classes:
                classes[doc_id] = root_id
                stack += links[doc_id]
    return {doc_id: (classes[doc_id], len(links[doc_id]) - 1) for doc_id in classes}


def collect_classes(result):
    return collect_as_dict(result, "doc_id", F.struct("class_id", "n_links"))


def apply_random_edits(tokens, rng, n_edits):
    edited = list(tokens)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**9)}"
    return edited


@pytest.mark.usefixtures("as_on_a_cluster")
def test_classes_match_brute_force_for_large_groups_chains_and_shared_prefix(spark):
    rng = Random(7)
    texts = [
        apply_random_edits(words(1, 150), rng, rng.choice([1, 1, 2, 3, 5]))
        for _ in range(200)
    ]
    texts += [words(1, 150)] * 100 + [words(2, 150)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [words(3, 50) + words(100 + n, 25) for n in range(200)]
    texts += [
        words(500 + n // 2, 104)[: 104 - n % 2 * (20 + n // 2 % 2)] for n in range(40)
    ]
    texts = [" ".join(tokens) for tokens in rng.sample(texts, len(texts))]
    result = jaccard_join(
        create_documents_df(spark, texts), search=SearchConfig(small_bucket=16)
    )
    assert collect_classes(result) == brute_force_classes(texts)


def test_sample_document_classes_match_sql(spark, sample_dir):
    result = near_duplicate_classes(spark, sample_dir)
    assert_columns_match_sql(
        result, build_statement("near_duplicate_classes"), sample_dir
    )


@pytest.mark.parametrize("recall", [0.5, 0.99, SearchConfig().recall])
def test_pairs_at_threshold_are_found_with_target_recall(spark, recall):
    tokens = np.random.default_rng(3).integers(2**62, size=(2000, 100))
    pairs = np.stack([tokens[:, :90], tokens[:, 10:]], axis=1).ravel()
    samples = sample_tokens(pairs, np.arange(0, len(pairs), 90)).tolist()
    samples_df = create_df(
        spark, list(enumerate(samples)), "id long, sample array<short>"
    )
    edges = set(collect_rows(candidate_edges(samples_df, SearchConfig(recall=recall))))
    assert edges <= {(n + 1, n) for n in range(0, 4000, 2)}
    assert len(edges) >= recall * 2000


def test_deeper_trees_and_higher_recall_require_more_runs():
    planned_runs = SearchConfig().further_runs([])
    assert SearchConfig(recall=0.9).further_runs([]) < planned_runs
    assert SearchConfig().further_runs([8] * planned_runs) == 0
    assert SearchConfig().further_runs([40] * planned_runs) > 0


def test_near_identical_sets_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_on_compare(tile, worth_of_token):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(exact_links, "_compare_tile", fail_on_compare)
    tokens = F.concat(
        F.array_remove(F.sequence(F.lit(0), F.lit(99)), 7), F.array(-1 - F.col("id"))
    )
    constants = {"copies": 2, "cluster": 0, "cluster_size": 20_000}
    sets_df = spark.range(20_000).selectExpr(
        "id", *(f"{n}L {name}" for name, n in constants.items())
    )
    links = exact_links.count_links(sets_df.withColumn("tokens", tokens), 0.8)
    assert collect_rows(links, "links", "partner") == {(39_998, 0): 20_000}


def create_single_cluster_df(spark, token_sets):
    rows = [
        (n, sorted(tokens), 1 + n % 2, 0, len(token_sets))
        for n, tokens in enumerate(token_sets)
    ]
    schema = "id long, tokens array<long>, copies long, cluster long, cluster_size long"
    return create_df(spark, rows, schema)


def test_link_counts_match_brute_force_for_loosely_connected_cluster(spark):
    rng = Random(11)
    token_sets = [
        set(range(40)) ^ set(rng.sample(range(25, 55), n % 11)) for n in range(300)
    ]
    token_sets = [
        tokens | {100 + n} if n % 3 else tokens for n, tokens in enumerate(token_sets)
    ]
    expected = Counter()
    for (n, a), (m, b) in permutations(enumerate(token_sets), 2):
        expected[n] += (5 * len(a & b) >= 4 * len(a | b)) * (1 + m % 2)
    links = (
        exact_links.count_links(create_single_cluster_df(spark, token_sets), 0.8)
        .groupBy("node")
        .sum("links")
    )
    assert Counter(collect_as_dict(links, "node", "sum(links)")) == expected


def test_templated_texts_are_not_compared_pairwise(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = exact_links._tiles

    def tiles_spy(sets):
        tile_row_counts.append(original_tiles(sets).count())
        return original_tiles(sets)

    monkeypatch.setattr(exact_links, "_tiles", tiles_spy)
    for count in (16_000, 32_000):
        suffixes = (
            [-1 - n % 50, *range(1000 + 20 * n, 1016 + 20 * n)] for n in range(count)
        )
        token_sets = [[*range(100), *tokens] for tokens in suffixes]
        links = exact_links.count_links(
            create_single_cluster_df(spark, [*token_sets, token_sets[5][:-1]]), 0.8
        )
        assert set(collect_rows(links, "node")) == {(5,), (count,)}
    assert tile_row_counts[0] < 16_100 and tile_row_counts[1] < 32_100


def create_edge_case_documents(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        "two words",
        "Two  WORDS",
        "two other words",
        long_text,
        f"{long_text} more",
    ]
    texts += [
        (8, generate_text(2)),
        (8, generate_text(2)),
        (None, generate_text(2)),
        (-1, generate_text(3)),
        (9, generate_text(3)),
    ]
    return create_documents_df(
        spark, texts, "id", "digest", "sample", "class_id", "cluster", "version"
    )


def test_edge_case_rows(spark):
    singletons = {n: (n, 0) for n in (0, 1, 2, 5, 8)}
    pairs = {3: (3, 1), 4: (3, 1), 6: (6, 1), 7: (6, 1), -1: (-1, 1), 9: (-1, 1)}
    assert (
        collect_classes(jaccard_join(create_edge_case_documents(spark)))
        == singletons | pairs
    )


def test_deduplication_keeps_one_row_per_class(spark):
    deduplicated_df = drop_near_duplicates(create_edge_case_documents(spark))
    assert deduplicated_df.columns == create_edge_case_documents(spark).columns
    assert collect_rows(deduplicated_df, "doc_id") == {
        (n,): 1 for n in (None, -1, 0, 1, 2, 3, 5, 6, 8)
    }


def test_empty_table(spark):
    assert collect_classes(jaccard_join(create_documents_df(spark, []))) == {}


def test_dropping_duplicate_rows_does_not_shuffle_text(spark):
    rows = [(1, "one two three"), (2, "one two three"), (3, "four five six")]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string")
    )
    assert not any("text" in columns for columns in shuffled_columns(deduplicated_df))
    assert sorted(deduplicated_df.collect()) == [rows[0], rows[2]]


def test_samples_above_size_threshold_are_not_broadcast(spark, stored_plans):
    texts = [generate_text(n // 2) + " More." * (n % 2) for n in range(2000)]
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        actual = collect_classes(jaccard_join(create_documents_df(spark, texts)))
    assert actual == {n: (n - n % 2, 1) for n in range(2000)}
    assert [
        line for line in get_broadcast_plan_lines(stored_plans) if "sample#" in line
    ] == []
