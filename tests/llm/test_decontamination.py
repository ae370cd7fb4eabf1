"""Tests that spaced seeds find exactly the same overlaps as a brute-force window comparison."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_junk_columns,
    words,
)
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.llm import decontamination
from tidegate.llm.decontamination import (
    SeedDesign,
    decontaminate,
    flag_contaminated,
    find_overlaps,
)
from tidegate.llm.queries import benchmark_contamination
from tidegate.llm.tables import SCHEMAS, read_table


def create_benchmark_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), SCHEMAS["benchmark"])


def brute_force_overlaps(texts, items):
    """Find overlaps by comparing every document window with every benchmark item window."""
    overlaps = {}
    for item_id, item in reversed(list(enumerate(items))):
        item_words = np.array(item.split())
        if (length := min(len(item_words), 13)) < 8:
            continue
        for doc_id, text in enumerate(texts):
            matches = np.array(text.split())[:, None] == item_words
            n_rows, n_cols = (size - length + 1 for size in matches.shape)
            if n_rows > 0:
                match_counts = sum(
                    matches[n : n + n_rows, n : n + n_cols] * 1 for n in range(length)
                )
                for start in np.flatnonzero(
                    (match_counts >= min(length, 11)).any(axis=1)
                ):
                    overlaps[doc_id, int(start), length] = item_id
    return overlaps


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("contexts", [8, 1, 0], ids=["no seed crowded", "some", "all"])
def test_overlaps_match_brute_force(spark, monkeypatch, contexts):
    monkeypatch.setattr(decontamination, "_MAX_CONTEXTS", contexts)
    rng = Random(5)
    items = [
        words(1000 + n, size) for n, size in enumerate([7, 8, 10, 12, 13, 14, 25, 40])
    ]
    items.append(items[-1][:20] + words(2000, 10))
    texts = []
    for n in range(300):
        edit_rate = rng.choice([0, 0.1, 0.2, 0.3])
        leaked_words = [
            f"x{n}" if rng.random() < edit_rate else word for word in rng.choice(items)
        ]
        texts.append(
            " ".join(words(n, n % 3 * 9) + leaked_words + words(-n, n % 2 * 5))
        )
    items = [" ".join(item) for item in items]
    expected = brute_force_overlaps(texts, items)
    assert 100 < len({key[0] for key in expected}) < 250
    result = find_overlaps(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert (
        collect_as_dict(result, F.struct("doc_id", "start", "length"), "item_id")
        == expected
    )


def test_join_size_grows_linearly_with_shared_prefix(spark, monkeypatch):
    join_row_counts = []
    original_lookup = decontamination.lookup

    def lookup_spy(*args):
        joined_df = original_lookup(*args)
        join_row_counts[-1] += joined_df.count()
        return joined_df

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    for count in (40, 160):
        join_row_counts.append(0)
        texts = [" ".join(words(0, 16) + words(n + 1, 12)) for n in range(2 * count)]
        result = find_overlaps(
            create_documents_df(spark, texts[:count]),
            create_benchmark_df(spark, texts[count:]),
        )
        expected = brute_force_overlaps(texts[:count], texts[count:])
        assert (
            collect_as_dict(result, F.struct("doc_id", "start", "length"), "item_id")
            == expected
        )
    assert join_row_counts[1] < 4.4 * join_row_counts[0]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        SeedDesign(masks=("11111111",))
    SeedDesign(window=8, substitutions=0, masks=("11111111",))


def test_edge_case_rows(spark):
    item = " ".join(words(1, 20))
    reformatted = "“" + item.upper().replace(" ", ",\n") + "”"
    long_text = f"{generate_text(2, 150_000)} {item} {generate_text(3)} {item}"
    first_half = item.rsplit(" ", 10)[0]
    second_half = item.split(" ", 10)[-1]
    texts = [
        None,
        "",
        reformatted,
        long_text,
        first_half,
        second_half,
        (6, generate_text(4)),
        (6, generate_text(4)),
    ]
    docs = create_documents_df(
        spark, [*texts, (None, item)], "seed", "context", "item_id", "length", "docs"
    )
    benchmark = with_junk_columns(
        create_benchmark_df(spark, [None, "", item, item]), "doc_id", "seeds"
    )
    clean_rows = [(n, False, 0, "") for n in (0, 1, 4, 5, 6, 6)]
    contaminated_rows = [(2, True, 20, "2"), (3, True, 40, "2"), (None, True, 20, "2")]
    assert collect_rows(flag_contaminated(docs, benchmark)) == Counter(
        clean_rows + contaminated_rows
    )
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in clean_df.collect()) == [0, 1, 4, 5, 6, 6]


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [generate_text(1)]),
        ).count()
        == 0
    )
    assert (
        decontaminate(
            create_documents_df(spark, [generate_text(1)]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_flags_sample_documents_that_quote_a_benchmark_item(
    spark, sample_dir, sample_texts
):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.casefold())
        return set(zip(*(tokens[n:] for n in range(9))))

    items = read_table(spark, sample_dir, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item["text"]) for item in items))
    expected_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if extract_ngrams(text) & benchmark_ngrams
    }
    actual = collect_by_id(benchmark_contamination(spark, sample_dir))
    assert actual.keys() == sample_texts.keys()
    assert (
        {doc_id for doc_id, row in actual.items() if row["contaminated"]}
        == expected_ids
        != set()
    )
