"""Test the base quality rules against SQL, and profile distances against a reference and labels."""

import math
import re
import statistics
import unicodedata
from collections import Counter
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    ENGLISH_STOPWORDS,
    GERMAN_STOPWORDS,
    assert_columns_match_sql,
    collect_by_id,
    generate_text,
    with_junk_columns,
    words,
    write_tables,
)
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.llm.quality_rules import (
    PROFILE_SCHEMA,
    evaluate_quality,
    filter_by_quality,
    learn_profiles,
)
from tidegate.llm.queries import quality_verdicts, vetted_ids
from tidegate.sql_statements import build_statement

DOCS_SCHEMA = "doc_id long, text string, lang string"

# Synthetic examples of low-quality text.
LOW_QUALITY_TEXTS = {
    "shouting": generate_text(1).upper(),
    "symbols": "### ".join(words(2, 120)),
    "keywords": " ".join(
        word for word in words(3, 200) if word not in ENGLISH_STOPWORDS
    ),
    "numbers": " ".join(f"the {n * 7919}" for n in range(60)),
    "repetition": "buy it now " * 40,
    "short": generate_text(4, 49),
}


def distance(counts, expected_freqs):
    observed_freqs = [count / sum(counts) for count in counts]
    terms = (
        p * math.log2(2 * p / sum(pair))
        for pair in zip(observed_freqs, expected_freqs)
        for p in pair
        if p
    )
    return math.sqrt(sum(terms) / 2)


def histograms(text, stopwords):
    def classify_character(character):
        category = unicodedata.category(character)
        is_punctuation = character in ".,;:!?¿¡'\"()…。、，" or category in (
            "Pd",
            "Pi",
            "Pf",
        )
        is_letter_or_mark = category in ("Ll", "Lo", "Lm") or category[0] == "M"
        is_whitespace = character in " \t\n\v\f\r"
        return [
            category in ("Lu", "Lt"),
            category[0] == "N",
            is_punctuation,
            is_whitespace,
            is_letter_or_mark,
            1,
        ].index(1)

    word_counts = Counter(re.findall(r"[^ \t-\r]+", text))
    class_counts = [0] * 6
    for character, count in Counter(text).items():
        class_counts[classify_character(character)] += count
    stopword_counts = [word_counts.pop(word, 0) for word in stopwords]
    return [*stopword_counts, word_counts.total()], class_counts


def reference_profile(texts):
    def compute_median_freqs(rows):
        per_mille_rows = [
            [math.floor(1000 * n / sum(row) + 0.5) for n in row] for row in rows
        ]
        medians = [statistics.median(column) for column in zip(*per_mille_rows)]
        return [median / sum(medians) for median in medians]

    doc_freqs = Counter(word for text in texts for word in set(text.split()))
    candidates = [
        word
        for word in doc_freqs
        if len(word) <= 5 and word.isalpha() and word.islower()
    ]
    stopwords = sorted(candidates, key=lambda word: (-doc_freqs[word], word))[:15]
    word_histograms, class_histograms = zip(
        *(histograms(text, stopwords) for text in texts)
    )
    in_language_histograms = [
        counts for counts in word_histograms if counts[-1] <= 0.98 * sum(counts)
    ]
    return (
        stopwords,
        compute_median_freqs(in_language_histograms),
        compute_median_freqs(class_histograms),
    )


def matches_profile(text, stopwords, *distributions):
    def is_within_tolerance(counts, expected_freqs):
        sampling_bias = (len(counts) - 1) / sum(counts) / math.log(16)
        return distance(counts, expected_freqs) ** 2 <= 0.25**2 + sampling_bias

    return all(map(is_within_tolerance, histograms(text, stopwords), distributions))


def test_base_metrics_match_sql_on_edge_case_texts(spark, tmp_path):
    rng = Random(8)
    fragments = [
        "a",
        "b",
        "#",
        "😀|",
        "é",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)]
    texts += [
        None,
        "a a a a",
        "a b c a b c",
        generate_text(1, 60_000),
        "x" * 500_000,
        "no " * 50_000,
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, documents=rows)
    sql = build_statement("base_quality_figures")
    assert_columns_match_sql(quality_verdicts(spark, data_dir), sql, data_dir)


def test_distances_match_reference_and_are_null_for_short_texts(spark):
    rows = [("xx", ["of", "the"], [0.1, 0.2, 0.7], [0.1, 0, 0.1, 0.2, 0.6, 0])]
    (profile,) = (profiles_df := create_df(spark, rows, PROFILE_SCHEMA)).collect()
    docs_df = create_df(
        spark,
        [(1, "the Cat, of 7 the @ " * 3, "xx"), (2, "the cat", "xx")],
        DOCS_SCHEMA,
    )
    rows_by_id = collect_by_id(evaluate_quality(docs_df, profiles=profiles_df))
    assert rows_by_id[1]["word_distance"] == pytest.approx(
        distance([1, 2, 3], profile.word_shares)
    )
    expected_class_distance = distance([1, 1, 1, 6, 10, 1], profile.class_shares)
    assert rows_by_id[1]["class_distance"] == pytest.approx(expected_class_distance)
    assert rows_by_id[2]["word_distance"] is rows_by_id[2]["class_distance"] is None


@pytest.mark.usefixtures("as_on_a_cluster")
def test_filter_is_robust_to_wrong_language_labels_and_low_quality_duplicates(spark):
    valid_rows = [(n, generate_text(n, 50 + 5 * n), "en") for n in range(40)]
    valid_rows += [
        (100 + n, generate_text(n, 150, GERMAN_STOPWORDS), "de") for n in range(10)
    ]
    valid_rows += [
        (200, generate_text(7, 300, GERMAN_STOPWORDS), "en"),
        (201, generate_text(8), None),
        (202, generate_text(9), "rare"),
    ]
    valid_rows += [(None, generate_text(10), "en"), valid_rows[0]]
    invalid_texts = [
        *LOW_QUALITY_TEXTS.values(),
        None,
        "",
        *[LOW_QUALITY_TEXTS["symbols"]] * 20,
    ]
    rows = valid_rows + [(300 + n, text, "en") for n, text in enumerate(invalid_texts)]
    docs_df = with_junk_columns(
        create_df(spark, rows, DOCS_SCHEMA),
        "words",
        "kept",
        "n_chars",
        "best",
        "rejected",
    )
    filtered_df = filter_by_quality(docs_df, vetted_ids=docs_df.select("doc_id"))
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "doc_id", "text", "lang") == Counter(valid_rows)


def test_profiles_contain_language_stopwords(spark):
    rows = [
        (n, generate_text(n, 400, stopwords), lang)
        for lang, stopwords in [("de", GERMAN_STOPWORDS)]
        for n in range(9)
    ]
    (profile,) = learn_profiles(create_df(spark, rows, DOCS_SCHEMA)).collect()
    word_freqs = dict(zip(profile.words, profile.word_shares))
    assert (profile.lang, word_freqs.keys()) == ("de", set(GERMAN_STOPWORDS))
    assert word_freqs["der"] == pytest.approx(0.35 * 6 / 20, abs=0.02)
    assert sum(profile.word_shares) == pytest.approx(1) == sum(profile.class_shares)


@pytest.mark.parametrize("vetted", [True, False])
def test_keeps_rare_languages_and_spam_language_does_not_affect_others(spark, vetted):
    rows = [(n, generate_text(n), "en") for n in range(20)] + [
        (20, LOW_QUALITY_TEXTS["numbers"], "en")
    ]
    rows += [(n, generate_text(n, 150, GERMAN_STOPWORDS), "de") for n in (21, 22)]
    rows += [(n, f"{LOW_QUALITY_TEXTS['numbers']} {n}", "zz") for n in (23, 24, 25)]
    vetted_ids_df = (
        spark.range(23).toDF("doc_id").filter("doc_id <> 20") if vetted else None
    )
    kept_by_id = collect_as_dict(
        evaluate_quality(create_df(spark, rows, DOCS_SCHEMA), vetted_ids=vetted_ids_df),
        "doc_id",
        "kept",
    )
    assert [doc_id for doc_id in kept_by_id if not kept_by_id[doc_id]] == [20]


def test_learns_profiles_for_many_languages(spark):
    langs = ["".join(letters) for letters in product("bcdfghjkl", repeat=3)]
    valid_rows = [
        (0, generate_text(n, 90, [f"{lang}a", f"{lang}o"]), lang)
        for lang in langs
        for n in range(3)
    ]
    rows = valid_rows + [(1, generate_text(9, 90), lang) for lang in langs]
    verdicts_df = evaluate_quality(create_df(spark, rows, DOCS_SCHEMA)).filter(
        "profile_lang IS NOT NULL"
    )
    assert collect_rows(verdicts_df, "doc_id", "kept") == {
        (0, True): 3 * 729,
        (1, False): 729,
    }


def test_verdicts_match_reference(spark, sample_dir, sample_labels):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    vetted_doc_ids = {row["doc_id"] for row in sample_labels if row["quality"] == 1}
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"] if doc["doc_id"] % 9 else "de")
        for doc in docs
    ]
    result_df = evaluate_quality(
        create_df(spark, rows, DOCS_SCHEMA), vetted_ids=vetted_ids(spark, sample_dir)
    )
    rows_by_id = collect_by_id(result_df.filter("NOT base_failed"))
    base_passed_rows = [row for row in rows if row[0] in rows_by_id]
    profiles = {
        lang: reference_profile(
            [
                text
                for n, text, doc_lang in base_passed_rows
                if doc_lang == lang and n in vetted_doc_ids
            ]
        )
        for lang in {row[2] for row in base_passed_rows}
    }
    for doc_id, text, lang in base_passed_rows:
        candidate_langs = {
            lang,
            *(name for name in profiles if set(profiles[name][0]) & set(text.split())),
        }
        matching_langs = [
            name for name in candidate_langs if matches_profile(text, *profiles[name])
        ]
        assert rows_by_id[doc_id]["kept"] == bool(matching_langs)
        assert rows_by_id[doc_id]["profile_lang"] in (
            [lang] if lang in matching_langs else matching_langs or [lang]
        )
    assert any(
        rows_by_id[doc_id]["profile_lang"] != lang
        for doc_id, _, lang in base_passed_rows
    )


def test_falls_back_to_base_rules_without_profiles(spark):
    docs_df = create_df(
        spark,
        [
            (1, LOW_QUALITY_TEXTS["shouting"], "en"),
            (2, LOW_QUALITY_TEXTS["short"], "en"),
        ],
        DOCS_SCHEMA,
    )
    assert collect_as_dict(evaluate_quality(docs_df), "doc_id", "kept") == {
        1: True,
        2: False,
    }
    assert evaluate_quality(create_df(spark, [], DOCS_SCHEMA)).count() == 0


def test_query_matches_sql_and_labels_on_sample_documents(
    spark, sample_dir, sample_labels, assert_native
):
    result_df = quality_verdicts(spark, sample_dir)
    assert_native(result_df)
    assert_columns_match_sql(
        result_df, build_statement("base_quality_figures"), sample_dir
    )
    kept_by_id = collect_as_dict(result_df.filter("NOT base_failed"), "doc_id", "kept")
    evaluated_labels = [row for row in sample_labels if row["doc_id"] in kept_by_id]
    label_matches = [
        kept_by_id[row["doc_id"]] == row["quality"] for row in evaluated_labels
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
