"""Tests that the ordinal model recovers known parameters and generalizes to held-out texts."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_junk_columns,
    words,
    write_tables,
)
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.llm import ordinal
from tidegate.llm.quality_model import (
    QualityModel,
    TrainingConfig,
    fit_quality_model,
    grade_documents,
)
from tidegate.llm.queries import document_grades
from tidegate.llm.tables import read_table
from tidegate.llm.words import HASH_BASE, mix64

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_rated_text(seed):
    """Return a synthetic text and its grade: 1 (all caps), 3 (toxic) or 5 (clean)."""
    rng, grade = Random(seed), 1 + 2 * (seed % 3)
    tokens = words(seed, rng.randrange(40, 400))
    if grade == 3:
        tokens[5:5] = rng.sample(["dolt", "oaf", "nitwit", "buffoon", "numbskull"], 2)
    return ("!! ".join(tokens).upper() if grade == 1 else " ".join(tokens)), grade


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, 0, -0.7])
    thresholds = np.array([-1.0, 0.2, 2.0])
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    rows = ordinal.SparseRows(
        np.arange(20_001) * 3, np.tile([0, 1, 2], 20_000), features.ravel()
    )
    fitted_weights, fitted_thresholds = ordinal.fit(
        rows, ranks, 3, sparsity=1, steps=150
    )
    assert fitted_weights == pytest.approx(weights, abs=0.06)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.06)


def reference_features(text):
    """Return a mapping of feature index to value, hashing one word at a time."""

    def hash_token(token):
        char_hashes = (
            xxhash.xxh64_intdigest(character.encode()) for character in token
        )
        total = (
            sum(char_hash * HASH_BASE**n for n, char_hash in enumerate(char_hashes, 2))
            % 2**64
        )
        return int(mix64(np.array([total], np.uint64))[0])

    tokens = re.findall("[a-z0-9]+", text.lower())
    shapes = re.sub(
        "[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text))
    ).split()
    token_hashes = {
        *map(hash_token, tokens),
        *(hash_token(token[:4]) ^ (2**64 - 1) for token in tokens),
    }
    counts = Counter(hash_token(shape[-3:]) >> 45 << 1 | 1 for shape in shapes)
    counts[1] += sum(token == previous for previous, token in pairwise(tokens))
    frequency_features = {
        index: 8 * math.sqrt(count / len(shapes)) for index, count in counts.items()
    }
    return {
        token_hash >> 45 << 1: 1 for token_hash in token_hashes
    } | frequency_features


def test_grades_and_probabilities_match_reference(spark):
    weights = np.random.default_rng(2).normal(0, 0.1, 2**20)
    model = QualityModel(
        weights, thresholds=np.array([-0.5, 0.7]), grades=np.array([1, 3, 4])
    )
    texts = [*(generate_rated_text(seed)[0] for seed in range(20)), "No, no no! 42 x"]
    rows_by_id = collect_by_id(
        grade_documents(create_documents_df(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        score = sum(
            weights[index] * value for index, value in reference_features(text).items()
        )
        p_at_least_3, p_at_least_4 = (
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )
        assert rows_by_id[doc_id][1:3] == pytest.approx(
            (1 + 2 * p_at_least_3 + p_at_least_4, p_at_least_4), abs=1e-6
        )
        assert rows_by_id[doc_id]["kept"] == (p_at_least_4 >= 0.5)


def test_predicts_grades_of_held_out_texts(spark):
    texts, grades = zip(*map(generate_rated_text, range(900)))
    docs_df = create_documents_df(spark, texts)
    model = fit_quality_model(
        docs_df, create_df(spark, list(enumerate(grades))[:600], RATINGS_SCHEMA)
    )
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    strict_rows, lenient_rows = (
        collect_by_id(grade_documents(docs_df, model, min_grade))
        for min_grade in (None, 2)
    )
    held_out_ids = range(600, 900)
    assert (
        np.mean(
            [abs(strict_rows[n]["expected_grade"] - grades[n]) for n in held_out_ids]
        )
        < 0.3
    )
    assert (
        np.mean([strict_rows[n]["kept"] == (grades[n] == 5) for n in held_out_ids])
        > 0.97
    )
    assert (
        np.mean([lenient_rows[n]["kept"] == (grades[n] > 1) for n in held_out_ids])
        > 0.97
    )
    assert all(
        0
        <= strict_rows[n]["tail_probability"]
        <= lenient_rows[n]["tail_probability"]
        <= 1
        for n in strict_rows
    )


@pytest.mark.parametrize(
    "training", [TrainingConfig(sample_size=20), TrainingConfig(max_features=3000)]
)
def test_training_sample_respects_configured_limits(spark, monkeypatch, training):
    fit_inputs = []
    monkeypatch.setattr(
        ordinal, "fit", lambda rows, *_: fit_inputs.append(rows) or (None, None)
    )
    texts, grades = zip(*map(generate_rated_text, range(90)))
    docs_df = create_documents_df(spark, [*enumerate(texts)] * 3)
    fit_quality_model(
        docs_df, create_df(spark, list(enumerate(grades)), RATINGS_SCHEMA), training
    )
    assert 5 < len(fit_inputs[0].bounds) - 1 <= training.sample_size
    assert len(fit_inputs[0].values) <= training.max_features


def test_fits_and_grades_edge_case_rows(spark):
    texts, grades = zip(*map(generate_rated_text, range(60)))
    edge_cases = [
        (60, None),
        (61, " "),
        (62, generate_text(1, 200_000)),
        (None, "no id"),
        (2, texts[2]),
    ]
    docs_df = create_documents_df(
        spark, [*texts, *edge_cases], "grade", "kept", "columns"
    )
    ratings = [
        *enumerate(grades),
        (0, 5),
        (1, None),
        (None, 9),
        (999, 9),
        (60, 5),
        (61, 5),
    ]
    model = fit_quality_model(
        docs_df, with_junk_columns(create_df(spark, ratings, RATINGS_SCHEMA), "text")
    )
    assert model.grades.tolist() == [1, 3, 5]
    rows = grade_documents(docs_df, model).collect()
    assert len(rows) == 65 and all(
        1 <= round(row["expected_grade"], 9) <= 5 for row in rows
    )
    kept_ids = [row["doc_id"] for row in rows if row["kept"]]
    assert kept_ids.count(2) == 2 and not {0, 60, 61} & set(kept_ids)
    assert grade_documents(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(("ratings", "grade"), [([], 0), ([(0, 4)], 4)])
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, ratings, grade):
    docs_df = create_documents_df(spark, [generate_text(1), generate_text(2)])
    model = fit_quality_model(docs_df, create_df(spark, ratings, RATINGS_SCHEMA))
    assert collect_rows(grade_documents(docs_df, model)) == {
        (n, grade, 1.0, True): 1 for n in (0, 1)
    }


def test_predicts_quality_of_held_out_sample_documents(
    spark, sample_dir, sample_labels
):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    ratings_df = labels_df.filter("doc_id % 3 != 0").withColumn(
        "grade", F.col("quality")
    )
    kept_by_id = collect_as_dict(
        grade_documents(docs_df, fit_quality_model(docs_df, ratings_df)),
        "doc_id",
        "kept",
    )
    held_out_labels = [row for row in sample_labels if row["doc_id"] % 3 == 0]
    assert (
        np.mean(
            [kept_by_id[row["doc_id"]] == row["quality"] for row in held_out_labels]
        )
        > 0.95
    )


def test_query_grades_every_sample_document(
    spark, sample_dir, sample_texts, sample_labels
):
    kept_by_id = collect_as_dict(document_grades(spark, sample_dir), "doc_id", "kept")
    assert kept_by_id.keys() == sample_texts.keys()
    clean_ids = [
        row["doc_id"] for row in sample_labels if row["quality"] and not row["toxic"]
    ]
    assert np.mean([kept_by_id[doc_id] for doc_id in clean_ids]) > 0.95


def test_query_rejects_unlabeled_low_quality_and_toxic_documents(spark, tmp_path):
    texts, grades = zip(*map(generate_rated_text, range(900)))
    rows = [(n, text, "en", None, len(text)) for n, text in enumerate(texts)]
    labels = [(n, int(grades[n] > 1), int(grades[n] == 3)) for n in range(600)]
    result_df = document_grades(
        spark, write_tables(tmp_path, documents=rows, labels=labels)
    )
    kept_by_id = collect_as_dict(result_df.filter("doc_id >= 600"), "doc_id", "kept")
    low_quality_pass_rate, toxic_pass_rate, clean_pass_rate = (
        np.mean([kept_by_id[n] for n in kept_by_id if grades[n] == g])
        for g in (1, 3, 5)
    )
    assert max(low_quality_pass_rate, toxic_pass_rate) < 0.05 and clean_pass_rate > 0.95
