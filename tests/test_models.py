"""Tests for model accuracy on held-out data and handling of insufficient data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.site import EPOCH, Site, subscriber_payload
from tests.support.spark import create_df, collect_as_dict
from tests.support.sql import sql_rows
from tidegate import schemas
from tidegate.models import next_usage, queries
from tidegate.models.legacy_suggestions import suggest_entries
from tidegate.models.trend_clusters import cluster_trends
from tidegate.operators.queries import load_protected_items
from tidegate.sources.tables import Tables
from tidegate.sql_statements import build_statement

DAYS = [date(2026, 1, 7) + timedelta(weeks=week) for week in range(3)]


def area_under_curve(labels, scores):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def to_pandas_by_item(df):
    return df.toArrow().to_pandas().set_index("qid", verify_integrity=True).sort_index()


def overwrite_latest_usage(spark, tables_dir):
    snapshots_df = Tables(spark, tables_dir).usage_snapshots
    is_latest = (
        F.col("snapshot_date") == snapshots_df.select(F.max("snapshot_date")).first()[0]
    )
    return snapshots_df.withColumn(
        "usage_count", F.when(is_latest, 7).otherwise(F.col("usage_count"))
    )


def test_predicts_threshold_crossings_without_holdout_leakage(spark, sample_dir):
    predictions = to_pandas_by_item(
        queries.predict_threshold_crossing(spark, sample_dir)
    )
    assert predictions.probability.between(0, 1).all()
    assert area_under_curve(predictions.reached, predictions.probability) >= 0.7
    assert (
        (predictions.probability - predictions.reached) ** 2
    ).mean() < predictions.reached.var(ddof=0)

    masked_predictions = to_pandas_by_item(
        next_usage.predict_crossings(overwrite_latest_usage(spark, sample_dir))
    )
    assert not masked_predictions.reached.any()
    np.testing.assert_allclose(
        masked_predictions.probability, predictions.probability, atol=1e-9
    )


def test_forecasts_beat_last_value_baseline_without_holdout_leakage(spark, sample_dir):
    forecasts = to_pandas_by_item(queries.forecast_item_usage(spark, sample_dir))
    labeled = forecasts.dropna()

    def mean_squared_log_error(predicted):
        return ((np.log1p(predicted) - np.log1p(labeled.actual_usage)) ** 2).mean()

    assert mean_squared_log_error(labeled.forecast) <= 0.95 * mean_squared_log_error(
        labeled.last_usage
    )
    assert 0.7 <= labeled.actual_usage.between(labeled.low, labeled.high).mean() <= 0.9

    masked_forecasts = to_pandas_by_item(
        next_usage.forecast_usage(overwrite_latest_usage(spark, sample_dir))
    )
    columns = ["forecast", "low", "high"]
    np.testing.assert_allclose(masked_forecasts[columns], forecasts[columns], rtol=1e-9)


def test_predictions_cover_previous_snapshot_on_messy_data(spark, messy_dir):
    usage_by_date = defaultdict(dict)
    for day, qid, usage in sql_rows(build_statement("usage_by_date"), messy_dir):
        usage_by_date[day][qid] = usage
    previous, latest = (usage_by_date[day] for day in sorted(usage_by_date)[-2:])

    forecasts = queries.forecast_item_usage(spark, messy_dir).collect()
    assert sorted(row[:3] for row in forecasts) == sorted(
        (qid, usage, latest.get(qid)) for qid, usage in previous.items()
    )
    assert all(
        0 <= row.low <= row.forecast <= row.high < float("inf") for row in forecasts
    )

    crossings = queries.predict_threshold_crossing(spark, messy_dir).collect()
    assert sorted(row[:3] for row in crossings) == sorted(
        (qid, usage, latest.get(qid, 0) >= 500)
        for qid, usage in previous.items()
        if usage < 500
    )
    assert all(0 <= row.probability <= 1 for row in crossings)


@pytest.mark.parametrize("lists", [0, 1, 2, 3])
def test_models_handle_short_history(spark, lists):
    rows = [(day, "Q1", 100 + 10 * week) for week, day in enumerate(DAYS[:lists])]
    snapshots_df = create_df(spark, rows, schemas.USAGE_SNAPSHOTS)
    expected_count = int(lists >= 2)
    forecasts = next_usage.forecast_usage(snapshots_df).collect()
    assert [90 < row.forecast < 130 for row in forecasts] == [True] * expected_count
    assert next_usage.predict_crossings(snapshots_df).dropna().count() == expected_count
    assert [row.distance for row in cluster_trends(snapshots_df).collect()] == [
        0
    ] * expected_count


def test_forecasts_next_snapshot_when_holdout_is_disabled(spark):
    snapshots_df = create_df(
        spark, [(day, "Q1", 100) for day in DAYS], schemas.USAGE_SNAPSHOTS
    )
    forecast = next_usage.forecast_usage(snapshots_df, hold_out_latest=False).first()
    assert (forecast.actual_usage, forecast.forecast) == (None, pytest.approx(100))


def reference_shapes(tables_dir, qids):
    days = sorted(
        row[0] for row in sql_rows(build_statement("usage_calendar"), tables_dir)
    )
    log_usage = defaultdict(lambda: np.full(len(days), np.nan))
    for day, qid, usage in sql_rows(build_statement("usage_by_date"), tables_dir):
        if usage > 0:
            log_usage[qid][days.index(day)] = np.log1p(usage)
    assert set(qids) == {
        qid for qid, row in log_usage.items() if np.isfinite(row).sum() >= 2
    }
    matrix = np.array([log_usage[qid] for qid in qids])
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def distances_to_centroids(assignments, shapes):
    centroids = np.array(
        [
            shapes[assignments.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(6)
        ]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.cluster_id]
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-6)
    return distances


def test_clusters_explain_sufficient_variance(spark, sample_dir):
    assignments = to_pandas_by_item(queries.cluster_usage_trends(spark, sample_dir))
    shapes = reference_shapes(sample_dir, assignments.index)
    assert set(assignments.cluster_id) == set(range(6))
    assert (
        distances_to_centroids(assignments, shapes).argmin(axis=1)
        == assignments.cluster_id
    ).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.55 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_cluster_distances_match_reference_on_messy_data(spark, messy_dir):
    assignments = to_pandas_by_item(queries.cluster_usage_trends(spark, messy_dir))
    distances_to_centroids(assignments, reference_shapes(messy_dir, assignments.index))


def test_identifies_legacy_entries_without_label_leakage(spark, sample_dir):
    suggestions = to_pandas_by_item(queries.suggest_legacy_entries(spark, sample_dir))
    assert area_under_curve(suggestions.listed, suggestions.probability) >= 0.8

    tables = Tables(spark, sample_dir)
    qid = suggestions.index[0]
    flipped_df = load_protected_items(tables).withColumn(
        "managed", F.col("managed") != (F.col("qid") == qid)
    )
    flipped_suggestions = to_pandas_by_item(
        suggest_entries(flipped_df, tables.audit_log, tables.usage_snapshots)
    )
    assert flipped_suggestions.listed[qid] != suggestions.listed[qid]
    assert flipped_suggestions.probability[qid] == pytest.approx(
        suggestions.probability[qid], abs=1e-9
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_every_manual_protection_gets_a_probability(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    protected_rows = sql_rows(build_statement("latest_protection"), tables_dir)
    suggestions = queries.suggest_legacy_entries(spark, tables_dir).collect()
    expected = [
        (qid, managed)
        for qid, _, _, username, managed in protected_rows
        if username != "policy_bot"
    ]
    assert sorted(row[:2] for row in suggestions) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in suggestions)


def test_flags_only_usage_spikes_on_few_sites(spark, tmp_path):
    usage_history = {
        1: [100, 110, 105],
        2: [400, 450, 480],
        3: [100, 110],
        4: [],
        5: [100],
        6: [600],
    }
    site = Site()
    for item_id, counts in usage_history.items():
        flags = "no_sites" if item_id in (3, 5) else ""
        site.item(item_id, 520 if item_id == 2 else 2000, flags=flags)
        site.usage_snapshots += [
            (day, f"Q{item_id}", count) for day, count in zip(DAYS, counts)
        ]
    site.subscriber_responses.append(
        (3, "Q3", EPOCH, subscriber_payload("Q3", "abcdef"))
    )
    result_df = queries.flag_inflated_usage(spark, site.write(tmp_path))
    assert collect_as_dict(
        result_df, "qid", F.struct("sudden_jump", "narrow_base", "flagged")
    ) == {
        "Q1": (True, True, True),
        "Q2": (False, True, False),
        "Q3": (True, False, False),
        "Q4": (True, True, True),
        "Q5": (True, False, False),
        "Q6": (False, True, False),
    }
