"""Test models for holdout accuracy, data leakage and agreement with reference fits."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import expr

from deskledger.models.agent_clusters import cluster_agents
from deskledger.models.forecast import forecast_daily_volume
from deskledger.models.predictions import predict_satisfaction, predict_work_minutes
from deskledger.sources.parquet_tables import ParquetTables
from tests import by_hand
from tests.helpers import assert_same_rows, read_parquet_records, collect_tuples

CUTOFF = datetime(2024, 11, 1)
IS_LATE = "interaction_start > '2024-11-02'"
CALL_SCHEMA = (
    "contact_center_id string, category_id string, call_duration_minutes bigint"
)


def interactions(data_dir):
    rows = read_parquet_records(data_dir, "interactions")
    for row in rows:
        start, resolution = map(
            by_hand.instant,
            (row["interaction_start"], row["agent_resolution_timestamp"]),
        )
        row["start"] = by_hand.eastern(row["interaction_start"])
        row["work"] = (
            (resolution - start) / timedelta(minutes=1) if start and resolution else 0
        )
        row["rating"] = by_hand.number(row["satisfaction_rating"])
        row["label"] = (
            row["rating"] if row["rating"] and 1 <= row["rating"] <= 5 else None
        )
    return rows


@pytest.fixture
def snapshot(spark, sample_dir):
    return ParquetTables(spark, sample_dir).snapshot("interactions")


def fit_by_alternating_means(calls):
    """Compute a least-squares fit by alternating center and category mean updates for a fixed number of iterations."""
    if not calls:
        return []
    centers, categories, minutes = (np.array(column) for column in zip(*calls))
    (center_ids, center_idx), category_idx = (
        np.unique(centers, return_inverse=True),
        np.unique(categories, return_inverse=True)[1],
    )
    center_effects = raw_means = np.bincount(center_idx, minutes) / np.bincount(
        center_idx
    )
    for _ in range(5000):
        category_effects = np.bincount(
            category_idx, minutes - center_effects[center_idx]
        ) / np.bincount(category_idx)
        center_effects = np.bincount(
            center_idx, minutes - category_effects[category_idx]
        ) / np.bincount(center_idx)
    approx = partial(pytest.approx, rel=1e-8)
    return list(
        zip(
            center_ids.tolist(),
            np.bincount(center_idx),
            map(approx, raw_means),
            map(approx, center_effects),
        )
    )


def test_satisfaction_model_beats_mean_baseline_without_label_leakage(
    sample_dir, snapshot
):
    labeled_rows = [
        row for row in interactions(sample_dir) if row["label"] and row["start"]
    ]
    mean = np.mean([row["label"] for row in labeled_rows if row["start"] < CUTOFF])
    result = predict_satisfaction(snapshot, CUTOFF.date())
    label, predicted = np.array(
        collect_tuples(result.filter("label IS NOT NULL").select("label", "predicted"))
    ).T
    assert np.linalg.norm(label - predicted) < 0.8 * np.linalg.norm(label - mean)

    relabeled_df = snapshot.withColumn(
        "satisfaction_rating", expr(f"IF({IS_LATE}, '1', satisfaction_rating)")
    )
    assert_same_rows(
        predict_satisfaction(relabeled_df, CUTOFF.date()).drop("label"),
        result.drop("label"),
    )


def test_work_minutes_model_beats_median_baseline(sample_dir, snapshot):
    median = np.median(
        [
            row["work"]
            for row in interactions(sample_dir)
            if row["work"] > 0 and row["start"] < CUTOFF
        ]
    )
    actual, predicted = np.array(
        collect_tuples(
            predict_work_minutes(snapshot, CUTOFF.date()).drop("interaction_id")
        )
    ).T
    assert np.abs(actual - predicted).mean() < 0.7 * np.abs(actual - median).mean()


@pytest.mark.parametrize("predict", [predict_satisfaction, predict_work_minutes])
def test_predictions_are_null_without_training_data(snapshot, predict):
    assert collect_tuples(
        predict(snapshot, date(1900, 1, 1)).select("predicted").distinct()
    ) == [(None,)]


def daily_counts(data_dir):
    rows = [
        row
        for row in interactions(data_dir)
        if row["start"] and row["contact_center_id"] is not None
    ]
    return Counter((row["contact_center_id"], row["start"].date()) for row in rows)


@pytest.mark.parametrize(
    "first_day", [date(2024, 6, 1), date(2024, 10, 1), date(2025, 1, 1)]
)
def test_forecast_beats_weekday_mean_baseline_without_data_leakage(
    sample_dir, snapshot, first_day
):
    counts = daily_counts(sample_dir)
    last_day = first_day + timedelta(days=30)
    lookback_dates = [first_day - timedelta(days=lag) for lag in range(1, 57)]
    result = collect_tuples(forecast_daily_volume(snapshot, first_day, last_day))
    baseline = [
        sum(
            counts[row[0], day]
            for day in lookback_dates
            if day.weekday() == row[1].weekday()
        )
        / 8
        for row in result
    ]
    actual, forecast = np.array([row[2:] for row in result]).T
    assert np.linalg.norm(actual - forecast) < np.linalg.norm(actual - baseline)

    history_df = snapshot.filter(
        f"interaction_start < '{first_day + timedelta(days=2)}'"
    )
    history_forecast_df = forecast_daily_volume(history_df, first_day, last_day).drop(
        "actual"
    )
    assert_same_rows(
        history_forecast_df,
        [(center, day, estimate) for center, day, _, estimate in result],
    )


def test_clusters_are_compact_and_agents_are_assigned_to_nearest_centroid(snapshot):
    result = np.array(collect_tuples(cluster_agents(snapshot)))
    features = (result[:, 1:4] - result[:, 1:4].mean(axis=0)) / result[:, 1:4].std(
        axis=0
    )
    labels = result[:, 4]
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.array(
        [
            ((features - features[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.97
    assert (
        np.choose(labels.astype(int), squared_distances).sum()
        <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize("agents", [1, 2])
def test_clustering_handles_fewer_agents_than_clusters(snapshot, agents):
    result = cluster_agents(
        snapshot.withColumn("agent_id", expr(f"agent_id % {agents}"))
    )
    assert sorted(collect_tuples(result.select("cluster"))) == [
        (cluster,) for cluster in range(agents)
    ]
