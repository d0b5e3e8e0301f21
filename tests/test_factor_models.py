"""Tests that validate model outputs against brute-force results or holdout data."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from betaloom.errors import ConvergenceError
from betaloom.operators import styles
from betaloom.operators.imputation import impute_missing, split_holdout
from betaloom.operators.panel import get_latest_rows
from betaloom.runtime import materialize, create_local_df
from betaloom.sources.tables import InputTables
from tests.comparison import assert_same_rows, read_stored_betas


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def reference_profiles(data_dir: str) -> pd.DataFrame:
    keys, betas = read_stored_betas(data_dir)
    return pd.DataFrame(betas).groupby(keys.symbol).mean().fillna(0)


def make_synthetic_profiles(spark, points: np.ndarray):
    profiles = pd.DataFrame(points, index=[f"S{i:05}" for i in range(len(points))])
    return profiles, create_local_df(
        spark, list(zip(profiles.index, points)), "symbol string, profile array<double>"
    )


def assert_neighbor_recall(
    actual, profiles: pd.DataFrame, min_recall: float = 0.9
) -> None:
    actual = actual.toArrow().to_pandas().sort_values(["symbol", "place"])
    k = min(10, len(profiles) - 1)
    assert list(actual.place) == list(range(1, k + 1)) * len(profiles)
    assert (actual.symbol != actual.neighbor).all() and not actual.duplicated(
        ["symbol", "neighbor"]
    ).any()
    assert actual.equals(actual.sort_values(["symbol", "distance", "neighbor"]))
    offsets = (
        profiles.loc[actual.symbol].to_numpy()
        - profiles.loc[actual.neighbor].to_numpy()
    )
    true_distances = np.linalg.norm(offsets, axis=1)
    np.testing.assert_allclose(actual.distance, true_distances, atol=1e-9)
    points = profiles.to_numpy()
    kth_distances = pd.Series(
        [np.sort(np.linalg.norm(points - point, axis=1))[k] for point in points],
        profiles.index,
    )
    assert (
        true_distances <= kth_distances[actual.symbol].to_numpy() + 1e-9
    ).mean() >= min_recall


def compute_cluster_inertia(
    assignments, profiles: pd.DataFrame, cluster_count: int
) -> float:
    actual = assignments.toArrow().to_pandas().set_index("symbol").loc[profiles.index]
    centroids = profiles.groupby(actual.cluster).mean()
    assert list(centroids.index) == list(range(cluster_count))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster], atol=1e-6
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-6).mean() >= 0.98
    return (actual.distance**2).sum()


def test_clustering_recovers_imbalanced_synthetic_clusters(spark, monkeypatch):
    monkeypatch.setattr(styles, "SUMMARIES_PER_TASK", 2)
    rng = np.random.default_rng(1)
    labels = np.repeat(np.arange(8), [3000, 1000, 300, 100, 30, 10, 1, 1])
    centroids = (
        rng.normal(size=(8, 88)) * np.array([5, 5, 5, 5, 10, 20, 1e3, 1e6])[:, None]
    )
    noise = rng.normal(size=(len(labels), 88))
    profiles, df = make_synthetic_profiles(spark, centroids[labels] + noise)
    assert (
        compute_cluster_inertia(styles.cluster_profiles(df)[0], profiles, 8)
        <= 1.05 * (noise**2).sum()
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(styles, "MAX_STEPS", 1)
    _, df = make_synthetic_profiles(
        spark, np.random.default_rng(3).normal(size=(3000, 88))
    )
    with pytest.raises(ConvergenceError):
        styles.cluster_profiles(df.coalesce(1))


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    profiles, df = make_synthetic_profiles(
        spark, np.tile(np.random.default_rng(2).normal(size=(3, 88)), (37, 1))
    )
    assert compute_cluster_inertia(
        styles.cluster_profiles(df)[0], profiles, 3
    ) == pytest.approx(0, abs=1e-12)


def test_holdout_values_do_not_leak_into_imputation(spark, odd_dir):
    deduped_df = materialize(
        get_latest_rows(
            InputTables(spark, odd_dir).panel(), ["symbol", "snapshot_date"]
        )
    )
    perturbed = expr(
        "transform(betas, (beta, i) -> if((unix_date(snapshot_date) + i + 1) % 20 = 0, beta + 9F, beta))"
    )
    baseline, actual = (
        impute_missing(split_holdout(df)[0])
        for df in (deduped_df, deduped_df.withColumn("betas", perturbed))
    )
    assert_same_rows(baseline, actual)
