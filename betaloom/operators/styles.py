"""Investment styles: k-means clusters of the stocks' mean factor exposures.

Each task reduces its profiles to a small weighted coreset, which makes it cheap to try many initialisations. The best
one is then refined over all profiles until the cluster assignments converge.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, posexplode

from betaloom.errors import ConvergenceError
from betaloom.functions.kmeans import nearest_centre, refine_centres, seed_centres
from betaloom.functions.matrices import (
    squared_distances,
    sum_by_label,
    to_matrix,
    to_vectors,
)
from betaloom.runtime import materialize, create_local_df

SUMMARY_POINTS = 256
SUMMARIES_PER_TASK = 32
NUM_STARTS = 12
MAX_STEPS = 100

# Iteration stops once at most this fraction of the stocks is closer to another cluster's mean than to its own.
CONVERGENCE_THRESHOLD = 0.015

# Profiles within this distance are treated as identical.
MIN_DISTANCE = 1e-6

_ASSIGNMENT_SCHEMA = "symbol string, cluster int, distance double"
_CENTRES_SCHEMA = "cluster int, centre array<double>"


class _ClusterUpdate(NamedTuple):
    """Result of one k-means iteration: the centres used, the new cluster means and the fraction of stocks reassigned."""

    centres: np.ndarray
    means: np.ndarray
    moved_share: float


def cluster_profiles(
    profiles: DataFrame, count: int = 8, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means. Return each symbol's ``cluster`` and ``distance`` to its mean, and each cluster's ``centre``."""
    spark = profiles.sparkSession
    profiles = materialize(profiles)
    coreset = _build_coreset(profiles, seed)
    if not len(coreset):
        return create_local_df(spark, [], _ASSIGNMENT_SCHEMA), create_local_df(
            spark, [], _CENTRES_SCHEMA
        )
    initial_centres = _choose_initial_centres(
        to_matrix(coreset["profile"]), coreset["weight"].to_numpy(), count, seed
    )
    current = _split(profiles, initial_centres, initial_centres)
    for _ in range(MAX_STEPS):
        refined = _split(profiles, current.means, current.centres)
        if refined.moved_share <= CONVERGENCE_THRESHOLD:
            break
        current = refined
    else:
        raise ConvergenceError(
            f"{refined.moved_share:.1%} of the stocks still change style after {MAX_STEPS} steps"
        )
    assignments = profiles.mapInArrow(
        partial(_assign_clusters, current.centres, current.means), _ASSIGNMENT_SCHEMA
    )
    return assignments, create_local_df(
        spark, list(enumerate(current.means)), _CENTRES_SCHEMA
    )


def assign_to_centres(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each new stock to the nearest stored centre."""
    centre_matrix = to_matrix(centres.orderBy("cluster").toArrow()["centre"])
    return profiles.mapInArrow(
        partial(_assign_clusters, centre_matrix, centre_matrix), _ASSIGNMENT_SCHEMA
    )


def _build_coreset(profiles: DataFrame, seed: int) -> pa.Table:
    """Build a weighted coreset of all profiles, tree-reducing partition coresets until they fit in a single task."""
    schema = "profile array<double>, weight double"
    coreset = profiles.selectExpr("profile", "1D AS weight").mapInArrow(
        partial(_build_partition_coreset, seed), schema
    )
    num_partitions = profiles.rdd.getNumPartitions()
    while num_partitions > SUMMARIES_PER_TASK:
        num_partitions = math.ceil(num_partitions / SUMMARIES_PER_TASK)
        coreset = coreset.repartition(num_partitions).mapInArrow(
            partial(_build_partition_coreset, seed), schema
        )
    return coreset.toArrow()


def _build_partition_coreset(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng, coreset = np.random.default_rng(seed), []
    for batch in batches:
        points = np.vstack([to_matrix(part["profile"]) for part in (*coreset, batch)])
        weights = np.concatenate(
            [part["weight"].to_numpy() for part in (*coreset, batch)]
        )
        centres, centre_weights = refine_centres(
            points, weights, seed_centres(points, weights, SUMMARY_POINTS, rng), steps=2
        )
        coreset = [
            pa.record_batch(
                {
                    "profile": to_vectors(centres[centre_weights > 0]),
                    "weight": centre_weights[centre_weights > 0],
                }
            )
        ]
    yield from coreset


def _choose_initial_centres(
    points: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    seeded_centres = [
        seed_centres(points, weights, count, rng) for _ in range(NUM_STARTS)
    ]
    candidates = [
        refine_centres(points, weights, centres, MAX_STEPS)[0]
        for centres in seeded_centres
    ]
    return min(
        candidates,
        key=lambda centres: weights @ squared_distances(points, centres).min(axis=1),
    )


def _split(
    profiles: DataFrame, centres: np.ndarray, earlier: np.ndarray
) -> _ClusterUpdate:
    """Run one k-means iteration over all profiles. Reseed an empty cluster with the stock farthest from its centre."""
    totals = np.zeros((len(centres), centres.shape[1] + 2))
    sums = (
        profiles.select("profile")
        .mapInArrow(
            partial(_compute_cluster_sums, centres, earlier),
            "cluster bigint, sums array<double>",
        )
        .select("cluster", posexplode("sums").alias("element", "total"))
        .groupBy("cluster", "element")
        .sum("total")
    )
    for cluster, element, total in sums.collect():
        totals[cluster, element] = total
    cluster_sizes = totals[:, 0]
    reassigned_counts = totals[:, 1]
    if not cluster_sizes.all():
        assignments = profiles.mapInArrow(
            partial(_assign_clusters, centres, centres), _ASSIGNMENT_SCHEMA
        )
        farthest = profiles.join(
            assignments.orderBy(desc("distance")).limit(1), "symbol"
        ).first()
        if farthest.distance > MIN_DISTANCE:
            reseeded_centres = centres.copy()
            reseeded_centres[cluster_sizes.argmin()] = farthest.profile
            return _split(profiles, reseeded_centres, earlier)
    means = np.divide(
        totals[:, 2:],
        cluster_sizes[:, None],
        out=centres.copy(),
        where=cluster_sizes[:, None] > 0,
    )
    return _ClusterUpdate(centres, means, reassigned_counts.sum() / cluster_sizes.sum())


def _compute_cluster_sums(
    centres: np.ndarray, earlier: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per cluster: its stock count, the count reassigned to it, and the sum of its profiles."""
    for batch in batches:
        points = to_matrix(batch["profile"])
        labels = nearest_centre(points, centres)
        terms = np.column_stack(
            [np.ones(len(points)), labels != nearest_centre(points, earlier), points]
        )
        sums = sum_by_label(terms, labels, len(centres))
        yield pa.record_batch(
            {"cluster": np.arange(len(centres)), "sums": to_vectors(sums)}
        )


def _assign_clusters(
    centres: np.ndarray, means: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = to_matrix(batch["profile"])
        labels = nearest_centre(points, centres)
        distances = np.linalg.norm(points - means[labels], axis=1)
        yield pa.record_batch(
            {
                "symbol": batch["symbol"],
                "cluster": labels.astype(np.int32),
                "distance": distances,
            }
        )
