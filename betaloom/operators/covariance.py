"""Factor covariance across all stocks and weeks: correlations, principal components and clustering.

The moments are computed in a single pass over the panel. Each task reduces its partition to pairwise factor moments
with a few matrix products, and Spark merges the partial results. Only the factor-by-factor matrix is collected to
the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lit, try_divide

from betaloom.factors import FACTOR_COUNT
from betaloom.functions.matrices import to_matrix
from betaloom.functions.numbers import TOLERANCE, correlation, sample_std
from betaloom.runtime import create_local_df

FACTOR_PAIR = ["factor_a", "factor_b"]

_MOMENTS_SCHEMA = (
    "factor_a int, factor_b int, observations bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)


@dataclass(frozen=True)
class _Moments:
    """Pairwise moments. Element (a, b) of each matrix describes factor a over the rows where a and b are non-null."""

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, betas: np.ndarray) -> "_Moments":
        is_valid = ~np.isnan(betas)
        mask = is_valid.astype(np.float64)
        # Shifting each factor by one of its own values keeps the sums small and makes a constant factor exactly zero.
        shift = np.nan_to_num(betas[is_valid.argmax(axis=0), np.arange(betas.shape[1])])
        shifted = np.where(is_valid, betas - shift, 0)
        counts = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = (shifted * shifted).T @ mask
        means = sums / np.maximum(counts, 1)
        moments = cls(
            counts,
            means + shift[:, None],
            raw_squares - sums * means,
            shifted.T @ shifted - sums * means.T,
        )
        # Recompute pairs affected by catastrophic cancellation, which occurs when a factor is nearly constant over
        # the pair's rows but varies elsewhere.
        for a, b in np.argwhere(moments.squares < 1e-5 * raw_squares):
            pair_betas = betas[:, [a, b]][is_valid[:, a] & is_valid[:, b]]
            moments.means[a, b] = (
                pair_betas[0, 0] + (pair_betas[:, 0] - pair_betas[0, 0]).mean()
            )
            deviations = pair_betas[:, 0] - moments.means[a, b]
            moments.squares[a, b] = deviations @ deviations
            moments.products[a, b] = moments.products[b, a] = deviations @ (
                pair_betas[:, 1] - pair_betas[:, 1].mean()
            )
        return moments

    def merged(self, other: "_Moments") -> "_Moments":
        counts = self.counts + other.counts
        delta = other.means - self.means
        other_weight = other.counts / np.maximum(counts, 1)
        return _Moments(
            counts,
            self.means + delta * other_weight,
            self.squares + other.squares + delta * delta * self.counts * other_weight,
            self.products
            + other.products
            + delta * delta.T * self.counts * other_weight,
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    zero_moments = _Moments(*np.zeros((4, FACTOR_COUNT, FACTOR_COUNT)))
    total = reduce(
        _Moments.merged,
        (_Moments.of(to_matrix(batch["betas"])) for batch in batches),
        zero_moments,
    )
    a, b = np.triu_indices(FACTOR_COUNT)
    yield pa.record_batch(
        {
            "factor_a": (a + 1).astype(np.int32),
            "factor_b": (b + 1).astype(np.int32),
            "observations": total.counts[a, b].astype(np.int64),
            "mean_a": total.means[a, b],
            "mean_b": total.means[b, a],
            "squares_a": total.squares[a, b],
            "squares_b": total.squares[b, a],
            "products": total.products[a, b],
        }
    ).filter(total.counts[a, b] > 0)


def compute_pairwise_moments(panel: DataFrame) -> DataFrame:
    """Compute means and centred sums of squares and cross-products for each pair with factor_a <= factor_b.

    Each pair uses only the rows where both factors are non-null.
    """
    window = Window.partitionBy(*FACTOR_PAIR)
    count = F.sum("observations")
    pooled_means = {
        f"centre_{side}": F.sum(expr(f"observations * mean_{side}")).over(window)
        / count.over(window)
        for side in "ab"
    }
    return (
        panel.select("betas")
        .mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
        .withColumns(pooled_means)
        .selectExpr("*", "mean_a - centre_a AS gap_a", "mean_b - centre_b AS gap_b")
        .groupBy(*FACTOR_PAIR)
        .agg(
            count.alias("observations"),
            first("centre_a").alias("mean_a"),
            first("centre_b").alias("mean_b"),
            expr("sum(squares_a + observations * gap_a * gap_a) AS squares_a"),
            expr("sum(squares_b + observations * gap_b * gap_b) AS squares_b"),
            expr("sum(products + observations * gap_a * gap_b) AS products"),
        )
    )


def compute_factor_correlations(panel: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each factor pair using pairwise-complete observations."""
    count = col("observations")
    all_pairs = (
        panel.sparkSession.range(1, FACTOR_COUNT, numPartitions=1)
        .selectExpr("int(id) AS factor_a")
        .selectExpr("*", f"explode(sequence(factor_a + 1, {FACTOR_COUNT})) AS factor_b")
    )
    std_a, std_b = (
        sample_std(col(squares_col), count)
        for squares_col in ("squares_a", "squares_b")
    )
    return all_pairs.join(compute_pairwise_moments(panel), FACTOR_PAIR, "left").select(
        *FACTOR_PAIR,
        coalesce(count, lit(0)).alias("observations"),
        correlation(try_divide("products", count - 1), std_a, std_b).alias(
            "correlation"
        ),
    )


def compute_mean_and_scatter(panel: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the factor means and the scatter matrix, using mean imputation for missing betas."""
    moments = compute_pairwise_moments(panel).toArrow()
    a, b, counts, mean_a, mean_b, products = (
        moments[name].to_numpy()
        for name in (*FACTOR_PAIR, "observations", "mean_a", "mean_b", "products")
    )
    a, b = a - 1, b - 1
    means = np.zeros(FACTOR_COUNT)
    scatter = np.zeros((FACTOR_COUNT, FACTOR_COUNT))
    means[a[a == b]] = mean_a[a == b]
    scatter[a, b] = scatter[b, a] = products + counts * (mean_a - means[a]) * (
        mean_b - means[b]
    )
    return means, scatter


def compute_principal_components(
    panel: DataFrame, component_count: int = 5
) -> DataFrame:
    """Return the leading eigenvectors of the factor covariance matrix, or no rows if the betas have no variance."""
    means, scatter = compute_mean_and_scatter(panel)
    covariance = scatter / max(panel.count() - 1, 1)
    rows = []
    # Variance below this threshold is just floating-point error from summing identical values.
    if np.any(np.diag(covariance) > (1e-14 * means) ** 2):
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component in range(1, component_count + 1):
            variance, loadings = (
                max(eigenvalues[-component], 0.0),
                eigenvectors[:, -component],
            )
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            share = variance / np.trace(covariance)
            rows += [
                (component, factor, loading, variance, share)
                for factor, loading in enumerate(loadings, start=1)
            ]
    schema = "component int, factor int, loading double, variance double, explained_share double"
    return create_local_df(panel.sparkSession, rows, schema)


def cluster_factors(correlations: DataFrame, cluster_count: int = 16) -> DataFrame:
    """Cluster the factors by average linkage, using one minus the absolute correlation as the distance."""
    distances = np.ones((FACTOR_COUNT, FACTOR_COUNT))
    for a, b, value in (
        correlations.filter("correlation IS NOT NULL")
        .select(*FACTOR_PAIR, "correlation")
        .collect()
    ):
        distances[a - 1, b - 1] = distances[b - 1, a - 1] = 1 - abs(value)

    labels = np.arange(FACTOR_COUNT)
    while len(clusters := np.unique(labels)) > cluster_count:
        membership = labels == clusters[:, None]
        member_weights = membership / membership.sum(axis=1, keepdims=True)
        cluster_distances = member_weights @ distances @ member_weights.T
        cluster_distances[np.tril_indices(len(clusters))] = np.inf
        lower_label, higher_label = clusters[
            np.argwhere(cluster_distances <= cluster_distances.min() + TOLERANCE)[0]
        ]
        labels[labels == higher_label] = lower_label

    rows = [
        (factor + 1, int(label) + 1, int((labels == label).sum()))
        for factor, label in enumerate(labels)
    ]
    return create_local_df(
        correlations.sparkSession, rows, "factor int, group_label int, group_size int"
    )
