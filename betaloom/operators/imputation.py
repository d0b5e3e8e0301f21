"""Imputation of missing betas, and its evaluation on a holdout set.

An estimate starts from the baseline, the stock's mean for that factor, and is adjusted by four predictors: the stock's
previous and next known betas, the value predicted from its other factors on that date, and the factor's global mean.
The weights are fitted by least squares on all known cells, using leave-one-out features.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    lit,
    pmod,
    sequence,
    transform,
    unix_date,
    when,
    xxhash64,
)

from betaloom.factors import BETA_LIMIT, FACTOR_COUNT
from betaloom.functions.matrices import to_matrix
from betaloom.operators.covariance import compute_mean_and_scatter

CELL_KEY = ["symbol", "snapshot_date", "factor"]

# Target rows per block of stocks. A stock has at most one row per date, which limits skew.
BLOCK_ROWS = 2000

# Fraction of the mean variance added to each factor's variance to regularize the cross-factor regression.
SHRINKAGE = 0.1

# Deviations from the baseline are clipped to the width of the common scale, so outliers cannot skew nearby estimates.
MAX_DEVIATION = 2 * BETA_LIMIT

# The previous and next betas can each be present or absent, giving four missingness patterns with separate weights.
_NUM_PATTERNS = 4
_NUM_PREDICTORS = 4


class _ImputationFeatures(NamedTuple):
    """Leave-one-out features for each cell of a block, flattened in row-major order.

    ``pulls`` holds the predictors' clipped deviations from the baseline, and ``situation`` the missingness pattern.
    """

    betas: np.ndarray
    baseline: np.ndarray
    pulls: np.ndarray
    situation: np.ndarray


def split_holdout(
    deduplicated_panel: DataFrame, interval: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Return the masked panel and the holdout cells, whose factor plus day number is divisible by ``interval``."""
    epoch_day = unix_date("snapshot_date")
    masked_betas = transform(
        "betas", lambda beta, i: when(pmod(epoch_day + i + 1, lit(interval)) != 0, beta)
    )
    holdout_factors = sequence(
        interval - pmod(epoch_day, lit(interval)), lit(FACTOR_COUNT), lit(interval)
    )
    cells = deduplicated_panel.withColumn("factor", explode(holdout_factors))
    holdout = cells.selectExpr(*CELL_KEY, "betas[factor - 1] AS actual")
    return deduplicated_panel.withColumn("betas", masked_betas), holdout.filter(
        "actual IS NOT NULL"
    )


def impute_missing(deduplicated_panel: DataFrame) -> DataFrame:
    """Return the ``estimate`` and ``baseline`` for each null cell of a panel with one row per symbol and date."""
    means, scatter = compute_mean_and_scatter(deduplicated_panel)
    precision = np.linalg.inv(
        scatter
        + np.eye(FACTOR_COUNT) * (SHRINKAGE * np.trace(scatter) / FACTOR_COUNT + 1)
    )

    block_id = pmod(
        xxhash64("symbol"), lit(math.ceil(deduplicated_panel.count() / BLOCK_ROWS) or 1)
    )
    blocks = deduplicated_panel.select(
        "symbol", "snapshot_date", "betas", block_id.alias("block")
    ).groupBy("block")

    def compute_normal_equations(block: pa.Table) -> pa.Table:
        features = _build_features(_sort_by_symbol_and_date(block), means, precision)
        terms = np.column_stack(
            [
                features.pulls,
                np.clip(
                    features.betas - features.baseline, -MAX_DEVIATION, MAX_DEVIATION
                ),
            ]
        )
        terms_by_pattern = (
            terms[(features.situation == pattern) & ~np.isnan(features.betas)]
            for pattern in range(_NUM_PATTERNS)
        )
        gram_entries = np.array(
            [observed.T @ observed for observed in terms_by_pattern]
        ).ravel()
        return pa.table(
            {"element": np.arange(len(gram_entries)), "total": gram_entries}
        )

    gram = np.zeros((_NUM_PATTERNS, _NUM_PREDICTORS + 1, _NUM_PREDICTORS + 1))
    partial_sums = blocks.applyInArrow(
        compute_normal_equations, "element bigint, total double"
    )
    for element, total in partial_sums.groupBy("element").sum("total").collect():
        gram.flat[element] = total
    weights = np.linalg.solve(
        gram[:, :_NUM_PREDICTORS, :_NUM_PREDICTORS] + np.eye(_NUM_PREDICTORS),
        gram[:, :_NUM_PREDICTORS, _NUM_PREDICTORS:],
    )[..., 0]

    def impute_block(block: pa.Table) -> pa.Table:
        block = _sort_by_symbol_and_date(block)
        features = _build_features(block, means, precision)
        missing_idx = np.flatnonzero(np.isnan(features.betas))
        adjustments = np.einsum(
            "ij,ij->i",
            features.pulls[missing_idx],
            weights[features.situation[missing_idx]],
        )
        return pa.table(
            {
                "symbol": block["symbol"].take(missing_idx // FACTOR_COUNT),
                "snapshot_date": block["snapshot_date"].take(
                    missing_idx // FACTOR_COUNT
                ),
                "factor": (missing_idx % FACTOR_COUNT + 1).astype(np.int32),
                "estimate": features.baseline[missing_idx] + adjustments,
                "baseline": features.baseline[missing_idx],
            }
        )

    schema = "symbol string, snapshot_date date, factor int, estimate double, baseline double"
    return blocks.applyInArrow(impute_block, schema)


def compute_holdout_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared errors of the estimates and the baseline on the holdout cells."""
    return predictions.selectExpr(
        "count(actual) AS withheld_cells",
        "sqrt(avg(power(estimate - actual, 2))) AS model_error",
        "sqrt(avg(power(baseline - actual, 2))) AS baseline_error",
    )


def _sort_by_symbol_and_date(block: pa.Table) -> pa.Table:
    return block.sort_by([("symbol", "ascending"), ("snapshot_date", "ascending")])


def _build_features(
    block: pa.Table, means: np.ndarray, precision: np.ndarray
) -> _ImputationFeatures:
    betas = to_matrix(block["betas"])
    is_known = ~np.isnan(betas)
    values = np.nan_to_num(betas)
    symbol_ids = block["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    symbol_starts = np.flatnonzero(np.diff(symbol_ids, prepend=-1))

    other_count = (
        np.add.reduceat(is_known, symbol_starts, dtype=np.int64)[symbol_ids] - is_known
    )
    other_sum = np.add.reduceat(values, symbol_starts)[symbol_ids] - values
    baseline = np.where(other_count > 0, other_sum / np.maximum(other_count, 1), means)

    prev_betas = _get_previous_known_betas(betas, symbol_ids)
    next_betas = _get_previous_known_betas(betas[::-1], symbol_ids[::-1])[::-1]
    cross_factor_betas = means + _predict_from_other_factors(
        is_known * (values - means), precision
    )
    deviations = np.column_stack(
        [
            (predictor - baseline).ravel()
            for predictor in (prev_betas, next_betas, cross_factor_betas, means)
        ]
    )
    patterns = 2 * np.isnan(prev_betas) + np.isnan(next_betas)
    return _ImputationFeatures(
        betas.ravel(),
        baseline.ravel(),
        np.nan_to_num(deviations.clip(-MAX_DEVIATION, MAX_DEVIATION)),
        patterns.ravel(),
    )


def _predict_from_other_factors(
    deviations: np.ndarray, precision: np.ndarray
) -> np.ndarray:
    """Predict each deviation from the others in its row, using a regression fitted without that row.

    Including the row would leak the target: known cells would look easier to predict than missing ones, and this
    predictor would be overweighted. The Sherman-Morrison formula removes the row from the precision matrix.
    """
    solved = deviations @ precision
    leverage = np.einsum("ij,ij->i", solved, deviations)[:, None]
    return deviations - solved / (np.diag(precision) * (1 - leverage) + solved**2)


def _get_previous_known_betas(betas: np.ndarray, symbol_ids: np.ndarray) -> np.ndarray:
    """Return each cell's last known beta from an earlier row of the same stock, or NaN if there is none."""
    source_rows = np.full(betas.shape, -1)
    source_rows[1:] = np.maximum.accumulate(
        np.where(np.isnan(betas), -1, np.arange(len(betas))[:, None]), axis=0
    )[:-1]
    is_same_symbol = (source_rows >= 0) & (
        symbol_ids[source_rows] == symbol_ids[:, None]
    )
    return np.where(
        is_same_symbol, np.take_along_axis(betas, source_rows, axis=0), np.nan
    )
