"""Factor drift between consecutive panel dates: distribution shift and rank correlation."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from betaloom.factors import FACTOR_COUNT
from betaloom.functions.matrices import to_matrix
from betaloom.operators.distribution import running_counts
from betaloom.operators.pairing import PAIR_KEY
from betaloom.runtime import (
    collect_distinct_values,
    materialize,
    create_local_df,
    get_partition_count_for_cells,
)
from betaloom.task_files import group_consecutive_rows

# Maximum combined row count of two dates for which a factor's betas are compared in a single task.
MAX_COMPARED_ROWS = 2_000_000

_KEYS = ["snapshot_date", "factor"]
_SIDES = ("now", "before")
_EXPLODE_FACTORS_EXPR = f"explode(sequence(1, {FACTOR_COUNT})) AS factor"
_METRICS_SCHEMA = "observations bigint, distribution_gap double, common_symbols bigint, rank_correlation double"
_COUNT_COLUMNS = ["observations", "common_symbols"]
_RANK_TEMPLATE = "if({count} > 0, {count}_up_to - ({count} + {count}_total) / 2, NULL)"


def _compute_cdf_gaps_and_ranks(cells: DataFrame) -> DataFrame:
    """Compute the empirical CDF difference and the ranks at each distinct beta of two consecutive dates.

    Ranks cover only stocks with a beta on both dates. They are averaged over ties and centred on zero.
    """
    sides = cells.selectExpr(
        "*",
        "isnotnull(now + before) AS common",
        "posexplode(array(now, before)) AS (side, beta)",
    )
    conditions = {side: col("side") == position for position, side in enumerate(_SIDES)}
    conditions |= {
        f"common_{side}": is_side & col("common")
        for side, is_side in conditions.items()
    }
    value_counts = sides.filter("beta IS NOT NULL").groupBy(*_KEYS, "beta")
    value_counts = value_counts.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return running_counts(value_counts, _KEYS, list(conditions)).selectExpr(
        *_KEYS,
        "beta",
        "now AS observations",
        "abs(try_divide(now_up_to, now_total) - try_divide(before_up_to, before_total)) AS gap",
        *(
            _RANK_TEMPLATE.format(count=f"common_{side}") + f" AS {side}_rank"
            for side in _SIDES
        ),
    )


def _compute_drift_in_bands(paired_betas: DataFrame) -> DataFrame:
    """Compute drift for large snapshots by aggregating equal betas, then ranking them in bands of bounded size."""
    cells = paired_betas.selectExpr("*", _EXPLODE_FACTORS_EXPR)
    cells = cells.selectExpr(
        *_KEYS, *(f"get({side}, factor - 1) AS {side}" for side in _SIDES)
    )
    cdf_steps = materialize(_compute_cdf_gaps_and_ranks(cells))
    ranked = cells
    for side in _SIDES:
        ranks = cdf_steps.filter(f"{side}_rank IS NOT NULL").selectExpr(
            *_KEYS, f"beta AS {side}", f"{side}_rank"
        )
        ranked = ranked.join(ranks.hint("merge"), [*_KEYS, side])
    denom = " * ".join(f"sqrt(sum({side}_rank * {side}_rank))" for side in _SIDES)
    rank_correlations = ranked.groupBy(*_KEYS).agg(
        count("*").alias("common_symbols"),
        expr(f"try_divide(sum(now_rank * before_rank), {denom}) AS rank_correlation"),
    )
    ks_statistics = cdf_steps.groupBy(*_KEYS).agg(
        F.sum("observations").alias("observations"),
        F.max("gap").alias("distribution_gap"),
    )
    return ks_statistics.join(rank_correlations, _KEYS, "left")


def _pack_by_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transpose each same-date batch of beta vectors to one row per factor, packed as bytes with NaN for null."""

    def pack_columns(vectors: pa.Array) -> list[bytes]:
        matrix = np.full((len(vectors), FACTOR_COUNT), np.nan, np.float32)
        if len(non_null := vectors.drop_null()):
            matrix[vectors.is_valid().to_numpy(zero_copy_only=False)] = to_matrix(
                non_null
            )
        return [column.tobytes() for column in matrix.T]

    for date, date_batches in group_consecutive_rows(batches, "snapshot_date"):
        keys = {
            "snapshot_date": [date] * FACTOR_COUNT,
            "factor": np.arange(1, FACTOR_COUNT + 1, dtype=np.int32),
        }
        for batch in date_batches:
            yield pa.record_batch(
                keys | {side: pack_columns(batch[side]) for side in _SIDES}
            )


def _compute_centred_ranks(betas: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(betas, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts + len(betas)) / 2)[inverse]


def _compute_drift_metrics(runs: pa.Table) -> pa.Table:
    current, previous = (
        np.frombuffer(b"".join(runs[side].to_pylist()), np.float32) for side in _SIDES
    )
    new, old = (np.sort(betas[~np.isnan(betas)]) for betas in (current, previous))
    ks_stat = None
    if len(new) and len(old):
        grid = np.union1d(new, old)
        ks_stat = np.abs(
            new.searchsorted(grid, "right") / len(new)
            - old.searchsorted(grid, "right") / len(old)
        ).max()
    is_common = ~np.isnan(current) & ~np.isnan(previous)
    new_ranks = _compute_centred_ranks(current[is_common])
    old_ranks = _compute_centred_ranks(previous[is_common])
    denom = np.sqrt(np.square(new_ranks).sum()) * np.sqrt(np.square(old_ranks).sum())
    metrics = {
        "observations": [len(new)],
        "distribution_gap": pa.array([ks_stat], pa.float64()),
        "common_symbols": [len(new_ranks)],
        "rank_correlation": pa.array(
            [(new_ranks * old_ranks).sum() / denom if denom else None], pa.float64()
        ),
    }
    return pa.table({key: runs[key][:1] for key in _KEYS} | metrics)


def compute_factor_drift(
    deduplicated_panel: DataFrame, max_compared_rows: int = MAX_COMPARED_ROWS
) -> DataFrame:
    """Compute each factor's exact Kolmogorov-Smirnov statistic and Spearman correlation between consecutive dates.

    Betas are shuffled as packed columns, grouped by date and factor. Date pairs exceeding ``max_compared_rows`` get
    the same metrics from one row per beta, so neither a large snapshot nor a constant factor overloads a single task.
    """
    spark = deduplicated_panel.sparkSession
    panel = materialize(deduplicated_panel.select(*PAIR_KEY, "betas"))
    row_counts = dict(panel.groupBy("snapshot_date").count().collect())
    date_pairs = list(pairwise(sorted(row_counts)))
    calendar = create_local_df(
        spark, date_pairs, "previous_date date, snapshot_date date"
    )
    num_partitions = get_partition_count_for_cells(
        spark, sum(row_counts.values()) * FACTOR_COUNT
    )

    def join_snapshots(dates: DataFrame) -> DataFrame:
        current = panel.join(broadcast(dates), "snapshot_date").selectExpr(
            *PAIR_KEY, "betas AS now"
        )
        previous = panel.withColumnRenamed("snapshot_date", "previous_date").join(
            broadcast(dates), "previous_date"
        )
        previous = previous.selectExpr(*PAIR_KEY, "betas AS before").repartition(
            num_partitions, *PAIR_KEY
        )
        return current.repartition(num_partitions, *PAIR_KEY).join(
            previous.hint("merge"), PAIR_KEY, "full"
        )

    large_dates = [
        curr
        for prev, curr in date_pairs
        if row_counts[prev] + row_counts[curr] > max_compared_rows
    ]
    is_large = col("snapshot_date").isin(large_dates)
    key_ddl = "snapshot_date date, factor int"
    packed = join_snapshots(calendar.filter(~is_large)).mapInArrow(
        _pack_by_factor, f"{key_ddl}, now binary, before binary"
    )
    metrics = (
        packed.repartition(num_partitions, *_KEYS)
        .groupBy(*_KEYS)
        .applyInArrow(_compute_drift_metrics, f"{key_ddl}, {_METRICS_SCHEMA}")
    )
    if large_dates:
        metrics = metrics.unionByName(
            _compute_drift_in_bands(join_snapshots(calendar.filter(is_large)))
        )
    return (
        calendar.selectExpr("*", _EXPLODE_FACTORS_EXPR)
        .join(metrics, _KEYS, "left")
        .fillna(0, _COUNT_COLUMNS)
    )
