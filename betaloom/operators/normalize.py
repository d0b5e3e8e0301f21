"""Normalizes beta snapshots to the common scale: z-score per factor, exclusive percentile per snapshot, linear rescale.

The percentile ranks every cell among all cells of its snapshot. Sorting one row per cell would shuffle each beta twice,
with keys ten times its size. Instead, rows are hash-partitioned into bounded blocks, each sorted within one task.
A multi-block snapshot is then ranked as in a sample sort: the blocks split their sorted values at shared range bounds,
one task per range merges the counts from all blocks, and the percentiles are sent back to each block.

With b blocks this produces b * b pieces, one per block and range. For large b they pass through an intermediate merge
stage of relays. Each relay merges one coarse range from sqrt(b) blocks and then acts as a block itself, which limits
every task's fan-in and fan-out to sqrt(b) pieces.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from betaloom.functions.matrices import to_matrix, to_vectors
from betaloom.runtime import materialize_lookup_table, materialize

# A percentile, from 0 to 100, maps to the beta (percentile - SCALE_CENTRE) / SCALE_DIVISOR.
SCALE_CENTRE = 50.5
SCALE_DIVISOR = 34.0

# Snapshots up to BLOCK_CELLS are ranked in one task. Larger ones use smaller blocks, because their tasks also hold
# counts and percentiles in memory.
BLOCK_CELLS = 4_000_000
SPLIT_BLOCK_CELLS = 2_000_000
SAMPLE_CELLS_PER_BLOCK = 50_000

# A task holds its block, one sorted copy and the result. Everything else is computed in chunks of this many cells.
CHUNK_CELLS = 100_000

# Maximum number of blocks that shuffle directly to the ranges. Relays change the plan, never the result.
DIRECT_BLOCKS = 256

# Approximate rescaling looks values up among 2^SKETCH_DEPTH - 1 quantiles, each within 1 / SKETCH_ACCURACY in rank.
# The combined error is at most 0.0015 in rank, or 0.0045 in beta.
SKETCH_DEPTH = 9
SKETCH_ACCURACY = 2000

SCALE_COLUMNS = ["mean_beta", "std_beta", "min_beta", "max_beta"]

Numbers = TypeVar("Numbers", np.ndarray, Column)


def stabilize_for_zscores(
    rows: DataFrame, scales: DataFrame, snapshot: str
) -> tuple[DataFrame, DataFrame]:
    """Return rows and scales that yield the same z-scores without loss of precision.

    A factor that is far from zero relative to its range, or whose squares would overflow or underflow a double, is
    min-max scaled to [0, 1] and its moments are recomputed. Only snapshots with such a factor are read to do so.
    """
    low, high = "get(min_beta, i)", "get(max_beta, i)"
    half_range = f"({high} / 2 - {low} / 2)"
    is_unstable = f"{half_range} > 0 AND ({half_range} NOT BETWEEN 1e-100 AND 1e100 OR abs({low}) > 1e3 * {half_range})"
    unstable_scales = scales.filter(
        f"array_contains(transform(min_beta, (beta, i) -> {is_unstable}), true)"
    )
    if unstable_scales.isEmpty():
        return rows, scales

    ranges = unstable_scales.select(snapshot, "min_beta", "max_beta")
    scaled_betas = expr(
        f"transform(betas, (beta, i) -> if({is_unstable}, (beta / 2 - {low} / 2) / {half_range}, beta))"
    )
    moments = (
        rows.join(ranges, snapshot)
        .select(
            snapshot,
            posexplode(zip_with(scaled_betas, "min_beta", lambda beta, _: beta)).alias(
                "place", "beta"
            ),
        )
        .groupBy(snapshot, "place")
        .agg(avg("beta").alias("mean_beta"), stddev_samp("beta").alias("std_beta"))
        .groupBy(snapshot)
        .agg(
            sort_array(collect_list(struct("place", "mean_beta", "std_beta"))).alias(
                "steady"
            )
        )
    )
    updated_moments = {
        name: coalesce(f"steady.{name}", name) for name in ("mean_beta", "std_beta")
    }
    return (
        rows.join(ranges, snapshot, "left")
        .withColumn("betas", scaled_betas)
        .select(*rows.columns),
        materialize(
            scales.join(moments, snapshot, "left")
            .withColumns(updated_moments)
            .drop("steady")
        ),
    )


def standardize(rows: DataFrame, scales: DataFrame, snapshot: str) -> DataFrame:
    """Replace the ``betas`` vector with its z-scores. A constant factor scores 0, even where it is missing.

    ``scales`` has one row per snapshot, with its ``row_count`` and the vectors of ``SCALE_COLUMNS``. It should be a
    stored table, so that a retried task uses exactly the same means.
    """
    stddevs = transform(
        "std_beta",
        lambda std, i: when(get("min_beta", i) == get("max_beta", i), 0.0).otherwise(
            std
        ),
    )

    def compute_zscore(std: Column, i: Column) -> Column:
        return when(std == 0, 0.0).otherwise(
            (get("betas", i) - get("mean_beta", i)) / std
        )

    return (
        rows.join(
            scales.select(snapshot, "mean_beta", stddevs.alias("spreads")), snapshot
        )
        .withColumn("betas", transform("spreads", compute_zscore))
        .select(*rows.columns)
    )


def normalize(
    rows: DataFrame,
    scales: DataFrame,
    snapshot: str,
    row_id: str,
    block_cells: int = BLOCK_CELLS,
    direct_blocks: int = DIRECT_BLOCKS,
) -> DataFrame:
    """Replace ``betas`` with the exact percentiles of their z-scores within the snapshot, on the common scale."""
    schema = standardize(rows, scales, snapshot).schema
    num_cells = col("row_count") * size("mean_beta")
    split_cells = min(block_cells, SPLIT_BLOCK_CELLS)
    cells_per_block = when(num_cells > block_cells, split_cells).otherwise(block_cells)
    sizes = scales.select(snapshot, ceil(num_cells / cells_per_block).alias("blocks"))
    large_snapshots = sizes.filter("blocks > 1")
    if not (largest := large_snapshots.orderBy(desc("blocks")).first()):
        snapshots = standardize(rows, scales, snapshot).groupBy(snapshot)
        return snapshots.applyInArrow(lambda block: _rescale_block(block, None), schema)

    def standardize_and_assign_blocks(
        df: DataFrame, block_counts: DataFrame
    ) -> DataFrame:
        scores = standardize(df, scales, snapshot).join(block_counts, snapshot)
        return scores.withColumn("block", pmod(xxhash64(row_id), col("blocks")))

    # The range bounds only affect load balancing, so a sample of at most one block's worth of rows is enough.
    sample_interval = math.ceil(split_cells / SAMPLE_CELLS_PER_BLOCK)
    sample = standardize_and_assign_blocks(
        rows.filter(F.hash(row_id) % sample_interval == 0), large_snapshots
    ).filter(col("block") < sample_interval)
    # Both passes over the blocks reuse this shuffle.
    blocks = standardize_and_assign_blocks(rows, sizes).repartition(snapshot, "block")
    large_snapshot_blocks = blocks.join(large_snapshots.select(snapshot), snapshot)
    percentiles = _rank_across_blocks(
        large_snapshot_blocks, sample, snapshot, relayed=largest.blocks > direct_blocks
    )
    ranked_blocks = blocks.groupBy(snapshot, "block").cogroup(
        percentiles.groupBy("snapshot", "block")
    )
    return ranked_blocks.applyInArrow(_rescale_block, schema)


def _rank_across_blocks(
    blocks: DataFrame, sample: DataFrame, snapshot: str, relayed: bool
) -> DataFrame:
    """Return the percentiles of each block's distinct values, with one row per snapshot, block and range."""
    snapshot_field = f"snapshot {blocks.schema[snapshot].dataType.simpleString()}"
    key_fields = f"{snapshot_field}, block bigint, range bigint"
    piece_schema = (
        f"{key_fields}, cells_below bigint, cells bigint, values binary, repeats binary"
    )
    percentile_schema = f"{key_fields}, percentiles binary"
    range_bounds = (
        sample.select(col(snapshot).alias("snapshot"), "blocks", "betas")
        .groupBy("snapshot")
        .applyInArrow(
            _choose_range_bounds, f"{snapshot_field}, blocks bigint, cuts array<double>"
        )
        .withColumn("span", ceil(sqrt("blocks")) if relayed else col("blocks"))
    )

    def range_partition_blocks(bounds: DataFrame) -> DataFrame:
        plans = bounds.withColumn("block", expr("explode(sequence(0, blocks - 1))"))
        plans = plans.selectExpr(
            "snapshot", "block", "block - block % span AS first_range", "cuts"
        )
        cogrouped = blocks.groupBy(snapshot, "block").cogroup(
            plans.groupBy("snapshot", "block")
        )
        return cogrouped.applyInArrow(_range_partition_block, piece_schema)

    def rank_ranges(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("snapshot", "range").applyInArrow(
            _rank_range, percentile_schema
        )

    if not relayed:
        return rank_ranges(range_partition_blocks(range_bounds))

    # Each group of `span` consecutive blocks has `span` relays, and each relay serves `span` consecutive ranges.
    range_bounds = materialize(range_bounds)
    coarse_bounds = range_bounds.withColumn(
        "cuts", expr("filter(cuts, (cut, i) -> (i + 1) % span = 0)")
    )
    fine_bounds = (
        range_bounds.withColumn("block", expr("explode(sequence(0, span * span - 1))"))
        .withColumn("first_range", expr("block % span * span"))
        .selectExpr(
            "snapshot",
            "block",
            "first_range",
            "slice(cuts, first_range + 1, span - 1) AS cuts",
        )
    )
    relays = materialize(range_partition_blocks(coarse_bounds)).groupBy(
        "snapshot", "range"
    )
    percentiles = rank_ranges(
        relays.cogroup(fine_bounds.groupBy("snapshot", "block")).applyInArrow(
            _range_partition_relay, piece_schema
        )
    )
    return relays.cogroup(percentiles.groupBy("snapshot", "block")).applyInArrow(
        _distribute_relay_percentiles, percentile_schema
    )


class _ValueCounts(NamedTuple):
    """Sorted distinct values and their counts, out of ``cells`` in total, of which ``cells_below`` are smaller."""

    values: np.ndarray
    repeats: np.ndarray
    cells_below: int
    cells: int


def _exclusive_percentiles(
    cumulative_counts: np.ndarray, count_at_min: np.ndarray | int, num_cells: int
) -> np.ndarray:
    """Convert cumulative counts to exclusive percentiles. Only the minimum's count equals ``count_at_min``."""
    if num_cells < 2:
        return np.full(len(cumulative_counts), np.nan)
    ranks = cumulative_counts - 1.0
    ranks[cumulative_counts == num_cells] = num_cells
    ranks[cumulative_counts == count_at_min] = 1
    return np.divide(ranks, num_cells + 1, out=ranks)


def _iter_score_chunks(block: pa.Table) -> Iterator[np.ndarray]:
    """Iterate over a block's vectors as consecutive matrices of about ``CHUNK_CELLS`` cells."""
    factor_count = len(block["betas"][0]) if len(block) else 0
    chunk_rows = math.ceil(CHUNK_CELLS / max(factor_count, 1))
    return (
        to_matrix(block["betas"].slice(start, chunk_rows))
        for start in range(0, len(block), chunk_rows)
    )


def _sorted_scores(block: pa.Table) -> np.ndarray:
    scores = np.empty(len(block) and len(block) * len(block["betas"][0]))
    end = 0
    for chunk in _iter_score_chunks(block):
        valid_scores = chunk[~np.isnan(chunk)]
        scores[end : end + len(valid_scores)] = valid_scores
        end += len(valid_scores)
    scores[:end].sort()
    return scores[:end]


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value in a sorted array."""
    return np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)]


def _count_distinct_scores(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = _sorted_scores(block)
    values = values[is_first := _first_occurrence_mask(values)]
    return values, np.diff(np.flatnonzero(np.r_[is_first, True]))


def _count_up_to(sorted_values: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Count the values less than or equal to each score. Searching in sorted order avoids most cache misses."""
    order = np.argsort(scores)
    counts = np.empty(len(scores), np.int64)
    counts[order] = np.searchsorted(sorted_values, scores[order], "right")
    return counts


def _choose_range_bounds(sample: pa.Table) -> pa.Table:
    """Choose bounds that split a snapshot's distinct values evenly into one range per block."""
    values, _ = _count_distinct_scores(sample)
    num_ranges = min(sample["blocks"][0].as_py(), len(values))
    bounds = values[np.arange(1, num_ranges) * len(values) // max(num_ranges, 1)]
    return (
        sample.select(["snapshot", "blocks"])
        .slice(0, 1)
        .append_column("cuts", pa.array([bounds]))
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each slice between consecutive offsets as one binary value, without copying."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _from_binary_array(
    column: pa.ChunkedArray, dtype: type = np.float64
) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each binary value."""
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]


def _split_counts_by_range(
    key: tuple[pa.Scalar, ...], value_counts: _ValueCounts, plan: pa.Table
) -> pa.Table:
    """Split value counts at the plan's range bounds. An empty plan gives a single range.

    Each distinct value is shuffled once with its count, so large numbers of ties cannot skew a range.
    """
    first_range, bounds = (
        (plan["first_range"][0].as_py(), plan["cuts"][0].as_py())
        if len(plan)
        else (0, [])
    )
    split_points = np.searchsorted(value_counts.values, bounds)
    num_ranges = len(split_points) + 1
    offsets = np.r_[0, split_points, len(value_counts.values)]
    cells_per_range = [
        counts.sum() for counts in np.split(value_counts.repeats, split_points)
    ]
    return pa.table(
        {
            "snapshot": pa.repeat(key[0], num_ranges),
            "block": pa.repeat(key[1], num_ranges),
            "range": first_range + np.arange(num_ranges),
            "cells_below": value_counts.cells_below
            + np.cumsum([0, *cells_per_range[:-1]]),
            "cells": np.full(num_ranges, value_counts.cells),
            "values": _to_binary_array(value_counts.values, offsets),
            "repeats": _to_binary_array(value_counts.repeats, offsets),
        }
    )


def _merge_value_counts(pieces: pa.Table) -> _ValueCounts:
    """Merge the value counts from all pieces of one range."""
    values_by_piece = _from_binary_array(pieces["values"])
    values = np.concatenate([[], *values_by_piece])
    values.sort()
    values = values[_first_occurrence_mask(values)]
    counts = np.zeros(len(values), np.int64)
    for piece_values, piece_counts in zip(
        values_by_piece, _from_binary_array(pieces["repeats"], np.int64)
    ):
        counts[np.searchsorted(values, piece_values)] += piece_counts
    cells_below, num_cells = (
        pieces[name].to_numpy().sum() for name in ("cells_below", "cells")
    )
    return _ValueCounts(values, counts, cells_below, num_cells)


def _distribute_percentiles(
    pieces: pa.Table, values: np.ndarray, percentiles: np.ndarray
) -> pa.Table:
    """Look up each piece's percentiles, given the sorted distinct ``values`` of all pieces and their percentiles."""
    values_by_piece = _from_binary_array(pieces["values"])
    offsets = np.cumsum([0, *map(len, values_by_piece)])
    piece_percentiles = np.empty(offsets[-1])
    for piece_values, start in zip(values_by_piece, offsets):
        piece_percentiles[start : start + len(piece_values)] = percentiles[
            np.searchsorted(values, piece_values)
        ]
    return pieces.select(["snapshot", "block", "range"]).append_column(
        "percentiles", _to_binary_array(piece_percentiles, offsets)
    )


def _concat_percentiles(answers: pa.Table) -> np.ndarray:
    percentiles_by_range = _from_binary_array(answers["percentiles"])
    return np.concatenate(
        [
            [],
            *(percentiles_by_range[i] for i in np.argsort(answers["range"].to_numpy())),
        ]
    )


def _range_partition_block(
    key: tuple[pa.Scalar, ...], block: pa.Table, plan: pa.Table
) -> pa.Table:
    values, counts = _count_distinct_scores(block)
    return _split_counts_by_range(
        key, _ValueCounts(values, counts, 0, counts.sum()), plan
    )


def _range_partition_relay(
    key: tuple[pa.Scalar, ...], pieces: pa.Table, plan: pa.Table
) -> pa.Table:
    return _split_counts_by_range(key, _merge_value_counts(pieces), plan)


def _rank_range(pieces: pa.Table) -> pa.Table:
    value_counts = _merge_value_counts(pieces)
    percentiles = _exclusive_percentiles(
        value_counts.cells_below + np.cumsum(value_counts.repeats),
        value_counts.repeats,
        value_counts.cells,
    )
    return _distribute_percentiles(pieces, value_counts.values, percentiles)


def _distribute_relay_percentiles(pieces: pa.Table, answers: pa.Table) -> pa.Table:
    return _distribute_percentiles(
        pieces, _merge_value_counts(pieces).values, _concat_percentiles(answers)
    )


def _rescale_block(block: pa.Table, ranked: pa.Table | None) -> pa.Table:
    """Map z-scores to the common scale. A block without ``ranked`` pieces is a whole snapshot and is ranked locally."""
    rows = block.select(
        [name for name in block.column_names if name not in ("block", "blocks")]
    )
    if not len(rows):
        return rows
    sorted_values = _sorted_scores(rows)
    if ranked:
        sorted_values = sorted_values[_first_occurrence_mask(sorted_values)]
    global_percentiles = _concat_percentiles(ranked) if ranked else None
    count_at_min = _count_up_to(sorted_values, sorted_values[:1]).sum()

    def rescale_chunk(scores: np.ndarray) -> pa.ListArray:
        is_valid = ~np.isnan(scores)
        betas = np.full(scores.shape, np.nan)
        cumulative_counts = _count_up_to(sorted_values, scores[is_valid])
        percentiles = (
            global_percentiles[cumulative_counts - 1]
            if ranked
            else _exclusive_percentiles(
                cumulative_counts, count_at_min, len(sorted_values)
            )
        )
        betas[is_valid] = _to_common_scale(percentiles)
        return to_vectors(betas)

    vectors = pa.chunked_array(
        [rescale_chunk(scores) for scores in _iter_score_chunks(rows)]
    )
    return rows.set_column(rows.column_names.index("betas"), "betas", vectors)


def _to_common_scale(percentile: Numbers) -> Numbers:
    return (100 * percentile - SCALE_CENTRE) / SCALE_DIVISOR


def rescale_approximately(cells: DataFrame, snapshot: str) -> DataFrame:
    """Replace each cell's ``z`` with a ``beta`` on the common scale, looked up in a quantile sketch of its snapshot.

    No cell is shuffled or sorted: one pass builds the sketches and another looks the cells up.
    """
    num_bins = 2**SKETCH_DEPTH
    probabilities = ", ".join(f"{i / num_bins}D" for i in range(1, num_bins))
    sketches = cells.groupBy(snapshot).agg(
        expr(f"percentile_approx(z, array({probabilities}), {SKETCH_ACCURACY})").alias(
            "quantiles"
        ),
        count("z").alias("cells"),
        F.min("z").alias("lowest"),
        F.max("z").alias("highest"),
    )
    # Binary search for the number of quantiles less than or equal to z.
    binned = cells.join(materialize_lookup_table(sketches), snapshot).withColumn(
        "step", lit(0)
    )
    for bit in reversed(range(SKETCH_DEPTH)):
        binned = binned.withColumn(
            "step",
            expr(f"step + if(get(quantiles, step + {2**bit - 1}) <= z, {2**bit}, 0)"),
        )
    rank = (
        when(col("z") == col("lowest"), 1)
        .when(col("z") == col("highest"), col("cells"))
        .otherwise(greatest(lit(1), col("cells") * (col("step") + 0.5) / num_bins - 1))
    )
    beta = when(
        col("z").isNotNull() & (col("cells") > 1),
        _to_common_scale(rank / (col("cells") + 1)),
    )
    return binned.select(*cells.drop("z").columns, beta.alias("beta"))
