"""Peak task memory, excluding the input, when ranking a block of betas."""

import tracemalloc

import numpy as np
import pyarrow as pa

from betaloom.functions.matrices import to_matrix, to_vectors
from betaloom.operators import normalize

SCORES = np.random.default_rng(0).normal(size=(25_000, 80))


def measure_peak_memory(func):
    """Call `func` and return its result and peak memory usage as a multiple of the size of SCORES."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / SCORES.nbytes
    finally:
        tracemalloc.stop()


def test_ranking_full_snapshot_allocates_only_result_and_one_sorted_copy():
    block = pa.table({"betas": to_vectors(SCORES)})
    rescaled, peak = measure_peak_memory(lambda: normalize._rescale_block(block, None))
    assert peak < 3
    ranks = (to_matrix(rescaled["betas"]).ravel() * 34 + 50.5) / 100 * (SCORES.size + 1)
    np.testing.assert_allclose(
        ranks[np.argsort(SCORES.ravel())], np.r_[1, 1 : SCORES.size - 1, SCORES.size]
    )


def test_partitioning_and_ranking_split_snapshot_uses_bounded_memory():
    def partition_block(block_id: int, scores: np.ndarray) -> pa.Table:
        block = pa.table({"betas": to_vectors(scores)})
        return normalize._range_partition_block(
            (pa.scalar(0), pa.scalar(block_id)), block, pa.table({})
        )

    assert measure_peak_memory(lambda: partition_block(0, SCORES))[1] < 3.5
    partitions = pa.concat_tables(
        partition_block(*block) for block in enumerate(np.split(SCORES, 20))
    )
    ranked, peak = measure_peak_memory(lambda: normalize._rank_range(partitions))
    assert peak < 5
    ranks = normalize._concat_percentiles(ranked) * (SCORES.size + 1)
    positions = np.searchsorted(
        np.sort(SCORES, axis=None), np.sort(SCORES.reshape(20, -1)).ravel()
    )
    np.testing.assert_allclose(
        ranks, np.r_[1, 1 : SCORES.size - 1, SCORES.size][positions]
    )
