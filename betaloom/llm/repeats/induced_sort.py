"""External-memory suffix array construction by induced sorting (based on Bingmann, Fischer and Osipov 2013).

A suffix is L-type if it is larger than the next suffix and S-type otherwise. An LMS (leftmost S-type) suffix is an
S-type suffix preceded by an L-type one. Given sorted LMS suffixes, an ascending pass sorts all L-type suffixes and a
descending pass all S-type suffixes: each suffix popped from a priority queue pushes the one that starts a symbol
earlier. LMS suffixes are sorted by replacing the substrings between them with ranks and recursing on that reduced
text, which is at most half as long.

Each queued suffix stores the length of its longest common prefix (LCP) with the suffix queued before it. LCP values
are induced along with the order and scaled up from each recursion level. A stored LCP of 0 means unknown, as at the
start of a run, and is resolved by comparing the text.

Suffixes are processed in blocks. The queues spill to disk, and the texts and rank tables are memory-mapped.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from betaloom.llm.repeats.spill import ArrayWriter, SpillQueue, allocate_array

LCP_BITS = 16
BLOCKS_PER_QUEUE = 16


class SuffixBlock(NamedTuple):
    """Start positions of sorted suffixes, and the LCP length of each with the previous suffix."""

    starts: np.ndarray
    common: np.ndarray

    def packed(self) -> np.ndarray:
        return self.starts << LCP_BITS | self.common


def _unpack_suffixes(items: np.ndarray) -> SuffixBlock:
    return SuffixBlock(items >> LCP_BITS, items.astype(np.uint16))


def _with_zero_lcp(starts: np.ndarray) -> SuffixBlock:
    return SuffixBlock(starts, np.zeros(len(starts), np.uint16))


@dataclass(frozen=True)
class _RecursionLevel:
    """A text whose alphabet is range-partitioned at ``bounds`` into buckets, which serve as queue priorities.

    A bucket covers either a single symbol, or several symbols that together start at most ``block`` suffixes.
    """

    text: np.ndarray
    bounds: np.ndarray
    block: int

    def queue(self) -> closing[SpillQueue]:
        return closing(SpillQueue(BLOCKS_PER_QUEUE * self.block))

    def deal(
        self,
        push: Callable[[int, np.ndarray], None],
        symbols: np.ndarray,
        suffixes: SuffixBlock,
    ) -> None:
        """Push each suffix to the bucket of its first symbol. The input must be sorted by that symbol."""
        if len(symbols):
            first, last = np.searchsorted(
                self.bounds, symbols[[0, -1]], "right"
            ).tolist()
            splits = [
                0,
                *np.searchsorted(
                    symbols, self.bounds[first:last].astype(symbols.dtype)
                ).tolist(),
                len(symbols),
            ]
            items = suffixes.packed()
            for bucket, start, end in zip(range(first - 1, last), splits, splits[1:]):
                if start < end:
                    push(bucket, items[start:end])

    def matching(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP length for each pair of text positions, capped at ``limit``."""
        limit = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limit > 0)
        step = 0
        while len(active):
            shifted_text, step = self.text[step:], step + 1
            active = active[shifted_text[left[active]] == shifted_text[right[active]]]
            lengths[active] = step
            active = active[limit[active] > step]
        return lengths


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2 or symbols.itemsize > 4:
        return np.argsort(symbols, kind="stable")
    # Sorting packed (symbol, index) integers is several times faster than a stable argsort of wide keys.
    return np.sort(symbols.astype(np.int64) << 31 | np.arange(len(symbols))) & (
        (1 << 31) - 1
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. All ranges must be non-empty."""
    powers = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << power - 1
        count = len(values) - (1 << power) + 1
        np.minimum(
            table[power - 1, :count],
            table[power - 1, half : half + count],
            out=table[power, :count],
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << powers))
    )


class _InductionPass:
    """A single induced sorting pass. For each first symbol, induced suffixes precede seed suffixes."""

    def __init__(
        self, level: _RecursionLevel, seeds: SpillQueue, ascending: bool, max_lcp: int
    ):
        self.level = level
        self.seeds = seeds
        self.rising = ascending
        self.cap = max_lcp

    def __iter__(self) -> Iterator[tuple[int, SuffixBlock, np.ndarray]]:
        """Yield (bucket, suffix block, mask of induced suffixes) in sorted order."""
        level, text = self.level, self.level.text
        buckets = range(len(level.bounds) - 1)
        last_start = len(text)
        with level.queue() as queue:
            if self.rising:
                level.deal(
                    queue.push, text[-1:], _with_zero_lcp(np.array([len(text) - 1]))
                )
            for bucket in buckets if self.rising else reversed(buckets):
                for suffixes, is_induced, bound in self._blocks(queue, bucket):
                    if self.cap:
                        unknown = np.flatnonzero(suffixes.common == 0)
                        prev_starts = np.where(
                            unknown > 0, suffixes.starts[unknown - 1], last_start
                        )
                        suffixes.common[unknown] = level.matching(
                            prev_starts, suffixes.starts[unknown], self.cap
                        )
                        last_start = suffixes.starts[-1]
                    self._induce(queue, suffixes, bound)
                    yield bucket, suffixes, is_induced

    def _beyond(self, symbols: np.ndarray, bound: np.ndarray | int) -> np.ndarray:
        return symbols >= bound if self.rising else symbols < bound

    def _blocks(
        self, queue: SpillQueue, bucket: int
    ) -> Iterator[tuple[SuffixBlock, np.ndarray, np.ndarray | int]]:
        """Yield a bucket's blocks, each with its induced mask and the symbol bound past which induction is pending."""
        low, high = self.level.bounds[bucket : bucket + 2].tolist()
        start_bound, end_bound = (low, high) if self.rising else (high, low)
        queued = queue.drain(bucket, self.level.block)
        seeds = self.seeds.drain(bucket, self.level.block)
        if high - low == 1:
            for step, items in enumerate(queued):
                # A run of this symbol induces only one suffix per step, so batch the steps for long runs.
                n_steps = (
                    1
                    if queue.runs[bucket]
                    else min(step**2 // 8, self.level.block // len(items))
                )
                suffixes = _unpack_suffixes(items)
                bound = start_bound
                if n_steps > 1:
                    suffixes, bound = self._along_runs(
                        suffixes, n_steps, start_bound, end_bound
                    )
                yield suffixes, np.ones(len(suffixes.starts), bool), bound
            yield from (
                (_unpack_suffixes(items), np.zeros(len(items), bool), end_bound)
                for items in seeds
            )
        elif runs := (queued := list(queued)) + list(seeds):
            yield *self._settled(
                _unpack_suffixes(np.concatenate(runs)), sum(map(len, queued)), end_bound
            ), end_bound

    def _along_runs(
        self, initial: SuffixBlock, n_steps: int, start_bound: int, end_bound: int
    ) -> tuple[SuffixBlock, np.ndarray]:
        """Batch ``n_steps`` induction steps along runs of one symbol. Only the last can induce more in this bucket."""
        starts = initial.starts - np.arange(n_steps)[:, None]
        symbols = self.level.text.take(starts, mode="clip")
        in_run = np.logical_and.accumulate((symbols == symbols[0]) & (starts >= 0))
        return _with_zero_lcp(starts[in_run]), np.where(
            in_run.nonzero()[0] == n_steps - 1, start_bound, end_bound
        )

    def _settled(
        self, initial: SuffixBlock, n_queued: int, end_bound: int
    ) -> tuple[SuffixBlock, np.ndarray]:
        """Sort a multi-symbol bucket: its queued suffixes, its seeds, and the suffixes they induce within it."""
        text = self.level.text
        n_initial = len(initial.starts)
        layers = [initial.starts]
        parents = []
        is_seed = np.arange(n_initial) >= n_queued
        offset = 0
        while len(layer := layers[-1]):
            symbols, preceding = text[layer], text[layer - 1]
            can_induce = np.where(
                symbols == preceding,
                ~is_seed if offset == 0 else True,
                (preceding > symbols) == self.rising,
            )
            sources = np.flatnonzero(
                can_induce & ~self._beyond(preceding, end_bound) & (layer > 0)
            )
            layers.append(layer[sources] - 1)
            parents.append(offset + sources)
            offset += len(layer)
        starts = np.concatenate(layers)
        parents = np.concatenate(parents)

        # Order per symbol: queued suffixes, then those induced within the bucket in parent order, then seeds.
        base = text[starts].astype(np.int64) * (
            len(starts) if self.rising else -len(starts)
        )
        keys = base + np.concatenate(
            [
                np.arange(n_initial) + is_seed * len(parents),
                np.full(len(parents), n_queued),
            ]
        )
        ancestors = np.concatenate([np.arange(n_initial), parents])
        ranks = 0
        for _ in range(len(layers[2:]).bit_length()):
            ranks = _dense_ranks(
                ranks * len(parents) + _dense_ranks(keys[ancestors[n_initial:]])
            )
            keys[n_initial:], ancestors = (
                base[n_initial:] + n_queued + ranks,
                ancestors[ancestors],
            )
        order = np.argsort(keys)
        lcp = np.concatenate([initial.common, np.zeros(len(parents), np.uint16)])
        return SuffixBlock(starts[order], lcp[order]), (order < n_queued) | (
            order >= n_initial
        )

    def _induce(self, queue: SpillQueue, suffixes: SuffixBlock, bound: int) -> None:
        prev_positions = suffixes.starts - 1
        symbols = self.level.text.take(prev_positions)
        sources = np.flatnonzero(self._beyond(symbols, bound) & (prev_positions >= 0))
        sources = sources[_stable_argsort(symbols[sources])]
        symbols = symbols[sources]
        induced = _with_zero_lcp(prev_positions[sources])
        if self.cap:
            # For adjacent suffixes with the same first symbol, the LCP is 1 + the minimum LCP between their sources.
            adjacent = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
            source_lcp = _range_minima(
                suffixes.common, sources[adjacent - 1] + 1, sources[adjacent] + 1
            )
            induced.common[adjacent] = np.minimum(source_lcp + 1, self.cap)
        self.level.deal(queue.push, symbols, induced)


def _reverse_suffixes(suffixes: SuffixBlock) -> SuffixBlock:
    return SuffixBlock(
        suffixes.starts[::-1],
        np.concatenate([np.zeros(1, np.uint16), suffixes.common[:0:-1]]),
    )


def _induce_sort(
    level: _RecursionLevel, lms_blocks: Iterable[SuffixBlock], max_lcp: int
) -> Iterator[tuple[SuffixBlock, np.ndarray]]:
    """Given LMS suffixes in descending order, yield all suffixes in descending order with an S-type mask."""
    with level.queue() as l_type_queue:
        with level.queue() as seeds:
            for ascending_lms in map(_reverse_suffixes, lms_blocks):
                level.deal(
                    seeds.push_front, level.text[ascending_lms.starts], ascending_lms
                )
            for bucket, (starts, lcp), is_induced in _InductionPass(
                level, seeds, True, max_lcp
            ):
                if is_induced.any():
                    l_type_queue.push_front(
                        bucket,
                        _reverse_suffixes(
                            SuffixBlock(starts[is_induced], lcp[is_induced])
                        ).packed(),
                    )
        for _, suffixes, is_induced in _InductionPass(
            level, l_type_queue, False, max_lcp
        ):
            yield suffixes, is_induced


def _find_lms_positions(level: _RecursionLevel) -> np.ndarray:
    """Return the LMS positions, followed by the text length as a sentinel."""
    lms_writer = ArrayWriter(np.int64)
    last_change = np.empty(0, np.int64)
    for start in range(0, len(level.text), level.block):
        chunk = level.text[start : start + level.block + 1]
        changes = np.concatenate(
            [last_change, np.flatnonzero(chunk[:-1] != chunk[1:]) + start]
        )
        is_s_type = level.text[changes] < level.text[changes + 1]
        lms_writer.append(changes[np.flatnonzero(~is_s_type[:-1] & is_s_type[1:])] + 1)
        last_change = changes[-1:]
    lms_writer.append(np.array([len(level.text)]))
    return lms_writer.finish()


def _reduce_text(level: _RecursionLevel, lms_positions: np.ndarray) -> _RecursionLevel:
    """Build the next recursion level by replacing each LMS substring with an order-preserving rank."""
    text = level.text
    block = level.block
    n_lms = len(lms_positions) - 1
    dtype = np.promote_types(np.min_scalar_type(-n_lms - 1), np.int32)
    # LMS positions are at least two apart, so position // 2 is a unique key.
    lms_lookup = allocate_array(len(text) // 2 + 1, dtype, block)
    reduced_text = allocate_array(n_lms, dtype, block)

    def sort_by_first_symbol() -> Iterator[SuffixBlock]:
        for offset in range(0, n_lms, block):
            starts = lms_positions[offset : min(offset + block, n_lms)]
            lms_lookup[starts >> 1] = np.arange(offset, offset + len(starts))
            yield _with_zero_lcp(starts[_stable_argsort(text[starts])[::-1]])

    # Small buckets keep most induction in the queues, where it is cheaper than within a bucket.
    bucket_size, split_points = min(block, max(n_lms // 32, 4096)), []
    next_rank = n_lms
    last_rank = 0
    last_start = 0
    last_length = 0
    for (starts, _), is_s_type in _induce_sort(level, sort_by_first_symbol(), 0):
        starts = starts[is_s_type]
        starts = starts[
            np.flatnonzero((text[starts - 1] > text[starts]) & (starts > 0))
        ]
        if len(starts):
            lms_indices = lms_lookup[starts >> 1]
            lengths = lms_positions[lms_indices + 1] - starts + 1
            match_limits = lengths * (lengths == np.append(last_length, lengths[:-1]))
            is_duplicate = (
                level.matching(np.append(last_start, starts[:-1]), starts, match_limits)
                == lengths
            )
            # Identical LMS substrings share the rank of the first one encountered.
            ranks = np.where(
                is_duplicate,
                last_rank or n_lms,
                np.arange(next_rank, next_rank - len(starts), -1),
            )
            reduced_text[lms_indices] = ranks = np.minimum.accumulate(ranks)
            split_points += ranks[next_rank % bucket_size :: bucket_size].tolist()
            next_rank = next_rank - len(starts)
            last_rank = ranks[-1]
            last_start = starts[-1]
            last_length = lengths[-1]
    return _RecursionLevel(
        reduced_text,
        np.unique(
            [0, n_lms + 1, *split_points, *(point + 1 for point in split_points)]
        ),
        block,
    )


def _sort_lms_suffixes(level: _RecursionLevel, max_lcp: int) -> Iterator[SuffixBlock]:
    lms_positions = _find_lms_positions(level)
    if len(lms_positions) > 1:
        for lms_indices, reduced_lcp in _sort_level(
            _reduce_text(level, lms_positions), max_lcp // 2
        ):
            suffixes = _with_zero_lcp(starts := lms_positions[lms_indices])
            if max_lcp:
                known_lcp = (lms_positions[lms_indices + reduced_lcp] - starts)[1:]
                extra_lcp = level.matching(
                    starts[:-1] + known_lcp, starts[1:] + known_lcp, max_lcp - known_lcp
                )
                suffixes.common[1:] = np.minimum(known_lcp + extra_lcp, max_lcp)
            yield suffixes


def _sort_level(level: _RecursionLevel, max_lcp: int) -> Iterator[SuffixBlock]:
    return (
        suffixes
        for suffixes, _ in _induce_sort(
            level, _sort_lms_suffixes(level, max_lcp), max_lcp
        )
    )


def build_suffix_array(
    text: np.ndarray, max_lcp: int, block: int
) -> Iterator[SuffixBlock]:
    """Yield the suffix array of a byte array in descending order, with LCP lengths capped at ``max_lcp``.

    Memory use scales with ``block``, the number of suffixes processed at once, rather than with the text length.
    """
    if not 0 <= max_lcp < (1 << LCP_BITS) - 1:
        raise ValueError(f"Common prefixes cannot be counted up to {max_lcp}")
    return (
        _sort_level(_RecursionLevel(text, np.arange(257), block), max_lcp)
        if len(text)
        else iter(())
    )
