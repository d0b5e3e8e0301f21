"""Batched best-first top-k search over a K2-treap whose rows are terms and whose columns are documents.

Each query's frontier is a set of column *ranges*. For each range, every query term has a *path*: the node whose cell
covers the term's row and that range. Splitting a range advances all of its paths by one level. If a node's point lies
in the term's row, it contributes to that document's score. A path terminates when it has no points left to visit.

The upper bound of a range is its best partial score plus the weighted maxima of its paths' cells. Ranges with the
highest bounds are split first, in batches. Scores never decrease, so the current k-th best score is a safe pruning
threshold: ranges whose bound is below it are pruned, while ranges that could tie with it are kept.
"""

from typing import NamedTuple

import numpy as np

from betaloom.llm.batches import lengths_to_offsets
from betaloom.llm.search.treap import K2Treap

# Each iteration splits the top half of each query's ranges by upper bound, but at least this many.
MIN_BATCH_SIZE = 16

# Above this many paths, the narrowest ranges are processed first to limit memory usage for very long queries.
MAX_PATHS = 1 << 20


class QueryTerms(NamedTuple):
    """Parallel arrays with one entry per query term: query index, grid row, weight and maximum impact in that row."""

    queries: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    ceilings: np.ndarray


class _Ranges(NamedTuple):
    """Ranges of ``2 ** level`` columns. Each ``start`` is an offset into the flattened query-document score matrix."""

    starts: np.ndarray
    levels: np.ndarray
    bounds: np.ndarray


class _Paths(NamedTuple):
    ranges: np.ndarray
    terms: np.ndarray
    nodes: np.ndarray
    values: np.ndarray


def _select_ranges(
    ranges: _Ranges, paths: _Paths, indices: np.ndarray
) -> tuple[_Ranges, _Paths]:
    """Return the ranges at ``indices``, in that order, along with their reindexed paths."""
    index_map = np.full(len(ranges.starts), -1)
    index_map[indices] = np.arange(len(indices))
    range_ids = index_map[paths.ranges]
    selected = np.flatnonzero(range_ids >= 0)
    return _Ranges(*(column[indices] for column in ranges)), _Paths(
        *(column[selected] for column in (range_ids, *paths[1:]))
    )


class TopKSearch:
    """A single top-k search over a treap. ``impacts`` maps treap values to impact scores, in ascending order.

    ``prior_scores`` has one row of k scores per query: the best scores found in other shards, or zeros.
    """

    def __init__(
        self,
        treap: K2Treap,
        impacts: np.ndarray,
        documents: int,
        terms: QueryTerms,
        prior_scores: np.ndarray,
    ):
        self.treap = treap
        self.impacts = impacts
        self.terms = terms
        self.rivals = prior_scores
        self.documents = documents
        self.scores = np.zeros(len(prior_scores) * documents + 1, np.int64)
        self.visited_nodes = 0

    def run(self) -> np.ndarray:
        """Return a query-document matrix with exact scores for the top k, including ties, and 0 elsewhere."""
        n_queries = len(self.rivals)
        term_indices = np.arange(len(self.terms.rows))
        roots = np.zeros_like(term_indices)
        root_paths = _Paths(
            self.terms.queries, term_indices, roots, roots + self.treap.top
        )
        ranges, paths = self._visit(
            np.arange(n_queries) * self.documents,
            np.full(n_queries, self.treap.height),
            root_paths,
        )
        while True:
            thresholds = self._floors()
            active = np.flatnonzero(
                ranges.bounds >= thresholds[ranges.starts // self.documents]
            )
            if not len(active):
                return np.where(
                    self._by_query() >= thresholds[:, None], self._by_query(), 0
                )
            batch, deferred = self._next_batch(ranges, paths, active)
            child_ranges, child_paths = self._split(
                *_select_ranges(ranges, paths, batch[np.argsort(ranges.starts[batch])])
            )
            ranges, paths = _select_ranges(ranges, paths, deferred)
            paths = _Paths(
                *map(
                    np.concatenate,
                    zip(
                        paths,
                        child_paths._replace(ranges=child_paths.ranges + len(deferred)),
                    ),
                )
            )
            ranges = _Ranges(*map(np.concatenate, zip(ranges, child_ranges)))

    def _by_query(self) -> np.ndarray:
        return self.scores[:-1].reshape(-1, self.documents)

    def _floors(self) -> np.ndarray:
        k = self.rivals.shape[1]
        return np.maximum(
            np.partition(np.hstack([self._by_query(), self.rivals]), -k)[:, -k], 1
        )

    def _next_batch(
        self, ranges: _Ranges, paths: _Paths, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the active ranges to split next and of those to defer."""
        if len(paths.ranges) > MAX_PATHS:
            active = active[np.lexsort([-ranges.bounds[active], ranges.levels[active]])]
            in_batch = (
                lengths_to_offsets(
                    np.bincount(paths.ranges, minlength=len(ranges.starts))[active]
                )[:-1]
                < MAX_PATHS / 8
            )
        else:
            active = active[
                np.lexsort(
                    [-ranges.bounds[active], ranges.starts[active] // self.documents]
                )
            ]
            queries = ranges.starts[active] // self.documents
            counts = np.bincount(queries)
            in_batch = (
                np.arange(len(active)) - lengths_to_offsets(counts)[queries]
                < np.maximum(counts // 2, MIN_BATCH_SIZE)[queries]
            )
        return active[in_batch], active[~in_batch]

    def _split(self, ranges: _Ranges, paths: _Paths) -> tuple[_Ranges, _Paths]:
        levels = ranges.levels - 1
        left_bits = (
            1 << 2 * (self.terms.rows[paths.terms] >> levels[paths.ranges] & 1)
        ).astype(np.uint8)
        quadrants = self.treap.quadrants[paths.nodes]
        child_paths = []
        for side, bits in enumerate([left_bits, left_bits << 1]):
            matches = np.flatnonzero(quadrants & bits)
            nodes = self.treap.children(paths.nodes[matches], bits[matches])
            values = paths.values[matches] - self.treap.drops[nodes]
            child_paths.append(
                _Paths(
                    2 * paths.ranges[matches] + side,
                    paths.terms[matches],
                    nodes,
                    values,
                )
            )
        # A right half past the last document has no paths. Clamp its start so it is not attributed to the next query.
        last_columns = (ranges.starts // self.documents + 1) * self.documents - 1
        starts = np.stack(
            [ranges.starts, np.minimum(ranges.starts + (1 << levels), last_columns)],
            axis=1,
        ).ravel()
        return self._visit(
            starts,
            np.repeat(levels, 2),
            _Paths(*map(np.concatenate, zip(*child_paths))),
        )

    def _visit(
        self, starts: np.ndarray, levels: np.ndarray, paths: _Paths
    ) -> tuple[_Ranges, _Paths]:
        """Score the points at the current nodes, drop exhausted paths, and compute each range's upper bound."""
        treap, terms = self.treap, self.terms
        self.visited_nodes += len(paths.nodes)
        cell_sizes = (1 << levels)[paths.ranges]
        rows_in_cell = terms.rows[paths.terms] & (cell_sizes - 1)
        hits = np.flatnonzero(treap.rows[paths.nodes] == rows_in_cell)
        term_scores = (
            terms.weights[paths.terms[hits]] * self.impacts[paths.values[hits]]
        )
        np.add.at(
            self.scores,
            starts[paths.ranges[hits]] + treap.columns[paths.nodes[hits]],
            term_scores,
        )

        quadrant_masks = np.where(
            2 * rows_in_cell >= cell_sizes, np.uint8(0b1100), np.uint8(0b0011)
        )
        active = np.flatnonzero(treap.quadrants[paths.nodes] & quadrant_masks)
        paths = _Paths(*(column[active] for column in paths))
        max_impacts = np.minimum(
            self.impacts[paths.values], terms.ceilings[paths.terms]
        )
        max_remaining = np.zeros(len(starts), np.int64)
        np.add.at(max_remaining, paths.ranges, terms.weights[paths.terms] * max_impacts)

        ends = np.minimum(
            starts + (1 << levels), (starts // self.documents + 1) * self.documents
        )
        best_scores = np.maximum.reduceat(
            self.scores, np.stack([starts, ends], axis=1).ravel()
        )[::2]
        return (
            _Ranges(
                starts,
                levels,
                np.where(max_remaining > 0, best_scores + max_remaining, 0),
            ),
            paths,
        )
