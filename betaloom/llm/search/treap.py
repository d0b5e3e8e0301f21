"""A K2-treap (Brisaboa, de Bernardo, Konow and Navarro 2014): a compressed quadtree over a grid of weighted points.

Each node represents a square cell. It stores the cell's maximum-weight point and partitions the remaining points among
its four quadrants; empty quadrants have no node. Nodes are stored in level order without pointers: a 4-bit mask marks
a node's children, and the rank (number of preceding set bits) gives their positions. Coordinates are relative to the
cell and values are delta-encoded against the parent, so most of them fit in one byte.
"""

import struct
from functools import cached_property

import numpy as np

from betaloom.llm import varbytes
from betaloom.llm.batches import lengths_to_offsets, mark_run_starts

_HEADER_FORMAT = "<7Q"


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero before every bit of each value, for Morton encoding."""
    table = np.arange(values.max() + 1)
    return sum((table >> bit & 1) << 2 * bit for bit in range(len(table).bit_length()))[
        values
    ]


class K2Treap:
    """A treap over a grid of side ``2 ** height`` with maximum value ``top``. Each array has one element per node."""

    def __init__(
        self,
        height: int,
        top: int,
        quadrants: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        deltas: np.ndarray,
    ):
        self.height, self.top = height, top
        self.quadrants = quadrants
        self.rows = rows
        self.columns = columns
        self.drops = deltas

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> "K2Treap":
        """Build a treap from one or more points with distinct coordinates."""
        height = int(max(rows.max(), columns.max())).bit_length()
        top = int(values.max())
        # A Morton code encodes the quadrant path to a point with two bits per level: the row bit, then the column bit.
        codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(codes)
        # Pack each point's value and index into one key, so that a cell's maximum also gives its argmax.
        codes = codes[order]
        keys = values[order].astype(np.int64) << 32 | np.arange(len(order))
        levels = []
        parent_cells = np.zeros(1, np.int64)
        parent_values = np.array([top])
        for level in range(height, -1, -1):
            if not len(codes):
                break
            cell_starts = np.flatnonzero(mark_run_starts(codes >> 2 * level))
            cells = codes[cell_starts] >> 2 * level
            max_keys = np.maximum.reduceat(keys, cell_starts)
            point_ids = order[max_keys & 0xFFFFFFFF]
            node_values = max_keys >> 32
            cell_mask = (1 << level) - 1
            parents = np.searchsorted(parent_cells, cells >> 2)
            quadrants = np.bincount(
                parents, 1 << (cells & 3), len(parent_cells)
            ).astype(np.uint8)
            levels.append(
                (
                    quadrants,
                    rows[point_ids] & cell_mask,
                    columns[point_ids] & cell_mask,
                    parent_values[parents] - node_values,
                )
            )
            remaining = keys != np.repeat(
                max_keys, np.diff(cell_starts, append=len(keys))
            )
            codes = codes[remaining]
            keys = keys[remaining]
            parent_cells = cells
            parent_values = node_values
        # Each level recorded the quadrant masks of its parent level, so realign them with their nodes.
        quadrants, *point_arrays = map(np.concatenate, zip(*levels))
        return cls(
            height,
            top,
            np.append(quadrants[1:], np.zeros(len(parent_cells), np.uint8)),
            *point_arrays
        )

    def to_bytes(self) -> bytes:
        nibbles = np.append(self.quadrants, np.zeros(len(self.quadrants) % 2, np.uint8))
        parts = [(nibbles[::2] | nibbles[1::2] << 4).tobytes()]
        parts += map(varbytes.pack, (self.rows, self.columns, self.drops))
        return b"".join(
            [
                struct.pack(
                    _HEADER_FORMAT,
                    self.height,
                    self.top,
                    len(self.quadrants),
                    *map(len, parts)
                ),
                *parts,
            ]
        )

    @classmethod
    def from_bytes(cls, packed: bytes | memoryview) -> "K2Treap":
        height, top, n_nodes, *sizes = struct.unpack_from(_HEADER_FORMAT, packed)
        nibbles, *parts = np.split(
            np.frombuffer(packed, np.uint8)[-sum(sizes) :], np.cumsum(sizes[:-1])
        )
        quadrants = np.stack([nibbles & 15, nibbles >> 4], axis=1).ravel()[:n_nodes]
        return cls(
            height,
            top,
            quadrants,
            *(varbytes.unpack(part.data, n_nodes).view(np.int32) for part in parts)
        )

    def children(self, nodes: np.ndarray, quadrant_bits: np.ndarray) -> np.ndarray:
        """Return each node's child in the quadrant given by a single-bit mask. The child must exist."""
        return self._first_children[nodes] + np.bitwise_count(
            self.quadrants[nodes] & (quadrant_bits - 1)
        )

    @cached_property
    def _first_children(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.quadrants)) + 1
