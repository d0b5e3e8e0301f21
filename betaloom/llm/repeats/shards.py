"""Finds repeated substrings among the segments of one shard.

A segment is a row with ``text_id``, ``doc_id``, ``start``, ``end`` and its bytes in ``piece``. A null ``piece`` means
the entire segment is already known to be a duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from betaloom.llm.batches import mark_run_starts
from betaloom.llm.repeats.induced_sort import build_suffix_array
from betaloom.llm.repeats.spill import ArrayWriter, allocate_array

RANGE_SCHEMA = pa.schema(
    {"text_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)


def blank_later_copies(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Null out duplicate segment bytes in all but the earliest document, so they are shuffled and sorted once."""
    codes = pc.dictionary_encode(
        pieces["piece"], null_encoding="encode"
    ).indices.to_numpy()
    doc_ids = pieces["doc_id"].to_numpy()
    min_doc_ids = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    deduplicated_bytes = pc.if_else(doc_ids > min_doc_ids[codes], None, pieces["piece"])
    return pieces.set_column(
        pieces.schema.get_field_index("piece"), "piece", deduplicated_bytes
    )


def _filter_shared_routes(
    pieces: pa.RecordBatch, boundary_routes: np.ndarray
) -> pa.RecordBatch:
    """Keep segments whose route spans documents or may continue in another batch. Input must be sorted by route."""
    routes = pieces["route"].to_numpy()
    is_shared = mark_run_starts(pieces["doc_id"].to_numpy()) & ~mark_run_starts(routes)
    return pieces.filter(np.isin(routes, np.append(routes[is_shared], boundary_routes)))


def mark_repeated_windows(
    text: np.ndarray, ends: np.ndarray, doc_ids: np.ndarray, length: int, block: int
) -> np.ndarray:
    """Mark the start of each window in the concatenated segments that also occurs in an earlier document.

    Identical windows are adjacent in the suffix array. When a run of them crosses a block boundary, the windows from
    the earliest document seen so far carry over to the next block.
    """
    is_repeated = allocate_array(len(text), bool, block)
    carryover = np.empty(0, np.int64)
    for starts, lcp in build_suffix_array(text, length, block):
        is_run_start = lcp < length
        candidates = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], False))
        )
        run_ids = np.concatenate(
            [np.zeros(len(carryover), np.int64), np.cumsum(is_run_start[candidates])]
        )
        starts = np.concatenate([carryover, starts[candidates]])
        last_run_id = run_ids[-1]

        segment_indices = np.searchsorted(ends, starts, "right")
        in_bounds = starts + length <= ends[segment_indices]
        starts = starts[in_bounds]
        run_ids = run_ids[in_bounds]
        window_doc_ids = doc_ids[segment_indices[in_bounds]]
        min_doc_ids = np.full(last_run_id + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, run_ids, window_doc_ids)
        in_later_doc = window_doc_ids > min_doc_ids[run_ids]
        is_repeated[starts[in_later_doc]] = True
        carryover = starts[~in_later_doc & (run_ids == last_run_id)]
    return is_repeated


def find_repeated_ranges(
    shard: Iterator[pa.RecordBatch], length: int, block: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by repeated windows, given segments sorted by ``route``. Ranges may overlap."""
    text_writer = ArrayWriter(np.uint8)
    writers = {name: ArrayWriter(np.int64) for name in ("text_id", "doc_id", "end")}
    ends = ArrayWriter(np.int64)
    for segments in map(blank_later_copies, shard):
        is_duplicate = segments["piece"].is_null()
        yield segments.filter(is_duplicate).select(RANGE_SCHEMA.names).cast(
            RANGE_SCHEMA
        )
        segments = _filter_shared_routes(
            segments.filter(pc.invert(is_duplicate)),
            segments["route"].to_numpy()[[0, -1]],
        )
        ends.append(
            text_writer.size
            + np.cumsum(pc.binary_length(segments["piece"]).to_numpy(), dtype=np.int64)
        )
        text_writer.append(
            np.frombuffer(
                b"".join(segments["piece"].to_numpy(zero_copy_only=False)), np.uint8
            )
        )
        for name, writer in writers.items():
            writer.append(segments[name].to_numpy())

    ends, (text_ids, doc_ids, ends_in_text) = ends.finish(), (
        writer.finish() for writer in writers.values()
    )
    is_repeated = mark_repeated_windows(
        text_writer.finish(), ends, doc_ids, length, block
    )
    for offset in range(0, len(is_repeated), block):
        window_starts = np.flatnonzero(is_repeated[offset : offset + block]) + offset
        run_starts = np.flatnonzero(
            mark_run_starts(window_starts - np.arange(len(window_starts)))
        )
        segments = np.searchsorted(ends, window_starts[run_starts], "right")
        starts = window_starts[run_starts] - ends[segments] + ends_in_text[segments]
        sizes = np.diff(run_starts, append=len(window_starts)) + length - 1
        yield pa.record_batch(
            [text_ids[segments], starts, starts + sizes], RANGE_SCHEMA.names
        ).cast(RANGE_SCHEMA)
