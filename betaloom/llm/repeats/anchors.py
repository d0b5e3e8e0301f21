"""Finds segments that may contain a repeated window and assigns each a partition key (``route``).

Every byte window selects a long substring as its anchor, based only on its content (the mod-minimizer of Groot
Koerkamp and Pibiri 2024). A segment (or piece) is a run of windows that select the same anchor position. Identical
windows have identical anchors, so a segment whose anchor appears in no other text contains no repeat, and the
remaining segments can be sharded by anchor without missing any repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from betaloom.llm.batches import (
    slice_batches,
    splitmix64,
    lengths_to_offsets,
    mark_run_starts,
)

# Bytes of text per hashing chunk, per map-side combine batch, and per anchor comparison bucket.
HASH_BYTES = 1 << 17
COMBINE_BYTES = 8 << 20
BUCKET_BYTES = 4 << 20

SEGMENT_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int16(),
        "route": pa.int64(),
    }
)
RECORD_DTYPE = np.dtype(
    [
        ("text_id", "i8"),
        ("start", "i4"),
        ("windows", "i2"),
        ("route", "i8"),
        ("reported", "?"),
    ]
)


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def choose_anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor hash of each segment in ``data``."""
    n_candidates = (length - 5) // 3
    n_seeds = 3 * n_candidates
    anchor_length = length - n_candidates + 1
    words = _sliding_uint64(data)
    # The high 32 bits of a key hold the hash of a 6- to 8-byte seed, and the low 32 bits hold its position.
    keys = words[: len(data) - length + n_seeds] * np.uint64(
        (0x9E3779B97F4A7C15 << 8 * (n_seeds + 7 - length)) % 2**64
    )
    keys.view(np.uint32)[::2] = np.arange(len(keys), dtype=np.uint32)
    n_covered = 1
    while n_covered < n_seeds:
        step = min(n_covered, n_seeds - n_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered = n_covered + step
    min_positions = keys.astype(np.uint32)
    window_starts = np.arange(len(keys), dtype=np.uint32)
    positions = min_positions - (min_positions - window_starts) // np.uint32(
        n_candidates
    ) * np.uint32(n_candidates)

    starts = np.flatnonzero(mark_run_starts(positions))
    positions = positions[starts].astype(np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, anchor_length - 8, 8), anchor_length - 8]:
        hashes = splitmix64(hashes + words[positions + offset])
    return starts, hashes


def _segment_texts(batch: pa.RecordBatch, length: int, n_buckets: int) -> np.ndarray:
    """Split texts, each at least one window long, into segments. The high 32 bits of a route are its bucket."""
    texts = batch["text"].to_pylist()
    offsets = lengths_to_offsets([len(text) for text in texts])
    data = b"".join(texts)
    chunk_offsets = range(0, len(data) - length + 1, HASH_BYTES)
    anchors = [
        choose_anchors(data[offset : offset + HASH_BYTES + length - 1], length)
        for offset in chunk_offsets
    ]
    starts = np.concatenate(
        [
            offset + local_starts
            for offset, (local_starts, _) in zip(chunk_offsets, anchors)
        ]
    )
    hashes = np.concatenate([chunk_hashes for _, chunk_hashes in anchors])

    # Start a new segment at each text boundary and drop windows that cross into the next text.
    insert_at = np.searchsorted(starts, offsets[:-1], "right")
    starts = np.insert(starts, insert_at, offsets[:-1])
    hashes = np.insert(hashes, insert_at, hashes[insert_at - 1])
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[text_indices + 1] - length + 1
        )
        - starts
    )
    nonempty = np.flatnonzero(window_counts > 0)
    text_indices = text_indices[nonempty]
    hashes = hashes[nonempty]

    segments = np.zeros(len(nonempty), RECORD_DTYPE)
    segments["text_id"] = batch["text_id"].to_numpy()[text_indices]
    segments["start"], segments["windows"] = (
        starts[nonempty] - offsets[text_indices],
        window_counts[nonempty],
    )
    segments["route"] = hashes // np.uint64(2**32 // n_buckets + 1)
    return segments


def _find_shared_routes(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments newly found to share a route with another text, and those to shuffle, sorted by route.

    One representative per shared route is enough for other batches to match against. Segments of all other routes
    are still unresolved, so they must all be shuffled.
    """
    order = np.argsort(pieces["route"])
    is_run_start = mark_run_starts(pieces["route"][order])
    run_starts = np.flatnonzero(is_run_start)
    text_changes = np.cumsum(mark_run_starts(pieces["text_id"][order]))
    run_lengths = np.diff(run_starts, append=len(order))
    is_shared = np.repeat(
        text_changes[run_starts + run_lengths - 1] > text_changes[run_starts],
        run_lengths,
    )
    matched = pieces.take(order[is_shared])
    to_shuffle = pieces.take(order[is_run_start | ~is_shared])
    to_shuffle["reported"] |= is_shared[is_run_start | ~is_shared]
    return matched[~matched["reported"]], to_shuffle


def _pack_records(pieces: np.ndarray) -> bytes:
    """Serialize records in byte-transposed order for better compression."""
    return pieces.view(np.uint8).reshape(-1, RECORD_DTYPE.itemsize).T.tobytes()


def _unpack_records(data: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(data, np.uint8).reshape(RECORD_DTYPE.itemsize, -1).T.tobytes(),
        RECORD_DTYPE,
    )


def find_shared_segments(texts: DataFrame, n_bytes: int, length: int) -> DataFrame:
    """Return the segments (``text_id``, ``start``, ``windows``, ``route``) whose route also occurs in another text.

    A map-side combine emits one representative per shared route, so passages common to many texts do not cause skew.
    Segments already matched on the map side pass through the shuffle in separate groups with negative bucket IDs.
    """
    n_buckets = n_bytes // BUCKET_BYTES + 1

    def combine_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", COMBINE_BYTES):
            matched, to_shuffle = _find_shared_routes(
                _segment_texts(batch, length, n_buckets)
            )
            buckets = to_shuffle["route"] >> 32
            bucket_starts = np.flatnonzero(mark_run_starts(buckets))
            group_keys = [
                -1 - batch["text_id"][0].as_py(),
                *buckets[bucket_starts].tolist(),
            ]
            payloads = [
                _pack_records(segments)
                for segments in (matched, *np.split(to_shuffle, bucket_starts[1:]))
            ]
            yield pa.record_batch({"bucket": group_keys, "pieces": payloads})

    def reduce_bucket(group: pa.Table) -> pa.Table:
        segments = np.concatenate(
            [_unpack_records(data) for data in group["pieces"].to_pylist()]
        )
        matched = (
            segments
            if group["bucket"][0].as_py() < 0
            else _find_shared_routes(segments)[0]
        )
        return pa.table(
            [np.ascontiguousarray(matched[name]) for name in SEGMENT_SCHEMA.names],
            schema=SEGMENT_SCHEMA,
        )

    packed_df = texts.select("text_id", "text").mapInArrow(
        combine_segments, "bucket bigint, pieces binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(
        reduce_bucket, from_arrow_schema(SEGMENT_SCHEMA)
    )
