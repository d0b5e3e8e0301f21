"""Executor-side helpers for processing Arrow batches of text."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Estimated per-row overhead, which keeps slices bounded even when all texts are empty.
ROW_BYTES = 64

# Parquet options for tables with megabyte-sized rows, so that writers and readers buffer only a few rows at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with at most ``max_bytes`` of ``column`` data, plus one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        starts = np.flatnonzero(
            mark_run_starts((np.cumsum(row_sizes) - row_sizes) // max_bytes)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. The input must not contain nulls."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    return concatenated[0].as_py(), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def dictionary_encode_segments(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split ``data`` at ``offsets`` and return the distinct segments in first-seen order and each segment's index."""
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_at_spaces(text: bytes) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split text on spaces and return the distinct words, plus each occurrence's dictionary index and byte offset."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(text, np.uint8) != 0x20, prepend=False, append=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    return (
        *dictionary_encode_segments(
            text.translate(None, b" "), lengths_to_offsets(ends - starts)
        ),
        starts,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with good avalanche properties."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(tokenized_texts: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Return a flat array of 64-bit hashes, one per word across all texts."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(tokenized_texts)),
        np.uint64,
        sum(map(len, tokenized_texts)),
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` hashes, indexed by the window's start position."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:ngram_count]
    for offset in range(1, ngram_size):
        ngram_hashes = splitmix64(ngram_hashes) + hashes[offset : offset + ngram_count]
    return ngram_hashes
