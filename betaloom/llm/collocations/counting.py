"""Count words and phrases in a corpus. Each task pre-aggregates its counts before the shuffle.

Phrases are counted by scanning *blocks*: chunks of text in one language, each dictionary-encoded with its own word
list. Words that are too rare to be part of a phrase are replaced with delimiters, and isolated words are dropped.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from betaloom.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    slice_batches,
    flatten_texts,
    split_at_spaces,
)
from betaloom.llm.collocations.sieve import (
    PhraseBloomFilter,
    extend_phrase_hashes,
    xxhash64_words,
)
from betaloom.runtime import materialize

SLICE_BYTES = 8 << 20

# Phrases never span these delimiters. They are normalized to a single token, which always has id 0.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_DELIMITER_ID = 0
_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
).lower()


def _tokenize_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.StringArray, np.ndarray]]:
    """Yield (language, distinct words, word ids) per slice and language, with a delimiter at both ends of each text."""
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        delimited = pa.table(
            {
                "lang": batch["lang"],
                "text": pc.binary_join_element_wise(batch["text"], "", "\n"),
            }
        )
        grouped = delimited.group_by("lang", use_threads=False).aggregate(
            [("text", "list")]
        )
        for lang, texts in zip(grouped["lang"].to_pylist(), grouped["text_list"]):
            buffer, _ = flatten_texts(texts.values)
            words, word_ids, _ = split_at_spaces(
                b"\n " + buffer.translate(_NORMALIZATION_TABLE).replace(b"\n", b" \n ")
            )
            yield lang, words, word_ids


def _aggregate_counts(counts: DataFrame, *extra_aggs: str) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(
        F.sum("a").alias("a"), *map(expr, extra_aggs)
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count words per ``lang``, returning each word as ``phrase`` and its count as ``a``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, word_ids in _tokenize_by_language(batches):
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(words)),
                    "phrase": words,
                    "a": np.bincount(word_ids),
                }
            )[1:]

    return _aggregate_counts(
        texts.mapInArrow(count_batches, "lang string, phrase string, a bigint")
    )


def materialize_blocks(
    texts: DataFrame, frequent_words: PhraseBloomFilter
) -> DataFrame:
    bits_broadcast = texts.sparkSession.sparkContext.broadcast(frequent_words.bits)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, word_ids in _tokenize_by_language(batches):
            hashes = xxhash64_words(lang, words)
            keep_mask = PhraseBloomFilter(bits_broadcast.value).passes(hashes)
            keep_mask[_DELIMITER_ID] = True
            word_ids = np.where(
                keep_mask, np.cumsum(keep_mask) - 1, _DELIMITER_ID
            ).astype(np.min_scalar_type(keep_mask.sum()))[word_ids]
            is_word = word_ids != _DELIMITER_ID
            in_phrase = is_word & (np.roll(is_word, 1) | np.roll(is_word, -1))
            if in_phrase.any():
                block = {
                    "lang": [lang],
                    "words": pa.ListArray.from_arrays(
                        [0, keep_mask.sum()], words.filter(keep_mask)
                    ),
                    "hashes": [hashes[keep_mask].tobytes()],
                    "numbers": [
                        np.insert(
                            word_ids[in_phrase | np.roll(in_phrase, 1)],
                            0,
                            _DELIMITER_ID,
                        ).tobytes()
                    ],
                }
                yield pa.record_batch(block)

    blocks = texts.mapInArrow(
        build_blocks, "lang string, words array<string>, hashes binary, numbers binary"
    )
    return materialize(blocks, options=LARGE_ROW_PARQUET_OPTIONS)


class _TokenBlock:
    def __init__(self, row: pa.StructScalar):
        self.lang = row["lang"]
        self.words = row["words"].values
        self.hashes = np.frombuffer(row["hashes"].as_py(), np.uint64)
        self.numbers = np.frombuffer(
            row["numbers"].as_py(), np.min_scalar_type(len(self.words))
        )

    def occurrences(
        self, bloom_filter: PhraseBloomFilter, max_words: int
    ) -> Iterator[np.ndarray]:
        """Yield the start positions of matching phrases for each length from 1 to ``max_words``.

        A phrase matches if it and all its prefixes pass the Bloom filter.
        """
        starts = np.flatnonzero(
            bloom_filter.passes(self.hashes).take(self.numbers)
            & (self.numbers != _DELIMITER_ID)
        )
        hashes = self.hashes.take(self.numbers[starts])
        yield starts
        for length in range(1, max_words):
            next_word_ids = self.numbers[starts + length]
            hashes = extend_phrase_hashes(hashes, self.hashes.take(next_word_ids))
            match_indices = np.flatnonzero(
                (next_word_ids != _DELIMITER_ID) & bloom_filter.passes(hashes)
            )
            starts = starts[match_indices]
            hashes = hashes[match_indices]
            yield starts

    def tally(
        self, starts: np.ndarray, length: int, neighbors: bool = False
    ) -> pa.Table:
        """Count the occurrences of each phrase of ``length`` words at the given start positions.

        With ``neighbors``, also return the adjacent word on each side, or null if it varies or is a delimiter.
        """
        keys = [f"word{offset}" for offset in range(length)]
        neighbor_offsets = {"before": -1, "after": length} if neighbors else {}
        offsets = dict(zip(keys, range(length))) | neighbor_offsets
        occurrences = pa.table(
            {name: self.numbers[starts + offset] for name, offset in offsets.items()}
        )
        neighbor_aggs = [
            (side, agg) for side in neighbor_offsets for agg in ("min", "max")
        ]
        counts = occurrences.group_by(keys, use_threads=False).aggregate(
            [([], "count_all"), *neighbor_aggs]
        )
        phrases = pc.binary_join_element_wise(
            *(self.words.take(counts[key]) for key in keys), " "
        )
        columns = {
            "lang": pa.repeat(self.lang, len(counts)),
            "phrase": phrases,
            "a": counts["count_all"],
        }
        for side in neighbor_offsets:
            min_ids = counts[f"{side}_min"].to_numpy()
            max_ids = counts[f"{side}_max"].to_numpy()
            columns[side] = self.words.take(
                pa.array(
                    min_ids, mask=(min_ids != max_ids) | (min_ids == _DELIMITER_ID)
                )
            )
        return pa.table(columns)


def _scan_blocks(
    blocks: DataFrame,
    bloom_filter: PhraseBloomFilter,
    count_block: Callable[..., Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    bits_broadcast = blocks.sparkSession.sparkContext.broadcast(bloom_filter.bits)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            for table in count_block(
                _TokenBlock(row), PhraseBloomFilter(bits_broadcast.value)
            ):
                yield from table.to_batches()

    return blocks.mapInArrow(scan_batches, schema)


def count_extensions(
    blocks: DataFrame, prefix_filter: PhraseBloomFilter, length: int
) -> DataFrame:
    """Return the count ``a`` of each phrase of ``length`` words whose proper prefixes all pass the Bloom filter."""

    def count_block(
        block: _TokenBlock, bloom_filter: PhraseBloomFilter
    ) -> Iterator[pa.Table]:
        *_, starts = block.occurrences(bloom_filter, length - 1)
        yield block.tally(
            starts[block.numbers[starts + length - 1] != _DELIMITER_ID], length
        )

    return _aggregate_counts(
        _scan_blocks(
            blocks, prefix_filter, count_block, "lang string, phrase string, a bigint"
        )
    )


def count_phrases(
    blocks: DataFrame, phrase_filter: PhraseBloomFilter, max_words: int
) -> DataFrame:
    """Return the count ``a`` of each multi-word phrase that passes the Bloom filter along with all its prefixes.

    A phrase is flagged as ``absorbed`` if it is always preceded by the same word or always followed by the same word.
    """

    def count_block(
        block: _TokenBlock, bloom_filter: PhraseBloomFilter
    ) -> Iterator[pa.Table]:
        for length, starts in enumerate(block.occurrences(bloom_filter, max_words), 1):
            if length > 1:
                yield block.tally(starts, length, neighbors=True)

    counts = _scan_blocks(
        blocks,
        phrase_filter,
        count_block,
        "lang string, phrase string, a bigint, before string, after string",
    )
    absorbed_sql = " OR ".join(
        f"(count({side}) = count(*) AND min({side}) = max({side}))"
        for side in ("before", "after")
    )
    return _aggregate_counts(counts, f"{absorbed_sql} AS absorbed")
