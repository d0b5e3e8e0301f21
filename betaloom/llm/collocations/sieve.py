"""A size-bounded Bloom filter for phrase membership tests inside tasks.

The filter has no false negatives but may have false positives. The result depends only on the phrase, so any phrase
that passes is counted in every task and its total is exact. A higher false positive rate only adds work.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    expr,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    xxhash64,
)

BITS_PER_PHRASE = 64
MAX_BITS = 1 << 28

_SPARK_SEED = 42
_ROTATION_BITS = 17


def xxhash64_words(lang: str, words: pa.StringArray) -> np.ndarray:
    """Hash each word, matching Spark's ``xxhash64(lang, word)``."""
    seed = xxhash.xxh64_intdigest(lang.encode(), _SPARK_SEED)
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh64_intdigest(word, seed) for word in word_bytes),
        np.uint64,
        len(words),
    )


def extend_phrase_hashes(phrase_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each phrase hash with the hash of the next word."""
    return (
        phrase_hashes << np.uint64(_ROTATION_BITS)
        | phrase_hashes >> np.uint64(64 - _ROTATION_BITS)
    ) ^ words


def _phrase_hash() -> Column:
    def extend_hash(acc: Column, word: Column) -> Column:
        rotated = shiftleft(acc, _ROTATION_BITS).bitwiseOR(
            shiftrightunsigned(acc, 64 - _ROTATION_BITS)
        )
        return rotated.bitwiseXOR(xxhash64("lang", word))

    return aggregate(split("phrase", " "), lit(0).cast("bigint"), extend_hash)


class PhraseBloomFilter(NamedTuple):
    bits: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (64 * len(self.bits) - 1)
        return self.bits[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1


def build_bloom_filter(phrases: DataFrame, count: int) -> PhraseBloomFilter:
    """Build a Bloom filter over ``lang`` and ``phrase``, sized for about ``count`` rows."""
    num_bits = min(BITS_PER_PHRASE << count.bit_length(), MAX_BITS)
    sparse_bitmap = (
        phrases.select(_phrase_hash().bitwiseAND(num_bits - 1).alias("place"))
        .groupBy(shiftright("place", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(place & 63))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(num_bits // 64, np.int64)
    bits[sparse_bitmap["word"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return PhraseBloomFilter(bits)
