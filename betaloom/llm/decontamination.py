"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window. Identical windows
select the same k-gram, so joining on fingerprints finds every shared window. Each fingerprint stores the context around
its k-gram, so hits can be expanded to full windows and compared by text. Hashes only generate candidates; matches are exact.

Hits are joined to distinct fingerprints and windows rather than to items, which avoids join fan-out when many documents
and items share a passage. Item IDs are resolved once per group of documents whose windows match the same item sets.

Before the join, a fixed-size bitmap prefilters document fingerprints that are absent from the benchmark. Finding
passages does not shuffle the full texts, and there is no limit on benchmark size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from betaloom.llm.batches import (
    slice_batches,
    hash_ngrams,
    lengths_to_offsets,
    mark_run_starts,
    hash_words,
)
from betaloom.llm.corpus import select_hashed_texts, content_hash, encode_utf8
from betaloom.llm.spans import let, preceding_max_ends
from betaloom.operators.matching import matching
from betaloom.runtime import materialize, add_stage_boundary

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
BITMAP_BITS = 1 << 26
SLICE_BYTES = 1 << 20

# "words" holds the context spanning all windows that contain the k-gram; "position" is its starting word offset.
FINGERPRINT_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "window": pa.int32(),
        "position": pa.int32(),
        "words": pa.binary(),
    }
)


class _Winnower:
    """Tokenizes and hashes a batch of texts once, for reuse across window sizes."""

    def __init__(self, texts: Sequence[bytes], gram: int):
        self.texts = [text.translate(NORMALIZATION_TABLE).split() for text in texts]
        self.lengths = np.array([len(words) for words in self.texts], np.int64)
        self.starts = lengths_to_offsets(self.lengths)
        self.owners = np.repeat(np.arange(len(texts)), self.lengths)
        self.hashes = hash_words(self.texts)
        self.gram = gram

    def fingerprints(
        self, window: int, bitmap: np.ndarray | None = None
    ) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, fingerprint) for each k-gram whose hash is the leftmost minimum of a window."""
        if len(self.hashes) < window:
            return
        gram_size = min(self.gram, window)
        max_offset = window - gram_size
        gram_hashes = hash_ngrams(self.hashes, gram_size).view(np.int64)
        min_offsets = sliding_window_view(gram_hashes, max_offset + 1).argmin(axis=1)
        valid_starts = np.flatnonzero(
            self.owners[: len(min_offsets)] == self.owners[window - 1 :]
        )
        selected = valid_starts + min_offsets[valid_starts]
        selected = selected[mark_run_starts(selected)]
        if bitmap is not None:
            bits = gram_hashes[selected] % BITMAP_BITS
            selected = selected[(bitmap[bits >> 6] >> (bits & 63)) & 1 == 1]
        text_ids = self.owners[selected]
        for text_id, pos, gram_hash in zip(
            text_ids.tolist(),
            (selected - self.starts[text_ids]).tolist(),
            gram_hashes[selected].tolist(),
        ):
            start = max(pos - max_offset, 0)
            yield text_id, (
                gram_hash,
                window,
                start,
                b" ".join(self.texts[text_id][start : pos + window]),
            )


def _fingerprint_items(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            fingerprints = []
            for text in batch["text"].to_pylist():
                winnower = _Winnower([text], gram)
                fingerprints.append(
                    [
                        fp
                        for _, fp in winnower.fingerprints(
                            max(min(window, len(winnower.hashes)), 1)
                        )
                    ]
                )
            yield pa.record_batch([batch["item_id"], fingerprints], schema=schema)

    schema = pa.schema(
        {"item_id": pa.string(), "fingerprints": pa.list_(FINGERPRINT_TYPE)}
    )
    items = benchmark.select(
        benchmark["item_id"].cast("string"), encode_utf8("text").alias("text")
    )
    fingerprinted_items = items.mapInArrow(
        fingerprint_batches, from_arrow_schema(schema)
    )
    return fingerprinted_items.select("item_id", inline("fingerprints"))


def _build_bitmap(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap of hashes modulo ``BITMAP_BITS``. False positives add join input but do not affect results."""
    bitmap_words = (
        fingerprints.select(pmod("hash", lit(BITMAP_BITS)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _fingerprint_documents(
    docs: DataFrame, item_fingerprints: DataFrame, gram: int
) -> DataFrame:
    window_sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap(item_fingerprints))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            winnower = _Winnower(batch["text"].to_pylist(), gram)
            fingerprints = [[] for _ in range(len(batch))]
            for window in window_sizes:
                for text_id, fingerprint in winnower.fingerprints(window, bitmap.value):
                    fingerprints[text_id].append(fingerprint)
            yield pa.record_batch(
                [batch["doc_id"], batch["address"], winnower.lengths, fingerprints],
                schema=schema,
            )

    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "address": pa.binary(),
            "n_words": pa.int64(),
            "fingerprints": pa.list_(FINGERPRINT_TYPE),
        }
    )
    return select_hashed_texts(docs).mapInArrow(
        fingerprint_batches, from_arrow_schema(schema)
    )


def _expand_to_windows(fingerprints: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each fingerprint's context into one row per window, with its ``text``, ``start`` and ``end``."""
    tokenized = fingerprints.withColumn(
        "words", split(col("words").cast("string"), " ")
    )
    return tokenized.selectExpr(
        "*", "explode(sequence(0, size(words) - window)) AS skipped"
    ).selectExpr(
        *passthrough_cols,
        "array_join(slice(words, skipped + 1, window), ' ') AS text",
        "position + skipped AS start",
        "position + skipped + window AS end",
    )


class _CandidateSearch:
    """Holds the ``scanned`` documents and their ``candidates``: windows around fingerprints shared with the benchmark."""

    def __init__(self, docs: DataFrame, benchmark: DataFrame, window: int, gram: int):
        item_fingerprints = materialize(_fingerprint_items(benchmark, window, gram))
        indexed_docs = _fingerprint_documents(docs, item_fingerprints, gram).withColumn(
            "row", monotonically_increasing_id()
        )
        self.scanned = materialize(indexed_docs)
        self.item_windows = _expand_to_windows(item_fingerprints, "item_id").select(
            "text", "item_id"
        )
        hits = matching(
            self.scanned.select("row", "address", inline("fingerprints")),
            item_fingerprints,
            "hash",
            "window",
        )
        self.candidates = _expand_to_windows(hits, "row", "address")


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. The input must be sorted."""

    def merge(max_ends: Column) -> Column:
        group_starts = array_compact(
            transform(
                ranges, lambda span, i: when((i == 0) | (span.start > max_ends[i]), i)
            )
        )

        def build_range(first_idx: Column, next_idx: Column) -> Column:
            return struct(
                ranges[first_idx].start.alias("start"),
                max_ends[nvl(next_idx, size(ranges))].alias("end"),
            )

        return let(
            group_starts,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), build_range
            ),
        )

    return let(preceding_max_ends(ranges), merge)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``address`` (content hash), ``n_words`` and the matched ``passages`` and ``items`` per row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of a benchmark item; shorter items form a single window, and items with no words have none.
    Passages are the merged word ranges (``start``, exclusive ``end``) of matching windows. Items are distinct IDs as
    sorted strings; an item with a null ID still matches but is not listed. Null text is treated as empty, and long text
    is never truncated. ``gram`` affects performance only.
    """
    search = _CandidateSearch(docs, benchmark, window, gram)
    # Represent the set of items containing each window as a 128-bit digest.
    item_set_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2))
    ).alias("holders")
    windows = materialize(
        search.item_windows.distinct().groupBy("text").agg(item_set_hash)
    )
    representative_windows = windows.groupBy("holders").agg(F.min("text").alias("text"))
    item_set_members = search.item_windows.join(
        add_stage_boundary(representative_windows), "text"
    ).select("holders", "item_id")

    matches_by_row = search.candidates.join(windows, "text").groupBy("row")
    ranges = collect_set(struct("start", "end"))
    item_sets = sort_array(collect_set("holders"))
    hits = matches_by_row.agg(ranges.alias("ranges"), item_sets.alias("sets"))
    hits = materialize(
        hits.withColumn("kind", content_hash(col("sets").cast("string")))
    )
    item_sets_by_kind = hits.dropDuplicates(["kind"]).select(
        "kind", explode("sets").alias("holders")
    )
    items_by_kind = (
        item_sets_by_kind.join(item_set_members, "holders")
        .groupBy("kind")
        .agg(collect_set("item_id").alias("items"))
    )
    # Give each uncontaminated row a unique join key to avoid null-key skew.
    docs_with_hits = search.scanned.join(hits, "row", "left").withColumn(
        "kind", coalesce("kind", unhex(F.hex("row")))
    )
    return docs_with_hits.join(
        add_stage_boundary(items_by_kind), "kind", "left"
    ).select(
        "doc_id",
        "address",
        "n_words",
        coalesce(let(sort_array("ranges"), _merge_ranges), array()).alias("passages"),
        coalesce(sort_array("items"), array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop documents of any length that contain a benchmark window. Keeps all columns, and rows with no words."""
    search = _CandidateSearch(docs, benchmark, window, gram)
    contaminated = materialize(
        matching(search.candidates, search.item_windows, "text")
        .select("address")
        .distinct()
    )
    return docs.join(
        contaminated, content_hash(docs["text"]) == contaminated["address"], "left_anti"
    )
