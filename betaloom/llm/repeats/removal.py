"""The Spark job that removes repeated passages from a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from betaloom.llm.batches import slice_batches, lengths_to_offsets
from betaloom.llm.corpus import select_hashed_texts
from betaloom.llm.repeats.anchors import find_shared_segments
from betaloom.llm.repeats.shards import blank_later_copies, find_repeated_ranges
from betaloom.runtime import materialize_with_cleanup, materialize

SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)
SLICE_BYTES = 4 << 20


def _deduplicate_texts(hashed_df: DataFrame) -> DataFrame:
    """Deduplicate texts by content hash, keeping the smallest ``doc_id`` for each."""
    texts_df = hashed_df.groupBy("address").agg(
        F.min("doc_id").alias("doc_id"), first("text").alias("text")
    )
    indexed_df = texts_df.withColumns(
        {"text_id": monotonically_increasing_id(), "n_bytes": F.length("text")}
    )
    return materialize(indexed_df, compact=True)


def _deduplicate_segment_bytes(segments_df: DataFrame) -> DataFrame:
    """Null out the bytes of segments that duplicate an earlier document's segment in the same batch."""
    return segments_df.mapInArrow(
        lambda batches: map(blank_later_copies, batches),
        segments_df.schema.toNullable(),
    )


def _extract_segments(
    texts_df: DataFrame, positions_df: DataFrame, length: int
) -> DataFrame:
    by_text_df = positions_df.groupBy("text_id").agg(
        collect_list(struct("start", "windows", "route")).alias("places")
    )
    return _deduplicate_segment_bytes(
        texts_df.join(by_text_df.hint("shuffle_hash"), "text_id")
        .select("text_id", "doc_id", "text", inline("places"))
        .withColumn("end", expr(f"start + windows + {length - 1}"))
        .selectExpr(
            "route",
            "text_id",
            "doc_id",
            "start",
            "end",
            "substring(text, start + 1, end - start) AS piece",
        )
    )


def _explode_windows(segments_df: DataFrame, length: int) -> DataFrame:
    """Explode segments into one row per window, using the window's content hash as its partition key."""
    windows_df = _deduplicate_segment_bytes(
        segments_df.selectExpr(
            "*", f"explode(sequence(start, end - {length})) AS first"
        ).selectExpr(
            "text_id",
            "doc_id",
            "first AS start",
            f"first + {length} AS end",
            f"substring(piece, first - start + 1, {length}) AS piece",
        )
    )
    return windows_df.withColumn(
        "route", expr("if(piece IS NULL, text_id, xxhash64(piece))")
    )


def _shard_segments(segments_df: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Repartition segments by ``route``, splitting those with a hot key into single windows to avoid skew."""
    route_sizes_df = materialize(
        segments_df.groupBy("route").agg(expr("sum(end - start) AS load")), compact=True
    )
    total_bytes, max_route_bytes = (
        route_sizes_df.agg(F.sum("load"), F.max("load")).fillna(0).first()
    )
    if max_route_bytes > (skew_threshold := shard_bytes // 8):
        hot_keys_df = materialize(route_sizes_df.where(col("load") > skew_threshold))
        windows_df = _explode_windows(
            segments_df.join(hot_keys_df, "route", "left_semi"), length
        )
        segments_df = segments_df.join(hot_keys_df, "route", "left_anti").unionByName(
            windows_df
        )
    n_shards = max(
        total_bytes // shard_bytes,
        segments_df.sparkSession.sparkContext.defaultParallelism,
    )
    return segments_df.repartition(n_shards, "route").sortWithinPartitions("route")


def _find_removal_ranges(
    hashed_df: DataFrame, length: int, shard_bytes: int, block: int
) -> DataFrame:
    """Return each text's hash (``address``), first document (``first_id``) and the ``ranges`` to remove from it."""
    texts_df = _deduplicate_texts(
        hashed_df.where(isnotnull("doc_id") & (F.length("text") >= length))
    )
    n_bytes = texts_df.agg(F.sum("n_bytes")).first()[0] or 0
    positions_df = materialize(
        find_shared_segments(texts_df, n_bytes, length), compact=True
    )
    segments_df = materialize(
        _extract_segments(texts_df, positions_df, length), compact=True
    )

    sharded_df = _shard_segments(
        segments_df.where("piece IS NOT NULL"), length, shard_bytes
    )
    repeats_df = sharded_df.mapInArrow(
        lambda shard: find_repeated_ranges(shard, length, block),
        "text_id bigint, start int, end int",
    )
    ranges_df = repeats_df.unionByName(
        segments_df.where("piece IS NULL").select(*repeats_df.columns)
    )
    by_text_df = ranges_df.groupBy("text_id").agg(
        collect_list(struct("start", "end")).alias("ranges")
    )
    return texts_df.join(by_text_df, "text_id", "left").selectExpr(
        "address", "doc_id AS first_id", "ranges"
    )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        texts, ranges = batch["text"].to_pylist(), batch["ranges"]
        offsets = lengths_to_offsets(ranges.value_lengths().fill_null(0).to_numpy())
        all_starts, all_ends = (
            column.to_numpy() for column in ranges.flatten().flatten()
        )
        removed_ranges = [[] for _ in texts]
        cleaned_texts = list(texts)
        for row in np.flatnonzero(np.diff(offsets)):
            starts, ends = (
                np.sort(column[offsets[row] : offsets[row + 1]])
                for column in (all_starts, all_ends)
            )
            has_gap = starts[1:] > ends[:-1]
            starts, ends = (
                starts[np.append(True, has_gap)].tolist(),
                ends[np.append(has_gap, True)].tolist(),
            )
            removed_ranges[row] = list(zip(starts, ends))
            cleaned_texts[row] = b"".join(
                texts[row][start:end] for start, end in zip([0, *ends], [*starts, None])
            )
        yield pa.record_batch(
            [
                batch["doc_id"],
                [len(text) for text in texts],
                removed_ranges,
                cleaned_texts,
            ],
            schema=RESULT_SCHEMA,
        )


def remove_repeats(
    docs_df: DataFrame,
    length: int = 50,
    shard_bytes: int = 8 << 20,
    block: int = 1 << 17,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges of UTF-8 bytes, and the
    ``kept`` bytes. A range boundary may split a character. Matches are computed on the original input and never span
    documents. Rows with the same ID are not deduplicated against each other, rows with a null ID are excluded from
    matching, and null text is treated as empty. Very long texts are compared in full.

    Each shard holds about ``shard_bytes`` of segments, and its suffixes are sorted ``block`` at a time, so a shard may
    be far larger than memory. Neither parameter affects the result.
    """
    if not 8 <= length <= 30_000:
        raise ValueError("Repeats must be from 8 to 30,000 bytes long")
    hashed_df = select_hashed_texts(docs_df)
    removals_df = materialize_with_cleanup(
        docs_df.sparkSession,
        lambda: _find_removal_ranges(hashed_df, length, shard_bytes, block),
    )
    full_range = array(struct(lit(0).alias("start"), F.length("text").alias("end")))
    ranges = when(expr("doc_id > first_id"), full_range).when(
        isnotnull("doc_id"), col("ranges")
    )
    annotated_df = hashed_df.join(removals_df, "address", "left").select(
        "doc_id", "text", ranges.alias("ranges")
    )
    return annotated_df.mapInArrow(_remove_ranges, from_arrow_schema(RESULT_SCHEMA))
