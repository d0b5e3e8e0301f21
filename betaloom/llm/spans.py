"""Column expressions for text spans: structs with ``kind``, ``start`` and ``end`` fields.

Offsets are zero-based code point positions, and ends are exclusive. All expressions are row-local and run in near-linear
time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 40
BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Referenced directly in a lambda, it is recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan under an associative operation, in log n passes of doubling stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return let(values.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str, only_if: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, which must not match the empty string.

    Each match has ``start``, ``end`` and ``value`` fields, plus ``before`` and ``after`` context that stops at adjacent
    matches. ``only_if`` is a cheap prefilter that must hold for every text with a match; other texts are skipped.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(prefix_scan(offset_deltas, lambda a, b: a + b), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        )

    matches = let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)
    return coalesce(matches if only_if is None else when(only_if, matches), array())


def as_span(kind: Column, match: Column) -> Column:
    return struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def sort_by_key(items: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort an array by the expressions that ``key`` returns for each element."""

    def with_sort_keys(item: Column) -> Column:
        return struct(
            *(part.alias(f"key{i}") for i, part in enumerate(key(item))),
            item.alias("item"),
        )

    return sort_array(transform(items, with_sort_keys))["item"]


def preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last. Spans must be sorted by start."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans share the first span's placeholder. Null text stays null."""

    def build_redacted_text(
        sorted_spans: Column, max_ends: Column, blocks: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (offset / BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return substr(block_text, start % BLOCK_CHARS + 1, end - start)

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), placeholder),
            )

        return concat_ws(
            "",
            transform(sorted_spans, redact_segment),
            slice_text(element_at(max_ends, -1), F.length(text)),
        )

    def redact_if_nonempty(sorted_spans: Column) -> Column:
        # Seeking to a character offset in UTF-8 takes linear time, so split the text into short blocks for lookups.
        text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
        redacted = let(
            preceding_max_ends(sorted_spans),
            lambda max_ends: let(
                text_blocks,
                lambda blocks: build_redacted_text(sorted_spans, max_ends, blocks),
            ),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return let(
        sort_by_key(spans, lambda span: [span.start, -span.end]), redact_if_nonempty
    )


def redact_rows(
    df: DataFrame, spans_column: str, length_column: str | None = None
) -> DataFrame:
    """Redact ``text`` using ``spans_column``, then drop that column. Update ``length_column`` for redacted rows."""
    df = df.withColumn("text", redact_text(col("text"), col(spans_column)))
    if length_column:
        length = when(size(spans_column) > 0, F.length("text")).otherwise(
            col(length_column)
        )
        df = df.withColumn(length_column, length)
    return df.drop(spans_column)
