"""PII detection and redaction. Rows are processed independently, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat, lit, struct, transform

from betaloom.llm.corpus import unique_column_name, null_to_empty
from betaloom.llm.pii.candidates import KINDS, find_base_spans, candidates
from betaloom.llm.pii.model import SpanModel
from betaloom.llm.spans import (
    as_span,
    let,
    preceding_max_ends,
    redact_rows,
    sort_by_key,
)


def _combine_spans(base_spans: Column, accepted_spans: Column) -> Column:
    """Return all base spans plus the accepted candidates not contained in another span, sorted by kind and start."""

    def tag_spans(spans: Column, is_base: bool) -> Column:
        return transform(
            spans,
            lambda span: as_span(span.kind, span).withField("certain", lit(is_base)),
        )

    def drop_nested_candidates(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span.certain | (span.end > max_ends[i])
            )

        return let(preceding_max_ends(spans), filter_by_max_end)

    all_spans = concat(tag_spans(base_spans, True), tag_spans(accepted_spans, False))
    filtered_spans = let(
        sort_by_key(all_spans, lambda span: [span.start, -span.end, ~span.certain]),
        drop_nested_candidates,
    )
    sorted_spans = sort_by_key(
        filtered_spans,
        lambda span: [array_position(lit(list(KINDS)), span.kind), span.start],
    )
    return transform(sorted_spans, lambda span: as_span(span.kind, span))


def find_personal_data(
    docs: DataFrame, model: SpanModel, column: str = "personal_data"
) -> DataFrame:
    """Add a struct column with each text's rule-based ``base`` spans and all of its detected ``spans``.

    The model can add spans but never removes a base span. A null text has no spans. If ``column`` already exists, it is
    replaced. Long texts are searched without truncation.
    """
    text = null_to_empty("text")
    accepted_spans = F.filter(model.scored(column), model.accepts)
    detections = let(
        find_base_spans(text),
        lambda base: struct(
            base.alias("base"), _combine_spans(base, accepted_spans).alias("spans")
        ),
    )
    return docs.withColumn(column, candidates(text)).withColumn(column, detections)


def redact_personal_data(
    docs: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Null texts and texts without PII are unchanged.

    If given, ``length_column`` names a text length column to update after redaction.
    """
    column = unique_column_name(docs, "personal_data")
    annotated_docs = find_personal_data(docs, model, column)
    return redact_rows(
        annotated_docs.withColumn(column, col(column)["spans"]), column, length_column
    )
