"""Regex extraction of definite PII (base spans) and possible PII (candidate spans), with features for the latter.

The patterns match only from the start of a run and use possessive quantifiers, so long runs of digits or letters
cause neither quadratic backtracking nor stack overflows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from betaloom.llm.spans import as_span, find_matches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("double") <= 255, lit(False)),
    )


class PiiPattern(NamedTuple):
    """A Java regex for one PII kind. It runs only on texts that match the cheaper prefilter regex ``needs``."""

    kind: str
    needs: str
    pattern: str
    check: Callable[[Column], Column] | None = None


BASE_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiPattern(
        "ip", r"\d", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    PiiPattern(
        "card",
        r"\d",
        r"[0-9](?:[ -]?+[0-9])++",
        lambda v: length(_extract_digits(v)).between(16, 19) & passes_luhn(v),
    ),
    PiiPattern(
        "phone",
        r"\d",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: length(_extract_digits(v)).between(8, 15),
    ),
)

_AT = r"[\[({](?i:at)[\])}]"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"
CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        f"@|{_AT}",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+ ?(?:@|{_AT}) ?[\w-]++(?:{_DOT}[\w-]++){{1,8}}+",
    ),
    PiiPattern("ip", r"\d", r"(?<![\d.])\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    PiiPattern(
        "ip", r"\d", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"
    ),
    PiiPattern("card", r"\d", r"(?<!\w)\d{13,19}+(?!\w)"),
    PiiPattern(
        "card",
        r"\d",
        r"(?<![\w-])\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\w)",
    ),
    PiiPattern(
        "phone",
        r"\d",
        r"(?<![\w+])(?:\+?\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\w)",
    ),
    PiiPattern(
        "phone", r"\d", r"(?<![\w+.-])\(?0\d{1,4}\)?(?:[ ./-]\d{2,8}){1,4}(?!\w)"
    ),
    PiiPattern("ssn", r"\d", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"),
)


def _concat_pattern_spans(
    text: Column,
    patterns: tuple[PiiPattern, ...],
    to_spans: Callable[[PiiPattern, Column], Column],
) -> Column:
    groups = []
    for prefilter in dict.fromkeys(pattern.needs for pattern in patterns):
        span_arrays = [
            to_spans(pattern, find_matches(text, pattern.pattern))
            for pattern in patterns
            if pattern.needs == prefilter
        ]
        groups.append(
            when(text.rlike(prefilter), concat(*span_arrays)).otherwise(array())
        )
    return concat(*groups)


def find_base_spans(text: Column) -> Column:
    """Return spans of well-formed emails, IP addresses, card numbers and phone numbers, sorted by kind and start."""

    def to_valid_spans(pattern: PiiPattern, matches: Column) -> Column:
        valid_matches = (
            F.filter(matches, lambda match: pattern.check(match.value))
            if pattern.check
            else matches
        )
        return transform(valid_matches, lambda match: as_span(lit(pattern.kind), match))

    return _concat_pattern_spans(text, BASE_PATTERNS, to_valid_spans)


# Keywords that suggest a PII kind, or a non-PII value, when they occur in the three words before a span.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|courriel|correo",
    "ip": "ip|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "tel|phone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social|security|taxpayer",
}
NON_PII_KEYWORDS = "order|invoice|tracking|serial|isbn|sku|part|ref|ticket|version|build|timestamp|total|id|checksum|mac"


def _follows_keyword(preceding_text: Column, keywords: str) -> Column:
    return preceding_text.rlike(rf"(?iU)\b(?:{keywords})\b(?:\W+\w+){{0,2}}\W*$")


def _extract_features(span: Column) -> Column:
    value = span.value
    digits = _extract_digits(span.value)
    has_keyword = coalesce(
        *(
            when(span.kind == kind, _follows_keyword(span.before, keywords))
            for kind, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    format_features = [
        *(span.kind == kind for kind in KINDS),
        length(value),
        length(digits),
        regexp_count(value, lit(r"\w+")),
        *(value.contains(separator) for separator in " -.:/("),
        value.startswith("+"),
        left(digits, lit(1)).try_cast("int"),
        passes_luhn(value),
        digits.rlike(r"^(?:4\d{15}|5[1-5]\d{14}|3[47]\d{13}|6011\d{12})$"),
        _has_valid_octets(translate(value, "[]", "")),
        value.rlike(r"::|\p{XDigit}{4}:"),
        value.rlike(r"\W[A-Za-z]{2,6}$"),
    ]
    context_features = [
        has_keyword,
        _follows_keyword(span.before, NON_PII_KEYWORDS),
        span.before.rlike(r"[#$=/]$|\d[.-]$"),
        span.after.rlike(r"^[.-]\d"),
    ]
    return array(
        *(
            coalesce(feature.cast("double"), lit(0.0))
            for feature in format_features + context_features
        )
    )


def candidates(text: Column) -> Column:
    """Return all candidate spans in a text, each with its ``features``. Spans may overlap."""

    def add_kind(pattern: PiiPattern, matches: Column) -> Column:
        return transform(
            matches, lambda match: match.withField("kind", lit(pattern.kind))
        )

    candidate_spans = _concat_pattern_spans(text, CANDIDATE_PATTERNS, add_kind)
    return transform(
        candidate_spans,
        lambda span: as_span(span.kind, span).withField(
            "features", _extract_features(span)
        ),
    )
