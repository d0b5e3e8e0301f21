"""All personal data in these tests is synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from betaloom.llm.pii.detection import find_personal_data, redact_personal_data
from betaloom.llm.pii.examples import generate_synthetic_examples
from betaloom.llm.pii.model import calibrate_thresholds, fit_span_model
from betaloom.llm.queries import personal_data_report
from betaloom.llm.spans import format_spans
from tests.comparison import get_physical_plan
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
    sha256,
    write_corpus,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn_check(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(i, generate_prose(i, 30)) for i in range(50)])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_span_model(generate_synthetic_examples(corpus))


def test_base_spans_match_reference_and_are_subset_of_all_spans(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a@_. -(𝒳",
        "b.c",
        "1.2",
        "255",
        "256.",
        "0000.",
        "+4",
        "4111 1111",
        "1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "4111111111111111",
        "1 " * 40_000,
        "a@b" + ".c" * 40_000,
        "é a@b.org 10.0.0.1 " * 1500,
    ]
    rows = [
        *enumerate(texts),
        *(row for row in make_edge_case_documents() if row[0] != 1005),
    ]
    report = personal_data_report(
        spark, write_corpus(tmp_path, [*rows, (1005, "a" * 2_000_000)])
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(report))

    actual = report.collect()
    base_spans = [
        (doc_id, reference_pii_spans(text)) for doc_id, text in [*rows, (1005, "")]
    ]
    expected = [
        (doc_id, *map(len, base), sha256(",".join(sum(base, []))))
        for doc_id, base in base_spans
    ]
    assert sorted((row[:6] for row in actual), key=str) == sorted(expected, key=str)
    spans_by_doc = {row.doc_id: set(row.spans.split(",")) for row in actual}
    assert all(
        spans_by_doc[doc_id].issuperset(sum(base, [])) for doc_id, base in base_spans
    )


def test_model_redacts_nonstandard_formats_and_ignores_hard_negatives(spark, model):
    redactions = {
        "é𝒳 write to jane.doe@example.com or 10.1.2.3.": "é𝒳 write to [EMAIL] or [IP].",
        "ask jane [at] example [dot] org today": "ask [EMAIL] today",
        "call me on (415) 555-0134 today": "call me on [PHONE] today",
        "from 2001:db8::8a2e:370:7334 today": "from [IP] today",
        "my SSN is 219-09-9999 now": "my SSN is [SSN] now",
        "so +1 (415) 555-0134 4111111111111112 and": "so [PHONE] [CARD] and",
    }
    unchanged = [
        "order 415-555-0134 has shipped",
        "at 12:30:45 on 05.11.2019",
        "timestamp 1700000000000",
    ]
    unchanged += ["", None, generate_prose(1, 99)]
    docs = documents(spark, [(1, text) for text in [*redactions, *unchanged]]).drop(
        "n_chars"
    )
    expected = documents(
        spark, [(1, text) for text in [*redactions.values(), *unchanged]]
    ).drop("n_chars")
    assert_rows(redact_personal_data(docs, model), expected.collect())


def test_precision_and_recall_on_held_out_examples(corpus, model):
    predictions = find_personal_data(
        generate_synthetic_examples(corpus, 1500, seed=1), model
    ).collect()
    positives = [row for row in predictions if row.spans]
    model_detections = [
        row for row in predictions if row.personal_data.spans != row.personal_data.base
    ]
    assert sum(
        row.spans[0] in row.personal_data.spans for row in positives
    ) > 0.95 * len(positives)
    assert sum(bool(row.spans) for row in model_detections) > 0.95 * len(
        model_detections
    )


def test_thresholds_meet_target_precision(spark):
    rows = [("a", 3.0, 1.0)] * 8 + [
        ("a", 1.0, 1.0),
        ("a", 1.0, 1.0),
        ("a", 1.0, 0.0),
        ("a", -1.0, 0.0),
    ]
    rows += [("b", 2.0, 0.0), ("c", 2.0, 1.0)]
    scored = spark.createDataFrame(rows, "kind string, log_odds double, label double")
    assert calibrate_thresholds(scored, 0.95) == {"a": 2.0, "c": 0.0}
    assert calibrate_thresholds(scored, 0.9) == {"a": 0.0, "c": 0.0}


def test_detects_only_base_spans_and_mistyped_cards_on_sample(spark, sample_dir, model):
    rows = read_sample_documents(sample_dir)
    detections = find_personal_data(documents(spark, rows), model).select(
        "doc_id", format_spans(col("personal_data.spans"))
    )
    spans_by_doc = {
        doc_id: set(filter(None, spans.split(",")))
        for doc_id, spans in detections.collect()
    }
    for doc_id, text in rows:
        card_spans = [
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b4\d{15}\b", text)
        ]
        assert spans_by_doc[doc_id] == set(sum(reference_pii_spans(text), card_spans))
