"""Quality rules, run as a short-circuit cascade.

A document is dropped if any rule rejects it, so rule order affects only the cost. Each rule is profiled on a sample,
and the rule with the most rejections per second runs first. Because rules overlap, later rules are ranked on the
documents not yet rejected (Babu et al. 2004, "Adaptive ordering of pipelined stream filters").
"""

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import eq
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get
from pyspark.sql.pandas.types import from_arrow_schema

from betaloom.llm.batches import slice_batches, hash_ngrams, mark_run_starts, hash_words
from betaloom.llm.corpus import encode_utf8

WHITESPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

# Per code point: 1 for uppercase, -1 for other letters. Letters past the table are all ideographs, like its last entry.
LETTER_CASE_WEIGHTS = np.array(
    [
        2 * char.isupper() - 1 if char.isalpha() else 0
        for char in map(chr, range(0x20001))
    ],
    np.int8,
)

REPEAT_WINDOW = 8
SLICE_BYTES = 4 << 20

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Text:
    """A UTF-8 text with lazily computed metrics. Expensive metrics are cached."""

    def __init__(self, data: bytes):
        self.data = data
        self._words: list[bytes] | None = None
        self._n_repeat_words: int | None = None

    def count(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    @property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        if self._words is None:
            self._words = self.data.split()
        return self._words

    @property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @property
    def word_chars(self) -> int:
        return len(self.data) - self.count(WHITESPACE + UTF8_CONTINUATIONS)

    @property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @property
    def n_dup_lines(self) -> int:
        lines = self.lines
        return len(lines) - len(set(lines))

    @property
    def n_repeat_words(self) -> int:
        """The number of words covered by 8-grams that occur more than once."""
        if self._n_repeat_words is None:
            self._n_repeat_words = _count_repeated_words(self.words)
        return self._n_repeat_words


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = hash_ngrams(hash_words([words]), REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[~mark_run_starts(sorted_hashes)]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def too_short(text: Text) -> bool:
    return text.n_words < 20


def repeated_passages(text: Text) -> bool:
    return 100 * text.n_repeat_words > 30 * text.n_words


def repeated_lines(text: Text) -> bool:
    lines = text.lines
    return 2 * sum(map(len, set(lines))) < sum(map(len, lines))


def stuttering(text: Text) -> bool:
    return 100 * sum(map(eq, text.words, text.words[1:])) > 30 * text.n_words


def many_symbols(text: Text) -> bool:
    return 100 * text.n_symbols > 5 * text.word_chars


def few_letters(text: Text) -> bool:
    return 2 * text.count(DIGITS_AND_PUNCTUATION) > text.word_chars


def shouting(text: Text) -> bool:
    """Return whether most letters are uppercase, in any script."""
    code_points = np.frombuffer(
        text.data.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    return bool(LETTER_CASE_WEIGHTS.take(code_points, mode="clip").sum() > 0)


def odd_word_length(text: Text) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 20 * text.n_words


Rule = Callable[[Text], bool]

# Each rule returns True to reject a text. All rules are language-agnostic.
RULES: Mapping[str, Rule] = {
    "too_short": too_short,
    "repeated_passages": repeated_passages,
    "repeated_lines": repeated_lines,
    "stuttering": stuttering,
    "many_symbols": many_symbols,
    "few_letters": few_letters,
    "shouting": shouting,
    "odd_word_length": odd_word_length,
}


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: seconds spent per rule, and documents rejected per combination of rules."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Rank rules greedily by marginal rejections per second. Rules that add none are ordered cheapest first."""
        order, pending_rules, remaining = (
            [],
            sorted(self.seconds, key=self.seconds.get),
            dict(self.rejections),
        )

        def rejections_per_second(name: str) -> float:
            return sum(
                count for names, count in remaining.items() if name in names
            ) / max(self.seconds[name], 1e-9)

        while pending_rules:
            order.append(best := max(pending_rules, key=rejections_per_second))
            pending_rules.remove(best)
            remaining = {
                names: count for names, count in remaining.items() if best not in names
            }
        return order


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000
) -> RuleProfile:
    """Profile each rule independently on about ``sample_rows`` documents sampled from the whole table."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _benchmark_rules(data, rules) for data in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    schema = pa.schema(
        {"rejected_by": pa.list_(pa.string()), "seconds": pa.list_(pa.float64())}
    )
    sample = docs.select(encode_utf8("text").alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    stats = (
        sample.mapInArrow(profile_batches, from_arrow_schema(schema))
        .groupBy("rejected_by")
        .agg(
            F.count("*").alias("n"),
            array(*(F.sum(get("seconds", i)) for i in range(len(rules)))).alias(
                "spent"
            ),
        )
        .collect()
    )
    return RuleProfile(
        {name: sum(row.spent[i] for row in stats) for i, name in enumerate(rules)},
        {frozenset(row.rejected_by): row.n for row in stats},
    )


def _benchmark_rules(data: bytes, rules: Mapping[str, Rule]) -> dict[str, list]:
    rejected_by, seconds = [], []
    for name, rule in rules.items():
        start_time = perf_counter()
        if rule(Text(data)):
            rejected_by.append(name)
        seconds.append(perf_counter() - start_time)
    return {"rejected_by": rejected_by, "seconds": seconds}


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000
) -> dict[str, Rule]:
    """Order the rules to minimize cost on these documents. Sampling never affects which documents are rejected."""
    return {
        name: rules[name]
        for name in profile_rules(docs, rules, sample_rows).best_order()
    }


def _find_first_failed_rule(text: Text, cascade: Mapping[str, Rule]) -> str | None:
    return next((name for name, rule in cascade.items() if rule(text)), None)


def evaluate_quality(
    docs: DataFrame, cascade: Mapping[str, Rule], metrics: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the requested ``METRICS`` and ``rejected_by`` (the first failed rule, or null) for each row.

    A null text has no words and all its metrics are 0. Rows are evaluated independently, so duplicates get the same
    result. Long texts are measured without truncation, and no rule enforces a maximum length.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            rows = [
                (
                    *(getattr(text, name) for name in metrics),
                    _find_first_failed_rule(text, cascade),
                )
                for text in map(Text, batch["text"].to_pylist())
            ]
            yield pa.record_batch([batch["doc_id"], *zip(*rows)], schema=schema)

    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(metrics, pa.int64()),
            "rejected_by": pa.string(),
        }
    )
    texts = docs.select(col("doc_id").cast("bigint"), encode_utf8("text").alias("text"))
    return texts.mapInArrow(evaluate_batches, from_arrow_schema(schema))


def drop_low_quality(docs: DataFrame, cascade: Mapping[str, Rule]) -> DataFrame:
    """Keep rows that pass every rule, preserving all columns. ``RULES`` rejects null and empty texts as too short."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            yield batch.filter(
                pa.array(
                    [
                        _find_first_failed_rule(Text(data), cascade) is None
                        for data in texts
                    ]
                )
            )

    return docs.mapInArrow(filter_batches, docs.schema)
