import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from betaloom.llm.collocations import mining, sieve
from betaloom.llm.collocations.counting import materialize_blocks
from betaloom.llm.collocations.mining import Rules, mine_collocations
from betaloom.llm.queries import collocation_report
from betaloom.llm.statements import COLLOCATIONS_SQL
from betaloom.runtime import create_local_df
from tests.llm.corpus_cases import (
    assert_rows,
    make_documents_table,
    make_edge_case_documents,
)
from tests.llm.duckdb_corpus import query_corpus


def reference_collocations(rows: list[tuple], config: Rules) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for length in range(1, config.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    result = []
    for lang, ngram_counts in counts_by_lang.items():
        total_words, scored = (
            sum(count for words, count in ngram_counts.items() if len(words) == 1),
            [],
        )
        frequent = {
            f" {' '.join(words)} ": (words, count)
            for words, count in ngram_counts.items()
            if count >= config.min_count
        }
        for padded, (words, count) in frequent.items():
            if len(words) > 1 and not any(
                other_count >= count and padded in other != padded
                for other, (_, other_count) in frequent.items()
            ):
                split_counts = [
                    (ngram_counts[words[:k]], ngram_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                left_count, right_count = min(
                    split_counts,
                    key=lambda pair: 1000 * count * total_words // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        padded[1:-1],
                        count,
                        left_count,
                        right_count,
                        total_words,
                        1000 * count * total_words // (left_count * right_count),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return result


def make_corpus_df(spark, rows: list[tuple]):
    table = make_documents_table([(None, text) for _, text in rows])
    return spark.createDataFrame(
        table.set_column(2, "lang", pa.array([lang for lang, _ in rows], pa.string()))
    )


def generate_phrase_texts(seed: int) -> list[tuple]:
    """Generate (lang, text) rows that mix common words, rare words and fixed phrases."""
    rng = random.Random(seed)
    words = ["the", "OF", "é", "😀", "￮", *(f"w{i}" for i in range(60))]
    fragments = [
        *words,
        *(" ".join(rng.sample(words, rng.randint(2, 7))) for _ in range(25)),
        ",",
        "\n",
        "\t",
        "?",
    ]
    weights = [40 / rank for rank in range(1, len(words) + 1)] + [0.4] * 25 + [4] * 4
    langs = ["en", "en", "de", None, "und", ""]
    return [
        (rng.choice(langs), " ".join(rng.choices(fragments, weights, k=150)))
        for _ in range(120)
    ]


def test_report_matches_duckdb_on_sample(spark, sample_dir):
    expected = query_corpus(sample_dir, COLLOCATIONS_SQL)
    assert expected
    assert_rows(collocation_report(spark, sample_dir), expected)


def test_large_top_k_returns_all_phrases_including_edge_cases(spark):
    rows = [
        *generate_phrase_texts(1),
        *((None, text) for _, text in make_edge_case_documents()),
        ("x", "ha " * 40),
        *[("y", "A\x00b c d")] * 6,
    ]
    config = Rules(top=5000, min_count=5)
    assert_rows(
        mine_collocations(make_corpus_df(spark, rows), config),
        reference_collocations(rows, config),
    )


def test_early_stopping_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    rows = generate_phrase_texts(2)
    config = Rules(top=6, min_count=4, max_words=4)
    expanded_batches = []
    original_grow = mining._grow

    def grow_spy(batch_df, *args):
        expanded_batches.append({row.phrase for row in batch_df.collect()})
        return original_grow(batch_df, *args)

    scored_counts = []
    original_scored = mining._scored
    monkeypatch.setattr(
        mining,
        "_scored",
        lambda *args: scored_counts.append(args[1]) or original_scored(*args),
    )
    monkeypatch.setattr(mining, "_grow", grow_spy)
    monkeypatch.setattr(mining, "FIRST_WAVE", 4)
    monkeypatch.setattr(sieve, "MAX_BITS", 256)
    assert_rows(
        mine_collocations(make_corpus_df(spark, rows), config),
        reference_collocations(rows, config),
    )
    assert len(expanded_batches) > 1 and "the" not in set().union(*expanded_batches)
    assert scored_counts[0] <= 2 * config.top * len(
        {lang or "und" for lang, _ in rows} | {""}
    )


def test_expands_word_whose_upper_bound_equals_cutoff(spark, monkeypatch):
    # Both phrases score 1000 n / 4. The more frequent one ranks first, but its first word is in a later batch.
    rows = [("en", "a b. a b. b. b. " + "c d. " * 4)]
    monkeypatch.setattr(mining, "FIRST_WAVE", 1)
    assert_rows(
        mine_collocations(make_corpus_df(spark, rows), Rules(1, 2, 2)),
        [("en", 1, "c d", 4, 4, 4, 14, 3500)],
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 9 * 10**18 + 1
    left_count = 5 * 10**9 + 7
    right_count = 3 * 10**9 + 1
    word_counts_df = create_local_df(
        spark,
        [("en", "a", left_count), ("en", "b", right_count)],
        "lang string, phrase string, a bigint",
    )
    texts_df = create_local_df(spark, [("en", "a b," * 7)], "lang string, text string")
    blocks = materialize_blocks(texts_df, sieve.build_bloom_filter(word_counts_df, 2))
    candidates_df = create_local_df(
        spark, [("en", "a b")], "lang string, phrase string"
    )
    scored_df = mining._scored(
        candidates_df,
        1,
        blocks,
        word_counts_df,
        create_local_df(spark, [("en", total_words)], "lang string, n bigint"),
        Rules(),
    )
    assert scored_df.first().score == 7000 * total_words // (left_count * right_count)


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, "")], [("en", "a, a, a, a")]]
)
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert (
        mine_collocations(make_corpus_df(spark, rows), Rules(min_count=2)).collect()
        == []
    )
