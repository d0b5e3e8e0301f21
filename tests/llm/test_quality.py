import re

import pyarrow.parquet as pq

from betaloom.llm import quality
from betaloom.llm.queries import quality_report
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(5, 19),
    "repeated_passages": f"{generate_prose(6, 30)} {generate_prose(7, 10)} {generate_prose(8, 10)} {generate_prose(7, 10)}",
    "repeated_lines": "\n".join(
        f"{generate_prose(9, 7)}\n{generate_prose(20 + i, 1)}" for i in range(9)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in generate_prose(10, 30).split()),
    "many_symbols": generate_prose(11, 50).replace(" ", "## "),
    "few_letters": " ".join(str(number * 7919) for number in range(50)),
    "shouting": generate_prose(12, 50).upper(),
    "odd_word_length": " ".join(
        generate_prose(40 + i, 8).replace(" ", "") for i in range(25)
    ),
}


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_starts = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(" ".join(words[start : start + 8]), []).append(start)
    repeated_positions = {
        start + i
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_and_cascade_matches_full_evaluation(spark, tmp_path):
    rows = [
        *enumerate(
            [*LOW_QUALITY_TEXTS.values(), "a\r\na\n \n \na\x0bb\x1cc\n", "ha " * 9]
        ),
        *make_edge_case_documents(),
    ]

    def passes_all_rules(text):
        return not any(
            rejects(quality.Text((text or "").encode()))
            for rejects in quality.RULES.values()
        )

    expected = [
        (doc_id, *reference_quality_metrics(text), passes_all_rules(text))
        for doc_id, text in rows
    ]
    assert_rows(quality_report(spark, write_corpus(tmp_path, rows)), expected)


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    for name, rejects in quality.RULES.items():
        assert rejects(quality.Text(LOW_QUALITY_TEXTS[name].encode())), name
        assert not rejects(quality.Text(generate_prose(1, 20).encode())), name


def test_rules_are_ordered_by_marginal_rejections_per_second():
    profile = quality.RuleProfile(
        {"slow": 10.0, "quick": 1.0, "shadow": 1.5, "rare": 2.0, "idle": 0.1},
        {
            frozenset({"quick", "shadow", "slow"}): 50,
            frozenset({"slow"}): 30,
            frozenset({"rare"}): 8,
            frozenset(): 900,
        },
    )
    assert profile.best_order() == ["quick", "rare", "slow", "idle", "shadow"]


def test_cascade_runs_selective_rule_first_and_short_circuits(spark):
    docs = documents(
        spark, [*((i, "short") for i in range(20)), (20, generate_prose(1, 40))]
    )
    rules = {"shouting": quality.shouting, "too_short": quality.too_short}
    assert list(quality.plan_cascade(docs, rules)) == ["too_short", "shouting"]

    cascade = {
        "too_short": quality.too_short,
        "fragile": lambda text: text.words[19] == b"",
    }
    assert (
        quality.evaluate_quality(docs, cascade).where("rejected_by IS NULL").count()
        == 1
    )


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    docs = documents(
        spark, [(1, LOW_QUALITY_TEXTS["shouting"]), *make_edge_case_documents()]
    )
    filtered = quality.drop_low_quality(docs, quality.RULES)
    assert_rows(
        filtered,
        docs.where(
            "doc_id IN (1006, 1007) OR doc_id IS NULL AND text IS NOT NULL"
        ).collect(),
    )


def test_filter_decisions_agree_with_sample_labels(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labeled_report = quality_report(spark, sample_dir).toPandas().merge(labels)
    assert labeled_report.query("quality == 1 and not base_failed").kept.all()
    assert labeled_report.query("quality == 0").kept.mean() < 0.1


def test_uppercase_rule_counts_non_latin_letters():
    normal_texts = [
        "Агентство NASA запустило новый спутник",
        "Η NASA εκτόξευσε έναν δορυφόρο",
        "NASA 发射了一颗新的卫星",
    ]
    rejected = [
        quality.shouting(quality.Text(text.encode()))
        for text in [*normal_texts, normal_texts[0].upper(), "LOUD Words"]
    ]
    assert rejected == [False] * 3 + [True] * 2
