import random

from betaloom.llm.decontamination import (
    _CandidateSearch,
    drop_contaminated,
    find_contamination,
)
from betaloom.llm.queries import contamination_report
from betaloom.llm.statements import CONTAMINATION_SQL
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.llm.duckdb_corpus import query_corpus

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_finds_expected_contaminated_passages(spark):
    texts = [
        "So: ONE, two; three-four five\nsix seven eight nine ten. Eleven? No",
        "one two three four five six seven eight nine and ten eleven twelve",
        f"Élan vital {BENCHMARK_ITEM} x élan vital",
    ]
    benchmark_df = benchmark(spark, [(9, BENCHMARK_ITEM), (10, "Élan vital")])
    actual = (
        find_contamination(documents(spark, list(enumerate(texts))), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_words, list(map(tuple, row.passages)), row["items"]) for row in actual
    ] == [
        (13, [(1, 12)], ["9"]),
        (13, [], []),
        (17, [(0, 14)], ["10", "9"]),
    ]


def test_report_matches_duckdb_on_ties_and_edge_cases(spark, tmp_path, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)

    def generate_text(n_words):
        return " ".join(rng.choices("ab", k=n_words))

    rows = [
        *((i, generate_text(rng.randint(0, 40))) for i in range(150)),
        (150, "a " * 500),
        *make_edge_case_documents(),
    ]
    items = [
        *enumerate(map(generate_text, [5, 7, 9, 10, 11, 15, 30])),
        (7, "a " * 12),
        (8, None),
        (9, "?!"),
        (10, "X"),
    ]
    items += [
        (11, generate_prose(2, 30)),
        (11, generate_prose(2, 30)),
        (11, generate_prose(3, 12)),
        (None, generate_prose(4, 20)),
    ]
    items += [(12, generate_prose(1, 400)[-300:])]
    data_dir = write_corpus(tmp_path, rows, items)
    assert_rows(
        contamination_report(spark, data_dir), query_corpus(data_dir, CONTAMINATION_SQL)
    )


def test_report_matches_duckdb_on_sample(spark, sample_dir):
    assert_rows(
        contamination_report(spark, sample_dir),
        query_corpus(sample_dir, CONTAMINATION_SQL),
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "clean"),
            (2, None),
            (None, BENCHMARK_ITEM),
            (3, "clean"),
            (3, "clean"),
        ],
    )
    assert_rows(
        drop_contaminated(docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)])),
        docs_df.filter(f"NOT text <=> '{BENCHMARK_ITEM}'").collect(),
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 6


def test_shared_prompt_does_not_cause_join_explosion(spark):
    docs_df = documents(
        spark,
        [(i, f"d{i} {BENCHMARK_ITEM} {generate_prose(i, 8)}") for i in range(300)],
    )
    benchmark_df = benchmark(
        spark,
        [(i, f"{BENCHMARK_ITEM} i{i} {generate_prose(-i - 1, 8)}") for i in range(300)],
    )
    assert (
        _CandidateSearch(docs_df, benchmark_df, window=10, gram=6).candidates.count()
        <= 25 * 300
    )
    actual_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "string(passages)", "size(items)"
    )
    assert_rows(actual_df, [("[{1, 13}]", 300)] * 300)
