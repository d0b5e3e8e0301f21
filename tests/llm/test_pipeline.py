import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pytest

import corpus_pipeline
from betaloom.llm import queries
from betaloom.llm.corpus import read_table
from betaloom.runtime import run_concurrently
from tests.llm.corpus_cases import (
    assert_rows,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

JOBS = [
    queries.personal_data_report,
    queries.page_texts,
    queries.repeat_report,
    queries.contamination_report,
    queries.license_report,
    queries.secret_report,
    queries.shard_report,
    queries.quality_report,
    queries.near_duplicate_report,
    queries.collocation_report,
    queries.benchmark_search,
]
TOKENIZING_JOBS = [queries.token_report, queries.token_file_report, corpus_pipeline.run]


@needs_tokenizer
def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_text = generate_prose(10, 300)
    benchmark_text = generate_prose(11, 15)
    suffix = generate_prose(12, 40)
    # The password is a dummy test value.
    texts = [
        clean_text.upper(),
        clean_text,
        f"{clean_text} more",
        f"{generate_prose(13, 40)} {benchmark_text}",
        f"password=0123456789abcdef {suffix}",
    ]
    edge_cases = make_edge_case_documents()
    result = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, [*enumerate(texts), *edge_cases], [(1, benchmark_text)]),
    )
    retained_edge_cases = {
        row for row in edge_cases if row[0] in (1006, 1007, None) and row[1]
    }
    assert_rows(
        result.select("doc_id", "text"),
        [(1, clean_text), (4, f"[ASSIGN] {suffix}"), *retained_edge_cases],
    )
    assert result.filter("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()


@needs_tokenizer
def test_downstream_stages_handle_edge_cases_in_isolation(spark, tmp_path):
    rows = make_edge_case_documents()
    docs = read_table(
        spark,
        data_dir := write_corpus(tmp_path, rows, [(1, generate_prose(11, 15))]),
        "documents",
    )
    deduplicated, decontaminated, redacted, tokenized = run_concurrently(
        spark,
        *(
            partial(stage, spark, docs, data_dir)
            for _, stage in corpus_pipeline.STAGES[1:]
        ),
    )
    assert_rows(deduplicated, set(docs.collect()))
    assert_rows(decontaminated, docs.collect())
    # The long run of "a" is valid hexadecimal, so it is redacted.
    assert_rows(
        redacted.select("doc_id", "text"),
        [(i, "[HEX]" if text == "a" * 30_000 else text) for i, text in rows],
    )
    assert redacted.columns == docs.columns
    assert_rows(
        tokenized.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def results_on_empty_tables(spark, tmp_path_factory):
    """Run the jobs concurrently, since they spend most of their time waiting when the input is empty."""
    pages = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ).empty_table()
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"), pages=pages)
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).collect(), job)
            for job in JOBS + TOKENIZING_JOBS
        }


@pytest.mark.parametrize(
    "job",
    [*JOBS, *(pytest.param(job, marks=needs_tokenizer) for job in TOKENIZING_JOBS)],
)
def test_empty_tables_give_empty_results(results_on_empty_tables, job):
    assert results_on_empty_tables[job].result() == []
