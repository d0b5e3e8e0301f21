"""Tests for CLI commands whose output is not a documents table."""

import os

import pytest

from betaloom.filesystem import Location
from betaloom.llm.cli import main
from betaloom.llm.queries import TOKENIZER_FILE
from betaloom.llm.token_files.dataset import read_token_files
from tests.llm.corpus_cases import assert_rows, write_corpus


@pytest.fixture
def run(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, "New York, New York"), (2, "old town")], [(7, "york")]
    )

    def run_command(command: str, *options: str) -> str:
        assert (
            main(
                [command, f"{data_dir}/documents.parquet", f"{data_dir}/out", *options]
            )
            == 0
        )
        return f"{data_dir}/out"

    return run_command


def test_collocations_writes_phrase_counts(spark, run):
    assert_rows(
        spark.read.parquet(run("collocations", "--min-count", "2")).select(
            "phrase", "a"
        ),
        [("new york", 2)],
    )


def test_search_writes_rankings(spark, run, tmp_path):
    results_df = spark.read.parquet(
        run("search", "--queries", str(tmp_path / "benchmark.parquet"))
    )
    assert_rows(results_df.drop("score"), [(7, 1, 1)])


def test_search_writes_rankings_from_stored_index(spark, run, tmp_path):
    assert (
        main(
            [
                "search",
                run("index"),
                f"{tmp_path}/hits",
                "--queries",
                f"{tmp_path}/benchmark.parquet",
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/hits").drop("score"), [(7, 1, 1)])


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_token_files_writes_readable_dataset(spark, run):
    output_dir = run(
        "token-files",
        "--tokenizer",
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}",
        "--end-id",
        "2",
    )
    assert_rows(
        read_token_files(Location(spark, output_dir)).drop("ids"),
        [(1, 0, 6), (2, 6, 3)],
    )
