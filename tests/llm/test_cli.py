"""CLI tests. The password and email address in this file are fake."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from betaloom.llm.cli import main
from betaloom.llm.queries import TOKENIZER_FILE
from tests.llm.corpus_cases import generate_prose, write_corpus

pytestmark = pytest.mark.usefixtures("spark")

CLEAN = generate_prose(1, 60)
QUOTED = generate_prose(2, 60)


def run(command, source, *options):
    target = source.parent / command
    assert main([command, str(source), str(target), *map(str, options)]) == 0
    return target


def read_column_by_doc_id(path, column):
    return {row["doc_id"]: row[column] for row in pq.read_table(path).to_pylist()}


def test_commands_chain_from_pages_to_shards(tmp_path):
    pages = [
        f"<nav>Home</nav><p>{text}" for text in (CLEAN, CLEAN, QUOTED, "Too short.")
    ]
    write_corpus(
        tmp_path,
        items=[(1, QUOTED)],
        pages=pa.table({"page_id": range(4), "url": ["u"] * 4, "html": pages}),
    )
    docs_path = run(
        "deduplicate", run("filter-quality", run("extract", tmp_path / "pages.parquet"))
    )
    shards_path = run(
        "shard",
        run("decontaminate", docs_path, "--benchmark", tmp_path / "benchmark.parquet"),
        "--shards",
        1,
    )
    assert read_column_by_doc_id(shards_path / "shard=0", "text") == {0: CLEAN}


def test_redaction_updates_n_chars(tmp_path):
    write_corpus(
        tmp_path,
        [
            (1, "mail someone@example.org the password=madeupmadeup"),
            (2, "Clean."),
            (3, None),
        ],
    )
    docs_path = run(
        "redact-personal",
        run(
            "redact-secrets",
            tmp_path / "documents.parquet",
            "--ledger",
            tmp_path / "seen",
        ),
    )
    assert read_column_by_doc_id(docs_path, "text") == {
        1: "mail [EMAIL] the [ASSIGN]",
        2: "Clean.",
        3: None,
    }
    assert read_column_by_doc_id(docs_path, "n_chars") == {1: 25, 2: 6, 3: None}
    assert len(pq.read_table(tmp_path / "seen")) == 3


def test_cut_repeats_and_licenses_report_every_document(tmp_path):
    write_corpus(tmp_path, [(1, CLEAN), (2, f"<{CLEAN}>")])
    assert read_column_by_doc_id(
        run("cut-repeats", tmp_path / "documents.parquet"), "kept"
    ) == {1: CLEAN.encode(), 2: b"<>"}
    assert read_column_by_doc_id(
        run("licenses", tmp_path / "documents.parquet"), "notices"
    ) == {1: [], 2: []}


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_encode_decode_round_trip(tmp_path):
    write_corpus(tmp_path, [(1, CLEAN), (2, None)])
    tokenizer_args = [
        "--tokenizer",
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    ]
    encoded_path = run("encode", tmp_path / "documents.parquet", *tokenizer_args)
    assert read_column_by_doc_id(
        run("decode", encoded_path, *tokenizer_args), "text"
    ) == {1: CLEAN, 2: ""}


def test_rejects_existing_target_and_missing_source(tmp_path):
    source = f"{write_corpus(tmp_path, [(1, CLEAN)])}/documents.parquet"
    assert main(["filter-quality", source, source]) == 1
    assert (
        main(["filter-quality", str(tmp_path / "absent"), str(tmp_path / "new")]) == 1
    )
    assert read_column_by_doc_id(source, "text") == {1: CLEAN}
