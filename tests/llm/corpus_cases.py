"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Names of columns that the operators add, used to test for name collisions.
CONFLICTING_COLUMN_NAMES = "address row rank lot target stride shard slot blob_id secrets personal_data spans kept node n_words".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Texts with different seeds share no passage."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(
            rng.choice("bdklmnprstvwz") + rng.choice("aeiouäé")
            for _ in range(rng.randint(1, 4))
        )
        words.append(word + rng.choice(["", "", "", "", "", "", ",", "."]))
    return " ".join(words)


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Return documents covering nulls, empty, blank, tiny and very long texts, duplicate rows and IDs, and unusual Unicode."""
    unicode_text = "İstanbul ǅ ß 𝒳 👩\u200d👩\u200d👧 \x00 \u00a0 \u2028 中文，句子。"
    texts = [
        None,
        "",
        " \n\t ",
        "x",
        unicode_text * 4,
        "a" * 30_000,
        generate_prose(1, 30_000),
    ]
    rows: list[Document] = list(enumerate(texts, first_id))
    duplicate_text = generate_prose(2, 60)
    duplicate_id = first_id + len(texts)
    return [
        *rows,
        (duplicate_id, duplicate_text),
        (duplicate_id, duplicate_text),
        (duplicate_id, generate_prose(3, 60)),
        (None, generate_prose(4, 60)),
        (None, None),
    ]


def make_documents_table(rows: Sequence[Document]) -> pa.Table:
    """Build an Arrow table with the corpus schema, partly null metadata, and extra columns with conflicting names."""
    texts = pa.array([text for _, text in rows], pa.string())
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": texts,
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(["web"] * len(rows), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for _, text in rows], pa.int64()
            ),
        }
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def write_corpus(
    output_dir: Path,
    rows: Sequence[Document] = (),
    items: Sequence[Document] = (),
    **tables: pa.Table,
) -> str:
    """Write each corpus table as three Parquet part files and return the output directory."""
    benchmark = make_documents_table(items).rename_columns({"doc_id": "item_id"})
    for name, table in (
        {"documents": make_documents_table(rows), "benchmark": benchmark} | tables
    ).items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            part_table = table.take(pa.array(range(part, len(table), 3), pa.int64()))
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def read_sample_documents(sample_dir: str) -> list[Document]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_counts = Counter(map(tuple, actual_df.collect()))
    expected_counts = Counter(map(tuple, expected))
    assert (
        str(list(actual_counts - expected_counts))[:1500],
        str(list(expected_counts - actual_counts))[:1500],
    ) == ("[]", "[]")
