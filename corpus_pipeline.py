"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns. The first stage drops null and empty texts, but later stages also handle them; see the
operators' docstrings for details. Empty input produces empty output. No stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession

from betaloom.llm import bpe
from betaloom.llm.corpus import read_table
from betaloom.llm.decontamination import drop_contaminated
from betaloom.llm.near_duplicates import Similarity, drop_near_duplicates
from betaloom.llm.quality import drop_low_quality, plan_cascade
from betaloom.llm.queries import load_standard_vocabulary
from betaloom.llm.secret_scan import BlobScanLedger
from betaloom.runtime import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule. Null and empty texts are rejected as too short."""
    return drop_low_quality(docs, plan_cascade(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark, or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for modified texts. No documents are dropped."""
    return BlobScanLedger(spark).redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded ``text``. A null text has no tokens."""
    encoded = bpe.encode(docs, load_standard_vocabulary(), round_trip=True)
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "decoded AS text"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each output as Parquet in shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), compact=True)
    return docs
