"""Runs each operator on a directory of tables with its production parameters and returns a compact report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from betaloom.llm import bpe, quality
from betaloom.llm.collocations.mining import Rules, mine_collocations
from betaloom.llm.corpus import read_table, encode_utf8
from betaloom.llm.decontamination import find_contamination
from betaloom.llm.html_text import extract_main_text
from betaloom.llm.licenses import find_licenses
from betaloom.llm.near_duplicates import Similarity, group_near_duplicates
from betaloom.llm.pii.candidates import BASE_KINDS
from betaloom.llm.pii.detection import find_personal_data
from betaloom.llm.pii.examples import generate_synthetic_examples
from betaloom.llm.pii.model import fit_span_model
from betaloom.llm.repeats.removal import remove_repeats
from betaloom.llm.search.index import BM25Params, SearchIndex
from betaloom.llm.secret_scan import BASE_RULES, BlobScanLedger
from betaloom.llm.sharding import shuffle_into_shards, write_shards
from betaloom.llm.spans import format_spans
from betaloom.llm.token_files.dataset import read_token_files, write_token_files
from betaloom.runtime import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
EOS_TOKEN_ID = 2


def _resolve_tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.load_vocabulary(_resolve_tokenizer_path(tokenizer_dir))


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("bigint")


def _filter_by_kind(spans_col: str, *kinds: str) -> Column:
    return F.filter(spans_col, lambda span: span.kind.isin(*kinds))


def _total_length(ranges_col: str) -> Column:
    return aggregate(
        ranges_col, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of each document's well-formed PII spans, plus all spans that would be redacted."""
    docs_df = read_table(spark, data_dir, "documents")
    pii_df = find_personal_data(
        docs_df, fit_span_model(generate_synthetic_examples(docs_df))
    )
    return pii_df.select(
        "doc_id",
        *(
            _array_size(_filter_by_kind("personal_data.base", kind)).alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(col("personal_data.base")), 256).alias("base_sha256"),
        format_spans(col("personal_data.spans")).alias("spans"),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and hashes of its token IDs and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_standard_vocabulary(tokenizer_dir),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50+ bytes of an earlier one, and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=50).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and a hash of the matched items."""
    docs_df = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs_df, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        _total_length("passages").alias("n_hit"),
        _array_size("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("passages") > 0).alias("contaminated"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, highest template coverage and license notice spans."""
    spans = transform(
        "notices", lambda notice: notice.withField("kind", notice.license)
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _array_size("notices").alias("n_notices"),
        array_join(sort_array(array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("notices.coverage"), lit(0.0)).alias("best_coverage"),
        format_spans(spans).alias("spans"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report counts and a hash of each document's base-rule secret matches, plus the spans matched by any rule.

    If ``ledger_dir`` is set, texts scanned by an earlier run are not rescanned.
    """
    kinds = [rule.kind for rule in BASE_RULES]
    secrets_df = BlobScanLedger(spark, ledger_dir).scan(
        read_table(spark, data_dir, "documents")
    )
    return secrets_df.select(
        "doc_id",
        *(
            _array_size(_filter_by_kind("secrets", kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(_filter_by_kind("secrets", *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def shard_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Shuffle all documents into 40 shards whose row counts differ by at most one, and report the rows read back.

    If ``folder`` is omitted, the shards go to a scratch directory that lasts as long as the Spark application.
    """
    folder = folder or create_scratch_folder(spark, "shards").uri
    sharded_df = shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS)
    write_shards(sharded_df, folder)
    stored_df = spark.read.schema(sharded_df.schema).parquet(folder)
    return stored_df.select(
        "doc_id",
        (length(encode_utf8("text")).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is too short or repetitive, and if it passes all rules."""
    docs_df = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs_df, quality.plan_cascade(docs_df), quality.METRICS
    ).select(
        "doc_id",
        *quality.METRICS,
        expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias(
            "base_failed"
        ),
        isnull("rejected_by").alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams at a similarity of 0.8 and flag the first in each cluster."""
    docs_df = read_table(spark, data_dir, "documents")
    clustered_df = group_near_duplicates(
        docs_df, Similarity(shingle_words=2, threshold=0.8)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return clustered_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of up to five words that occur at least 100 times."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"),
        Rules(top=2000, min_count=100, max_words=5),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25 with k1 = 2 and b = 0.5."""
    index = SearchIndex.build(
        read_table(spark, data_dir, "documents"),
        scoring=BM25Params(saturation=20, length_share=50),
    )
    return index.search(read_table(spark, data_dir, "benchmark"), wanted=50)


def token_file_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset, length and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        _resolve_tokenizer_path(tokenizer_dir),
        EOS_TOKEN_ID,
    )
    stored_df = read_token_files(folder, as_bytes=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
