"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html) or ``benchmark`` (item_id, text)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def content_hash(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a join key."""
    return unhex(sha2(null_to_empty(text), 256))


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the content hash as ``address``, and ``text`` as UTF-8 bytes."""
    hash_col = content_hash("text").alias("address")
    return docs.select(
        col("doc_id").cast("bigint"), hash_col, encode_utf8("text").alias("text")
    )


def unique_column_name(df: DataFrame, column_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while column_name in existing_names:
        column_name += "_"
    return column_name
