"""Ingestion reports shared by all input file types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if


def get_rejected_files(checked_files: DataFrame, owner_col: str) -> DataFrame:
    """Return the files that were not loaded, with their folder or index, status and, if unreadable, the reason."""
    return checked_files.filter("status != 'loaded'").select(
        owner_col, "file_name", "status", "reason"
    )


def count_file_outcomes(files: DataFrame, *keys: str) -> DataFrame:
    """Count processed and failed files, grouped by ``keys``."""
    succeeded = col("status") == "loaded"
    return files.groupBy(*keys).agg(
        count_if(succeeded).alias("processed_files"),
        count_if(~succeeded).alias("failed_files"),
    )
