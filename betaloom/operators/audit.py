"""Parse snapshot files into cells and audit them for out-of-range betas."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    stddev_samp,
    struct,
    when,
)

from betaloom.functions.csv_text import (
    get_field,
    is_factor_name,
    parse_decimal,
    find_position,
)
from betaloom.functions.numbers import finite, is_out_of_range
from betaloom.runtime import materialize, create_local_df
from betaloom.sources.drop import FileDrop, aggregate_line_errors, unreadable_reason

# Number of stock metadata columns at the start of a snapshot; the rest are value columns.
LEADING_COLUMNS = 2

AUDIT_COLUMNS = ["folder", "file_name", "status", "violations", "min_beta", "max_beta"]


def check_readable(drop: FileDrop, files: DataFrame) -> DataFrame:
    """Add each file's ``row_count`` and the ``reason`` it is unreadable (null if readable)."""
    records = drop.checked_records(files.select("file_id", "header"))
    file_stats = records.groupBy("file_id").agg(
        count("*").alias("row_count"), *aggregate_line_errors()
    )
    return files.join(file_stats, "file_id", "left").select(
        *files.columns,
        coalesce("row_count", lit(0)).alias("row_count"),
        unreadable_reason().alias("reason"),
    )


def _explode_value_columns(rows: DataFrame) -> DataFrame:
    """Explode to one row per value column in the header. Rows without any are kept with a null position."""
    column_names = F.slice("header", LEADING_COLUMNS + 1, size("header"))
    exploded = rows.select(
        "*", posexplode_outer(column_names).alias("position", "column_name")
    )
    return exploded.withColumn("position", col("position") + LEADING_COLUMNS + 1)


def _parse_cells(records: DataFrame) -> DataFrame:
    """Extract ``field`` per record and value column (null if missing) and parse finite numbers into ``beta``."""
    return (
        _explode_value_columns(records)
        .withColumn("field", get_field(col("fields"), col("position")))
        .withColumn("beta", parse_decimal(col("field")))
        .withColumn("beta", finite(col("beta")))
    )


def read_typed_cells(drop: FileDrop, readable_files: DataFrame) -> DataFrame:
    """Return one row per line and value column, classified as missing, number or text."""
    files = readable_files.select(
        "file_id", "header", find_position(col("header"), "Symbol").alias("symbol_at")
    )
    records = drop.records(files).withColumn(
        "symbol", get_field(col("fields"), col("symbol_at"))
    )
    kind = (
        when(col("field").isNull(), "missing")
        .when(col("beta").isNull(), "text")
        .otherwise("number")
    )
    return (
        _parse_cells(records)
        .filter("position IS NOT NULL")
        .select(
            "file_id",
            "line_id",
            "position",
            "column_name",
            "symbol",
            kind.alias("kind"),
            "beta",
        )
    )


def compute_column_stats(drop: FileDrop, files: DataFrame) -> DataFrame:
    """Compute cell counts and beta statistics per file and value column.

    The audit, column profiling and standardisation share this one scan of the text. It uses a single
    aggregation, so it also supports streaming input.
    """
    return (
        _parse_cells(drop.checked_records(files.select("file_id", "header")))
        .groupBy("file_id", "position")
        .agg(
            count("*").alias("row_count"),
            count("beta").alias("number_cells"),
            (count("field") - count("beta")).alias("text_cells"),
            count_if(is_out_of_range(col("beta"))).alias("out_of_range"),
            F.min("beta").alias("min_beta"),
            F.max("beta").alias("max_beta"),
            avg("beta").alias("mean_beta"),
            stddev_samp("beta").alias("std_beta"),
            *aggregate_line_errors(),
        )
    )


def audit_files(files: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Classify each file as unreadable, failed or passed. The range check skips columns containing any text."""
    is_numeric = col("text_cells") == 0
    file_stats = column_stats.groupBy("file_id").agg(
        F.max("row_count").alias("row_count"),
        F.sum("text_cells").alias("text_cells"),
        F.sum(when(is_numeric, col("number_cells"))).alias("cells"),
        F.sum(when(is_numeric, col("out_of_range"))).alias("violations"),
        F.min(when(is_numeric, col("min_beta"))).alias("min_beta"),
        F.max(when(is_numeric, col("max_beta"))).alias("max_beta"),
        *aggregate_line_errors(),
    )
    is_readable = col("reason").isNull()
    status = (
        when(~is_readable, "unreadable")
        .when(col("violations") > 0, "failed")
        .otherwise("passed")
    )
    return (
        files.join(file_stats, "file_id", "left")
        .fillna(0, ["row_count", "text_cells", "cells", "violations"])
        .withColumn("reason", unreadable_reason())
        .select(
            *files.columns,
            status.alias("status"),
            "reason",
            "row_count",
            "text_cells",
            *(
                when(is_readable, col(name)).alias(name)
                for name in ("cells", "violations", "min_beta", "max_beta")
            ),
        )
    )


def audit_drop(drop: FileDrop) -> DataFrame:
    """Audit every CSV file in a file drop."""
    files = drop.csv_files()
    return audit_files(files, compute_column_stats(drop, files))


class AuditResult(NamedTuple):
    """Per-file audit results and the materialized column statistics used to standardise the files."""

    verdicts: DataFrame
    tallies: DataFrame


def audit_and_keep_tallies(drop: FileDrop) -> AuditResult:
    files = drop.csv_files()
    column_stats = materialize(compute_column_stats(drop, files))
    return AuditResult(materialize(audit_files(files, column_stats)), column_stats)


def summarize_by_folder(audit: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Aggregate audit results per folder, including empty folders."""
    is_failed = col("status") == "failed"
    count_exprs = {
        "files": count("*"),
        "passed_files": count_if(col("status") == "passed"),
        "failed_files": count_if(is_failed),
        "unreadable_files": count_if(col("status") == "unreadable"),
        "violations": F.sum("violations"),
    }
    folder_stats = audit.groupBy("folder").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("min_beta").alias("min_beta"),
        F.max("max_beta").alias("max_beta"),
        F.min(when(is_failed, struct(-col("violations"), "file_name"))).file_name.alias(
            "worst_file"
        ),
    )
    return (
        create_local_df(
            audit.sparkSession, [(folder,) for folder in folders], "folder string"
        )
        .join(folder_stats, "folder", "left")
        .fillna(0, list(count_exprs))
        .withColumn("all_clear", col("files") == col("passed_files"))
    )


def profile_columns(files: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Count cells by kind for each value column of the readable files, including header-only files."""
    count_columns = ["row_count", "number_cells", "text_cells", "out_of_range"]
    return (
        _explode_value_columns(files)
        .join(column_stats, ["file_id", "position"], "left")
        .filter(col("position").isNotNull() & unreadable_reason().isNull())
        .fillna(0, count_columns)
        .select(
            "file_id",
            "position",
            "column_name",
            is_factor_name(col("column_name")).alias("is_factor"),
            (col("text_cells") == 0).alias("is_numeric"),
            "number_cells",
            F.expr("row_count - number_cells - text_cells AS missing_cells"),
            "text_cells",
            "out_of_range",
        )
    )
