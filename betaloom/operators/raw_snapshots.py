"""Select the raw snapshot files that need normalisation, normalise their values and describe the output files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from betaloom.functions.csv_text import join_numbers, leading_text, nullify_missing
from betaloom.functions.numbers import is_out_of_range
from betaloom.operators.audit import LEADING_COLUMNS, AuditResult
from betaloom.operators.normalize import (
    SCALE_COLUMNS,
    normalize,
    standardize,
    stabilize_for_zscores,
)
from betaloom.operators.vectors import explode_with_index
from betaloom.runtime import materialize
from betaloom.sources.drop import NEW_TRANSFORMED, RAW, FileDrop


def select_files_to_standardize(audit: AuditResult) -> DataFrame:
    """Return the readable raw files with no text in their value columns, with their scaling statistics."""
    return _build_raw_file_scales(
        audit.verdicts.filter("status != 'unreadable'"), audit.tallies
    )


def select_files_to_normalize(audit: AuditResult) -> DataFrame:
    """Return the numeric raw files that failed the audit, with their scaling statistics."""
    return _build_raw_file_scales(
        audit.verdicts.filter("status = 'failed'"), audit.tallies
    )


def _build_raw_file_scales(
    audited_files: DataFrame, column_stats: DataFrame
) -> DataFrame:
    """Materialize a table of the numeric raw files, with their value column statistics as vectors."""
    numeric_files = audited_files.filter(
        (col("folder") == RAW) & (col("text_cells") == 0)
    )
    sorted_stats = sort_array(collect_list(struct("position", *SCALE_COLUMNS))).alias(
        "columns"
    )
    scales = (
        column_stats.filter("position IS NOT NULL")
        .groupBy("file_id")
        .agg(sorted_stats)
        .select("file_id", *(f"columns.{name}" for name in SCALE_COLUMNS))
    )
    return materialize(numeric_files.drop(*SCALE_COLUMNS).join(scales, "file_id"))


def _read_numeric_lines(drop: FileDrop, files: DataFrame) -> DataFrame:
    values = F.slice("fields", LEADING_COLUMNS + 1, size("fields"))
    return drop.records(files.select("file_id")).select(
        "file_id",
        "line_id",
        leading_text(col("fields"), LEADING_COLUMNS).alias("leading_text"),
        transform(
            values, lambda field: nullify_missing(field).try_cast("double")
        ).alias("betas"),
    )


def compute_cell_zscores(drop: FileDrop, file_scales: DataFrame) -> DataFrame:
    """Return one row per line and value column, with its z-score as ``z``."""
    lines, scales = stabilize_for_zscores(
        _read_numeric_lines(drop, file_scales), file_scales, "file_id"
    )
    return explode_line_cells(standardize(lines, scales, "file_id"), file_scales, "z")


def normalize_lines(drop: FileDrop, file_scales: DataFrame) -> DataFrame:
    """Return each line with its ``leading_text`` and its values normalised to the common scale as ``betas``."""
    lines, scales = stabilize_for_zscores(
        _read_numeric_lines(drop, file_scales), file_scales, "file_id"
    )
    return normalize(lines, scales, "file_id", "line_id")


def explode_line_cells(
    lines: DataFrame, files: DataFrame, value_col: str = "beta"
) -> DataFrame:
    """Explode ``betas`` into one row per line and element, labelled with its file and column names."""
    joined = lines.select("file_id", "line_id", "betas").join(
        files.select("file_id", "file_name", "header"), "file_id"
    )
    return explode_with_index(joined, "betas", "element", value_col).selectExpr(
        "file_name",
        "line_id",
        f"element + {LEADING_COLUMNS + 1} AS position",
        f"get(header, element + {LEADING_COLUMNS}) AS column_name",
        value_col,
    )


def build_file_outcomes(
    audited_files: DataFrame, normalized_lines: DataFrame
) -> DataFrame:
    """For each raw file that did not pass the audit, report its normalised beta range or why it was skipped."""
    output_stats = (
        normalized_lines.select("file_id", explode("betas").alias("beta"))
        .filter("beta IS NOT NULL")
        .groupBy("file_id")
        .agg(
            count("*").alias("cells"),
            F.min("beta").alias("min_beta"),
            F.max("beta").alias("max_beta"),
            count_if(is_out_of_range(col("beta"))).alias("violations_after"),
        )
    )
    status = (
        when(col("status") == "unreadable", "unreadable")
        .when(col("text_cells") > 0, "not_numeric")
        .when(col("cells").isNull(), "no_values")
        .otherwise("done")
    )
    return (
        audited_files.filter((col("folder") == RAW) & (col("status") != "passed"))
        .selectExpr(
            "file_id",
            "file_name",
            "status",
            "reason",
            "text_cells",
            "violations AS violations_before",
        )
        .join(output_stats, "file_id", "left")
        .withColumn("status", status)
        .drop("text_cells")
    )


def audit_outputs(file_outcomes: DataFrame) -> DataFrame:
    """Derive the range audit of the output files from ``file_outcomes``, whose statistics already cover every beta."""
    return file_outcomes.filter("status = 'done'").selectExpr(
        f"'{NEW_TRANSFORMED}' AS folder",
        "file_name",
        "if(violations_after > 0, 'failed', 'passed') AS status",
        "violations_after AS violations",
        "min_beta",
        "max_beta",
        "string(NULL) AS reason",
    )


def with_line_text(normalized_lines: DataFrame) -> DataFrame:
    """Add the output CSV line as ``line_text``: the leading fields followed by the normalised betas."""
    line_text = concat("leading_text", join_numbers(col("betas")))
    return normalized_lines.withColumn("line_text", line_text)


def build_output_file_metadata(file_scales: DataFrame) -> DataFrame:
    """Build metadata for the normalised output files, reusing the names, headers and ids of their raw files.

    A file with a single line and a single value has no percentiles, so it produces no output file.
    """
    return file_scales.filter("cells > 1 OR row_count > 1").select(
        "file_id",
        lit(NEW_TRANSFORMED).alias("folder"),
        "file_name",
        "header_text",
        "landed_at",
        "row_count",
    )
