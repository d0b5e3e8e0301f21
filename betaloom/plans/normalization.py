"""Jobs that normalise betas to the common scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from betaloom.filesystem import Location
from betaloom.functions.csv_text import split_record
from betaloom.operators import normalize, panel, raw_snapshots
from betaloom.operators.audit import audit_and_keep_tallies
from betaloom.operators.distribution import exclusive_percentiles
from betaloom.operators.vectors import (
    explode_betas,
    compute_beta_statistics,
    concat_strips,
)
from betaloom.plans.stages import publish_normalized, write_normalization_report
from betaloom.runtime import materialize
from betaloom.sinks.csv_files import stored_name
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.csv_records import numbered_records
from betaloom.sources.drop import RAW, FileDrop
from betaloom.sources.inventory import list_files
from betaloom.sources.splits import read_lines
from betaloom.sources.tables import InputTables


def _get_raw_drop(spark: SparkSession, data_dir: str) -> FileDrop:
    return InputTables(spark, data_dir).snapshot_drop().within(RAW)


def normalize_failed_snapshots(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Normalise the raw snapshots that fail the range audit, write them as new CSV files, and return their cells."""
    drop = _get_raw_drop(spark, data_dir)
    return publish_normalized(
        drop, audit_and_keep_tallies(drop), Warehouse(spark, output_root)
    )


def deliver_normalized_files(
    spark: SparkSession,
    data_dir: str,
    target_folder: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Export each normalised snapshot as one plain CSV file for downstream tools, and return the records read back."""
    drop = _get_raw_drop(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    folder = (
        warehouse.normalized_folder
        if target_folder is None
        else Location(spark, target_folder)
    )
    with warehouse.transaction() as txn:
        publish_normalized(drop, audit_and_keep_tallies(drop), txn, folder)
    delivered_files = txn.normalized_drop().files.join(
        txn.report("undelivered_files").read(), "file_name", "left_anti"
    )
    file_paths = delivered_files.select(
        "file_name", stored_name(col("file_name")).alias("path")
    )
    files = materialize(list_files(folder).drop("file_name").join(file_paths, "path"))
    records = numbered_records(materialize(read_lines(folder, files))).join(
        files, "file_id"
    )
    return records.withColumn("fields", split_record(col("line_text"))).selectExpr(
        "file_name",
        "record_number",
        "nullif(fields[0], '') AS first_field",
        "nullif(fields[1], '') AS second_field",
        "try_cast(slice(fields, 3, size(fields)) AS array<double>) AS betas",
    )


def normalization_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report whether normalisation succeeds for each raw file, and audit the resulting betas. No CSV is written."""
    drop = _get_raw_drop(spark, data_dir)
    audit = audit_and_keep_tallies(drop)
    normalized = raw_snapshots.normalize_lines(
        drop, raw_snapshots.select_files_to_normalize(audit)
    )
    outcomes = raw_snapshots.build_file_outcomes(audit.verdicts, normalized)
    return write_normalization_report(outcomes, Warehouse(spark, output_root)).drop(
        "reason"
    )


def snapshot_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for every value column within each raw snapshot whose values are all numeric."""
    drop = _get_raw_drop(spark, data_dir)
    return raw_snapshots.compute_cell_zscores(
        drop, raw_snapshots.select_files_to_standardize(audit_and_keep_tallies(drop))
    )


def approx_normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw snapshots that fail the audit to within 0.01, avoiding a sort for very large files."""
    drop = _get_raw_drop(spark, data_dir)
    zscores = raw_snapshots.compute_cell_zscores(
        drop, raw_snapshots.select_files_to_normalize(audit_and_keep_tallies(drop))
    )
    return normalize.rescale_approximately(zscores, "file_name")


def renormalize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renormalise the stored panel, treating each week as one raw snapshot."""
    tables = InputTables(spark, data_dir)
    panel_df = tables.spread_panel().select(
        "row_id", "symbol", "snapshot_date", "betas"
    )
    stats_df = compute_beta_statistics(
        tables.panel(),
        ["snapshot_date"],
        normalize.SCALE_COLUMNS,
        {"row_count": "count(*)"},
    )
    scales_df = materialize(concat_strips(stats_df, ["snapshot_date"]))
    return normalize.normalize(panel_df, scales_df, "snapshot_date", "row_id").drop(
        "row_id"
    )


def percentile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each newly delivered beta within the stored distribution of its factor."""
    tables = InputTables(spark, data_dir)
    delivered_df = panel.read_delivered_rows(tables.snapshot_drop())
    delivered_betas = explode_betas(delivered_df.select("line_id", "betas")).filter(
        "beta IS NOT NULL"
    )
    return exclusive_percentiles(
        delivered_betas, explode_betas(tables.spread_panel().select("betas")), "factor"
    )
