"""Jobs that read, profile and audit delivered snapshot files."""

from pyspark.sql import DataFrame, SparkSession

from betaloom.operators import audit, panel
from betaloom.operators.file_reports import count_file_outcomes
from betaloom.plans.stages import write_audit_report
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.drop import NEW_TRANSFORMED, RAW, SNAPSHOT_FOLDERS, TRANSFORMED
from betaloom.sources.tables import InputTables


def read_snapshot_cells(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Parse each snapshot file into typed cells using its own header, and report why any file is unreadable."""
    drop = InputTables(spark, data_dir).snapshot_drop()
    report_table = Warehouse(spark, output_root).report("snapshot_readability")
    files = report_table.stored(audit.check_readable(drop, drop.csv_files()))
    return audit.read_typed_cells(drop, files.filter("reason IS NULL"))


def audit_snapshot_ranges(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Check every raw and transformed snapshot for out-of-range betas."""
    folders = [RAW, TRANSFORMED]
    audit_results = audit.audit_drop(
        InputTables(spark, data_dir).snapshot_drop().within(*folders)
    )
    return write_audit_report(
        audit_results, folders, Warehouse(spark, output_root), "range_audit"
    ).drop("reason")


def audit_new_snapshots(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Check the newly normalised snapshots for out-of-range betas before they are loaded into the panel."""
    audit_results = audit.audit_drop(
        InputTables(spark, data_dir).snapshot_drop().within(NEW_TRANSFORMED)
    )
    report_df = write_audit_report(
        audit_results,
        [NEW_TRANSFORMED],
        Warehouse(spark, output_root),
        "new_snapshot_audit",
    )
    return report_df.drop("folder", "reason")


def range_audit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-file range audits into one result per snapshot folder."""
    audit_results = audit.audit_drop(
        InputTables(spark, data_dir).snapshot_drop().within(*SNAPSHOT_FOLDERS)
    )
    return audit.summarize_by_folder(audit_results, SNAPSHOT_FOLDERS)


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every value column of every snapshot, to show schema drift and the columns that the audit ignores."""
    drop = InputTables(spark, data_dir).snapshot_drop()
    files = drop.csv_files()
    return audit.profile_columns(files, audit.compute_column_stats(drop, files))


def snapshot_ingest_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report each input file's date, load status and contribution to the panel."""
    warehouse = Warehouse(spark, output_root)
    files = panel.check_snapshot_files(
        InputTables(spark, data_dir).snapshot_drop().within(*panel.PANEL_FOLDERS)
    )
    report_df = warehouse.report("snapshot_ingest").stored(
        panel.build_ingest_report(files)
    )
    warehouse.save_reports(snapshot_totals=count_file_outcomes(report_df, "folder"))
    return report_df
