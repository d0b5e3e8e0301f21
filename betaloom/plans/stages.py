"""Stages of the weekly workflow. Each writes its output and reports together, and can also run as a standalone job."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_first,
    expr,
    isnull,
    lit,
    md5,
    size,
    split,
    substring_index,
    unix_date,
    when,
)

from betaloom.errors import VerificationError
from betaloom.factors import STANDARD_FACTORS
from betaloom.filesystem import Location
from betaloom.functions.csv_text import join_numbers
from betaloom.functions.file_names import sanitize_file_name
from betaloom.functions.numbers import l1_norm
from betaloom.operators import audit, coverage, panel, raw_snapshots, series_reports
from betaloom.operators.catalog import with_path_error
from betaloom.operators.file_reports import count_file_outcomes, get_rejected_files
from betaloom.operators.holdings import largest_holdings, summarize_holdings
from betaloom.operators.holdings_files import (
    HOLDINGS_COLUMNS,
    FILE_STATUS_COLUMNS,
    CleanedHoldings,
)
from betaloom.operators.panel_reports import panel_size
from betaloom.operators.series import series_by_index
from betaloom.operators.vectors import (
    map_factor_names,
    pack_betas,
    repack_betas,
    get_stored_factors,
    unpack_betas,
)
from betaloom.plans.colocation import ColocatedTables
from betaloom.runtime import BETA_NO_DICTIONARY_OPTIONS, materialize, run_concurrently
from betaloom.sinks.csv_files import read_csv_lines, stored_name, write_csv_files
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.drop import FileDrop

log = logging.getLogger(__name__)

# Maximum number of files with issues to log; the stored report lists all of them.
MAX_LOGGED_FILES = 20


def write_audit_report(
    audit_results: DataFrame, folders: Sequence[str], warehouse: Warehouse, name: str
) -> DataFrame:
    """Write per-file audit results as a report, and log warnings for missing folders and files with issues."""
    observation = Observation()
    has_issue = col("status") != "passed"
    conditions = {f"files {folder}": col("folder") == folder for folder in folders}
    conditions |= {
        f"issues {folder}": (col("folder") == folder) & has_issue for folder in folders
    }
    counts = [
        count_if(condition).alias(key)
        for key, condition in (conditions | {"issues": has_issue}).items()
    ]
    report_df = warehouse.report(name).stored(
        audit_results.select(*audit.AUDIT_COLUMNS, "reason").observe(
            observation, *counts
        )
    )
    metrics = observation.get
    for folder in folders:
        if not (file_count := metrics[f"files {folder}"]):
            log.warning("The folder %s is absent or holds no CSV files", folder)
        elif issue_count := metrics[f"issues {folder}"]:
            log.warning(
                "%d of %d files in %s have issues", issue_count, file_count, folder
            )
    if metrics["issues"]:
        issues_by_severity = report_df.filter(has_issue).orderBy(
            desc_nulls_first("violations"), "folder", "file_name"
        )
        for file in issues_by_severity.take(MAX_LOGGED_FILES):
            issue = file.reason or f"{file.violations} betas out of range"
            log.warning("%s/%s: %s", file.folder, file.file_name, issue)
    return report_df


def publish_normalized(
    drop: FileDrop,
    audit_result: audit.AuditResult,
    warehouse: Warehouse,
    folder: Location | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Normalise the raw files that failed the audit, write each as CSV under its original name, and return their cells.

    The normalised betas are re-audited and also stored as tables, from which the panel is built. A file that cannot be
    written to ``folder`` is listed in the ``undelivered_files`` report and does not block the other files.
    """
    files = raw_snapshots.select_files_to_normalize(audit_result)
    normalized = raw_snapshots.normalize_lines(drop, files)
    with warehouse.transaction() as txn:
        lines, output_files = run_concurrently(
            txn.spark,
            partial(
                txn.versioned("normalized_lines").stored,
                raw_snapshots.with_line_text(normalized),
            ),
            partial(
                txn.versioned("normalized_files").stored,
                raw_snapshots.build_output_file_metadata(files),
            ),
        )

        def write_reports() -> None:
            outcomes = write_normalization_report(
                raw_snapshots.build_file_outcomes(audit_result.verdicts, lines), txn
            )
            write_audit_report(
                raw_snapshots.audit_outputs(outcomes), [], txn, "normalized_audit"
            )

        def write_files() -> None:
            named_lines = lines.join(output_files, "file_id")
            output_folder = folder or txn.normalized_folder
            failures = write_csv_files(
                output_files,
                named_lines,
                output_folder,
                in_parts=in_parts,
                tolerant=True,
            )
            observed_df = failures.observe(
                observation := Observation(), count("*").alias("files")
            )
            txn.report("undelivered_files").replace(observed_df)
            if failed_count := observation.get["files"]:
                log.warning(
                    "%d normalised files could not be written to %s",
                    failed_count,
                    output_folder,
                )

        run_concurrently(txn.spark, write_reports, write_files)
    return raw_snapshots.explode_line_cells(lines, files)


def write_normalization_report(outcomes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the normalisation outcome of each raw file as a report, and log the totals."""
    observation = Observation()
    is_done = col("status") == "done"
    observed_df = outcomes.observe(
        observation, count_if(is_done).alias("done"), count_if(~is_done).alias("failed")
    )
    report_df = warehouse.report("normalization").stored(observed_df.drop("file_id"))
    done_count = observation.get["done"]
    failed_count = observation.get["failed"]
    log.log(
        logging.WARNING if failed_count else logging.INFO,
        "Normalised %d raw files; %d could not be",
        done_count,
        failed_count,
    )
    return report_df


def store_panel(
    drop: FileDrop,
    warehouse: Warehouse,
    normalized: FileDrop | None = None,
    kept: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the panel with the rows of all normalised snapshots, verify its row count, and return the stored panel.

    Newly ``normalized`` files supersede input files of the same name. The ``panel_files`` report holds the validation
    result for each file. If ``kept`` contains previous rows of that report, those rows and their files' betas are retained.
    """
    drop = drop.within(*panel.PANEL_FOLDERS)
    input_drop = drop if normalized is None else drop.without(normalized.files)
    files = panel.check_snapshot_files(input_drop).withColumn("is_new", lit(False))
    if normalized is not None:
        files = files.unionByName(
            panel.check_normalized_files(normalized.files).withColumn(
                "is_new", lit(True)
            )
        )
    input_metrics = Observation()
    output_metrics = Observation()
    with warehouse.transaction() as txn:
        status_report = txn.report("panel_files")
        previous_files, files = (
            (None, files)
            if kept is None
            else (status_report.read(), files.unionByName(kept))
        )
        files = status_report.stored(
            files.observe(
                input_metrics, expr("sum(if(status = 'loaded', row_count, 0)) AS rows")
            )
        )
        pending_files = (
            files if kept is None else files.join(kept, "file_id", "left_anti")
        )

        rows = panel.panel_rows(
            drop,
            pending_files.filter("NOT is_new"),
            factors := panel.collect_panel_factors(files),
        )
        if normalized is not None:
            rows = rows.union(
                panel.build_normalized_panel_rows(
                    normalized.lines, pending_files.filter("is_new"), factors
                )
            )
        # Sorting scans its input twice, first to sample it. Materialize to avoid parsing the text twice.
        rows = unpack_betas(
            materialize(
                rows.select("file_id", *panel.PANEL_COLUMNS),
                options=BETA_NO_DICTIONARY_OPTIONS,
            ),
            factors,
        )
        if kept is None:
            txn.panel.replace(rows)
        else:
            txn.panel.replace_keys(
                rows,
                previous_files.unionByName(files).join(kept, "file_id", "left_anti"),
                ["file_id"],
            )

        stored_panel = txn.panel.read()
        txn.save_reports(
            rejected_snapshots=get_rejected_files(files, "folder"),
            snapshot_totals=count_file_outcomes(files, "folder"),
            panel_size=panel_size(stored_panel, len(factors)).observe(
                output_metrics, F.sum("row_count").alias("rows")
            ),
        )
        if (actual := output_metrics.get["rows"]) != (
            expected := input_metrics.get["rows"] or 0
        ):
            raise VerificationError(
                f"The new panel at {txn.panel.location} has {actual} rows instead of {expected}"
            )
    return stored_panel.drop("file_id")


def store_holdings(
    cleaned: CleanedHoldings,
    indices: DataFrame,
    warehouse: Warehouse,
    keep_failed: bool = False,
) -> DataFrame:
    """Overwrite the holdings and reports of the given indices, and return the written holdings.

    Existing holdings of an index with no valid files are deleted unless ``keep_failed`` is set.
    """
    with warehouse.transaction() as txn:
        table = replace(
            txn.holdings,
            meanwhile=lambda rows: write_holdings_reports(
                cleaned.files, rows, indices, txn
            ),
        )
        rows = cleaned.rows.select(*HOLDINGS_COLUMNS, "file_id")
        return table.replace_indices(rows, None if keep_failed else indices).drop(
            "file_id"
        )


def write_holdings_reports(
    files: DataFrame, rows: DataFrame, indices: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the file status and holdings reports for the given indices."""
    warehouse.save_index_reports(
        indices,
        holdings_files=files.select(*FILE_STATUS_COLUMNS),
        rejected_holdings=get_rejected_files(files, "index_name"),
        holdings_totals=count_file_outcomes(files, "index_name"),
        holdings_summary=summarize_holdings(rows),
        largest_holdings=largest_holdings(rows),
    )


def store_series(
    holdings: DataFrame,
    betas: DataFrame,
    indices: DataFrame,
    warehouse: Warehouse,
    factors: Sequence[str] = STANDARD_FACTORS,
    keep_failed: bool = False,
    colocated: ColocatedTables | None = None,
) -> DataFrame:
    """Overwrite the series and reports of the given indices, and return the written series.

    The existing series of an index with no matched holdings is deleted unless ``keep_failed`` is set. Passing a
    ``colocated`` copy of the betas avoids shuffling them.
    """
    with warehouse.transaction() as txn:

        def write_reports(wide_df: DataFrame) -> None:
            report_series(repack_betas(wide_df, factors), factors, indices, txn)

        def compute_and_store() -> DataFrame:
            if colocated:
                series = colocated.series(holdings).hint("rebalance", "index_name")
            else:
                series = series_by_index(holdings, betas, len(factors))
            table = replace(txn.series, clustered=True, meanwhile=write_reports)
            stored_series = table.replace_indices(
                unpack_betas(series, factors), None if keep_failed else indices
            )
            return repack_betas(stored_series, factors).select(*series.columns)

        return run_concurrently(
            txn.spark,
            compute_and_store,
            partial(report_coverage, holdings, betas, indices, txn),
        )[0]


def build_series(
    holdings: DataFrame,
    indices: DataFrame,
    warehouse: Warehouse,
    keep_failed: bool = False,
) -> DataFrame:
    """Run ``store_series`` for all factors of the stored panel, using its co-located copy if that is up to date."""
    with warehouse.transaction() as txn:
        factors, colocated_tables = get_stored_factors(
            wide_df := txn.panel.read()
        ), ColocatedTables(txn)
        colocated = colocated_tables if colocated_tables.panel.is_current() else None
        return store_series(
            holdings,
            pack_betas(wide_df, factors),
            indices,
            txn,
            factors,
            keep_failed,
            colocated,
        )


def rebuild_indices(holdings: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite all holdings of the indices present in ``holdings``, and rebuild their series and reports.

    Concurrent calls for different indices are safe. If two calls overlap on the same index, the last to commit fails.
    """
    with warehouse.transaction() as txn:
        stored_holdings = txn.holdings.replace_indices(holdings)
        build_series(stored_holdings, stored_holdings, txn)


def compute_index_totals(warehouse: Warehouse) -> DataFrame:
    """Compute per-index control totals for the holdings, coverage report and series from one consistent snapshot."""
    snapshot = warehouse.snapshot()
    series = pack_betas(
        wide_df := snapshot.series.read(), get_stored_factors(wide_df)
    ).groupBy("index_name")
    series = series.agg(
        count("*").alias("series_dates"),
        F.sum(l1_norm(col("betas"))).alias("abs_total"),
    )
    return (
        snapshot.holdings.read()
        .groupBy("index_name")
        .agg(count("*").alias("holdings_rows"))
        .join(
            snapshot.report("coverage").read().select("index_name", "matched_rows"),
            "index_name",
            "left",
        )
        .join(series, "index_name", "left")
        .fillna(0, ["series_dates", "abs_total"])
    )


def report_series(
    series: DataFrame, factors: Sequence[str], indices: DataFrame, warehouse: Warehouse
) -> None:
    warehouse.save_index_reports(
        indices,
        series_statistics=map_factor_names(
            series_reports.summarize_series(series, len(factors)), factors
        ),
        series_quality=series_reports.compute_null_percentage(series),
    )


def report_coverage(
    holdings: DataFrame, betas: DataFrame, indices: DataFrame, warehouse: Warehouse
) -> None:
    matches = materialize(coverage.summarize_member_matches(holdings, betas))
    warehouse.save_index_reports(
        indices,
        coverage=coverage.coverage(matches),
        most_missed_symbols=coverage.most_missed_symbols(matches),
    )


def build_export_header(factors: Sequence[str]) -> Column:
    return lit(",".join(["Date", *factors])).alias("header_text")


def write_exports(
    series: DataFrame,
    files: DataFrame,
    factors: Sequence[str],
    folder: Location,
    tolerant: bool = False,
) -> DataFrame:
    """Write one CSV line per date for each index with a ``file_name``, and return the files that failed to write."""
    fields = [
        col("snapshot_date").cast("string"),
        *([join_numbers(col("betas"))] if factors else []),
    ]
    lines = series.join(files.select("index_name", "file_name"), "index_name")
    lines = lines.select(
        "file_name",
        unix_date("snapshot_date").alias("line_id"),
        "snapshot_date",
        "betas",
    )
    return write_csv_files(
        files, lines, folder, tolerant=tolerant, text=concat_ws(",", *fields)
    )


def export_series(
    series: DataFrame,
    catalog: DataFrame,
    folder: Location,
    factors: Sequence[str] = STANDARD_FACTORS,
    reserved_names: DataFrame | None = None,
) -> DataFrame:
    """Export the series of each index in the catalog as one CSV file, and return the exported files.

    The ``file_name`` is the ``export_name``, unless that is invalid, shared with another index in the catalog, or in
    ``reserved_names``. In those cases it is prefixed with the index name so that outputs never overwrite each other.
    """
    exports = catalog.selectExpr(
        "index_name",
        "coalesce(nullif(csv_export_file, ''), index_name || '_weekly_factor_betas.csv') AS export_name",
    )
    if reserved_names is not None:
        exports = exports.union(
            reserved_names.select(lit(""), *reserved_names.columns).dropna().distinct()
        )
    is_valid_name = isnull("path_fault") & (
        stored_name(col("export_name")) == col("export_name")
    )
    fallback_name = sanitize_file_name(expr("index_name || '@' || export_name"))
    has_collision = ~is_valid_name & (
        count("*").over(Window.partitionBy(substring_index("file_name", "/", 1))) > 1
    )
    files = materialize(
        with_path_error(exports, "export_name")
        .withColumn(
            "file_name",
            when(is_valid_name, col("export_name")).otherwise(fallback_name),
        )
        .withColumn(
            "file_name",
            concat_ws("-", when(has_collision, md5("index_name")), "file_name"),
        )
        .join(
            series.groupBy("index_name").agg(count("*").alias("row_count")),
            "index_name",
        )
        .select("*", build_export_header(factors))
    )
    for file in files.filter("file_name != export_name").take(MAX_LOGGED_FILES):
        log.warning(
            "The export of %r is named %r instead of %r",
            file.index_name,
            file.file_name,
            file.export_name,
        )
    write_exports(series, files, factors, folder)
    return files


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse exported CSV lines, adding the raw ``date_text`` and the numeric ``betas`` as columns."""
    fields = split("line_text", ",")
    betas = F.slice(fields, 2, size(fields)).try_cast("array<double>")
    return lines.withColumns({"date_text": fields[0], "betas": betas})


def read_exports(files: DataFrame, folder: Location) -> DataFrame:
    """Read exported files, returning the raw date string and numeric betas of each line."""
    lines = read_csv_lines(
        files.select("index_name", "export_name", "file_name"), folder
    )
    return parse_export_lines(lines).select(
        "index_name", "export_name", "date_text", "betas"
    )
