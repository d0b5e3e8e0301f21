"""Streaming jobs over snapshot file lines. File names and headers are known in advance.

Lines may arrive in any order and be split across batches. A file that arrives in one batch is written once. A file that
spans batches is revalidated and rewritten in each of them, and retracted if a later line invalidates it.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from betaloom.operators import audit, panel, raw_snapshots
from betaloom.operators.file_reports import get_rejected_files
from betaloom.operators.matching import matching
from betaloom.operators.vectors import pack_betas, get_stored_factors, unpack_betas
from betaloom.runtime import materialize
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.drop import NEW_TRANSFORMED, RAW, SNAPSHOT_FOLDERS, FileDrop
from betaloom.sources.tables import LINES_SCHEMA, InputTables
from betaloom.streaming.batches import (
    BEFORE_FIRST_BATCH,
    ArrivalLog,
    ChangeLog,
    drain,
    get_received_lines,
)


class _SnapshotIngest:
    """Base class that logs received lines and validation results for the snapshot files in the given folders."""

    def __init__(
        self,
        tables: InputTables,
        warehouse: Warehouse,
        name: str,
        folders: Sequence[str],
    ):
        self.state = warehouse.stream_state(name)
        self.known = FileDrop(
            tables.snapshot_drop().csv_files(*folders), tables.read("snapshot_lines")
        ).without_lines()
        self.arrivals = ArrivalLog(
            self.state / "arrivals", "file_id", LINES_SCHEMA, clustered=True
        )
        self.verdicts = ChangeLog(self.state / "verdicts", ["file_id"])

    def receive(self, lines: DataFrame, batch_id: int) -> tuple[list[str], FileDrop]:
        """Log a micro-batch. Return the affected file IDs, and those files with all lines received so far."""
        file_ids = self.arrivals.append(
            lines.join(self.known.files, "file_id", "left_semi"), batch_id
        )
        log_df = self.arrivals.read(file_ids)
        return file_ids, get_received_lines(
            self.known.files.filter(col("file_id").isin(*map(int, file_ids))), log_df
        )


class RawIngest(_SnapshotIngest):
    """Writes the normalised lines of raw files that fail the audit to ``table``, and logs each file's outcome."""

    def __init__(
        self, tables: InputTables, warehouse: Warehouse, name: str = "normalization"
    ):
        super().__init__(tables, warehouse, name, [RAW])
        self.table = replace(warehouse.table(f"live_{name}", "file_id"), clustered=True)

    def __call__(self, lines: DataFrame, batch_id: int) -> FileDrop:
        file_ids, drop = self.receive(lines, batch_id)
        audited = audit.audit_and_keep_tallies(drop)
        normalized = raw_snapshots.normalize_lines(
            drop, raw_snapshots.select_files_to_normalize(audited)
        )
        self.table.replace_partitions(normalized, file_ids)
        self.verdicts.append(
            raw_snapshots.build_file_outcomes(
                audited.verdicts, self.table.read(file_ids)
            ),
            batch_id,
        )
        return drop

    def results(self, file_ids: Sequence[int]) -> FileDrop:
        """Return the normalised output of the given files as a drop in the ``NEW_TRANSFORMED`` folder."""
        lines = raw_snapshots.with_line_text(self.table.read(file_ids)).drop(
            "leading_text", "betas"
        )
        return FileDrop(
            self._normalized_files().withColumn("folder", lit(NEW_TRANSFORMED)), lines
        )

    def rejections(self) -> DataFrame:
        """Return the files that cannot be normalised, including those that never received a line."""
        logged_statuses = self.verdicts.current().selectExpr(
            "file_id", "status", "reason AS logged_reason"
        )
        statuses = audit.check_readable(self.known, self.known.files).join(
            logged_statuses, "file_id", "left"
        )
        status_col = coalesce("status", when(col("reason").isNotNull(), "unreadable"))
        statuses = statuses.withColumns(
            {"status": status_col, "reason": coalesce("logged_reason", "reason")}
        )
        return get_rejected_files(statuses.filter("status != 'done'"), "folder")

    def refused_results(self) -> DataFrame:
        """Return the files that were normalised but whose output fails panel validation."""
        return get_rejected_files(
            panel.check_normalized_files(self._normalized_files()), "folder"
        )

    def _normalized_files(self) -> DataFrame:
        return matching(
            self.known.files,
            self.verdicts.current().filter("status = 'done'"),
            "file_id",
        )


class PanelIngest(_SnapshotIngest):
    """Loads normalised files into ``table``, evolving its schema with a column for each new factor.

    All files are first validated by name and header, so files that never receive a line are still reported.
    """

    def __init__(self, tables: InputTables, warehouse: Warehouse, name: str = "panel"):
        super().__init__(tables, warehouse, name, panel.PANEL_FOLDERS)
        self.table = replace(
            warehouse.table(f"live_{name}", "file_id", ["symbol"]), clustered=True
        )
        self.verdicts.append(panel.check_snapshot_files(self.known), BEFORE_FIRST_BATCH)

    def __call__(self, lines: DataFrame, batch_id: int) -> FileDrop:
        file_ids, drop = self.receive(lines, batch_id)
        files = self.verdicts.append(panel.check_snapshot_files(drop), batch_id)
        self.table.complete_change()
        existing_factors = (
            get_stored_factors(self.table.read([])) if self.table.exists() else []
        )
        factors = panel.collect_panel_factors(files, existing_factors)
        self.table.replace_partitions(
            unpack_betas(panel.panel_rows(drop, files, factors), factors), file_ids
        )
        return drop

    def rejections(self) -> DataFrame:
        return get_rejected_files(self.verdicts.current(), "folder")


def stream_range_audit(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the range audit as lines arrive. The state holds one row of statistics per file and column."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    lines = tables.stream("snapshot_lines", files_per_batch)
    # Repartition because a batch may be a single file, whose cells would otherwise all be parsed by one task.
    drop = FileDrop(
        tables.read("snapshot_files"),
        lines.repartition(spark.sparkContext.defaultParallelism, "line_id"),
    )
    files = drop.csv_files(*SNAPSHOT_FOLDERS)
    table = warehouse.table("live_range_audit")

    def write_audit(column_stats: DataFrame, batch_id: int) -> None:
        audit_df = audit.audit_files(files, materialize(column_stats))
        table.replace(audit_df.filter("row_count > 0").select(*audit.AUDIT_COLUMNS))

    drain(
        audit.compute_column_stats(drop, files),
        warehouse.stream_state("range_audit") / "checkpoint",
        write_audit,
        "complete",
    )
    return table.read()


def stream_normalize_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Normalise raw snapshots that fail the range audit as they arrive, and log the outcome for each raw file."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    ingest = RawIngest(tables, warehouse)
    drain(
        tables.stream("snapshot_lines", files_per_batch),
        ingest.state / "checkpoint",
        ingest,
    )
    warehouse.save_reports(live_rejected_raw_snapshots=ingest.rejections())
    return raw_snapshots.explode_line_cells(ingest.table.read(), ingest.known.files)


def stream_panel_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load normalised snapshots into the panel exactly once as they arrive, and report the rejected files."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    ingest = PanelIngest(tables, warehouse)
    drain(
        tables.stream("snapshot_lines", files_per_batch),
        ingest.state / "checkpoint",
        ingest,
    )
    warehouse.save_reports(live_rejected_snapshots=ingest.rejections())
    return pack_betas(ingest.table.read()).select(*panel.PANEL_COLUMNS)
