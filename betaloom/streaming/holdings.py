"""Streaming ingestion of holdings file lines. File names, headers and the catalog are known in advance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from betaloom.operators.catalog import resolve_catalog
from betaloom.operators.file_reports import get_rejected_files
from betaloom.operators.holdings_files import (
    HOLDINGS_COLUMNS,
    check_holdings_files,
    read_holdings_rows,
    list_candidate_files,
)
from betaloom.operators.matching import matching
from betaloom.operators.ranking import first_n_per_group
from betaloom.operators.series import SERIES_KEY
from betaloom.runtime import materialize
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import LINES_SCHEMA, InputTables
from betaloom.streaming.batches import (
    BEFORE_FIRST_BATCH,
    ArrivalLog,
    ChangeLog,
    drain,
    get_received_lines,
)


class HoldingsIngest:
    """Maintains the latest valid holdings per index and date in ``table``, and logs each file's validation result.

    All files are first validated by name and header, so files that never receive a line are still reported. Each batch
    revalidates all files for every (index, date) pair it has lines for, so an older file is restored if a later line
    invalidates a newer one.
    """

    def __init__(
        self, tables: InputTables, warehouse: Warehouse, name: str = "holdings"
    ):
        self.state = warehouse.stream_state(name)
        drop = tables.holdings_drop()
        self.table = warehouse.table(f"live_{name}", "snapshot_date", ["index_name"])
        self.offered = list_candidate_files(
            drop, resolve_catalog(tables.catalog_entries())
        )
        log_schema = f"{LINES_SCHEMA}, index_name string, snapshot_date date"
        self.arrivals = ArrivalLog(
            self.state / "arrivals", "snapshot_date", log_schema, ["file_id"]
        )
        self.verdicts = ChangeLog(self.state / "verdicts", ["index_name", "file_id"])
        self.verdicts.append(
            check_holdings_files(drop.without_lines(), self.offered), BEFORE_FIRST_BATCH
        )

    def __call__(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch and return the affected (index, date) keys."""
        dated_files = self.offered.filter("snapshot_date IS NOT NULL").select(
            "file_id", *SERIES_KEY
        )
        dates = self.arrivals.append(lines.join(dated_files, "file_id"), batch_id)
        log_df = self.arrivals.read(dates)
        affected_files = materialize(
            matching(self.offered, log_df.filter(col("batch") == batch_id), *SERIES_KEY)
        )
        drop = get_received_lines(affected_files, log_df)
        statuses = self.verdicts.append(
            check_holdings_files(drop, affected_files), batch_id
        )

        valid_files = statuses.filter("status = 'loaded' AND kept_rows > 0")
        keys_df = affected_files.select(*SERIES_KEY)
        latest_files = first_n_per_group(
            valid_files, SERIES_KEY, [desc("landed_at"), desc("file_id")], 1
        )
        self.table.upsert(read_holdings_rows(drop, latest_files), keys_df, dates)
        return keys_df

    def rejections(self) -> DataFrame:
        return get_rejected_files(self.verdicts.current(), "index_name")


def stream_holdings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean holdings files as they arrive, keep the latest valid file per index and date, and report rejections."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    ingest = HoldingsIngest(tables, warehouse)
    drain(
        tables.stream("holdings_lines", files_per_batch),
        ingest.state / "checkpoint",
        ingest,
    )
    warehouse.save_reports(live_rejected_holdings=ingest.rejections())
    return ingest.table.read().select(*HOLDINGS_COLUMNS)
