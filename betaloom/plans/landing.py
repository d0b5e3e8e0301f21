"""Ingest folders of CSV files, either into the input tables used by every job or into the panel and holdings tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from betaloom.errors import VerificationError
from betaloom.filesystem import Location
from betaloom.operators.audit import audit_drop
from betaloom.operators.catalog import resolve_catalog
from betaloom.operators.holdings_files import clean_holdings
from betaloom.operators.panel import read_delivered_rows
from betaloom.operators.vectors import unpack_betas
from betaloom.plans import stages
from betaloom.runtime import materialize, run_concurrently
from betaloom.sinks.parquet_table import ParquetTable
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.drop import SNAPSHOT_FOLDERS, Deliveries
from betaloom.sources.tables import SCHEMAS


def land_tables(inputs: Deliveries, folder: Location) -> None:
    """Write all input tables except the report requests.

    The two history tables come from the normalised snapshots and holdings files, with ``landed_at`` as ``loaded_at``.
    """
    holdings = clean_holdings(
        inputs.holdings, resolve_catalog(inputs.catalog_entries)
    ).rows
    tables = {
        "snapshot_files": inputs.snapshots.files,
        "snapshot_lines": inputs.snapshots.lines,
        "holdings_files": inputs.holdings.files,
        "holdings_lines": inputs.holdings.lines,
        "index_configs": inputs.catalog_entries,
        "beta_history": unpack_betas(
            read_delivered_rows(inputs.snapshots)
        ).withColumnRenamed("landed_at", "loaded_at"),
        "holdings_history": holdings.withColumnRenamed("landed_at", "loaded_at"),
    }

    def write_table(name: str) -> None:
        ParquetTable(folder / f"{name}.parquet").replace(
            tables[name].to(StructType.fromDDL(SCHEMAS[name]))
        )

    run_concurrently(folder.spark, *(partial(write_table, name) for name in tables))


def ingest_files(inputs: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Audit the snapshots, store the panel and all holdings from the valid files, and reconcile row counts per file.

    Return each input file's ``status`` and its ``row_count`` in the stored tables. Snapshots have an empty index name.
    """
    catalog = materialize(resolve_catalog(inputs.catalog_entries))
    with warehouse.transaction() as txn:

        def ingest_snapshots() -> None:
            stages.store_panel(inputs.snapshots, txn)
            stages.write_audit_report(
                audit_drop(inputs.snapshots), SNAPSHOT_FOLDERS, txn, "folder_audit"
            )

        def ingest_holdings() -> None:
            stages.store_holdings(
                clean_holdings(inputs.holdings, catalog), catalog, txn
            )

        run_concurrently(txn.spark, ingest_snapshots, ingest_holdings)
        join_keys = ["index_name", "file_id"]
        snapshot_files = (
            txn.report("panel_files")
            .read()
            .selectExpr("*", "'' AS index_name", "row_count AS kept_rows")
        )
        input_files = snapshot_files.unionByName(
            txn.index_report("holdings_files", catalog), allowMissingColumns=True
        )
        stored_df = (
            txn.holdings.read(catalog)
            .select(*join_keys)
            .union(txn.panel.read().select(lit(""), "file_id"))
        )
        row_counts = stored_df.groupBy(*join_keys).agg(count("*").alias("row_count"))
        report_df = materialize(
            input_files.drop("row_count")
            .join(row_counts, join_keys, "left")
            .fillna(0, ["row_count"])
        )
        if mismatch := report_df.filter(
            "row_count != if(status = 'loaded', kept_rows, 0)"
        ).first():
            raise VerificationError(
                f"{mismatch.row_count} rows of {mismatch.folder}/{mismatch.file_name} were stored"
            )
    return report_df.select("index_name", "folder", "file_name", "status", "row_count")
