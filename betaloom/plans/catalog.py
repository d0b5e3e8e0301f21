"""Jobs for the index catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from betaloom.operators.catalog import (
    check_availability,
    dropped_config_files,
    resolve_catalog,
)
from betaloom.operators.coverage import get_matched_holdings
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.catalog_files import append_config_file_entries
from betaloom.sources.tables import InputTables


def resolve_index_catalog(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    config_files: Sequence[str] = (),
) -> DataFrame:
    """Merge built-in and custom index definitions into the catalog that all jobs use.

    Entries from the JSON ``config_files`` are appended to the stored ones. Invalid files are skipped and reported.
    """
    entries = append_config_file_entries(
        InputTables(spark, data_dir).catalog_entries(), config_files
    )
    Warehouse(spark, output_root).save_reports(
        dropped_config_files=dropped_config_files(entries)
    )
    return resolve_catalog(entries)


def data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs are available for each configured index and whether its exposures can be computed."""
    tables = InputTables(spark, data_dir)
    holdings = tables.holdings()
    panel = tables.panel()
    return check_availability(
        resolve_catalog(tables.catalog_entries()),
        tables.read("holdings_files"),
        has_betas=not panel.isEmpty(),
        holdings=holdings,
        series=get_matched_holdings(holdings, panel),
    )
