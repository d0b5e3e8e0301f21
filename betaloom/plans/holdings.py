"""Jobs that clean, store and report on index holdings."""

from pyspark.sql import DataFrame, SparkSession

from betaloom.operators import holdings, holdings_files, overlap
from betaloom.operators.catalog import get_delivery_status, resolve_catalog
from betaloom.operators.file_reports import count_file_outcomes
from betaloom.plans.stages import store_holdings
from betaloom.runtime import materialize, run_concurrently
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables


def _check_files(tables: InputTables) -> DataFrame:
    file_drop = tables.holdings_drop()
    candidate_files = holdings_files.list_candidate_files(
        file_drop, resolve_catalog(tables.catalog_entries())
    )
    return holdings_files.check_holdings_files(file_drop, candidate_files)


def build_holdings_panel(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean every index's holdings files, normalising headers and weight formats, and store them as one table."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    file_drop = tables.holdings_drop()
    catalog = materialize(resolve_catalog(tables.catalog_entries()))
    stored_holdings, _ = run_concurrently(
        spark,
        lambda: store_holdings(
            holdings_files.clean_holdings(file_drop, catalog), catalog, warehouse
        ),
        lambda: warehouse.save_index_reports(
            catalog, holdings_folders=get_delivery_status(catalog, file_drop.listing)
        ),
    )
    return stored_holdings


def holdings_ingest_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report each holdings file's date, selected columns, weight scale and row counts, or its rejection reason."""
    warehouse = Warehouse(spark, output_root)
    checked_files = _check_files(InputTables(spark, data_dir))
    report = warehouse.report("holdings_ingest").stored(
        holdings_files.build_ingest_report(checked_files)
    )
    warehouse.save_reports(holdings_totals=count_file_outcomes(report, "index_name"))
    return report


def holdings_dropped_lines(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine the holdings lines dropped during cleaning, with the reason, so that providers can correct them."""
    tables = InputTables(spark, data_dir)
    dropped_lines = holdings_files.get_dropped_lines(
        tables.holdings_drop(), materialize(_check_files(tables))
    )
    return (
        Warehouse(spark, output_root)
        .table("holdings_quarantine")
        .stored(dropped_lines)
        .drop("line_text")
    )


def holdings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each index's stored holdings: rows, symbols, dates, and how far weights are from summing to one."""
    return holdings.summarize_holdings(InputTables(spark, data_dir).holdings())


def top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each index's ten largest holdings by mean weight."""
    return holdings.largest_holdings(InputTables(spark, data_dir).holdings())


def normalized_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each index's weights to sum to one on every date."""
    return holdings.compute_weight_shares(InputTables(spark, data_dir).holdings())


def holdings_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's turnover between consecutive holdings dates."""
    return holdings.compute_turnover(InputTables(spark, data_dir).holdings())


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert holdings snapshots into membership periods for each stock and index."""
    return holdings.compute_membership_periods(InputTables(spark, data_dir).holdings())


def index_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of indices whose current members largely overlap, and which therefore have similar exposures."""
    return overlap.find_overlapping_pairs(
        holdings.get_current_members(InputTables(spark, data_dir).holdings())
    )


def index_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indices into families: the connected components of the graph linking indices that largely overlap."""
    return overlap.find_index_families(
        holdings.get_current_members(InputTables(spark, data_dir).holdings())
    )
