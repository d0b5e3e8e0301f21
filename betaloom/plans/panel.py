"""Jobs that build, deduplicate and profile the panel of betas by stock and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from betaloom.operators import panel_reports
from betaloom.operators.coverage import find_duplicate_keys
from betaloom.operators.drift import compute_factor_drift
from betaloom.operators.panel import deduplicate_panel
from betaloom.operators.stocks import most_rows
from betaloom.operators.vectors import pack_betas, unpack_betas
from betaloom.plans.stages import store_panel
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables


def build_beta_panel(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Union all normalised snapshot files into the stored panel, and return it with factors 1 to 88 as one array."""
    return pack_betas(
        store_panel(
            InputTables(spark, data_dir).snapshot_drop(), Warehouse(spark, output_root)
        )
    )


def dedupe_beta_panel(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate and store the panel, keeping the latest load per stock and date so joins do not overcount weights."""
    warehouse = Warehouse(spark, output_root)
    panel = InputTables(spark, data_dir).panel()
    stored_df = warehouse.table("unique_beta_panel").stored(
        unpack_betas(deduplicate_panel(panel))
    )
    row_counts = stored_df.agg(
        count("*").alias("kept_rows"),
        (panel.count() - count("*")).alias("removed_rows"),
    )
    warehouse.save_reports(deduplication=row_counts)
    return pack_betas(stored_df)


def analyze_beta_panel(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Summarise the stored panel in one row, and report the five symbols with the most rows."""
    panel = InputTables(spark, data_dir).panel()
    Warehouse(spark, output_root).save_reports(best_covered_symbols=most_rows(panel, 5))
    return panel_reports.summarize_panel(panel)


def factor_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, range and exact quartiles of each factor in the stored panel."""
    return panel_reports.describe_factors(InputTables(spark, data_dir).spread_panel())


def panel_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stock count, missing and out-of-range cell counts, and any date gap for each stored week."""
    return panel_reports.compute_date_coverage(InputTables(spark, data_dir).panel())


def factor_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift per factor, to catch rescaled or swapped columns that pass the range audit."""
    return compute_factor_drift(deduplicate_panel(InputTables(spark, data_dir).panel()))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, date) keys in the panel, and count the holdings rows that each fans out in a join."""
    tables = InputTables(spark, data_dir)
    return find_duplicate_keys(tables.holdings(), tables.panel())


def approx_factor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles per factor and week, with a rank error of at most 0.5%."""
    return panel_reports.sketch_quantiles(InputTables(spark, data_dir).panel())


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored betas and holdings by month and overall, with approximate distinct counts."""
    tables = InputTables(spark, data_dir)
    betas = tables.panel().selectExpr("'betas' AS source", "symbol", "snapshot_date")
    holdings = tables.holdings().selectExpr(
        "'holdings' AS source", "symbol", "snapshot_date"
    )
    return panel_reports.sketch_distinct_symbols(betas.union(holdings))
