"""Jobs that serve report requests from a warehouse and publish each index to its configured paths."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from betaloom.factors import STANDARD_FACTORS
from betaloom.operators import requests
from betaloom.operators.catalog import resolve_catalog, with_path_error
from betaloom.operators.matching import matching
from betaloom.operators.series import series_by_index, compute_weighted_series
from betaloom.operators.vectors import pack_betas, get_stored_factors, unpack_betas
from betaloom.plans import catalog_paths
from betaloom.runtime import materialize, run_concurrently
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables


def load_or_compute_series(
    spark: SparkSession,
    data_dir: str,
    series_root: str | None,
    indices: DataFrame | None = None,
) -> DataFrame:
    """Read the series for all or the given indices from ``series_root`` if set, or compute it from history tables."""
    if series_root is not None:
        return pack_betas(Warehouse(spark, series_root).series.read(indices))
    tables = InputTables(spark, data_dir)
    if indices is None:
        return series_by_index(tables.holdings(), tables.panel())
    return compute_weighted_series(
        matching(tables.holdings(), indices, "index_name"), tables.panel()
    )


def serve_requests(
    requests_df: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Serve requests using only the stored panel and series. If either is missing, the error names the job to run."""
    view = warehouse.snapshot()
    panel = requests.filter_panel_for_requests(requests_df, view.panel.read())
    series = view.series.read(requests_df)
    # The factor groups rely on the standard factors coming first.
    factors = list(
        dict.fromkeys(
            [*STANDARD_FACTORS, *get_stored_factors(panel), *get_stored_factors(series)]
        )
    )
    return requests.build_request_reports(
        requests_df,
        catalog,
        pack_betas(panel, factors),
        pack_betas(series, factors),
        factors,
    )


def _store_panel_if_missing(tables: InputTables, warehouse: Warehouse) -> None:
    if not warehouse.panel.exists():
        warehouse.panel.replace(tables.read("beta_history"))


def serve_reports_from_warehouse(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Serve every report request from a warehouse, or return the reason it cannot be served.

    A missing panel or series is first built from the history tables and stored. An existing one is never recomputed.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)

    def store_series_if_missing() -> None:
        if not warehouse.series.exists():
            series = unpack_betas(
                compute_weighted_series(tables.holdings(), tables.panel())
            )
            warehouse.series.replace_indices(series, tables.holdings())

    run_concurrently(
        spark,
        partial(_store_panel_if_missing, tables, warehouse),
        store_series_if_missing,
    )
    return serve_requests(
        tables.requests(), resolve_catalog(tables.catalog_entries()), warehouse
    )


def watchlist_histories(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return all stored betas for the ten most requested tickers, pruning row groups that cannot contain them."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    _store_panel_if_missing(tables, warehouse)
    request_counts = (
        requests.get_ticker_requests(tables.requests())
        .groupBy("symbol")
        .agg(count("*").alias("requests"))
    )
    watchlist = materialize(
        request_counts.orderBy(desc("requests"), "symbol").limit(10)
    )
    panel_df = requests.filter_panel_for_requests(
        watchlist.selectExpr("symbol AS ticker"), warehouse.panel.read()
    )
    histories = pack_betas(panel_df, get_stored_factors(panel_df)).join(
        watchlist, "symbol"
    )
    return histories.select(
        "symbol", "requests", "company_name", "snapshot_date", "betas"
    )


def publish_to_catalog_paths(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each index's holdings and series to the paths in its catalog entry, and verify the written data.

    Per index and output, the ``status`` is no_path, bad_path, shared_path, no_rows or written, or failed if the storage
    rejects the path. A rerun overwrites each output and removes any that no longer has rows.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    unpivot_expr = "stack(2, 'holdings', holdings_table_path, 'series', series_path) AS (output, path)"
    output_paths = materialize(
        resolve_catalog(tables.catalog_entries()).selectExpr("index_name", unpivot_expr)
    )
    outputs = materialize(with_path_error(output_paths, "path"))
    holdings = matching(
        tables.holdings(), outputs.filter("path_fault IS NULL"), "index_name"
    )

    def publish_series() -> DataFrame:
        series = materialize(compute_weighted_series(holdings, tables.panel()))
        return catalog_paths.publish_series(
            series, STANDARD_FACTORS, outputs, warehouse.root
        )

    publish_holdings = partial(
        catalog_paths.publish_holdings, holdings, outputs, warehouse.root
    )
    report_df = DataFrame.union(
        *run_concurrently(spark, publish_holdings, publish_series)
    )
    return (
        warehouse.report("published_outputs")
        .stored(report_df)
        .drop("factor_count", "error")
    )
