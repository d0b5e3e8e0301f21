"""Per-stock reports, for the whole panel or for the tickers that users requested.

If ``series_root`` is given, index exposures are read from the series stored there.
"""

from pyspark.sql import DataFrame, SparkSession

from betaloom.operators import requests, stocks
from betaloom.operators.coverage import get_matched_holdings
from betaloom.operators.matching import matching
from betaloom.plans.serving import load_or_compute_series
from betaloom.runtime import materialize, run_concurrently
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables


def _load_requested_series(tables: InputTables, series_root: str | None) -> DataFrame:
    return load_or_compute_series(
        tables.spark,
        tables.folder.uri,
        series_root,
        requests.get_ticker_requests(tables.requests()),
    )


def _get_indices_with_series(tables: InputTables, series_root: str | None) -> DataFrame:
    if series_root is None:
        requested_holdings = matching(
            tables.holdings(),
            requests.get_ticker_requests(tables.requests()),
            "index_name",
        )
        df = get_matched_holdings(requested_holdings, tables.panel())
    else:
        df = _load_requested_series(tables, series_root)
    return materialize(df.select("index_name").distinct())


def ticker_report(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    series_root: str | None = None,
) -> DataFrame:
    """Build ticker reports: a stock's betas for the requested factors and period, overlaid with the index betas.

    Also writes reports with the statistics of each served request, the requests with an unknown index or ticker, and
    examples of known tickers.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    requests_df = tables.requests()
    panel = tables.panel()
    indices = _get_indices_with_series(tables, series_root)
    report_requests = requests.report_requests(requests_df, indices)
    histories = requests.get_stock_histories(report_requests, panel)
    series, statistics, _ = run_concurrently(
        spark,
        lambda: _load_requested_series(tables, series_root),
        lambda: warehouse.report("ticker_statistics").stored(
            requests.compute_history_statistics(histories)
        ),
        lambda: warehouse.save_reports(
            unserved_requests=requests.find_unserved_requests(
                requests_df, panel, indices
            ),
            example_tickers=requests.get_example_symbols(panel),
        ),
    )
    return requests.overlay_with_index(report_requests, histories, series, statistics)


def ticker_report_stats(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Compute the statistics for each ticker report, excluding factors with no observations."""
    tables = InputTables(spark, data_dir)
    report_requests = requests.report_requests(
        tables.requests(), _get_indices_with_series(tables, series_root)
    )
    return requests.compute_period_statistics(report_requests, tables.panel()).filter(
        "observations > 0"
    )


def unserved_ticker_requests(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """List the ticker requests that cannot be served because the index has no series or the ticker has no betas."""
    tables = InputTables(spark, data_dir)
    return requests.find_unserved_requests(
        tables.requests(), tables.panel(), _get_indices_with_series(tables, series_root)
    )


def ticker_vs_index(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    series_root: str | None = None,
) -> DataFrame:
    """Compare each requested stock with its index on their common dates, for the stock's leading factor.

    Also writes reports with the history and statistics of all requested factors, and the unknown tickers.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    requests_df = tables.requests()
    panel = tables.panel()
    comparison_requests = materialize(
        requests.get_comparison_requests(requests_df, panel)
    )
    series, histories = run_concurrently(
        spark,
        lambda: _load_requested_series(tables, series_root),
        lambda: warehouse.report("compared_histories").stored(
            requests.get_stock_histories(comparison_requests, panel)
        ),
    )
    warehouse.save_reports(
        compared_statistics=requests.compute_history_statistics(histories),
        unknown_tickers=requests.find_unknown_tickers(requests_df, panel),
    )
    return requests.compare_with_index(comparison_requests, histories, series)


def ticker_lookup(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Look up each searched ticker's company, data coverage and five strongest mean exposures.

    Similar symbols for the tickers that were not found are stored as a report.
    """
    tables = InputTables(spark, data_dir)
    requests_df = tables.requests()
    panel = tables.panel()
    Warehouse(spark, output_root).save_reports(
        similar_symbols=requests.suggest_symbols(requests_df, panel)
    )
    return requests.look_up_tickers(requests_df, panel)


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten known symbols for each searched ticker that is missing from the panel."""
    tables = InputTables(spark, data_dir)
    return requests.suggest_symbols(tables.requests(), tables.panel())


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty tickers with the most data, with their companies."""
    return stocks.directory(InputTables(spark, data_dir).panel())


def ticker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directory of all symbols, with company, data volume and date range."""
    return stocks.stock_extents(InputTables(spark, data_dir).panel())


def ticker_top_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stock's five strongest mean factor exposures."""
    return stocks.strongest_exposures(InputTables(spark, data_dir).panel())


def ticker_factor_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution statistics for every stock's five most volatile factors."""
    return stocks.distributions(
        stocks.volatile_cells(InputTables(spark, data_dir).panel())
    )


def ticker_factor_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curves for violin charts of every stock's five most volatile factors."""
    return stocks.densities(stocks.volatile_cells(InputTables(spark, data_dir).panel()))
