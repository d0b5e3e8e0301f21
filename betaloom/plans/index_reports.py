"""Reports on index exposures over time, used for summaries, charts and dashboards.

Each report reads the series stored at ``series_root`` if given, and otherwise computes it from the history tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from betaloom.factors import FACTOR_COUNT
from betaloom.operators import requests, series_reports, series_trends
from betaloom.operators.coverage import filter_to_last_matched_date
from betaloom.operators.series import series_by_index
from betaloom.plans.serving import load_or_compute_series
from betaloom.runtime import materialize
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables


def index_summary(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Return each index's date range and the mean, standard deviation and range of every factor exposure."""
    return series_reports.summarize_series(
        load_or_compute_series(spark, data_dir, series_root)
    )


def factor_volatility_rank(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Rank all factors of each index by exposure volatility."""
    series = load_or_compute_series(spark, data_dir, series_root)
    return series_reports.get_volatility_ranks(
        series_reports.choose_factors(series, FACTOR_COUNT)
    )


def index_factor_evolution(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    factors: Sequence[int] | None = None,
    series_root: str | None = None,
) -> DataFrame:
    """Return the history of each index's ten most volatile exposures, or of the given factors.

    Also save the statistics and correlation matrix of those factors as reports.
    """
    factor_count = 10 if factors is None else len(factors)
    series = materialize(load_or_compute_series(spark, data_dir, series_root))
    chosen_factors = materialize(
        series_reports.choose_factors(series, factor_count, factors).drop("std_beta")
    )
    chosen_betas = materialize(
        series_reports.select_chosen_betas(series, chosen_factors)
    )
    histories = series_reports.explode_chosen_betas(chosen_betas)
    Warehouse(spark, output_root).save_reports(
        chosen_factor_statistics=series_reports.compute_history_statistics(histories),
        chosen_factor_correlations=series_reports.correlate_chosen_betas(
            chosen_betas, factor_count
        ),
    )
    return histories


def index_factor_correlation(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Return the correlation matrix of each index's ten most volatile exposures."""
    series = load_or_compute_series(spark, data_dir, series_root)
    return series_reports.compute_factor_correlations(
        series, series_reports.choose_factors(series)
    )


def latest_strong_exposures(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Return the first ten factors to which each index is strongly exposed on its latest date."""
    if series_root is not None:
        return series_reports.find_strong_exposures(
            load_or_compute_series(spark, data_dir, series_root)
        )
    tables = InputTables(spark, data_dir)
    panel = tables.panel()
    return series_reports.find_strong_exposures(
        series_by_index(filter_to_last_matched_date(tables.holdings(), panel), panel)
    )


def index_dashboard(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Build each index's dashboard: top factor series, volatility ranking, strong exposures and correlations."""
    series = materialize(load_or_compute_series(spark, data_dir, series_root))
    return series_reports.dashboard(
        series, materialize(series_reports.choose_factors(series))
    )


def factor_group_evolution(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Return each index's mean exposure to each of the sixteen named factor groups over time."""
    return series_reports.compute_group_means(
        load_or_compute_series(spark, data_dir, series_root)
    )


def requested_group_evolution(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Serve requests for an index's factor-group history within a date range, optionally limited to given factors."""
    requests_df = requests.get_factor_group_requests(
        InputTables(spark, data_dir).requests()
    )
    return requests.compute_requested_group_means(
        requests_df, load_or_compute_series(spark, data_dir, series_root, requests_df)
    )


def active_exposure(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Compute each index's active exposures, using the broadest index as the benchmark."""
    benchmark = series_trends.find_broadest_index(
        InputTables(spark, data_dir).holdings()
    )
    return series_trends.compute_active_exposures(
        load_or_compute_series(spark, data_dir, series_root), benchmark
    )


def exposure_shift_alerts(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Flag dates on which an exposure deviates from its recent history, whether from a real shift or a bad delivery."""
    return series_trends.detect_exposure_shifts(
        load_or_compute_series(spark, data_dir, series_root)
    )


def exposure_forecast(
    spark: SparkSession, data_dir: str, series_root: str | None = None
) -> DataFrame:
    """Fit a lag-1 autoregression to each exposure and forecast its next value."""
    return series_trends.forecast_exposures(
        load_or_compute_series(spark, data_dir, series_root)
    )
