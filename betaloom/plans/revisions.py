"""Jobs that trace exposure revisions, either for a pending delivery or between two committed versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from betaloom.errors import MissingTableError
from betaloom.operators.catalog import resolve_catalog
from betaloom.operators.holdings_files import clean_holdings
from betaloom.operators.matching import anti_join
from betaloom.operators.merges import deduplicate_delivered_rows
from betaloom.operators.pairing import PAIR_KEY
from betaloom.operators.panel import read_delivered_rows
from betaloom.operators.revisions import SeriesState, trace_revisions
from betaloom.operators.series import (
    SERIES_KEY,
    compute_weighted_series,
    align_series_factors,
)
from betaloom.operators.vectors import pack_betas, get_stored_factors
from betaloom.runtime import collect_distinct_values, materialize, run_concurrently
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables


def compare_versions(
    warehouse: Warehouse, since: int | None = None, version: int | None = None
) -> DataFrame:
    """Return the exposures that differ between two versions, with their causes. Defaults to the last run's changes.

    A factor present in only one version affects only the exposures whose constituents have a beta for it.
    """
    target_view = warehouse.snapshot(version)
    views = [
        (
            _find_previous_series_version(target_view)
            if since is None
            else warehouse.snapshot(since)
        ),
        target_view,
    ]
    version_tables = [
        (view.holdings.read(), view.panel.read(), view.series.read()) for view in views
    ]
    factors = sorted(
        {
            factor
            for tables in version_tables
            for table in tables
            for factor in get_stored_factors(table)
        }
    )

    def build_state(
        holdings: DataFrame, panel: DataFrame, series: DataFrame
    ) -> SeriesState:
        aligned_series = (
            align_series_factors(series, factors)
            if get_stored_factors(series)
            else series
        )
        return SeriesState(
            holdings, pack_betas(panel, factors), pack_betas(aligned_series, factors)
        )

    return trace_revisions(*(build_state(*tables) for tables in version_tables))


def _find_previous_series_version(view: Warehouse) -> Warehouse:
    """Return the latest earlier version with a different series, skipping export, report and compaction commits."""
    for previous_view in map(view.snapshot, range(view.change.base.number - 1, 0, -1)):
        if previous_view.series.last_write() not in (None, view.series.last_write()):
            return previous_view
    raise MissingTableError(
        f"There is no earlier series at {view.root} to compare with"
    )


def preview_exposure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exposures the delivered files would add, remove or revise, and why. Nothing is written.

    The history tables are read only for the delivered dates.
    """
    tables = InputTables(spark, data_dir)
    betas, cleaned = run_concurrently(
        spark,
        lambda: materialize(
            deduplicate_delivered_rows(
                read_delivered_rows(tables.snapshot_drop())
            ).select(*PAIR_KEY, "betas")
        ),
        lambda: clean_holdings(
            tables.holdings_drop(), resolve_catalog(tables.catalog_entries())
        ),
    )
    holdings = cleaned.rows.select(*SERIES_KEY, "symbol", "weight")
    dates = collect_distinct_values(
        betas.select("snapshot_date").union(holdings.select("snapshot_date")),
        "snapshot_date",
    )
    stored_holdings = (
        tables.holdings()
        .filter(col("snapshot_date").isin(dates))
        .select(*holdings.columns)
    )
    stored_betas = (
        tables.panel().filter(col("snapshot_date").isin(dates)).select(*betas.columns)
    )
    merged_holdings = anti_join(stored_holdings, holdings, *SERIES_KEY).unionByName(
        holdings
    )
    merged_betas = anti_join(stored_betas, betas, *PAIR_KEY).unionByName(betas)

    def build_state(positions: DataFrame, panel: DataFrame) -> SeriesState:
        return SeriesState(positions, panel, compute_weighted_series(positions, panel))

    state_builders = partial(build_state, stored_holdings, stored_betas), partial(
        build_state, merged_holdings, merged_betas
    )
    return trace_revisions(*run_concurrently(spark, *state_builders))
