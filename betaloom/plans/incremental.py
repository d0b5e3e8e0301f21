"""Jobs that incrementally apply a delivery to the history tables without a full rebuild."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from betaloom.factors import STANDARD_FACTORS
from betaloom.operators import merges, panel
from betaloom.operators.catalog import resolve_catalog
from betaloom.operators.holdings_files import clean_holdings
from betaloom.operators.pairing import PAIR_KEY
from betaloom.operators.series import (
    SERIES_KEY,
    compute_weighted_series,
    align_series_factors,
)
from betaloom.operators.series_reports import STATISTICS
from betaloom.operators.vectors import (
    explode_betas,
    compute_beta_statistics,
    explode_factors,
    map_factor_names,
    pack_betas,
    repack_betas,
    get_stored_factors,
    unpack_betas,
    with_factor_columns,
)
from betaloom.runtime import (
    collect_distinct_values,
    materialize,
    run_concurrently,
    create_local_df,
    get_partition_count_for_cells,
)
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables


class HistoryStore:
    """The beta, holdings and series history tables, partitioned by date so that a delivery rewrites only its own dates.

    Each table is seeded from the input tables on first use. Every step is safe to rerun after an interruption. The
    series stays current as long as every delivery is applied through ``refresh_series``.
    """

    def __init__(self, tables: InputTables, warehouse: Warehouse):
        self.tables = tables
        self.warehouse = warehouse
        self.betas = warehouse.table("beta_history", "snapshot_date", ["symbol"])
        self.holdings = warehouse.table(
            "holdings_history", "snapshot_date", ["index_name"]
        )
        self.series = replace(
            warehouse.table("series_history", "snapshot_date", ["index_name"]),
            clustered=True,
        )

    def merge_snapshots(self, adopt_factors: bool = False) -> list[date]:
        """Upsert the delivered betas by date and symbol, quarantine null symbols, and return the upserted dates.

        ``adopt_factors`` enables schema evolution: each new factor in an accepted file is added as a column and listed
        in a report. Partitions that are not rewritten read as null in the new columns.
        """
        drop = self.tables.snapshot_drop().within(*panel.PANEL_FOLDERS)
        self.betas.complete_change()
        existing_factors = (
            get_stored_factors(self.betas.read([]))
            if self.betas.exists()
            else STANDARD_FACTORS
        )

        def read_delivery() -> tuple[DataFrame, Sequence[str]]:
            files = materialize(panel.check_snapshot_files(drop))
            factors = (
                panel.collect_panel_factors(files, existing_factors)
                if adopt_factors
                else existing_factors
            )
            if len(factors) > len(existing_factors):
                self.warehouse.save_reports(
                    new_factors=panel.find_new_factors(files, existing_factors)
                )
            return materialize(panel.panel_rows(drop, files, factors)), factors

        (delivered_df, factors), _ = run_concurrently(
            self.tables.spark, read_delivery, self.seed_betas
        )
        self.warehouse.table("beta_quarantine").replace(
            delivered_df.filter("symbol IS NULL")
        )
        dates = collect_distinct_values(
            delivered_df.filter("symbol IS NOT NULL"), "snapshot_date"
        )
        deduplicated_df = unpack_betas(
            merges.deduplicate_delivered_rows(delivered_df), factors
        )
        stored_df = with_factor_columns(self.betas.read(dates), factors, "float(NULL)")
        self.betas.replace_partitions(
            merges.replace_keys(stored_df, deduplicated_df, PAIR_KEY, "updated")
        )
        return dates

    def load_holdings(self) -> DataFrame:
        """Overwrite all holdings for each delivered index and date, and return the delivered rows."""
        delivered_df, _ = run_concurrently(
            self.tables.spark, self._delivered_holdings, self.seed_holdings
        )
        stored_df = self.holdings.read(
            collect_distinct_values(delivered_df, "snapshot_date")
        )
        self.holdings.replace_partitions(
            merges.replace_keys(stored_df, delivered_df, SERIES_KEY, "replaced")
        )
        return delivered_df

    def refresh_series(self, adopt_factors: bool = False) -> DataFrame:
        """Apply the delivery, recompute the affected rows, and return the full series with a ``refreshed`` flag."""
        beta_dates, delivered_holdings, _ = run_concurrently(
            self.tables.spark,
            lambda: self.merge_snapshots(adopt_factors),
            self.load_holdings,
            self.seed_series,
        )
        return self.recompute(beta_dates, delivered_holdings)

    def recompute(
        self, beta_dates: Sequence[date], delivered_holdings: DataFrame
    ) -> DataFrame:
        """Recompute the series for all indices on ``beta_dates`` and for each index and date with new holdings."""
        if (factors := get_stored_factors(self.betas.read([]))) != get_stored_factors(
            self.series.read([])
        ):
            self.series.replace(align_series_factors(self.series.read(), factors))
        keys = materialize(
            delivered_holdings.select(*SERIES_KEY)
            .distinct()
            .withColumn("refreshed", lit(True))
        )
        dates = sorted({*beta_dates, *collect_distinct_values(keys, "snapshot_date")})

        def with_refreshed_flag(df: DataFrame) -> DataFrame:
            is_refreshed = col("refreshed").isNotNull() | col("snapshot_date").isin(
                beta_dates
            )
            return df.join(keys, SERIES_KEY, "left").withColumn(
                "refreshed", is_refreshed
            )

        unchanged_series = (
            with_refreshed_flag(self.series.read(dates))
            .filter("NOT refreshed")
            .drop("refreshed")
        )
        affected_holdings = with_refreshed_flag(self.holdings.read(dates)).filter(
            "refreshed"
        )
        new_series = compute_weighted_series(
            affected_holdings, pack_betas(self.betas.read(dates), factors), len(factors)
        )
        self.series.replace_partitions(
            unchanged_series.unionByName(unpack_betas(new_series, factors)), dates
        )
        return with_refreshed_flag(pack_betas(self.series.read()))

    def seed_betas(self) -> None:
        def build_clustered_history() -> DataFrame:
            # Pack before the shuffle: a 32-bit beta takes eight bytes as a column but four in an array.
            packed_df = repack_betas(
                wide_df := self.tables.read("beta_history"), STANDARD_FACTORS
            )
            return merges.to_initial_history(
                unpack_betas(packed_df.hint("rebalance", "snapshot_date")).select(
                    *wide_df.columns
                )
            )

        replace(self.betas, clustered=True).prepare(build_clustered_history)

    def seed_holdings(self) -> None:
        self.holdings.prepare(lambda: merges.to_initial_history(self.tables.holdings()))

    def seed_series(self) -> None:
        self.series.prepare(
            lambda: unpack_betas(
                compute_weighted_series(self.tables.holdings(), self.tables.panel())
            )
        )

    def _delivered_holdings(self) -> DataFrame:
        cleaned = clean_holdings(
            self.tables.holdings_drop(), resolve_catalog(self.tables.catalog_entries())
        )
        return cleaned.rows.drop("line_id", "file_id").withColumnRenamed(
            "landed_at", "loaded_at"
        )


def preview_beta_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of the delivered snapshots, to catch a bad restatement of a week before it is stored."""
    tables = InputTables(spark, data_dir)
    return merges.summarize_restatements(
        merges.deduplicate_delivered_rows(
            panel.read_delivered_rows(tables.snapshot_drop())
        ),
        tables.panel(),
    )


def upsert_beta_panel(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and restated snapshot files into the stored panel, and return the full panel."""
    history = HistoryStore(InputTables(spark, data_dir), Warehouse(spark, output_root))
    history.merge_snapshots()
    return pack_betas(history.betas.read()).select(
        "symbol", "company_name", "snapshot_date", "action", "betas"
    )


def replace_holdings_dates(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load new and redelivered holdings files into the holdings history, and return the full table."""
    history = HistoryStore(InputTables(spark, data_dir), Warehouse(spark, output_root))
    history.load_holdings()
    return history.holdings.read().select(*SERIES_KEY, "symbol", "weight", "action")


def refresh_index_series(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Refresh the stored series after a delivery, recomputing only the affected indices and dates."""
    series = HistoryStore(
        InputTables(spark, data_dir), Warehouse(spark, output_root)
    ).refresh_series()
    return explode_betas(series).select(*SERIES_KEY, "factor", "beta", "refreshed")


def _repartition_by_name(df: DataFrame, factor_count: int) -> DataFrame:
    return df.filter("name IS NOT NULL").repartition(
        get_partition_count_for_cells(df.sparkSession, df.count() * factor_count),
        "name",
    )


def adopt_new_factors(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Apply a delivery, adding any new factors to the schema, and return summary statistics for every stored factor.

    The result has one row per factor for the whole ``panel``, for each ``stock``, and for the series of each ``index``.
    """
    history = HistoryStore(InputTables(spark, data_dir), Warehouse(spark, output_root))
    history.refresh_series(adopt_factors=True)
    factors = get_stored_factors(wide_df := history.betas.read())
    betas = pack_betas(wide_df, factors)
    series = pack_betas(history.series.read(), factors)
    # Add a placeholder row so that an empty panel still produces statistics.
    panel_betas = betas.select("betas").union(
        create_local_df(spark, [([],)], "betas array<float>")
    )
    # Repartition first: with date partitions, a task has so few rows per name that partial aggregates exceed the input.
    scopes = {
        "panel": panel_betas.selectExpr("'' AS name", "betas"),
        "stock": _repartition_by_name(
            betas.selectExpr("symbol AS name", "betas"), len(factors)
        ),
        "index": _repartition_by_name(
            series.selectExpr("index_name AS name", "betas"), len(factors)
        ),
    }
    scope_stats = (
        compute_beta_statistics(df, ["name"], STATISTICS, length=len(factors)).select(
            lit(scope).alias("scope"), "*"
        )
        for scope, df in scopes.items()
    )
    stats_df = reduce(DataFrame.union, scope_stats)
    return map_factor_names(explode_factors(stats_df, *STATISTICS), factors)
