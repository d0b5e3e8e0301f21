"""The weekly workflow as a single streaming job: audit, normalise, merge and refresh as files arrive."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from betaloom.functions.file_names import parse_file_date
from betaloom.operators import audit, merges, panel
from betaloom.operators.pairing import PAIR_KEY
from betaloom.operators.series import SERIES_KEY
from betaloom.operators.vectors import explode_betas, pack_betas, unpack_betas
from betaloom.plans.incremental import HistoryStore
from betaloom.runtime import collect_distinct_values, materialize, run_concurrently
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables
from betaloom.streaming.batches import ChangeLog, drain
from betaloom.streaming.holdings import HoldingsIngest
from betaloom.streaming.snapshots import PanelIngest, RawIngest


class LiveWarehouse:
    """Incrementally updates the stored betas, holdings and series from the lines of raw, normalised and holdings files.

    The tables are seeded from the beta and holdings histories. Each batch rebuilds its affected dates from the history
    and all files received for those dates. The result is therefore independent of arrival order, and a file
    invalidated by a later line is fully retracted. Files that were never accepted trigger no rewrites.
    """

    def __init__(self, tables: InputTables, warehouse: Warehouse):
        self.tables = tables
        self.warehouse = warehouse
        self.history = HistoryStore(tables, warehouse)
        self.state = warehouse.stream_state("drops")
        self.audits = ChangeLog(self.state / "audits", ["folder", "file_name"])
        self.raw = RawIngest(tables, warehouse, "raw_drops")
        self.normalized, self.holdings, *_ = run_concurrently(
            tables.spark,
            partial(PanelIngest, tables, warehouse, "normalized_drops"),
            partial(HoldingsIngest, tables, warehouse, "holdings_drops"),
            self.history.seed_betas,
            self.history.seed_holdings,
            self.history.seed_series,
        )

    def follow(self, snapshot_lines: DataFrame, holdings_lines: DataFrame) -> None:
        """Process all lines received on both streams since the last call, and report the rejected files."""
        sources = {"snapshot": snapshot_lines, "holdings": holdings_lines}
        stream = DataFrame.unionByName(
            *(lines.withColumn("kind", lit(kind)) for kind, lines in sources.items())
        )
        drain(stream, self.state / "checkpoint", self._apply)
        rejected_dfs = [
            self.normalized.rejections(),
            self.raw.rejections(),
            self.raw.refused_results(),
        ]
        self.warehouse.save_reports(
            rejected_snapshot_drops=reduce(DataFrame.union, rejected_dfs),
            rejected_holdings_drops=self.holdings.rejections(),
        )

    def exposures(self) -> DataFrame:
        return explode_betas(pack_betas(self.history.series.read())).select(
            *SERIES_KEY, "factor", "beta", "pairs"
        )

    def _apply(self, lines: DataFrame, batch_id: int) -> None:
        beta_dates, affected_keys = run_concurrently(
            self.tables.spark,
            partial(
                self._merge_snapshots,
                lines.filter("kind = 'snapshot'").drop("kind"),
                batch_id,
            ),
            partial(
                self._merge_holdings,
                lines.filter("kind = 'holdings'").drop("kind"),
                batch_id,
            ),
        )
        if beta_dates or not affected_keys.isEmpty():
            self.history.recompute(beta_dates, affected_keys)

    def _merge_snapshots(self, lines: DataFrame, batch_id: int) -> list[date]:
        def ingest_normalized() -> DataFrame:
            drop = self.normalized(lines, batch_id)
            self.audits.append(
                audit.audit_drop(drop).select(*audit.AUDIT_COLUMNS), batch_id
            )
            return drop.files

        batch_files = run_concurrently(
            self.tables.spark,
            lambda: self.raw(lines, batch_id).files,
            ingest_normalized,
        )
        file_date = parse_file_date(col("file_name"), lit(panel.SNAPSHOT_PREFIX))
        ever_accepted = DataFrame.union(
            self.raw.verdicts.history().filter("status = 'done'").select("file_id"),
            self.normalized.verdicts.history()
            .filter("status = 'loaded' AND row_count > 0")
            .select("file_id"),
        )
        affected_files = DataFrame.union(*batch_files).join(
            ever_accepted, "file_id", "left_semi"
        )
        if not (
            dates := collect_distinct_values(
                affected_files.select(file_date.alias("day")).dropna(), "day"
            )
        ):
            return dates
        file_ids = collect_distinct_values(
            self.tables.read("snapshot_files").filter(file_date.isin(dates)), "file_id"
        )

        updates = panel.read_delivered_rows(self.raw.results(file_ids))
        updates = updates.unionByName(pack_betas(self.normalized.table.read(file_ids)))
        base = merges.to_initial_history(
            self.tables.read("beta_history").filter(col("snapshot_date").isin(dates))
        )
        deduplicated = unpack_betas(
            materialize(merges.deduplicate_delivered_rows(updates))
        )
        self.history.betas.replace_partitions(
            merges.replace_keys(base, deduplicated, PAIR_KEY, "updated"), dates
        )
        return dates

    def _merge_holdings(self, lines: DataFrame, batch_id: int) -> DataFrame:
        batch_keys = self.holdings(lines, batch_id)
        ever_accepted = self.holdings.verdicts.history().filter(
            "status = 'loaded' AND kept_rows > 0"
        )
        keys_df = materialize(
            batch_keys.join(ever_accepted, SERIES_KEY, "left_semi").distinct()
        )
        if dates := collect_distinct_values(keys_df, "snapshot_date"):
            updates = self.holdings.table.read(dates).drop("line_id", "file_id")
            base = merges.to_initial_history(
                self.tables.holdings().filter(col("snapshot_date").isin(dates))
            )
            base, updates = (
                df.join(keys_df, SERIES_KEY, "left_semi") for df in (base, updates)
            )
            updates = updates.withColumnRenamed("landed_at", "loaded_at")
            self.history.holdings.upsert(
                merges.replace_keys(base, updates, SERIES_KEY, "replaced"),
                keys_df,
                dates,
            )
        return keys_df
