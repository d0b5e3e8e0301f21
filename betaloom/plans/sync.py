"""Incremental sync that keeps a warehouse equivalent to a full rebuild while reading only the changed input files.

Every run stores a fingerprint of each input file, and every stored row tracks its source file. The next run parses new
and changed files, removes the rows of changed and deleted ones, and recomputes the affected indices and dates.
All changes are committed atomically with the new fingerprints, so an interrupted run can simply be rerun. The copies
published at the catalog paths are likewise rewritten only if affected.

The input folders are read-only. Normalised snapshots are written to ``normalized/`` under the root, so they are never
mistaken for inputs and never overwrite the input files they supersede.
"""

import logging
from dataclasses import replace
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from betaloom.errors import ConflictError, WorkflowError
from betaloom.operators.holdings_files import (
    HOLDINGS_COLUMNS,
    FILE_STATUS_COLUMNS,
    CleanedHoldings,
    clean_holdings,
)
from betaloom.operators.matching import matching
from betaloom.operators.panel import PANEL_FOLDERS
from betaloom.operators.series import (
    SERIES_KEY,
    compute_weighted_series,
    align_series_factors,
)
from betaloom.operators.vectors import pack_betas, get_stored_factors, unpack_betas
from betaloom.plans import catalog_paths, stages
from betaloom.plans.ledger import StageLedger
from betaloom.plans.workflow import Workflow, WorkflowOptions
from betaloom.runtime import collect_distinct_values, materialize, run_concurrently
from betaloom.sinks.csv_files import stored_name
from betaloom.sinks.publishing import archive_outputs
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.drop import RAW, TRANSFORMED, Deliveries
from betaloom.sources.inventory import FILE_KEY, file_changes, fingerprints, list_files
from betaloom.sources.splits import CANNOT_OPEN

log = logging.getLogger(__name__)

NORMALIZED_FOLDER = "normalized"

_FILE_KEY_COLUMNS = ["folder", "file_name"]
_INDEX_FILE_KEY_COLUMNS = ["index_name", "file_id"]

# Reports with one row per file. An incremental update reuses their results for the files it skips.
_VALIDATION_REPORTS = ("range_audit", "panel_files", "holdings_files")
_NORMALIZATION_REPORTS = ("normalization", "normalized_audit", "undelivered_files")


def synchronize(
    inputs: Deliveries,
    warehouse: Warehouse,
    publish: bool = False,
    rebuild: bool = False,
    reread: bool = False,
) -> Workflow:
    """Sync a warehouse with inputs read from folders, and return the completed workflow.

    The ``file_changes`` report marks each file as new, changed, deleted or unchanged. A full rebuild runs the first
    time, on request, and whenever another job has modified the tables since. Files with unchanged size and timestamp are
    not opened unless ``reread`` is set; files that were only touched or copied are checksummed but not parsed.
    """
    snapshot = warehouse.snapshot()
    drops = (inputs.snapshots, inputs.holdings)
    inventory = snapshot.report("input_files")
    previous_files = inventory.read() if inventory.exists() else None
    listing = DataFrame.union(
        *run_concurrently(
            warehouse.spark, *(partial(getattr, drop, "paths") for drop in drops)
        )
    )
    listing = listing.filter(col("file_name").endswith(".csv"))
    current_files = materialize(
        fingerprints(inputs.snapshots.root, listing, None if reread else previous_files)
    )
    changes = materialize(
        file_changes(
            current_files.limit(0) if previous_files is None else previous_files,
            current_files,
        )
    )
    log.info(
        "Input files: %s", dict(sorted(changes.groupBy("change").count().collect()))
    )

    workflow_cls = (
        _IncrementalUpdate if inventory.is_current() and not rebuild else _FullRebuild
    )
    workflow = workflow_cls(
        inputs,
        warehouse,
        WorkflowOptions(publish=publish),
        snapshot,
        current_files,
        changes,
    )
    workflow.run()
    return workflow


class _FullRebuild(Workflow):
    """Runs the full workflow and commits its output together with the input file fingerprints."""

    def __init__(
        self,
        inputs: Deliveries,
        warehouse: Warehouse,
        options: WorkflowOptions,
        base_snapshot: Warehouse,
        current_files: DataFrame,
        changes: DataFrame,
    ):
        super().__init__(inputs, warehouse, options)
        self.earlier = base_snapshot
        self.present = current_files
        self.changes = changes
        self.normalized_folder = warehouse.root / NORMALIZED_FOLDER

    def _normalize(self) -> None:
        raw_drop = self.deliveries.snapshots.within(RAW)
        stages.publish_normalized(
            raw_drop, self._audited, self._view, self.normalized_folder
        )

    def _build_panel(self, ledger: StageLedger) -> None:
        # Fail fast: continuing after an incomplete stage would mark unprocessed files as processed.
        for stage in ("audit", "normalize"):
            if (outcome := ledger.outcome(stage)) != "done":
                raise WorkflowError(
                    f"Nothing was changed, as the stage {stage} {outcome}"
                )
        self._store_panel()

    def _store_panel(self) -> None:
        stages.store_panel(
            self.deliveries.snapshots, self._view, self._view.normalized_drop()
        )

    def _commit(self, ledger: StageLedger) -> None:
        if ledger.change.base.number != self.earlier.change.base.number:
            raise ConflictError(
                f"Another run has changed {self.warehouse.root} meanwhile; run this one again"
            )
        txn = self._view
        file_statuses = reduce(
            DataFrame.union,
            (
                txn.report(name).read().select(*_FILE_KEY_COLUMNS, "reason")
                for name in _VALIDATION_REPORTS
            ),
        )
        unreadable_files = file_statuses.filter(col("reason") == CANNOT_OPEN).distinct()
        # A null checksum makes the next run treat the file as changed and retry it.
        inventory = self.present.join(
            unreadable_files, _FILE_KEY_COLUMNS, "left"
        ).selectExpr(
            *FILE_KEY, "size", "stamp", "if(reason IS NULL, checksum, NULL) AS checksum"
        )
        tracked_tables = [
            txn.panel,
            txn.holdings,
            txn.series,
            *map(txn.report, _VALIDATION_REPORTS + _NORMALIZATION_REPORTS),
        ]
        run_concurrently(
            txn.spark,
            partial(
                txn.report("input_files").replace,
                inventory,
                derived_from=tracked_tables,
            ),
            partial(txn.report("file_changes").replace, self.changes.drop("file_id")),
        )
        ledger.change.commit(exclusive=True)
        self._withdraw_normalized()

    def _withdraw_normalized(self) -> None:
        """Archive normalised files that no longer have a raw source, including any left by an interrupted run."""
        expected_files = self._view.report("panel_files").read().filter("is_new")
        expected_files = expected_files.select(
            stored_name(col("file_name")).alias("name")
        )
        existing_files = list_files(self.normalized_folder).selectExpr(
            "file_name AS name"
        )
        archive_outputs(
            self.normalized_folder,
            existing_files.join(expected_files, "name", "left_anti"),
        )

    def _publish(self) -> None:
        txn = self._view
        outputs = materialize(catalog_paths.named_outputs(self.catalog))
        stale_outputs, include_panel = self._outdated(outputs)
        panel_error = catalog_paths.publish_stored(
            stale_outputs, self.warehouse, include_panel
        )
        if not panel_error:
            self.warehouse.published.replace(
                outputs, derived_from=[txn.panel, txn.holdings, txn.series]
            )

    def _outdated(self, outputs: DataFrame) -> tuple[DataFrame, bool]:
        """Return the outputs that need publishing, and whether the panel does too."""
        return outputs, True


class _IncrementalUpdate(_FullRebuild):
    """Runs the same stages on new and changed files only, carrying over the statuses and rows of all other files."""

    def _check_preconditions(self) -> None:
        super()._check_preconditions()
        self.all_files = self.deliveries
        snapshots = self.all_files.snapshots.only(self._unread_snapshots())
        self.deliveries = replace(self.all_files, snapshots=snapshots)

    @cached_property
    def _unchanged(self) -> DataFrame:
        return self.changes.filter("change = 'unchanged'")

    def _still_true(
        self, report_name: str, files: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return (
            self.earlier.report(report_name).read().join(files, join_keys, "left_semi")
        )

    def _unread_snapshots(self) -> DataFrame:
        """Return new and changed snapshots, plus superseded inputs whose normalised replacement may no longer exist."""
        validated_files = self._still_true("panel_files", self._unchanged, ["file_id"])
        listing = self.all_files.snapshots.listing
        pending_files = listing.filter(col("folder").isin(*PANEL_FOLDERS)).join(
            validated_files, _FILE_KEY_COLUMNS, "left_anti"
        )
        return pending_files.unionByName(
            listing.filter(col("folder") == RAW).join(
                self._unchanged, "file_id", "left_anti"
            )
        )

    def _audit(self) -> None:
        retained_results = self._still_true(
            "range_audit", self._unchanged, _FILE_KEY_COLUMNS
        )
        audit_results = retained_results.unionByName(
            self._audited.verdicts.select(*retained_results.columns)
        )
        stages.write_audit_report(
            audit_results, [RAW, TRANSFORMED], self._view, "range_audit"
        )

    def _normalize(self) -> None:
        super()._normalize()
        unchanged_raw = self._unchanged.filter(col("folder") == RAW)

        def union_retained_rows(name: str) -> DataFrame:
            return (
                self._view.report(name)
                .read()
                .unionByName(self._still_true(name, unchanged_raw, ["file_name"]))
            )

        self._view.save_reports(
            **{name: union_retained_rows(name) for name in _NORMALIZATION_REPORTS}
        )

    @cached_property
    def _kept_panel_files(self) -> DataFrame:
        validated_files = self._still_true("panel_files", self._unchanged, ["file_id"])
        return materialize(
            validated_files.join(
                self._view.normalized_drop().files, _FILE_KEY_COLUMNS, "left_anti"
            )
        )

    def _store_panel(self) -> None:
        stages.store_panel(
            self.deliveries.snapshots,
            self._view,
            self._view.normalized_drop(),
            self._kept_panel_files,
        )

    @cached_property
    def _kept_holdings_files(self) -> DataFrame:
        """Statuses of the unchanged files that are still in their index's holdings folder."""
        folders = self.catalog.selectExpr("index_name", "holdings_folder AS folder")
        validated_files = self._still_true(
            "holdings_files", self._unchanged, ["file_id"]
        )
        return materialize(validated_files.join(folders, folders.columns, "left_semi"))

    def _prepare_holdings(self) -> None:
        drop = self.all_files.holdings
        retained_files = self._kept_holdings_files
        candidate_files = drop.listing.join(
            self.catalog.selectExpr("index_name", "holdings_folder AS folder"), "folder"
        )
        cleaned = clean_holdings(
            drop.only(
                candidate_files.join(
                    retained_files, _INDEX_FILE_KEY_COLUMNS, "left_anti"
                )
            ),
            self.catalog,
        )
        self._cleaned_holdings = CleanedHoldings(
            *(
                df.join(retained_files, _INDEX_FILE_KEY_COLUMNS, "left_anti")
                for df in cleaned
            )
        )

    @cached_property
    def _replaced_holdings_files(self) -> DataFrame:
        """The holdings file statuses that this run removes or adds."""
        previous_files = self.earlier.report("holdings_files").read()
        removed_files = previous_files.join(
            self._reached(self._kept_holdings_files),
            _INDEX_FILE_KEY_COLUMNS,
            "left_anti",
        )
        return materialize(
            removed_files.unionByName(
                self._cleaned_holdings.files.select(*FILE_STATUS_COLUMNS)
            )
        )

    def _build_holdings(self) -> None:
        files, rows = map(self._reached, self._cleaned_holdings)
        table = self._view.holdings
        replaced_files = self._replaced_holdings_files
        table.replace_keys(
            rows.select(*HOLDINGS_COLUMNS, "file_id"),
            replaced_files,
            _INDEX_FILE_KEY_COLUMNS,
        )
        file_statuses = files.select(*FILE_STATUS_COLUMNS).unionByName(
            self._reached(self._kept_holdings_files)
        )
        stages.write_holdings_reports(
            matching(file_statuses, replaced_files, "index_name"),
            table.read(replaced_files),
            replaced_files,
            self._view,
        )

    @cached_property
    def _beta_dates(self) -> list[date]:
        """The snapshot dates for which panel rows were inserted or deleted."""
        file_statuses = (
            self.earlier.report("panel_files")
            .read()
            .unionByName(self._view.report("panel_files").read())
        )
        replaced_files = file_statuses.join(
            self._kept_panel_files, "file_id", "left_anti"
        )
        return collect_distinct_values(
            replaced_files.filter("status = 'loaded' AND row_count > 0"),
            "snapshot_date",
        )

    @cached_property
    def _affected(self) -> DataFrame:
        """The (index, date) keys whose holdings or betas have changed."""
        changed_holdings_keys = self._replaced_holdings_files.filter(
            "status = 'loaded'"
        ).select(*SERIES_KEY)
        changed_beta_keys = (
            self._view.report("holdings_files").read().filter("status = 'loaded'")
        )
        changed_beta_keys = changed_beta_keys.filter(
            col("snapshot_date").isin(self._beta_dates)
        ).select(*SERIES_KEY)
        return materialize(changed_holdings_keys.union(changed_beta_keys).distinct())

    def _build_series(self) -> None:
        txn = self._view
        factors = self.factors
        previous_series = self.earlier.series.read()
        betas = pack_betas(self._stored_panel, factors)
        if not get_stored_factors(previous_series):
            # Rebuild in full: a series with no factors does not show on which dates the weights sum to zero.
            stages.build_series(txn.holdings.read(), self._with_earlier_indices(), txn)
            return

        affected_keys = self._affected
        is_affected_date = col("snapshot_date").isin(
            collect_distinct_values(affected_keys, "snapshot_date")
        )
        holdings = txn.holdings.read(affected_keys)
        affected_holdings = holdings.filter(is_affected_date).join(
            affected_keys, SERIES_KEY, "left_semi"
        )
        updated_series = compute_weighted_series(
            affected_holdings, betas.filter(is_affected_date), len(factors)
        )
        if get_stored_factors(previous_series) != factors:
            txn.series.replace(align_series_factors(previous_series, factors))
        txn.series.replace_keys(
            unpack_betas(updated_series, factors), affected_keys, SERIES_KEY
        )

        indices = (
            affected_keys
            if get_stored_factors(previous_series) == factors
            else self._with_earlier_indices()
        )
        series = pack_betas(txn.series.read(indices), factors)
        run_concurrently(
            txn.spark,
            partial(stages.report_series, series, factors, indices, txn),
            partial(stages.report_coverage, holdings, betas, affected_keys, txn),
        )

    def _outdated(self, outputs: DataFrame) -> tuple[DataFrame, bool]:
        if (
            not self.earlier.published.is_current()
            or get_stored_factors(self.earlier.panel.read()) != self.factors
        ):
            return outputs, True
        changed_outputs = outputs.exceptAll(self.earlier.published.read())
        failed_outputs = (
            self.earlier.report("catalog_outputs").read().filter("status = 'failed'")
        )
        indices = reduce(
            DataFrame.union,
            (
                df.select("index_name")
                for df in (self._affected, changed_outputs, failed_outputs)
            ),
        )
        include_panel = bool(self._beta_dates) or not self._has_published_panel()
        return outputs.join(indices, "index_name", "left_semi"), include_panel

    def _with_earlier_indices(self) -> DataFrame:
        """Return the union of the indices in the catalog and those from the previous run."""
        previous_files = self.earlier.report("holdings_files").read()
        return self.catalog.select("index_name").union(
            previous_files.select("index_name")
        )
