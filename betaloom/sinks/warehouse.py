"""Storage layout for the outputs of all jobs under a single root."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from betaloom.filesystem import Location
from betaloom.runtime import (
    LINE_ID_NO_DICTIONARY_OPTIONS,
    run_concurrently,
    create_scratch_folder,
    create_local_df,
)
from betaloom.sinks.parquet_table import ParquetTable
from betaloom.sinks.versioned_tables import PerIndexTable, VersionedTable
from betaloom.sinks.versions import Change, Versions
from betaloom.sources.drop import NEW_TRANSFORMED, FileDrop

log = logging.getLogger(__name__)

# Symbol lookups skip row groups using min/max statistics and Bloom filters. Parquet writes a filter wherever the column
# is not fully dictionary-encoded, and sizes it to the number of symbols in the row group.
SYMBOL_LOOKUP_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.bloom.filter.enabled#symbol": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 256 << 10,
}

# Weighted means have high cardinality, and attempting dictionary encoding takes longer than writing them.
SERIES_OPTIONS = {
    "parquet.enable.dictionary": False,
    **{
        f"parquet.enable.dictionary#{name}": True
        for name in ("index_name", "snapshot_date", "pairs")
    },
}

# Layers of at least this size justify a separate file listing and are never rewritten by compaction.
LARGE_LAYER_BYTES = 8 << 30

_HISTORY_SCHEMA = "version int, committed_at string, restores int, changed_tables array<string>, changed_reports int"


class Warehouse:
    """The library's internal tables in ``tables/`` and its reports in ``reports/``.

    These are separate from ``data_warehouse/`` and ``data_marts/``, where a catalog may choose any path for its
    published copies. Without a root, the warehouse uses a scratch folder for the lifetime of the Spark application.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        normalized_folder: str = NEW_TRANSFORMED,
    ):
        self.spark = spark
        self.root = (
            create_scratch_folder(spark, "warehouse")
            if root is None
            else Location(spark, root)
        )
        self.deliveries = self.root / "raw_data"
        self.normalized_folder = self.deliveries / normalized_folder
        self.exports = self.root / "data_marts"
        self.runs = self.root / "runs"
        self.versions = Versions(self.root)
        self.change: Change | None = None

    def within(self, change: Change) -> Warehouse:
        """Return a view that reads and writes tables and reports within the given transaction."""
        view = copy(self)
        view.change = change
        return view

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a view whose writes are committed atomically when the block exits, or not at all if it raises."""
        with (self.change or self.versions).changing() as change:
            yield self.within(change)

    def snapshot(self, version: int | None = None) -> Warehouse:
        """Return a read view with all tables and reports pinned to ``version``, or to the latest one by default."""
        base = (
            self.versions.latest() if version is None else self.versions.read(version)
        )
        return self.within(Change(self.versions, base))

    def versioned[Table: VersionedTable](
        self, name: str, kind: type[Table] = VersionedTable, **layout
    ) -> Table:
        return kind(self.versions, self.change, f"tables/{name}", **layout)

    @property
    def panel(self) -> VersionedTable:
        sort_columns = ["symbol", "snapshot_date", "line_id"]
        return self.versioned(
            "beta_panel",
            made_by="build-panel",
            sort_by=sort_columns,
            options=SYMBOL_LOOKUP_OPTIONS,
        )

    @property
    def holdings(self) -> PerIndexTable:
        layout = {
            "sort_by": ["snapshot_date", "symbol"],
            "options": LINE_ID_NO_DICTIONARY_OPTIONS,
        }
        return self.versioned(
            "holdings", PerIndexTable, made_by="build-holdings", **layout
        )

    @property
    def series(self) -> PerIndexTable:
        layout = {"sort_by": ["snapshot_date"], "options": SERIES_OPTIONS}
        return self.versioned(
            "index_series", PerIndexTable, made_by="build-series", **layout
        )

    @property
    def published(self) -> VersionedTable:
        """The catalog paths from the last publish of all indices. While this table is current, so are the copies."""
        return self.versioned("published_paths")

    def compact(
        self, min_layers: int = 2, large_bytes: int = LARGE_LAYER_BYTES
    ) -> None:
        """Compact the small layers left by updates and single-index runs, so that readers open fewer folders.

        The data is unchanged, downstream outputs stay current, and other jobs can run concurrently.
        """
        view = self.snapshot()
        tables = [
            view.panel,
            view.holdings,
            view.series,
            *map(view.report, self.report_names()),
        ]
        tables = [
            table
            for table in tables
            if len(view.change.layers(table.name)) >= min_layers
        ]
        merges = run_concurrently(
            self.spark,
            *(
                partial(table.merge_small_layers, min_layers, large_bytes)
                for table in tables
            ),
        )
        view.change.commit_merges(
            {table.name: table_merges for table, table_merges in zip(tables, merges)}
        )

    def restore(self, version: int) -> None:
        """Atomically roll back all tables and reports to an earlier version. Any runs in progress will fail.

        The copies at the catalog paths are stale until they are republished.
        """
        self.versions.restore(version, without=[self.published.name])

    def history(self, limit: int) -> DataFrame:
        """Return the most recent versions and what each changed. Compaction-only versions show no changes."""
        rows = []
        for version, changed_names in self.versions.history(limit):
            tables = [
                name.removeprefix("tables/")
                for name in changed_names
                if name.startswith("tables/")
            ]
            rows.append(
                (
                    version.number,
                    version.time,
                    version.restores,
                    tables,
                    len(changed_names) - len(tables),
                )
            )
        return create_local_df(self.spark, rows, _HISTORY_SCHEMA)

    def normalized_drop(self) -> FileDrop:
        """Return the files from the latest normalisation. Their lines also have ``leading_text`` and ``betas``."""
        return FileDrop(
            self.versioned("normalized_files").read(),
            self.versioned("normalized_lines").read(),
        )

    def table(
        self, name: str, partition_by: str | None = None, sort_by: Sequence[str] = ()
    ) -> ParquetTable:
        """Return an unversioned table that a single job owns and updates in place."""
        return ParquetTable(self.root / "tables" / name, partition_by, sort_by)

    def report(self, name: str) -> VersionedTable:
        return VersionedTable(self.versions, self.change, f"reports/{name}")

    def report_names(self) -> list[str]:
        return sorted(
            name.partition("/")[2]
            for name in self.versions.latest().tables
            if name.startswith("reports/")
        )

    def save_reports(self, **reports: DataFrame) -> None:
        """Save each DataFrame as a report named after its keyword argument."""
        with self.transaction() as view:
            run_concurrently(
                self.spark,
                *(
                    partial(view.report(name).replace, df)
                    for name, df in reports.items()
                ),
            )
        log.info("Wrote the reports %s", ", ".join(reports))

    def save_index_reports(self, indices: DataFrame, **reports: DataFrame) -> None:
        """Save reports keyed by ``index_name``, overwriting only the rows of the given indices."""
        with self.transaction() as view:
            writes = (
                partial(view.report(name).replace_indices, df, indices)
                for name, df in reports.items()
            )
            run_concurrently(self.spark, *writes)
        log.info("Wrote the reports %s", ", ".join(reports))

    def index_report(self, name: str, indices: DataFrame) -> DataFrame:
        """Read a report keyed by ``index_name``, filtered to the given indices."""
        return self.report(name).read().join(indices, "index_name", "left_semi")

    def stream_state(self, name: str) -> Location:
        """Return the folder for a streaming job's checkpoint and logs."""
        return self.root / "streams" / name
