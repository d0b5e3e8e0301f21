"""The command line: runs the weekly workflow on folders of CSV files, and reports on what it stored."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, transform

from betaloom.errors import BetaloomError
from betaloom.factors import STANDARD_FACTORS
from betaloom.filesystem import Location
from betaloom.operators import requests, series_reports, stocks
from betaloom.operators.audit import audit_and_keep_tallies, audit_drop
from betaloom.operators.catalog import (
    dropped_config_files,
    resolve_catalog,
    select_indices,
)
from betaloom.operators.holdings_files import clean_holdings
from betaloom.operators.panel_reports import describe_factors, summarize_panel
from betaloom.operators.vectors import (
    factor_names_literal,
    map_factor_names,
    pack_betas,
    get_stored_factors,
)
from betaloom.plans import stages
from betaloom.plans.catalog_paths import named_outputs, publish_stored
from betaloom.plans.colocation import colocate
from betaloom.plans.landing import land_tables
from betaloom.plans.revisions import compare_versions
from betaloom.plans.sync import synchronize
from betaloom.plans.takeover import import_warehouse
from betaloom.plans.workflow import Workflow, WorkflowOptions
from betaloom.runtime import collect_distinct_values, scratch_scope, create_local_df
from betaloom.session import build_session
from betaloom.sinks.publishing import list_expired_versions
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.catalog_files import (
    get_built_in_entries,
    append_config_file_entries,
)
from betaloom.sources.csv_folders import read_deliveries
from betaloom.sources.drop import RAW, SNAPSHOT_FOLDERS, Deliveries
from betaloom.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

CLI_FLAGS = {
    "skip_validation": "do not audit the ranges of the betas",
    "skip_transformation": "do not normalise raw snapshots",
    "export_csv": "also write each series as a CSV file",
    "validate_only": "only report what is available",
    "reuse_panel": "build against the stored panel and read no snapshot",
    "keep_failed": "let an index that fails keep its earlier holdings and series",
    "normalized_in_parts": "leave each normalised snapshot as a folder of parts",
}


class Commands:
    """One method per command. Its docstring is its help text."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.spark = build_session()
        self.warehouse = Warehouse(self.spark, args.root, args.new_transformed)
        self.stored = self.warehouse.snapshot()
        default_config = self.warehouse.root / "config.json"
        config_files = args.config or (
            [default_config.uri] if default_config.exists() else []
        )
        self.entries = append_config_file_entries(
            get_built_in_entries(self.spark), config_files
        )
        for dropped in dropped_config_files(self.entries).take(len(config_files)):
            log.warning("Ignoring %s: %s", dropped.config_file, dropped.reason)

    def run(self) -> None:
        """Build the exposures of the named indices, or of all, from the files under ROOT/raw_data."""
        args = self.args
        switches = {name: getattr(args, name) for name in CLI_FLAGS}
        options = WorkflowOptions(
            args.indices or None, publish=args.publish, **switches
        )
        workflow = Workflow(self._deliveries(*args.indices), self.warehouse, options)
        self._show(workflow.run(args.resume))
        if not options.validate_only:
            workflow.raise_for_failures()

    def sync(self) -> None:
        """Bring all indices in line with the files under ROOT/raw_data, parsing only the new and changed ones."""
        args = self.args
        workflow = synchronize(
            self._deliveries(), self.warehouse, args.publish, args.rebuild, args.reread
        )
        self._show(
            self.warehouse.report("file_changes").read().filter("change != 'unchanged'")
        )
        self._show(workflow.status())
        workflow.raise_for_failures()

    def take_over(self) -> None:
        """Import the Parquet panel and holdings of a single-machine warehouse, and show what became of each file."""
        import_warehouse(
            Location(self.spark, self.args.source),
            resolve_catalog(self.entries),
            self.warehouse,
        )
        self._show(self.warehouse.report("imported_files").read())

    def colocate(self) -> None:
        """Store bucketed copies of the panel and holdings, so that building a series no longer shuffles the panel."""
        colocate(self.warehouse)

    def publish(self) -> None:
        """Copy the stored panel, holdings and series to the paths that the catalog names."""
        publish_stored(named_outputs(resolve_catalog(self.entries)), self.warehouse)
        self._show(self.warehouse.report("catalog_outputs").read())

    def versions(self) -> None:
        """List the last committed versions, with what each has changed."""
        self._show(self.warehouse.history(self.args.rows or MAX_DISPLAY_ROWS))

    def restore(self) -> None:
        """Set all tables, reports and published copies back to an earlier version, to undo a bad delivery."""
        self.warehouse.restore(self.args.version)
        if self.args.publish:
            self.publish()

    def compact(self) -> None:
        """Merge the small pieces that updates and runs for single indices have added to the tables. No row changes."""
        self.warehouse.compact()

    def audit(self) -> None:
        """Check the snapshots of all three folders for betas outside the common scale."""
        verdicts = audit_drop(self._deliveries().snapshots)
        self._show(
            stages.write_audit_report(
                verdicts, SNAPSHOT_FOLDERS, self.warehouse, "folder_audit"
            )
        )

    def normalize(self) -> None:
        """Normalise the raw snapshots that fail the audit."""
        drop = self._deliveries().snapshots.within(RAW)
        stages.publish_normalized(drop, audit_and_keep_tallies(drop), self.warehouse)
        self._show(self.warehouse.report("normalization").read())

    def build_panel(self) -> None:
        """Stack the normalised snapshots into the stored panel."""
        stages.store_panel(self._deliveries().snapshots, self.warehouse)
        self._show(self.warehouse.report("panel_size").read())

    def build_holdings(self) -> None:
        """Clean and store the holdings of an index."""
        index = self._catalog_rows(self.args.index)
        stages.store_holdings(
            clean_holdings(self._deliveries(self.args.index).holdings, index),
            index,
            self.warehouse,
        )
        self._show(self.warehouse.index_report("holdings_summary", index))
        self._show(self.warehouse.index_report("largest_holdings", index))

    def build_series(self) -> None:
        """Compute and store the exposures of an index from its stored holdings and the stored panel."""
        index = create_local_df(self.spark, [(self.args.index,)], "index_name string")
        with self.warehouse.transaction() as view:
            stages.build_series(view.holdings.read_index(self.args.index), index, view)
        self._show(self.warehouse.index_report("coverage", index))
        self._show(self.warehouse.index_report("most_missed_symbols", index))

    def tables(self) -> None:
        """Write the deliveries into a folder as the Parquet tables that the library's jobs read."""
        land_tables(self._deliveries(), Location(self.spark, self.args.target))

    def indices(self) -> None:
        """List the catalogued indices."""
        self._show(
            resolve_catalog(self.entries).select(
                "index_name", "display_name", "holdings_path"
            )
        )

    def report(self) -> None:
        """Show a stored report, as it is or was in an earlier version; without a name, list the reports."""
        if self.args.name is None:
            print(*self.warehouse.report_names(), sep="\n")
        else:
            self._show(
                self.warehouse.snapshot(self.args.version).report(self.args.name).read()
            )

    def compare(self) -> None:
        """Show which exposures the last run changed, or all runs since a version, and whether by weights or betas."""
        self._show(compare_versions(self.warehouse, self.args.since, self.args.version))

    def panel(self) -> None:
        """Summarise the stored betas and describe each factor."""
        panel, factors = _materialize_factor_vectors(self.stored.panel.read())
        self._show(summarize_panel(panel))
        self._show(describe_factors(panel, len(factors)), factors)

    def summary(self) -> None:
        """Show the statistics of each factor exposure of an index."""
        series, factors = _materialize_factor_vectors(self._wide_series())
        self._show(series_reports.summarize_series(series, len(factors)), factors)

    def dashboard(self) -> None:
        """Show the most volatile and the strongest exposures of an index, and their correlations."""
        series, factors = _materialize_factor_vectors(self._wide_series())
        most_volatile = series_reports.choose_factors(series, factor_count=len(factors))
        panels = series_reports.build_dashboard_panels(series, most_volatile)
        if self.args.factors:
            places = [
                factors.index(name) + 1
                for name in map(str, self.args.factors)
                if name in factors
            ]
            chosen = series_reports.choose_factors(
                series, factors=places, factor_count=len(factors)
            )
            panels["series"] = series_reports.get_factor_histories(series, chosen)
        for rows in panels.values():
            self._show(rows, factors)

    def groups(self) -> None:
        """Show an index's exposure to the factor groups over time."""
        wide = self._in_period(self._wide_series())
        stored = [
            int(factor)
            for factor in STANDARD_FACTORS
            if factor in get_stored_factors(wide)
        ]
        wanted = [factor for factor in self.args.factors or stored if factor in stored]
        self._show(
            requests.compute_requested_group_means(
                self._request(None, wanted), pack_betas(wide)
            )
        )

    def ticker(self) -> None:
        """Show a stock's betas beside those of an index, with their statistics."""
        whole = self.stored.panel.read()
        request = self._request(self.args.ticker, self.args.factors)
        own_rows = requests.filter_panel_for_requests(request, whole)
        wide_series = self._in_period(self._wide_series())
        if own_rows.isEmpty():
            self._show(requests.get_example_symbols(whole))
            raise BetaloomError(
                f"There are no betas for {self.args.ticker!r}; some known tickers are listed above"
            )
        panel, factors = _materialize_factor_vectors(self._in_period(own_rows))
        served = requests.report_requests(
            requests.with_factor_positions(request, factors), request, len(factors)
        )
        histories = requests.get_stock_histories(served, panel)
        statistics = requests.compute_history_statistics(histories)
        series = pack_betas(wide_series, factors)
        self._show(
            requests.overlay_with_index(served, histories, series, statistics), factors
        )
        self._show(statistics, factors)

    def lookup(self) -> None:
        """Describe a ticker or suggest similar ones; without a ticker, list those with the most data."""
        panel, factors = _materialize_factor_vectors(self.stored.panel.read())
        if self.args.ticker is None:
            self._show(stocks.directory(panel))
            return
        request = create_local_df(
            self.spark, [(1, self.args.ticker)], "request_id bigint, ticker string"
        )
        found = requests.look_up_tickers(
            request, requests.filter_panel_for_requests(request, panel), len(factors)
        ).filter(col("found"))
        named = transform(
            "top_factors", lambda place: get(factor_names_literal(factors), place - 1)
        )
        self._show(
            requests.suggest_symbols(request, panel)
            if found.isEmpty()
            else found.withColumn("top_factors", named)
        )

    def export(self) -> None:
        """Write the stored exposures of an index as a CSV file."""
        series, factors = _materialize_factor_vectors(self._wide_series())
        folder = (
            Location(self.spark, self.args.target)
            if self.args.target
            else self.warehouse.exports
        )
        files = stages.export_series(
            series, resolve_catalog(self.entries), folder, factors
        )
        self._show(files.select("index_name", "file_name", "row_count"))

    def expired(self) -> None:
        """List the folders of earlier versions that are past their retention. Nothing is deleted."""
        retention = timedelta(days=self.args.keep_days)
        for path in self.warehouse.versions.expired(retention) + list_expired_versions(
            self.warehouse.root, retention
        ):
            print(self.warehouse.root / path)

    def _deliveries(self, *index_names: str) -> Deliveries:
        """The delivered files. If indices are named, no other index's folder is looked at."""
        folders = {role: getattr(self.args, role) for role in SNAPSHOT_FOLDERS}
        own = (
            collect_distinct_values(self._catalog_rows(*index_names), "holdings_folder")
            if index_names
            else None
        )
        return read_deliveries(self.warehouse.deliveries, self.entries, folders, own)

    def _catalog_rows(self, *index_names: str) -> DataFrame:
        return select_indices(resolve_catalog(self.entries), index_names)

    def _wide_series(self) -> DataFrame:
        return self.stored.series.read_index(self.args.index)

    def _in_period(self, rows: DataFrame) -> DataFrame:
        """The bounds are literals, so they reach the scan."""
        start = self.args.start_date
        end = self.args.end_date
        rows = rows.filter(col("snapshot_date") >= start) if start else rows
        return rows.filter(col("snapshot_date") <= end) if end else rows

    def _request(self, ticker: str | None, factors: Sequence[int] | None) -> DataFrame:
        row = (
            1,
            self.args.index,
            ticker,
            factors,
            self.args.start_date,
            self.args.end_date,
        )
        return create_local_df(self.spark, [row], SCHEMAS["report_requests"])

    def _show(self, rows: DataFrame, factors: Sequence[str] = ()) -> None:
        """Print sorted rows. Any ``factors`` that they count along are named, and there is room for them all."""
        shown = rows.drop("request_id")
        shown = shown.orderBy(*shown.columns)
        named = map_factor_names(shown, factors) if factors else shown
        named.show(
            self.args.rows or max(MAX_DISPLAY_ROWS, len(factors)), truncate=False
        )


def _materialize_factor_vectors(wide: DataFrame) -> tuple[DataFrame, list[str]]:
    """A stored table with vectors of all its factors, and their names."""
    factors = get_stored_factors(wide)
    return pack_betas(wide, factors), factors


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="betaloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def command(method, *positional: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        sub.set_defaults(method=method)
        sub.add_argument(
            "root",
            help="the storage root: a local path or any URI that Spark can reach",
        )
        for name in positional:
            sub.add_argument(name)
        sub.add_argument(
            "--config",
            action="append",
            help="a JSON catalog file (default: ROOT/config.json, if any)",
        )
        sub.add_argument(
            "--rows",
            type=int,
            help=f"the most rows to print of a table (default: {MAX_DISPLAY_ROWS})",
        )
        for role in SNAPSHOT_FOLDERS:
            option = f"--{role.replace('_', '-')}-folder"
            sub.add_argument(
                option,
                dest=role,
                default=role,
                metavar="NAME",
                help="its name under ROOT/raw_data",
            )
        return sub

    run = command(Commands.run)
    run.add_argument("indices", nargs="*")
    for name, purpose in CLI_FLAGS.items():
        run.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=purpose
        )
    run.add_argument(
        "--resume",
        action="store_true",
        help="finish the last run without redoing its finished stages",
    )
    sync = command(Commands.sync)
    sync.add_argument(
        "--rebuild",
        action="store_true",
        help="parse every file, and store each table in one piece",
    )
    sync.add_argument(
        "--reread",
        action="store_true",
        help="compare the bytes also of files whose size and time agree",
    )
    restore = command(Commands.restore)
    restore.add_argument(
        "version", type=int, help="a number that the command versions lists"
    )
    for publishing in (run, sync, restore):
        purpose = "write no copies to the paths that the catalog names"
        publishing.add_argument(
            "--skip-publishing", dest="publish", action="store_false", help=purpose
        )
    command(Commands.take_over, "source")
    command(Commands.colocate)
    command(Commands.publish)
    command(Commands.versions)
    command(Commands.compact)

    command(Commands.audit)
    command(Commands.normalize)
    command(Commands.build_panel)
    command(Commands.build_holdings, "index")
    command(Commands.build_series, "index")
    command(Commands.tables, "target")

    command(Commands.indices)
    stored_report = command(Commands.report)
    stored_report.add_argument("name", nargs="?")
    compare = command(Commands.compare)
    compare.add_argument(
        "--since",
        type=int,
        help="the version to compare with (default: the last with other series)",
    )
    for versioned in (stored_report, compare):
        versioned.add_argument(
            "--version", type=int, help="the number of a folder in ROOT/versions"
        )
    command(Commands.panel)
    command(Commands.summary, "index")
    command(Commands.dashboard, "index").add_argument(
        "--factors", type=int, nargs="+", help="whose history to show"
    )
    for report in (
        command(Commands.groups, "index"),
        command(Commands.ticker, "index", "ticker"),
    ):
        report.add_argument("--factors", type=int, nargs="+")
        report.add_argument("--start-date", type=date.fromisoformat)
        report.add_argument("--end-date", type=date.fromisoformat)
    command(Commands.lookup).add_argument("ticker", nargs="?")
    command(Commands.export, "index").add_argument(
        "--target", help="the folder to write to (default: ROOT/data_marts)"
    )
    command(Commands.expired).add_argument(
        "--keep-days", type=float, default=30, help="the retention (default: 30)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if it could not be done or, for a run, if any index failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("betaloom").setLevel(logging.INFO)
    try:
        with scratch_scope(build_session()):
            args.method(Commands(args))
    except BetaloomError as error:
        log.error("%s", error)
        return 1
    return 0
