"""Tests for the reports, quarantine tables and warnings that jobs emit alongside their results."""

import numpy as np
import pyarrow.compute as pc
import pytest

from betaloom.plans import holdings, panel, snapshots, tickers
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables
from tests.comparison import (
    assert_same_rows,
    query_expected_rows,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.odd_tables import beta_history, make_delivery_tables, write_tables


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Provide a function that runs a job on the edge-case tables and returns its output warehouse."""

    def run_job(job, **options) -> Warehouse:
        job(spark, odd_dir, str(tmp_path), **options)
        return Warehouse(spark, str(tmp_path))

    return run_job


def test_audit_warns_about_missing_folders_and_files_with_issues(
    spark, tmp_path, caplog
):
    # The unclosed quote is synthetic corruption.
    files = {
        "raw/wild.csv": ["a,b,1", "a,b,2"],
        "raw/cut.csv": ["a,b,1", '"a'],
        "raw/fine.csv": ["a,b,1", "a,b,1"],
    }
    snapshots.audit_snapshot_ranges(
        spark, write_tables(tmp_path, make_delivery_tables("snapshot", files))
    )
    assert [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ][-2:] == [
        "raw/cut.csv: open_quote",
        "raw/wild.csv: 1 betas out of range",
    ]
    assert (
        "2 of 3 files in raw have issues" in caplog.text
        and "folder transformed is absent" in caplog.text
    )


def test_folder_filter_is_pushed_down_to_scan(spark, odd_dir):
    lines = InputTables(spark, odd_dir).snapshot_drop().within("new_transformed").lines
    assert "PushedFilters: [In(file_id" in get_physical_plan(lines)


def test_dropped_holdings_lines_are_quarantined_with_raw_text(run):
    quarantine = (
        run(holdings.holdings_dropped_lines).table("holdings_quarantine").read()
    )
    assert ("bad_weight", 'f,EE,"1,5"') in collect_sorted_tuples(
        quarantine, "reason", "line_text"
    )


def test_holdings_build_writes_folder_and_file_reports(run, odd_dir):
    warehouse = run(holdings.build_holdings_panel)
    assert_same_rows(
        warehouse.holdings.read().drop("file_id"),
        query_expected_rows(odd_dir, "build_holdings_panel"),
    )
    assert ("NESTED", True, False) in collect_sorted_tuples(
        warehouse.report("holdings_folders").read()
    )
    assert ("BROAD", 12, 10) in collect_sorted_tuples(
        warehouse.report("holdings_totals").read()
    )
    rejected = query_expected_rows(odd_dir, "holdings_ingest_report").filter(
        pc.field("status") != "loaded"
    )
    assert_same_rows(
        warehouse.report("rejected_holdings").read().drop("reason"),
        rejected.select([0, 1, 3]),
    )
    largest = warehouse.report("largest_holdings").read().filter("index_name = '007'")
    assert collect_sorted_tuples(largest, "place", "symbol") == [
        (1, "GONE"),
        (2, "AA"),
        (3, "BB"),
        (4, "CC"),
    ]


def test_deduplication_reports_removed_row_count(run):
    keys = {
        (symbol, day) for symbol, _, day, *_ in beta_history() if symbol is not None
    }
    counts = run(panel.dedupe_beta_panel).report("deduplication").read()
    assert collect_sorted_tuples(counts) == [
        (len(keys), len(beta_history()) - len(keys))
    ]


def test_ticker_lookup_suggests_similar_symbols(run, odd_dir):
    suggestions = run(tickers.ticker_lookup).report("similar_symbols").read()
    assert_same_rows(suggestions, query_expected_rows(odd_dir, "similar_symbols"))
