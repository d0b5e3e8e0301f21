"""Tests that streaming jobs match their batch equivalents regardless of arrival order, batching or crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from betaloom.filesystem import Location
from betaloom.plans.incremental import HistoryStore
from betaloom.runtime import create_local_df
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables
from betaloom.streaming.batches import ArrivalLog, ChangeLog
from betaloom.streaming.drops import LiveWarehouse
from betaloom.streaming.histories import stream_latest_betas, stream_weighted_betas
from betaloom.streaming.holdings import stream_holdings_ingest
from betaloom.streaming.snapshots import (
    stream_normalize_snapshots,
    stream_panel_ingest,
    stream_range_audit,
)
from tests.comparison import (
    query_expected_rows,
    get_file_mtimes,
    query,
    collect_sorted_tuples,
)
from tests.odd_tables import (
    beta_row,
    make_delivery_tables,
    holding_row,
    make_holdings_files,
    make_edge_case_tables,
    write_table,
    write_tables,
)


def follow_drops(spark, data_dir, output_root):
    tables = InputTables(spark, data_dir)
    live_warehouse = LiveWarehouse(tables, Warehouse(spark, output_root))
    live_warehouse.follow(
        tables.stream("snapshot_lines"), tables.stream("holdings_lines")
    )
    return live_warehouse.exposures()


# Maps each job to its streaming source tables and the reference query for its expected output.
STREAMS = {
    stream_range_audit: (["snapshot_lines"], "stream_range_audit"),
    stream_normalize_snapshots: (["snapshot_lines"], "normalize_failed_snapshots"),
    stream_panel_ingest: (["snapshot_lines"], "build_beta_panel"),
    stream_holdings_ingest: (["holdings_lines"], "stream_holdings_ingest"),
    stream_weighted_betas: (
        ["holdings_history", "beta_history"],
        "stream_weighted_betas",
    ),
    stream_latest_betas: (["beta_history"], "stream_latest_betas"),
    follow_drops: (["snapshot_lines", "holdings_lines"], None),
}

# Synthetic lines that invalidate a file. They arrive last, after the file was accepted based on its other lines.
MALFORMED_LINES = {'BB,"cut ""off""', "AA,a,1,1,1,", "DD,0.1,extra", '"spoilt'}


def run_in_waves(spark, job, folder):
    """Stream randomly ordered rows in two runs, deleting checkpoint commits in between to replay the last batch."""
    newer_malformed_file = {
        "broad/BROAD_Holdings_1_19_2024.csv": ["Symbol,Weight", "II,1", '"spoilt']
    }
    tables = make_edge_case_tables() | make_delivery_tables(
        "holdings", newer_malformed_file | make_holdings_files()
    )
    streamed_tables, _ = STREAMS[job]
    batches_by_table = {}
    for name, rows in tables.items():
        if name in streamed_tables:
            rows = sorted(
                random.Random(0).sample(rows, len(rows)),
                key=lambda row: row[-1] in MALFORMED_LINES,
            )
            batches_by_table[name] = (
                rows[: len(rows) * 2 // 3],
                rows[len(rows) * 2 // 3 :],
            )
        else:
            write_table(folder / "in" / f"{name}.parquet", name, rows)

    for run_index in range(2):
        for name, batches in batches_by_table.items():
            write_table(
                folder / "in" / f"{name}.parquet" / f"wave{run_index}.parquet",
                name,
                batches[run_index],
            )
        for commit_file in folder.glob("out/streams/*/checkpoint/commits/*"):
            commit_file.unlink()
        result = job(spark, str(folder / "in"), str(folder / "out"))
    return (
        result.toArrow(),
        write_tables(folder / "whole", tables),
        Warehouse(spark, str(folder / "out")),
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            job: pool.submit(
                run_in_waves, spark, job, tmp_path_factory.mktemp("stream")
            )
            for job in STREAMS
        }


@pytest.mark.parametrize(
    ("job", "state", "file_name"),
    [
        (
            stream_normalize_snapshots,
            "normalization",
            "master_factor_betas_02_16_2024.csv",
        ),
        (stream_panel_ingest, "panel", "master_factor_betas_02_09_2024.csv"),
        (stream_holdings_ingest, "holdings", "BROAD_Holdings_1_19_2024.csv"),
    ],
)
def test_file_with_late_malformed_line_is_logged_as_rejected(
    runs, job, state, file_name
):
    status_log = ChangeLog(
        runs[job].result()[2].stream_state(state) / "verdicts", ["file_id"]
    ).history()
    history = collect_sorted_tuples(
        status_log.filter(f"file_name = '{file_name}' AND status != 'bad_name'"),
        "batch",
        "status",
    )[-2:]
    assert history in (
        [(0, "loaded"), (1, "unreadable")],
        [(0, "done"), (1, "unreadable")],
    )


@pytest.mark.parametrize(
    ("job", "report", "statement"),
    [
        (stream_panel_ingest, "live_rejected_snapshots", "snapshot_ingest_report"),
        (stream_holdings_ingest, "live_rejected_holdings", "holdings_ingest_report"),
    ],
)
def test_streaming_and_batch_reject_same_files_including_empty_files(
    runs, job, report, statement
):
    _, batch_input_dir, warehouse = runs[job].result()
    rejected = [
        row
        for row in query_expected_rows(batch_input_dir, statement).to_pylist()
        if row["status"] != "loaded"
    ]
    actual = collect_sorted_tuples(
        warehouse.report(report).read(), "file_name", "status"
    )
    assert actual == sorted((row["file_name"], row["status"]) for row in rejected)


def test_file_drop_stream_reports_why_each_file_was_rejected(runs):
    rejected = runs[follow_drops].result()[2].report("rejected_snapshot_drops").read()
    assert collect_sorted_tuples(
        rejected.filter("folder = 'raw'"), "file_name", "status", "reason"
    ) == [
        ("master_factor_betas_01_19_2024.csv", "not_numeric", None),
        ("master_factor_betas_02_02_2024.csv", "no_values", None),
        ("master_factor_betas_02_16_2024.csv", "unreadable", "open_quote"),
        ("master_factor_betas_latest.csv", "bad_name", None),
    ]


def test_files_rejected_on_arrival_do_not_trigger_recompute(
    spark, tmp_path, monkeypatch
):
    day = date(2024, 1, 5)
    tables = {
        **make_delivery_tables(
            "snapshot",
            {
                "transformed/master_factor_betas_01_05_2024.csv": [
                    "Symbol,Name,1",
                    "AA,a,1,more",
                ]
            },
        ),
        **make_delivery_tables(
            "holdings", {"one/ONE_Holdings_01_05_2024.csv": ["Symbol,Shares", "AA,1"]}
        ),
        "index_configs": [(1, None, "ONE", None, "one", *[None] * 4)],
        "beta_history": [beta_row("AA", day, [1.0]), beta_row("BB", day, [-1.0])],
        "holdings_history": [
            holding_row("ONE", "AA", 0.75, day),
            holding_row("ONE", "BB", 0.25, day),
        ],
    }
    monkeypatch.delattr(HistoryStore, "recompute")
    exposures = follow_drops(
        spark, write_tables(tmp_path / "in", tables), root := str(tmp_path / "out")
    )
    assert collect_sorted_tuples(exposures.filter("factor = 1")) == [
        ("ONE", day, 1, 0.5, 2)
    ]
    reports = [
        Warehouse(spark, root).report(f"rejected_{kind}_drops").read()
        for kind in ("snapshot", "holdings")
    ]
    assert [collect_sorted_tuples(df, "status", "reason") for df in reports] == [
        [("unreadable", "too_many_fields")],
        [("no_weight_column", None)],
    ]


def test_streamed_panel_preserves_nonstandard_factors(runs):
    assert (
        "f007"
        in runs[stream_panel_ingest]
        .result()[2]
        .table("live_panel", "file_id")
        .read()
        .columns
    )


def test_late_row_scans_only_log_files_containing_its_key(spark, tmp_path):
    log = ArrivalLog(Location(spark, tmp_path), "day", "amount int, day int")
    for batch_id, days in enumerate([[1, 2], [2, 3], [3, 4]]):
        log.append(
            create_local_df(spark, [(batch_id, day) for day in days], log.schema),
            batch_id,
        )
    df = log.read(log.append(create_local_df(spark, [(9, 1)], log.schema), 3))
    assert (
        collect_sorted_tuples(df) == [(0, 1, 0), (9, 1, 3)]
        and len(df.inputFiles()) == 2
    )


def test_compaction_merges_small_batches_without_rewriting_large_batch(spark, tmp_path):
    log = ChangeLog(Location(spark, tmp_path / "log"), ["id"], fan_in=3)
    log.append(spark.range(20_000).selectExpr("id", "0L AS version"), 0)
    large_batch_mtimes = get_file_mtimes(tmp_path / "log/batch=0")
    for batch_id in range(1, 5):
        log.append(
            create_local_df(
                spark,
                [(0, batch_id), (batch_id, batch_id)],
                "id bigint, version bigint",
            ),
            batch_id,
        )
    assert collect_sorted_tuples(log.current().filter("id < 6")) == [
        (0, 4),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 0),
    ]
    assert collect_sorted_tuples(log.history().select("batch").distinct()) == [
        (0,),
        (3,),
        (4,),
    ]
    assert get_file_mtimes(tmp_path / "log/batch=0") == large_batch_mtimes
