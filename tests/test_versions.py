"""Tests for runs that share a warehouse: interruptions, concurrent writes and commit conflicts."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from betaloom.errors import ConflictError, MissingTableError
from betaloom.filesystem import Location
from betaloom.runtime import create_local_df
from betaloom.sinks.warehouse import Warehouse
from tests.comparison import collect_sorted_tuples


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def rows(warehouse, **amounts):
    return create_local_df(
        warehouse.spark, list(amounts.items()), "index_name string, snapshot_date int"
    )


def write_index_amounts(warehouse, **amounts) -> None:
    """Write one row per index to both the series table and the coverage report in a single transaction."""
    amounts_df = rows(warehouse, **amounts)
    with warehouse.transaction() as txn:
        txn.series.replace_indices(amounts_df, amounts_df)
        txn.save_index_reports(amounts_df, coverage=amounts_df)


def read_index_amounts(warehouse) -> dict[str, int]:
    series, report = (
        dict(table.read().collect())
        for table in (warehouse.series, warehouse.report("coverage"))
    )
    assert series == report
    return series


def test_transaction_is_atomic_when_interrupted_at_any_file_operation(
    warehouse, monkeypatch
):
    def make_interruptible(operation, remaining_calls):
        def call_or_interrupt(*args, **kwargs):
            if next(remaining_calls, None) is None:
                raise InterruptedError
            return operation(*args, **kwargs)

        return call_or_interrupt

    write_index_amounts(warehouse, A=1, B=1)
    for max_calls in count():
        with monkeypatch.context() as patch:
            remaining_calls = iter(range(max_calls))
            for cls, method_name in [
                (Location, "write_text"),
                (Location, "create_once"),
                (DataFrameWriter, "parquet"),
            ]:
                patch.setattr(
                    cls,
                    method_name,
                    make_interruptible(getattr(cls, method_name), remaining_calls),
                )
            try:
                write_index_amounts(warehouse, B=2)
                break
            except InterruptedError:
                assert read_index_amounts(warehouse) == {"A": 1, "B": 1}
    assert max_calls == 7 and read_index_amounts(warehouse) == {"A": 1, "B": 2}


def test_concurrent_writes_to_different_indices_all_commit(warehouse):
    write_index_amounts(warehouse, A=0, kept=0)
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda index_name: write_index_amounts(warehouse, **{index_name: 1}),
                "ABCD",
            )
        )
    assert read_index_amounts(warehouse) == dict.fromkeys("ABCD", 1) | {"kept": 0}
    assert warehouse.versions.latest().number == 5


def test_conflicting_write_to_same_index_fails_and_rolls_back(warehouse):
    with pytest.raises(ConflictError), warehouse.transaction() as stale_txn:
        write_index_amounts(stale_txn, A=1, B=1)
        write_index_amounts(warehouse, B=2)
    assert read_index_amounts(warehouse) == {"B": 2}


def test_create_once_succeeds_for_exactly_one_concurrent_caller(spark, tmp_path):
    for trial in range(10):
        folder = Location(spark, tmp_path / str(trial))
        with ThreadPoolExecutor(8) as pool:
            results = list(pool.map(folder.create_once, ["name"] * 8, "abcdefgh"))
        assert (
            results.count(True) == 1
            and (folder / "name").read_text() == "abcdefgh"[results.index(True)]
        )


def test_snapshot_reads_are_isolated_and_commit_is_idempotent(warehouse):
    with pytest.raises(MissingTableError, match="run build-series first"):
        warehouse.series.read()
    with warehouse.transaction() as first_txn:
        write_index_amounts(first_txn, A=1)
    snapshot = warehouse.snapshot()
    write_index_amounts(warehouse, A=2)
    first_txn.change.commit()
    assert [
        read_index_amounts(view)
        for view in (snapshot, warehouse.snapshot(1), warehouse)
    ] == [{"A": 1}, {"A": 1}, {"A": 2}]


def test_exclusive_commit_conflicts_with_unrelated_concurrent_write(warehouse):
    txn = warehouse.snapshot()
    txn.save_reports(first=rows(txn, A=1))
    warehouse.save_reports(second=rows(txn, A=1))
    with pytest.raises(ConflictError):
        txn.change.commit(exclusive=True)


def test_replace_keys_with_varying_key_columns_matches_in_memory_model(warehouse):
    rng, table, schema, expected_rows = (
        random.Random(0),
        warehouse.report("cells"),
        "x int, y int, step int",
        [],
    )
    for step, key_columns in enumerate(["x", "xy", "y", "xy", "x", "x"]):
        key_rows = [(rng.randrange(3), rng.randrange(3), step) for _ in range(3)]
        key_positions = ["xy".index(column) for column in key_columns]
        expected_rows = [
            row
            for row in expected_rows
            if not any(
                all(row[i] == key_row[i] for i in key_positions) for key_row in key_rows
            )
        ]
        expected_rows += key_rows[1:]
        table.replace_keys(
            *(
                create_local_df(warehouse.spark, data, schema)
                for data in (key_rows[1:], key_rows)
            ),
            list(key_columns),
        )
        assert collect_sorted_tuples(table.read()) == sorted(expected_rows)


def test_fully_replaced_layers_are_dropped_and_expire_after_retention(
    warehouse, tmp_path
):
    write_index_amounts(warehouse, A=1, B=1)
    (first_layer,) = warehouse.series.folders()
    write_index_amounts(warehouse, A=2)
    warehouse.series.replace_indices(rows(warehouse), rows(warehouse, B=0))
    assert collect_sorted_tuples(warehouse.series.read()) == [("A", 2)]
    assert (
        first_layer.uri not in [folder.uri for folder in warehouse.series.folders()]
        and first_layer.exists()
    )
    assert warehouse.versions.expired(timedelta(days=1)) == []
    assert warehouse.versions.expired(timedelta(seconds=-5)) == [
        str(Path(first_layer.uri).relative_to(tmp_path))
    ]


def test_reading_selected_indices_prunes_other_partitions(warehouse):
    amounts = {f"Ü/{number}": 1 for number in range(12)}
    write_index_amounts(warehouse, **amounts)
    write_index_amounts(warehouse, **{"Ü/1": 2, "Ü/2": 2})
    selected_df = warehouse.series.read(
        rows(warehouse, **{"Ü/1": 0, "Ü/3": 0, "absent": 0})
    )
    assert (
        collect_sorted_tuples(selected_df) == [("Ü/1", 2), ("Ü/3", 1)]
        and len(selected_df.inputFiles()) <= 4
    )
    assert len(warehouse.snapshot(1).series.read_index("Ü/3").inputFiles()) == 1


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_last_started_table_overwrite_wins_regardless_of_commit_order(warehouse, order):
    txns = [warehouse.snapshot(), warehouse.snapshot()]
    for week, (txn, index_name) in enumerate(zip(txns, "AB")):
        txn.panel.replace(rows(warehouse, week=week))
        write_index_amounts(txn, **{index_name: week})
    for i in order:
        txns[i].change.commit()
    assert collect_sorted_tuples(warehouse.panel.read()) == [
        ("week", 1)
    ] and read_index_amounts(warehouse) == {"A": 0, "B": 1}


def test_table_overwrite_conflicts_with_concurrent_update(warehouse):
    with pytest.raises(ConflictError), warehouse.transaction() as stale_txn:
        stale_txn.panel.replace(rows(warehouse, A=1))
        warehouse.panel.replace_indices(rows(warehouse, B=2), rows(warehouse, B=2))
    assert collect_sorted_tuples(warehouse.panel.read()) == [("B", 2)]


def test_compaction_preserves_deletes_and_skips_large_layers(warehouse):
    table = warehouse.report("cells")
    base_df = warehouse.spark.range(20_000).selectExpr("id", "0 AS step")
    table.replace_keys(base_df, base_df, ["id"])
    (large_layer,) = table.folders()
    for step in (1, 2, 3):
        keys_df = base_df.filter(f"id IN (0, {step}, {step + 3})").selectExpr(
            "id", f"{step} AS step"
        )
        table.replace_keys(keys_df.filter("id < 4"), keys_df, ["id"])
    warehouse.report("derived").replace(rows(warehouse), derived_from=[table])

    for _ in range(2):
        warehouse.compact(large_bytes=large_layer.size())
    assert len(table.folders()) == 2 and table.folders()[0].uri == large_layer.uri
    assert collect_sorted_tuples(table.read().filter("id < 8")) == [
        (0, 3),
        (1, 1),
        (2, 2),
        (3, 3),
        (7, 0),
    ]
    assert warehouse.report("derived").is_current()
    assert collect_sorted_tuples(
        warehouse.history(2), "version", "changed_reports"
    ) == [(5, 1), (6, 0)]


def test_compaction_does_not_merge_layers_with_different_schemas(warehouse):
    table = warehouse.report("cells")
    for index_name, column in [("A", "f1"), ("B", "f2"), ("C", "f1")]:
        layer_df = rows(warehouse, **{index_name: 1}).toDF("index_name", column)
        table.replace_indices(layer_df, layer_df)
        warehouse.compact()
    assert collect_sorted_tuples(table.read()) == [("A", 1), ("B", None), ("C", 1)]


def test_compaction_does_not_cause_or_mask_commit_conflicts(warehouse):
    write_index_amounts(warehouse, A=1, B=1)
    disjoint_txn = warehouse.snapshot()
    conflicting_txn = warehouse.snapshot()
    write_index_amounts(disjoint_txn, A=2)
    write_index_amounts(conflicting_txn, B=2)
    write_index_amounts(warehouse, B=3)
    exclusive_txn = warehouse.snapshot()
    exclusive_txn.save_reports(other=rows(warehouse))
    warehouse.compact()
    assert len(warehouse.series.folders()) == 1
    exclusive_txn.change.commit(exclusive=True)
    disjoint_txn.change.commit()
    with pytest.raises(ConflictError):
        conflicting_txn.change.commit()
    assert read_index_amounts(warehouse) == {"A": 2, "B": 3} and collect_sorted_tuples(
        warehouse.series.read_index("B")
    ) == [("B", 3)]


def test_restore_aborts_open_transactions_and_is_reversible(warehouse):
    write_index_amounts(warehouse, A=1, B=1)
    write_index_amounts(warehouse, B=2, C=2)
    with pytest.raises(
        ConflictError, match="set back"
    ), warehouse.transaction() as open_txn:
        write_index_amounts(open_txn, A=3)
        warehouse.restore(1)
    assert read_index_amounts(warehouse) == {"A": 1, "B": 1}
    warehouse.restore(2)
    write_index_amounts(warehouse, A=3)
    assert read_index_amounts(warehouse) == {"A": 3, "B": 2, "C": 2}
    history = collect_sorted_tuples(
        warehouse.history(3), "version", "restores", "changed_tables"
    )
    assert history == [
        (3, 1, ["index_series"]),
        (4, 2, ["index_series"]),
        (5, None, ["index_series"]),
    ]


def test_restore_rejects_unknown_or_partially_deleted_versions(warehouse):
    write_index_amounts(warehouse, A=1)
    (first_layer,) = warehouse.series.folders()
    write_index_amounts(warehouse, A=2)
    shutil.rmtree(first_layer.uri)
    for version in (0, 1, 3):
        with pytest.raises(MissingTableError):
            warehouse.restore(version)
    assert read_index_amounts(warehouse) == {"A": 2}
