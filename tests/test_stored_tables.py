"""Tests for upserts, reruns and crash recovery on stored tables."""

import re
from contextlib import contextmanager
from datetime import timedelta

import pytest

from betaloom.errors import MissingTableError
from betaloom.filesystem import Location
from betaloom.plans import incremental
from betaloom.runtime import (
    materialize_with_cleanup,
    materialize,
    run_concurrently,
    scratch_scope,
    create_local_df,
)
from betaloom.sinks.parquet_table import ParquetTable
from betaloom.sinks.publishing import list_expired_versions, publish_in_tasks
from betaloom.sinks.warehouse import Warehouse
from tests.comparison import get_file_mtimes, get_physical_plan, collect_sorted_tuples


def rows(spark, *values):
    return create_local_df(spark, values, "name string, amount int, part int")


@contextmanager
def stopped_after(renames: int, monkeypatch):
    remaining_renames = iter(range(renames))
    original_move_to = Location.move_to

    def move_or_raise(source, target):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_raise)
        yield


def test_upsert_replaces_keys_clears_emptied_partitions_and_preserves_others(
    spark, tmp_path
):
    table = Warehouse(spark, str(tmp_path)).table("things", "part")
    table.replace(rows(spark, ("a", 1, 1), ("b", 1, 1), ("c", 1, 2), ("d", 1, 3)))
    mtimes_before = get_file_mtimes(tmp_path / "tables/things/part=3")

    keys = create_local_df(spark, [("a",), ("c",), ("e",)], "name string")
    table.upsert(rows(spark, ("a", 2, 1), ("e", 2, 4)), keys, partitions=[1, 2, 4, 5])
    assert collect_sorted_tuples(table.read()) == [
        ("a", 2, 1),
        ("b", 1, 1),
        ("d", 1, 3),
        ("e", 2, 4),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(table.location.uri)
    ) == collect_sorted_tuples(table.read())
    assert get_file_mtimes(tmp_path / "tables/things/part=3") == mtimes_before


@pytest.mark.parametrize("renames", range(7))
def test_upsert_interrupted_at_any_rename_completes_on_retry(
    spark, tmp_path, monkeypatch, renames
):
    table = Warehouse(spark, str(tmp_path)).table("things", "part")
    table.replace(
        rows(spark, ("a", 1, 1), ("b", 1, 1), ("c", 1, 2), ("d", 1, 2), ("e", 1, 3))
    )
    updates = rows(spark, ("a", 2, 1), ("c", 2, 2))
    keys = create_local_df(spark, [("a",), ("c",), ("e",)], "name string")
    with stopped_after(renames, monkeypatch):
        table.upsert(updates, keys, [1, 2, 3])
    with pytest.raises(MissingTableError, match="has not ended"):
        table.read()

    table.upsert(updates, keys, [1, 2, 3])
    assert collect_sorted_tuples(table.read()) == [
        ("a", 2, 1),
        ("b", 1, 1),
        ("c", 2, 2),
        ("d", 1, 2),
    ]


def test_replace_retains_previous_table_version(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("things")
    table.replace(rows(spark, ("a", 1, 1)))
    assert collect_sorted_tuples(
        table.stored(table.read().selectExpr("name", "amount + 1 AS amount"))
    ) == [("a", 2)]
    (previous_path,) = tmp_path.glob("tables/_earlier_versions/*/things")
    assert collect_sorted_tuples(
        ParquetTable(Location(spark, previous_path)).read()
    ) == [("a", 1, 1)]
    root = Location(spark, tmp_path)
    assert list_expired_versions(root, timedelta(days=1)) == []
    assert list_expired_versions(root, timedelta(seconds=-5)) == [
        str(previous_path.parent.relative_to(tmp_path))
    ]


@pytest.mark.parametrize("renames", range(2))
def test_interrupted_replace_is_not_treated_as_missing_table(
    spark, tmp_path, monkeypatch, renames
):
    table = Warehouse(spark, str(tmp_path)).table("things")
    table.replace(rows(spark, ("a", 1, 1)))
    with stopped_after(renames, monkeypatch):
        table.replace(rows(spark, ("b", 2, 2)))
    table.prepare(lambda: rows(spark))
    assert collect_sorted_tuples(table.read()) == [("b", 2, 2)]


def test_publishing_is_idempotent(spark, tmp_path):
    for path, text in {
        "a/part-0": "old",
        "b/part-0": "old",
        "_staging/x/part-0": "new",
    }.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(text)
    changes = create_local_df(
        spark, [("a", "x"), ("b", "y")], "name string, staged string"
    )
    for _ in range(2):
        publish_in_tasks(Location(spark, tmp_path / "_staging"), changes)
    assert (tmp_path / "a/part-0").read_text() == "new" and not (
        tmp_path / "b"
    ).exists()
    assert [
        file.read_text() for file in tmp_path.glob("_earlier_versions/*/*/part-0")
    ] == ["old", "old"]


def test_uncommitted_files_are_treated_as_missing_table(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("things", "part")
    rows(spark, ("a", 1, 1)).write.partitionBy("part").parquet(table.location.uri)
    with pytest.raises(MissingTableError):
        table.read()
    table.prepare(lambda: rows(spark))
    assert table.read().columns == ["name", "amount", "part"] and table.read().isEmpty()


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def write_intermediate_file() -> str:
        return materialize(spark.range(3, numPartitions=1)).inputFiles()[0]

    unscoped_file = write_intermediate_file()
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, write_intermediate_file)
        assert Location(spark, scoped_file).exists()
    assert (
        Location(spark, unscoped_file).exists()
        and not Location(spark, scoped_file).exists()
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in unscoped_file


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].selectExpr("id + 1 AS id")

    assert collect_sorted_tuples(materialize_with_cleanup(spark, build)) == [
        (1,),
        (2,),
        (3,),
    ]
    assert not any(
        Location(spark, file).exists() for file in intermediates[0].inputFiles()
    )


def test_stock_and_index_statistics_do_not_shuffle_partial_aggregates(spark, odd_dir):
    plan = get_physical_plan(incremental.adopt_new_factors(spark, odd_dir))
    assert len(re.findall(r"hashpartitioning\(name#\d+, \d+\)", plan)) == 2
