"""Tests for tables partitioned by index, including tables with many indices."""

from dataclasses import replace
from threading import Barrier

from betaloom.plans.stages import rebuild_indices
from betaloom.sinks import versioned_tables
from betaloom.sinks.versioned_tables import PerIndexTable
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables
from tests.comparison import assert_same_rows, collect_sorted_tuples


def make_series_df(spark, index_count: int, value: int):
    return spark.range(2 * index_count).selectExpr(
        "'I' || id DIV 2 AS index_name",
        "date_from_unix_date(int(id % 2)) AS snapshot_date",
        f"{value}D AS f1",
    )


def test_writes_one_partition_per_index_and_bulk_reads_scan_few_files(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).series
    df = make_series_df(spark, 400, 1)
    table.replace_indices(df, df)
    assert len(list(tmp_path.glob("tables/index_series/*/index=*/part-*"))) == 400
    assert_same_rows(spark.read.parquet(table.folders()[0].uri).drop("index"), df)

    table.replace_indices(updates_df := make_series_df(spark, 300, 2), updates_df)
    for result_df in (table.read(), table.read(df)):
        assert len(result_df.inputFiles()) < 40
        assert collect_sorted_tuples(result_df.groupBy("f1").count()) == [
            (1, 200),
            (2, 600),
        ]
    assert collect_sorted_tuples(table.read_index("I7"), "f1") == [(2,), (2,)]


def test_read_combines_partition_only_layers_with_packed_layers(
    spark, tmp_path, monkeypatch
):
    def write_partitions(self, df, folder):
        df.selectExpr("*", "index_name AS index").write.partitionBy("index").parquet(
            folder.uri
        )

    table = Warehouse(spark, str(tmp_path)).series
    with monkeypatch.context() as patch:
        patch.setattr(PerIndexTable, "_write", write_partitions)
        table.replace_indices(df := make_series_df(spark, 3, 1), df)
    table.replace_indices(updates_df := make_series_df(spark, 1, 2), updates_df)
    assert collect_sorted_tuples(
        table.read().select("index_name", "f1").distinct()
    ) == [("I0", 2), ("I1", 1), ("I2", 1)]


def test_compaction_preserves_partitions_without_shuffle(
    spark, tmp_path, written_plans
):
    warehouse = Warehouse(spark, str(tmp_path))
    for df in (make_series_df(spark, 3, 1), make_series_df(spark, 1, 2)):
        warehouse.series.replace_indices(df, df)
    written_plans.clear()
    warehouse.compact()
    (plan,) = (plan for path, plan in written_plans.items() if "index_series" in path)
    assert ") Exchange" not in plan
    (layer,) = warehouse.series.folders()
    assert collect_sorted_tuples(
        spark.read.parquet(layer.uri).select("index", "f1").distinct()
    ) == [("I0", 2), ("I1", 1), ("I2", 1)]


def test_rebuild_scans_holdings_once_and_writes_series_once(
    spark, odd_dir, tmp_path, written_plans
):
    tables = InputTables(spark, odd_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.panel.replace(tables.read("beta_history"))
    rebuild_indices(tables.holdings(), warehouse)
    assert (
        sum("holdings_history.parquet" in plan for plan in written_plans.values()) == 1
    )
    (join_output_path,) = (
        path for path, plan in written_plans.items() if "ShuffledHashJoin" in plan
    )
    assert "index_series" in join_output_path


def test_partitions_preserve_row_order_and_types_for_large_indices(spark, tmp_path):
    df = spark.range(0, 250_000, numPartitions=1).selectExpr(
        "if(id < 3, NULL, 'I' || id DIV 110000) AS index_name",
        "date_from_unix_date(int(id)) AS snapshot_date",
        "'A' AS symbol",
        "timestamp_micros(id) AS sent_at",
        "cast(timestamp_micros(id) AS timestamp_ntz) AS loaded_at",
    )
    table = Warehouse(spark, str(tmp_path)).holdings
    table.replace_indices(df, df)
    assert spark.read.parquet(table.folders()[0].uri).count() == 250_000
    assert (
        table.read_index("I1").toArrow().columns
        == df.filter("index_name = 'I1'").toArrow().columns
    )


def test_callback_reads_packed_rows_concurrently_with_partition_split(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=60)
    collected_rows = []

    def collect_rows(packed_df) -> None:
        barrier.wait()
        collected_rows.extend(collect_sorted_tuples(packed_df))

    monkeypatch.setattr(
        versioned_tables, "cut_parquet_files", lambda *args: barrier.wait()
    )
    replace(
        Warehouse(spark, str(tmp_path)).series, meanwhile=collect_rows
    ).replace_indices(df := make_series_df(spark, 3, 1))
    assert collected_rows == collect_sorted_tuples(df)
