"""Tests that the storage layout enables row group pruning for ticker lookups and shuffle-free joins."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from betaloom.errors import MissingTableError
from betaloom.operators.requests import filter_panel_for_requests
from betaloom.operators.series import series_by_index
from betaloom.operators.vectors import pack_betas
from betaloom.plans import stages
from betaloom.plans.colocation import ALL_KEYS_SETTING, ColocatedTables, colocate
from betaloom.runtime import create_local_df
from betaloom.sinks.warehouse import SYMBOL_LOOKUP_OPTIONS, Warehouse
from tests.comparison import assert_same_rows, get_physical_plan


def count_scanned_rows(df) -> int:
    """Execute a shuffle-free query and return the number of rows read by its scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_ticker_lookup_prunes_row_groups_and_skips_all_for_unknown_ticker(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(SYMBOL_LOOKUP_OPTIONS, "parquet.block.size", 16 << 10)
    panel = Warehouse(spark, str(tmp_path)).panel.stored(
        spark.range(40_000).selectExpr(
            "upper(md5(string(id))) AS symbol",
            "current_date AS snapshot_date",
            "id AS f1",
        )
    )
    known_symbol = panel.filter("f1 = 7").first().symbol

    def lookup_ticker(ticker: str):
        return filter_panel_for_requests(
            create_local_df(spark, [(ticker,)], "ticker string"), pack_betas(panel)
        )

    assert (
        sum(
            pq.ParquetFile(file.removeprefix("file:")).num_row_groups
            for file in panel.inputFiles()
        )
        > 50
    )
    assert re.search(
        rf"PushedFilters: .*EqualTo\(symbol,{known_symbol}\)",
        get_physical_plan(lookup_ticker(known_symbol.lower())),
    )
    assert 0 < count_scanned_rows(lookup_ticker(known_symbol)) < 1000
    # This symbol falls within the same row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(lookup_ticker(f"{known_symbol}0")) == 0


@pytest.fixture(scope="module")
def colocated(spark, tmp_path_factory):
    """Build a skewed warehouse: one stock has a third of the holdings and another has many duplicate beta rows."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("colocated")))
    betas = spark.range(1500).selectExpr(
        "string(if(id < 1200, id % 60, 1)) AS symbol",
        "date_from_unix_date(int(if(id < 1200, id DIV 60, 0))) AS snapshot_date",
        "float(sin(id)) AS f1",
        "float(nullif(id % 3, 0)) AS f89",
    )
    holdings = spark.range(9000).selectExpr(
        "string(id % 11) AS index_name",
        "string(if(id % 3 = 0, 0, id % 70)) AS symbol",
        "date_from_unix_date(int(if(id % 3 = 0, 0, id % 23))) AS snapshot_date",
        "1 + cos(id) AS weight",
    )
    warehouse.panel.replace(betas)
    warehouse.holdings.replace_indices(holdings, holdings)
    colocate(warehouse, bucket_load=300)
    return (
        warehouse,
        holdings,
        series_by_index(holdings, pack_betas(betas, ["1", "89"]), 2).toArrow(),
    )


def test_bucketed_join_shuffles_only_unbucketed_holdings(colocated, settings):
    warehouse, holdings, expected = colocated
    bucketed = ColocatedTables(warehouse)
    assert_same_rows(bucketed.series(), expected)
    settings(ALL_KEYS_SETTING, False)
    plans = [
        get_physical_plan(bucketed.pairs(input_holdings))
        for input_holdings in (None, holdings)
    ]
    assert [
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) for plan in plans
    ] == [0, 1]
    assert [plan.count("Bucketed: true") for plan in plans] == [2, 1]
    row_counts = [
        pq.read_metadata(file.removeprefix("file:")).num_rows
        for file in bucketed.holdings.read().inputFiles()
    ]
    assert max(row_counts) < 9000 / 4


def test_build_series_uses_colocated_tables_unless_stale(colocated, monkeypatch):
    warehouse, holdings, expected = colocated
    snapshot = warehouse.snapshot()
    with monkeypatch.context() as patch:
        patch.delattr(stages, "series_by_index")
        assert_same_rows(stages.build_series(holdings, holdings, snapshot), expected)

    snapshot.panel.replace(snapshot.panel.read().filter("snapshot_date = '1970-01-02'"))
    assert {
        row.snapshot_date
        for row in stages.build_series(holdings, holdings, snapshot).collect()
    } == {date(1970, 1, 2)}
    with pytest.raises(MissingTableError, match="run colocate first"):
        ColocatedTables(snapshot).series()


def test_unskewed_dates_are_not_sharded(spark, tmp_path):
    num_dates = 3 * spark.sparkContext.defaultParallelism
    keys = spark.range(20 * num_dates).selectExpr(
        "string(id % 20) AS symbol",
        "date_from_unix_date(int(id DIV 20)) AS snapshot_date",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    holdings = keys.selectExpr("*", "'X' AS index_name", "1D AS weight")
    warehouse.panel.replace(keys.selectExpr("*", "float(symbol) AS f1"))
    warehouse.holdings.replace_indices(holdings, holdings)
    colocate(warehouse)
    assert {
        row.shards for row in ColocatedTables(warehouse).shards.read().collect()
    } == {1}
    assert [
        (row.betas, row.pairs) for row in ColocatedTables(warehouse).series().collect()
    ] == [([9.5], 20)] * num_dates
