"""Tests for index membership periods and turnover."""

import re
from datetime import date

from betaloom import runtime
from betaloom.operators import holdings
from betaloom.runtime import create_local_df
from tests.comparison import get_physical_plan, collect_sorted_tuples


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def make_holdings_df(spark, **days_by_symbol: list[int]):
    rows = [
        ("X", symbol, day(day_of_month), 1.0)
        for symbol, days in days_by_symbol.items()
        for day_of_month in days
    ]
    return create_local_df(
        spark,
        rows,
        "index_name string, symbol string, snapshot_date date, weight double",
    )


def test_membership_periods_follow_index_calendar_without_broadcast(spark):
    periods_df = holdings.compute_membership_periods(
        make_holdings_df(spark, A=[1, 2, 2, 9, 20], B=[2, 5], C=[20])
    )
    assert "Broadcast" not in get_physical_plan(periods_df)
    assert collect_sorted_tuples(periods_df.drop("index_name")) == [
        ("A", day(1), day(2), 2, day(5)),
        ("A", day(9), day(20), 2, None),
        ("B", day(2), day(5), 2, day(9)),
        ("C", day(20), day(20), 1, None),
    ]


def test_turnover_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_CELLS", 8)
    copies = spark.sparkContext.defaultParallelism
    turnover_df = holdings.compute_turnover(
        make_holdings_df(spark, A=[1, 2] * copies, B=[2] * copies)
    )
    assert re.search(
        rf"hashpartitioning\(index_name#\d+, symbol#\d+, later#\d+, {3 * copies}\)",
        get_physical_plan(turnover_df),
    )
    assert collect_sorted_tuples(
        turnover_df.selectExpr("round(turnover, 9) AS turnover", "entered", "exited")
    ) == [(0.5, 1, 0)]
