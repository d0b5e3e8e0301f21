from datetime import date

from betaloom.operators.coverage import summarize_member_matches
from betaloom.runtime import create_local_df
from tests.comparison import get_physical_plan, collect_sorted_tuples


def test_counts_distinct_unmatched_dates_without_object_hash_aggregate(spark):
    def make_keys(*rows: tuple[str, int]):
        dated_rows = [(symbol, date(2024, 1, day)) for symbol, day in rows]
        return create_local_df(spark, dated_rows, "symbol string, snapshot_date date")

    holdings = make_keys(
        ("A", 5), ("A", 5), ("A", 12), ("A", 12), ("A", 19), ("B", 5), ("C", 5)
    )
    matches = summarize_member_matches(
        holdings.selectExpr("'X' AS index_name", "*"),
        make_keys(("A", 5), ("A", 5), ("B", 5)),
    )
    assert collect_sorted_tuples(matches) == [
        ("X", "A", 5, 4, 3, 2),
        ("X", "B", 1, 1, 0, 0),
        ("X", "C", 1, 0, 1, 1),
    ]
    assert "ObjectHashAggregate" not in get_physical_plan(matches)


def test_counts_distinct_unmatched_dates_across_weekdays_and_years(spark):
    daily_df = spark.range(-1000, 1000).selectExpr(
        "'A' AS symbol", "date_from_unix_date(int(id)) AS snapshot_date"
    )
    null_dates_df = create_local_df(
        spark, [("A", None), ("B", None)], "symbol string, snapshot_date date"
    )
    holdings = (
        daily_df.union(daily_df)
        .union(null_dates_df)
        .selectExpr("'X' AS index_name", "*")
    )
    matches = summarize_member_matches(
        holdings, daily_df.filter("unix_date(snapshot_date) % 10 = 0")
    )
    assert collect_sorted_tuples(matches) == [
        ("X", "A", 4001, 400, 3601, 1800),
        ("X", "B", 1, 0, 1, 0),
    ]
