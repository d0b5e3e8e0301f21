"""Tests for weighted means and the underlying join and vector aggregation."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id
from betaloom.operators.pairing import PAIR_KEY, aggregate_pairs, join_holdings_to_panel
from betaloom.operators.series import compute_series_strips, compute_weighted_series
from betaloom.operators.vectors import aggregate_strips, concat_strips
from betaloom.runtime import create_local_df
from betaloom.sources.tables import InputTables
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_tuples

DAYS = [date(2024, 1, day) for day in (5, 12, 19)]


def test_total_weight_includes_null_betas_and_excludes_unmatched_holdings(spark):
    day1, day2, day3 = DAYS
    betas = [
        (day1, "A", [1.0]),
        (day1, "B", [None]),
        (day1, "C", [3.0]),
        (day2, "A", [None]),
        (day3, "A", [4.0]),
    ]
    weights = [(day1, "A", 0.2), (day1, "B", 0.3), (day1, "C", 0.1), (day1, "D", 0.4)]
    weights += [(day2, "A", 1), (day3, "A", 0)]
    panel = create_local_df(
        spark, betas, "snapshot_date date, symbol string, betas array<float>"
    )
    holdings = create_local_df(
        spark, weights, "snapshot_date date, symbol string, weight double"
    )
    series = compute_weighted_series(
        holdings.withColumn("index_name", lit("X")), panel, factor_count=1
    )
    actual = dict(collect_sorted_tuples(series, "snapshot_date", "betas"))
    assert actual == {day1: [pytest.approx(5 / 6)], day2: [0.0], day3: [None]}


@pytest.mark.parametrize("length", [0, 1, 24, 25, 89, 301])
def test_strip_aggregation_handles_any_vector_length(spark, length):
    df = create_local_df(
        spark, [("a", list(range(length)))] * 3, "key string, numbers array<int>"
    )
    strips = aggregate_strips(
        df, ["key"], {"totals": "sum(get(numbers, {i}))"}, {"rows": "count(*)"}, length
    )
    assert collect_sorted_tuples(concat_strips(strips, ["key"])) == [
        ("a", [3 * number for number in range(length)], 3)
    ]


def make_skewed_tables(
    spark, holdings_skew_cols: tuple[str, ...], panel_skew_cols: tuple[str, ...]
):
    """Build holdings and betas where a third of the rows share one hot key in the given columns."""

    def make_df(num_rows: int, skew_cols: tuple[str, ...], value_expr: str):
        def key_expr(name: str, cardinality: int) -> str:
            return f"if({name in skew_cols} AND id % 3 = 0, 0, int(pmod(xxhash64(id, '{name}'), {cardinality})))"

        return spark.range(num_rows).selectExpr(
            f"string({key_expr('index_name', 4000)}) AS index_name",
            f"DATE '2024-01-05' + 7 * {key_expr('snapshot_date', 10)} AS snapshot_date",
            f"string({key_expr('symbol', 300)}) AS symbol",
            value_expr,
        )

    panel = make_df(
        1500,
        panel_skew_cols,
        "array(float(id % 7), if(id % 5 = 0, NULL, 0.5F)) AS betas",
    ).drop("index_name")
    return make_df(12_000, holdings_skew_cols, "id % 11 / 8 AS weight"), panel


@pytest.mark.parametrize(
    ("hot_holdings", "hot_betas"),
    [
        (("snapshot_date",), ("snapshot_date",)),
        (("symbol",), ("symbol",)),
        (("index_name", "snapshot_date"), ()),
        (("symbol", "snapshot_date"), ()),
        (("index_name", "symbol", "snapshot_date"), ("symbol", "snapshot_date")),
    ],
)
def test_skewed_join_preserves_sums_and_balances_partitions(
    spark, hot_holdings, hot_betas
):
    holdings, panel = make_skewed_tables(spark, hot_holdings, hot_betas)
    pairs = join_holdings_to_panel(holdings, panel, factor_count=2, partition_load=300)

    def compute_totals(df):
        terms = [
            "lots * copies",
            "weight * copies",
            "weight * betas[0]",
            "weight * betas[1]",
        ]
        return df.groupBy("index_name", "snapshot_date").agg(
            *(expr(f"sum({term})") for term in terms)
        )

    assert_same_rows(
        compute_totals(pairs),
        compute_totals(
            holdings.join(panel, PAIR_KEY).selectExpr("*", "1 AS lots", "1 AS copies")
        ),
    )
    rows_per_task = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) < 3 * 12_000
    assert max(rows_per_task) < sum(rows_per_task) / 5


def test_series_shuffles_each_join_side_once_then_only_aggregates(spark, sample_dir):
    tables = InputTables(spark, sample_dir)
    plan = get_physical_plan(compute_series_strips(tables.holdings(), tables.panel()))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3
    assert "company_name" not in plan and "loaded_at" not in plan


@pytest.mark.parametrize(
    ("hot", "partition_load", "shuffles"),
    [((), 250_000, 2), (("snapshot_date",), 25_000, 5)],
)
def test_partial_sums_are_shuffled_only_for_skewed_dates(
    spark, hot, partition_load, shuffles
):
    def compute_totals(df, keys):
        return df.groupBy(*keys).agg(expr("sum(weight * betas[0]) AS total"))

    holdings, panel = make_skewed_tables(spark, hot, ())
    actual = aggregate_pairs(holdings, panel, compute_totals, 2, partition_load)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(actual), re.MULTILINE))
        == shuffles
    )
    assert_same_rows(
        actual,
        compute_totals(holdings.join(panel, PAIR_KEY), ["index_name", "snapshot_date"]),
    )
