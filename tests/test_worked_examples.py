"""Hand-calculated results for two small baskets, independent of the DuckDB queries.

Factor 1 over two weeks:   A: 1 then 0.5   B: -1 then 0   C: no row, then 0.25
FUND holds 3 A, 1 B and 4 GONE, then 1 A and 1 C. MARKET holds B in six lots, three a week.
"""

import math

import pytest
from betaloom.operators import fan_out, merges, requests, series_trends
from betaloom.operators.vectors import pack_betas, unpack_betas
from betaloom.plans import holdings, panel
from betaloom.runtime import create_local_df
from betaloom.sources.tables import InputTables
from tests.comparison import get_physical_plan, collect_sorted_tuples
from tests.odd_tables import FRIDAYS, beta_row, holding_row, write_tables

FIRST, SECOND = FRIDAYS[:2]
TABLES = {
    "beta_history": [
        beta_row("A", FIRST, [1.0, None]),
        beta_row("B", FIRST, [-1.0, 0.5], delay=9),
        *(
            beta_row(symbol, SECOND, [beta])
            for symbol, beta in [("A", 0.5), ("B", 0.0), ("C", 0.25)]
        ),
    ],
    "holdings_history": [
        *(
            holding_row("FUND", symbol, weight, FIRST)
            for symbol, weight in [("A", 3), ("B", 1), ("GONE", 4)]
        ),
        *(holding_row("FUND", symbol, 1, SECOND) for symbol in "AC"),
        *(holding_row("MARKET", "B", 1, day) for day in [FIRST, SECOND] * 3),
    ],
    "index_configs": [
        (
            1,
            None,
            "FUND",
            None,
            "fund",
            None,
            "fund.parquet",
            "series/fund.parquet",
            None,
        )
    ],
    "report_requests": [
        (1, "FUND", "c", [1], None, None),
        (2, "FUND", None, [1, 2], None, FIRST),
        (3, "FUND", "ab", None, None, None),
        (4, "MARKET", "a", [1], None, None),
        (5, "FUND", "c", [1], None, FIRST),
    ],
}
FUND_FILTER = "index_name = 'FUND'"
FUND_FACTOR_1_FILTER = f"{FUND_FILTER} AND factor = 1"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def make_series_df(spark, betas):
    rows = [("FUND", day, [beta]) for day, beta in zip(FRIDAYS, betas)]
    return create_local_df(
        spark, rows, "index_name string, snapshot_date date, betas array<double>"
    )


def test_alert_and_forecast_match_hand_calculated_values(spark):
    alerts_df = series_trends.detect_exposure_shifts(
        make_series_df(spark, [1.0, 2.0, 3.0, 6.0, 7.0]), lookback=3
    )
    assert collect_sorted_tuples(
        alerts_df, "beta", "trailing_mean", "trailing_std", "score"
    ) == [(6, 2, 1, 4)]
    forecast_df = series_trends.forecast_exposures(
        make_series_df(spark, [0.0, 1.0, 3.0, 7.0]), min_pairs=3
    )
    assert collect_sorted_tuples(forecast_df, "slope", "intercept", "forecast") == [
        pytest.approx((2, 1, 15))
    ]


def test_replace_keys_upserts_incoming_rows_and_keeps_unmatched_rows(spark):
    existing_df = merges.to_initial_history(
        create_local_df(
            spark, [("a", 1), ("a", 2), ("b", 3)], "name string, amount int"
        )
    )
    incoming_df = create_local_df(
        spark, [("a", 4), ("c", 5)], "name string, amount int"
    )
    merged_df = merges.replace_keys(existing_df, incoming_df, ["name"], "updated")
    assert collect_sorted_tuples(merged_df) == [
        ("a", 4, "updated"),
        ("b", 3, "kept"),
        ("c", 5, "inserted"),
    ]


def test_salting_spreads_skewed_index_across_partitions(spark, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(fan_out, "PARTNERS_PER_SALT", 10)
    series_df = spark.range(4000).selectExpr(
        "string(id % 200) AS index_name",
        "date_from_unix_date(int(id)) AS snapshot_date",
        "array_repeat(0D, 88) AS betas",
    )
    requests_df = spark.range(1500).selectExpr(
        "id AS request_id",
        "string(if(id % 3 = 0, 0, id % 200)) AS index_name",
        "array(1) AS factors",
        *(f"date(NULL) AS {bound}" for bound in ("start_date", "end_date")),
    )
    partition_ids = (
        requests.compute_requested_group_means(requests_df, series_df)
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        len(partition_ids) == 1500 * 20
        and partition_ids.task.value_counts(normalize=True).max() < 0.22
    )


def test_optimiser_hints_produce_expected_physical_plans(spark, data_dir):
    assert (
        get_physical_plan(
            series_trends.detect_exposure_shifts(make_series_df(spark, [1.0]))
        ).count("SQRT")
        == 1
    )
    wide_df = unpack_betas(
        pack_betas(InputTables(spark, data_dir).read("beta_history"))
    )
    assert get_physical_plan(wide_df).splitlines()[1].startswith("Project")
