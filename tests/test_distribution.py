"""Tests comparing approximate quantiles and distinct counts with exact values."""

import numpy as np
import pandas as pd
import pytest
from betaloom.operators.panel_reports import sketch_quantiles
from betaloom.plans.panel import approx_distinct_symbols, approx_factor_quantiles
from betaloom.runtime import create_local_df
from tests.comparison import read_stored_betas, collect_sorted_tuples


def cells(spark, betas_by_factor: dict[int, list]):
    rows = [
        (factor, beta) for factor, betas in betas_by_factor.items() for beta in betas
    ]
    return create_local_df(spark, rows, "factor int, beta float")


def assert_close_in_rank(quantiles, betas: np.ndarray) -> None:
    betas = betas[~np.isnan(betas)]
    assert (
        list(quantiles.pct) == [1, 25, 50, 75, 99]
        and quantiles.beta.is_monotonic_increasing
    )
    for pct, observations, beta in zip(
        quantiles.pct, quantiles.observations, quantiles.beta
    ):
        assert observations == len(betas)
        assert (betas < beta).sum() <= (pct / 100 + 0.005) * len(betas) + 1
        assert (betas <= beta).sum() >= (pct / 100 - 0.005) * len(betas) - 1


def test_weekly_quantiles_cover_every_factor_with_betas(spark, odd_dir):
    keys, betas = read_stored_betas(odd_dir)
    quantiles = (
        approx_factor_quantiles(spark, odd_dir).toArrow().to_pandas().sort_values("pct")
    )
    groups = quantiles.groupby(["snapshot_date", "factor"])
    assert set(groups.groups) == {
        (keys.snapshot_date[row], i + 1) for row, i in np.argwhere(~np.isnan(betas))
    }
    for (day, factor), group in groups:
        assert_close_in_rank(group, betas[keys.snapshot_date == day, factor - 1])


def test_rank_error_is_bounded_when_input_exceeds_sketch_capacity(spark):
    panel = spark.range(200_000).selectExpr(
        "DATE '2024-01-05' AS snapshot_date", "array(float(id * id)) AS betas"
    )
    quantiles = sketch_quantiles(panel).toArrow().to_pandas().sort_values("pct")
    assert_close_in_rank(quantiles, np.float32(np.arange(200_000) ** 2))


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_distinct_counts_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for source, table in [("betas", "beta_history"), ("holdings", "holdings_history")]:
        pdf = pd.read_parquet(
            f"{data_dir}/{table}.parquet", columns=["symbol", "snapshot_date"]
        )
        for period, group in [
            *pdf.groupby(pdf.snapshot_date.map("{:%Y-%m}".format)),
            ("all", pdf),
        ]:
            exact_counts = group.symbol.nunique(), len(group.dropna().drop_duplicates())
            expected.append(
                (
                    source,
                    period,
                    len(group),
                    *(pytest.approx(count, rel=0.05) for count in exact_counts),
                )
            )
    assert collect_sorted_tuples(approx_distinct_symbols(spark, data_dir)) == expected
