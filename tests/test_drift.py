"""Tests for factor drift between consecutive snapshot dates."""

from betaloom.operators.drift import compute_factor_drift
from tests.comparison import assert_same_rows


def test_packed_and_banded_strategies_produce_same_drift_metrics(spark):
    beta_expr = "CASE WHEN i = 1 THEN 0.5 WHEN i > 2 AND (id + i) % 7 > 0 THEN hash(id, i) % 4 * power(-1, id) END"
    panel = spark.range(50).selectExpr(
        "date_from_unix_date(int(sqrt(id))) AS snapshot_date",
        "string(id % 13) AS symbol",
        f"transform(sequence(1, 88), i -> float({beta_expr})) AS betas",
    )
    packed = compute_factor_drift(panel).toArrow()
    assert (
        len(packed)
        == 7 * 88
        > packed["rank_correlation"].null_count
        > packed["distribution_gap"].null_count
        > 0
    )
    assert_same_rows(compute_factor_drift(panel, max_compared_rows=4), packed)
