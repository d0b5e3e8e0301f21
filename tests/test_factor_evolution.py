"""Tests for the time series of each index's selected factors."""

from betaloom.plans.index_reports import index_factor_evolution
from tests.comparison import assert_same_rows, query_expected_rows, get_physical_plan


def test_factor_evolution_matches_reference_without_joins(spark, odd_dir):
    evolution_df = index_factor_evolution(spark, odd_dir)
    assert "Join" not in get_physical_plan(evolution_df)
    assert_same_rows(
        evolution_df, query_expected_rows(odd_dir, "index_factor_evolution")
    )
