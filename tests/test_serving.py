"""Tests for serving requests from a warehouse."""

from betaloom.plans import serving
from tests.comparison import assert_same_rows, query_expected_rows


def test_series_is_served_without_extra_shuffle_or_materialization(
    spark, odd_dir, monkeypatch
):
    monkeypatch.delattr(serving, "series_by_index")
    monkeypatch.delattr(serving, "materialize")
    actual = serving.serve_reports_from_warehouse(spark, odd_dir)
    assert_same_rows(
        actual, query_expected_rows(odd_dir, "serve_reports_from_warehouse")
    )
