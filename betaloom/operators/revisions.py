"""Detect exposure changes between two versions of the stored tables and attribute them to holdings or betas."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    size,
    zip_with,
)

from betaloom.operators.matching import matching
from betaloom.operators.pairing import PAIR_KEY
from betaloom.operators.series import SERIES_KEY
from betaloom.runtime import collect_distinct_values, materialize, add_stage_boundary

# Recomputing an exposure may change the summation order, so differences within this tolerance are not revisions.
MIN_REVISION = 1e-9


class SeriesState(NamedTuple):
    """One version of the holdings, panel and derived series. Compared versions must use the same factors."""

    holdings: DataFrame
    panel: DataFrame
    series: DataFrame


def find_series_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each index and date that changed, with ``change`` set to added, withdrawn or revised.

    An exposure that changes to or from null counts towards ``changed_factors`` but does not affect
    ``largest_change``.
    """

    def has_changed(old: Column, new: Column) -> Column:
        return coalesce(F.abs(new - old) > MIN_REVISION, old.isNull() != new.isNull())

    joined = before.selectExpr(*SERIES_KEY, "betas AS old").join(
        after.selectExpr(*SERIES_KEY, "betas AS new"), SERIES_KEY, "full"
    )
    vectors = [coalesce(name, array()) for name in ("old", "new")]
    diffs = joined.select(
        *SERIES_KEY,
        expr(
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'revised' END AS change"
        ),
        size(array_remove(zip_with(*vectors, has_changed), False))
        .cast("bigint")
        .alias("changed_factors"),
        array_max(zip_with(*vectors, lambda old, new: F.abs(new - old))).alias(
            "largest_change"
        ),
    )
    return diffs.filter("change != 'revised' OR changed_factors > 0")


def _flag_changed_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str], value: str, flag: str
) -> DataFrame:
    """Return all keys of both tables, flagging changed values. Duplicates count, as each contributes to the series."""
    signed_rows = before.selectExpr(*keys, value, "-1 AS sign").union(
        after.selectExpr(*keys, value, "1")
    )
    count_diffs = signed_rows.groupBy(*keys, value).agg(F.sum("sign").alias("surplus"))
    return count_diffs.groupBy(*keys).agg(bool_or(col("surplus") != 0).alias(flag))


def trace_revisions(before: SeriesState, after: SeriesState) -> DataFrame:
    """Return the series revisions with their causes, counted over the symbols held in either version.

    ``reweighted_members`` counts added, removed or reweighted symbols; ``restated_members`` counts those whose panel
    rows changed. Holdings and betas are read only for dates with revisions.
    """
    revisions = materialize(find_series_revisions(before.series, after.series))
    date_filter = col("snapshot_date").isin(
        collect_distinct_values(revisions, "snapshot_date")
    )
    holdings = (
        matching(state.holdings.filter(date_filter), revisions, *SERIES_KEY)
        for state in (before, after)
    )
    members = _flag_changed_keys(
        *holdings, [*SERIES_KEY, "symbol"], "weight", "reweighted"
    )
    stocks = _flag_changed_keys(
        *(state.panel.filter(date_filter) for state in (before, after)),
        PAIR_KEY,
        "betas",
        "restated",
    )
    causes = (
        members.join(add_stage_boundary(stocks.filter("restated")), PAIR_KEY, "left")
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                count_if(cause).alias(f"{cause}_members")
                for cause in ("reweighted", "restated")
            )
        )
    )
    return revisions.join(causes, SERIES_KEY, "left").fillna(
        0, causes.columns[len(SERIES_KEY) :]
    )
