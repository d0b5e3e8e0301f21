"""Reports on stored holdings: size, weights, and how membership changes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    get,
    grouping,
    inline,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from betaloom.functions.numbers import nonzero
from betaloom.operators.ranking import top_n_per_group
from betaloom.operators.series import SERIES_KEY
from betaloom.runtime import (
    materialize,
    add_stage_boundary,
    get_partition_count_for_cells,
)

MEMBER_KEY = ["index_name", "symbol"]


def summarize_holdings(holdings: DataFrame) -> DataFrame:
    """Summarize each index in one scan: row, symbol and date counts, date range, and min/max per-date total weight."""

    def at_date_grain(column: str) -> Column:
        return when(col("is_date"), col(column))

    return (
        holdings.groupingSets([SERIES_KEY, MEMBER_KEY], *SERIES_KEY, "symbol")
        .agg(
            count("*").alias("rows"),
            F.sum("weight").alias("total"),
            (grouping("symbol") == 1).alias("is_date"),
        )
        .groupBy("index_name")
        .agg(
            F.sum(at_date_grain("rows")).alias("row_count"),
            count("symbol").alias("symbols"),
            count_if("is_date").alias("dates"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.min(at_date_grain("total")).alias("min_total_weight"),
            F.max(at_date_grain("total")).alias("max_total_weight"),
        )
    )


def largest_holdings(holdings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top symbols in each index by mean weight across their holdings rows."""
    mean_weights = holdings.groupBy(*MEMBER_KEY).agg(avg("weight").alias("mean_weight"))
    return top_n_per_group(
        mean_weights, ["index_name"], col("mean_weight"), "symbol", limit
    ).selectExpr(
        "index_name", "place", "symbol", "mean_weight", "100 * mean_weight AS mean_pct"
    )


def aggregate_positions(holdings: DataFrame) -> DataFrame:
    """Sum lot weights into one row per index, date and symbol."""
    return holdings.groupBy(*SERIES_KEY, "symbol").agg(F.sum("weight").alias("weight"))


def compute_total_weights(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy(*SERIES_KEY).agg(F.sum("weight").alias("total_weight"))


def compute_weight_shares(holdings: DataFrame) -> DataFrame:
    """Compute each position's share of the total weight for its index and date, or null if that total is zero."""
    return (
        aggregate_positions(holdings)
        .join(materialize(compute_total_weights(holdings)), SERIES_KEY)
        .withColumn("share", col("weight") / nonzero(col("total_weight")))
    )


def build_weighted_calendar(holdings: DataFrame) -> DataFrame:
    """Return each index's dates with a non-zero total weight, along with their ``previous_date`` and ``next_date``."""
    index_window = Window.partitionBy("index_name").orderBy("snapshot_date")
    return (
        compute_total_weights(holdings)
        .filter(nonzero(col("total_weight")).isNotNull())
        .withColumn("previous_date", lag("snapshot_date").over(index_window))
        .withColumn("next_date", lead("snapshot_date").over(index_window))
    )


def build_share_history(unique_positions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join positions to a weighted calendar and add their ``share`` on the current, previous and next dates.

    ``previous_share`` and ``next_share`` are null where the symbol is not held. Each window partition contains one
    member's history, so its size is bounded by the length of the calendar.
    """
    member_window = Window.partitionBy(*MEMBER_KEY).orderBy("snapshot_date")

    def lag_share(date_col: str, offset: int) -> Column:
        is_held = lag("snapshot_date", offset).over(member_window) == col(date_col)
        return when(is_held, lag("share", offset).over(member_window))

    return (
        unique_positions.join(calendar, SERIES_KEY)
        .withColumn("share", col("weight") / col("total_weight"))
        .withColumns(
            {
                "previous_share": lag_share("previous_date", 1),
                "next_share": lag_share("next_date", -1),
            }
        )
    )


def compute_turnover(holdings: DataFrame) -> DataFrame:
    """Compute turnover and the number of symbols that entered and exited since each index's previous date.

    Turnover is half the sum of absolute changes in weight share. Each row is emitted as the new share for its own
    date and the old share for the next, so one aggregation can compare them. That aggregation has about as many
    groups as there are rows, so the partition count is derived from the row count.
    """
    stack_expr = """stack(2, previous_date, snapshot_date, share, NULL, snapshot_date, next_date, NULL, share)
        AS (earlier, later, new_share, old_share)"""
    num_partitions = get_partition_count_for_cells(
        holdings.sparkSession, 2 * holdings.count() * len(holdings.columns)
    )
    return (
        holdings.join(
            materialize(build_weighted_calendar(holdings)).hint("shuffle_hash"),
            SERIES_KEY,
        )
        .withColumn("share", col("weight") / col("total_weight"))
        .selectExpr(*MEMBER_KEY, stack_expr)
        .filter("earlier IS NOT NULL AND later IS NOT NULL")
        .repartition(num_partitions, *MEMBER_KEY, "later")
        .groupBy(*MEMBER_KEY, "earlier", "later")
        .agg(
            F.sum("new_share").alias("new_share"), F.sum("old_share").alias("old_share")
        )
        .groupBy(
            "index_name",
            col("later").alias("snapshot_date"),
            col("earlier").alias("previous_date"),
        )
        .agg(
            expr(
                "sum(abs(coalesce(new_share, 0) - coalesce(old_share, 0))) / 2 AS turnover"
            ),
            expr("count_if(old_share IS NULL) AS entered"),
            expr("count_if(new_share IS NULL) AS exited"),
        )
    )


def compute_membership_periods(holdings: DataFrame) -> DataFrame:
    """Find each symbol's contiguous periods of index membership (gaps and islands), with their exit dates.

    A member's dates are collected as a set, which stays small regardless of duplicate rows. After merging with the
    index calendar, the held dates are those that appear twice. The calendars grow with the holdings but compress so
    well that Spark would underestimate their size, so a merge hint prevents them from being broadcast.
    """
    date_set = collect_set("snapshot_date")
    calendars = (
        holdings.select(*SERIES_KEY)
        .distinct()
        .groupBy("index_name")
        .agg(date_set.alias("calendar"))
    )
    members = holdings.groupBy(*MEMBER_KEY).agg(date_set.alias("held"))

    def find_bounds(direction: int) -> Column:
        def is_held(position: Column, adjacent_position: Column) -> Column:
            return (
                get("merged", position) == get("merged", adjacent_position)
            ).eqNullSafe(True)

        positions = sequence(lit(0), size("merged"))
        return F.filter(
            positions,
            lambda i: is_held(i, i - direction)
            & ~is_held(i + direction, i + 2 * direction),
        )

    return (
        add_stage_boundary(members)
        .join(add_stage_boundary(calendars).hint("merge"), "index_name")
        .withColumn("merged", sort_array(concat("calendar", "held")))
        .select(
            *MEMBER_KEY,
            "merged",
            inline(arrays_zip(find_bounds(-1), find_bounds(1))).alias("start", "stop"),
        )
        .selectExpr(
            *MEMBER_KEY,
            "merged[start] AS first_date",
            "merged[stop] AS last_date",
            "(stop - start + 1) DIV 2 AS dates",
            "get(merged, stop + 1) AS exit_date",
        )
    )


def get_current_members(holdings: DataFrame) -> DataFrame:
    """Return the distinct symbols in each index's latest snapshot."""
    last_dates = materialize(
        holdings.groupBy("index_name").agg(
            F.max("snapshot_date").alias("snapshot_date")
        )
    )
    return (
        holdings.join(last_dates, SERIES_KEY, "left_semi")
        .select(*MEMBER_KEY)
        .distinct()
    )
