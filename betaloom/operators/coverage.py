"""Coverage of the holdings by the beta panel. The coverage metrics read only the panel's join key columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    upper,
    when,
)

from betaloom.operators.matching import matching, anti_join
from betaloom.operators.pairing import PAIR_KEY
from betaloom.operators.ranking import first_n_per_group
from betaloom.runtime import materialize, add_stage_boundary


def get_matched_holdings(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the holdings rows that match a panel row on date and symbol."""
    return matching(holdings, panel, *PAIR_KEY)


def get_unmatched_holdings(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the holdings rows with no panel match, which are excluded from the weighted means."""
    return anti_join(holdings, panel, *PAIR_KEY).select(
        "index_name", "snapshot_date", "symbol", "weight"
    )


def filter_to_last_matched_date(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Filter each index's holdings to its latest date with a panel match, which is the last date of its series."""
    last_date = F.max("snapshot_date").alias("snapshot_date")
    last_dates = (
        get_matched_holdings(holdings, panel).groupBy("index_name").agg(last_date)
    )
    return holdings.join(
        materialize(last_dates), ["index_name", "snapshot_date"], "left_semi"
    )


def count_rows_per_key(panel: DataFrame) -> DataFrame:
    """Count the panel rows per date and symbol as ``copies``, and materialize the result."""
    return materialize(
        panel.filter("symbol IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("copies"))
    )


def summarize_member_matches(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Count holdings rows, joined holdings-panel pairs, and unmatched rows and dates per index and symbol."""
    # Count distinct dates with bitmaps, since collecting them in sets would make Spark sort all the holdings.
    # Each 64-bit bucket covers one weekday for 64 weeks, so a member's dates produce few groups.
    week = "floor(unix_date(snapshot_date) / 7)"
    bucket = expr(
        f"7 * shiftright({week}, 6) + pmod(unix_date(snapshot_date), 7) AS word"
    )
    bitmap = expr(
        f"bit_or(if(copies IS NULL, shiftleft(1L, int({week} & 63)), 0)) AS missed"
    )
    return (
        holdings.join(count_rows_per_key(panel), PAIR_KEY, "left")
        .groupBy("index_name", "symbol", bucket)
        .agg(
            count("*").alias("lots"),
            count("copies").alias("matched"),
            F.sum("copies").alias("copies"),
            bitmap,
        )
        .groupBy("index_name", "symbol")
        .agg(
            F.sum("lots").alias("holdings_rows"),
            coalesce(F.sum("copies"), lit(0)).alias("pairs"),
            expr("sum(lots - matched) AS missing_rows"),
            expr("coalesce(sum(bit_count(missed)), 0) AS missing_dates"),
        )
    )


def coverage(member_matches: DataFrame) -> DataFrame:
    """Aggregate member match counts into holdings rows, joined pairs, matched rows and percentages per index."""
    return (
        member_matches.groupBy("index_name")
        .agg(
            F.sum("holdings_rows").alias("holdings_rows"),
            F.sum("pairs").alias("pairs"),
            expr("sum(holdings_rows - missing_rows) AS matched_rows"),
        )
        .selectExpr(
            "*",
            "100 * pairs / holdings_rows AS coverage_pct",
            "100 * matched_rows / holdings_rows AS matched_pct",
        )
    )


def compute_weight_coverage(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute the gross (absolute) weight per index and date, and the share of it that has betas."""
    matched_weight = F.sum(
        when(col("copies").isNotNull(), F.abs("weight")).otherwise(0.0)
    )
    return (
        holdings.join(count_rows_per_key(panel), PAIR_KEY, "left")
        .groupBy("index_name", "snapshot_date")
        .agg(
            F.sum(F.abs("weight")).alias("gross_weight"),
            matched_weight.alias("matched_weight"),
        )
        .withColumn("matched_share", try_divide("matched_weight", "gross_weight"))
    )


def most_missed_symbols(member_matches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the symbols with the most unmatched holdings rows in each index."""
    unmatched = member_matches.filter("missing_rows > 0")
    return first_n_per_group(
        unmatched, ["index_name"], [desc("missing_rows"), "symbol"], limit
    ).select("index_name", "place", "symbol", "missing_rows", "missing_dates")


def diagnose_unmatched_holdings(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Report the gross weight, ``cause`` and nearest panel matches for each unmatched index, date and symbol.

    A symbol counts as misspelt if the panel has one on the same date that differs only in case or padding.
    """
    normalized_symbol = upper(btrim("symbol", lit(" \t\u00a0"))).alias("plain")
    panel_keys = materialize(panel.select(*PAIR_KEY).distinct())
    unmatched = materialize(
        holdings.join(panel_keys, PAIR_KEY, "left_anti")
        .groupBy("index_name", *PAIR_KEY)
        .agg(F.sum(F.abs("weight")).alias("gross_weight"))
    )
    calendar = panel_keys.select(
        "snapshot_date", lit(True).alias("has_snapshot")
    ).distinct()
    suggestions = panel_keys.groupBy("snapshot_date", normalized_symbol).agg(
        F.min("symbol").alias("suggested_symbol")
    )
    dates_by_symbol = panel_keys.groupBy("symbol").agg(
        collect_list("snapshot_date").alias("dates")
    )
    cause = (
        when(isnull("has_snapshot"), "no_snapshot")
        .when(isnotnull("suggested_symbol"), "spelling")
        .when(isnull("dates"), "unknown")
        .when(isnull("previous_date"), "not_yet_covered")
        .when(isnull("next_date"), "no_longer_covered")
        .otherwise("gap")
    )
    # Deduplicate first so that a widely held symbol is looked up once per date, not once per index.
    causes = (
        unmatched.select(*PAIR_KEY, normalized_symbol)
        .distinct()
        .join(calendar, "snapshot_date", "left")
        .join(suggestions, ["snapshot_date", "plain"], "left")
        .join(dates_by_symbol, "symbol", "left")
        .withColumn(
            "previous_date",
            expr("array_max(filter(dates, day -> day < snapshot_date))"),
        )
        .withColumn(
            "next_date", expr("array_min(filter(dates, day -> day > snapshot_date))")
        )
        .select(
            *PAIR_KEY,
            cause.alias("cause"),
            "suggested_symbol",
            "previous_date",
            "next_date",
        )
    )
    return unmatched.join(add_stage_boundary(causes), PAIR_KEY).select(
        *unmatched.columns, *causes.columns[2:]
    )


def find_duplicate_keys(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Find duplicate (date, symbol) keys in the panel.

    For each key, count its rows, distinct loads, distinct beta vectors, and the holdings rows that fan out on it.
    """
    duplicate_keys = materialize(
        panel.groupBy(*PAIR_KEY).count().filter("count > 1").select(*PAIR_KEY)
    )
    panel_counts = (
        panel.join(duplicate_keys, PAIR_KEY)
        .groupBy("symbol", "snapshot_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("loaded_at").alias("loads"),
            count_distinct("betas").alias("versions"),
        )
    )
    lot_counts = (
        holdings.join(duplicate_keys, PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("holdings_rows"))
    )
    return panel_counts.join(lot_counts, ["symbol", "snapshot_date"], "left").fillna(
        {"holdings_rows": 0}
    )
