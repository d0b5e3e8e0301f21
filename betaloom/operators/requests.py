"""Process a table of report requests in one batch by joining it with the panel and the index series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    sequence,
    transform,
    upper,
    when,
)

from betaloom.factors import FACTOR_COUNT
from betaloom.operators.distribution import merge_moments, moments
from betaloom.operators.fan_out import salted_join
from betaloom.operators.matching import matching, anti_join, with_match_flag
from betaloom.operators.ranking import (
    explode_ranked,
    first_n_per_group,
    with_most_volatile,
)
from betaloom.operators.series import SERIES_KEY
from betaloom.operators.series_reports import explode_groups, mean_of_members
from betaloom.operators.stocks import (
    stock_extents,
    stock_statistics,
    with_strongest_factors,
)
from betaloom.operators.vectors import (
    cell_statistics,
    factor_names_literal,
    map_factor_names,
)
from betaloom.runtime import materialize, add_stage_boundary

REPORT_FACTORS = 6
COMPARED_FACTORS = 5
MAX_FILTER_SYMBOLS = 256


def get_ticker_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a non-null ticker, adding the upper-cased, untrimmed ticker as ``symbol``."""
    return requests.filter("ticker IS NOT NULL").withColumn("symbol", upper("ticker"))


def _in_period() -> Column:
    return expr(
        "snapshot_date BETWEEN coalesce(start_date, snapshot_date) AND coalesce(end_date, snapshot_date)"
    )


def _join_requests(df: DataFrame, requests: DataFrame, join_key: str) -> DataFrame:
    """Join ticker or index rows to their requests, keeping the rows within each request's date range."""
    return salted_join(df, requests, join_key, "request_id").filter(_in_period())


def filter_panel_for_requests(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Filter the panel to the requested symbols, or return it unfiltered if there are too many.

    Unlike a join, a literal filter is pushed down, so Parquet can skip row groups using statistics or Bloom filters.
    """
    rows = (
        get_ticker_requests(requests)
        .select("symbol")
        .distinct()
        .take(MAX_FILTER_SYMBOLS + 1)
    )
    return (
        panel
        if len(rows) > MAX_FILTER_SYMBOLS
        else panel.filter(col("symbol").isin(*(row[0] for row in rows)))
    )


def with_factor_positions(requests: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Replace each requested factor number with its 1-based position in ``factors``, or 0 if it is unknown."""
    names = factor_names_literal(factors)
    positions = transform(
        "factors",
        lambda number: array_position(names, number.cast("string")).cast("int"),
    )
    return requests.withColumn("factors", positions)


def _filter_known_factors(
    factors: str | Column, factor_count: int = FACTOR_COUNT
) -> Column:
    return F.filter(factors, lambda factor: factor.between(1, factor_count))


def find_unserved_requests(
    requests: DataFrame, panel: DataFrame, indices: DataFrame
) -> DataFrame:
    """Return the ticker requests whose index has no series or whose symbol is not in the panel."""
    flagged = with_match_flag(
        get_ticker_requests(requests), "known_index", "index_name", indices
    )
    return (
        with_match_flag(flagged, "known_ticker", "symbol", panel)
        .filter("NOT (known_index AND known_ticker)")
        .select("request_id", "index_name", "ticker", "known_index", "known_ticker")
    )


def find_unknown_tickers(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the ticker requests whose ``searched`` symbol is not in the panel."""
    unmatched = anti_join(get_ticker_requests(requests), panel, "symbol")
    return unmatched.selectExpr("request_id", "symbol AS searched")


def get_example_symbols(panel: DataFrame, limit: int = 20) -> DataFrame:
    """Return example symbols to show when a requested ticker is unknown."""
    return (
        panel.select("symbol")
        .filter("symbol IS NOT NULL")
        .distinct()
        .orderBy("symbol")
        .limit(limit)
    )


def report_requests(
    requests: DataFrame, indices: DataFrame, factor_count: int = FACTOR_COUNT
) -> DataFrame:
    """Return the ticker requests for the given indices, with the ``factors`` to report (the first six by default)."""
    factors = _filter_known_factors(
        coalesce("factors", sequence(lit(1), lit(REPORT_FACTORS))), factor_count
    )
    matched_requests = matching(get_ticker_requests(requests), indices, "index_name")
    return matched_requests.withColumn(
        "factors", array_distinct(F.slice(factors, 1, REPORT_FACTORS))
    )


def get_stock_histories(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the requested factors' betas from every panel row matching a request's symbol and date range."""
    rows = _join_requests(
        panel.select("symbol", "snapshot_date", "betas"), requests, "symbol"
    )
    cells = explode_ranked(rows, "place", "betas")
    return cells.selectExpr(
        "request_id", "factor", "snapshot_date", "double(betas) AS beta"
    )


def compute_history_statistics(histories: DataFrame) -> DataFrame:
    """Compute the row count, date range and beta statistics per request and factor."""
    return histories.groupBy("request_id", "factor").agg(
        count("*").alias("row_count"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        *cell_statistics(),
    )


def compute_period_statistics(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute the same statistics as ``compute_history_statistics`` without building the histories.

    The panel is pre-aggregated to daily moments to avoid a join explosion when many requests match many duplicate rows.
    """
    symbol_factors = requests.select(
        "symbol", explode("factors").alias("factor")
    ).groupBy("symbol")
    symbol_factors = materialize(
        symbol_factors.agg(collect_set("factor").alias("factors"))
    )
    cells = explode_ranked(
        panel.join(symbol_factors, "symbol"), "place", "betas"
    ).withColumnRenamed("betas", "beta")
    daily_moments = moments(
        cells, ["symbol", "factor", "snapshot_date"], count("*").alias("row_count")
    )
    request_factors = requests.withColumn("factor", explode("factors"))
    partial_stats = salted_join(
        daily_moments, request_factors, ["symbol", "factor"], "request_id"
    ).filter(_in_period())
    return merge_moments(
        partial_stats,
        ["request_id", "factor"],
        F.sum("row_count").alias("row_count"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )


def overlay_with_index(
    requests: DataFrame, histories: DataFrame, series: DataFrame, stats: DataFrame
) -> DataFrame:
    """Union the stock's betas with the index's betas on every index date within the stock's date range."""
    date_ranges = stats.selectExpr(
        "request_id", "first_date AS start_date", "last_date AS end_date"
    ).distinct()
    index_requests = materialize(
        requests.select("request_id", "index_name", "factors").join(
            date_ranges, "request_id"
        )
    )
    index_rows = explode_ranked(
        _join_requests(series, index_requests, "index_name"), "place", "betas"
    )
    stock_rows = histories.selectExpr(
        "request_id", "'stock' AS kind", "factor", "snapshot_date", "beta"
    )
    return stock_rows.union(
        index_rows.selectExpr(
            "request_id", "'index'", "factor", "snapshot_date", "betas"
        )
    )


def get_comparison_requests(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the ticker requests with null date bounds and the ``factors`` and ``leading_factor`` to compare.

    If a request's ``factors`` is null, it defaults to the stock's most volatile factors.
    """
    ticker_requests = get_ticker_requests(requests)
    rows_for_defaults = matching(
        panel, ticker_requests.filter("factors IS NULL"), "symbol"
    )
    defaults = with_most_volatile(
        stock_statistics(rows_for_defaults, "std_beta"), COMPARED_FACTORS
    )
    return (
        ticker_requests.join(
            add_stage_boundary(defaults.selectExpr("symbol", "factors AS volatile")),
            "symbol",
            "left",
        )
        .withColumn("factors", coalesce("factors", "volatile"))
        .select(
            "request_id",
            "index_name",
            "symbol",
            get("factors", 0).alias("leading_factor"),
            array_distinct(_filter_known_factors("factors")).alias("factors"),
            *(
                lit(None).cast("date").alias(bound)
                for bound in ("start_date", "end_date")
            ),
        )
    )


def compare_with_index(
    requests: DataFrame, histories: DataFrame, series: DataFrame
) -> DataFrame:
    """Return the stock and index betas for each request's leading factor on their common dates."""
    leading_factors = requests.selectExpr(
        "request_id", "index_name", "symbol", "leading_factor AS factor"
    )
    return (
        histories.join(leading_factors, ["request_id", "factor"])
        .join(series, SERIES_KEY)
        .selectExpr(
            "request_id",
            "symbol",
            "factor",
            "snapshot_date",
            "beta AS stock_beta",
            "betas[factor - 1] AS index_beta",
        )
    )


def get_factor_group_requests(requests: DataFrame) -> DataFrame:
    """Return the requests for an index's factor groups, identified by a null or empty ticker."""
    return requests.filter("coalesce(ticker, '') = ''")


def compute_requested_group_means(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the mean beta of each group's requested factors, per request and date in its date range."""
    return (
        _join_requests(series, requests, "index_name")
        .select("*", explode_groups())
        .withColumn(
            "members", coalesce(array_intersect("members", "factors"), "members")
        )
        .filter("size(members) > 0")
        .select("request_id", "snapshot_date", "factor_group", mean_of_members())
    )


def build_request_reports(
    requests: DataFrame,
    catalog: DataFrame,
    panel: DataFrame,
    series: DataFrame,
    factors: Sequence[str],
) -> DataFrame:
    """Build the report rows for every request. A request with no results gets one row with the reason in ``status``."""
    flagged = with_match_flag(
        requests.withColumn("symbol", upper("ticker")),
        "catalogued",
        "index_name",
        catalog,
    )
    flagged = with_match_flag(
        with_match_flag(flagged, "has_series", "index_name", series),
        "has_betas",
        "symbol",
        panel,
    )
    error_code = (
        when(~col("catalogued"), "unknown_index")
        .when(~col("has_series"), "no_series")
        .when((col("ticker") != "") & ~col("has_betas"), "unknown_ticker")
    )
    checked = materialize(flagged.select(*requests.columns, error_code.alias("fault")))
    valid_requests = with_factor_positions(checked.filter("fault IS NULL"), factors)

    ticker_requests = report_requests(
        valid_requests.filter("ticker != ''"), series, len(factors)
    )
    histories = materialize(get_stock_histories(ticker_requests, panel))
    ticker_betas = map_factor_names(
        overlay_with_index(
            ticker_requests, histories, series, compute_history_statistics(histories)
        ),
        factors,
    )
    group_means = compute_requested_group_means(
        get_factor_group_requests(valid_requests), series
    )
    results = materialize(
        ticker_betas.selectExpr(
            "request_id", "kind", "factor AS item", "snapshot_date", "beta"
        ).union(
            group_means.selectExpr(
                "request_id", "'group'", "factor_group", "snapshot_date", "mean_beta"
            )
        )
    )
    unserved = anti_join(checked, results, "request_id").selectExpr(
        "request_id", "nvl(fault, 'empty') AS status"
    )
    served = results.selectExpr(
        "request_id", "'served' AS status", "* EXCEPT (request_id)"
    )
    return served.unionByName(unserved, allowMissingColumns=True)


def look_up_tickers(
    requests: DataFrame, panel: DataFrame, factor_count: int = FACTOR_COUNT
) -> DataFrame:
    """For each ticker request, return whether the stock was found, its data coverage and its top factors."""
    ticker_requests = get_ticker_requests(requests).select("request_id", "symbol")
    matched_rows = matching(panel, ticker_requests, "symbol")
    top_factors = with_strongest_factors(matched_rows, factor_count=factor_count)
    stock_summaries = stock_extents(matched_rows).join(
        top_factors.select("symbol", "factors"), "symbol"
    )
    return ticker_requests.join(
        add_stage_boundary(stock_summaries), "symbol", "left"
    ).select(
        "request_id",
        "symbol",
        col("observations").isNotNull().alias("found"),
        "company_name",
        coalesce("observations", lit(0)).alias("observations"),
        "first_date",
        "last_date",
        coalesce("factors", array().cast("array<int>")).alias("top_factors"),
    )


def suggest_symbols(
    requests: DataFrame, panel: DataFrame, limit: int = 10
) -> DataFrame:
    """For each unknown ticker, return the first ``limit`` symbols that contain it or are substrings of it.

    Substring matching is implemented as an equi-join of one side with the substrings of the other. Only substrings
    whose lengths occur on the opposite side are generated, so the cost is linear in string length, not quadratic.
    """
    symbols = materialize(
        panel.select("symbol").filter("symbol IS NOT NULL").distinct()
    )
    unmatched = find_unknown_tickers(requests, symbols)
    search_terms = unmatched.select("searched").distinct()

    def match_substrings(texts: DataFrame, substrings: DataFrame) -> DataFrame:
        (text_col,), (substring_col,) = texts.columns, substrings.columns
        return (
            texts.withColumn(
                "size",
                explode(substrings.agg(collect_set(length(substring_col))).scalar()),
            )
            .filter(col("size") <= length(text_col))
            .selectExpr(
                "*",
                f"explode(sequence(1, if(size = 0, 1, length({text_col}) - size + 1))) AS start",
            )
            .selectExpr(text_col, f"substr({text_col}, start, size) AS {substring_col}")
            .join(substrings, substring_col, "left_semi")
        )

    candidates = (
        match_substrings(symbols, search_terms)
        .unionByName(match_substrings(search_terms, symbols))
        .distinct()
    )
    matches = first_n_per_group(candidates, ["searched"], ["symbol"], limit)
    return unmatched.join(add_stage_boundary(matches), "searched").select(
        "request_id", "place", "searched", "symbol"
    )
