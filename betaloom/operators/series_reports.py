"""Reports on index series: statistics, volatility, correlations, factor groups and strong exposures.

A series has one row per index and date, whose ``betas`` are all null or all non-null. The size of each per-index
aggregation or sort is therefore bounded by the number of dates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_set,
    desc,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from betaloom.factors import FACTOR_COUNT, FACTOR_GROUPS
from betaloom.functions.numbers import TOLERANCE, correlation
from betaloom.operators.ranking import (
    explode_ranked,
    first_n_per_group,
    with_most_volatile,
)
from betaloom.operators.series import SERIES_KEY
from betaloom.operators.vectors import (
    aggregate_strips,
    compute_beta_statistics,
    cell_statistics,
    explode_factors,
    explode_with_index,
    concat_strips,
)

STATISTICS = ["observations", "mean_beta", "std_beta", "min_beta", "max_beta"]

# An exposure is strong if its absolute value exceeds this threshold.
STRONG_BETA_THRESHOLD = 0.5


def summarize_series(series: DataFrame, factor_count: int = FACTOR_COUNT) -> DataFrame:
    """Compute the date range and the statistics of non-null betas per index and factor."""
    date_aggs = {
        "dates": "count(*)",
        "first_date": "min(snapshot_date)",
        "last_date": "max(snapshot_date)",
    }
    strips = compute_beta_statistics(
        series, ["index_name"], STATISTICS, date_aggs, factor_count
    )
    return explode_factors(strips, *STATISTICS).select(
        "index_name", "factor", *date_aggs, *STATISTICS
    )


def compute_null_percentage(series: DataFrame) -> DataFrame:
    """Compute the number of dates and the percentage of null cells per index."""
    # Extracting the element before aggregating lets Spark prune a stored series to a single factor column.
    null_flags = series.selectExpr(
        "index_name", "int(get(betas, 0) IS NULL) AS is_null"
    )
    return null_flags.groupBy("index_name").agg(
        F.count("*").alias("dates"), expr("100 * avg(is_null) AS null_pct")
    )


def choose_factors(
    series: DataFrame,
    count: int = 10,
    factors: Sequence[int] | None = None,
    factor_count: int = FACTOR_COUNT,
) -> DataFrame:
    """Return each index's volatility vector and the ``factors`` to report, which default to its most volatile."""
    volatility = concat_strips(
        compute_beta_statistics(
            series, ["index_name"], ["std_beta"], length=factor_count
        ),
        ["index_name"],
    )
    if factors is None:
        return with_most_volatile(volatility, count)
    valid_factors = [
        factor for factor in dict.fromkeys(factors) if 1 <= factor <= factor_count
    ]
    return volatility.withColumn("factors", lit(valid_factors).cast("array<int>"))


def get_volatility_ranks(chosen_factors: DataFrame) -> DataFrame:
    """Return one row per chosen factor, with its volatility and its position in the selection."""
    ranked = explode_ranked(chosen_factors, "volatility_rank", "std_beta")
    return ranked.selectExpr(
        "index_name", "factor", "std_beta AS volatility", "volatility_rank"
    )


def select_chosen_betas(series: DataFrame, chosen_factors: DataFrame) -> DataFrame:
    """Join each index's chosen ``factors`` to the series and keep only their ``betas``, in the same order."""
    betas = transform("factors", lambda factor: get("betas", factor - 1)).alias("betas")
    return series.join(
        chosen_factors.select("index_name", "factors"), "index_name"
    ).select(*SERIES_KEY, "factors", betas)


def get_factor_histories(series: DataFrame, chosen_factors: DataFrame) -> DataFrame:
    """Return the betas of the chosen factors on every date."""
    return explode_chosen_betas(select_chosen_betas(series, chosen_factors))


def explode_chosen_betas(chosen_betas: DataFrame) -> DataFrame:
    """Explode the output of ``select_chosen_betas`` into one row per index, factor and date."""
    return explode_with_index(chosen_betas, "factors", "entry", "factor").selectExpr(
        "index_name",
        "factor",
        "snapshot_date",
        "entry + 1 AS volatility_rank",
        "get(betas, entry) AS beta",
    )


def compute_history_statistics(histories: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of each factor's history."""
    return histories.groupBy("index_name", "factor").agg(*cell_statistics())


def compute_factor_correlations(
    series: DataFrame, chosen_factors: DataFrame, count: int = 10
) -> DataFrame:
    """Compute each index's correlation matrix of its first ``count`` chosen factors over time, one row per cell."""
    return correlate_chosen_betas(
        select_chosen_betas(
            series, chosen_factors.withColumn("factors", F.slice("factors", 1, count))
        ),
        count,
    )


def correlate_chosen_betas(chosen_betas: DataFrame, count: int) -> DataFrame:
    """Compute correlation matrices from ``select_chosen_betas`` output that has at most ``count`` factors per row."""
    # Each group is one row of the matrix: the covariances of one factor with every chosen factor.
    column_aggs = {"covariance": "covar_samp(beta_a, get(betas, {i}))"}
    row_aggs = {"observations": "count(beta_a)", "std_a": "stddev_samp(beta_a)"}
    strips = aggregate_strips(
        explode_with_index(chosen_betas, "betas", "entry", "beta_a").withColumn(
            "factor_a", expr("factors[entry]")
        ),
        ["index_name", "entry", "factor_a"],
        column_aggs,
        row_aggs,
        count,
    )
    # The matrix is symmetric, so each column's factor and standard deviation come from the corresponding row.
    axis = sort_array(
        collect_set(struct("entry", "factor_a", "std_a")).over(
            Window.partitionBy("index_name")
        )
    )
    cells = explode_factors(strips.withColumn("axis", axis), "covariance").filter(
        "factor <= size(axis)"
    )
    column_entry = get("axis", col("factor") - 1)
    return cells.select(
        "index_name",
        "factor_a",
        column_entry.factor_a.alias("factor_b"),
        "observations",
        correlation(col("covariance"), col("std_a"), column_entry.std_a).alias(
            "correlation"
        ),
    )


def find_strong_exposures(series: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` strong exposures, by factor number, on each index's latest date."""
    latest = first_n_per_group(series, ["index_name"], [desc("snapshot_date")], 1)
    strong_factors = transform(
        "betas",
        lambda beta, i: when(F.abs(beta) - STRONG_BETA_THRESHOLD > TOLERANCE, i + 1),
    )
    chosen_factors = latest.select(
        *SERIES_KEY,
        "betas",
        F.slice(array_compact(strong_factors), 1, count).alias("factors"),
    )
    return explode_ranked(chosen_factors, "place", "betas").selectExpr(
        "index_name",
        "factor",
        "snapshot_date",
        "betas AS beta",
        "betas < 0 AS is_negative",
    )


def build_dashboard_panels(
    series: DataFrame, chosen_factors: DataFrame
) -> dict[str, DataFrame]:
    """Build the history (first five chosen factors), volatility, strong exposure and correlation (first eight) panels."""
    return {
        "series": get_factor_histories(
            series, chosen_factors.withColumn("factors", F.slice("factors", 1, 5))
        ),
        "volatility": get_volatility_ranks(chosen_factors),
        "latest": find_strong_exposures(series),
        "correlation": compute_factor_correlations(series, chosen_factors, 8),
    }


def dashboard(series: DataFrame, chosen_factors: DataFrame) -> DataFrame:
    """Union all panels into one long table, with each ``amount`` keyed by index, panel, ``factor`` and ``item``."""
    panel_columns = {
        "series": ("factor", "string(snapshot_date)", "beta"),
        "volatility": ("factor", "string(volatility_rank)", "volatility"),
        "latest": ("factor", "string(snapshot_date)", "beta"),
        "correlation": ("factor_a", "string(factor_b)", "correlation"),
    }
    panels = build_dashboard_panels(series, chosen_factors)
    panel_dfs = [
        panels[name].selectExpr("index_name", f"'{name}'", *columns)
        for name, columns in panel_columns.items()
    ]
    return reduce(DataFrame.union, panel_dfs).toDF(
        "index_name", "panel", "factor", "item", "amount"
    )


def explode_groups() -> Column:
    """Return an expression that generates one row per ``factor_group``, with its ``members``."""
    groups = ", ".join(
        f"struct('{name}', sequence({first}, {last}))"
        for name, (first, last) in FACTOR_GROUPS.items()
    )
    return expr(f"inline(array({groups}))").alias("factor_group", "members")


def mean_of_members() -> Column:
    """Return the unweighted mean of a series row's betas over the factors in ``members``."""
    total = aggregate(
        "members", lit(0.0), lambda acc, factor: acc + get("betas", factor - 1)
    )
    return (total / size("members")).alias("mean_beta")


def compute_group_means(series: DataFrame) -> DataFrame:
    """Compute each index's mean exposure to each factor group on every date."""
    return series.select("*", explode_groups()).select(
        *SERIES_KEY, "factor_group", mean_of_members()
    )
