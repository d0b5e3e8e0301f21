"""Time series analysis of index exposures: benchmark comparisons, shift detection and next-week forecasts.

Window functions run over the vectors of one index, so they sort one row per date rather than one per date and factor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_samp,
    desc,
    expr,
    lag,
    max_by,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from betaloom.operators.series import drop_undefined_dates
from betaloom.operators.vectors import explode_factors

# Minimum standard deviation of an exposure required to compute a z-score or a regression slope.
MIN_MOVEMENT = 1e-6


def find_broadest_index(holdings: DataFrame) -> DataFrame:
    """Return the ``index_name`` with the most holdings rows. The result has at most one row."""
    return (
        holdings.groupBy("index_name")
        .count()
        .orderBy(desc("count"), "index_name")
        .limit(1)
        .select("index_name")
    )


def compute_active_exposures(series: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Summarise active exposure (beta minus the ``benchmark`` index's beta) per factor for every other index."""
    valid_series = drop_undefined_dates(series)
    benchmark_series = valid_series.join(
        broadcast(benchmark.limit(1)), "index_name"
    ).selectExpr("snapshot_date", "index_name AS benchmark", "betas AS benchmark_betas")
    # The benchmark series has one row per date, so it is small enough to broadcast.
    joined = valid_series.join(broadcast(benchmark_series), "snapshot_date").filter(
        "index_name != benchmark"
    )
    return (
        explode_factors(joined, "betas", "benchmark_betas")
        .withColumn("active", col("betas") - col("benchmark_betas"))
        .groupBy("index_name", "factor", "benchmark")
        .agg(
            count("*").alias("observations"),
            avg("active").alias("mean_active"),
            stddev_samp("active").alias("std_active"),
            max_by("active", "snapshot_date").alias("last_active"),
        )
    )


def detect_exposure_shifts(
    series: DataFrame, lookback: int = 13, threshold: float = 3.0
) -> DataFrame:
    """Return betas whose absolute z-score against the previous ``lookback`` observations exceeds ``threshold``."""
    window = Window.partitionBy("index_name").orderBy("snapshot_date")
    lag_columns = {
        f"back{offset}": lag("betas", offset).over(window)
        for offset in range(1, lookback + 1)
    }
    lagged = (
        drop_undefined_dates(series)
        .withColumns(lag_columns)
        .filter(f"back{lookback} IS NOT NULL")
    )
    lag_sum = " + ".join(lag_columns)
    sum_of_squares = " + ".join(
        f"({name} - trailing_mean) * ({name} - trailing_mean)" for name in lag_columns
    )
    # Exploding a single-element array evaluates the expression once. With a plain projection, Spark would inline these
    # long sums into each other and into the filter.
    return (
        explode_factors(lagged, "betas", *lag_columns)
        .selectExpr("*", f"explode(array(({lag_sum}) / {lookback})) AS trailing_mean")
        .selectExpr(
            "*",
            f"explode(array(sqrt(({sum_of_squares}) / {lookback - 1}))) AS trailing_std",
        )
        .withColumn("score", expr("try_divide(betas - trailing_mean, trailing_std)"))
        .filter((col("trailing_std") >= MIN_MOVEMENT) & (F.abs("score") > threshold))
        .selectExpr(
            "index_name",
            "factor",
            "snapshot_date",
            "betas AS beta",
            "trailing_mean",
            "trailing_std",
            "score",
        )
    )


def forecast_exposures(series: DataFrame, min_pairs: int = 8) -> DataFrame:
    """Fit an AR(1) model by least squares for each index and factor, and forecast the next beta.

    The forecast falls back to the last beta if there are too few observations or too little variance to fit a model.
    """
    previous_betas = lag("betas").over(
        Window.partitionBy("index_name").orderBy("snapshot_date")
    )
    lagged = explode_factors(
        drop_undefined_dates(series).withColumn("before", previous_betas),
        "betas",
        "before",
    )
    regression_stats = lagged.groupBy("index_name", "factor").agg(
        count("before").alias("pairs"),
        F.max("snapshot_date").alias("last_date"),
        max_by("betas", "snapshot_date").alias("last_beta"),
        avg("before").alias("mean_before"),
        avg(when(col("before").isNotNull(), col("betas"))).alias("mean_after"),
        var_samp("before").alias("variance"),
        covar_samp("before", "betas").alias("covariance"),
    )
    can_fit = (col("pairs") >= min_pairs) & (sqrt("variance") >= MIN_MOVEMENT)
    return (
        regression_stats.withColumn(
            "slope", when(can_fit, try_divide("covariance", "variance"))
        )
        .withColumn("intercept", expr("mean_after - slope * mean_before"))
        .withColumn(
            "forecast", expr("coalesce(intercept + slope * last_beta, last_beta)")
        )
        .select(
            "index_name",
            "factor",
            "pairs",
            "last_date",
            "slope",
            "intercept",
            "forecast",
        )
    )
