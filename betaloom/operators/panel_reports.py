"""Summary reports over the entire stored beta panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    lag,
    lit,
    posexplode,
    trunc,
    when,
    xxhash64,
)

from betaloom.factors import FACTOR_COUNT
from betaloom.functions.numbers import is_out_of_range
from betaloom.operators.distribution import (
    QUARTILES,
    band_moments,
    exact_quantiles,
    merge_moments,
)
from betaloom.operators.vectors import aggregate_strips, explode_betas, explode_factors
from betaloom.runtime import materialize

# A KLL sketch of this size has a rank error below 0.14% at 99% confidence, and practically never reaches 0.5%.
QUANTILE_SKETCH_SIZE = 2048

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Sketches are merged in two stages, first in groups of this many input tasks, so no task merges a large date alone.
TASKS_PER_MERGE = 500


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Return a one-row summary of panel size, date and symbol coverage, beta range and mean absolute beta."""
    by_date = (
        panel.groupBy("snapshot_date")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS dates",
            "min(snapshot_date) AS first_date",
            "max(snapshot_date) AS last_date",
            "avg(count) AS mean_rows_per_date",
            "min(count) AS min_rows_per_date",
            "max(count) AS max_rows_per_date",
        )
    )
    by_symbol = (
        panel.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .count()
        .selectExpr("count(*) AS symbols", "avg(count) AS mean_rows_per_symbol")
    )
    by_factor = (
        explode_betas(panel.select("betas"))
        .groupBy("factor")
        .agg(
            F.min("beta").alias("low"),
            F.max("beta").alias("high"),
            avg(F.abs("beta")).alias("size"),
        )
        .selectExpr(
            "double(min(low)) AS min_beta",
            "double(max(high)) AS max_beta",
            "avg(size) AS mean_abs_beta",
        )
    )
    stats = by_date.unionByName(by_symbol, allowMissingColumns=True).unionByName(
        by_factor, allowMissingColumns=True
    )
    columns = dict.fromkeys(["row_count", "symbols", *stats.columns])
    return stats.selectExpr(*(f"max({column}) AS {column}" for column in columns))


def panel_size(panel: DataFrame, factor_count: int) -> DataFrame:
    """Return the row, symbol, date and factor counts and the date range as one row, without reading the betas."""
    return panel.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT symbol) AS symbols",
        "count(DISTINCT snapshot_date) AS dates",
        "min(snapshot_date) AS first_date",
        "max(snapshot_date) AS last_date",
        f"{factor_count} AS factors",
    )


def describe_factors(panel: DataFrame, factor_count: int = FACTOR_COUNT) -> DataFrame:
    """Compute count, mean, stddev, range, exact quartiles and mean absolute beta per factor, including empty ones."""
    cells = explode_betas(panel.select("betas"))
    bands = materialize(band_moments(cells, ["factor"]))
    mean_abs_beta = expr(
        "sum(observations * abs(mean_beta)) / sum(observations) AS mean_abs_beta"
    )
    return (
        panel.sparkSession.range(1, factor_count + 1, numPartitions=1)
        .selectExpr("int(id) AS factor")
        .join(merge_moments(bands, ["factor"], mean_abs_beta), "factor", "left")
        .join(exact_quantiles(cells, bands, ["factor"]), "factor", "left")
        .fillna({"observations": 0})
        .select(
            "factor",
            "observations",
            "mean_beta",
            "std_beta",
            "min_beta",
            *QUARTILES,
            "max_beta",
            "mean_abs_beta",
        )
    )


def compute_date_coverage(panel: DataFrame) -> DataFrame:
    """For each date, count rows, symbols, missing and out-of-range cells, and days since the previous snapshot."""
    row_stats = panel.groupBy("snapshot_date").agg(
        count("*").alias("row_count"), count_distinct("symbol").alias("symbols")
    )
    cell_stats = (
        explode_betas(panel.select("snapshot_date", "betas"))
        .groupBy("snapshot_date")
        .agg(
            expr("count_if(beta IS NULL) AS missing_cells"),
            expr("100 * count_if(beta IS NULL) / count(*) AS missing_pct"),
            count_if(is_out_of_range(col("beta"))).alias("out_of_range"),
        )
    )
    # The unpartitioned window is safe because its input has only one row per date.
    gap_days = datediff(
        "snapshot_date", lag("snapshot_date").over(Window.orderBy("snapshot_date"))
    )
    return row_stats.join(cell_stats, "snapshot_date").withColumn(
        "days_since_previous", gap_days
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")
    )


def sketch_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles per factor and date from KLL sketches built on the map side."""
    sketch_template = f"kll_sketch_agg_float(get(betas, {{i}}), {QUANTILE_SKETCH_SIZE})"
    probabilities = lit([pct / 100 for pct in percentiles])
    sketches = aggregate_strips(
        _with_merge_group(panel),
        ["snapshot_date", "merge_group"],
        {"sketch": sketch_template},
    )
    return (
        explode_factors(sketches, "sketch")
        .groupBy("snapshot_date", "factor")
        .agg(kll_merge_agg_float("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("observations", kll_sketch_get_n_float("sketch"))
        .filter("observations > 0")
        .select(
            "*",
            posexplode(kll_sketch_get_quantile_float("sketch", probabilities)).alias(
                "entry", "beta"
            ),
        )
        .withColumn("pct", get(lit(list(percentiles)), col("entry")))
        .select(
            "snapshot_date", "factor", "pct", "observations", col("beta").cast("double")
        )
    )


def sketch_distinct_symbols(df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct symbols and symbol-dates per ``source``, by month and overall."""

    def build_hll_sketch(*columns: str) -> Column:
        return hll_sketch_agg(
            when(col("symbol").isNotNull(), xxhash64(*columns)), DISTINCT_SKETCH_BITS
        )

    return (
        _with_merge_group(df)
        .groupBy(
            "source", trunc("snapshot_date", "month").alias("month"), "merge_group"
        )
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch("symbol").alias("symbols"),
            build_hll_sketch("symbol", "snapshot_date").alias("symbol_dates"),
        )
        .withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("source", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("symbols", "symbol_dates")
            ),
        )
    )
