"""Index series: the weighted mean beta of an index's members, per date and factor."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    broadcast,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    sequence,
    size,
    when,
)

from betaloom.factors import FACTOR_COUNT
from betaloom.functions.numbers import TOLERANCE
from betaloom.operators.pairing import PAIR_KEY, aggregate_pairs, join_holdings_to_panel
from betaloom.operators.vectors import (
    aggregate_strips,
    explode_betas,
    explode_factors,
    concat_strips,
    map_factor_names,
    pack_betas,
    get_stored_factors,
    with_factor_columns,
)
from betaloom.runtime import get_partition_count_for_cells

SERIES_KEY = ["index_name", "snapshot_date"]

# Estimated series cells per holdings row for a small index. Used only to size partitions.
CELLS_PER_HOLDING = 8

_POSITION_COLUMNS = ["index_name", *PAIR_KEY, "weight"]


def _null_if_zero(sum_expr: str) -> str:
    return f"if(abs({sum_expr}) > {TOLERANCE}, {sum_expr}, NULL)"


def _weighted_mean(weight_col: str = "weight") -> str:
    """Return a SQL template for the weighted mean. Null betas count as 0; weights that sum to zero give null."""
    return f"coalesce(sum({weight_col} * get(betas, {{i}})), 0) / {_null_if_zero(f'sum({weight_col} * copies)')}"


def _with_presence_mask(panel: DataFrame) -> DataFrame:
    return panel.selectExpr(
        *PAIR_KEY,
        "betas",
        "transform(betas, beta -> if(beta IS NULL, 0Y, 1Y)) AS present",
    )


def compute_series_strips(
    holdings: DataFrame, panel: DataFrame, factor_count: int = FACTOR_COUNT
) -> DataFrame:
    """Compute the series as strips of ``betas``, partitioned by index, with the joined row count in ``pairs``.

    Holdings are joined to the panel on date and symbol, so duplicate keys multiply rows. Unmatched holdings are
    excluded from the total weight.
    """
    join_inputs = holdings.select(*_POSITION_COLUMNS), panel.select(*PAIR_KEY, "betas")
    strips = aggregate_pairs(
        *join_inputs, partial(strips_of_pairs, factor_count=factor_count), factor_count
    )
    return strips.repartition(estimate_series_partitions(holdings), "index_name")


def estimate_series_partitions(holdings: DataFrame) -> int:
    """Estimate the number of shuffle partitions for a series from the holdings row count."""
    return get_partition_count_for_cells(
        holdings.sparkSession, holdings.count() * CELLS_PER_HOLDING
    )


def strips_of_pairs(
    pairs: DataFrame, keys: Sequence[str], factor_count: int
) -> DataFrame:
    """Aggregate holdings already joined to their betas into strips of weighted means."""
    return aggregate_strips(
        pairs,
        keys,
        {"betas": _weighted_mean()},
        {"pairs": "sum(lots * copies)"},
        factor_count,
    )


def series_of_pairs(
    pairs: DataFrame, keys: Sequence[str], factor_count: int
) -> DataFrame:
    """Aggregate holdings already joined to their betas into full vectors of weighted means."""
    return concat_strips(strips_of_pairs(pairs, keys, factor_count), keys)


def compute_weighted_series(
    holdings: DataFrame, panel: DataFrame, factor_count: int = FACTOR_COUNT
) -> DataFrame:
    """Compute the series with one row per index and date. A row's ``betas`` are either all null or all non-null."""
    join_inputs = holdings.select(*_POSITION_COLUMNS), panel.select(*PAIR_KEY, "betas")
    return aggregate_pairs(
        *join_inputs, partial(series_of_pairs, factor_count=factor_count), factor_count
    )


def series_by_index(
    holdings: DataFrame, panel: DataFrame, factor_count: int = FACTOR_COUNT
) -> DataFrame:
    """Compute the weighted series partitioned by index, so that per-index reports avoid another shuffle.

    Each index has only one row per date, regardless of its number of members.
    """
    return concat_strips(
        compute_series_strips(holdings, panel, factor_count), SERIES_KEY
    )


def align_series_factors(wide_series: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Align a stored series' columns to ``factors``, assuming that no member has a beta for the added factors.

    Added exposures are therefore 0, or null where the weights sum to zero, so nothing needs to be recomputed.
    """
    return with_factor_columns(
        wide_series,
        factors,
        f"if(f{get_stored_factors(wide_series)[0]} IS NULL, NULL, 0D)",
    )


def compare_series(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Full outer join two stored series on index, date and factor. ``presence`` is earlier, later or both."""

    def unpivot(wide_df: DataFrame) -> DataFrame:
        vectors = pack_betas(wide_df, factors := get_stored_factors(wide_df))
        return map_factor_names(explode_betas(vectors), factors).withColumn(
            "beta", col("beta").cast("double")
        )

    before = unpivot(earlier)
    after = unpivot(later)
    join_keys = [*SERIES_KEY, "factor"]
    presence = "CASE WHEN pairs IS NULL THEN 'earlier' WHEN previous_pairs IS NULL THEN 'later' ELSE 'both' END"
    joined = before.selectExpr(
        *join_keys, "pairs AS previous_pairs", "beta AS previous_beta"
    ).join(after, join_keys, "full")
    return joined.selectExpr(
        *join_keys, f"{presence} AS presence", "previous_beta", "beta"
    )


def drop_undefined_dates(series: DataFrame) -> DataFrame:
    """Drop series rows whose betas are null because the weights sum to zero."""
    return series.filter(array_max("betas").isNotNull())


def compute_series_excluding_missing(
    holdings: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compute weighted means over non-null betas only, along with the share of gross weight that they cover."""
    pairs = join_holdings_to_panel(
        holdings.select(*_POSITION_COLUMNS, F.abs("weight").alias("gross")),
        _with_presence_mask(panel),
    )
    measures = {
        "beta": "sum(weight * get(betas, {i})) / "
        + _null_if_zero("sum(weight * get(present, {i}))"),
        "supported_share": "try_divide(sum(gross * get(present, {i})), sum(gross * copies))",
    }
    return explode_factors(aggregate_strips(pairs, SERIES_KEY, measures), *measures)


def compute_cell_quality(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Count each index's null series cells and the cells that are zero only because no member had a beta."""
    pairs = join_holdings_to_panel(
        holdings.select(*_POSITION_COLUMNS), _with_presence_mask(panel).drop("betas")
    )
    strips = aggregate_strips(
        pairs,
        SERIES_KEY,
        {"supported": "max(get(present, {i})) > 0"},
        {"total_weight": _null_if_zero("sum(weight * copies)")},
    )
    is_undefined = col("total_weight").isNull()
    cell_count = F.sum(size("supported"))
    null_count = F.sum(when(is_undefined, size("supported")).otherwise(0))
    return strips.groupBy("index_name").agg(
        count_if(col("strip_start") == 0).alias("dates"),
        cell_count.alias("cells"),
        null_count.alias("null_cells"),
        (100 * null_count / cell_count).alias("null_pct"),
        F.sum(
            when(is_undefined, 0).otherwise(size(array_remove("supported", True)))
        ).alias("unsupported_cells"),
    )


def compute_series_as_of(
    holdings: DataFrame, deduplicated_panel: DataFrame, max_age_days: int = 28
) -> DataFrame:
    """Compute weighted means from each stock's latest betas on or before the holdings date.

    The panel must have one row per symbol and date. A row is valid until the stock's next one, for at most
    ``max_age_days``. Forward-filling it to the holdings dates in that range turns the as-of join into an equi-join.
    """
    valid_until = least(
        date_add("snapshot_date", max_age_days),
        date_sub(
            lead("snapshot_date").over(
                Window.partitionBy("symbol").orderBy("snapshot_date")
            ),
            1,
        ),
    )
    calendar = holdings.select(col("snapshot_date").alias("holdings_date")).distinct()
    lookback_dates = sequence(date_sub("holdings_date", max_age_days), "holdings_date")
    # The lookup has only a few rows per holdings date, so it is small enough to broadcast.
    date_lookup = calendar.withColumn("snapshot_date", explode(lookback_dates))
    forward_filled = (
        deduplicated_panel.withColumn("valid_until", valid_until)
        .join(broadcast(date_lookup), "snapshot_date")
        .filter(col("holdings_date") <= col("valid_until"))
        .selectExpr(
            "holdings_date > snapshot_date AS is_stale",
            "holdings_date AS snapshot_date",
            "symbol",
            "betas",
        )
    )
    counts = {"matched_rows": "sum(lots)", "stale_rows": "sum(if(is_stale, lots, 0))"}
    pairs = join_holdings_to_panel(holdings.select(*_POSITION_COLUMNS), forward_filled)
    strips = aggregate_strips(pairs, SERIES_KEY, {"beta": _weighted_mean()}, counts)
    return explode_factors(strips, "beta").select(
        *SERIES_KEY, "factor", "beta", *counts
    )


def compute_late_revisions(
    holdings: DataFrame, panel: DataFrame, grace_days: int = 7
) -> DataFrame:
    """For each index and date with late-arriving rows, compute betas without them (``first_beta``) and with them."""
    is_late = col("loaded_at").cast("date") >= date_add("snapshot_date", grace_days)
    pairs = join_holdings_to_panel(
        holdings.select(*_POSITION_COLUMNS, is_late.alias("late_holding")),
        panel.select(*PAIR_KEY, "betas", is_late.alias("late_betas")),
    ).selectExpr(
        "*",
        "late_holding OR late_betas AS is_late",
        "if(late_holding OR late_betas, 0, weight) AS on_time",
    )
    measures = {"first_beta": _weighted_mean("on_time"), "final_beta": _weighted_mean()}
    strips = aggregate_strips(
        pairs,
        SERIES_KEY,
        measures,
        {"late_pairs": "sum(if(is_late, lots * copies, 0))"},
    )
    revised = explode_factors(strips.filter("late_pairs > 0"), *measures)
    return revised.select(*SERIES_KEY, "factor", "late_pairs", *measures)
