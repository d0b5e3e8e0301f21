"""Joins holdings to the beta panel on date and symbol, partitioned for the downstream weighted sums.

Hash partitioning on date and symbol would scatter the members of an index over all tasks. Partial aggregation would
then combine nothing, and every pair would be shuffled again with a full vector. Instead, each date gets a contiguous
range of partitions proportional to its measured share of the rows. A small date is aggregated within one task, and a
large one is split by symbol over as many tasks as it needs.

The same statistics identify hot keys. Their duplicates are pre-aggregated to avoid join fan-out, and a stock that is
held too widely for one task is salted by index.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType

from betaloom.factors import FACTOR_COUNT
from betaloom.operators.vectors import aggregate_strips, concat_strips
from betaloom.runtime import materialize, create_local_df

PAIR_KEY = ["snapshot_date", "symbol"]

# Load is measured in panel rows. This target keeps a partition's hash table near 100 MB.
TARGET_PARTITION_LOAD = 250_000
LOAD_PER_HOLDING = 0.25

# Splitting a date multiplies its partial sums, so it stays unsplit up to the load of this many partitions.
WHOLE_DATE_PARTITIONS = 4

# A key with more panel rows than this is worth pre-aggregating.
MAX_COPIES = 4

_HASH_RANGE = 1 << 30


def get_date_split_threshold(
    total_load: float, cores: int, partition_load: int
) -> float:
    """Return the load above which a date is split across partitions."""
    return min(WHOLE_DATE_PARTITIONS * partition_load, total_load / cores / 2)


@dataclass(frozen=True)
class _Workload:
    """Load statistics for each date with join matches. The size is bounded by the number of calendar dates."""

    days: list[Row]
    cores: int
    partition_load: int

    @cached_property
    def total(self) -> float:
        return sum(day.load for day in self.days)

    @property
    def negligible(self) -> float:
        """A load too small to justify a separate task."""
        return self.partition_load / 50

    @property
    def partitions(self) -> int:
        waves = math.ceil(self.total / (self.partition_load * self.cores))
        return max(1, min(waves * self.cores, math.ceil(self.total / self.negligible)))

    @property
    def key_limit(self) -> float:
        """The load above which a single key would skew its partition."""
        return max(self.total / self.partitions / 2, self.negligible)

    def is_whole(self, day: Row) -> bool:
        """Return whether one task can process a date without running out of memory or becoming a straggler."""
        return day.load <= max(
            get_date_split_threshold(self.total, self.cores, self.partition_load),
            self.negligible,
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key's load, or any date's extra load from duplicate panel rows, exceeds ``key_limit``."""
        return any(
            max(day.widest_load, day.load_of_copies - day.load) > self.key_limit
            for day in self.days
        )


def join_holdings_to_panel(
    holdings: DataFrame,
    panel: DataFrame,
    factor_count: int = FACTOR_COUNT,
    partition_load: int = TARGET_PARTITION_LOAD,
) -> DataFrame:
    """Join holdings to panel rows on date and symbol.

    Each result row represents ``lots`` holdings rows times ``copies`` panel rows. Where either exceeds one, that side's
    numeric and vector columns are sums over those rows, so pass only additive ones. Columns of other types act as
    grouping keys.
    """
    workload, join_dates = _plan_join(holdings, panel, factor_count, partition_load)
    return join_dates(workload).drop("slot")


def aggregate_pairs(
    holdings: DataFrame,
    panel: DataFrame,
    aggregate: Callable[[DataFrame, list[str]], DataFrame],
    factor_count: int = FACTOR_COUNT,
    partition_load: int = TARGET_PARTITION_LOAD,
) -> DataFrame:
    """Join holdings to the panel and aggregate per index and date by calling ``aggregate(pairs, group_keys)``.

    Dates that fit in one partition are fully aggregated there. Only the partial sums of split dates are shuffled.
    """
    workload, join_dates = _plan_join(holdings, panel, factor_count, partition_load)
    group_keys = ["index_name", "snapshot_date"]
    unsplit_workload = replace(
        workload, days=[day for day in workload.days if workload.is_whole(day)]
    )
    split_workload = replace(
        workload, days=[day for day in workload.days if not workload.is_whole(day)]
    )
    unsplit_result = aggregate(
        join_dates(unsplit_workload), ["slot", *group_keys]
    ).drop("slot")
    return (
        unsplit_result.union(aggregate(join_dates(split_workload), group_keys))
        if split_workload.days
        else unsplit_result
    )


def _plan_join(
    holdings: DataFrame, panel: DataFrame, factor_count: int, partition_load: int
) -> tuple[_Workload, Callable[[_Workload], DataFrame]]:
    """Return the workload and a function that joins a subset of its dates, with the partition ID in ``slot``."""
    spark = holdings.sparkSession
    key_counts = compute_key_counts(holdings, panel)
    workload = _Workload(
        _collect_date_stats(key_counts),
        spark.sparkContext.defaultParallelism,
        partition_load,
    )

    join_keys, holdings, panel = (
        PAIR_KEY,
        holdings.withColumn("lots", lit(1)),
        panel.withColumn("copies", lit(1)),
    )
    if workload.has_hot_keys:
        join_keys = [*PAIR_KEY, "salt"]
        holdings, panel = salt_hot_keys(
            holdings, panel, key_counts, workload.key_limit, factor_count
        )

    def join_dates(subset: _Workload) -> DataFrame:
        layout = broadcast(_build_partition_layout(spark, subset, workload.is_whole))
        # The join with the layout drops unmatched dates; this range filter lets the scans skip most of them.
        dates = [day.snapshot_date for day in subset.days]
        in_date_range = col("snapshot_date").between(
            min(dates, default=None), max(dates, default=None)
        )
        hash_fraction = pmod(xxhash64(*join_keys), lit(_HASH_RANGE)) / _HASH_RANGE
        partition_id = least(
            (col("run_start") + col("run_length") * hash_fraction).cast("int"),
            lit(subset.partitions - 1),
        )

        def repartition_by_layout(df: DataFrame) -> DataFrame:
            with_partition_id = (
                df.filter(in_date_range)
                .join(layout, "snapshot_date")
                .select(*df.columns, partition_id.alias("slot"))
            )
            return with_partition_id.repartitionById(subset.partitions, "slot")

        return (
            repartition_by_layout(holdings)
            .join(
                repartition_by_layout(panel).hint("shuffle_hash"), ["slot", *join_keys]
            )
            .drop("salt")
        )

    return workload, join_dates


def compute_key_counts(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute the ``holdings`` load and the number of ``panel_rows`` per join key, without reading any betas."""
    return (
        holdings.selectExpr(
            *PAIR_KEY, f"{LOAD_PER_HOLDING}D AS holdings", "0 AS panel_rows"
        )
        .union(panel.selectExpr(*PAIR_KEY, "0D", "1"))
        .filter("symbol IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("holdings").alias("holdings"), F.sum("panel_rows").alias("panel_rows")
        )
    )


def _collect_date_stats(key_counts: DataFrame) -> list[Row]:
    date_stats = key_counts.groupBy("snapshot_date").agg(
        expr(f"sum(holdings + least(panel_rows, {MAX_COPIES})) AS load"),
        expr(
            f"sum((holdings + 1) * greatest(panel_rows - {MAX_COPIES}, 0)) AS load_of_copies"
        ),
        expr("max(holdings + panel_rows) AS widest_load"),
        expr("bool_or(holdings * panel_rows > 0) AS has_pairs"),
    )
    return sorted(date_stats.filter("has_pairs").collect())


def _build_partition_layout(
    spark: SparkSession, workload: _Workload, fits_one_task: Callable[[Row], bool]
) -> DataFrame:
    """Return the start and length of each date's partition range, both in fractional partitions."""
    ranges = []
    start = 0.0
    capacity = workload.total / workload.partitions
    for day in workload.days:
        length = day.load / capacity
        ranges.append(
            (
                day.snapshot_date,
                *((start + length / 2, 0.0) if fits_one_task(day) else (start, length)),
            )
        )
        start += length
    return create_local_df(
        spark, ranges, "snapshot_date date, run_start double, run_length double"
    )


def salt_hot_keys(
    holdings: DataFrame,
    panel: DataFrame,
    key_counts: DataFrame,
    max_key_load: float,
    factor_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate duplicates of hot keys, salt their holdings by index, and replicate their panel rows per salt."""
    num_salts = when(
        col("holdings") > max_key_load, ceil(col("holdings") / (max_key_load / 4))
    ).otherwise(1)
    hot_keys = key_counts.withColumn("salts", num_salts).filter(
        f"salts > 1 OR panel_rows > {MAX_COPIES}"
    )
    hot_keys = materialize(hot_keys.select(*PAIR_KEY, "salts"))

    def aggregate_and_salt(
        df: DataFrame, keys_df: DataFrame, salt_expr: str
    ) -> DataFrame:
        aggregated = _sum_duplicates(
            df.join(keys_df, PAIR_KEY, "left_semi"), factor_count
        )
        salted = aggregated.join(keys_df, PAIR_KEY).selectExpr(
            *df.columns, f"{salt_expr} AS salt"
        )
        return salted.unionByName(
            df.join(keys_df, PAIR_KEY, "left_anti").withColumn("salt", lit(0))
        )

    return (
        aggregate_and_salt(
            holdings, hot_keys.filter("salts > 1"), "pmod(xxhash64(index_name), salts)"
        ),
        aggregate_and_salt(panel, hot_keys, "explode(sequence(0, salts - 1))"),
    )


def _sum_duplicates(df: DataFrame, factor_count: int) -> DataFrame:
    """Sum the numeric and vector columns, grouping by all other columns."""
    numeric_aggs = {
        field.name: f"sum({field.name})"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    vector_aggs = {
        field.name: f"sum(get({field.name}, {{i}}))"
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    }
    group_keys = [
        column for column in df.columns if column not in numeric_aggs | vector_aggs
    ]
    if vector_aggs:
        return concat_strips(
            aggregate_strips(df, group_keys, vector_aggs, numeric_aggs, factor_count),
            group_keys,
        )
    return df.groupBy(*group_keys).agg(
        *(expr(sql).alias(name) for name, sql in numeric_aggs.items())
    )
