"""Bucketed copies of the stored panel and holdings, which can be joined without a shuffle.

Bucketing by date and symbol would spread an index's members across buckets, so the weighted sums would shuffle a full
vector for every joined row. The tables are instead bucketed by date and *shard*: each date gets as many shards as its
row count requires, usually one, and is aggregated within them. Hot keys are pre-aggregated and salted before they are
written, as in any other join of holdings to the panel.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod, xxhash64

from betaloom.errors import MissingTableError
from betaloom.operators.pairing import (
    PAIR_KEY,
    TARGET_PARTITION_LOAD,
    compute_key_counts,
    salt_hot_keys,
    get_date_split_threshold,
)
from betaloom.operators.series import SERIES_KEY, series_of_pairs
from betaloom.operators.vectors import explode_betas, pack_betas, get_stored_factors
from betaloom.runtime import (
    collect_distinct_values,
    materialize,
    run_concurrently,
    session_setting,
)
from betaloom.sinks.versioned_tables import BucketedTable
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables

BUCKET_KEY = ["snapshot_date", "shard"]

# A key is salted if this many keys of the same size would fill a bucket.
HOT_KEYS_PER_BUCKET = 8

# By default, Spark reshuffles tables that are partitioned by only a subset of the join keys.
ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def _select_positions(holdings: DataFrame) -> DataFrame:
    return holdings.selectExpr("index_name", *PAIR_KEY, "weight", "1 AS lots")


def _with_shard(df: DataFrame, shard_counts: DataFrame) -> DataFrame:
    shard = pmod(xxhash64("symbol", col("salt").cast("bigint")), "shards").alias(
        "shard"
    )
    # The shard counts have one row per date, so they are small enough to broadcast.
    return (
        df.filter("symbol IS NOT NULL")
        .join(broadcast(shard_counts), "snapshot_date")
        .select(*df.columns, shard)
    )


class ColocatedTables:
    """A warehouse's bucketed panel and holdings copies. Each is valid only while its source table is unchanged."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.shards = warehouse.versioned("colocated_shards")
        self.panel, self.holdings = (
            warehouse.versioned(
                name,
                BucketedTable,
                made_by="colocate",
                sort_by=PAIR_KEY,
                bucket_by=BUCKET_KEY,
            )
            for name in ("colocated_panel", "colocated_holdings")
        )

    def pairs(self, holdings: DataFrame | None = None) -> DataFrame:
        """Join holdings (the stored ones by default) to their betas. Only caller-supplied holdings are shuffled."""
        if not self.panel.is_current() or (
            holdings is None and not self.holdings.is_current()
        ):
            raise MissingTableError(
                f"{self.warehouse.root} has no current co-located tables; run colocate first"
            )
        if holdings is None:
            sharded_holdings = self.holdings.read()
        else:
            # Every stock's betas are available under salt 0.
            sharded_holdings = _with_shard(
                _select_positions(holdings).withColumn("salt", lit(0)),
                self.shards.read(),
            )
        return sharded_holdings.join(
            self.panel.read().hint("shuffle_hash"), [*BUCKET_KEY, "symbol", "salt"]
        )

    def series(self, holdings: DataFrame | None = None) -> DataFrame:
        """Materialize the series of the given or stored holdings. Single-shard dates aggregate within their bucket."""
        pairs = self.pairs(holdings)
        factor_count = len(get_stored_factors(self.warehouse.panel.read()))
        split_dates = collect_distinct_values(
            self.shards.read().filter("shards > 1").dropna(), "snapshot_date"
        )
        is_split = col("snapshot_date").isin(split_dates)
        series = series_of_pairs(
            pairs.filter(~is_split), ["shard", *SERIES_KEY], factor_count
        ).drop("shard")
        if split_dates:
            series = series.union(
                series_of_pairs(pairs.filter(is_split), SERIES_KEY, factor_count)
            )
        with session_setting(self.warehouse.spark, ALL_KEYS_SETTING, "false"):
            return materialize(series)


def colocate(warehouse: Warehouse, bucket_load: int = TARGET_PARTITION_LOAD) -> None:
    """Write bucketed copies of the panel and holdings, sized to about ``bucket_load`` panel rows per bucket."""
    with warehouse.transaction() as txn:
        colocated, factors = ColocatedTables(txn), get_stored_factors(
            wide_df := txn.panel.read()
        )
        panel = pack_betas(wide_df, factors).selectExpr(
            *PAIR_KEY, "betas", "1 AS copies"
        )
        key_counts = materialize(
            compute_key_counts(
                holdings := _select_positions(txn.holdings.read()), panel
            )
        )
        date_loads = materialize(
            key_counts.groupBy("snapshot_date").agg(
                expr("sum(holdings + panel_rows) AS load")
            )
        )
        total_load = date_loads.agg(F.sum("load")).first()[0] or 0
        num_buckets = max(
            math.ceil(total_load / bucket_load),
            parallelism := txn.spark.sparkContext.defaultParallelism,
        )
        shard_load = max(
            get_date_split_threshold(total_load, parallelism, bucket_load), 1
        )

        shard_counts = colocated.shards.stored(
            date_loads.select(
                "snapshot_date", ceil(col("load") / shard_load).alias("shards")
            )
        )
        salted_inputs = salt_hot_keys(
            holdings,
            panel,
            key_counts,
            max(total_load / num_buckets / HOT_KEYS_PER_BUCKET, 1),
            len(factors),
        )
        holdings, panel = (_with_shard(df, shard_counts) for df in salted_inputs)
        run_concurrently(
            txn.spark,
            lambda: replace(colocated.panel, buckets=num_buckets).replace(
                panel, derived_from=[txn.panel]
            ),
            lambda: replace(colocated.holdings, buckets=num_buckets).replace(
                holdings, derived_from=[txn.holdings]
            ),
        )


def colocated_index_series(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store the panel and holdings with bucketed copies, and compute every index's exposures without shuffling either."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    with warehouse.transaction() as txn:
        run_concurrently(
            spark,
            lambda: txn.panel.replace(tables.read("beta_history")),
            lambda: txn.holdings.replace_indices(tables.holdings(), tables.holdings()),
        )
        colocate(txn)
    return explode_betas(ColocatedTables(warehouse.snapshot()).series().drop("pairs"))
