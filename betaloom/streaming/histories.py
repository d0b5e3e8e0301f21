"""Streaming jobs over the beta and holdings histories. No watermark is set, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from betaloom.operators.matching import matching
from betaloom.operators.pairing import PAIR_KEY
from betaloom.operators.panel import get_latest_rows
from betaloom.operators.series import SERIES_KEY, compute_weighted_series
from betaloom.operators.vectors import explode_betas, pack_betas, unpack_betas
from betaloom.runtime import materialize
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables
from betaloom.streaming.batches import ArrivalLog, ChangeLog, drain


def stream_weighted_betas(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update index exposures as holdings and betas arrive independently.

    A stream-stream join would need unbounded state, so rows are logged to Parquet partitioned by date instead. A batch
    recomputes an (index, date) pair if it contains holdings for it, or betas for one of its constituents.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    state = warehouse.stream_state("series")
    table = warehouse.table("live_series", "snapshot_date", ["index_name"])
    holdings_stream = tables.stream("holdings_history", files_per_batch).select(
        *PAIR_KEY, "index_name", "weight"
    )
    betas_stream = pack_betas(tables.stream("beta_history", files_per_batch)).select(
        *PAIR_KEY, "betas"
    )
    stream = holdings_stream.unionByName(betas_stream, allowMissingColumns=True)
    arrival_log = ArrivalLog(
        state / "arrivals", "snapshot_date", stream.schema, ["index_name"]
    )

    def upsert_series(batch_df: DataFrame, batch_id: int) -> None:
        dates = arrival_log.append(batch_df, batch_id)
        log_df = arrival_log.read(dates)
        is_new = col("batch") == batch_id
        holdings = log_df.filter("index_name IS NOT NULL")
        betas = log_df.filter("index_name IS NULL")
        affected = holdings.filter(is_new).unionByName(
            matching(holdings.filter(~is_new), betas.filter(is_new), *PAIR_KEY)
        )
        affected_keys = materialize(affected.select(*SERIES_KEY).distinct())
        updated_series = compute_weighted_series(
            holdings.join(affected_keys, SERIES_KEY, "left_semi"), betas
        )
        table.upsert(unpack_betas(updated_series), affected_keys, dates)

    drain(stream, state / "checkpoint", upsert_series)
    return explode_betas(pack_betas(table.read())).select(
        *SERIES_KEY, "factor", "beta", "pairs"
    )


def stream_latest_betas(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the latest betas per stock as panel rows arrive out of order.

    The state holds one row per stock, and each batch writes only the stocks that changed.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    change_log = ChangeLog(warehouse.table("current_betas").location, ["symbol"])
    latest_betas = get_latest_rows(
        pack_betas(tables.stream("beta_history", files_per_batch)), ["symbol"]
    )
    drain(
        latest_betas,
        warehouse.stream_state("current_betas") / "checkpoint",
        change_log.append,
        "update",
    )
    return change_log.current()
