"""Upserts of a delivery into stored rows. ``action`` records how each row relates to the original history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    desc,
    expr,
    lit,
    size,
    when,
    zip_with,
)

from betaloom.operators.matching import anti_join
from betaloom.operators.pairing import PAIR_KEY
from betaloom.operators.panel import get_latest_rows
from betaloom.operators.ranking import first_n_per_group
from betaloom.runtime import add_stage_boundary


def to_initial_history(df: DataFrame) -> DataFrame:
    """Mark all rows as ``kept`` to initialize a merged table."""
    return df.withColumn("action", lit("kept"))


def replace_keys(
    stored: DataFrame, delivered: DataFrame, keys: Sequence[str], action: str
) -> DataFrame:
    """Upsert the delivered rows, replacing all stored rows with the same key.

    A delivered row gets ``action`` if its key was in the original history, otherwise ``inserted``. This does not depend
    on earlier deliveries, so the upsert is idempotent.
    """
    keys = list(keys)
    original_keys = (
        stored.filter("action != 'inserted'")
        .select(*keys)
        .distinct()
        .withColumn("action", lit(action))
    )
    upserts = delivered.join(add_stage_boundary(original_keys), keys, "left").fillna(
        {"action": "inserted"}
    )
    return (
        anti_join(stored, delivered, *keys).unionByName(upserts).select(*stored.columns)
    )


def deduplicate_delivered_rows(panel_rows: DataFrame) -> DataFrame:
    """Keep one row per symbol and date: the last line from the most recently landed file."""
    latest_rows = first_n_per_group(
        panel_rows.filter("symbol IS NOT NULL"),
        PAIR_KEY,
        [desc("landed_at"), desc("line_id")],
        1,
    )
    return latest_rows.selectExpr(
        "symbol", "company_name", "snapshot_date", "landed_at AS loaded_at", "betas"
    )


def summarize_restatements(delivered: DataFrame, panel: DataFrame) -> DataFrame:
    """Count new symbols per delivered date, and summarize how the others differ from their latest stored betas."""
    redelivered = panel.join(delivered, PAIR_KEY, "left_semi")
    stored = get_latest_rows(redelivered, PAIR_KEY).selectExpr(
        *PAIR_KEY, "betas AS stored"
    )
    is_stored = col("stored").isNotNull()
    changed_mask = zip_with("betas", "stored", lambda new, old: ~new.eqNullSafe(old))
    abs_diffs = zip_with(
        "betas", "stored", lambda new, old: F.abs(new.cast("double") - old)
    )
    return (
        delivered.join(stored, PAIR_KEY, "left")
        .select(
            "snapshot_date",
            when(is_stored, size(array_remove(changed_mask, False))).alias("changed"),
            array_max(abs_diffs).alias("change"),
        )
        .groupBy("snapshot_date")
        .agg(
            expr("count_if(changed IS NULL) AS new_symbols"),
            expr("count_if(changed = 0) AS unchanged_symbols"),
            expr("count_if(changed > 0) AS restated_symbols"),
            expr("coalesce(sum(changed), 0) AS changed_cells"),
            F.max("change").alias("largest_change"),
        )
    )
