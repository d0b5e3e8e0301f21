"""Fan-out joins, whose output is much larger than their input.

Adaptive query execution splits partitions by input size, so it does not detect skew caused by a key's fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count

from betaloom.runtime import materialize, get_shuffle_partition_count

PARTNERS_PER_SALT = 500


def salted_join(
    rows: DataFrame, right_df: DataFrame, key: str | list[str], right_id_col: str
) -> DataFrame:
    """Inner join with salting: spread the hot keys of ``right_df`` across salts and replicate ``rows`` per salt."""
    keys = [key] if isinstance(key, str) else key
    hot_keys = (
        right_df.groupBy(keys)
        .agg(ceil(count("*") / PARTNERS_PER_SALT).alias("salts"))
        .filter("salts > 1")
    )
    if hot_keys.isEmpty():
        return rows.join(right_df, keys)
    hot_keys, num_partitions = materialize(hot_keys), get_shuffle_partition_count(
        rows.sparkSession
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salts = df.join(hot_keys, keys, "left").fillna({"salts": 1})
        return with_salts.selectExpr(*df.columns, f"{salt_expr} AS salt").repartition(
            num_partitions, *keys, "salt"
        )

    replicated = add_salt(rows, "explode(sequence(0, salts - 1))")
    return replicated.join(
        add_salt(right_df, f"pmod(xxhash64({right_id_col}), salts)"), [*keys, "salt"]
    ).drop("salt")
