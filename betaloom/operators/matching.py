"""Semi-joins, anti-joins and match flags that check whether a join key exists in another table.

The right side is first reduced to its distinct keys. Spark can split a skewed partition on the left of a semi-join
or an anti-join, but not on the right, where all rows of a hot key would otherwise go to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from betaloom.runtime import add_stage_boundary


def _distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    return add_stage_boundary(df.select(*keys).distinct())


def matching(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``."""
    return left.join(_distinct_keys(right, *keys), list(keys), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose join key is not in ``right``. Null keys never match."""
    return left.join(_distinct_keys(right, *keys), list(keys), "left_anti")


def with_match_flag(
    left: DataFrame, flag_col: str, key: str, right: DataFrame
) -> DataFrame:
    """Add a boolean column indicating whether each row's join key exists in ``right``."""
    return left.join(
        _distinct_keys(right, key).withColumn(flag_col, lit(True)), key, "left"
    ).fillna({flag_col: False})
