"""Top-k selection that is robust to floating-point noise.

Scores within ``TOLERANCE`` of each other tie. Items are ordered by how many top scores exceed theirs by more than the
tolerance, then by a tie-breaker. Unlike rounding, this has no boundary that could separate two tied scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from betaloom.functions.numbers import TOLERANCE
from betaloom.operators.vectors import explode_with_index
from betaloom.runtime import add_stage_boundary

# Multiplier for packing a tier and a factor number into one integer sort key. It exceeds any vector length.
_TIER = 1 << 15


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number as ``place``.

    Spark applies the limit in every input task before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], score: Column, tie_breaker: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by score, ranked in ``place``. Ties sort by ascending ``tie_breaker``."""
    scored = df.withColumn("score", score)
    top_scores = (
        first_n_per_group(scored, keys, [desc("score")], n)
        .groupBy(*keys)
        .agg(
            collect_set("score").alias("leaders"),
            (F.min("score") - TOLERANCE).alias("cutoff"),
        )
    )
    candidates = (
        scored.join(add_stage_boundary(top_scores), list(keys))
        .filter(col("score") >= col("cutoff"))
        .select(*df.columns, _count_higher_scores(col("score")).alias("tier"))
    )
    return first_n_per_group(candidates, keys, ["tier", tie_breaker], n).drop("tier")


def with_top_factors(df: DataFrame, scores: Column, n: int) -> DataFrame:
    """Add a ``factors`` column with the top ``n`` factors of a score vector, highest score first.

    Ties sort by ascending factor number, and factors with a null score are excluded.
    """
    top_scores = array_distinct(F.slice(sort_array("scores", asc=False), 1, n))
    sort_keys = transform(
        "scores",
        lambda score, i: when(
            score >= col("cutoff"), _count_higher_scores(score) * _TIER + i + 1
        ),
    )
    top_keys = F.slice(sort_array(array_compact(sort_keys)), 1, n)
    return (
        df.withColumn("scores", scores)
        .withColumn("leaders", top_scores)
        .withColumn("cutoff", array_min("leaders") - TOLERANCE)
        .select(
            *df.columns, transform(top_keys, lambda key: key % _TIER).alias("factors")
        )
    )


def with_most_volatile(statistics: DataFrame, n: int) -> DataFrame:
    """Add a ``factors`` column with the top ``n`` factors by ``std_beta``, nulls last."""
    return with_top_factors(
        statistics, transform("std_beta", lambda std: coalesce(std, lit(-1.0))), n
    )


def explode_ranked(df: DataFrame, rank_col: str, *vector_cols: str) -> DataFrame:
    """Explode ``factors`` with a 1-based rank, replacing each vector column with its element for that factor."""
    other_cols = [
        column for column in df.columns if column not in (*vector_cols, "factors")
    ]
    return explode_with_index(df, "factors", "entry", "factor").select(
        *other_cols,
        (col("entry") + 1).alias(rank_col),
        "factor",
        *(
            get(vector_col, col("factor") - 1).alias(vector_col)
            for vector_col in vector_cols
        ),
    )


def _count_higher_scores(score: Column) -> Column:
    return size(F.filter("leaders", lambda top_score: top_score - TOLERANCE > score))
