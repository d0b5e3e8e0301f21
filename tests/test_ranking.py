from pyspark.sql.functions import col, lit

from betaloom.operators.ranking import (
    first_n_per_group,
    top_n_per_group,
    with_top_factors,
)
from betaloom.runtime import create_local_df
from tests.comparison import get_physical_plan, collect_sorted_tuples

# Two scores that count as tied but straddle a rounding boundary at the 12th decimal place.
JUST_BELOW = 0.25 + 0.4e-12
JUST_ABOVE = 0.25 + 0.6e-12


def test_top_n_breaks_ties_by_name_regardless_of_tie_count(spark):
    scores = [
        ("a", JUST_BELOW),
        ("b", 0.25 - 5e-12),
        ("z", 0.25 + 5e-12),
        *((f"m{n}", JUST_ABOVE) for n in range(50)),
    ]
    df = create_local_df(spark, scores, "name string, value double").withColumn(
        "group", lit(1)
    )
    ranked = top_n_per_group(df, ["group"], col("value"), "name", 3)
    assert collect_sorted_tuples(ranked, "place", "name") == [
        (1, "z"),
        (2, "a"),
        (3, "m0"),
    ]


def test_top_factors_breaks_ties_by_lowest_factor_and_excludes_nulls(spark):
    vectors = [
        (1, [None, JUST_BELOW, JUST_ABOVE, JUST_ABOVE, 0.9]),
        (2, [None, -1.0, None]),
        (3, [None]),
    ]
    ranked = with_top_factors(
        create_local_df(spark, vectors, "row int, values array<double>"),
        col("values"),
        3,
    )
    assert collect_sorted_tuples(ranked, "row", "factors") == [
        (1, [5, 2, 3]),
        (2, [2]),
        (3, []),
    ]


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS group", "hash(id) AS value")
    assert "Partial" in get_physical_plan(
        first_n_per_group(df, ["group"], ["value"], 3)
    )
