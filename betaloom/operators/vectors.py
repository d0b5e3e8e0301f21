"""Factor vectors: one array per row, whose element ``i`` corresponds to factor ``i + 1``.

Stored tables are wide (a column per factor) and reports are long (a row per factor). Intermediate results hold betas
as arrays, which shuffle compactly and keep query plans small.

Vectors are aggregated in strips: contiguous slices of a few factors. A row per factor would cost a hash lookup per
cell, and one aggregate over all factors generates methods too large for the JVM to JIT-compile well. Strips avoid both
problems while still using a standard aggregation, with map-side combining and spilling to disk.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    get,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from betaloom.factors import FACTOR_COUNT, STANDARD_FACTORS
from betaloom.functions.numbers import nullify_non_finite

# Above this, the generated method that finalises a strip of weighted means would exceed the JVM's JIT size limit.
AGGREGATES_PER_STRIP = 24

_STATISTICS = {
    "observations": "count",
    "mean_beta": "avg",
    "std_beta": "stddev_samp",
    "min_beta": "min",
    "max_beta": "max",
}


def _disable_whole_stage_codegen(expressions: list[str]) -> list[str]:
    """Wrap the first SQL expression in a no-op lambda to exclude the operator from whole-stage code generation.

    Whole-stage codegen would put all expressions in one method, which the JVM JIT-compiles late or, above 8,000 bytes,
    not at all. Code for an operator with a lambda is generated separately and split into small methods.
    """
    return [
        f"transform(array({expr}), value -> value)[0]" for expr in expressions[:1]
    ] + expressions[1:]


def get_stored_factors(wide_df: DataFrame) -> list[str]:
    """Return the factor names of a stored table, such as ``7`` for the column ``f7``."""
    return [column[1:] for column in wide_df.columns if re.fullmatch("f[0-9]+", column)]


def with_factor_columns(
    wide_df: DataFrame, factors: Sequence[str], fill_expr: str
) -> DataFrame:
    """Align a stored table's factor columns to exactly ``factors``, filling missing ones with a SQL expression."""
    if (stored_factors := get_stored_factors(wide_df)) == list(factors):
        return wide_df
    other_cols = wide_df.drop(*(f"f{factor}" for factor in stored_factors)).columns
    return wide_df.selectExpr(
        *other_cols,
        *(
            f"f{name}" if name in stored_factors else f"{fill_expr} AS f{name}"
            for name in factors
        ),
    )


def pack_betas(
    wide_df: DataFrame, factors: Sequence[str] = STANDARD_FACTORS
) -> DataFrame:
    """Replace the factor columns with the ``betas`` vector. Missing factors and non-finite betas become null."""
    return repack_betas(wide_df, factors).withColumn(
        "betas", nullify_non_finite(col("betas"))
    )


def repack_betas(wide_df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Pack the factor columns into ``betas``, preserving non-finite values. This is the inverse of ``unpack_betas``."""
    factor_cols = [f"f{factor}" for factor in get_stored_factors(wide_df)]
    elements = ", ".join(
        f"f{factor}" if f"f{factor}" in factor_cols else "float(NULL)"
        for factor in factors
    )
    vector = F.expr(f"array({elements})") if factors else array().cast("array<float>")
    return wide_df.withColumn("betas", vector).drop(*factor_cols)


def unpack_betas(df: DataFrame, factors: Sequence[str] = STANDARD_FACTORS) -> DataFrame:
    """Replace the ``betas`` vector with one column per factor."""
    other_cols = [column for column in df.columns if column != "betas"]
    elements = _disable_whole_stage_codegen(
        [f"get(betas, {i})" for i in range(len(factors))]
    )
    return df.selectExpr(
        *other_cols,
        *(f"{element} AS f{factor}" for element, factor in zip(elements, factors)),
    )


def aggregate_strips(
    df: DataFrame,
    keys: Sequence[str],
    element_aggs: Mapping[str, str],
    key_aggs: Mapping[str, str] | None = None,
    length: int = FACTOR_COUNT,
) -> DataFrame:
    """Aggregate vectors element-wise, returning one row per key and strip.

    ``element_aggs`` maps output names to SQL aggregates in which ``{i}`` is a placeholder for the element index, such
    as ``sum(get(betas, {i}))``. Each result is an array that starts at offset ``strip_start``. ``key_aggs`` holds
    plain SQL aggregates, whose values are repeated in every strip of a key.
    """
    num_elements = max(length, 1)
    width = math.ceil(
        num_elements
        / math.ceil(num_elements * len(element_aggs) / AGGREGATES_PER_STRIP)
    )

    def build_strip_expr(template: str) -> str:
        array_expr = "array({})".format(
            ", ".join(template.format(i=f"(strip_start + {i})") for i in range(width))
        )
        return (
            array_expr
            if length and length % width == 0
            else f"slice({array_expr}, 1, {length} - strip_start)"
        )

    aggregates = {
        name: build_strip_expr(template) for name, template in element_aggs.items()
    } | dict(key_aggs or {})
    offsets = ", ".join(map(str, range(0, num_elements, width)))
    return (
        df.selectExpr("*", f"explode(array({offsets})) AS strip_start")
        .groupBy(*keys, "strip_start")
        .agg(*(F.expr(sql).alias(name) for name, sql in aggregates.items()))
    )


def concat_strips(strips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate the strips of each key into full vectors."""
    value_fields = [
        field for field in strips.schema if field.name not in (*keys, "strip_start")
    ]
    sorted_strips = sort_array(
        collect_list(struct("strip_start", *(field.name for field in value_fields)))
    )
    merged_cols = [
        (
            flatten(f"strips.{field.name}")
            if isinstance(field.dataType, ArrayType)
            else col("strips")[0][field.name]
        )
        for field in value_fields
    ]
    return (
        strips.groupBy(*keys)
        .agg(sorted_strips.alias("strips"))
        .select(
            *keys,
            *(
                column.alias(field.name)
                for column, field in zip(merged_cols, value_fields)
            ),
        )
    )


def explode_with_index(
    df: DataFrame, array_col: str, index_col: str, value_col: str
) -> DataFrame:
    """Explode an array column into one row per element, with its zero-based index and its value.

    For a plain explode, Spark infers a filter on the array size and pushes it down. That duplicates the expression
    that builds the array, so it is evaluated twice. ``posexplode_outer`` gets no such filter.
    """
    return df.selectExpr(
        "*", f"posexplode_outer({array_col}) AS ({index_col}, {value_col})"
    ).filter(f"{index_col} IS NOT NULL")


def explode_factors(df: DataFrame, *vector_cols: str) -> DataFrame:
    """Explode full vectors or strips into one row per factor, replacing each vector column with its element."""
    offset = col("strip_start") if "strip_start" in df.columns else lit(0)
    other_cols = [
        column for column in df.columns if column not in (*vector_cols, "strip_start")
    ]
    return explode_with_index(df, vector_cols[0], "element", "first_value").select(
        *other_cols,
        (offset + col("element") + 1).alias("factor"),
        col("first_value").alias(vector_cols[0]),
        *(get(column, col("element")).alias(column) for column in vector_cols[1:]),
    )


def explode_betas(df: DataFrame) -> DataFrame:
    """Explode the ``betas`` vector into one row per ``factor``, with its ``beta``."""
    return explode_factors(df, "betas").withColumnRenamed("betas", "beta")


def map_factor_names(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Map the one-based positions in ``factor``, ``factor_a`` and ``factor_b`` to their names in ``factors``."""
    columns = {"factor", "factor_a", "factor_b"}.intersection(df.columns)
    return df.withColumns(
        {
            column: get(factor_names_literal(factors), col(column) - 1)
            for column in columns
        }
    )


def factor_names_literal(factors: Sequence[str]) -> Column:
    """Return the factor names as an array literal. Names must contain only digits."""
    return F.expr(
        "array({})".format(", ".join(f"'{factor}'" for factor in factors))
    ).cast("array<string>")


def cell_statistics() -> list[Column]:
    """Return aggregates for the count, mean, standard deviation, min and max of ``beta``, in double precision."""
    return [
        F.expr(f"{function}(double(beta))").alias(name)
        for name, function in _STATISTICS.items()
    ]


def compute_beta_statistics(
    df: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str] = tuple(_STATISTICS),
    key_aggs: Mapping[str, str] | None = None,
    length: int = FACTOR_COUNT,
) -> DataFrame:
    """Compute the given statistics of each factor's non-null betas as strips, in double precision."""
    element_aggs = {
        name: f"{_STATISTICS[name]}(double(get(betas, {{i}})))" for name in statistics
    }
    return aggregate_strips(df, keys, element_aggs, key_aggs, length)
