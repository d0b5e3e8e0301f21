"""Numeric column expressions for betas and weights."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    greatest,
    least,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from betaloom.factors import BETA_LIMIT

# Floating-point sums depend on summation order, so values within this tolerance are treated as equal.
TOLERANCE = 1e-12

# A sample with a standard deviation below this threshold is treated as constant.
MIN_SPREAD = 1e-9


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def nullify_non_finite(vector: Column) -> Column:
    """Replace NaN and infinite array elements with null. Most arrays have none and skip the transform."""
    has_non_finite = (array_max(vector) >= math.inf) | (array_min(vector) == -math.inf)
    return when(has_non_finite, transform(vector, finite)).otherwise(vector)


def l1_norm(vector: Column) -> Column:
    """Sum the absolute values of the non-null elements in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + zeroifnull(F.abs(x)))


def is_out_of_range(beta: Column) -> Column:
    """Check whether a beta is outside the inclusive range ``[-BETA_LIMIT, BETA_LIMIT]``."""
    return F.abs(beta) > BETA_LIMIT


def nonzero(total_weight: Column) -> Column:
    """Return the total weight for use as a divisor, or null if it is within ``TOLERANCE`` of zero."""
    return when(F.abs(total_weight) > TOLERANCE, total_weight)


def correlation(covariance: Column, std_a: Column, std_b: Column) -> Column:
    """Compute the Pearson correlation, returning null if either sample is constant or has fewer than two values."""
    has_variance = (std_a >= MIN_SPREAD) & (std_b >= MIN_SPREAD)
    return when(
        has_variance,
        greatest(lit(-1.0), least(lit(1.0), try_divide(covariance, std_a * std_b))),
    )


def sample_std(sum_squared_deviations: Column, count: Column) -> Column:
    """Compute the sample standard deviation from a sum of squared deviations, or null for fewer than two values."""
    return sqrt(sum_squared_deviations / when(count > 1, count - 1))
