"""Numeric expressions that handle null and non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, stddev_pop, try_divide, when


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_finite_sql(expr: str) -> str:
    """Return ``is_finite`` as a SQL string, which is much faster to build for many columns."""
    return f"abs({expr}) < double('Infinity')"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def population_stddev(value: Column) -> Column:
    """Compute a group's population standard deviation, exactly 0 if all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
