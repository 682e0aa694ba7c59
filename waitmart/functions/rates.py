"""Percentage and correlation expressions that return null instead of raising when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    covar_pop,
    nullifzero,
    stddev_pop,
    try_divide,
    when,
)


def pct(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage; null on division by zero."""
    return try_divide(numerator * 100.0, denominator)


def rounded_pct(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, rounded half-up to two decimals.

    Uses integer arithmetic, because floating-point error can make an exact half round in the
    wrong direction.
    """
    numerator = numerator.cast("decimal(20,0)")
    denominator = denominator.cast("decimal(20,0)")
    rounding_offset = when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    basis_points = call_function(
        "div", numerator * 20000 + rounding_offset, nullifzero(denominator) * 2
    )
    return basis_points / 100.0


def breach_rate() -> Column:
    """Compute the unrounded breach rate from a row's patient totals."""
    return pct(col("breaching_patients"), col("total_patients")).alias(
        "breach_rate_pct"
    )


def rounded_breach_rate() -> Column:
    """Compute the breach rate from a row's patient totals, rounded for reporting."""
    rate = rounded_pct(col("breaching_patients"), col("total_patients"))
    return rate.alias("breach_rate_pct")


def long_wait_share() -> Column:
    """Compute the unrounded percentage of a row's patients who have waited 52 weeks or more."""
    return pct(col("patients_52plus_weeks"), col("total_patients"))


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
