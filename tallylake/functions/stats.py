"""Closed-form statistics over counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def exact_product(left: str, right: str) -> Column:
    """Multiply two counts as decimals to avoid overflow and keep sums independent of aggregation order."""
    return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")


def wilson_interval(
    successes: Column, total: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper bounds, in percent, of the Wilson score interval for ``successes / total``."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * ((total - successes) / total) + z * z / 4)
    lower = F.when(successes == 0, 0.0).otherwise(
        percent(centre - margin, total + z * z)
    )
    upper = F.when(successes == total, 100.0).otherwise(
        percent(centre + margin, total + z * z)
    )
    return lower, upper


def two_proportion_z(
    successes_a: Column, total_a: Column, successes_b: Column, total_b: Column
) -> Column:
    """Return the pooled z-statistic for the change from proportion a to b, or null if the pooled variance is 0."""
    pooled = (successes_a + successes_b) / (total_a + total_b)
    standard_error = F.sqrt(pooled * (1 - pooled) * (1 / total_a + 1 / total_b))
    return F.try_divide(successes_b / total_b - successes_a / total_a, standard_error)
