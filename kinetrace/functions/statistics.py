"""Column expressions for summary statistics."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, expr, floor, get, size, sqrt, when

# Per-channel statistics in column order, and the probability of each quantile.
STATISTICS = ("mean", "std", "min", "p25", "p50", "p75", "max", "skew", "kurtosis")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
FIVE_NUMBER_SUMMARY = {"min": 0.0, **QUARTILES, "max": 1.0}


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate the value at a fractional rank from the values at the adjacent integer ranks."""
    return lower + (upper - lower) * (position - floor(position))


def sorted_quantile(values: Column, probability: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    position = (size(values) - 1) * probability
    lower = get(values, floor(position).cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return interpolate(lower, upper, position)


def moment_statistics(
    count: Column, centre: Column, scale: Column, power_sums: list[Column]
) -> dict[str, Column]:
    """Compute the mean, sample standard deviation, and bias-corrected skewness and excess kurtosis.

    ``power_sums`` holds the sums of the first four powers of ``(value - centre) / scale``. Centring on the
    median avoids catastrophic cancellation, since the mean is within one standard deviation of it. The
    statistics need at least 1, 2, 3 and 4 values respectively; the last three are 0 if all values are equal.
    """
    n = count.cast("double")
    r1, r2, r3, r4 = (power_sum / n for power_sum in power_sums)
    m2 = r2 - r1 * r1
    m3 = r3 - r1 * (3 * r2 - 2 * r1 * r1)
    m4 = r4 - r1 * (4 * r3 - r1 * (6 * r2 - 3 * r1 * r1))

    def guard_statistic(min_count: int, formula: Column) -> Column:
        return when(n >= min_count, when(scale > 0, formula).otherwise(0.0))

    excess_kurtosis = m4 / (m2 * m2) - 3
    return {
        "mean": when(scale > 0, centre + scale * r1).otherwise(centre),
        "std": guard_statistic(2, scale * sqrt(m2 * n / (n - 1))),
        "skew": guard_statistic(3, m3 / (m2 * sqrt(m2)) * sqrt(n * (n - 1)) / (n - 2)),
        "kurtosis": guard_statistic(
            4, ((n + 1) * excess_kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3))
        ),
    }


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Compute ``100 * numerator / denominator`` in exact arithmetic, rounded half to even to one decimal place."""
    return expr(
        f"double(bround(CAST({numerator} * 100 AS DECIMAL(18, 0)) / {denominator}, 1))"
    )
