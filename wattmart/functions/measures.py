"""Means, ratios and percentages.

Amounts are stored as decimals. They are summed exactly and cast to floating point only for the final
division, so results are deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MWH_TOTAL_TYPE = DecimalType(25, 2)
MW_TOTAL_TYPE = DecimalType(20, 2)

HOURS_PER_DAY = 24


def total_mwh(energy: Column | str) -> Column:
    """Sum energy, casting to a fixed decimal type so that repeated aggregation does not widen it."""
    return F.sum(energy).cast(MWH_TOTAL_TYPE)


def total_mw(capacity: Column | str) -> Column:
    """Sum capacity, casting to a fixed decimal type so that repeated aggregation does not widen it."""
    return F.sum(capacity).cast(MW_TOTAL_TYPE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0,
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def mean(value: Column | str) -> Column:
    """Return the mean of the non-null values as a double. Spark's ``avg`` would round a decimal mean."""
    return safe_ratio(F.sum(value), F.count(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean over rows with a non-null value and a positive weight."""
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight)
    return safe_ratio(F.sum(value * valid_weight), F.sum(valid_weight))


def percent_change(old: Column, new: Column, digits: int = 0) -> Column:
    """Compute ``100 * (new - old) / old`` for decimals, rounded half away from zero; null if ``old`` is 0.

    Rounding uses integer division to avoid double rounding, which could turn a near-tie into a tie.
    """
    scaled_change = (new - old) * (100 * 10**digits)
    divisor = F.when(old != 0, F.abs(old))
    magnitude = F.call_function("div", F.abs(scaled_change) * 2 + divisor, divisor * 2)
    signed = F.when((scaled_change < 0) != (old < 0), -magnitude).otherwise(magnitude)
    return (signed.cast(DecimalType(20, 0)) / 10**digits).cast(DecimalType(20, digits))


def middle_sum(sorted_values: Column) -> Column:
    """Return twice the median of a sorted array, or null if empty. Not halving it keeps decimals exact."""
    size = F.size(sorted_values)
    return F.get(sorted_values, F.shiftright(size - 1, 1)) + F.get(
        sorted_values, F.shiftright(size, 1)
    )
