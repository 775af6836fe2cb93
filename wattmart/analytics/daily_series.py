"""Gap, spike and change point detection on each facility's daily energy time series.

Every analysis starts from daily totals, so a facility's window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattmart.analytics.consumption import daily_totals
from wattmart.functions.calendar import date_from_key
from wattmart.functions.measures import middle_sum, safe_ratio
from wattmart.operators import series
from wattmart.operators.rows import filter_without_pushdown

_FACILITY_KEY = ["datacenter_id"]


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Return each range of consecutive missing days between two days on which a facility reported."""
    return series.find_gaps(daily_totals(readings), _FACILITY_KEY, "date_id").select(
        "datacenter_id",
        date_from_key("first_missing").alias("gap_start"),
        date_from_key("last_missing").alias("gap_end"),
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_days"),
    )


def daily_energy_fill(readings: DataFrame) -> DataFrame:
    """Return each facility's daily energy from its first to last reported day, interpolating missing days."""
    filled = series.interpolate(
        daily_totals(readings), _FACILITY_KEY, "date_id", "energy_mwh"
    )
    return filled.select(
        "datacenter_id",
        date_from_key().alias("full_date"),
        "energy_mwh",
        "is_interpolated",
    )


def consumption_spikes(
    readings: DataFrame, lookback_days: int = 28, min_days: int = 14, factor: int = 2
) -> DataFrame:
    """Return days whose energy is above ``factor`` times, or below ``1 / factor`` times, the rolling median.

    A day is evaluated only if the preceding ``lookback_days`` contain at least ``min_days`` daily totals
    and their median is positive.
    """
    # Integer hundredths of a MWh are exact as doubles, which sort many times faster than decimals.
    scaled_energy = F.col("hundredths")
    lookback_window = (
        Window.partitionBy(*_FACILITY_KEY)
        .orderBy("date_id")
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = (
        daily_totals(readings)
        .withColumn("hundredths", (F.col("energy_mwh") * 100).cast("double"))
        .withColumn(
            "baseline",
            F.sort_array(F.collect_list(scaled_energy).over(lookback_window)),
        )
        .withColumns(
            {
                "baseline_days": F.size("baseline"),
                "median": middle_sum(F.col("baseline")) / 2,
            }
        )
    )
    median = F.col("median")
    anomaly_type = F.when(scaled_energy > median * factor, "spike").when(
        scaled_energy * factor < median, "drop"
    )
    classified = with_baseline.select(
        "datacenter_id",
        date_from_key().alias("full_date"),
        "energy_mwh",
        "baseline_days",
        (median / 100).alias("baseline_mwh"),
        F.when((F.col("baseline_days") >= min_days) & (median > 0), anomaly_type).alias(
            "kind"
        ),
    )
    return filter_without_pushdown(classified, F.col("kind").isNotNull())


def consumption_change_points(readings: DataFrame, min_run: int = 14) -> DataFrame:
    """Find the change point that splits each facility's series into two segments with the least squared error.

    With ``k`` of ``n`` days before the split, the squared error falls by ``D**2 / (n * k * (n - k))``,
    where ``D = n * sum_before - k * sum_of_all``. Cumulative sums can therefore score every split in one pass.
    """
    facility_window = Window.partitionBy(*_FACILITY_KEY)
    ordered_window = facility_window.orderBy("date_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = F.col("days")
    k = F.col("days_before")
    sum_before = F.col("sum_before")
    total = F.col("sum_of_all")
    splits = daily_totals(readings).select(
        "datacenter_id",
        "date_id",
        F.count("*").over(unbounded_window).cast("int").alias("days"),
        (F.row_number().over(ordered_window) - 1).alias("days_before"),
        F.sum("energy_mwh")
        .over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("sum_before"),
        F.sum("energy_mwh").over(unbounded_window).alias("sum_of_all"),
    )
    valid_splits = splits.filter(k.between(min_run, n - min_run))
    return _find_best_split(
        valid_splits, contrast=sum_before * n - total * k, weight=k * (n - k)
    ).select(
        "datacenter_id",
        n,
        date_from_key().alias("change_date"),
        safe_ratio(sum_before, k).alias("mean_before_mwh"),
        safe_ratio(total - sum_before, n - k).alias("mean_after_mwh"),
    )


def _find_best_split(splits: DataFrame, contrast: Column, weight: Column) -> DataFrame:
    """Return each facility's row that maximizes ``contrast**2 / weight``, breaking ties by earliest date.

    Candidates are selected in double precision, but rounding error would break exact ties arbitrarily,
    so they are then ranked by exact quotient and remainder. The square can exceed the maximum decimal
    precision, so it is computed with long multiplication and division over three base ``10**18`` limbs.
    """
    facility_window = Window.partitionBy(*_FACILITY_KEY)
    gain = F.col("gain")
    scored = splits.withColumn("gain", contrast.cast("double") ** 2 / weight)
    candidates = scored.withColumn("best", F.max(gain).over(facility_window)).filter(
        gain >= F.col("best") * (1 - 1e-12)
    )

    integer_type, base = DecimalType(38, 0), 10**18

    def divmod_columns(
        value: Column, divisor: Column | int, quotient_col: str, remainder_col: str
    ) -> dict[str, Column]:
        modulo = (value % divisor).cast(integer_type)
        return {
            quotient_col: ((value - modulo) / divisor).cast(integer_type),
            remainder_col: modulo,
        }

    high, low, carry, remainder = map(F.col, ("high", "low", "carry", "left"))
    for step in (
        divmod_columns(F.abs(contrast * 100).cast(integer_type), base, "high", "low"),
        divmod_columns(low * low, base, "carry", "digits_0"),
        divmod_columns(2 * high * low + carry, base, "carry", "digits_1"),
        divmod_columns(high * high + carry, weight, "quotient_2", "left"),
        divmod_columns(
            remainder * base + F.col("digits_1"), weight, "quotient_1", "left"
        ),
        divmod_columns(
            remainder * base + F.col("digits_0"), weight, "quotient_0", "left"
        ),
    ):
        candidates = candidates.withColumns(step)
    exact_order = (
        F.desc("quotient_2"),
        F.desc("quotient_1"),
        F.desc("quotient_0"),
        safe_ratio(remainder, weight).desc(),
    )
    return candidates.withColumn(
        "rank", F.row_number().over(facility_window.orderBy(*exact_order, "date_id"))
    ).filter("rank = 1")
