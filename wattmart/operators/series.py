"""Time series operators for data with one value per key and integer period, such as a year or day.

Each series is processed in a single window partition. Callers first aggregate to one row per period
and keep periods within the calendar range, which limits a partition to a few thousand rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.calendar import LAST_DAY, date_from_key, date_to_id, month_index
from wattmart.operators.joins import lookup_join, materialize_for_size_stats


def interpolate(
    series_df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Linearly interpolate missing periods between known points and flag them with ``is_interpolated``."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    segments_df = series_df.select(
        *keys,
        period_col,
        value_col,
        F.coalesce(F.lead(period_col).over(window) - F.col(period_col), F.lit(1)).alias(
            "_length"
        ),
        F.coalesce(F.lead(value_col).over(window) - F.col(value_col), F.lit(0))
        .cast("double")
        .alias("_rise"),
    )
    step = F.col("_step")
    return segments_df.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_length") - 1))
    ).select(
        *keys,
        (F.col(period_col) + step).alias(period_col),
        (
            F.col(value_col).cast("double") + F.col("_rise") * step / F.col("_length")
        ).alias(value_col),
        (step > 0).alias("is_interpolated"),
    )


def find_gaps(series_df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Return each gap between two known periods as ``first_missing`` and ``last_missing``."""
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    gaps_df = series_df.select(
        *keys,
        (F.col(period_col) + 1).alias("first_missing"),
        (next_period - 1).alias("last_missing"),
    )
    return gaps_df.filter(F.col("first_missing") <= F.col("last_missing"))


def running_totals(
    events_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    amount_cols: Sequence[str],
    start: int,
    end: int,
) -> DataFrame:
    """Return totals for every key and period from ``start`` to ``end`` inclusive, even periods with no events.

    Each of ``amount_cols`` is summed per period and cumulatively as ``running_<amount>``, which includes
    all events before ``start``. Nulls count as 0. ``events_df`` may have multiple rows per period.
    """
    clamped_period = F.least(
        F.greatest(F.col(period_col), F.lit(start - 1)), F.lit(end + 1)
    ).alias(period_col)
    totals_df = events_df.groupBy(*keys, clamped_period).agg(
        F.struct(*(F.sum(name).alias(name) for name in amount_cols)).alias("_sums")
    )
    sums_by_period = F.map_from_entries(
        F.collect_list(F.struct(period_col, "_sums"))
    ).alias("_sums")
    all_periods = F.explode(F.sequence(F.lit(start - 1), F.lit(end)))
    dense_df = (
        totals_df.groupBy(*keys).agg(sums_by_period).withColumn(period_col, all_periods)
    )
    period_sums = F.try_element_at("_sums", F.col(period_col))
    dense_df = dense_df.select(
        *keys,
        period_col,
        *(F.coalesce(period_sums[name], F.lit(0)).alias(name) for name in amount_cols),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(period_col)
    running_df = dense_df.withColumns(
        {f"running_{name}": F.sum(name).over(cumulative_window) for name in amount_cols}
    )
    return running_df.filter(F.col(period_col) >= start)


def as_of_join(
    df: DataFrame, series_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the latest ``value_col`` from each row's series on or before its ``date_id``, or null if there is none.

    Each series point is exploded into every month in which it is effective. Rows are then equi-joined to
    the points of their own month only, so no window partition has to hold all the rows of a key.
    """
    next_date_id = F.lead("date_id", default=date_to_id(LAST_DAY) + 1).over(
        Window.partitionBy(*keys).orderBy("date_id")
    )
    intervals_df = series_df.select(
        *keys,
        value_col,
        F.col("date_id").alias("_from"),
        (next_date_id - 1).alias("_to"),
    )
    months = F.explode(
        F.sequence(
            month_index(date_from_key("_from")), month_index(date_from_key("_to"))
        )
    )
    monthly_intervals_df = materialize_for_size_stats(
        intervals_df.withColumn("_month", months)
    )
    with_month_df = df.withColumn("_month", month_index(date_from_key()))
    is_effective = F.col("date_id").between(F.col("_from"), F.col("_to"))
    return lookup_join(
        with_month_df,
        monthly_intervals_df,
        [*keys, "_month"],
        "left",
        only_if=is_effective,
    ).select(*df.columns, value_col)
