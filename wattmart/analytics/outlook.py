"""Analysis of published projections and their comparison with measured values from the fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.analytics.consumption import ENERGY_COL
from wattmart.analytics.prices import PRICE_CENTS_COL
from wattmart.functions.calendar import (
    FIRST_DAY,
    LAST_DAY,
    in_calendar_range,
    year_from_key,
)
from wattmart.functions.measures import mean, percent_change
from wattmart.operators.joins import lookup_join
from wattmart.operators.rows import union_all

MWH_PER_TWH = 1_000_000


def base_year_increase(
    projections: DataFrame,
    value: str = "national_avg_price_cents",
    base_year: int = 2024,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``increase_pct``, the percent increase of a projected value over the base year's mean.

    Rows marked as actual get 0. If ``keys`` is given, the baseline is computed separately for each group.
    """
    baseline = F.struct(
        F.sum(value).alias("total"), F.count(value).alias("rows")
    ).alias("base")
    baselines_df = (
        projections.filter(F.col("year") == base_year).groupBy(*keys).agg(baseline)
    )
    if keys:
        with_baseline_df = lookup_join(
            projections, baselines_df, keys, "left", nulls_equal=True
        )
    else:
        with_baseline_df = projections.withColumn("base", baselines_df.scalar())
    increase = percent_change(
        F.col("base.total"), F.col(value) * F.col("base.rows"), digits=1
    )
    increase_pct = F.when(F.col("data_type") == "actual", 0).otherwise(increase)
    return with_baseline_df.select(
        *projections.columns, increase_pct.alias("increase_pct")
    )


def outlook_versus_measured(
    consumption_outlook: DataFrame,
    price_outlook: DataFrame,
    readings: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Compare published and measured consumption and prices for every year in the calendar range."""
    year = year_from_key().alias("year")
    is_projection = F.bool_or(F.col("data_type") == "projection").alias("is_projection")
    measured_twh = (F.sum(ENERGY_COL).cast("double") / MWH_PER_TWH).alias(
        "measured_twh"
    )
    calendar_years_df = readings.sparkSession.range(
        FIRST_DAY.year, LAST_DAY.year + 1, numPartitions=1
    )
    source_dfs = [
        calendar_years_df.select(
            F.col("id").cast("int").alias("year"), F.lit(False).alias("is_projection")
        ),
        consumption_outlook.groupBy("year").agg(
            mean("us_dc_consumption_twh").alias("published_twh"), is_projection
        ),
        price_outlook.groupBy("year").agg(
            mean("national_avg_price_cents").alias("published_cents"), is_projection
        ),
        readings.filter(in_calendar_range()).groupBy(year).agg(measured_twh),
        prices.filter(in_calendar_range())
        .groupBy(year)
        .agg(mean(PRICE_CENTS_COL).alias("measured_cents")),
    ]
    value_cols = (
        "published_twh",
        "measured_twh",
        "published_cents",
        "measured_cents",
        "is_projection",
    )
    return (
        union_all(source_dfs)
        .filter(F.col("year").between(FIRST_DAY.year, LAST_DAY.year))
        .groupBy("year")
        .agg(*(F.max(name).alias(name) for name in value_cols))
    )
