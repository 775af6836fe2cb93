"""Electricity prices over time, by region and sector.

The fact table has one row per seller. Every measure first aggregates it by region, sector and
period, so downstream windows and joins scale with the number of periods, not the fact table's size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.calendar import (
    LAST_DAY,
    date_key,
    date_from_key,
    in_month_range,
    in_year_range,
    date_to_id,
    month_index,
    month_start_from_key,
    in_calendar_range,
    year_from_key,
)
from wattmart.functions.measures import (
    MWH_TOTAL_TYPE,
    mean,
    percent_change,
    safe_ratio,
    total_mw,
    total_mwh,
    weighted_mean,
)
from wattmart.operators.joins import lookup_join
from wattmart.operators.rows import union_all

PRICE_CENTS_COL = "price_cents_per_kwh"
RESIDENTIAL_SECTOR = "residential"
MAIN_SECTORS = (RESIDENTIAL_SECTOR, "commercial", "industrial")


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return rows with a date in the calendar range and a non-null price in cents."""
    return prices.filter(in_calendar_range() & F.col(PRICE_CENTS_COL).isNotNull())


def series_slice(
    prices: DataFrame,
    measures: Sequence[str],
    states: Sequence[str],
    first_month: str,
    last_month: str,
) -> DataFrame:
    """Filter prices by state and an inclusive ``yyyy-MM`` range. Both predicates are pushed down to the scan."""
    filtered_df = prices.filter(
        F.col("region").isin(*states) & in_month_range(first_month, last_month)
    )
    return filtered_df.select(
        "price_id", "region", date_from_key().alias("full_date"), "sector", *measures
    )


def price_trend(prices: DataFrame) -> DataFrame:
    """Compute monthly mean and sales-weighted prices at the national, region and region-sector levels."""
    price = F.col(PRICE_CENTS_COL)
    sales = F.col("sales_mwh")
    weight = F.when(price.isNotNull() & (sales > 0), sales)
    monthly_df = (
        prices.filter(in_calendar_range())
        .groupBy("region", "sector", month_start_from_key().alias("month_start"))
        .agg(
            F.count("*").alias("records"),
            F.count(price).alias("priced"),
            F.sum(price).alias("price_sum"),
            F.sum(price * weight).alias("revenue"),
            F.sum(weight).alias("weight"),
            F.sum(sales).alias("sales_mwh"),
        )
    )
    group_cols = ["month_start", "region", "sector"]
    level = F.when(F.grouping("region") == 1, "national").when(
        F.grouping("sector") == 1, "region"
    )
    measures = {
        "records": F.sum("records"),
        "mean_price_cents": safe_ratio(F.sum("price_sum"), F.sum("priced")),
        "weighted_price_cents": safe_ratio(F.sum("revenue"), F.sum("weight")),
        "sales_mwh": total_mwh("sales_mwh"),
    }
    rollup_df = monthly_df.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    ).agg(
        level.otherwise("region_sector").alias("level"),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    period_cols = [
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
    ]
    return rollup_df.select("level", "region", "sector", *period_cols, *measures)


def price_time_intelligence(prices: DataFrame) -> DataFrame:
    """Compute monthly prices with a year-over-year ratio, rolling 12-month mean and year-to-date sales.

    The window frames are based on calendar months rather than rows, so missing months do not widen them.
    """
    monthly_df = (
        filter_valid_prices(prices)
        .groupBy("region", "sector", month_start_from_key().alias("month_start"))
        .agg(
            mean(PRICE_CENTS_COL).alias("mean_price_cents"),
            F.sum("sales_mwh").alias("sales_mwh"),
        )
        .withColumn("month", month_index("month_start"))
    )
    price = F.col("mean_price_cents")
    series_window = Window.partitionBy("region", "sector").orderBy("month")
    rolling_12m_window = series_window.rangeBetween(-11, 0)
    ytd_window = Window.partitionBy("region", "sector", F.year("month_start")).orderBy(
        "month"
    )
    return monthly_df.select(
        "region",
        "sector",
        "month_start",
        price,
        safe_ratio(
            price, F.max(price).over(series_window.rangeBetween(-12, -12))
        ).alias("yoy_ratio"),
        F.avg(price).over(rolling_12m_window).alias("rolling_12m_cents"),
        F.count(price).over(rolling_12m_window).cast("int").alias("months_in_window"),
        F.sum("sales_mwh").over(ytd_window).cast(MWH_TOTAL_TYPE).alias("ytd_sales_mwh"),
    )


def sector_price_matrix(prices: DataFrame) -> DataFrame:
    """Pivot sales-weighted prices per region and year into one column per main sector and one for the rest."""

    def weighted_price_where(condition: Column) -> Column:
        return weighted_mean(
            F.when(condition, F.col(PRICE_CENTS_COL)), F.col("sales_mwh")
        )

    sector = F.col("sector")
    pivoted_df = (
        filter_valid_prices(prices)
        .filter(F.col("sales_mwh") > 0)
        .groupBy("region", year_from_key().alias("year"))
        .agg(
            *(
                weighted_price_where(sector == name).alias(f"{name}_cents")
                for name in MAIN_SECTORS
            ),
            weighted_price_where(sector.isNull() | ~sector.isin(*MAIN_SECTORS)).alias(
                "rest_cents"
            ),
        )
    )
    return pivoted_df.withColumn(
        "residential_to_industrial",
        safe_ratio(F.col("residential_cents"), F.col("industrial_cents")),
    )


def price_growth_ranking(
    prices: DataFrame,
    facilities: DataFrame,
    first_year: int = 2020,
    last_year: int = 2024,
) -> DataFrame:
    """Rank each sector's regions by price growth between two years, with the capacity added over that period."""
    start_price, end_price = (
        F.when(in_year_range(year, year), F.col(PRICE_CENTS_COL))
        for year in (first_year, last_year)
    )
    growth_df = (
        prices.filter(
            F.col("sector").isNotNull()
            & (
                in_year_range(first_year, first_year)
                | in_year_range(last_year, last_year)
            )
        )
        .groupBy("sector", "region")
        .agg(
            mean(start_price).alias(f"price_{first_year}_cents"),
            mean(end_price).alias(f"price_{last_year}_cents"),
            # Cross-multiply the sums and counts to compare the two means without losing precision.
            percent_change(
                F.sum(start_price) * F.count(end_price),
                F.sum(end_price) * F.count(start_price),
            )
            .cast("long")
            .alias("growth_pct"),
        )
        .filter(
            (F.col(f"price_{first_year}_cents") > 0)
            & F.col(f"price_{last_year}_cents").isNotNull()
        )
        .withColumn(
            "growth_rank",
            F.rank().over(Window.partitionBy("sector").orderBy(F.desc("growth_pct"))),
        )
    )
    added_capacity_df = (
        facilities.filter(
            F.col("opening_date").between(
                date(first_year + 1, 1, 1), date(last_year, 12, 31)
            )
        )
        .groupBy(F.col("location_state").alias("region"))
        .agg(total_mw("capacity_mw").alias("added_mw"))
    )
    return growth_df.join(added_capacity_df, "region", "left").select(
        *growth_df.columns, F.zeroifnull("added_mw").alias("added_mw")
    )


def price_change_around_opening(
    facilities: DataFrame,
    prices: DataFrame,
    sector: str = RESIDENTIAL_SECTOR,
    days: int = 365,
) -> DataFrame:
    """Compare the state's mean price over the ``days`` before and after each facility opened.

    The opening date counts toward the "after" period. Opening dates are unioned into each state's daily
    totals, which are then summed over two sliding windows. This avoids a range join, which would match
    every facility to two years of price rows.
    """
    openings_df = facilities.filter(F.col("opening_date").isNotNull()).select(
        "datacenter_id",
        F.col("location_state").alias("region"),
        date_key("opening_date").alias("date_id"),
    )
    openings_in_range_df = openings_df.filter(
        F.col("date_id").between(1 - days, date_to_id(LAST_DAY) + days)
    )
    sector_prices_df = (
        filter_valid_prices(prices)
        .filter(F.col("sector") == sector)
        .select("region", "date_id", PRICE_CENTS_COL)
    )
    daily_df = (
        union_all([sector_prices_df, openings_in_range_df])
        .groupBy("region", "date_id")
        .agg(
            F.count(PRICE_CENTS_COL).alias("rows"),
            F.sum(PRICE_CENTS_COL).alias("cents"),
            F.count("datacenter_id").alias("openings"),
        )
    )
    region_window = Window.partitionBy("region").orderBy("date_id")
    windows = {
        "before": region_window.rangeBetween(-days, -1),
        "after": region_window.rangeBetween(0, days - 1),
    }
    window_sums = {
        f"{name}_{period}": F.sum(name).over(window)
        for period, window in windows.items()
        for name in ("rows", "cents")
    }
    window_totals_df = (
        daily_df.withColumns(window_sums)
        .filter(F.col("openings") > 0)
        .select("region", "date_id", *window_sums)
    )
    comparison_df = lookup_join(
        openings_df, window_totals_df, ["region", "date_id"], "left"
    ).select(
        "datacenter_id",
        *(F.zeroifnull(f"rows_{period}").alias(f"rows_{period}") for period in windows),
        *(
            safe_ratio(F.col(f"cents_{period}"), F.col(f"rows_{period}")).alias(
                f"cents_{period}"
            )
            for period in windows
        ),
    )
    return comparison_df.withColumn(
        "after_to_before", safe_ratio(F.col("cents_after"), F.col("cents_before"))
    )
