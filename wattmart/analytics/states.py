"""State and grid operator summaries that combine several tables.

Each table is aggregated to the state level before the results are joined, which prevents join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.analytics.consumption import (
    ENERGY_COL,
    join_energy_totals,
    join_facility_attributes,
)
from wattmart.analytics.prices import PRICE_CENTS_COL
from wattmart.functions.calendar import in_year_range, in_calendar_range, year_from_key
from wattmart.functions.measures import mean, safe_ratio, total_mw, total_mwh

MONEY_UNIT = "usd_millions"
HEALTH_BASE_YEAR = 2023


def state_scorecard(
    facilities: DataFrame,
    readings: DataFrame,
    prices: DataFrame,
    subsidies: DataFrame,
    year: int = 2024,
) -> DataFrame:
    """Summarize facilities, subsidies and one year's energy and price for each state with a facility or subsidy."""
    energy_col = f"energy_{year}_mwh"
    price_col = f"price_{year}_cents"
    facility_stats_df = (
        join_energy_totals(facilities, readings.filter(in_year_range(year, year)))
        .groupBy(F.col("location_state").alias("state"))
        .agg(
            F.count("*").alias("facilities"),
            F.count_if("is_ai_focused").alias("ai_facilities"),
            F.count_distinct("company").alias("companies"),
            total_mw("capacity_mw").alias("capacity_mw"),
            total_mwh("energy_mwh").alias(energy_col),
        )
    )
    mean_subsidy_df = subsidies.groupBy("state").agg(
        mean("annual_subsidy_millions").alias("subsidy_millions")
    )
    mean_price_df = (
        prices.filter(in_year_range(year, year))
        .groupBy(F.col("region").alias("state"))
        .agg(mean(PRICE_CENTS_COL).alias(price_col))
    )
    scorecard_df = (
        facility_stats_df.join(mean_subsidy_df, "state", "full")
        .dropna(subset=["state"])
        .join(mean_price_df, "state", "left")
    )
    return scorecard_df.fillna(0, ["facilities", "ai_facilities", "companies"]).select(
        *facility_stats_df.columns,
        price_col,
        "subsidy_millions",
        safe_ratio(F.col("subsidy_millions") * 1_000_000, F.col(energy_col)).alias(
            "subsidy_usd_per_mwh"
        ),
    )


def datacenter_grid_share(
    readings: DataFrame, facilities: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute datacenter energy as a percentage of each state's yearly electricity sales."""
    year = year_from_key().alias("year")
    ai_energy = F.when(F.col("is_ai_focused"), F.col("mwh"))
    yearly_df = (
        readings.filter(in_calendar_range())
        .groupBy("datacenter_id", year)
        .agg(F.sum(ENERGY_COL).alias("mwh"))
    )
    consumption_df = (
        join_facility_attributes(
            yearly_df,
            facilities,
            F.col("location_state").alias("state"),
            "is_ai_focused",
        )
        .groupBy("state", "year")
        .agg(
            total_mwh("mwh").alias("datacenter_mwh"),
            total_mwh(ai_energy).alias("ai_mwh"),
        )
    )
    sales_df = (
        prices.filter(in_calendar_range())
        .groupBy(F.col("region").alias("state"), year)
        .agg(total_mwh("sales_mwh").alias("sales_mwh"))
    )
    share_pct = safe_ratio(F.col("datacenter_mwh") * 100, F.col("sales_mwh"))
    return consumption_df.join(sales_df, ["state", "year"], "full").withColumn(
        "share_pct", share_pct
    )


def grid_operator_summary(
    regions: DataFrame, facilities: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate facilities and energy by grid operator. A state with multiple operators counts in full for each."""
    operators_df = (
        regions.filter(
            (F.col("region_type") == "state") & F.col("grid_operator").isNotNull()
        )
        .select(F.col("region_name").alias("location_state"), "grid_operator")
        .distinct()
    )
    agg_exprs = [
        total_mw("capacity_mw").alias("capacity_mw"),
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        total_mwh("energy_mwh").alias("energy_mwh"),
    ]
    state_totals_df = (
        join_energy_totals(facilities, readings)
        .groupBy("location_state")
        .agg(F.count("*").alias("facilities"), *agg_exprs)
    )
    return (
        state_totals_df.join(operators_df, "location_state", "left")
        .groupBy("grid_operator")
        .agg(
            F.count("location_state").alias("states"),
            F.sum("facilities").alias("facilities"),
            *agg_exprs,
        )
    )


def health_cost_by_state(
    health_metrics: DataFrame,
    readings: DataFrame,
    facilities: DataFrame,
    unit: str = MONEY_UNIT,
) -> DataFrame:
    """Allocate each national health cost to states in proportion to their 2023 datacenter energy consumption.

    The state totals are attached to each metric as a single array through a scalar subquery. The array
    has one entry per two-letter state code, so its size is bounded regardless of data volume.
    """
    base_year_readings_df = readings.filter(
        in_year_range(HEALTH_BASE_YEAR, HEALTH_BASE_YEAR) & (F.col(ENERGY_COL) > 0)
    )
    mwh_sum = F.sum("mwh").alias("mwh")
    facility_totals_df = base_year_readings_df.groupBy("datacenter_id").agg(
        F.sum(ENERGY_COL).alias("mwh")
    )
    state_totals_df = (
        join_facility_attributes(facility_totals_df, facilities, "location_state")
        .groupBy("location_state")
        .agg(mwh_sum)
    )
    national_df = state_totals_df.agg(
        F.struct(
            mwh_sum, F.collect_list(F.struct("location_state", "mwh")).alias("states")
        )
    )
    costs_df = (
        health_metrics.filter((F.col("unit") == unit) & F.col("metric").isNotNull())
        .groupBy("metric")
        .agg(
            mean("value_2023").alias("now"), mean("value_2030_projected").alias("later")
        )
    )
    share = safe_ratio(F.col("mwh"), F.col("nation.mwh"))
    return (
        costs_df.withColumn("nation", national_df.scalar())
        .select("*", F.inline("nation.states"))
        .select(
            "metric",
            F.col("location_state").alias("state"),
            share.alias("energy_share"),
            (share * F.col("now")).alias("millions_2023"),
            (share * F.col("later")).alias("millions_2030"),
        )
    )
