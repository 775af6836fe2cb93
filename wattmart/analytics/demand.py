"""Electricity demand projections by state, with and without planned datacenters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.analytics.consumption import ENERGY_COL, join_facility_attributes
from wattmart.functions.calendar import in_year_range
from wattmart.functions.measures import safe_ratio, total_mwh


def demand_outlook(
    prices: DataFrame,
    facilities: DataFrame,
    readings: DataFrame,
    base_year: int = 2024,
    last_year: int = 2040,
    growth: float = 0.15,
) -> DataFrame:
    """Project yearly demand after ``base_year`` for each state with rated capacity and base-year sales.

    Baseline demand, which excludes new datacenters, grows linearly by a total fraction of ``growth`` through
    ``last_year``. From its opening date, each facility that opens after the base year adds load at the
    base-year daily energy per megawatt for its type: AI-focused, other or unknown. Types with no readings
    add no load.
    """
    if last_year <= base_year:
        raise ValueError("the last year must come after the base year")
    rated_facilities = facilities.filter(F.col("capacity_mw") > 0)
    year = F.col("year")
    sales_by_state = prices.filter(in_year_range(base_year, base_year)).groupBy(
        F.col("region").alias("state")
    )
    base_year_sales = sales_by_state.agg(
        total_mwh("sales_mwh").alias("base_mwh")
    ).filter(F.col("base_mwh") > 0)

    # Safe to broadcast: there is one row per facility type, so at most three.
    energy_per_mw = F.broadcast(
        _daily_energy_per_mw(rated_facilities, readings, base_year)
    )
    new_demand = (
        _new_megawatt_days(rated_facilities, base_year, last_year)
        .join(energy_per_mw, F.col("is_ai_focused").eqNullSafe(F.col("kind")), "left")
        .groupBy("state", year)
        .agg(
            F.zeroifnull(F.sum(F.col("mw_days") * F.col("mwh_per_mw_day"))).alias(
                "new_mwh"
            )
        )
    )
    base_mwh = F.col("base_mwh").cast("double")
    baseline_mwh = base_mwh * (
        1 + growth * (year - base_year) / (last_year - base_year)
    )
    projected_mwh = baseline_mwh + F.col("new_mwh")
    return new_demand.join(base_year_sales, "state").select(
        "state",
        year,
        "base_mwh",
        baseline_mwh.alias("without_mwh"),
        "new_mwh",
        projected_mwh.alias("with_mwh"),
        (projected_mwh / base_mwh).alias("growth_ratio"),
    )


def _daily_energy_per_mw(
    facilities: DataFrame, readings: DataFrame, year: int
) -> DataFrame:
    """Compute energy per megawatt-day by facility type, counting each facility's distinct metered days."""
    readings_by_facility = readings.filter(
        in_year_range(year, year) & (F.col(ENERGY_COL) > 0)
    ).groupBy("datacenter_id")
    totals = readings_by_facility.agg(
        F.sum(ENERGY_COL).alias("energy"), F.count_distinct("date_id").alias("days")
    )
    return (
        join_facility_attributes(
            totals, facilities, "capacity_mw", F.col("is_ai_focused").alias("kind")
        )
        .groupBy("kind")
        .agg(
            safe_ratio(
                F.sum("energy"), F.sum(F.col("capacity_mw") * F.col("days"))
            ).alias("mwh_per_mw_day")
        )
    )


def _new_megawatt_days(
    facilities: DataFrame, base_year: int, last_year: int
) -> DataFrame:
    """Sum new capacity times days open by state, facility type and year; null if no new facility is open."""
    opening, year = F.col("opening"), F.col("year")
    new_opening_date = F.when(
        F.year("opening_date") > base_year, F.col("opening_date")
    ).alias("opening")
    year_start, next_year_start = (
        F.make_date(y, F.lit(1), F.lit(1)) for y in (year, year + 1)
    )
    days_open = F.when(
        opening < next_year_start,
        F.datediff(next_year_start, F.greatest(opening, year_start)),
    )
    return (
        facilities.groupBy(
            F.col("location_state").alias("state"), "is_ai_focused", new_opening_date
        )
        .agg(F.sum("capacity_mw").alias("mw"))
        .withColumn(
            "year", F.explode(F.sequence(F.lit(base_year + 1), F.lit(last_year)))
        )
        .groupBy("state", "is_ai_focused", year)
        .agg(F.sum(F.col("mw") * days_open).alias("mw_days"))
    )
