"""Energy consumption by company, state and facility type.

Readings can be heavily skewed toward one campus, and the facility dimension grows with the data.
Readings are therefore always pre-aggregated by facility and period before joining to the dimension:
partial aggregation removes the hot-key skew, and the join does not need a broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.calendar import (
    date_from_key,
    is_weekend,
    month_start_from_key,
    in_calendar_range,
    year_from_key,
)
from wattmart.functions.measures import mean, safe_ratio, total_mwh
from wattmart.operators.series import as_of_join

ENERGY_COL = "energy_consumed_mwh"
RENEWABLE_ENERGY_COL = "renewable_energy_mwh"
KWH_PER_MWH = 1000


def join_facility_attributes(
    totals: DataFrame, facilities: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Inner join facility attributes to per-facility totals, dropping rows with no matching facility."""
    return totals.join(facilities.select("datacenter_id", *attributes), "datacenter_id")


def join_energy_totals(facilities: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join each facility's ``readings`` count and total ``energy_mwh``, both null if it has no readings."""
    totals = readings.groupBy("datacenter_id").agg(
        F.count("*").alias("readings"), total_mwh(ENERGY_COL).alias("energy_mwh")
    )
    return facilities.join(totals, "datacenter_id", "left")


def consumption_trend(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute quarterly energy, renewable share and mean power usage effectiveness (PUE) by company and by state."""
    has_both_measures = (
        F.col(ENERGY_COL).isNotNull() & F.col(RENEWABLE_ENERGY_COL).isNotNull()
    )
    quarterly = (
        readings.filter(in_calendar_range())
        .groupBy(
            "datacenter_id",
            year_from_key().alias("year"),
            F.quarter(date_from_key()).alias("quarter"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum(ENERGY_COL).alias("energy"),
            F.sum(F.when(has_both_measures, F.col(ENERGY_COL))).alias("comparable"),
            F.sum(F.when(has_both_measures, F.col(RENEWABLE_ENERGY_COL))).alias(
                "renewable"
            ),
            F.sum("pue_ratio").alias("pue_sum"),
            F.count("pue_ratio").alias("pue_count"),
        )
    )
    group_map = F.create_map(
        F.lit("company"), "company", F.lit("state"), "location_state"
    )
    return (
        join_facility_attributes(quarterly, facilities, "company", "location_state")
        .select("*", F.explode(group_map).alias("group_kind", "group_name"))
        .groupBy("group_kind", "group_name", "year", "quarter")
        .agg(
            F.sum("readings").alias("readings"),
            total_mwh("energy").alias("energy_mwh"),
            safe_ratio(F.sum("renewable"), F.sum("comparable")).alias(
                "renewable_share"
            ),
            safe_ratio(F.sum("pue_sum"), F.sum("pue_count")).alias("mean_pue"),
        )
    )


def consumption_cube(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute totals and exact facility counts for all eight grouping sets of state, company and year.

    A facility has one state and company but spans many years. Counting it only in its first year gives
    the distinct count across years without carrying facility IDs through the cube.
    """
    yearly = (
        readings.filter(in_calendar_range())
        .groupBy("datacenter_id", year_from_key().alias("year"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(ENERGY_COL).alias("energy"),
            F.sum(RENEWABLE_ENERGY_COL).alias("renewable"),
        )
        .withColumn(
            "is_first_year",
            F.col("year") == F.min("year").over(Window.partitionBy("datacenter_id")),
        )
    )
    return (
        join_facility_attributes(yearly, facilities, "location_state", "company")
        .cube("location_state", "company", "year")
        .agg(
            F.sum("readings").alias("readings"),
            F.when(F.grouping("year") == 1, F.count_if("is_first_year"))
            .otherwise(F.count("*"))
            .alias("facilities"),
            total_mwh("energy").alias("energy_mwh"),
            total_mwh("renewable").alias("renewable_mwh"),
        )
    )


def top_consumers(
    readings: DataFrame, facilities: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top ``places`` facilities by energy per state and year, with their share of the state total.

    The total uses a separate aggregation instead of a window, so each task shuffles only its local
    top N rows for ranking.
    """
    yearly = (
        readings.filter(in_calendar_range() & (F.col(ENERGY_COL) > 0))
        .groupBy("datacenter_id", year_from_key().alias("year"))
        .agg(total_mwh(ENERGY_COL).alias("energy_mwh"))
    )
    enriched = join_facility_attributes(yearly, facilities, "location_state", "company")
    group_keys = ["location_state", "year"]
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("energy_mwh"), "datacenter_id")
    )
    top_n = enriched.withColumn("place", rank).filter(F.col("place") <= places)
    state_totals = enriched.groupBy(*group_keys).agg(
        F.sum("energy_mwh").alias("state_mwh")
    )
    share = safe_ratio(F.col("energy_mwh"), F.col("state_mwh")).alias("state_share")
    return top_n.join(state_totals, group_keys).select(
        *group_keys, "place", "datacenter_id", "company", "energy_mwh", share
    )


def ai_efficiency_comparison(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compare yearly energy, computing energy and PUE between AI-focused and other facilities.

    PUE has four digits of precision, so the exact median is computed from a histogram of under 10,000 values.
    """
    totals_by_pue = (
        readings.filter(
            in_calendar_range() & (F.col(ENERGY_COL) > 0) & (F.col("pue_ratio") >= 1)
        )
        .groupBy("datacenter_id", year_from_key().alias("year"), "pue_ratio")
        .agg(F.count("*").alias("readings"), F.sum(ENERGY_COL).alias("energy"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("datacenter_id", "year").orderBy("pue_ratio")
            ),
        )
    )
    histogram = (
        join_facility_attributes(totals_by_pue, facilities, "is_ai_focused")
        .groupBy(
            "year", "is_ai_focused", F.col("pue_ratio").cast("double").alias("pue")
        )
        .agg(
            F.count_if(F.col("rank") == 1).alias("facilities"),
            F.sum("readings").alias("readings"),
            F.sum("energy").alias("energy"),
        )
    )
    computing_mwh = F.sum(F.col("energy") / F.col("pue"))
    return histogram.groupBy("year", "is_ai_focused").agg(
        F.sum("facilities").alias("facilities"),
        total_mwh("energy").alias("energy_mwh"),
        computing_mwh.alias("computing_mwh"),
        safe_ratio(F.sum("energy"), computing_mwh).alias("weighted_pue"),
        F.percentile("pue", 0.5, F.col("readings")).alias("median_pue"),
    )


def renewable_claim_gap(
    facilities: DataFrame, readings: DataFrame, tolerance_points: int = 10
) -> DataFrame:
    """Compare each facility's declared renewable percentage with its metered percentage."""
    measured = (
        readings.filter((F.col(ENERGY_COL) > 0) & (F.col(RENEWABLE_ENERGY_COL) >= 0))
        .groupBy("datacenter_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum(ENERGY_COL).alias("energy"),
            (F.sum(RENEWABLE_ENERGY_COL) * 100).alias("points"),
        )
    )
    energy = F.col("energy")
    declared_pct = F.col("renewable_energy_pct")
    # Scale the gap by energy instead of dividing, since rounding could misclassify a gap exactly at the tolerance.
    scaled_gap = declared_pct * energy - F.col("points")
    verdict = (
        F.when(scaled_gap.isNull(), "unknown")
        .when(scaled_gap > energy * tolerance_points, "overstated")
        .when(scaled_gap < energy * -tolerance_points, "understated")
        .otherwise("consistent")
    )
    return facilities.join(measured, "datacenter_id", "left").select(
        "datacenter_id",
        declared_pct.alias("declared_pct"),
        F.zeroifnull("readings").alias("readings"),
        safe_ratio(F.col("points"), energy).alias("measured_pct"),
        verdict.alias("verdict"),
    )


def state_peak_days(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the peak demand day and the mean weekday and weekend demand for each state and year."""
    state_daily = (
        join_facility_attributes(daily_totals(readings), facilities, "location_state")
        .groupBy("location_state", "date_id")
        .agg(total_mwh("energy_mwh").alias("energy"), F.count("*").alias("facilities"))
    )
    energy = F.col("energy")
    weekend = is_weekend(date_from_key())
    peak = F.max(F.struct(energy, (-F.col("date_id")).alias("earliness"), "facilities"))
    return state_daily.groupBy("location_state", year_from_key().alias("year")).agg(
        F.count("*").cast("int").alias("days"),
        date_from_key(-peak["earliness"]).alias("peak_date"),
        peak["energy"].alias("peak_mwh"),
        peak["facilities"].alias("peak_facilities"),
        mean(F.when(~weekend, energy)).alias("weekday_mean_mwh"),
        mean(F.when(weekend, energy)).alias("weekend_mean_mwh"),
    )


def facility_energy_cost(
    readings: DataFrame,
    facilities: DataFrame,
    prices: DataFrame,
    sector: str = "commercial",
) -> DataFrame:
    """Compute each facility's monthly energy cost, using its state's latest price as of each day."""
    tariffs = (
        prices.filter(
            in_calendar_range()
            & (F.col("sector") == sector)
            & F.col("price_per_kwh").isNotNull()
        )
        .groupBy(F.col("region").alias("location_state"), "date_id")
        .agg(mean("price_per_kwh").alias("usd_per_kwh"))
    )
    daily_energy = join_facility_attributes(
        daily_totals(readings), facilities, "location_state"
    )
    tariff = F.col("usd_per_kwh")
    return (
        as_of_join(daily_energy, tariffs, ["location_state"], "usd_per_kwh")
        .groupBy("datacenter_id", month_start_from_key().alias("month_start"))
        .agg(
            total_mwh("energy_mwh").alias("energy_mwh"),
            F.sum(F.when(tariff.isNull(), F.col("readings")).otherwise(0)).alias(
                "unpriced_readings"
            ),
            F.sum(F.col("energy_mwh").cast("double") * KWH_PER_MWH * tariff).alias(
                "cost_usd"
            ),
        )
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings with non-null energy into ``energy_mwh`` and ``readings`` per facility and day.

    The result has at most one row per facility and calendar day, regardless of the number of meters.
    """
    valid_readings = readings.filter(
        F.col("datacenter_id").isNotNull()
        & in_calendar_range()
        & F.col(ENERGY_COL).isNotNull()
    )
    return valid_readings.groupBy("datacenter_id", "date_id").agg(
        total_mwh(ENERGY_COL).alias("energy_mwh"), F.count("*").alias("readings")
    )
