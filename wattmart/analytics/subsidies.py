"""State datacenter subsidies: amounts, growth and return on investment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.measures import MW_TOTAL_TYPE, mean, percent_change, safe_ratio
from wattmart.operators import series
from wattmart.operators.rows import union_all
from wattmart.schema.tables import DATES


def period_growth(
    df: DataFrame, old_col: str, new_col: str, digits: int = 0
) -> DataFrame:
    """Add ``pct_change`` from ``old_col`` to ``new_col``, as an integer unless ``digits`` is nonzero."""
    pct_change = percent_change(F.col(old_col), F.col(new_col), digits)
    return df.withColumn(
        "pct_change", pct_change if digits else pct_change.cast("long")
    )


def net_subsidy_return(subsidies: DataFrame) -> DataFrame:
    """Compute the net return per subsidy dollar and the resulting annual net return in millions."""
    net_return = F.col("roi_per_dollar") - 1
    return subsidies.select(
        "state",
        "roi_per_dollar",
        net_return.alias("net_return"),
        (net_return * F.col("annual_subsidy_millions")).alias("net_millions"),
    )


def facility_presence(subsidies: DataFrame, facilities: DataFrame) -> DataFrame:
    """Set ``has_dc_in_dataset`` to whether the warehouse has a facility in the subsidy row's state."""
    facility_states_df = facilities.select(
        F.col("location_state").alias("host")
    ).distinct()
    joined_df = subsidies.join(
        facility_states_df, F.col("state") == F.col("host"), "left"
    )
    return joined_df.withColumn("has_dc_in_dataset", F.col("host").isNotNull()).drop(
        "host"
    )


def yearly_subsidies(timeline: DataFrame) -> DataFrame:
    """Return one subsidy amount per state and year, averaged across sources."""
    non_null_df = timeline.dropna(subset=["state", "year", "subsidy_millions"])
    return non_null_df.groupBy("state", "year").agg(
        mean("subsidy_millions").alias("subsidy_millions")
    )


def interpolate_timeline(timeline: DataFrame) -> DataFrame:
    """Interpolate each state's subsidy for missing years between its first and last reported year.

    Years outside the date dimension's allowed range are treated as typos and dropped before interpolation.
    """
    year_field = DATES.field("year")
    yearly_df = yearly_subsidies(
        timeline.filter(F.col("year").between(year_field.minimum, year_field.maximum))
    )
    return series.interpolate(yearly_df, ["state"], "year", "subsidy_millions")


def subsidy_timeline_growth(timeline: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute each state's yearly subsidy with its growth, running total and amount per megawatt of open capacity."""
    subsidies_df = timeline.select("state", "year", "subsidy_millions")
    openings_df = facilities.select(
        F.col("location_state").alias("state"),
        F.year("opening_date").alias("year"),
        "capacity_mw",
    )
    yearly_df = (
        union_all([subsidies_df, openings_df])
        .dropna(subset=["state", "year"])
        .groupBy("state", "year")
        .agg(
            mean("subsidy_millions").alias("subsidy_millions"),
            F.sum("capacity_mw").alias("added_mw"),
        )
    )
    state_window = Window.partitionBy("state").orderBy("year")
    amount = F.col("subsidy_millions")
    prior_year_amount = F.when(
        F.lag("year").over(state_window) + 1 == F.col("year"),
        F.lag(amount).over(state_window),
    )
    growth_df = yearly_df.select(
        "state",
        "year",
        amount,
        safe_ratio(amount, prior_year_amount).alias("growth_ratio"),
        F.sum(amount).over(state_window).alias("cumulative_millions"),
        F.coalesce(F.sum("added_mw").over(state_window), F.lit(0))
        .cast(MW_TOTAL_TYPE)
        .alias("open_mw"),
    )
    return growth_df.filter(amount.isNotNull()).withColumn(
        "millions_per_mw", safe_ratio(amount, F.col("open_mw"))
    )
