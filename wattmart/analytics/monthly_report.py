"""Monthly energy consumption and price report, filterable by state and sector."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.analytics.consumption import ENERGY_COL, join_facility_attributes
from wattmart.analytics.prices import PRICE_CENTS_COL
from wattmart.functions.calendar import (
    FIRST_DAY,
    LAST_DAY,
    in_month_range,
    month_start_from_key,
)
from wattmart.functions.measures import mean, total_mwh
from wattmart.operators.rows import union_all

log = logging.getLogger(__name__)


def state_monthly_report(
    readings: DataFrame,
    facilities: DataFrame,
    prices: DataFrame,
    states: Sequence[str] | None = None,
    sector: str | None = None,
    first_month: str = f"{FIRST_DAY:%Y-%m}",
    last_month: str = f"{LAST_DAY:%Y-%m}",
) -> DataFrame:
    """Return one row per state and month that has a reading or a price. The month range is inclusive.

    Pass None to include all states or all sectors. The sector filter applies only to prices. A state
    or sector that matches no rows is most likely misspelled, so a warning is logged.
    """
    facilities_df = facilities.withColumnRenamed("location_state", "state")
    prices_df = prices.withColumnRenamed("region", "state")
    if states is not None:
        requested_states = [states] if isinstance(states, str) else list(states)
        facilities_df, prices_df = (
            df.filter(F.col("state").isin(requested_states))
            for df in (facilities_df, prices_df)
        )
        matched_states = (
            facilities_df.select("state")
            .union(prices_df.select("state"))
            .distinct()
            .collect()
        )
        if unknown_states := set(requested_states).difference(
            state for (state,) in matched_states
        ):
            log.warning(
                "no facility or price is in the states %s", sorted(unknown_states)
            )
    if sector is not None:
        prices_df = prices_df.filter(F.col("sector") == sector)
        if prices.filter(F.col("sector") == sector).isEmpty():
            log.warning("no price is for the sector %s", sector)

    in_period = in_month_range(first_month, last_month)
    month = month_start_from_key().alias("month_start")
    grouped_readings = readings.filter(in_period).groupBy("datacenter_id", month)
    totals_df = grouped_readings.agg(
        F.count("*").alias("readings"), F.sum(ENERGY_COL).alias("energy")
    )
    return (
        union_all(
            [
                join_facility_attributes(totals_df, facilities_df, "state"),
                prices_df.filter(in_period).select("state", month, PRICE_CENTS_COL),
            ]
        )
        .groupBy("state", "month_start")
        .agg(
            F.zeroifnull(F.sum("readings")).alias("readings"),
            F.count_if(F.col("readings").isNull()).alias("price_rows"),
            total_mwh("energy").alias("energy_mwh"),
            mean(PRICE_CENTS_COL).alias("mean_price_cents"),
        )
    )
