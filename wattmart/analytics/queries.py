"""Dashboard queries, each computed from the tables in a data directory.

``options`` are forwarded to the underlying analytics function to override years, limits and other defaults.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.analytics import (
    bills,
    consumption,
    daily_series,
    demand,
    estimates,
    facilities,
    geography,
    monthly_report,
    outlook,
    prices,
    states,
    subsidies,
)
from wattmart.operators.dates import build_date_dimension
from wattmart.plans import feeds
from wattmart.schema.tables import HEALTH_IMPACT, PRICES
from wattmart.sources.extracts import read_table, read_tables
from wattmart.sources.warehouse import create_temp_warehouse


def series_slice(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("sales_mwh",),
    regions: Sequence[str] = ("QA", "XB", "ZD"),
    first_month: str = "2024-01",
    last_month: str = "2024-01",
) -> DataFrame:
    """Select measures for the given regions and months. Defaults to sales for three states in January 2024."""
    prices_df = read_table(spark, data_dir, "electricity_prices")
    return prices.series_slice(prices_df, measures, regions, first_month, last_month)


def state_monthly_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report monthly energy and prices by state, optionally filtered by ``states``, ``sector`` and month range."""
    tables = read_tables(
        spark, data_dir, "energy_readings", "datacenters", "electricity_prices"
    )
    return monthly_report.state_monthly_report(*tables, **options)


def household_bill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's mean monthly household bill from the price feed, with a year-over-year comparison."""
    feed_df = read_table(spark, data_dir, "price_feed")
    validated_df = feeds.validate_prices(
        feed_df, build_date_dimension(spark), carry=bills.FILING_COLUMNS
    )
    return bills.household_bills(
        feeds.select_accepted_rows(validated_df, PRICES, bills.FILING_COLUMNS)
    )


def demand_outlook(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Project each state's yearly demand to 2040, with and without the datacenters that open after 2024."""
    tables = read_tables(
        spark, data_dir, "electricity_prices", "datacenters", "energy_readings"
    )
    return demand.demand_outlook(*tables, **options)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly prices at the national, region and region-sector levels."""
    return prices.price_trend(read_table(spark, data_dir, "electricity_prices"))


def price_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly prices with year-over-year, rolling and year-to-date metrics."""
    return prices.price_time_intelligence(
        read_table(spark, data_dir, "electricity_prices")
    )


def sector_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residential, commercial and industrial prices per region and year."""
    return prices.sector_price_matrix(read_table(spark, data_dir, "electricity_prices"))


def price_growth_ranking(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank regions by price growth from 2020 to 2024, with the capacity added over that period."""
    return prices.price_growth_ranking(
        *read_tables(spark, data_dir, "electricity_prices", "datacenters"), **options
    )


def price_change_around_opening(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compare residential prices in the year before and the year after each facility opened."""
    tables = read_tables(spark, data_dir, "datacenters", "electricity_prices")
    return prices.price_change_around_opening(*tables, **options)


def consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly energy, renewable share and efficiency per company and per state."""
    return consumption.consumption_trend(
        *read_tables(spark, data_dir, "energy_readings", "datacenters")
    )


def consumption_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and facility counts for every combination of state, company and year."""
    return consumption.consumption_cube(
        *read_tables(spark, data_dir, "energy_readings", "datacenters")
    )


def top_consumers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top five consumers per state and year."""
    return consumption.top_consumers(
        *read_tables(spark, data_dir, "energy_readings", "datacenters"), **options
    )


def ai_efficiency_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly energy and efficiency between AI-focused and other facilities."""
    return consumption.ai_efficiency_comparison(
        *read_tables(spark, data_dir, "energy_readings", "datacenters")
    )


def renewable_claim_gap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare each facility's declared and metered renewable percentages."""
    return consumption.renewable_claim_gap(
        *read_tables(spark, data_dir, "datacenters", "energy_readings"), **options
    )


def state_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's yearly peak day and its typical weekday and weekend demand."""
    return consumption.state_peak_days(
        *read_tables(spark, data_dir, "energy_readings", "datacenters")
    )


def facility_energy_cost(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each facility's monthly energy cost at its state's commercial price."""
    tables = read_tables(
        spark, data_dir, "energy_readings", "datacenters", "electricity_prices"
    )
    return consumption.facility_energy_cost(*tables, **options)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a facility reported no energy."""
    return daily_series.reading_gaps(read_table(spark, data_dir, "energy_readings"))


def daily_energy_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's daily energy, with missing days interpolated."""
    return daily_series.daily_energy_fill(
        read_table(spark, data_dir, "energy_readings")
    )


def consumption_spikes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect days when a facility's consumption is far above or below its median for the previous four weeks."""
    return daily_series.consumption_spikes(
        read_table(spark, data_dir, "energy_readings"), **options
    )


def consumption_change_points(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find the day of the largest level shift in each facility's consumption."""
    return daily_series.consumption_change_points(
        read_table(spark, data_dir, "energy_readings"), **options
    )


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's percent change in subsidies from 2020 to 2024."""
    amount_cols = ("subsidy_2020_millions", "subsidy_2024_millions")
    return subsidies.period_growth(
        read_table(spark, data_dir, "state_subsidies").select("state", *amount_cols),
        *amount_cols
    )


def net_subsidy_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's net return on its subsidies."""
    return subsidies.net_subsidy_return(read_table(spark, data_dir, "state_subsidies"))


def facility_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each state that grants subsidies has a facility."""
    subsidies_df, facilities_df = read_tables(
        spark, data_dir, "state_subsidies", "datacenters"
    )
    return subsidies.facility_presence(
        subsidies_df.select("state", "state_name"), facilities_df
    )


def interpolate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's subsidy timeline, with missing years interpolated."""
    return subsidies.interpolate_timeline(
        read_table(spark, data_dir, "subsidy_timeline")
    )


def subsidy_timeline_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly subsidies with their growth, running total and amount per megawatt of open capacity."""
    return subsidies.subsidy_timeline_growth(
        *read_tables(spark, data_dir, "subsidy_timeline", "datacenters")
    )


def base_year_increase(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Express projected national prices as a percent increase over 2024."""
    projections_df = read_table(spark, data_dir, "price_projections")
    return outlook.base_year_increase(
        projections_df.select("year", "data_type", "national_avg_price_cents"),
        **options
    )


def outlook_versus_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published projections with measured consumption and prices by year."""
    table_names = (
        "dc_consumption_projections",
        "price_projections",
        "energy_readings",
        "electricity_prices",
    )
    return outlook.outlook_versus_measured(*read_tables(spark, data_dir, *table_names))


def state_scorecard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize each state's facilities, energy, price and subsidy."""
    table_names = (
        "datacenters",
        "energy_readings",
        "electricity_prices",
        "state_subsidies",
    )
    return states.state_scorecard(
        *read_tables(spark, data_dir, *table_names), **options
    )


def datacenter_grid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the datacenter share of each state's yearly electricity sales."""
    tables = read_tables(
        spark, data_dir, "energy_readings", "datacenters", "electricity_prices"
    )
    return states.datacenter_grid_share(*tables)


def grid_operator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facilities and energy by grid operator."""
    tables = read_tables(
        spark, data_dir, "energy_regions", "datacenters", "energy_readings"
    )
    return states.grid_operator_summary(*tables)


def health_cost_by_state(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Allocate national health costs to states in proportion to datacenter energy consumption."""
    health_metrics_df = read_table(spark, data_dir, "impact_metrics").filter(
        F.col("list_name") == HEALTH_IMPACT.name
    )
    tables = read_tables(spark, data_dir, "energy_readings", "datacenters")
    return states.health_cost_by_state(health_metrics_df, *tables, **options)


def capacity_buildout(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute newly opened and cumulative capacity per state and year."""
    return facilities.capacity_buildout(
        read_table(spark, data_dir, "datacenters"), **options
    )


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's capacity history with validity periods."""
    return facilities.facility_history(read_table(spark, data_dir, "datacenters"))


def facility_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate facility records (reloads and spelling variants) to their master record."""
    return facilities.resolve_entities(read_table(spark, data_dir, "datacenters"))


def facility_map_grid(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate facilities and energy into 1-degree and 0.1-degree grid cells."""
    return geography.facility_map_grid(
        *read_tables(spark, data_dir, "datacenters", "energy_readings"), **options
    )


def nearest_competitor(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each facility's competitors within 10 km and identify the nearest one."""
    return geography.nearest_competitor(
        read_table(spark, data_dir, "datacenters"), **options
    )


def campus_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster facilities into campuses, the connected components of sites at most 1 km apart."""
    return geography.campus_clusters(
        read_table(spark, data_dir, "datacenters"), **options
    )


def approx_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate each period's reporting facility count from the sketches alone."""
    sketch_table = (
        create_temp_warehouse(spark).table(estimates.MONTHLY_SKETCHES).create()
    )
    sketch_table.append(
        estimates.monthly_facility_sketches(
            read_table(spark, data_dir, "energy_readings")
        )
    )
    return estimates.estimate_reporting_facilities(sketch_table.read())


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per sector and year."""
    return estimates.price_percentiles(
        read_table(spark, data_dir, "electricity_prices")
    )


def stratified_reading_sample(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Draw a weighted sample of 200 readings from each state."""
    tables = read_tables(spark, data_dir, "energy_readings", "datacenters")
    return estimates.stratified_reading_sample(*tables, **options)
