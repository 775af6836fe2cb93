"""The star schema: three dimension tables, two fact tables and six supplemental tables."""

from pyspark.sql.types import BooleanType, DateType, LongType, TimestampNTZType

from wattmart.functions.calendar import calendar_date_or_null
from wattmart.schema.sections import partition_by_month
from wattmart.schema.spec import (
    LOAD_TIME,
    Field,
    ForeignKey,
    Table,
    decimal,
    integer,
    text,
)

_DATA_TYPE = text("data_type", 20, allowed=("actual", "projection"))
_SOURCE = text("source", 255)

DATES = Table(
    "dim_date",
    (
        integer("date_id", required=True),
        Field("full_date", DateType(), required=True),
        integer("year", required=True, minimum=2000, maximum=2100),
        integer("quarter", required=True, minimum=1, maximum=4),
        integer("month", required=True, minimum=1, maximum=12),
        text("month_name", 20),
        integer("week", minimum=1, maximum=53),
        integer("day_of_week", minimum=1, maximum=7),
        Field("is_weekend", BooleanType(), default=False),
    ),
    primary_key="date_id",
    unique=("full_date",),
    description="One row per calendar day, with its year, quarter, month, ISO week and weekday",
    sorted_by=("date_id",),
)

FACILITIES = Table(
    "dim_datacenters",
    (
        Field("datacenter_id", LongType(), required=True),
        text("name", 255, required=True),
        text("company", 100, required=True),
        text("location_city", 100),
        text("location_state", 2, padded=True, required=True),
        decimal("latitude", 10, 8, minimum=24, maximum=71),
        decimal("longitude", 11, 8, minimum=-180, maximum=-66),
        decimal("capacity_mw", 10, 2, minimum=0),
        Field("is_ai_focused", BooleanType(), default=False),
        Field("opening_date", DateType()),
        decimal("renewable_energy_pct", 5, 2, minimum=0, maximum=100),
        Field("last_updated", TimestampNTZType(), default=LOAD_TIME),
    ),
    primary_key="datacenter_id",
    serial=True,
    description="One row per loaded facility: its owner, site, rated capacity and opening day",
    sorted_by=("location_state", "company"),
)

# Columns that identify a facility. Repeated loads may store the same facility under several surrogate keys.
FACILITY_NATURAL_KEY = ("name", "company", "location_state")

REGIONS = Table(
    "dim_energy_regions",
    (
        Field("region_id", LongType(), required=True),
        text("region_name", 100, required=True),
        text("region_type", 20, allowed=("state", "iso_rto")),
        text("grid_operator", 100),
        text("description"),
    ),
    primary_key="region_id",
    serial=True,
    unique=("region_name",),
)

PRICES = Table(
    "fact_electricity_prices",
    (
        Field("price_id", LongType(), required=True),
        text("region", 100, required=True),
        integer("date_id", required=True),
        decimal("price_per_kwh", 10, 4, minimum=0),
        decimal("price_cents_per_kwh", 10, 4, minimum=0),
        decimal("sales_mwh", 15, 2),
        text("price_type", 50, default="average"),
        text("sector", 50),
    ),
    primary_key="price_id",
    serial=True,
    foreign_keys=(ForeignKey("date_id", DATES),),
    description="Retail prices and sales as each seller filed them, by region, day and sector",
    filed_by=lambda: partition_by_month(calendar_date_or_null()),
    sorted_by=("region", "date_id"),
)

# The reporting grain for prices. It is not a unique key, because each seller has its own row.
PRICE_GRAIN = ("region", "date_id", "sector")

CONSUMPTION = Table(
    "fact_energy_consumption",
    (
        Field("consumption_id", LongType(), required=True),
        Field("datacenter_id", LongType(), required=True),
        integer("date_id", required=True),
        decimal("energy_consumed_mwh", 15, 2, minimum=0),
        decimal("renewable_energy_mwh", 15, 2, minimum=0),
        decimal("pue_ratio", 4, 2, minimum=1),
        text("source", 100),
    ),
    primary_key="consumption_id",
    serial=True,
    foreign_keys=(
        ForeignKey("datacenter_id", FACILITIES),
        ForeignKey("date_id", DATES),
    ),
    filed_by=lambda: partition_by_month(calendar_date_or_null()),
    sorted_by=("datacenter_id", "date_id"),
)

STATE_SUBSIDIES = Table(
    "state_subsidies",
    (
        text("state", 2, padded=True, required=True),
        text("state_name", 50, required=True),
        decimal("annual_subsidy_millions", 10, 2),
        integer("year_reported"),
        decimal("subsidy_2020_millions", 10, 2),
        decimal("subsidy_2024_millions", 10, 2),
        decimal("pct_change_2020_2024", 10, 2),
        decimal("roi_per_dollar", 5, 2),
        Field("has_dc_in_dataset", BooleanType(), default=False),
        _SOURCE,
    ),
    primary_key="state",
    description="Yearly tax breaks that each state grants to datacenters, in millions of dollars",
)

SUBSIDY_TIMELINE = Table(
    "subsidy_timeline",
    (
        Field("id", LongType(), required=True),
        text("state", 2, padded=True, required=True),
        integer("year", required=True),
        decimal("subsidy_millions", 10, 2, required=True),
        _SOURCE,
    ),
    primary_key="id",
    serial=True,
    description="Subsidies by state and year; several sources may report the same year",
    sorted_by=("state", "year"),
)

CONSUMPTION_PROJECTIONS = Table(
    "dc_consumption_projections",
    (
        integer("year", required=True),
        decimal("us_dc_consumption_twh", 10, 2),
        decimal("us_dc_pct_of_total", 5, 2),
        decimal("global_dc_consumption_twh", 10, 2),
        _DATA_TYPE,
        _SOURCE,
    ),
    primary_key="year",
    description="Published national and global datacenter consumption per year, actual or projected",
)

FOCUS_STATE_METRICS = Table(
    "virginia_metrics",
    (
        text("metric", 100, required=True),
        decimal("value", 15, 2),
        text("unit", 50),
        integer("year"),
        _SOURCE,
        text("notes"),
    ),
    primary_key="metric",
    description="Headline figures for the focus state; units differ, so values never add up",
)

PRICE_PROJECTIONS = Table(
    "price_projections",
    (
        integer("year", required=True),
        decimal("national_avg_price_cents", 10, 2),
        decimal("national_projected_increase_pct", 10, 2),
        decimal("virginia_projected_increase_pct", 10, 2),
        _DATA_TYPE,
        _SOURCE,
    ),
    primary_key="year",
    description="Published national electricity prices per year, actual or projected",
)

HEALTH_IMPACT = Table(
    "public_health_impact",
    (
        text("metric", 100, required=True),
        decimal("value_2023", 15, 2),
        decimal("value_2030_projected", 15, 2),
        text("unit", 50),
        _SOURCE,
        text("notes"),
    ),
    primary_key="metric",
    description="National health burden of datacenters in 2023 and as projected for 2030",
)

SUPPLEMENTAL_TABLES = (
    STATE_SUBSIDIES,
    SUBSIDY_TIMELINE,
    CONSUMPTION_PROJECTIONS,
    FOCUS_STATE_METRICS,
    PRICE_PROJECTIONS,
    HEALTH_IMPACT,
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = {
    table.name: table
    for table in (DATES, FACILITIES, REGIONS, PRICES, CONSUMPTION, *SUPPLEMENTAL_TABLES)
}

# Tables from earlier schema versions, which a rebuild drops and does not recreate.
OBSOLETE_TABLES = ("fact_grid_impact", "fact_ai_metrics")
