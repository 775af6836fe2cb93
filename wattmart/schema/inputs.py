"""Input schemas and source-to-target column mappings."""

from collections.abc import Iterable

from pyspark.sql.types import LongType, StructType, TimestampNTZType

from wattmart.schema import tables
from wattmart.schema.spec import Field, Table, integer, text

# Maps each column of the facility file to its target column in dim_datacenters.
FACILITY_COLUMN_MAPPING = {
    "name": "name",
    "company": "company",
    "city": "location_city",
    "state": "location_state",
    "latitude": "latitude",
    "longitude": "longitude",
    "capacity_mw": "capacity_mw",
    "opening_date": "opening_date",
    "is_ai_focused": "is_ai_focused",
    "renewable_pct": "renewable_energy_pct",
}

# Maps each loaded column of the price file to its target column in the price fact table.
PRICE_COLUMN_MAPPING = {
    "date": "date_id",
    "state": "region",
    "sectorname": "sector",
    "price_per_kwh": "price_per_kwh",
    "price_cents_per_kwh": "price_cents_per_kwh",
    "sales_mwh": "sales_mwh",
}
PRICE_FEED_COLUMNS = (
    *PRICE_COLUMN_MAPPING,
    "utility",
    "customers",
    "published_at",
    "batch_ref",
)

# ``kept_in`` is the table version in which the row was inserted.
UNMATCHED_PRICES = Table(
    "unmatched_prices",
    (*map(text, PRICE_COLUMN_MAPPING), Field("kept_in", LongType())),
    description="The cells of the price rows that found no calendar day, kept for a backfill",
)

# Header spellings for the price file columns whose names are not all lowercase.
PRICE_HEADER_ALIASES = {"sectorname": "sectorName"}

FEEDS = ("facility_feed", "price_feed")

READINGS = Table(
    "energy_readings",
    (*tables.CONSUMPTION.fields, Field("received_at", TimestampNTZType())),
    primary_key="consumption_id",
)

API_RESPONSES = Table(
    "api_responses",
    (
        Field("response_id", LongType()),
        Field("fetched_at", TimestampNTZType()),
        text("service"),
        text("request"),
        integer("status_code"),
        text("body"),
    ),
)

METRIC_TABLES = (tables.FOCUS_STATE_METRICS, tables.HEALTH_IMPACT)
IMPACT_METRICS = Table(
    "impact_metrics",
    (
        text("list_name"),
        *dict.fromkeys(field for table in METRIC_TABLES for field in table.fields),
    ),
)

# Validation rules for each input, expressed in its source column names.
INPUT_RULES = {
    "facility_feed": tables.FACILITIES.as_input(
        "facility_feed", FACILITY_COLUMN_MAPPING
    ),
    "price_feed": tables.PRICES.as_input("price_feed", PRICE_COLUMN_MAPPING),
    "energy_readings": READINGS,
    "energy_regions": tables.REGIONS,
    "state_subsidies": tables.STATE_SUBSIDIES,
    "subsidy_timeline": tables.SUBSIDY_TIMELINE,
    "dc_consumption_projections": tables.CONSUMPTION_PROJECTIONS,
    "price_projections": tables.PRICE_PROJECTIONS,
    "impact_metrics": IMPACT_METRICS,
}

SUPPLEMENTAL_INPUTS = (
    "state_subsidies",
    "subsidy_timeline",
    "dc_consumption_projections",
    "price_projections",
    "impact_metrics",
)


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return Table("cells", tuple(map(text, columns))).schema


def _schema_without_columns(table: Table, *excluded_columns: str) -> StructType:
    return StructType(
        [field for field in table.schema if field.name not in excluded_columns]
    )


# Schemas of the tables in a data directory.
EXTRACT_SCHEMAS = {
    "facility_feed": build_string_schema(FACILITY_COLUMN_MAPPING),
    "price_feed": build_string_schema(PRICE_FEED_COLUMNS),
    "energy_readings": READINGS.schema,
    "api_responses": API_RESPONSES.schema,
    "datacenters": tables.FACILITIES.schema,
    "electricity_prices": tables.PRICES.schema,
    "energy_regions": _schema_without_columns(tables.REGIONS, "region_id"),
    "state_subsidies": _schema_without_columns(
        tables.STATE_SUBSIDIES, "pct_change_2020_2024", "has_dc_in_dataset"
    ),
    "subsidy_timeline": _schema_without_columns(tables.SUBSIDY_TIMELINE, "id"),
    "dc_consumption_projections": tables.CONSUMPTION_PROJECTIONS.schema,
    "price_projections": _schema_without_columns(
        tables.PRICE_PROJECTIONS, "national_projected_increase_pct"
    ),
    "impact_metrics": IMPACT_METRICS.schema,
}
