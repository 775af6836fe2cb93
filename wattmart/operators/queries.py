"""Individual load steps, each run against the tables in a data directory so its output can be inspected."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.calendar import calendar_date_or_null
from wattmart.operators import conform, dates, keys
from wattmart.operators.integrity import BROKEN_RULES_COL, is_valid
from wattmart.operators.rows import union_all
from wattmart.schema.inputs import FACILITY_COLUMN_MAPPING, PRICE_FEED_COLUMNS
from wattmart.schema.tables import CONSUMPTION, DATES, FACILITIES, PRICES
from wattmart.sources.extracts import read_table, read_tables

# Load timestamp for dry runs, fixed so that results are comparable across runs.
FIXED_LOAD_TIME = datetime(2026, 3, 1)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility feed with its columns renamed to match the dimension table."""
    return conform.rename_columns(
        read_table(spark, data_dir, "facility_feed"), FACILITY_COLUMN_MAPPING
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each price row, with a ``malformed`` flag."""
    raw_df = read_table(spark, data_dir, "price_feed").select("date")
    parsed_df = conform.parse_dates(
        conform.missing_to_null(conform.preserve_source_row(raw_df)), ["date"]
    )
    return parsed_df.select(
        F.col(conform.SOURCE_ROW_COL)["date"].alias("raw_text"),
        "date",
        (~is_valid()).alias("malformed"),
    )


def normalize_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized AI flag of each facility row."""
    feed_df = read_table(spark, data_dir, "facility_feed")
    flags_df = feed_df.select(
        "name", F.col("is_ai_focused").alias("raw_text"), "is_ai_focused"
    )
    return conform.normalize_boolean(flags_df, "is_ai_focused")


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility feed with the same load timestamp on every row."""
    return conform.add_audit_timestamp(
        read_table(spark, data_dir, "facility_feed"), FIXED_LOAD_TIME
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the earliest to the latest calendar date in the two fact tables."""
    fact_dfs = read_tables(spark, data_dir, "electricity_prices", "energy_readings")
    return dates.date_spine_covering(
        union_all([df.select(calendar_date_or_null().alias("day")) for df in fact_dfs]),
        "day",
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``dim_date`` rows for the date range of the two fact tables."""
    return dates.add_calendar_attributes(date_spine(spark, data_dir))


def date_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price feed with parsed dates and their date keys, which are null for unmatched rows."""
    return dates.lookup_date_key(
        _read_parsed_prices(spark, data_dir), dates.build_date_dimension(spark), "date"
    ).drop(BROKEN_RULES_COL)


def drop_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price feed rows that have a matching date key."""
    return dates.drop_unmatched(date_key_lookup(spark, data_dir))


def unmatched_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of price rows with no matching date key, and the date range of the whole feed."""
    return dates.unmatched_date_report(
        _read_parsed_prices(spark, data_dir), dates.build_date_dimension(spark), "date"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the price feed, ordered by its columns and starting after the fact table's maximum key."""
    feed_df, stored_df = read_tables(
        spark, data_dir, "price_feed", "electricity_prices"
    )
    return keys.assign_surrogate_keys(
        feed_df,
        "price_id",
        PRICE_FEED_COLUMNS,
        after=keys.greatest_key(stored_df, "price_id"),
    )


def _read_parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.parse_dates(
        conform.missing_to_null(read_table(spark, data_dir, "price_feed")), ["date"]
    )
