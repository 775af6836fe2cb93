"""Profiles, audits and control summaries for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.operators.conform import missing_to_null
from wattmart.operators.dates import build_date_dimension
from wattmart.operators.queries import date_spine
from wattmart.operators.rows import union_all
from wattmart.plans.feeds import (
    select_accepted_rows,
    validate_facilities,
    validate_prices,
    count_rejections_by_rule,
)
from wattmart.quality import audits, profile, reconciliation, summaries
from wattmart.schema.inputs import FEEDS, INPUT_RULES
from wattmart.schema.tables import DATES, FACILITIES, PRICES
from wattmart.scratch import Scratch
from wattmart.sources.extracts import (
    read_inputs,
    read_tables_by_name,
    read_table,
    read_tables,
)

_LARGE_INPUTS = (*FEEDS, "energy_readings")


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the post-load verification report from the current tables."""
    tables = read_tables_by_name(
        spark,
        data_dir,
        "state_subsidies",
        "subsidy_timeline",
        "dc_consumption_projections",
    )
    facilities_df, prices_df = read_tables(
        spark, data_dir, "datacenters", "electricity_prices"
    )
    tables |= {
        DATES.name: build_date_dimension(spark),
        FACILITIES.name: facilities_df,
        PRICES.name: prices_df,
    }
    return summaries.verify_load(tables)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date, last date and day count of the calendar range covered by the fact tables."""
    return summaries.calendar_coverage(date_spine(spark, data_dir))


def facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored facilities and their distinct companies and states."""
    return summaries.facility_summary(read_table(spark, data_dir, "datacenters"))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct region count and price range of the stored prices."""
    return summaries.price_summary(read_table(spark, data_dir, "electricity_prices"))


def disclosed_subsidies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total of the disclosed annual subsidies."""
    return summaries.disclosed_subsidies(read_table(spark, data_dir, "state_subsidies"))


def timeline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year range of each state's subsidy timeline."""
    return summaries.timeline_coverage(read_table(spark, data_dir, "subsidy_timeline"))


def timeline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subsidy timeline rows per state."""
    return summaries.timeline_counts(read_table(spark, data_dir, "subsidy_timeline"))


def projection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actual and projected consumption years."""
    return summaries.projection_counts(
        read_table(spark, data_dir, "dc_consumption_projections")
    )


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of both feeds and the readings."""
    return profile.profile_shape(read_inputs(spark, data_dir, *_LARGE_INPUTS))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in both feeds and the readings."""
    return profile.profile_missing(read_inputs(spark, data_dir, *_LARGE_INPUTS))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in both feeds and the readings."""
    return profile.profile_duplicates(read_inputs(spark, data_dir, *_LARGE_INPUTS))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data quality report for both feeds and the readings, and return its metrics."""
    inputs = read_inputs(spark, data_dir, *_LARGE_INPUTS)
    return profile.write_quality_report(inputs, Scratch(spark).path("quality.txt"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each price feed column to help locate missing and anomalous values."""
    return profile.column_profile(
        missing_to_null(read_table(spark, data_dir, "price_feed"))
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type conversion result or failure reason for each distinct value in the facility feed."""
    return profile.conversion_profile(
        read_table(spark, data_dir, "facility_feed"), INPUT_RULES["facility_feed"]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the required columns of every input."""
    return audits.audit_required(
        read_inputs(spark, data_dir, *INPUT_RULES), Scratch(spark).path("findings")
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range values in both feeds and the readings."""
    return audits.audit_ranges(read_inputs(spark, data_dir, *_LARGE_INPUTS))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``region_type`` and ``data_type`` values outside their allowed values."""
    inputs = read_inputs(
        spark,
        data_dir,
        "energy_regions",
        "dc_consumption_projections",
        "price_projections",
    )
    return audits.audit_domains(inputs)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each input, and facility names in the feed that are already stored."""
    keyed_inputs = [
        name for name in INPUT_RULES if name not in ("price_feed", "subsidy_timeline")
    ]
    return audits.audit_keys(
        read_inputs(spark, data_dir, *keyed_inputs),
        read_table(spark, data_dir, "datacenters"),
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and readings that reference a nonexistent date or facility."""
    tables = read_tables(
        spark, data_dir, "electricity_prices", "energy_readings", "datacenters"
    )
    return audits.audit_foreign_keys(*tables, build_date_dimension(spark))


def cross_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and readings that fail cross-field consistency checks."""
    tables = read_tables(
        spark, data_dir, "electricity_prices", "energy_readings", "datacenters"
    )
    return audits.audit_cross_fields(*tables)


def load_refusal_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a load would reject, per feed and rule. This is a dry run: nothing is written."""
    facilities_df, prices_df = read_tables(spark, data_dir, *FEEDS)
    validated_dfs = (
        validate_facilities(facilities_df),
        validate_prices(prices_df, build_date_dimension(spark)),
    )
    return union_all(
        [
            count_rejections_by_rule(df).select(F.lit(feed).alias("feed"), "*")
            for feed, df in zip(FEEDS, validated_dfs)
        ]
    )


def price_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price feed with the stored prices to identify new, changed, unchanged and no longer reported data."""
    feed_df, stored_df = read_tables(
        spark, data_dir, "price_feed", "electricity_prices"
    )
    return reconciliation.reconcile_prices(
        select_accepted_rows(
            validate_prices(feed_df, build_date_dimension(spark)), PRICES
        ),
        stored_df,
    )
