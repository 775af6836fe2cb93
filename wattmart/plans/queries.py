"""Dry runs of the warehouse jobs, each against a temporary copy of the tables in a data directory."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.analytics.monthly_report import state_monthly_report
from wattmart.functions.measures import total_mwh
from wattmart.operators import queries as steps
from wattmart.operators.dates import build_date_dimension
from wattmart.operators.rows import union_all
from wattmart.plans import (
    api_prices,
    bootstrap,
    cleaning,
    dashboard,
    derived,
    feeds,
    loads,
    merges,
    retention,
)
from wattmart.plans.batch import OnError
from wattmart.plans.facility_merge import merge_duplicate_facilities
from wattmart.plans.recovery import backfill_calendar
from wattmart.schema.inputs import SUPPLEMENTAL_INPUTS
from wattmart.schema.spec import Table
from wattmart.schema.tables import CONSUMPTION, DATES, FACILITIES, PRICES
from wattmart.scratch import Scratch
from wattmart.session import create_local_dataframe, run_concurrently
from wattmart.sources.extracts import read_tables_by_name, read_table, read_tables
from wattmart.sources.warehouse import (
    Warehouse,
    generate_temp_database_name,
    create_temp_warehouse,
)

# Input name in the data directory for each table that can seed a warehouse.
_INPUT_NAME_BY_TABLE = {
    FACILITIES.name: "datacenters",
    PRICES.name: "electricity_prices",
    CONSUMPTION.name: "energy_readings",
}

# An unfiltered report, then one year of residential prices in three states.
_REPORT_REQUESTS = (
    {},
    {
        "states": ("QA", "XB", "ZD"),
        "sector": "residential",
        "first_month": "2024-07",
        "last_month": "2025-06",
    },
)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse with the date dimension and supplemental data, and return its control summaries."""
    inputs = read_tables_by_name(spark, data_dir, *SUPPLEMENTAL_INPUTS)
    return bootstrap.set_up_warehouse(
        create_temp_warehouse(spark, in_catalog=True), inputs, OnError.QUARANTINE
    )


def supplemental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six supplemental tables and return a row count reconciliation for each."""
    inputs = read_tables_by_name(spark, data_dir, *SUPPLEMENTAL_INPUTS)
    reports = bootstrap.load_supplemental(
        _create_scratch_warehouse(spark, data_dir), inputs, OnError.QUARANTINE
    )
    return create_local_dataframe(
        spark,
        [
            (
                r.table_name,
                r.rows_read,
                r.rows_invalid,
                r.rows_duplicate_key,
                r.rows_stored,
            )
            for r in reports
        ],
        "table_name string, rows_read long, rows_invalid long, rows_duplicate_key long, rows_stored long",
    )


def subsidy_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state subsidies, derive the two columns missing from the source file, and return the table."""
    warehouse = _create_scratch_warehouse(spark, data_dir, FACILITIES)
    bootstrap.load_supplemental(
        warehouse,
        read_tables_by_name(spark, data_dir, "state_subsidies"),
        OnError.QUARANTINE,
    )
    return derived.refresh_subsidy_columns(warehouse, OnError.QUARANTINE)


def project_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the price rows that have a date key onto the fact table's columns, without casting."""
    return feeds.project_price_fact(steps.drop_unmatched(spark, data_dir))


def load_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load meter readings, validated against the facility and date dimensions, and return the fact table."""
    warehouse = _create_scratch_warehouse(spark, data_dir, DATES, FACILITIES)
    readings = read_table(spark, data_dir, "energy_readings")
    loads.load_consumption(
        warehouse, readings, on_error=OnError.QUARANTINE, rereadable=True
    )
    return warehouse.read(CONSUMPTION)


def load_prices_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery in the price feed atomically and return its status."""
    warehouse = _create_scratch_warehouse(spark, data_dir, DATES)
    return loads.load_price_deliveries(
        warehouse, read_table(spark, data_dir, "price_feed")
    )


def facility_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the facility feed and return the dimension with each row's merge action."""
    warehouse = _create_scratch_warehouse(spark, data_dir, FACILITIES)
    feed = read_table(spark, data_dir, "facility_feed")
    return merges.upsert_facilities(
        warehouse, feed, on_error=OnError.QUARANTINE, loaded_at=steps.FIXED_LOAD_TIME
    )


def price_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored prices from the price feed and return the merged fact table."""
    warehouse = _create_scratch_warehouse(spark, data_dir, DATES, PRICES)
    return merges.restate_prices(
        warehouse,
        read_table(spark, data_dir, "price_feed"),
        on_error=OnError.QUARANTINE,
    )


def rerun_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded price rows and return the remaining rows."""
    return merges.deduplicate_reloaded_rows(
        _create_scratch_warehouse(spark, data_dir, PRICES), PRICES
    )


def facility_duplicate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facilities, reassign their readings to the surviving rows, and return a summary per key."""
    return merge_duplicate_facilities(
        _create_scratch_warehouse(spark, data_dir, FACILITIES, CONSUMPTION)
    )


def calendar_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price feed, backfill the date dimension for unmatched rows, and return yearly totals."""
    warehouse = _create_scratch_warehouse(spark, data_dir, DATES)
    feed = read_table(spark, data_dir, "price_feed")
    loads.load_prices(warehouse, feed, on_error=OnError.QUARANTINE, keep_unmatched=True)
    return backfill_calendar(warehouse)


def stored_warehouse_report(
    spark: SparkSession, data_dir: str, requests: Sequence[Mapping] = _REPORT_REQUESTS
) -> DataFrame:
    """Load both fact tables, reopen the warehouse from its location, and build a monthly report per request."""
    warehouse = _create_scratch_warehouse(spark, data_dir, DATES, FACILITIES)
    feed, readings = read_tables(spark, data_dir, "price_feed", "energy_readings")
    load_tasks = [
        lambda: loads.load_prices(warehouse, feed, on_error=OnError.QUARANTINE),
        lambda: loads.load_consumption(
            warehouse, readings, on_error=OnError.QUARANTINE, rereadable=True
        ),
    ]
    run_concurrently(spark, load_tasks)
    reopened_warehouse = Warehouse(
        spark, str(warehouse.location), generate_temp_database_name()
    )
    tables = [
        reopened_warehouse.read(table) for table in (CONSUMPTION, FACILITIES, PRICES)
    ]
    reports = [state_monthly_report(*tables, **request) for request in requests]
    return union_all(
        [
            report.select(F.lit(number).alias("request"), "*")
            for number, report in enumerate(reports, 1)
        ]
    )


def cascade_delete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the year 2020 from the date dimension and both fact tables, and return row counts and remaining MWh."""
    warehouse = _create_scratch_warehouse(spark, data_dir, DATES, PRICES, CONSUMPTION)
    energy_cols = {
        DATES.name: F.lit(None),
        PRICES.name: "sales_mwh",
        CONSUMPTION.name: "energy_consumed_mwh",
    }
    return union_all(
        [
            warehouse.read(report.table_name).agg(
                F.lit(report.table_name).alias("table_name"),
                F.lit(report.rows_before).cast("long").alias("rows_before"),
                F.lit(report.rows_deleted).cast("long").alias("rows_deleted"),
                F.count("*").alias("rows_after"),
                total_mwh(energy_cols[report.table_name]).alias("mwh_after"),
            )
            for report in retention.delete_with_cascade(
                warehouse, DATES, F.col("year") == 2020
            )
        ]
    )


def cascade_delete_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete facilities opened before 2019 and their readings, and return totals for each remaining key."""
    warehouse = _create_scratch_warehouse(spark, data_dir, FACILITIES, CONSUMPTION)
    retention.delete_with_cascade(
        warehouse, FACILITIES, F.col("opening_date") < date(2019, 1, 1)
    )
    facilities_df = warehouse.read(FACILITIES).select(
        "datacenter_id", F.lit(True).alias("listed")
    )
    readings_df = warehouse.read(CONSUMPTION).select(
        "datacenter_id", F.lit(False).alias("listed"), "energy_consumed_mwh"
    )
    return (
        union_all([facilities_df, readings_df])
        .groupBy("datacenter_id")
        .agg(
            F.bool_or("listed").alias("in_dimension"),
            F.count_if(~F.col("listed")).alias("readings"),
            total_mwh("energy_consumed_mwh").alias("energy_mwh"),
        )
    )


def api_prices_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned price CSV from saved retail API responses and read it back."""
    path = Scratch(spark).path("prices.csv")
    api_prices.write_price_file(read_table(spark, data_dir, "api_responses"), path)
    return api_prices.read_written_prices(spark, path)


def facility_source_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned facility CSV from the raw feed and return its rows with the changes applied to each."""
    scratch = Scratch(spark)
    cleaned = cleaning.clean_facility_list(read_table(spark, data_dir, "facility_feed"))
    cleaned.write(
        *map(scratch.path, ("facilities.csv", "set_aside.csv", "changed_cells.csv"))
    )
    return cleaned.facilities


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily facility consumption with its attributes and read it back."""
    inputs = read_tables(
        spark, data_dir, "energy_readings", "datacenters", "electricity_prices"
    )
    return dashboard.export_daily_extract(create_temp_warehouse(spark), *inputs)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eleven tables and return every dashboard page's metrics, focused on the state with the most facilities."""
    warehouse = _create_scratch_warehouse(spark, data_dir, DATES, FACILITIES, PRICES)
    inputs = read_tables_by_name(
        spark, data_dir, *SUPPLEMENTAL_INPUTS, "energy_regions"
    )
    readings = read_table(spark, data_dir, "energy_readings")
    load_tasks = [
        lambda: bootstrap.load_supplemental(warehouse, inputs, OnError.QUARANTINE),
        lambda: loads.load_consumption(
            warehouse, readings, on_error=OnError.QUARANTINE, rereadable=True
        ),
    ]
    run_concurrently(spark, load_tasks)
    (top_state,) = (
        warehouse.read(FACILITIES)
        .agg(F.mode("location_state", deterministic=True))
        .first()
    )
    return dashboard.refresh_pages(warehouse, top_state or dashboard.FOCUS_STATE)


def _create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse, seeding ``tables`` with unmodified input rows and leaving the rest empty."""
    warehouse = create_temp_warehouse(spark)
    bootstrap.create_tables(warehouse)
    seed_dfs = {
        table.name: read_table(spark, data_dir, _INPUT_NAME_BY_TABLE[table.name])
        for table in tables
        if table is not DATES
    }
    if DATES in tables:
        seed_dfs[DATES.name] = build_date_dimension(spark)
    bootstrap.import_tables(warehouse, seed_dfs)
    return warehouse
