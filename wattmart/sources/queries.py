"""Queries that run the readers and writers against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.schema.tables import CONSUMPTION, PRICES
from wattmart.sources import api
from wattmart.sources.extracts import read_table
from wattmart.sources.warehouse import create_temp_warehouse


def api_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each API request succeeded, with the response's data point count or series title."""
    return api.audit_responses(read_table(spark, data_dir, "api_responses"))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records from all saved retail API responses."""
    return api.json_records(
        _read_response_bodies(spark, data_dir, "retail"), "body", api.RETAIL_RECORD
    ).drop("readable")


def json_series_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title from each saved series API response."""
    return api.extract_series_title(
        _read_response_bodies(spark, data_dir, "series"), "body"
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into the consumption fact table, then read back four columns for one quarter."""
    warehouse = create_temp_warehouse(spark)
    readings = read_table(spark, data_dir, "energy_readings")
    warehouse.table(CONSUMPTION).create().append(readings.select(*CONSUMPTION.columns))
    columns = ["consumption_id", "datacenter_id", "date_id", "energy_consumed_mwh"]
    return warehouse.scan(CONSUMPTION, columns, date(2024, 1, 1), date(2024, 3, 31))


def _read_response_bodies(
    spark: SparkSession, data_dir: str, service: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "api_responses")
        .filter(F.col("service") == service)
        .select("response_id", "body")
    )
