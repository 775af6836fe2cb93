"""Bootstrap the warehouse: create empty tables, then load the date dimension and supplemental data."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.operators.dates import build_date_dimension
from wattmart.plans.batch import LoadReport, OnError
from wattmart.plans.facility_merge import MERGED_FACILITIES
from wattmart.plans.loads import load_table
from wattmart.quality.summaries import control_summaries
from wattmart.schema.inputs import IMPACT_METRICS, METRIC_TABLES, UNMATCHED_PRICES
from wattmart.schema.tables import (
    DATES,
    OBSOLETE_TABLES,
    REGIONS,
    SUPPLEMENTAL_TABLES,
    TABLES,
)
from wattmart.session import run_concurrently
from wattmart.sources.csv import read_csv
from wattmart.sources.files import Location
from wattmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def set_up_warehouse(
    warehouse: Warehouse,
    inputs: Mapping[str, DataFrame],
    on_error: OnError = OnError.FAIL,
) -> DataFrame:
    """Rebuild the warehouse, load the date dimension and supplemental tables, and return control summaries."""
    recreate_tables(warehouse)
    load_tasks = [
        partial(fill_calendar, warehouse),
        partial(load_supplemental, warehouse, inputs, on_error),
    ]
    run_concurrently(warehouse.spark, load_tasks)
    return control_summaries(warehouse.read_all())


def recreate_tables(warehouse: Warehouse) -> None:
    """Drop the schema's tables, including obsolete and quarantine tables, and recreate the current ones empty.

    Fact tables are dropped before their dimensions, so an interrupted rebuild leaves no orphaned rows.
    """
    for name in (
        *OBSOLETE_TABLES,
        UNMATCHED_PRICES.name,
        MERGED_FACILITIES.name,
        *reversed(TABLES),
    ):
        warehouse.drop(name)
    create_tables(warehouse)


def create_tables(warehouse: Warehouse) -> None:
    """Create each of the eleven warehouse tables if it does not exist."""
    run_concurrently(warehouse.spark, [warehouse.table(name).create for name in TABLES])


def fill_calendar(warehouse: Warehouse) -> int:
    """Overwrite ``dim_date`` with one row per calendar day and return the row count."""
    return (
        warehouse.table(DATES).create().replace(build_date_dimension(warehouse.spark))
    )


def read_supplemental_files(
    spark: SparkSession, input_dir: str
) -> dict[str, DataFrame]:
    """Read each ``<table>.csv`` present in ``input_dir`` for the supplemental tables and the region dimension."""
    inputs = {}
    for table in (*SUPPLEMENTAL_TABLES, REGIONS):
        path = Location(spark, input_dir) / f"{table.name}.csv"
        if path.exists():
            surrogate_key = table.primary_key if table.serial else None
            optional_columns = [
                field.name
                for field in table.fields
                if not field.required or field.name == surrogate_key
            ]
            inputs[table.name] = read_csv(
                spark,
                str(path),
                table.columns,
                optional=optional_columns,
                allow_extra=False,
            )
        else:
            log.warning("%s is absent, so %s stays empty", path, table.name)
    return inputs


def load_supplemental(
    warehouse: Warehouse,
    inputs: Mapping[str, DataFrame],
    on_error: OnError = OnError.FAIL,
) -> list[LoadReport]:
    """Load the supplemental tables and the region dimension, skipping any missing from ``inputs``.

    ``inputs`` is keyed by table name. The two metric tables may also be supplied as a single
    ``impact_metrics`` input, whose ``list_name`` column names the target table, and the regions
    as ``energy_regions``.
    """
    inputs_by_table = dict(inputs)
    if "energy_regions" in inputs:
        inputs_by_table[REGIONS.name] = inputs["energy_regions"]
    if IMPACT_METRICS.name in inputs:
        for table in METRIC_TABLES:
            metrics_df = inputs[IMPACT_METRICS.name].filter(
                F.col("list_name") == table.name
            )
            inputs_by_table[table.name] = metrics_df.select(*table.columns)
    load_tasks = [
        partial(
            load_table, warehouse, table, inputs_by_table[table.name], on_error=on_error
        )
        for table in (*SUPPLEMENTAL_TABLES, REGIONS)
        if table.name in inputs_by_table
    ]
    return run_concurrently(warehouse.spark, load_tasks)


def import_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Import tables exported from another warehouse, preserving their keys and skipping validation."""

    def import_table(name: str) -> None:
        warehouse.table(name).create().replace(
            tables[name].select(*TABLES[name].columns)
        )

    run_concurrently(warehouse.spark, [partial(import_table, name) for name in tables])
