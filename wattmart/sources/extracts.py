"""Read extracts from a data directory with one Parquet file or directory per table, named ``<table>.parquet``.

A ``Warehouse`` can be passed instead of the directory, except for the raw feeds and saved API responses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import TableNotFoundError
from wattmart.operators.conform import missing_to_null
from wattmart.operators.rows import union_all
from wattmart.schema.inputs import EXTRACT_SCHEMAS, FEEDS, IMPACT_METRICS, METRIC_TABLES
from wattmart.schema.tables import CONSUMPTION, FACILITIES, PRICES, REGIONS, TABLES
from wattmart.sources.warehouse import Warehouse

_WAREHOUSE_TABLES_BY_NAME = TABLES | {
    "datacenters": FACILITIES,
    "electricity_prices": PRICES,
    "energy_readings": CONSUMPTION,
    "energy_regions": REGIONS,
}


def read_table(spark: SparkSession, data_dir: str | Warehouse, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    if isinstance(data_dir, Warehouse):
        return _read_warehouse_table(data_dir, name).to(EXTRACT_SCHEMAS[name])
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str | Warehouse, *names: str
) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tables_by_name(
    spark: SparkSession, data_dir: str | Warehouse, *names: str
) -> dict[str, DataFrame]:
    """Read multiple tables and return them keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_inputs(
    spark: SparkSession, data_dir: str | Warehouse, *names: str
) -> dict[str, DataFrame]:
    """Like ``read_tables_by_name``, but convert missing-value tokens in the two text feeds to null."""
    tables = read_tables_by_name(spark, data_dir, *names)
    return {
        name: missing_to_null(df) if name in FEEDS else df
        for name, df in tables.items()
    }


def _read_warehouse_table(warehouse: Warehouse, name: str) -> DataFrame:
    if name == IMPACT_METRICS.name:
        return union_all(
            [
                warehouse.read(table).withColumn("list_name", F.lit(table.name))
                for table in METRIC_TABLES
            ]
        )
    if name not in _WAREHOUSE_TABLES_BY_NAME:
        raise TableNotFoundError(
            f"a warehouse does not keep {name}; run this on a data folder"
        )
    return warehouse.read(_WAREHOUSE_TABLES_BY_NAME[name])
