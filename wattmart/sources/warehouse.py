"""The warehouse: a directory of stored tables, each with a quarantine table for rejected rows."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from wattmart.functions.calendar import in_date_range
from wattmart.operators.rows import union_all
from wattmart.schema.sections import list_month_partitions
from wattmart.schema.spec import Field, Table, text
from wattmart.schema.tables import TABLES
from wattmart.scratch import Scratch
from wattmart.session import create_local_dataframe
from wattmart.sources import catalog
from wattmart.sources.files import Location
from wattmart.sources.stored import StoredTable

# Schema for rejected rows: the load ID, the violated rules, and the source row as JSON.
QUARANTINE = Table(
    "quarantine",
    (
        text("load_id"),
        Field("broken_rules", ArrayType(StringType())),
        text("source_row"),
    ),
)


class Warehouse:
    """The tables stored under ``location``. If ``database`` is set, they are also registered in the Spark catalog."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = Location(spark, location)
        self.database = database
        self._tables: dict[str, StoredTable] = {}
        self._quarantines: dict[str, StoredTable] = {}
        if database:
            catalog.create_database(spark, database, str(self.location.qualified()))
            for name in TABLES.keys() & self.table_names():
                self._register(self.table(name))

    def table(self, table: Table | str) -> StoredTable:
        """Return a table by spec or by name. Tables without a declared spec can still be read and dropped."""
        spec = TABLES.get(table, Table(table, ())) if isinstance(table, str) else table
        cached = self._tables.get(spec.name)
        if cached is None or (spec.fields and cached.spec != spec):
            self._tables[spec.name] = StoredTable(
                self.spark, str(self.location / spec.name), spec, self._register
            )
        return self._tables[spec.name]

    def read(self, table: Table | str) -> DataFrame:
        return self.table(table).read()

    def scan(
        self,
        fact_table: Table,
        columns: Sequence[str],
        start_date: date,
        end_date: date,
    ) -> DataFrame:
        """Read ``columns`` from a fact table for an inclusive date range, pruning other months' partitions."""
        return (
            self.table(fact_table)
            .read(list_month_partitions(start_date, end_date))
            .filter(in_date_range(start_date, end_date))
            .select(*columns)
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read the eleven star schema tables, keyed by name."""
        return {name: self.read(name) for name in TABLES}

    def quarantine(self, table: Table) -> StoredTable:
        """Return the quarantine table for ``table``. It is not created until the first row is rejected."""
        quarantine_dir = self.location / "quarantine" / table.name
        return self._quarantines.setdefault(
            table.name, StoredTable(self.spark, str(quarantine_dir), QUARANTINE)
        )

    def refused_rows(self, table: Table) -> DataFrame:
        """Return the quarantined rows for ``table``."""
        quarantine = self.quarantine(table)
        return (
            quarantine.read()
            if quarantine.exists()
            else create_local_dataframe(self.spark, [], QUARANTINE.schema)
        )

    def drop(self, name: str) -> None:
        """Drop a table and its quarantine table, if they exist."""
        table = self.table(name)
        table.drop()
        self.quarantine(table.spec).drop()
        if self.database:
            catalog.unregister(self.spark, self.database, name)

    def table_names(self) -> list[str]:
        """Return the names of all existing tables, including undeclared ones."""
        return sorted(
            table_dir.name
            for table_dir in self.location.matching("*")
            if self.table(table_dir.name).exists()
        )

    def describe(self) -> DataFrame:
        """Return one row per table with its column count, row count and whether it has a description."""
        summaries = []
        for name in self.table_names():
            df = self.read(name)
            summaries.append(
                df.agg(F.count("*").alias("n_rows")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(len(df.columns)).alias("n_columns"),
                    "n_rows",
                    F.lit(self.table(name).current().description is not None).alias(
                        "has_description"
                    ),
                )
            )
        return union_all(summaries)

    def _register(self, table: StoredTable) -> None:
        if self.database:
            catalog.register(table, self.database)


def create_temp_warehouse(spark: SparkSession, in_catalog: bool = False) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory for trial runs. It is deleted on application exit."""
    return Warehouse(
        spark,
        Scratch(spark).path("warehouse"),
        generate_temp_database_name() if in_catalog else None,
    )


def generate_temp_database_name() -> str:
    """Generate a unique database name for the Spark catalog."""
    return f"wattmart_{uuid.uuid4().hex}"
