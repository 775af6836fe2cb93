"""Register stored tables in the Spark catalog so that SQL and dashboard tools can query them by name.

Each table is exposed as a view limited to its declared columns and committed directories. The view is backed
by an external table in a second database, with the declared types and defaults and one partition per directory.
"""

from pyspark.sql import SparkSession

from wattmart.errors import WarehouseError
from wattmart.functions.sql import identifier, literal
from wattmart.schema.spec import LOAD_TIME, Field
from wattmart.sources.stored import PARTITION_COLUMN, WRITE_ID_COLUMN, StoredTable

_VIEW_MARKER_PROPERTY = "wattmart.view"


def get_files_database_name(database: str) -> str:
    return f"{database}_files"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    for name in (database, get_files_database_name(database)):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {literal(location)}"
        )


def register(table: StoredTable, database: str) -> None:
    """Sync the catalog with the table's current snapshot, or unregister the table if it was dropped.

    The view is updated in a single statement, so queries always see either the old or the new snapshot.
    """
    spark = table.spark
    name = table.spec.name
    snapshot = table.current()
    if snapshot.schema is None:
        unregister(spark, database, name)
        return
    view = identifier(database, name)
    external_table = identifier(get_files_database_name(database), name)
    location = table.location.qualified()
    view_exists = _is_registered(spark, view)
    comment = f"COMMENT {literal(snapshot.description)}" if snapshot.description else ""
    if not view_exists:
        columns = ", ".join(map(_column_definition, table.spec.fields))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({columns}, {WRITE_ID_COLUMN} STRING, {PARTITION_COLUMN} INT) USING parquet "
            f"PARTITIONED BY ({WRITE_ID_COLUMN}, {PARTITION_COLUMN}) LOCATION {literal(str(location))} {comment}"
        )
    registered = (
        {
            folder
            for (folder,) in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
        }
        if view_exists
        else set()
    )
    committed = {data_dir.folder for data_dir in snapshot.parts}
    if new_partitions := [
        f"{_partition_clause(folder)} LOCATION {literal(str(location / folder))}"
        for folder in committed - registered
    ]:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(new_partitions)}"
        )

    create_view_sql = f"CREATE VIEW {view} {comment} TBLPROPERTIES ({literal(_VIEW_MARKER_PROPERTY)} = 'true')"
    spark.sql(
        f"{f'ALTER VIEW {view}' if view_exists else create_view_sql} AS "
        f"SELECT {', '.join(map(identifier, table.spec.columns))} FROM {external_table} "
        f"WHERE concat('{WRITE_ID_COLUMN}=', {WRITE_ID_COLUMN}, '/{PARTITION_COLUMN}=', {PARTITION_COLUMN}) "
        f"IN ({', '.join(map(literal, sorted(committed) or ['']))})"
    )
    if stale_partitions := registered - committed:
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(map(_partition_clause, stale_partitions))}"
        )


def unregister(spark: SparkSession, database: str, name: str) -> None:
    """Drop the view and its backing table. The table is external, so no data files are deleted."""
    if _is_registered(spark, view := identifier(database, name)):
        spark.sql(f"DROP VIEW {view}")
        spark.sql(
            f"DROP TABLE IF EXISTS {identifier(get_files_database_name(database), name)}"
        )


def _is_registered(spark: SparkSession, view: str) -> bool:
    """Return whether the view exists. Raise if the name belongs to a table or view not managed by wattmart."""
    if not spark.catalog.tableExists(view):
        return False
    if _VIEW_MARKER_PROPERTY not in dict(
        spark.sql(f"SHOW TBLPROPERTIES {view}").collect()
    ):
        raise WarehouseError(
            f"{view} was not registered by this warehouse; choose another database"
        )
    return True


def _partition_clause(folder: str) -> str:
    partition_values = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {literal(value)}' for column, value in partition_values)})"


def _column_definition(field: Field) -> str:
    definition = f"{identifier(field.name)} {field.sql_type}"
    if field.default is None:
        return definition
    return f"{definition} DEFAULT {'localtimestamp()' if field.default is LOAD_TIME else literal(field.default)}"
