"""Shared test helpers for building DataFrames, running DuckDB reference queries and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from wattmart.schema.inputs import EXTRACT_SCHEMAS

_PARSERS_BY_TYPE = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


class Crash(Exception):
    """Simulates a crash of the process running a job."""


def crash(*args, **kwargs):
    raise Crash


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its last row."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is part of a test")

    return df.mapInArrow(yield_then_fail, df.schema)


def table(schema: StructType, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; decimals and dates may be strings."""

    def parse_record(record: Mapping | tuple) -> dict:
        values = dict(
            record
            if isinstance(record, Mapping)
            else zip(schema.names, record, strict=True)
        )
        for name, value in values.items():
            if value is not None and (
                parse := _PARSERS_BY_TYPE.get(type(schema[name].dataType))
            ):
                values[name] = parse(str(value))
        return values

    return pa.Table.from_pylist(
        [parse_record(record) for record in records], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, schema: StructType | str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame via ``table``. The schema may also be a DDL string or an extract table name."""
    if isinstance(schema, str):
        schema = EXTRACT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(table(schema, records), schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted ascending, nulls first. Decimals and dates are converted to strings."""
    records = (df.select(*columns) if columns else df).collect()
    sorted_records = sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )
    return [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in sorted_records
    ]


def evaluate_expression(
    spark: SparkSession,
    values: Iterable,
    expression: Callable[[Column], Column],
    data_type="string",
) -> list:
    """Evaluate a column expression for each of ``values`` and return the results in input order."""
    indexed_df = frame(spark, f"at int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in rows(indexed_df.select("at", expression(F.col("value"))))
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual_table.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        actual_table.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
    ):
        if actual_row != expected_row:
            assert all(
                _is_close(actual_row[name], expected_row[name]) for name in actual_row
            ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_scanned(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of rows its Spark tasks read from files."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
