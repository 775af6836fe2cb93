"""Conform a batch to a table's schema: column names, defaults, types and row-level validation rules.

Every operation is a projection. A value that cannot be converted becomes null and is recorded in the
row's ``broken_rules``; the loader decides how to handle invalid rows.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from wattmart.errors import SchemaMismatchError
from wattmart.functions import cells
from wattmart.operators.integrity import (
    BROKEN_RULES_COL,
    Rule,
    domain_rules,
    flag_violations,
    range_rules,
    not_null_rules,
)
from wattmart.schema.spec import LOAD_TIME, Field, Table

# The original input row, preserved so that rejected rows can be reported to the data producer.
SOURCE_ROW_COL = "source_row"

_INTEGER_DECIMAL = DecimalType(38, 0)


def missing_to_null(
    df: DataFrame, tokens: Sequence[str] = cells.MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: cells.nullify_missing(name, tokens) for name in string_cols}
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns simultaneously, leaving the others unchanged."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def preserve_source_row(df: DataFrame) -> DataFrame:
    """Copy each row's current values into a ``source_row`` struct, unless that column already exists."""
    return (
        df
        if SOURCE_ROW_COL in df.columns
        else df.withColumn(SOURCE_ROW_COL, F.struct(*df.columns))
    )


def parse_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns as timestamps. Nulls are preserved; unparseable values are flagged as malformed."""
    parsed = df.withColumns(
        {f"_new_{name}": cells.to_timestamp(F.col(name), formats) for name in columns}
    )
    return _apply_converted_columns(
        flag_violations(
            parsed,
            [Rule(name, "malformed", _conversion_failed(name)) for name in columns],
        ),
        columns,
    )


def normalize_boolean(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as boolean. Unrecognized values become null rather than false."""
    return df.withColumn(column, cells.to_flag(F.col(column).cast("string")))


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return the load time in UTC, defaulting to now. It is a literal, so task retries write the same value."""
    timestamp = loaded_at or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def add_audit_timestamp(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Set ``last_updated`` to the same load timestamp for every row in the batch."""
    return df.withColumn("last_updated", load_timestamp(loaded_at))


def apply_defaults(
    df: DataFrame,
    table: Table,
    loaded_at: datetime | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Reorder columns to match the table and add missing columns with their default values.

    Explicit nulls are preserved. A missing serial key is left for the loader to assign.
    Raises ``SchemaMismatchError`` for columns not in the table, unless they are listed in ``carry``.
    """
    passthrough_cols = [
        name
        for name in df.columns
        if name in (BROKEN_RULES_COL, SOURCE_ROW_COL, *carry)
    ]
    if unknown_cols := [
        name for name in df.columns if name not in table.columns + passthrough_cols
    ]:
        raise SchemaMismatchError(
            f"{table.name} has no column {', '.join(unknown_cols)}"
        )

    def column_or_default(field: Field) -> Column:
        if field.name in df.columns:
            return F.col(field.name)
        value = (
            load_timestamp(loaded_at)
            if field.default is LOAD_TIME
            else F.lit(field.default)
        )
        return value.cast(field.dtype).alias(field.name)

    generated_key = (
        table.primary_key
        if table.serial and table.primary_key not in df.columns
        else None
    )
    return df.select(
        *(
            column_or_default(field)
            for field in table.fields
            if field.name != generated_key
        ),
        *passthrough_cols,
    )


def convert(value: Column, source_type: DataType, field: Field) -> Column:
    """Convert ``value`` from ``source_type`` to the field's type, returning null on failure."""
    target_type = field.dtype
    if isinstance(target_type, StringType):
        text = value.cast(target_type)
        return (
            text
            if field.length is None
            else cells.fit_to_length(text, field.length, field.padded)
        )
    if source_type == target_type:
        return value
    if not isinstance(source_type, StringType):
        return (
            value.try_cast(_INTEGER_DECIMAL)
            if isinstance(target_type, IntegralType)
            else value
        ).try_cast(target_type)
    if isinstance(target_type, DecimalType):
        return cells.to_decimal(value, target_type)
    if isinstance(target_type, IntegralType):
        return cells.to_decimal(value, _INTEGER_DECIMAL).try_cast(target_type)
    if isinstance(target_type, BooleanType):
        return cells.to_flag(value)
    if isinstance(target_type, NumericType):
        return F.when(cells.is_number(value), value.try_cast(target_type))
    return cells.to_timestamp(value).cast(target_type)


def conversion_rules(value: Column, failed: Column, field: Field) -> list[Rule]:
    """Return the rules that classify a ``convert`` failure as too long, overflow or malformed."""
    if isinstance(field.dtype, BooleanType):
        return []
    if isinstance(field.dtype, StringType):
        return [Rule(field.name, "too_long", failed)]
    if isinstance(field.dtype, NumericType):
        is_number = cells.is_number(value.cast("string"))
        return [
            Rule(field.name, "overflow", failed & is_number),
            Rule(field.name, "malformed", failed & ~is_number),
        ]
    return [Rule(field.name, "malformed", failed)]


def coerce_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to the types declared by ``table``, flagging malformed, overflowing and overlong values."""
    source_types = {field.name: field.dataType for field in df.schema}
    fields = [
        f
        for f in table.fields
        if f.name in source_types and (f.length or f.dtype != source_types[f.name])
    ]
    converted = df.withColumns(
        {
            f"_new_{f.name}": convert(F.col(f.name), source_types[f.name], f)
            for f in fields
        }
    )
    rules = [
        rule
        for f in fields
        for rule in conversion_rules(F.col(f.name), _conversion_failed(f.name), f)
    ]
    return _apply_converted_columns(
        flag_violations(converted, rules), [field.name for field in fields]
    )


def conform(
    df: DataFrame,
    table: Table,
    loaded_at: datetime | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply defaults, type conversions and all row-level rules, in the same order as a database would.

    The result contains the table's columns, the ``carry`` columns, ``broken_rules`` and ``source_row``.
    """
    conformed = apply_defaults(preserve_source_row(df), table, loaded_at, carry)
    conformed = coerce_types(
        flag_violations(conformed, not_null_rules(table, conformed.columns)), table
    )
    return flag_violations(
        conformed,
        range_rules(table, conformed.columns) + domain_rules(table, conformed.columns),
    )


def _conversion_failed(name: str) -> Column:
    return F.col(name).isNotNull() & F.col(f"_new_{name}").isNull()


def _apply_converted_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.col(f"_new_{name}") for name in names}).drop(
        *(f"_new_{name}" for name in names)
    )
