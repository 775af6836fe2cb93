"""Declarative table specifications: columns, constraints and storage layout.

Parquet does not enforce length, range or key constraints. A single specification per table therefore
drives table creation, type conversion, validation, cascading deletes and file layout.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

# Sentinel default value that resolves to the batch's load timestamp.
LOAD_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Bounds are inclusive, and nulls pass range and allowed-value checks."""

    name: str
    dtype: DataType
    required: bool = False
    default: object = None
    length: int | None = None
    padded: bool = False
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] = ()

    @property
    def sql_type(self) -> str:
        if self.length is None:
            return self.dtype.simpleString().upper()
        return f"{'CHAR' if self.padded else 'VARCHAR'}({self.length})"


def text(name: str, length: int | None = None, **constraints) -> Field:
    return Field(name, StringType(), length=length, **constraints)


def integer(name: str, **constraints) -> Field:
    return Field(name, IntegerType(), **constraints)


def decimal(name: str, precision: int, scale: int, **constraints) -> Field:
    return Field(name, DecimalType(precision, scale), **constraints)


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to the primary key of ``parent``, with ON DELETE CASCADE semantics."""

    column: str
    parent: "Table"


@dataclass(frozen=True)
class Table:
    """A table's columns, keys and storage layout.

    A ``serial`` primary key is generated when a batch does not include it. Rows are written to one
    directory per partition ID, as computed by ``filed_by``, and sorted within each file by ``sorted_by``.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    serial: bool = False
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    description: str | None = None
    filed_by: Callable[[], Column] | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    @property
    def unique_columns(self) -> list[str]:
        """All columns with a unique constraint, including the primary key."""
        return [name for name in (self.primary_key, *self.unique) if name]

    @property
    def numbered_by(self) -> str | None:
        """The primary key column if it has an integral type, otherwise None."""
        key = self.primary_key
        return key if key and isinstance(self.field(key).dtype, IntegralType) else None

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def as_input(self, name: str, column_mapping: Mapping[str, str]) -> "Table":
        """Return this table's column constraints under an input's column names; ``column_mapping`` maps source to target."""
        return Table(
            name,
            tuple(
                replace(self.field(target), name=source)
                for source, target in column_mapping.items()
            ),
        )
