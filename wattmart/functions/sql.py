"""SQL quoting of identifiers and literals, for statements and for long lists that are slow to build as Columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(value: str | int | bool) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def is_one_of(column: str, values: Iterable[str | int]) -> Column:
    """Build a SQL ``IN`` predicate, avoiding the JVM calls that ``Column.isin`` makes for each value."""
    in_list = ", ".join(map(literal, values))
    return F.expr(f"{identifier(column)} IN ({in_list})" if in_list else "false")
