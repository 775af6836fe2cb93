"""Load the SQL equivalents of queries, used to validate their results on a second engine (DuckDB).

A query's SQL is stored in ``sql/<query name>.sql`` next to its module. A ``{{name}}`` placeholder includes
the package's ``name.sql`` file, so that conversions shared by many queries are defined once.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_equivalent_sql(query: Callable) -> str | None:
    """Load the SQL statement equivalent to ``query``, or return None if there is none."""
    file = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_includes(file) if file.exists() else None


def load_shared_sql(name: str) -> str:
    """Load ``name.sql`` from the package, with its includes expanded."""
    (file,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return _expand_sql_includes(file)


def _expand_sql_includes(file: Path) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_shared_sql(match[1]),
        file.read_text(encoding="utf-8"),
    )
