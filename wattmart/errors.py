"""Exceptions raised by warehouse jobs."""


class WarehouseError(Exception):
    """Base class for all errors that this package raises intentionally."""


class SchemaMismatchError(WarehouseError):
    """The input has a column that is not in the target schema, or is missing a required column."""


class LoadRejectedError(WarehouseError):
    """A strict load found rows that failed validation, so nothing was written."""


class TableNotFoundError(WarehouseError):
    """A table was accessed before it was created or after it was dropped."""


class ConcurrentWriteError(WarehouseError):
    """Another writer modified the table before this write could commit."""
