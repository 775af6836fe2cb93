"""Partitioning schemes that assign rows to numbered partitions, which are read and overwritten independently."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_BUCKETS = 16


def partition_by_year(date_column: Column | str) -> Column:
    return F.year(date_column)


def partition_by_month(date_column: Column | str) -> Column:
    """Return the partition ID as ``yyyyMM``, e.g. 202403 for a date in March 2024."""
    return F.year(date_column) * 100 + F.month(date_column)


def partition_by_bucket(key_column: str) -> Column:
    return F.pmod(F.hash(key_column), F.lit(NUM_BUCKETS))


def partition_by_year_and_bucket(date_column: Column, key_column: str) -> Column:
    """Combine the year and hash bucket into a partition ID, e.g. 202407 for year 2024 and bucket 7."""
    return F.year(date_column) * 100 + partition_by_bucket(key_column)


def split_year_and_bucket(partition_id: int) -> tuple[int, int]:
    return divmod(partition_id, 100)


def list_month_partitions(start_date: date, end_date: date) -> list[int]:
    """Return the IDs of the monthly partitions that overlap an inclusive date range."""
    month_indexes = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [index // 12 * 100 + index % 12 + 1 for index in month_indexes]
