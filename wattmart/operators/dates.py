"""Build the date dimension and look up date keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.calendar import (
    FIRST_DAY,
    LAST_DAY,
    date_key,
    is_weekend,
    iso_weekday,
)
from wattmart.operators.integrity import is_valid
from wattmart.schema.tables import DATES

# Month names are space-padded to the length of the longest, "September", to match SQL's TO_CHAR.
MONTH_NAME_WIDTH = 9


def date_spine(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return one ``full_date`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )


def date_spine_covering(df: DataFrame, date_column: str) -> DataFrame:
    """Return one ``full_date`` row per day from the earliest to the latest value of ``date_column``."""
    day = F.col(date_column).cast("date")
    date_range = df.agg(F.sequence(F.min(day), F.max(day)).alias("days"))
    return date_range.select(F.explode("days").alias("full_date"))


def add_calendar_attributes(spine: DataFrame) -> DataFrame:
    """Add the date key and calendar attributes for each ``full_date``.

    ``week`` is the ISO week while ``year`` is the calendar year, so 2021-01-03 is in week 53 of 2021.
    """
    day = F.col("full_date")
    return spine.select(
        date_key(day).alias("date_id"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.rpad(F.date_format(day, "MMMM"), MONTH_NAME_WIDTH, " ").alias("month_name"),
        F.weekofyear(day).alias("week"),
        iso_weekday(day).alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
    )


def build_date_dimension(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build ``dim_date``. Date keys are stable regardless of the requested range."""
    return add_calendar_attributes(date_spine(spark, start, end))


def lookup_date_key(
    df: DataFrame, dim_date: DataFrame, date_column: str, truncate: bool = False
) -> DataFrame:
    """Add the ``date_id`` from ``dim_date`` for a timestamp column, or null if there is no match.

    Timestamps other than midnight match only if ``truncate`` is set. The dimension is safe to
    broadcast: its dates are unique and its years bounded, so it has under 37,000 rows.
    """
    timestamp = F.col(date_column).cast("timestamp_ntz")
    day = timestamp.cast("date")
    join_key = day if truncate else F.when(timestamp == day.cast("timestamp_ntz"), day)
    year_field = DATES.field("year")
    date_keys = dim_date.filter(
        F.col("year").between(year_field.minimum, year_field.maximum)
    )
    date_keys = date_keys.select(F.col("full_date").alias("_day"), "date_id")
    return df.join(F.broadcast(date_keys), join_key == F.col("_day"), "left").drop(
        "_day"
    )


def drop_unmatched(df: DataFrame, key: str = "date_id") -> DataFrame:
    """Drop rows whose ``key`` is null after a lookup."""
    return df.filter(F.col(key).isNotNull())


def unmatched_date_report(
    parsed: DataFrame, dim_date: DataFrame, date_column: str
) -> DataFrame:
    """Report the matched, unmatched and malformed row counts and the date range for ``parse_dates`` output."""
    timestamp = F.col(date_column)
    has_date_key = F.col("date_id").isNotNull()
    is_matched = has_date_key & (
        timestamp == timestamp.cast("date").cast("timestamp_ntz")
    )
    return lookup_date_key(parsed, dim_date, date_column, truncate=True).agg(
        F.count("*").alias("rows_read"),
        F.count_if(~is_valid()).alias("malformed"),
        F.count_if(is_matched).alias("matched"),
        F.count_if(is_valid() & ~is_matched).alias("unmatched"),
        F.count_if(has_date_key).alias("matched_if_truncated"),
        F.min(timestamp).alias("min_date"),
        F.max(timestamp).alias("max_date"),
    )
