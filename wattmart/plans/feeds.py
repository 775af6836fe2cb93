"""Transform the two raw CSV feeds into validated warehouse rows. Nothing here shuffles or writes."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.operators.conform import (
    SOURCE_ROW_COL,
    conform,
    preserve_source_row,
    missing_to_null,
    parse_dates,
    rename_columns,
)
from wattmart.operators.dates import lookup_date_key
from wattmart.operators.integrity import (
    BROKEN_RULES_COL,
    is_valid,
    count_violations_by_rule,
)
from wattmart.operators.rows import filter_without_pushdown
from wattmart.plans.batch import (
    ACCEPTED,
    INVALID,
    VERDICT_COL,
    has_verdict,
    with_verdict,
)
from wattmart.schema.inputs import FACILITY_COLUMN_MAPPING, PRICE_COLUMN_MAPPING
from wattmart.schema.spec import Table
from wattmart.schema.tables import FACILITIES, PRICES
from wattmart.sources.csv import read_csv

# The date key comes from a lookup rather than the feed, so a null key is not a validation error.
_PRICES_NULLABLE_DATE_KEY = replace(
    PRICES,
    fields=tuple(
        replace(field, required=field.required and field.name != "date_id")
        for field in PRICES.fields
    ),
)


def read_facility_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a facility CSV as strings. Unknown columns raise an error; optional columns may be omitted."""
    optional_columns = [
        source_col
        for source_col, target_col in FACILITY_COLUMN_MAPPING.items()
        if not FACILITIES.field(target_col).required
    ]
    return read_csv(
        spark,
        path,
        list(FACILITY_COLUMN_MAPPING),
        optional=optional_columns,
        allow_extra=False,
        flag_slipped=True,
    )


def read_price_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a price CSV as strings, ignoring columns that the warehouse does not store."""
    return read_csv(spark, path, list(PRICE_COLUMN_MAPPING), flag_slipped=True)


def validate_facilities(
    feed: DataFrame, loaded_at: datetime | None = None, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast the columns of a facility feed, add the load timestamp and validate each row."""
    renamed_df = rename_columns(
        missing_to_null(preserve_source_row(feed)), FACILITY_COLUMN_MAPPING
    )
    if date_formats and "opening_date" in renamed_df.columns:
        renamed_df = parse_dates(renamed_df, ["opening_date"], date_formats)
    return with_verdict(conform(renamed_df, FACILITIES, loaded_at))


def project_price_fact(keyed_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select and rename the price fact columns from feed rows that already have a ``date_id``."""
    return keyed_df.select(
        F.col("state").alias("region"),
        "date_id",
        "price_per_kwh",
        "price_cents_per_kwh",
        "sales_mwh",
        F.lit(PRICES.field("price_type").default).alias("price_type"),
        F.col("sectorname").alias("sector"),
        *carry,
    )


def validate_prices(
    feed: DataFrame,
    date_dim_df: DataFrame,
    *,
    truncate: bool = False,
    date_formats: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Look up date keys for a price feed, then cast and validate its rows. The parsed ``date`` column is retained.

    A row whose date is missing, or well formed but not in the date dimension, is marked unmatched
    regardless of its other values. A malformed date makes the row invalid.
    """
    parsed_df = parse_dates(
        missing_to_null(preserve_source_row(feed)), ["date"], date_formats
    )
    keyed_df = lookup_date_key(parsed_df, date_dim_df, "date", truncate)
    keyed_df = keyed_df.withColumn("_unmatched", is_valid() & F.col("date_id").isNull())
    passthrough_cols = ["date", "_unmatched", *carry]
    fact_df = conform(
        project_price_fact(
            keyed_df, [BROKEN_RULES_COL, SOURCE_ROW_COL, *passthrough_cols]
        ),
        _PRICES_NULLABLE_DATE_KEY,
        carry=passthrough_cols,
    )
    return with_verdict(fact_df, F.col("_unmatched")).drop("_unmatched")


def select_accepted_rows(
    validated_df: DataFrame, table: Table, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the accepted rows with the table's columns plus ``carry``, for jobs that read a feed without loading it."""
    columns = [name for name in table.columns if name in validated_df.columns]
    return filter_without_pushdown(
        validated_df.select(*columns, *carry, VERDICT_COL), has_verdict(ACCEPTED)
    ).drop(VERDICT_COL)


def count_rejections_by_rule(validated_df: DataFrame) -> DataFrame:
    """Count the invalid rows that violate each rule."""
    return count_violations_by_rule(
        validated_df.select(
            F.when(has_verdict(INVALID), F.col(BROKEN_RULES_COL)).alias(
                BROKEN_RULES_COL
            )
        )
    )
