"""Reprocess rows that a load excluded because of late-arriving dimension data.

Both jobs use rows saved in the warehouse and do not need the input files. Either can be interrupted at any
point and rerun without losing or duplicating data.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattmart.functions.measures import total_mwh
from wattmart.operators.conform import SOURCE_ROW_COL, convert
from wattmart.operators.dates import (
    build_date_dimension,
    lookup_date_key,
    drop_unmatched,
)
from wattmart.operators.rows import union_all
from wattmart.plans import feeds, loads
from wattmart.plans.batch import UNMATCHED, OnError, has_verdict
from wattmart.schema.inputs import (
    PRICE_COLUMN_MAPPING,
    UNMATCHED_PRICES,
    build_string_schema,
)
from wattmart.schema.tables import CONSUMPTION, DATES, PRICES
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse

_BACKFILL_LABEL = "calendar backfill"


def backfill_calendar(
    warehouse: Warehouse, *, truncate: bool = False, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Extend the date dimension to cover the saved unmatched prices, then load those that now match.

    Existing dates and prices are never modified. Retried rows that fail validation are quarantined, and
    rows that still have no matching date stay in ``unmatched_prices``. Returns day counts and price totals per year.
    """
    fact = warehouse.table(PRICES)
    unmatched_table = warehouse.table(UNMATCHED_PRICES)
    previous_max_key = fact.greatest_key()
    options = {"truncate": truncate, "date_formats": date_formats}
    if unmatched_table.exists() and unmatched_table.sections():
        base_version = unmatched_table.current()
        unmatched_df = unmatched_table.read()
        _extend_calendar(
            warehouse,
            feeds.validate_prices(unmatched_df, warehouse.read(DATES), **options),
            truncate,
        )

        # The fact table records a high-water mark for the unmatched rows in the same commit that stores them.
        pending_df = unmatched_df.filter(
            F.col("kept_in") > fact.current().applied.get(_BACKFILL_LABEL, 0)
        ).drop("kept_in")
        token = Token(_BACKFILL_LABEL, base_version.number)
        loads.load_prices(
            warehouse, pending_df, on_error=OnError.QUARANTINE, token=token, **options
        )

        remaining_df = feeds.validate_prices(
            unmatched_df, warehouse.read(DATES), **options
        ).filter(has_verdict(UNMATCHED))
        source_cols = (f"{SOURCE_ROW_COL}.{name}" for name in PRICE_COLUMN_MAPPING)
        unmatched_table.replace(
            remaining_df.select(
                *source_cols, F.lit(base_version.number + 1).alias("kept_in")
            ),
            base=base_version,
        )
    return _summarize_by_year(warehouse.read(DATES), fact.read(), previous_max_key)


def replay_readings(warehouse: Warehouse) -> DataFrame:
    """Revalidate quarantined readings and move those that now pass to the fact table.

    Returns every reading with its ``outcome``: loaded (previously), recovered (by this run), or
    quarantined, with the failing columns in ``faulty_columns``.
    """
    fact = warehouse.table(CONSUMPTION)
    quarantine = warehouse.quarantine(CONSUMPTION)
    base_version = fact.current()
    existing_df = fact.read()
    if quarantine.exists() and quarantine.sections():
        # Delete the old entries last, so anything an interrupted replay stored or requarantined is only a duplicate.
        token = Token(f"replay {uuid.uuid4().hex}")
        replay_df = _read_quarantined_readings(warehouse).drop("broken_rules")
        loads.load_consumption(
            warehouse, replay_df, on_error=OnError.QUARANTINE, token=token
        )
        quarantine.replace(quarantine.read().filter(F.col("load_id") == token.writer))

    output_cols = [
        CONSUMPTION.primary_key,
        "datacenter_id",
        "date_id",
        "energy_consumed_mwh",
    ]
    loaded_df = existing_df.select(*output_cols, F.lit("loaded").alias("outcome"))
    recovered_df = fact.read_written_after(base_version).select(
        *output_cols, F.lit("recovered").alias("outcome")
    )
    invalid_cols = F.transform(
        "broken_rules", lambda rule: F.substring_index(rule, ":", 1)
    )
    quarantined_df = _read_quarantined_readings(warehouse).select(
        *(
            convert(F.col(name), StringType(), CONSUMPTION.field(name)).alias(name)
            for name in output_cols
        ),
        F.lit("quarantined").alias("outcome"),
        F.array_join(F.sort_array(F.array_distinct(invalid_cols)), ",").alias(
            "faulty_columns"
        ),
    )
    return union_all([loaded_df, recovered_df, quarantined_df])


def _read_quarantined_readings(warehouse: Warehouse) -> DataFrame:
    """Read quarantined readings as strings, so malformed values do not become null and pass validation."""
    parsed_row = F.from_json("source_row", build_string_schema(CONSUMPTION.columns))
    return warehouse.refused_rows(CONSUMPTION).select(
        "broken_rules", F.inline(F.array(parsed_row))
    )


def _extend_calendar(
    warehouse: Warehouse, prices_df: DataFrame, truncate: bool
) -> None:
    """Extend the date dimension with contiguous full years to cover every ``date`` within its allowed range."""

    def build_full_years(start_year: int, end_year: int) -> DataFrame:
        return build_date_dimension(
            warehouse.spark, date(start_year, 1, 1), date(end_year, 12, 31)
        )

    calendar = warehouse.table(DATES)
    year_field = DATES.field("year")
    keyed_df = lookup_date_key(
        prices_df.select("date"),
        build_full_years(year_field.minimum, year_field.maximum),
        "date",
        truncate,
    )
    years_df = (
        calendar.read()
        .select("year")
        .union(drop_unmatched(keyed_df).select(F.year("date")))
    )
    min_year, max_year = years_df.agg(F.min("year"), F.max("year")).first()
    if min_year is not None:
        calendar.append(
            build_full_years(min_year, max_year).join(
                calendar.read(), "date_id", "anti"
            )
        )


def _summarize_by_year(
    calendar_df: DataFrame, prices_df: DataFrame, previous_max_key: int
) -> DataFrame:
    daily_df = prices_df.groupBy("date_id").agg(
        F.count("*").alias("price_rows"),
        F.count_if(F.col("price_id") > previous_max_key).alias("backfilled_rows"),
        F.sum("sales_mwh").alias("sales_mwh"),
    )
    return (
        calendar_df.join(daily_df, "date_id", "left")
        .groupBy("year")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min("date_id").alias("first_date_id"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("price_rows", "backfilled_rows")
            ),
            total_mwh("sales_mwh").alias("sales_mwh"),
        )
    )
