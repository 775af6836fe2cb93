"""Incrementally maintained summary table of consumption per facility and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from wattmart.functions.calendar import month_start_from_key, in_calendar_range
from wattmart.functions.measures import MWH_TOTAL_TYPE, total_mwh
from wattmart.plans.incremental import merge_summary
from wattmart.schema.sections import partition_by_month
from wattmart.schema.spec import Field, Table, integer
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse

_GRAIN = ("datacenter_id", "month_start")

MONTHLY_CONSUMPTION = Table(
    "monthly_consumption",
    (
        Field("datacenter_id", LongType()),
        Field("month_start", DateType()),
        Field("readings", LongType()),
        Field("energy_mwh", MWH_TOTAL_TYPE),
        integer("first_increment"),
        integer("last_increment"),
    ),
    description="Readings and energy per facility and measured month",
    filed_by=lambda: partition_by_month("month_start"),
    sorted_by=_GRAIN,
)


def refresh_monthly_summary(
    warehouse: Warehouse, readings: DataFrame, increment_id: str
) -> DataFrame:
    """Merge new and late-arriving readings into their measurement months without rescanning earlier readings.

    Reapplying an ``increment_id`` is a no-op. Returns the summary with each row's
    ``action`` in the latest increment: inserted, updated or unchanged.
    """
    summary = warehouse.table(MONTHLY_CONSUMPTION).create()
    increment_number = F.lit(len(summary.current().applied) + 1)
    increment_df = (
        readings.filter(F.col("datacenter_id").isNotNull() & in_calendar_range())
        .groupBy("datacenter_id", month_start_from_key().alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            total_mwh("energy_consumed_mwh").alias("energy_mwh"),
        )
        .withColumns(
            {"first_increment": increment_number, "last_increment": increment_number}
        )
    )
    merge_summary(summary, increment_df, _aggregate_to_grain, Token(increment_id))

    latest_number = len(summary.current().applied)
    action = F.when(F.col("first_increment") == latest_number, "inserted").when(
        F.col("last_increment") == latest_number, "updated"
    )
    return summary.read().select(
        *_GRAIN, "readings", "energy_mwh", action.otherwise("unchanged").alias("action")
    )


def _aggregate_to_grain(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_GRAIN).agg(
        F.sum("readings").alias("readings"),
        total_mwh("energy_mwh").alias("energy_mwh"),
        F.min("first_increment").alias("first_increment"),
        F.max("last_increment").alias("last_increment"),
    )
