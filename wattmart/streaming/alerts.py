"""Streaming alerts for days when a facility's metered consumption exceeds its rated capacity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from wattmart.analytics.consumption import ENERGY_COL, join_facility_attributes
from wattmart.functions.calendar import (
    calendar_date_or_null,
    date_from_key,
    in_calendar_range,
)
from wattmart.functions.measures import HOURS_PER_DAY
from wattmart.functions.sql import is_one_of
from wattmart.operators.joins import prefilter
from wattmart.operators.rows import observe_metrics, union_all
from wattmart.plans.incremental import select_new_rows
from wattmart.schema.inputs import READINGS
from wattmart.schema.sections import partition_by_year
from wattmart.schema.spec import Field, Table, decimal, text
from wattmart.scratch import Scratch
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse
from wattmart.streaming.runner import start_foreach_batch

COUNTED_READINGS = Table(
    "capacity_counted_readings",
    tuple(
        map(READINGS.field, ("consumption_id", "datacenter_id", "date_id", ENERGY_COL))
    ),
    primary_key="consumption_id",
    description="The readings that have been counted against their facility's capacity",
    filed_by=lambda: partition_by_year(calendar_date_or_null()),
    sorted_by=("date_id", "datacenter_id"),
)

CAPACITY_ALERTS = Table(
    "capacity_alerts",
    (
        Field("datacenter_id", LongType()),
        Field("full_date", DateType()),
        text("company"),
        decimal("limit_mwh", 13, 2),
    ),
    description="One alert per facility and day on which its readings exceeded its capacity",
    sorted_by=("full_date", "datacenter_id"),
)


def alert_over_capacity(
    warehouse: Warehouse,
    readings: DataFrame,
    facilities: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends to ``CAPACITY_ALERTS`` when a facility's daily total first exceeds its limit.

    Only positive readings are counted, deduplicated by ID. Daily totals therefore increase monotonically
    and cross the limit in at most one micro-batch.
    """
    counted_table = warehouse.table(COUNTED_READINGS).create()
    alerts_table = warehouse.table(CAPACITY_ALERTS).create()
    rated_facilities = facilities.filter(F.col("capacity_mw") > 0)

    def process_batch(batch_df: DataFrame, token: Token) -> None:
        valid_df = batch_df.filter(
            F.col("datacenter_id").isNotNull()
            & in_calendar_range()
            & (F.col(ENERGY_COL) > 0)
        )
        deduplicated_df = select_new_rows(
            counted_table, valid_df.select(*COUNTED_READINGS.columns)
        )
        deduplicated_df, observation = observe_metrics(
            deduplicated_df,
            days=F.collect_set("date_id"),
            sections=F.collect_set(counted_table.section()),
        )
        with Scratch(warehouse.spark) as scratch:
            new_df = scratch.materialize(deduplicated_df)
            existing_df = counted_table.read(observation.get["sections"]).filter(
                is_one_of("date_id", observation.get["days"])
            )
            existing_df = prefilter(
                existing_df, new_df.select("datacenter_id", "date_id")
            )
            alerts_table.append(
                _find_new_capacity_breaches(existing_df, new_df, rated_facilities),
                token,
            )
            counted_table.append(new_df, token)

    return start_foreach_batch(
        readings, process_batch, [alerts_table, counted_table], checkpoint, every
    )


def _find_new_capacity_breaches(
    existing_df: DataFrame, new_df: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return the facility-days that were within their limit but exceed it once ``new_df`` is included."""
    energy = _to_hundredths(ENERGY_COL)
    limit = _to_hundredths("limit_mwh")
    daily_totals = (
        union_all(
            [
                existing_df.withColumn("before", energy),
                new_df.withColumn("added", energy),
            ]
        )
        .groupBy("datacenter_id", "date_id")
        .agg(
            F.coalesce(F.sum("before"), F.lit(0)).alias("before"),
            F.sum("added").alias("added"),
        )
        .filter(F.col("added") > 0)
    )
    with_limits = join_facility_attributes(
        daily_totals,
        facilities,
        "company",
        (F.col("capacity_mw") * HOURS_PER_DAY).alias("limit_mwh"),
    )
    breaches = with_limits.filter(
        (F.col("before") <= limit) & (F.col("before") + F.col("added") > limit)
    )
    return breaches.select(
        "datacenter_id", date_from_key().alias("full_date"), "company", "limit_mwh"
    )


def _to_hundredths(mwh_col: str) -> Column:
    """Scale an amount to whole hundredths, which are far cheaper to sum and shuffle than a wide decimal.

    A double sums integers exactly up to 2**53, far above any capacity limit, and unlike a long cannot overflow.
    """
    return (F.col(mwh_col) * 100).cast("double")
