"""Streaming jobs that incrementally maintain meter reading summaries, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from wattmart.analytics.consumption import (
    ENERGY_COL,
    RENEWABLE_ENERGY_COL,
    join_facility_attributes,
)
from wattmart.functions.calendar import (
    calendar_date_or_null,
    date_from_key,
    in_calendar_range,
)
from wattmart.functions.measures import MWH_TOTAL_TYPE, total_mwh
from wattmart.plans.incremental import merge_summary
from wattmart.schema.inputs import READINGS
from wattmart.schema.sections import partition_by_bucket, partition_by_year
from wattmart.schema.spec import Field, Table, text
from wattmart.session import settings
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse
from wattmart.streaming.runner import start_foreach_batch

# A reading is late if it arrives more than this many days after its measurement date.
LATE_THRESHOLD_DAYS = 7

_WINDOW_STATE_PARTITIONS = 4
_ARRIVAL_COUNT_COLUMNS = ("readings", "off_calendar", "late", "bad_energy")

STATE_DAILY_ENERGY = Table(
    "state_daily_energy",
    (
        text("location_state"),
        Field("full_date", DateType()),
        Field("readings", LongType()),
        Field("energy_mwh", MWH_TOTAL_TYPE),
        Field("renewable_mwh", MWH_TOTAL_TYPE),
    ),
    description="Readings and energy per state and measured day",
    filed_by=lambda: partition_by_year("full_date"),
    sorted_by=("location_state", "full_date"),
)

LATEST_READINGS = Table(
    "latest_readings",
    tuple(
        map(
            READINGS.field,
            (
                "datacenter_id",
                "consumption_id",
                "date_id",
                ENERGY_COL,
                "pue_ratio",
                "received_at",
            ),
        )
    ),
    description="Each facility's reading of its newest measured day",
    filed_by=lambda: partition_by_bucket("datacenter_id"),
    sorted_by=("datacenter_id",),
)

WEEKLY_ARRIVALS = Table(
    "weekly_arrivals",
    (
        Field("window_start", DateType()),
        *(Field(name, LongType()) for name in _ARRIVAL_COUNT_COLUMNS),
    ),
    description="Volume, lateness and faults of the readings that arrived in each seven days",
    sorted_by=("window_start",),
)


def track_state_energy(
    warehouse: Warehouse,
    readings: DataFrame,
    facilities: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into ``STATE_DAILY_ENERGY``. Late readings count toward their measurement date."""
    totals_table = warehouse.table(STATE_DAILY_ENERGY).create()

    def aggregate_daily(df: DataFrame, group_col: str = "location_state") -> DataFrame:
        return df.groupBy(group_col, "full_date").agg(
            F.sum("readings").alias("readings"),
            total_mwh("energy_mwh").alias("energy_mwh"),
            total_mwh("renewable_mwh").alias("renewable_mwh"),
        )

    def merge_batch(batch_df: DataFrame, token: Token) -> None:
        energy_df = batch_df.filter(in_calendar_range()).select(
            "datacenter_id",
            date_from_key().alias("full_date"),
            F.lit(1).alias("readings"),
            F.col(ENERGY_COL).alias("energy_mwh"),
            F.col(RENEWABLE_ENERGY_COL).alias("renewable_mwh"),
        )
        joined_df = join_facility_attributes(
            aggregate_daily(energy_df, "datacenter_id"), facilities, "location_state"
        )
        merge_summary(totals_table, aggregate_daily(joined_df), aggregate_daily, token)

    return start_foreach_batch(readings, merge_batch, [totals_table], checkpoint, every)


def track_latest_readings(
    warehouse: Warehouse, readings: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each facility's latest reading into ``LATEST_READINGS``, by measurement date, then arrival time.

    Only buckets containing the micro-batch's facilities are rewritten.
    """
    latest_table = warehouse.table(LATEST_READINGS).create()

    def get_latest_readings(df: DataFrame) -> DataFrame:
        reading = F.struct(
            "date_id", "received_at", "consumption_id", ENERGY_COL, "pue_ratio"
        )
        return (
            df.groupBy("datacenter_id")
            .agg(F.max(reading).alias("newest"))
            .select("datacenter_id", "newest.*")
        )

    def upsert_batch(batch_df: DataFrame, token: Token) -> None:
        merge_summary(
            latest_table,
            get_latest_readings(
                batch_df.filter(
                    F.col("datacenter_id").isNotNull() & in_calendar_range()
                )
            ),
            get_latest_readings,
            token,
        )

    return start_foreach_batch(
        readings, upsert_batch, [latest_table], checkpoint, every
    )


def monitor_arrivals(
    warehouse: Warehouse, readings: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``WEEKLY_ARRIVALS`` using seven-day sliding windows, one starting at each midnight.

    State grows by one window per day regardless of volume, so Spark's state store can keep every window open.
    """
    arrivals_table = warehouse.table(WEEKLY_ARRIVALS).create()
    delay_days = F.datediff(F.col("received_at").cast("date"), calendar_date_or_null())
    weekly_counts_df = (
        readings.groupBy(F.window("received_at", "7 days", "1 day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(calendar_date_or_null().isNull()).alias("off_calendar"),
            F.count_if(delay_days > LATE_THRESHOLD_DAYS).alias("late"),
            F.count_if(F.col(ENERGY_COL).isNull() | (F.col(ENERGY_COL) < 0)).alias(
                "bad_energy"
            ),
        )
        .select(
            F.col("window.start").cast("date").alias("window_start"),
            *_ARRIVAL_COUNT_COLUMNS
        )
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        """Return each window's latest counts. Counts never decrease, so the maximum is the latest."""
        return df.groupBy("window_start").agg(
            *(F.max(name).alias(name) for name in _ARRIVAL_COUNT_COLUMNS)
        )

    def upsert_batch(updates_df: DataFrame, token: Token) -> None:
        merge_summary(arrivals_table, updates_df, get_latest_counts, token)

    # A streaming query keeps the config it starts with and writes one state file per partition per micro-batch.
    with settings(
        readings.sparkSession,
        {"spark.sql.shuffle.partitions": str(_WINDOW_STATE_PARTITIONS)},
    ):
        return start_foreach_batch(
            weekly_counts_df,
            upsert_batch,
            [arrivals_table],
            checkpoint,
            every,
            output_mode="update",
        )
