"""Sessionize each facility's readings by arrival time to reveal gaps in meter reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from wattmart.functions.calendar import FIRST_DAY
from wattmart.schema.sections import (
    partition_by_bucket,
    partition_by_year_and_bucket,
    split_year_and_bucket,
)
from wattmart.schema.spec import Field, Table
from wattmart.scratch import Scratch
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse
from wattmart.streaming.runner import start_foreach_batch

SESSION_GAP = timedelta(hours=72)

REPORTING_SESSIONS = Table(
    "reporting_sessions",
    (
        Field("datacenter_id", LongType()),
        Field("first_received", TimestampNTZType()),
        Field("last_received", TimestampNTZType()),
        Field("readings", LongType()),
    ),
    description="Spells in which a facility's readings arrived without a long silence",
    filed_by=lambda: partition_by_year_and_bucket(
        F.col("last_received").cast("date"), "datacenter_id"
    ),
    sorted_by=("datacenter_id", "first_received"),
)


def track_sessions(
    warehouse: Warehouse,
    readings: DataFrame,
    checkpoint: str,
    every: str | None = None,
    max_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Incrementally maintain ``REPORTING_SESSIONS``. Only a gap longer than ``max_gap`` ends a session.

    An out-of-order reading may merge two stored sessions. Sessions are recomputed only for facilities in
    the micro-batch. Partition pruning skips all other buckets, as well as years that ended more than
    ``max_gap`` before a bucket's earliest arrival in the micro-batch.
    """
    sessions_table = warehouse.table(REPORTING_SESSIONS).create()

    def merge_batch(batch_df: DataFrame, token: Token) -> None:
        with Scratch(warehouse.spark) as scratch:
            partial_sessions_df = scratch.materialize(
                build_partial_sessions(batch_df, max_gap)
            )
            min_year = F.year((F.min("first_received") - max_gap).cast("date"))
            min_year_by_bucket = dict(
                partial_sessions_df.groupBy(partition_by_bucket("datacenter_id"))
                .agg(min_year)
                .dropna()
                .collect()
            )
            partition_values = {
                partition: split_year_and_bucket(partition)
                for partition in sessions_table.sections()
            }
            affected_partitions = [
                partition
                for partition, (year, bucket) in partition_values.items()
                if year >= min_year_by_bucket.get(bucket, year + 1)
            ]
            existing_df = sessions_table.read(affected_partitions)
            facility_ids_df = partial_sessions_df.select("datacenter_id").distinct()
            affected_df, unaffected_df = (
                existing_df.join(facility_ids_df, "datacenter_id", how)
                for how in ("semi", "anti")
            )
            sessions_table.replace(
                merge_sessions(
                    affected_df.unionByName(partial_sessions_df), max_gap
                ).unionByName(unaffected_df),
                affected_partitions,
                token,
            )

    return start_foreach_batch(
        readings, merge_batch, [sessions_table], checkpoint, every
    )


def build_partial_sessions(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate readings into one partial session per facility and time slice.

    Slices are one second shorter than ``max_gap``, so no gap within a slice can end a session. Each facility
    therefore contributes one row per slice to the window in ``merge_sessions``, however many meters it has.
    """
    origin = F.lit(FIRST_DAY).cast("timestamp_ntz")
    time_slice = F.floor(
        (F.col("received_at") - origin).cast("long") / int(max_gap.total_seconds() - 1)
    )
    return (
        readings.filter(F.col("datacenter_id").isNotNull())
        .groupBy("datacenter_id", time_slice.alias("time_slice"))
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count("*").alias("readings"),
        )
        .drop("time_slice")
    )


def merge_sessions(sessions_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each facility's sessions that overlap or are at most ``max_gap`` apart."""
    facility_window = Window.partitionBy("datacenter_id").orderBy(
        "first_received", "last_received"
    )
    prev_max_end = F.max("last_received").over(
        facility_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_silence", F.col("first_received") - prev_max_end > max_gap
        )
        .withColumn("session", F.count_if("after_silence").over(facility_window))
        .groupBy("datacenter_id", "session")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("readings").alias("readings"),
        )
        .drop("session")
    )
