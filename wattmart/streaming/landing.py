"""Append-only streaming ingestion of price files into the fact table and of deduplicated meter readings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from wattmart.plans.batch import ACCEPTED, INVALID, UNMATCHED, Batch, OnError
from wattmart.plans.feeds import read_price_file, validate_prices
from wattmart.plans.incremental import select_new_rows
from wattmart.schema.inputs import READINGS
from wattmart.schema.sections import partition_by_year
from wattmart.schema.spec import Field, Table, text
from wattmart.schema.tables import DATES, PRICES
from wattmart.session import create_local_dataframe
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse
from wattmart.streaming.runner import start_foreach_batch

PRICE_INGEST_LOG = Table(
    "price_ingest_log",
    (
        text("stream_id"),
        *(
            Field(name, LongType())
            for name in ("batch_id", "rows_unmatched", "rows_rejected", "rows_stored")
        ),
    ),
    description="What became of the rows of each streamed batch of price files",
)

LANDED_READINGS = replace(
    READINGS,
    name="landed_readings",
    description="Every meter reading once, as it was collected",
    filed_by=lambda: partition_by_year(F.col("received_at").cast("date")),
    sorted_by=("consumption_id",),
)


def ingest_prices(
    warehouse: Warehouse,
    files: DataFrame,
    checkpoint: str,
    every: str | None = None,
    *,
    truncate: bool = False,
    date_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Stream price files into the fact table using the batch load's validation rules, quarantining bad rows."""
    ingest_log = warehouse.table(PRICE_INGEST_LOG).create()

    def load_batch(paths_df: DataFrame, token: Token) -> None:
        raw_df = read_price_file(
            warehouse.spark, [path for (path,) in paths_df.collect()]
        )
        validated_df = validate_prices(
            raw_df, warehouse.read(DATES), truncate=truncate, date_formats=date_formats
        )
        with Batch(warehouse, PRICES, validated_df) as batch:
            log_row = (
                *token,
                *(batch.counts[status] for status in (UNMATCHED, INVALID, ACCEPTED)),
            )
            ingest_log.append(
                create_local_dataframe(
                    warehouse.spark, [log_row], PRICE_INGEST_LOG.schema
                ),
                token,
            )
            batch.append(OnError.QUARANTINE, token)

    return start_foreach_batch(
        files, load_batch, [ingest_log, warehouse.table(PRICES)], checkpoint, every
    )


def land_readings(
    warehouse: Warehouse, readings: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append new readings to ``LANDED_READINGS``, dropping duplicates no matter how late they arrive."""
    landing_table = warehouse.table(LANDED_READINGS).create()

    def append_batch(batch_df: DataFrame, token: Token) -> None:
        landing_table.append(select_new_rows(landing_table, batch_df), token)

    return start_foreach_batch(
        readings, append_batch, [landing_table], checkpoint, every
    )
