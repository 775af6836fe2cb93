"""Convert stored retail API responses into the CSV input for the price load."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from wattmart.functions.cells import nullify_missing
from wattmart.operators.conform import coerce_types
from wattmart.schema.inputs import PRICE_HEADER_ALIASES
from wattmart.schema.spec import Field, Table, text
from wattmart.schema.tables import PRICES
from wattmart.scratch import Scratch
from wattmart.sources.api import RETAIL_RECORD, is_accepted, json_records
from wattmart.sources.csv import read_csv, write_csv

log = logging.getLogger(__name__)

_VALID_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"

PRICE_FILE = Table(
    "price_file",
    (
        Field("date", DateType()),
        text("state"),
        text("sectorname"),
        *(
            PRICES.field(name)
            for name in ("price_per_kwh", "price_cents_per_kwh", "sales_mwh")
        ),
        Field("response_id", LongType()),
    ),
)


@dataclass(frozen=True)
class ExtractionReport:
    unreadable_bodies: int
    unusable_records: int
    rows_written: int


def write_price_file(responses_df: DataFrame, path: str) -> ExtractionReport:
    """Write the latest valid record for each month, state and sector to a new CSV directory at ``path``."""
    accepted_df = responses_df.filter((F.col("service") == "retail") & is_accepted())
    is_valid_record = (
        F.col("period").rlike(_VALID_MONTH_PATTERN)
        & nullify_missing("stateid").isNotNull()
        & nullify_missing("sectorname").isNotNull()
        & F.col("price").isNotNull()
        & F.col("sales").isNotNull()
    )
    # Group all invalid records under a null key so they can be counted without parsing the response bodies twice.
    grouped_df = (
        json_records(accepted_df, "body", RETAIL_RECORD)
        .groupBy(
            F.when(is_valid_record, F.struct("period", "stateid", "sectorname")).alias(
                "slot"
            )
        )
        .agg(
            F.max(
                F.struct("fetched_at", "response_id", "position", "price", "sales")
            ).alias("newest"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            F.count("position").alias("records"),
        )
    )
    with Scratch(responses_df.sparkSession) as scratch:
        grouped_df = scratch.materialize(grouped_df)
        prices_df = grouped_df.filter(F.col("slot").isNotNull()).select(
            F.concat("slot.period", F.lit("-01")).alias("date"),
            F.col("slot.stateid").alias("state"),
            "slot.sectorname",
            (F.col("newest.price") / 100)
            .cast(PRICES.field("price_per_kwh").dtype)
            .alias("price_per_kwh"),
            F.col("newest.price").alias("price_cents_per_kwh"),
            F.col("newest.sales").alias("sales_mwh"),
            "newest.response_id",
        )
        write_csv(prices_df, path, PRICE_HEADER_ALIASES)
        invalid_count = F.when(F.col("slot").isNull(), F.col("records"))
        counts = grouped_df.agg(
            F.sum("unreadable"), F.sum(invalid_count), F.count("slot")
        ).first()
    report = ExtractionReport(*(count or 0 for count in counts))
    log.info("%s", report)
    return report


def read_written_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_price_file`` and cast it to the price file schema."""
    return coerce_types(read_csv(spark, path, PRICE_FILE.columns), PRICE_FILE).select(
        *PRICE_FILE.columns
    )
