"""Approximate summaries of large fact tables: mergeable sketches, quantiles and a weighted sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType

from wattmart.analytics.consumption import ENERGY_COL, join_facility_attributes
from wattmart.analytics.prices import PRICE_CENTS_COL, filter_valid_prices
from wattmart.functions.calendar import (
    FIRST_DAY,
    month_start_from_key,
    in_calendar_range,
    year_from_key,
)
from wattmart.operators.joins import lookup_join, materialize_for_size_stats
from wattmart.schema.spec import Field, Table
from wattmart.scratch import materialize

# A sketch retains 2**14 hashes in 128 kB. Counts are exact up to that many facilities and have a
# standard error of 0.8 percent above it.
SKETCH_LG_K = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

MONTHLY_SKETCHES = Table(
    "monthly_facility_sketches",
    (
        Field("month_start", DateType()),
        Field("readings", LongType()),
        Field("sketch", BinaryType()),
    ),
    description="Readings per month, with a theta sketch of the facilities that sent them",
)


def monthly_facility_sketches(readings: DataFrame) -> DataFrame:
    """Build one ``MONTHLY_SKETCHES`` row per month.

    A theta sketch depends only on the set of facility IDs, so row order and duplicates do not affect it.
    """
    return (
        readings.filter(F.col("datacenter_id").isNotNull() & in_calendar_range())
        .groupBy(month_start_from_key().alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            F.theta_sketch_agg("datacenter_id", SKETCH_LG_K).alias("sketch"),
        )
    )


def estimate_reporting_facilities(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct facility counts by month, quarter, year and overall."""
    period_starts = {
        level: F.trunc("month_start", level) for level in ("month", "quarter", "year")
    }
    period_starts["all"] = F.lit(FIRST_DAY)
    period_map = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(
            "readings", "sketch", F.explode(period_map).alias("level", "period_start")
        )
        .groupBy("level", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_LG_K)).alias(
                "facilities"
            ),
        )
    )


def price_percentiles(prices: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate price quantiles per sector and year, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(PRICE_CENTS_COL, list(QUANTILES.values()), accuracy)
    return (
        filter_valid_prices(prices)
        .groupBy("sector", year_from_key().alias("year"))
        .agg(
            F.count("*").alias("records"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def stratified_reading_sample(
    readings: DataFrame, facilities: DataFrame, per_state: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_state`` distinct readings per state, with weights that sum to the state's reading count.

    Uses bottom-k sampling on a seeded hash of the reading ID, so the result is independent of row order.
    Sampled readings can only come from the ``per_state`` facilities with the lowest minimum hashes. The
    pass that counts the readings also identifies those facilities, and all others are pruned before ranking.
    """
    hashed = readings.select("consumption_id", "datacenter_id", "date_id", ENERGY_COL)
    hashed = hashed.withColumn("ticket", F.xxhash64(F.lit(seed), "consumption_id"))

    def select_bottom_k(df: DataFrame, hash_col: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("location_state").orderBy(hash_col)
        )
        return df.withColumn("place", rank).filter(F.col("place") <= per_state)

    facility_stats = (
        hashed.select("datacenter_id", "ticket").distinct().groupBy("datacenter_id")
    )
    facility_stats = facility_stats.agg(
        F.count("*").alias("readings"), F.min("ticket").alias("lowest")
    )
    facility_stats = materialize(
        join_facility_attributes(facility_stats, facilities, "location_state")
    )
    weight = F.greatest(F.sum("readings") / per_state, F.lit(1.0)).alias("weight")
    cutoff = F.max(F.when(F.col("place") == per_state, F.col("lowest"))).over(
        Window.partitionBy("location_state")
    )
    candidate_facilities = select_bottom_k(facility_stats, "lowest").select(
        "datacenter_id", "location_state", cutoff.alias("cutoff")
    )
    candidate_facilities = candidate_facilities.join(
        facility_stats.groupBy("location_state").agg(weight), "location_state"
    )

    joined = lookup_join(
        hashed, materialize_for_size_stats(candidate_facilities), ["datacenter_id"]
    )
    candidate_readings = joined.filter(
        F.col("cutoff").isNull() | (F.col("ticket") <= F.col("cutoff"))
    ).distinct()
    sampled = select_bottom_k(candidate_readings, "ticket")
    return sampled.select(
        "consumption_id",
        "location_state",
        "datacenter_id",
        "date_id",
        ENERGY_COL,
        "weight",
    )
