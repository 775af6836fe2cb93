"""Jobs that modify existing rows. Each commits atomically and is safe to rerun.

A merge with a ``token`` quarantines its feed's rejected rows only on the first run.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.operators.conform import load_timestamp
from wattmart.operators.joins import lookup_join
from wattmart.operators.keys import assign_surrogate_keys
from wattmart.plans import feeds
from wattmart.plans.batch import ACCEPTED, Batch, OnError, has_verdict
from wattmart.plans.loads import warn_of_unmatched
from wattmart.schema.spec import Table
from wattmart.schema.tables import (
    DATES,
    FACILITIES,
    FACILITY_NATURAL_KEY,
    PRICE_GRAIN,
    PRICES,
)
from wattmart.scratch import materialize
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse

# Facility columns that an upsert may update. If a feed has several rows for one facility, the row
# with the greatest values in these columns, compared in this order, is used.
FACILITY_DETAIL_COLUMNS = (
    "capacity_mw",
    "renewable_energy_pct",
    "opening_date",
    "is_ai_focused",
    "latitude",
    "longitude",
    "location_city",
)


def upsert_facilities(
    warehouse: Warehouse,
    feed: DataFrame,
    *,
    on_error: OnError = OnError.FAIL,
    token: Token | None = None,
    loaded_at: datetime | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Upsert a facility feed by natural key, preserving existing surrogate keys.

    Returns the merged dimension with each row's ``action``: inserted, updated or unchanged.
    """
    dimension = warehouse.table(FACILITIES)
    now = load_timestamp(loaded_at)
    base_version = dimension.current()
    existing_df = dimension.read()
    details = F.struct(*FACILITY_DETAIL_COLUMNS)
    with Batch(
        warehouse, FACILITIES, feeds.validate_facilities(feed, loaded_at, date_formats)
    ) as batch:
        batch.settle_refused(on_error, token)
        incoming_df = (
            batch.rows.filter(has_verdict(ACCEPTED))
            .groupBy(*FACILITY_NATURAL_KEY)
            .agg(F.max(details).alias("listed"))
        )

        has_changed = F.col("listed").isNotNull() & (F.col("listed") != details)
        updated_df = lookup_join(
            existing_df,
            incoming_df,
            FACILITY_NATURAL_KEY,
            "left",
            spread_by=["datacenter_id"],
        ).withColumns(
            {
                "last_updated": F.when(has_changed, now).otherwise(
                    F.col("last_updated")
                ),
                "listed": F.coalesce("listed", details),
            }
        )
        unmatched_df = incoming_df.join(
            existing_df.select(*FACILITY_NATURAL_KEY).distinct(),
            list(FACILITY_NATURAL_KEY),
            "anti",
        )
        new_df = assign_surrogate_keys(
            unmatched_df,
            "datacenter_id",
            FACILITY_NATURAL_KEY,
            dimension.greatest_key(),
            batch.scratch,
        )

        columns = ["datacenter_id", *FACILITY_NATURAL_KEY, "listed.*", "last_updated"]
        inserted_df = new_df.withColumn("last_updated", now)
        dimension.replace(
            updated_df.select(*columns).unionByName(inserted_df.select(*columns)),
            base=base_version,
        )

    previous_df = existing_df.select("datacenter_id", details.alias("earlier"))
    action = F.when(F.col("earlier").isNull(), "inserted").when(
        F.col("earlier") != details, "updated"
    )
    merged_df = dimension.read().join(previous_df, "datacenter_id", "left")
    return merged_df.select(
        *FACILITIES.columns, action.otherwise("unchanged").alias("action")
    )


def restate_prices(
    warehouse: Warehouse,
    feed: DataFrame,
    *,
    on_error: OnError = OnError.FAIL,
    token: Token | None = None,
    truncate: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Replace all stored prices for each region, day and sector combination in the feed.

    Only the affected monthly partitions are rewritten. Returns the merged fact table with each row's
    ``origin``: stored or feed.
    """
    fact = warehouse.table(PRICES)
    previous_max_key = fact.greatest_key()
    validated_df = feeds.validate_prices(
        feed, warehouse.read(DATES), truncate=truncate, date_formats=date_formats
    )
    with Batch(warehouse, PRICES, validated_df) as batch:
        warn_of_unmatched(batch)
        batch.settle_refused(on_error, token)
        keys_df = batch.scratch.materialize(
            batch.rows.filter(has_verdict(ACCEPTED)).select(*PRICE_GRAIN).distinct()
        )
        partitions = fact.sections_of(keys_df)
        retained_df = lookup_join(
            fact.read(partitions),
            keys_df,
            PRICE_GRAIN,
            "anti",
            spread_by=["price_id"],
            nulls_equal=True,
        )
        fact.replace(
            retained_df.unionByName(batch.accepted()), partitions, base=batch.base
        )
    return fact.read().withColumn(
        "origin",
        F.when(F.col("price_id") > previous_max_key, "feed").otherwise("stored"),
    )


def deduplicate_reloaded_rows(warehouse: Warehouse, table: Table = PRICES) -> DataFrame:
    """Deduplicate rows that differ only in their surrogate key, keeping the first one loaded.

    Only partitions with duplicates are rewritten. Returns the remaining rows with ``copies_removed``.
    """
    target = warehouse.table(table)
    key = table.primary_key
    base_version = target.current()
    grouped = target.read().groupBy(*(name for name in table.columns if name != key))
    deduped_df = materialize(
        grouped.agg(F.min(key).alias(key), (F.count("*") - 1).alias("copies_removed"))
    )
    if partitions := target.sections_of(deduped_df.filter(F.col("copies_removed") > 0)):
        target.replace(
            deduped_df.filter(target.section().isin(*partitions)).drop(
                "copies_removed"
            ),
            partitions,
            base=base_version,
        )
    return deduped_df.select(*table.columns, "copies_removed")
