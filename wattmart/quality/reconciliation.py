"""Reconcile an incoming price batch against the stored prices before merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.functions.calendar import in_calendar_range
from wattmart.functions.measures import total_mwh
from wattmart.schema.tables import PRICE_GRAIN
from wattmart.scratch import materialize

_COMPARED_COLUMNS = ("price_per_kwh", "price_cents_per_kwh", "sales_mwh")


def reconcile_prices(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare typed feed rows with the stored rows for the same dates, per region, date and sector.

    Sellers have no key, so the two sides are compared as multisets: they match if each distinct row
    occurs equally often in both. Comparing these counts avoids a row-level join.
    """
    incoming_df = materialize(
        incoming_df.select(
            *PRICE_GRAIN, *_COMPARED_COLUMNS, F.lit(True).alias("is_feed")
        )
    )
    feed_dates_df = incoming_df.filter(in_calendar_range()).select("date_id").distinct()
    stored_df = stored_df.select(
        *PRICE_GRAIN, *_COMPARED_COLUMNS, F.lit(False).alias("is_feed")
    )
    # Safe to broadcast: the number of dates is bounded by the calendar range.
    stored_df = stored_df.join(F.broadcast(feed_dates_df), "date_id", "semi")

    source_filters = {"stored": ~F.col("is_feed"), "feed": F.col("is_feed")}
    counts_df = (
        incoming_df.unionByName(stored_df)
        .groupBy(*PRICE_GRAIN, *_COMPARED_COLUMNS)
        .agg(
            *(
                F.count_if(condition).alias(source)
                for source, condition in source_filters.items()
            )
        )
    )
    status = (
        F.when(F.sum("feed") == 0, "only_stored")
        .when(F.sum("stored") == 0, "only_feed")
        .when(F.bool_and(F.col("stored") == F.col("feed")), "same")
        .otherwise("changed")
    )
    sales_by_source = {
        source: F.when(F.col(source) > 0, F.col("sales_mwh") * F.col(source))
        for source in source_filters
    }
    return counts_df.groupBy(*PRICE_GRAIN).agg(
        *(F.sum(source).alias(f"{source}_rows") for source in source_filters),
        *(
            total_mwh(sales_by_source[source]).alias(f"{source}_sales_mwh")
            for source in source_filters
        ),
        status.alias("status"),
    )
