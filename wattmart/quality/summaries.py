"""Control totals for manual review after the warehouse is initialized or loaded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.measures import total_mwh
from wattmart.operators.rows import union_all
from wattmart.schema.tables import (
    CONSUMPTION_PROJECTIONS,
    DATES,
    FACILITIES,
    PRICE_GRAIN,
    PRICES,
    STATE_SUBSIDIES,
    SUBSIDY_TIMELINE,
)


def calendar_coverage(calendar_df: DataFrame) -> DataFrame:
    """Return the earliest date, latest date and day count."""
    return calendar_df.agg(
        F.min("full_date").alias("earliest_date"),
        F.max("full_date").alias("latest_date"),
        F.count("*").alias("total_days"),
    )


def facility_summary(facilities_df: DataFrame) -> DataFrame:
    """Count the facilities and their distinct companies and states."""
    company_state_counts_df = facilities_df.groupBy("company", "location_state").count()
    return company_state_counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("count"),
        F.count_distinct("company").alias("companies"),
        F.count_distinct("location_state").alias("states"),
    )


def price_summary(prices_df: DataFrame) -> DataFrame:
    """Return the row count, distinct region count and price range in cents."""
    return prices_df.agg(
        F.count("*").alias("count"),
        F.count_distinct("region").alias("states"),
        F.min("price_cents_per_kwh").alias("min_price"),
        F.max("price_cents_per_kwh").alias("max_price"),
    )


def price_grain_summary(prices_df: DataFrame) -> DataFrame:
    """Return the row count, distinct ID count, price range and total sales per region, date and sector."""
    return prices_df.groupBy(*PRICE_GRAIN).agg(
        F.count("*").alias("records"),
        F.count_distinct("price_id").alias("distinct_ids"),
        F.min("price_cents_per_kwh").alias("min_price_cents"),
        F.max("price_cents_per_kwh").alias("max_price_cents"),
        total_mwh("sales_mwh").alias("sales_mwh"),
    )


def disclosed_subsidies(subsidies_df: DataFrame) -> DataFrame:
    """Return the number of states that disclose an annual subsidy, and the total in millions of dollars."""
    amount_column = "annual_subsidy_millions"
    return subsidies_df.agg(
        F.count(amount_column).alias("states"),
        F.sum(amount_column).alias("total_disclosed"),
    )


def timeline_coverage(timeline_df: DataFrame) -> DataFrame:
    """Return the first year, last year and row count of each state's subsidy timeline."""
    return timeline_df.groupBy("state").agg(
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.count("*").alias("records"),
    )


def timeline_counts(timeline_df: DataFrame) -> DataFrame:
    """Count the subsidy timeline rows per state."""
    return timeline_coverage(timeline_df).select("state", "records")


def projection_counts(projections_df: DataFrame) -> DataFrame:
    """Count the actual and projected years."""
    return projections_df.groupBy("data_type").agg(F.count("*").alias("records"))


def control_summaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the four summaries of a newly initialized warehouse into one report."""

    def build_range_columns(start_column: str, end_column: str) -> list[Column]:
        return [
            F.col(start_column).cast("string").alias("range_start"),
            F.col(end_column).cast("string").alias("range_end"),
        ]

    summaries = {
        DATES.name: calendar_coverage(tables[DATES.name]).select(
            F.col("total_days").alias("records"),
            *build_range_columns("earliest_date", "latest_date")
        ),
        STATE_SUBSIDIES.name: disclosed_subsidies(tables[STATE_SUBSIDIES.name]).toDF(
            "records", "total_millions"
        ),
        SUBSIDY_TIMELINE.name: timeline_coverage(tables[SUBSIDY_TIMELINE.name]).select(
            F.col("state").alias("item"),
            "records",
            *build_range_columns("start_year", "end_year")
        ),
        CONSUMPTION_PROJECTIONS.name: projection_counts(
            tables[CONSUMPTION_PROJECTIONS.name]
        ).toDF("item", "records"),
    }
    return _union_with_table_name(summaries).select(
        "table_name", "item", "records", "range_start", "range_end", "total_millions"
    )


def verify_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize six tables, keyed by name, as string-valued metrics. Amounts use half-even rounding."""
    summaries = {
        DATES.name: _unpivot_metrics(
            calendar_coverage(tables[DATES.name]),
            days=F.col("total_days"),
            first_date=F.col("earliest_date"),
            last_date=F.col("latest_date"),
        ),
        FACILITIES.name: _unpivot_metrics(
            facility_summary(tables[FACILITIES.name]),
            facilities=F.col("count"),
            companies=F.col("companies"),
            states=F.col("states"),
        ),
        PRICES.name: _unpivot_metrics(
            price_summary(tables[PRICES.name]),
            records=F.col("count"),
            states=F.col("states"),
            min_price=F.bround("min_price", 2),
            max_price=F.bround("max_price", 2),
        ),
        STATE_SUBSIDIES.name: _unpivot_metrics(
            disclosed_subsidies(tables[STATE_SUBSIDIES.name]),
            states=F.col("states"),
            total_disclosed=F.format_number(F.bround("total_disclosed"), 0),
        ),
        SUBSIDY_TIMELINE.name: _counts_to_metrics(
            timeline_counts(tables[SUBSIDY_TIMELINE.name])
        ),
        CONSUMPTION_PROJECTIONS.name: _counts_to_metrics(
            projection_counts(tables[CONSUMPTION_PROJECTIONS.name])
        ),
    }
    return _union_with_table_name(summaries).select(
        "table_name", "metric", "item", "value"
    )


def _unpivot_metrics(summary_df: DataFrame, **metrics: Column) -> DataFrame:
    string_df = summary_df.select(
        *(value.cast("string").alias(metric) for metric, value in metrics.items())
    )
    return string_df.unpivot([], list(metrics), "metric", "value")


def _counts_to_metrics(counts_df: DataFrame) -> DataFrame:
    item_column, count_column = counts_df.columns
    return counts_df.select(
        F.col(item_column), F.lit("records"), F.col(count_column).cast("string")
    ).toDF("item", "metric", "value")


def _union_with_table_name(summaries: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [df.withColumn("table_name", F.lit(name)) for name, df in summaries.items()]
    )
