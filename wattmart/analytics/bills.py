"""Monthly household electricity bills and the effect of price on their year-over-year change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattmart.analytics.consumption import KWH_PER_MWH
from wattmart.analytics.prices import PRICE_CENTS_COL, RESIDENTIAL_SECTOR
from wattmart.functions import cells
from wattmart.functions.calendar import month_index, month_start_from_key
from wattmart.functions.measures import safe_ratio, weighted_mean

CENTS_PER_DOLLAR = 100
# Price file columns that are needed to compute bills but are not stored in the price fact table.
FILING_COLUMNS = ("utility", "customers", "published_at")


def household_bills(filings: DataFrame) -> DataFrame:
    """Compute each state's mean monthly bill, its prior-year bill, and the bill at the prior-year price.

    ``filings`` has the price fact columns plus ``FILING_COLUMNS``. Utilities revise their figures, so
    only each utility's latest valid filing per state and month is used. Both comparison columns are null
    if the state has no filing twelve months earlier.
    """
    sales = F.col("sales_mwh")
    customers = F.col("customers")
    monthly = (
        _get_latest_filings(filings)
        .groupBy("state", "month_start")
        .agg(
            F.sum(customers).cast("long").alias("households"),
            safe_ratio(F.sum(sales) * KWH_PER_MWH, F.sum(customers)).alias(
                "kwh_per_household"
            ),
            weighted_mean(F.col(PRICE_CENTS_COL), sales).alias("price_cents"),
        )
    )
    prior_year_window = (
        Window.partitionBy("state")
        .orderBy(month_index("month_start"))
        .rangeBetween(-12, -12)
    )
    price_to_bill_factor = F.col("kwh_per_household") / CENTS_PER_DOLLAR
    return monthly.withColumn(
        "bill_usd", F.col("price_cents") * price_to_bill_factor
    ).withColumns(
        {
            "bill_year_before_usd": F.max("bill_usd").over(prior_year_window),
            "bill_at_old_price_usd": F.max("price_cents").over(prior_year_window)
            * price_to_bill_factor,
        }
    )


def _get_latest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest valid residential filing per utility, state and month.

    Null or unparseable timestamps sort earliest. Ties are broken by highest price, then sales, then customers.
    """
    parsed = filings.withColumns(
        {
            "customers": cells.to_decimal(F.col("customers"), DecimalType(15, 0)),
            "published_at": cells.to_timestamp(F.col("published_at")),
        }
    )
    is_valid = (
        (F.col("sector") == RESIDENTIAL_SECTOR)
        & (F.col("sales_mwh") > 0)
        & (F.col("customers") > 0)
    )
    return (
        parsed.dropna(subset=["utility", PRICE_CENTS_COL])
        .filter(is_valid)
        .groupBy(
            "utility",
            F.col("region").alias("state"),
            month_start_from_key().alias("month_start"),
        )
        .agg(
            F.max(
                F.struct("published_at", PRICE_CENTS_COL, "sales_mwh", "customers")
            ).alias("latest")
        )
        .select("state", "month_start", "latest.*")
    )
