"""Panel regression of price on operating datacenter capacity, with region and month fixed effects.

The panel is unbalanced, so subtracting region and month means would not remove both effects. Region
effects are removed by demeaning within each region. Month effects are then solved for exactly, from
a cross-product matrix whose size depends only on the calendar (the Frisch-Waugh theorem).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.analytics.prices import PRICE_CENTS_COL, filter_valid_prices
from wattmart.functions.calendar import FIRST_DAY, LAST_DAY, date_from_key, month_index
from wattmart.functions.measures import mean
from wattmart.operators.series import running_totals

MW_PER_GW = 1000

# Capacity is treated as collinear with the fixed effects if they leave less than this share of its sum of squares.
COLLINEARITY_TOLERANCE = 1e-9

_NUM_MONTHS = (LAST_DAY.year - FIRST_DAY.year + 1) * 12


def build_price_capacity_panel(prices: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return mean price (``cents``) and start-of-month capacity (``gw``) per sector, region and zero-based ``month``."""
    monthly_prices = (
        filter_valid_prices(prices)
        .where(F.col("sector").isNotNull())
        .groupBy("sector", "region", _month_index(date_from_key()).alias("month"))
        .agg(mean(PRICE_CENTS_COL).alias("cents"))
    )
    first_full_month = _month_index(F.date_sub("opening_date", 1)) + 1
    openings = facilities.where(F.col("opening_date").isNotNull()).select(
        F.col("location_state").alias("region"),
        first_full_month.alias("month"),
        F.col("capacity_mw").alias("mw"),
    )
    capacity = running_totals(openings, ["region"], "month", ["mw"], 0, _NUM_MONTHS - 1)
    gigawatts = F.zeroifnull("running_mw").cast("double") / MW_PER_GW
    return monthly_prices.join(capacity, ["region", "month"], "left").select(
        *monthly_prices.columns, gigawatts.alias("gw")
    )


def fit_price_on_capacity(prices: DataFrame, facilities: DataFrame) -> DataFrame:
    """Fit each sector's OLS slope, ``cents_per_gw``. It is null if capacity is collinear with the fixed effects."""
    region_series = (
        build_price_capacity_panel(prices, facilities)
        .groupBy("sector", "region")
        .agg(F.collect_list(F.struct("month", "gw", "cents")).alias("rows"))
        .select("sector", "rows.month", "rows.gw", "rows.cents")
    )
    # The matrix has one row and column per month, then capacity (x) and price (y). An extra row holds totals.
    num_months = _NUM_MONTHS
    tolerance = COLLINEARITY_TOLERANCE
    x_idx = num_months
    y_idx = num_months + 1
    totals_idx = num_months + 2

    def compute_cross_products(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sector, regions in batch.groupby("sector"):
                matrix = np.zeros((totals_idx + 1, totals_idx))
                for month, gw, cents in zip(
                    regions["month"], regions["gw"], regions["cents"]
                ):
                    design = np.column_stack([np.eye(len(month)), gw, cents])
                    design -= design.mean(axis=0)
                    indices = [*month, x_idx, y_idx]
                    matrix[np.ix_(indices, indices)] += design.T @ design
                    matrix[totals_idx, :3] += len(month), 1, gw @ gw
                row, column = matrix.nonzero()
                yield pd.DataFrame(
                    {
                        "sector": sector,
                        "row": row,
                        "column": column,
                        "value": matrix[row, column],
                    }
                )

    def solve_slope(entries: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((totals_idx + 1, totals_idx))
        matrix[entries["row"], entries["column"]] = entries["value"]
        num_observations, num_regions, sum_of_squares = matrix[totals_idx, :3]
        month_effects = np.linalg.lstsq(
            matrix[:num_months, :num_months], matrix[:num_months, x_idx], rcond=1e-12
        )[0]
        residual_xx, residual_xy = (
            matrix[x_idx, [x_idx, y_idx]]
            - month_effects @ matrix[:num_months, [x_idx, y_idx]]
        )
        slope = (
            residual_xy / residual_xx
            if residual_xx > tolerance * sum_of_squares
            else None
        )
        return pd.DataFrame(
            [
                (
                    entries["sector"].iloc[0],
                    int(num_observations),
                    int(num_regions),
                    slope,
                )
            ]
        )

    return (
        region_series.mapInPandas(
            compute_cross_products, "sector string, row long, column long, value double"
        )
        .groupBy("sector", "row", "column")
        .agg(F.sum("value").alias("value"))
        .groupBy("sector")
        .applyInPandas(
            solve_slope,
            "sector string, observations long, regions long, cents_per_gw double",
        )
    )


def _month_index(day: Column) -> Column:
    return month_index(day) - FIRST_DAY.year * 12
