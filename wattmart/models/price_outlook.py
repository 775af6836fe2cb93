"""Price projections and forecasts per region and sector. Each series is fitted independently using aggregations."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmart.analytics.prices import PRICE_CENTS_COL, filter_valid_prices
from wattmart.functions.calendar import (
    FIRST_DAY,
    date_from_key,
    in_year_range,
    month_index,
    year_from_key,
)
from wattmart.functions.measures import mean, safe_ratio
from wattmart.models.evaluation import ModelResult, median_relative_errors
from wattmart.scratch import materialize

log = logging.getLogger(__name__)

_SERIES_KEYS = ("region", "sector")


def project_prices(
    prices: DataFrame, last_known: int = 2024, horizon: int = 2030, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares trend to each series' yearly prices and extrapolate from ``last_known`` to ``horizon``."""
    yearly_prices = (
        filter_valid_prices(prices)
        .filter(in_year_range(FIRST_DAY.year, last_known) & F.col("sector").isNotNull())
        .groupBy(*_SERIES_KEYS, (year_from_key() - last_known).alias("offset"))
        .agg(mean(PRICE_CENTS_COL).alias("cents"))
    )
    trends = yearly_prices.groupBy(*_SERIES_KEYS).agg(
        F.count("*").cast("int").alias("years_fitted"),
        F.regr_slope("cents", "offset").alias("slope"),
        F.regr_intercept("cents", "offset").alias("intercept"),
        F.max(F.when(F.col("offset") == 0, F.col("cents"))).alias("latest"),
    )
    projected = F.col("intercept") + F.col("slope") * (F.col("year") - last_known)
    return (
        trends.filter(F.col("years_fitted") >= min_years)
        .withColumn(
            "year", F.explode(F.sequence(F.lit(last_known + 1), F.lit(horizon)))
        )
        .select(
            *_SERIES_KEYS,
            "year",
            "years_fitted",
            projected.alias("projected_cents"),
            safe_ratio(projected, F.col("latest")).alias(f"ratio_to_{last_known}"),
        )
    )


def forecast_prices(
    prices: DataFrame, year: int = 2024, min_months: int = 24
) -> ModelResult:
    """Forecast the twelve months of ``year`` from earlier years and evaluate against the actual prices.

    Log price is modelled as level + trend + seasonality. Each component is a median, for robustness to
    erroneous prices: the trend is estimated from year-over-year changes, the seasonality from the
    detrended series, and the level from the last twelve observed months.
    """
    monthly_prices = (
        prices.filter(
            in_year_range(FIRST_DAY.year, year)
            & F.col("sector").isNotNull()
            & (F.col(PRICE_CENTS_COL) > 0)
        )
        .groupBy(*_SERIES_KEYS, (month_index(date_from_key()) - year * 12).alias("t"))
        .agg(mean(PRICE_CENTS_COL).alias("cents"))
    )
    t, is_training = F.col("t"), F.col("t") < 0
    series_window = Window.partitionBy(*_SERIES_KEYS)
    month_window = Window.partitionBy(*_SERIES_KEYS, "month")
    yoy_window = month_window.orderBy(t)
    components = (
        monthly_prices.withColumn(
            "age", F.count_if(is_training).over(series_window.orderBy(t.desc()))
        )
        .withColumns(
            {"month": F.pmod(t, F.lit(12)), "y": F.when(is_training, F.log("cents"))}
        )
        .withColumn(
            "pace",
            (F.col("y") - F.lag("y").over(yoy_window))
            / (t - F.lag(t).over(yoy_window)),
        )
        .withColumn("trend", F.median("pace").over(series_window))
        .withColumn("flat", F.col("y") - F.col("trend") * t)
        .withColumn(
            "season",
            F.median("flat").over(month_window) - F.median("flat").over(series_window),
        )
    )
    models = components.groupBy(*_SERIES_KEYS).agg(
        F.count("y").alias("months"),
        F.avg(F.when(is_training, F.col("cents"))).alias("baseline"),
        F.max("trend").alias("trend"),
        F.median(F.when(F.col("age") <= 12, F.col("flat") - F.col("season"))).alias(
            "level"
        ),
        F.array(
            *(
                F.max(F.when(F.col("month") == month, F.col("season")))
                for month in range(12)
            )
        ).alias("seasons"),
        F.array(
            *(F.max(F.when(t == month, F.col("cents"))) for month in range(12))
        ).alias("actuals"),
    )
    holdout = models.filter(F.col("months") >= min_months).select(
        "*", F.posexplode("actuals").alias("t", "actual_cents")
    )
    forecast = F.exp(
        F.col("level") + F.zeroifnull("trend") * t + F.zeroifnull(F.get("seasons", t))
    )
    forecasts = materialize(
        holdout.select(
            *_SERIES_KEYS,
            F.make_date(F.lit(year), t + 1, F.lit(1)).alias("month_start"),
            "actual_cents",
            forecast.alias("forecast_cents"),
            "baseline",
        )
    )
    candidates = {
        "held_out_error": F.col("forecast_cents"),
        "baseline_error": F.col("baseline"),
    }
    scores = median_relative_errors(forecasts, "actual_cents", candidates)
    log.info("median relative error of the price forecast for %d: %s", year, scores)
    return ModelResult(forecasts.drop("baseline"), scores)
