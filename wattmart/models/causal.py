"""Estimate how much of each state's residential price increase is attributable to datacenter growth.

The design is difference-in-differences with a continuous treatment. States with similar baseline prices
form a peer group. Each year, a state's price change and added datacenter load are both demeaned within
its peer group, which removes state fixed effects and shocks common to the group. Regressing the price
change on the load change gives the effect per unit of load.

The estimate is causal only under parallel trends: without new datacenters, a state's prices would have
tracked its peers'. It is biased if developers choose states whose prices would rise or fall anyway.
A placebo test checks for this: next year's added load cannot have affected this year's prices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattmart.analytics.prices import PRICE_CENTS_COL, RESIDENTIAL_SECTOR
from wattmart.functions.calendar import (
    FIRST_DAY,
    LAST_DAY,
    month_index,
    in_calendar_range,
    year_from_key,
)
from wattmart.functions.measures import HOURS_PER_DAY, mean, safe_ratio
from wattmart.models.facility_models import summarize_metered_usage
from wattmart.operators.series import running_totals
from wattmart.scratch import materialize

_STATE_CODE_PATTERN = r"\A[A-Z]{2}\z"
_DAYS_PER_YEAR = 365
# A sum of squared excess load below this threshold is treated as rounding noise.
_VARIATION_EPSILON = 1e-18
_EXACT_DECIMAL = DecimalType(25, 10)


@dataclass(frozen=True)
class EffectEstimate:
    """The change in log price for added load equal to 100% of a state's sales, with its confidence interval.

    ``note`` explains why the slope or the interval is missing.
    """

    slope: float | None = None
    low: float | None = None
    high: float | None = None
    note: str | None = None


def estimate_causal_price_effect(
    prices: DataFrame,
    facilities: DataFrame,
    readings: DataFrame,
    peer_groups: int = 3,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each state's price increase, counterfactual price without added load, and estimated effect.

    ``caused_low_cents`` and ``caused_high_cents`` are the effect's confidence bounds; if they or the estimate
    are null, ``note`` explains why. ``slope`` is the pooled effect and ``placebo_slope`` is the coefficient on
    next year's load. ``pre_trend`` is true if the placebo interval excludes zero, which casts doubt on the results.
    """
    changes = materialize(
        _demean_by_peer_group(
            build_state_year_panel(prices, facilities, readings), peer_groups
        )
    )
    effect = _estimate_pooled_effect(changes, ["excess_load"], confidence)
    placebo = _estimate_pooled_effect(
        changes, ["next_excess_load", "excess_load"], confidence
    )
    state_summary = changes.groupBy("state", "peer_group").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.exp(F.min_by("log_price", "year")).alias("first_cents"),
        F.exp(F.max_by("log_price", "year")).alias("last_cents"),
        (100 * F.expm1(F.sum("peer_price_change"))).alias("peer_rise_pct"),
        (100 * (F.max_by("load", "year") - F.min_by("load", "year"))).alias(
            "added_load_pct"
        ),
    )
    last_price = F.col("last_cents")
    price_increase = F.col("last_cents") - F.col("first_cents")

    def effect_in_cents(slope: float | None) -> Column:
        return last_price * -F.expm1(
            -F.lit(slope).cast("double") * F.col("added_load_pct") / 100
        )

    return state_summary.select(
        "*",
        price_increase.alias("rise_cents"),
        (last_price - effect_in_cents(effect.slope)).alias("counterfactual_cents"),
        effect_in_cents(effect.slope).alias("caused_cents"),
        effect_in_cents(effect.low).alias("caused_low_cents"),
        effect_in_cents(effect.high).alias("caused_high_cents"),
        safe_ratio(effect_in_cents(effect.slope), price_increase).alias(
            "caused_share_of_rise"
        ),
        F.lit(effect.slope).cast("double").alias("slope"),
        F.lit(placebo.slope).cast("double").alias("placebo_slope"),
        F.lit(None if placebo.note else not placebo.low <= 0 <= placebo.high)
        .cast("boolean")
        .alias("pre_trend"),
        F.lit(effect.note).cast("string").alias("note"),
    )


def build_state_year_panel(
    prices: DataFrame, facilities: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the mean residential ``log_price`` and datacenter ``load`` for each state and year.

    Load is a fraction of the state's first-year sales, a baseline that later growth cannot affect.
    """
    residential_log_price = F.when(
        F.col("sector") == RESIDENTIAL_SECTOR, F.log(PRICE_CENTS_COL)
    ).cast(_EXACT_DECIMAL)
    yearly_prices = (
        prices.filter(in_calendar_range())
        .groupBy(F.col("region").alias("state"), year_from_key().alias("year"))
        .agg(
            mean(residential_log_price).alias("log_price"),
            F.sum("sales_mwh").alias("sales"),
        )
        .filter(
            F.col("state").rlike(_STATE_CODE_PATTERN)
            & F.col("log_price").isNotNull()
            & (F.col("sales") > 0)
        )
    )
    baseline_sales = F.first("sales").over(Window.partitionBy("state").orderBy("year"))
    panel = yearly_prices.join(
        _estimate_yearly_demand(facilities, readings), ["state", "year"], "left"
    )
    return panel.select(
        "state",
        "year",
        "log_price",
        safe_ratio(F.zeroifnull("demand_mwh"), baseline_sales).alias("load"),
    )


def _estimate_yearly_demand(facilities: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate the yearly energy demand of each state's open facilities.

    Meter coverage has gaps, so summing readings would confound reporting with growth. Instead, each facility
    contributes its mean daily usage from its opening on, imputed from capacity and fleet utilization if unmetered.
    """
    facility_usage = facilities.join(
        summarize_metered_usage(readings), "datacenter_id", "left"
    )
    observed = F.col("observed_mwh").cast(_EXACT_DECIMAL)
    capacity = F.greatest("capacity_mw", F.lit(0))
    metered_with_capacity = facility_usage.filter(observed.isNotNull() & (capacity > 0))
    mwh_per_mw = F.coalesce(
        metered_with_capacity.agg(
            safe_ratio(F.sum(observed), F.sum(capacity))
        ).scalar(),
        F.lit(HOURS_PER_DAY),
    )
    openings = facility_usage.filter(F.col("opening_date").isNotNull()).select(
        F.col("location_state").alias("state"),
        month_index("opening_date").alias("month"),
        F.coalesce(observed, (capacity * mwh_per_mw).cast(_EXACT_DECIMAL)).alias(
            "daily_mwh"
        ),
    )
    monthly_demand = running_totals(
        openings,
        ["state"],
        "month",
        ["daily_mwh"],
        FIRST_DAY.year * 12,
        LAST_DAY.year * 12 + 11,
    )
    year = F.floor(F.col("month") / 12).cast("int").alias("year")
    return monthly_demand.groupBy("state", year).agg(
        (mean("running_daily_mwh") * _DAYS_PER_YEAR).alias("demand_mwh")
    )


def _demean_by_peer_group(panel: DataFrame, peer_groups: int) -> DataFrame:
    """Add ``peer_group`` and the year-over-year price and load changes, demeaned by peer group and year."""
    panel = materialize(panel)
    state_window = Window.partitionBy("state").orderBy("year")
    baseline_prices = panel.groupBy("state").agg(
        F.min_by("log_price", "year").alias("start")
    )
    quantiles = baseline_prices.agg(
        F.percentile("start", [i / peer_groups for i in range(1, peer_groups + 1)])
    ).scalar()

    def yoy_change(column: str) -> Column:
        return F.when(
            F.lag("year").over(state_window) == F.col("year") - 1,
            F.col(column) - F.lag(column).over(state_window),
        )

    changes = panel.withColumns(
        {
            "start": F.first("log_price").over(state_window),
            "cuts": quantiles,
            "price_change": yoy_change("log_price"),
            "load_change": yoy_change("load"),
        }
    ).withColumn(
        "peer_group",
        F.size(F.filter("cuts", lambda quantile: quantile < F.col("start"))),
    )
    peer_window = Window.partitionBy("peer_group", "year").orderBy("state")
    peer_window = peer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    demeaned = changes.select(
        *panel.columns,
        "peer_group",
        F.avg("price_change").over(peer_window).alias("peer_price_change"),
        (F.col("price_change") - F.avg("price_change").over(peer_window)).alias(
            "excess_price"
        ),
        (F.col("load_change") - F.avg("load_change").over(peer_window)).alias(
            "excess_load"
        ),
    )
    return demeaned.withColumn(
        "next_excess_load", F.lead("excess_load").over(state_window)
    )


def _estimate_pooled_effect(
    changes: DataFrame, regressors: Sequence[str], confidence: float
) -> EffectEstimate:
    """Estimate the OLS slope on the first regressor, controlling for the others, with a jackknife confidence interval.

    Observations within a state are correlated, and one large state can dominate the estimate. The
    leave-one-state-out jackknife accounts for both. Only a few sums per state are collected to the driver.
    """
    columns = [*regressors, "excess_price"]
    cross_products = (
        F.sum(F.col(left) * F.col(right)) for left in regressors for right in columns
    )
    state_rows = sorted(
        changes.dropna(subset=columns).groupBy("state").agg(*cross_products).collect()
    )
    state_sums = np.array([row[1:] for row in state_rows]).reshape(
        -1, len(regressors), len(columns)
    )
    state_sums = state_sums[
        np.abs(state_sums[..., :-1]).max(axis=(1, 2)) > _VARIATION_EPSILON
    ]

    def fit_slope(sums: np.ndarray) -> float | None:
        total = sums.sum(axis=0)
        is_full_rank = np.linalg.matrix_rank(total[:, :-1]) == len(regressors)
        return (
            float(np.linalg.solve(total[:, :-1], total[:, -1])[0])
            if is_full_rank
            else None
        )

    if (slope := fit_slope(state_sums)) is None:
        return EffectEstimate(note="no state differs from its peers in added load")
    jackknife_slopes = [
        fit_slope(np.delete(state_sums, left_out, axis=0))
        for left_out in range(len(state_sums))
    ]
    # Two peers have opposite demeaned values, so each gives the same slope and the jackknife variance is zero.
    if None in jackknife_slopes or len(state_sums) < 3:
        return EffectEstimate(
            slope, note="the slope rests on a single comparison, so it has no interval"
        )
    sum_of_squares = math.fsum((estimate - slope) ** 2 for estimate in jackknife_slopes)
    dof = len(state_sums) - 1
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    t_critical = (
        z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
    )
    margin = t_critical * math.sqrt(sum_of_squares * dof / len(state_sums))
    return EffectEstimate(slope, slope - margin, slope + margin)
