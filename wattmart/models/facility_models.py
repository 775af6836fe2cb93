"""Facility-level models: daily energy consumption regression and AI-focus classification."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.analytics.consumption import ENERGY_COL
from wattmart.functions.calendar import FIRST_DAY, in_calendar_range
from wattmart.functions.measures import HOURS_PER_DAY, safe_ratio
from wattmart.models.evaluation import (
    ModelResult,
    area_under_roc,
    cross_fit,
    median_relative_errors,
)

log = logging.getLogger(__name__)

# PUE values outside this range are metering errors and do not reflect the facility's efficiency.
PLAUSIBLE_PUE_RANGE = (1, 4)

# Partial sums reach the solver in nondeterministic order. Round the results to remove floating-point noise.
_DECIMALS = 6


def estimate_consumption(facilities: DataFrame, readings: DataFrame) -> ModelResult:
    """Predict each facility's mean daily energy from its attributes using log-linear regression."""
    observed = F.col("observed_mwh")
    features = _attribute_features() | _known("ai", F.col("is_ai_focused").cast("int"))
    fitted = cross_fit(
        _join_metered_usage(facilities, readings),
        features,
        F.log(observed),
        _site_group_key(),
        lambda: LinearRegression(solver="normal", regParam=1e-3),
    )
    estimate = F.coalesce(F.exp(_clamp(F.col("margin"), -30, 30)), F.lit(0.0))
    predictions = fitted.select(
        "datacenter_id", observed, F.round(estimate, _DECIMALS).alias("estimated_mwh")
    )

    median_mwh = predictions.agg(F.percentile_approx(observed, 0.5)).first()[0]
    candidates = {
        "held_out_error": F.col("estimated_mwh"),
        "baseline_error": F.lit(median_mwh),
    }
    scores = median_relative_errors(predictions, "observed_mwh", candidates)
    log.info("median relative error of the consumption estimate: %s", scores)
    return ModelResult(predictions, scores)


def classify_ai_focus(facilities: DataFrame, readings: DataFrame) -> ModelResult:
    """Predict each facility's probability of being AI-focused and impute the flag where it is null.

    AI-focused facilities tend to be large and new, with high utilization and low cooling overhead.
    """
    flag = F.col("is_ai_focused")
    utilization = safe_ratio(
        F.col("observed_mwh"), F.col("capacity_mw") * HOURS_PER_DAY
    )
    features = (
        _attribute_features()
        | _known("load", _clamp(utilization, 0, 1.5))
        | _known("pue", F.col("mean_pue"))
    )
    fitted = cross_fit(
        _join_metered_usage(facilities, readings),
        features,
        flag.cast("int"),
        _site_group_key(),
        lambda: LogisticRegression(family="binomial", regParam=1e-3, maxIter=25),
    )
    probability = F.round(1 / (1 + F.exp(-F.coalesce("margin", F.lit(0.0)))), _DECIMALS)
    predictions = fitted.select(
        "datacenter_id",
        flag,
        probability.alias("ai_probability"),
        F.coalesce(flag, probability >= 0.5).alias("filled_flag"),
    )
    scores = {
        "held_out_auc": area_under_roc(predictions, "is_ai_focused", "ai_probability")
    }
    log.info("AI focus classifier: %s", scores)
    return ModelResult(predictions, scores)


def summarize_metered_usage(readings: DataFrame) -> DataFrame:
    """Return each facility's mean daily energy (``observed_mwh``) and ``mean_pue``, using positive readings only."""
    pue = F.when(F.col("pue_ratio").between(*PLAUSIBLE_PUE_RANGE), F.col("pue_ratio"))
    return (
        readings.filter(in_calendar_range() & (F.col(ENERGY_COL) > 0))
        .groupBy("datacenter_id")
        .agg(
            safe_ratio(F.sum(ENERGY_COL), F.count_distinct("date_id")).alias(
                "observed_mwh"
            ),
            safe_ratio(F.sum(pue), F.count(pue)).alias("mean_pue"),
        )
    )


def _join_metered_usage(facilities: DataFrame, readings: DataFrame) -> DataFrame:
    return facilities.drop("name", "last_updated").join(
        summarize_metered_usage(readings), "datacenter_id", "left"
    )


def _site_group_key() -> Column:
    """Return a group key that keeps reloaded duplicates of a facility in the same fold to prevent leakage."""
    return F.struct(
        "company", "location_state", "latitude", "longitude", "opening_date"
    )


def _attribute_features() -> dict[str, Column]:
    return (
        _known("capacity", F.log("capacity_mw"))
        | _known("opening", _clamp(F.year("opening_date") - FIRST_DAY.year, -30, 15))
        | _known("renewable", _clamp(F.col("renewable_energy_pct"), 0, 100))
    )


def _known(name: str, value: Column) -> dict[str, Column]:
    """Encode a nullable feature as a zero-imputed value plus a missing-value indicator."""
    return {
        name: F.coalesce(value, F.lit(0)),
        f"{name}_unknown": value.isNull().cast("int"),
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
