import math
from datetime import date
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import frame, physical_plan, rows, run_sql
from wattmart.functions.calendar import in_year_range, date_to_id
from wattmart.models import (
    causal,
    facility_models,
    k_means,
    load_shapes,
    panel,
    price_outlook,
    queries,
)
from wattmart.models.evaluation import area_under_roc
from wattmart.scratch import Scratch
from wattmart.sources.extracts import read_table, read_tables
from wattmart.sqltext import load_shared_sql

PRICE_CENTS_COL = "price_cents_per_kwh"


def price(region: str, month: int, cents: float, sector: str = "residential") -> dict:
    month_start = date(2020 + month // 12, month % 12 + 1, 1)
    return {
        "region": region,
        "date_id": date_to_id(month_start),
        PRICE_CENTS_COL: f"{cents:.4f}",
        "sector": sector,
        "sales_mwh": 73_000,
    }


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_panel_slope_matches_dummy_variable_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    observations_sql = f"""SELECT sector, region, month_start::VARCHAR AS month, avg({PRICE_CENTS_COL}) AS y,
            (SELECT coalesce(sum(capacity_mw), 0) / 1000 FROM datacenters
                WHERE location_state = region AND opening_date <= month_start) AS x
        FROM ({load_shared_sql("dated_prices")}) WHERE sector IS NOT NULL AND {PRICE_CENTS_COL} IS NOT NULL
        GROUP BY sector, region, month_start"""
    expected = []
    for sector, group in (
        run_sql(data_dir, observations_sql).to_pandas().groupby("sector")
    ):
        dummies = pd.get_dummies(group[["region", "month"]]).to_numpy(float)
        values = group[["x", "y"]].to_numpy()
        x, y = (values - dummies @ np.linalg.lstsq(dummies, values)[0]).T
        slope = (
            pytest.approx(x @ y / (x @ x), rel=1e-7)
            if x @ x > 1e-9 * (group.x**2).sum()
            else None
        )
        expected.append((sector, len(group), group.region.nunique(), slope))
    assert rows(queries.price_capacity_panel_fit(spark, data_dir)) == expected


def test_panel_slope_is_null_when_capacity_growth_is_identical_across_regions(spark):
    prices = [
        price(region, month, 10 + month * len(region))
        for region in ("A", "BB")
        for month in range(6)
    ]
    facilities = [
        {"location_state": region, "opening_date": "2020-03-01", "capacity_mw": 50}
        for region in ("A", "BB")
    ]
    fit_df = panel.fit_price_on_capacity(
        frame(spark, "electricity_prices", prices),
        frame(spark, "datacenters", facilities),
    )
    assert rows(fit_df) == [("residential", 12, 2, None)]


def test_forecast_recovers_trend_and_seasonality_despite_outlier(spark):
    def true_price(month: int) -> float:
        return 10 * 1.004**month * (1 + 0.1 * math.sin(month * math.pi / 6))

    history = [
        price("QA", month, true_price(month) * (10 if month == 44 else 1))
        for month in range(48)
        if month != 7
    ]
    short_history = [price("XB", month, 10) for month in range(25, 60)]
    forecasts_df = price_outlook.forecast_prices(
        frame(spark, "electricity_prices", history + short_history)
    ).predictions
    expected = [
        (
            "QA",
            f"2024-{month + 1:02d}-01",
            None,
            pytest.approx(true_price(48 + month), rel=1e-3),
        )
        for month in range(12)
    ]
    assert rows(forecasts_df.drop("sector")) == expected


def test_forecast_beats_mean_baseline_without_holdout_leakage(spark, data_dir):
    prices_df = read_table(spark, data_dir, "electricity_prices")
    doubled_df = prices_df.withColumn(
        PRICE_CENTS_COL,
        F.when(in_year_range(2024, 2024), F.col(PRICE_CENTS_COL) * 2).otherwise(
            F.col(PRICE_CENTS_COL)
        ),
    )
    original = price_outlook.forecast_prices(prices_df)
    perturbed = price_outlook.forecast_prices(doubled_df.repartition(3))
    assert original.scores["held_out_error"] < original.scores["baseline_error"] / 3
    assert rows(original.predictions.drop("actual_cents")) == rows(
        perturbed.predictions.drop("actual_cents")
    )


def test_consumption_estimate_beats_median_baseline_without_target_leakage(
    spark, data_dir
):
    facilities_df, readings_df = read_tables(
        spark, data_dir, "datacenters", "energy_readings"
    )
    result = facility_models.estimate_consumption(facilities_df, readings_df)
    predictions_pdf = result.predictions.toPandas().set_index("datacenter_id")
    error = (
        (predictions_pdf.estimated_mwh - predictions_pdf.observed_mwh).abs()
        / predictions_pdf.observed_mwh
    ).median()
    assert (
        len(predictions_pdf) == facilities_df.count()
        and (predictions_pdf.estimated_mwh > 0).all()
    )
    assert error == pytest.approx(result.scores["held_out_error"], rel=0.02)
    assert error < result.scores["baseline_error"] / 3

    energy = F.col("energy_consumed_mwh")
    inflated_df = readings_df.withColumn(
        "energy_consumed_mwh",
        F.when(F.col("datacenter_id") == 1, energy * 99).otherwise(energy),
    )
    refitted_df = facility_models.estimate_consumption(
        facilities_df, inflated_df
    ).predictions
    assert (
        refitted_df.where("datacenter_id = 1").first().estimated_mwh
        == predictions_pdf.estimated_mwh[1]
    )


def test_classifier_separates_held_out_facilities(spark, data_dir):
    facilities_df, readings_df = read_tables(
        spark, data_dir, "datacenters", "energy_readings"
    )
    result = facility_models.classify_ai_focus(facilities_df, readings_df)
    predictions = rows(result.predictions)
    positive_scores, negative_scores = (
        [score for _, label, score, _ in predictions if label is target]
        for target in (True, False)
    )
    auc = np.mean(
        [(a > b) + (a == b) / 2 for a, b in product(positive_scores, negative_scores)]
    )
    assert auc == pytest.approx(result.scores["held_out_auc"], abs=1e-3) and auc > 0.9
    assert all(
        imputed == (score >= 0.5 if label is None else label)
        for _, label, score, imputed in predictions
    )

    datacenter_id, label, score, _ = next(row for row in predictions if row[1])
    relabelled_df = facilities_df.withColumn(
        "is_ai_focused",
        F.when(F.col("datacenter_id") == datacenter_id, not label).otherwise(
            F.col("is_ai_focused")
        ),
    )
    refitted_df = facility_models.classify_ai_focus(
        relabelled_df, readings_df
    ).predictions
    assert (
        refitted_df.where(F.col("datacenter_id") == datacenter_id)
        .first()
        .ai_probability
        == score
    )


def test_facility_models_handle_minimal_training_data(spark):
    sites = [
        {"datacenter_id": i, "company": f"owner {i}", "is_ai_focused": i == 0 or None}
        for i in range(6)
    ]
    facilities_df = frame(spark, "datacenters", sites)
    readings_df = frame(
        spark,
        "energy_readings",
        [{"datacenter_id": 0, "date_id": 1, "energy_consumed_mwh": 5}],
    )
    estimates = rows(
        facility_models.estimate_consumption(facilities_df, readings_df).predictions,
        "estimated_mwh",
    )
    scores = rows(
        facility_models.classify_ai_focus(facilities_df, readings_df).predictions,
        "ai_probability",
    )
    assert len(estimates) == len(scores) == 6
    assert all(0 <= estimate <= 5 for (estimate,) in estimates) and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_segments_explain_most_weekly_profile_variance_and_are_deterministic(
    spark, data_dir
):
    medians_sql = f"""SELECT datacenter_id, list(usual ORDER BY day_of_week) AS week
        FROM (SELECT datacenter_id, day_of_week, median(total::DOUBLE) AS usual, count(*) AS n
            FROM ({load_shared_sql("daily_totals")}) GROUP BY ALL)
        WHERE n >= 4 AND usual > 0 GROUP BY ALL HAVING count(*) = 7 ORDER BY ALL"""
    expected = run_sql(data_dir, medians_sql).to_pydict()
    profiles = np.array(expected["week"]) / np.mean(
        expected["week"], axis=1, keepdims=True
    )

    readings_df = read_table(spark, data_dir, "energy_readings")
    result = load_shapes.segment_load_profiles(readings_df)
    datacenter_ids, weekend_ratios, segments = map(
        np.array, zip(*rows(result.facilities))
    )
    assert list(datacenter_ids) == expected["datacenter_id"]
    assert weekend_ratios == pytest.approx(profiles[:, 5:].mean(axis=1))

    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert ((profiles - centroids[segments]) ** 2).sum() < 0.35 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert np.array(rows(result.segments)) == pytest.approx(
        np.column_stack([range(4), np.bincount(segments), centroids])
    )
    assert rows(
        load_shapes.segment_load_profiles(readings_df.repartition(5)).facilities
    ) == rows(result.facilities)


def test_weekly_profiles_avoid_shuffle_after_collect_list(spark):
    readings_df = frame(
        spark,
        "energy_readings",
        [{"datacenter_id": 1, "date_id": 1, "energy_consumed_mwh": 1}],
    )
    downstream_plan, _ = physical_plan(
        load_shapes.build_weekly_profiles(readings_df)
    ).split("partial_collect_list")
    assert "Exchange" not in downstream_plan


def test_segmentation_is_scale_invariant(spark):
    constant_readings = [
        {"datacenter_id": scale, "date_id": date_id, "energy_consumed_mwh": scale}
        for scale in (1, 3, 700)
        for date_id in range(1, 29)
    ]
    segmented_df = load_shapes.segment_load_profiles(
        frame(spark, "energy_readings", constant_readings)
    ).facilities
    assert rows(segmented_df) == [(1, 1.0, 0), (3, 1.0, 0), (700, 1.0, 0)]


def test_k_means_matches_brute_force_optimum(spark):
    rng = Random(3)
    points = np.array([(rng.randrange(40) ** 2, rng.randrange(100)) for _ in range(8)])

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            (
                (points[labels == cluster] - points[labels == cluster].mean(axis=0))
                ** 2
            ).sum()
            for cluster in set(labels)
        )

    points_df = frame(spark, "x decimal(9,2), y decimal(9,2)", points.tolist())
    labels_df = points_df.select(
        k_means.assign_cluster(
            ["x", "y"], k_means.fit_centroids(points_df, ["x", "y"], 3)
        )
    )
    min_inertia = min(
        compute_inertia(np.array(labels))
        for labels in product(range(3), repeat=len(points))
    )
    assert compute_inertia(np.ravel(labels_df.collect())) == pytest.approx(min_inertia)


def test_k_means_avoids_sort_and_sums_large_and_negative_decimals_exactly(
    spark, monkeypatch
):
    large_value = 10**24
    points_df = frame(
        spark,
        "x decimal(27,2), y decimal(9,2)",
        [(f"{large_value}.75", -1), (-large_value, "-2.5"), (0, "0.5")] * 3000,
    )
    plans = []
    collect = type(points_df).collect
    materialize = Scratch.materialize
    monkeypatch.setattr(
        type(points_df),
        "collect",
        lambda df: plans.append(physical_plan(df)) or collect(df),
    )
    monkeypatch.setattr(
        Scratch,
        "materialize",
        lambda scratch, df: plans.append(physical_plan(df)) or materialize(scratch, df),
    )
    assert k_means.fit_centroids(points_df.coalesce(1), ["x", "y"], 1, starts=3) == (
        (0.25, -1.0),
    )
    assert plans and not any("Sort" in plan for plan in plans)
    assert k_means.fit_centroids(points_df.limit(0), ["x", "y"], 2) == ()


def test_auc_distinguishes_close_scores(spark):
    predictions = [
        (True, 0.500002),
        (False, 0.500001),
        (True, 0.2),
        (False, 0.2),
        (False, 0.1),
    ]
    assert (
        area_under_roc(
            frame(spark, "label boolean, score double", predictions), "label", "score"
        )
        == (3 + 1.5) / 6
    )


def simulate_price_effect(
    spark,
    effect: float,
    states: int = 30,
    metered: bool = False,
    felt_from: int = 2022,
    seed: int = 6,
):
    """Return simulated price, facility and reading DataFrames, and the true price effect in cents per state.

    Each state sells 876,000 MWh a year, so a facility that draws n MW adds n percent of load from 2022 on.
    Metered facilities all have the same rated capacity, so only their readings distinguish them.
    """
    rng = Random(seed)
    prices = []
    facilities = []
    readings = []
    true_effects = {}
    for i, state in zip(range(states), map("".join, product("ABCDEF", "VWXYZ"))):
        added_mw, base_price = 5 * (i % 6), rng.uniform(8, 20)
        facility = {
            "datacenter_id": i,
            "location_state": state,
            "opening_date": "2022-01-01",
        }
        facilities.append(
            facility | {"capacity_mw": 100 if metered and added_mw else added_mw}
        )
        date_ids = range(1000, 1040) if metered else ()
        readings += [
            {
                "datacenter_id": i,
                "date_id": date_id,
                "energy_consumed_mwh": 24 * added_mw,
            }
            for date_id in date_ids
        ]
        for month in range(60):
            untreated = base_price * 1.05 ** (month // 12)
            treated = untreated * math.exp(
                effect * added_mw / 100 * (2020 + month // 12 >= felt_from)
            )
            prices.append(price(state, month, treated * rng.gauss(1, 0.005)))
        true_effects[state] = treated - untreated
    records = {
        "electricity_prices": prices,
        "datacenters": facilities,
        "energy_readings": readings,
    }
    return [frame(spark, *table) for table in records.items()], true_effects


@pytest.mark.parametrize(
    ("planted", "metered"), [(0.5, False), (0.0, False), (0.5, True)]
)
def test_recovers_simulated_price_effect(spark, planted, metered):
    input_dfs, true_effects = simulate_price_effect(spark, planted, metered=metered)
    estimates = causal.estimate_causal_price_effect(*input_dfs).collect()
    assert len(estimates) == 30 and {row.peer_group for row in estimates} == {0, 1, 2}
    for row in estimates:
        assert row.caused_low_cents <= true_effects[row.state] <= row.caused_high_cents
        assert row.caused_high_cents - row.caused_low_cents < 0.2
        assert abs(row.placebo_slope) < 0.02 and row.note is None


def test_flags_pre_trend_when_prices_rise_before_load(spark):
    early, on_time = (
        causal.estimate_causal_price_effect(
            *simulate_price_effect(spark, 0.5, felt_from=year, seed=1)[0]
        ).first()
        for year in (2021, 2022)
    )
    assert (early.pre_trend, on_time.pre_trend) == (True, False)
    assert early.placebo_slope == pytest.approx(0.5, abs=0.05)


def test_note_explains_missing_interval_or_slope_with_too_few_states(spark):
    two_state_row = causal.estimate_causal_price_effect(
        *simulate_price_effect(spark, 0.5, states=2)[0], peer_groups=1
    ).first()
    assert (
        two_state_row.slope == pytest.approx(0.5, abs=0.15)
        and two_state_row.caused_low_cents is None
        and "no interval" in two_state_row.note
    )
    one_state_row = causal.estimate_causal_price_effect(
        *simulate_price_effect(spark, 0.5, states=1)[0]
    ).first()
    assert one_state_row.slope is None and "no state differs" in one_state_row.note
