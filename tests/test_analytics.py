from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, frame, physical_plan, rows, run_sql
from wattmart.analytics import (
    consumption,
    daily_series,
    estimates,
    outlook,
    queries,
    subsidies,
)
from wattmart.sources.extracts import read_tables
from wattmart.sqltext import load_shared_sql


def create_daily_readings_df(spark, series: dict[int, list]):
    """Create one reading per facility per day, starting at the first calendar day. None marks a missing value."""
    records = [
        {
            "datacenter_id": facility_id,
            "date_id": date_id,
            "energy_consumed_mwh": energy,
        }
        for facility_id, values in series.items()
        for date_id, energy in enumerate(values, start=1)
    ]
    return frame(spark, "energy_readings", records)


def test_growth_metrics_match_published_figures(spark):
    """Check subsidy growth, national price increases and net return per dollar against published figures."""
    subsidies_df = frame(
        spark,
        "old decimal(10,2), new decimal(10,2)",
        [(130, 1000), (10, 370), (1.4, 19), (None, 732)],
    )
    assert [
        change
        for *_, change in rows(subsidies.period_growth(subsidies_df, "old", "new"))
    ] == [None, 1257, 3600, 669]

    cents_by_year = dict(
        zip(range(2024, 2031), [13.73, 14.10, 14.50, 14.90, 15.30, 15.60, 15.83])
    )
    projections_df = frame(
        spark,
        "price_projections",
        [{"year": y, "national_avg_price_cents": c} for y, c in cents_by_year.items()],
    )
    increases = [
        increase for *_, increase in rows(outlook.base_year_increase(projections_df))
    ]
    assert increases == ["0.0", "2.7", "5.6", "8.5", "11.4", "13.6", "15.3"]

    roi_df = frame(
        spark,
        "state_subsidies",
        [{"roi_per_dollar": 0.48, "annual_subsidy_millions": 100}],
    )
    assert rows(subsidies.net_subsidy_return(roi_df), "net_return", "net_millions") == [
        ("-0.52", "-52.0000")
    ]


def test_base_year_increase_is_computed_per_key(spark):
    values = [
        ("a", 2024, None, 10),
        ("a", 2025, None, 11),
        ("b", 2024, None, 20),
        ("b", 2025, None, 11),
        ("c", 2025, None, 1),
    ]
    projections_df = frame(
        spark, "k string, year int, data_type string, v decimal(10,2)", values
    )
    increases_df = outlook.base_year_increase(projections_df, "v", keys=["k"]).filter(
        "year = 2025"
    )
    assert rows(increases_df, "k", "increase_pct") == [
        ("a", "10.0"),
        ("b", "-45.0"),
        ("c", None),
    ]


def test_renewable_claim_gap_of_exactly_ten_points_is_consistent(spark):
    claims = [
        {"datacenter_id": i, "renewable_energy_pct": pct}
        for i, pct in enumerate(["40", "40.01", "20", "19.99", None])
    ]
    readings = [
        {
            "datacenter_id": i,
            "energy_consumed_mwh": "0.1",
            "renewable_energy_mwh": "0.03",
        }
        for i in range(5)
    ]
    gaps_df = consumption.renewable_claim_gap(
        frame(spark, "datacenters", claims), frame(spark, "energy_readings", readings)
    )
    assert [row[-1] for row in rows(gaps_df)] == [
        "consistent",
        "overstated",
        "consistent",
        "understated",
        "unknown",
    ]


def test_spike_must_strictly_exceed_twice_the_median(spark):
    baseline = ["0.1"] * 7 + ["0.2"] * 7
    series = {
        1: [*baseline, "0.3"],
        2: [*baseline, "0.31"],
        3: [*baseline, "0.07"],
        4: [*baseline[1:], 9],
        5: [*baseline, *[None] * 15, 9],
    }
    anomalies_df = daily_series.consumption_spikes(
        create_daily_readings_df(spark, series)
    )
    assert rows(anomalies_df, "datacenter_id", "baseline_mwh", "kind") == [
        (2, 0.15, "spike"),
        (3, 0.15, "drop"),
    ]


def test_change_points_match_exact_least_squares(spark):
    def squared_error(segment: list) -> Fraction:
        return sum(value * value for value in segment) - sum(segment) ** 2 / len(
            segment
        )

    rng = Random(5)
    levels = ["0.01", "0.1", "987654321.07", "9999999999999.99"]
    series = {
        i: [rng.choice(["0", levels[i % 4]]) for _ in range(rng.randrange(4, 13))]
        for i in range(400)
    }
    series |= {-1: ["3.3"] * 9, -2: ["1", "2", "3"]}
    expected = {}
    for facility_id, raw_values in series.items():
        values = [Fraction(raw_value) for raw_value in raw_values]
        if splits := range(2, len(values) - 1):
            best_split = min(
                splits,
                key=lambda i: squared_error(values[:i]) + squared_error(values[i:]),
            )
            expected[facility_id] = f"2020-01-{best_split + 1:02d}"
    change_points_df = daily_series.consumption_change_points(
        create_daily_readings_df(spark, series), min_run=2
    )
    assert dict(rows(change_points_df, "datacenter_id", "change_date")) == expected


def test_change_point_ties_are_exact_beyond_decimal_precision(spark):
    # Splits after day 1 and day 5 have equal squared error, so the tie must resolve to the earlier one.
    pattern = [8, 3, 3, 3, 3, 0, 0, 0, 0, 0]
    scales = [Random(seed).randrange(10**19, 10**20) for seed in range(40)]
    records = [
        (i, day, level * scale)
        for i, scale in enumerate(scales)
        for day, level in enumerate(pattern, start=1)
    ]
    readings_df = frame(
        spark,
        "datacenter_id long, date_id int, energy_consumed_mwh decimal(25,2)",
        records,
    )
    assert set(
        rows(
            daily_series.consumption_change_points(readings_df, min_run=1),
            "change_date",
        )
    ) == {("2020-01-02",)}


def test_sketch_estimates_match_exact_counts_for_every_period(spark, data_dir):
    period_starts = {
        level: f"date_trunc('{level}', full_date)::DATE"
        for level in ("month", "quarter", "year")
    }
    level_queries = [
        f"""SELECT '{level}' AS level, {start} AS period_start, count(*) AS readings,
            count(DISTINCT datacenter_id) AS facilities
        FROM ({load_shared_sql("dated_readings")}) WHERE datacenter_id IS NOT NULL GROUP BY ALL"""
        for level, start in (period_starts | {"all": "DATE '2020-01-01'"}).items()
    ]
    expected = run_sql(data_dir, " UNION ALL ".join(level_queries))
    assert_same_rows(queries.approx_reporting_facilities(spark, data_dir), expected)


def test_high_cardinality_sketch_has_bounded_size_and_ignores_duplicates(spark):
    readings_df = spark.range(200_000).selectExpr(
        "id AS datacenter_id", "int(id % 60 + 1) AS date_id"
    )
    sketches_df, duplicated_sketches_df = map(
        estimates.monthly_facility_sketches,
        (readings_df, readings_df.union(readings_df).repartition(3)),
    )
    results = [
        rows(estimates.estimate_reporting_facilities(df).drop("readings"))
        for df in (sketches_df, duplicated_sketches_df)
    ]
    assert results[0] == results[1]
    assert results[0][0] == ("all", "2020-01-01", pytest.approx(200_000, rel=0.05))
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 140_000


def test_approx_percentiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_sql = f"""SELECT sector, year, list(price_cents_per_kwh ORDER BY price_cents_per_kwh) AS prices
        FROM ({load_shared_sql("dated_prices")}) WHERE price_cents_per_kwh IS NOT NULL GROUP BY ALL"""
    prices_by_group = {
        (row["sector"], row["year"]): row["prices"]
        for row in run_sql(data_dir, prices_sql).to_pylist()
    }
    for row in queries.approx_price_percentiles(spark, data_dir).collect():
        prices = prices_by_group.pop((row.sector, row.year))
        assert row.records == len(prices)
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in prices
            assert (
                bisect_left(prices, row[name]) <= (quantile + 0.001) * len(prices) + 1
            )
            assert (
                bisect_right(prices, row[name]) >= (quantile - 0.001) * len(prices) - 1
            )
    assert not prices_by_group


def test_stratified_sample_selects_lowest_hashes_per_state_regardless_of_row_order(
    spark, data_dir
):
    readings_df, facilities_df = read_tables(
        spark, data_dir, "energy_readings", "datacenters"
    )
    hashed_df = readings_df.join(facilities_df, "datacenter_id").withColumn(
        "ticket", F.xxhash64(F.lit(3), "consumption_id")
    )
    ids_by_state = defaultdict(list)
    for state, _, reading_id in rows(
        hashed_df.select("location_state", "ticket", "consumption_id").distinct()
    ):
        ids_by_state[state].append(reading_id)
    for sample_size in (5, 200):
        expected = [
            (state, reading_id, max(len(reading_ids) / sample_size, 1))
            for state, reading_ids in ids_by_state.items()
            for reading_id in sorted(reading_ids[:sample_size])
        ]
        sample_df = estimates.stratified_reading_sample(
            readings_df.repartition(sample_size % 7), facilities_df, sample_size, seed=3
        )
        assert rows(sample_df, "location_state", "consumption_id", "weight") == expected


def test_readings_are_partially_aggregated_before_shuffle(
    spark, data_dir, without_broadcasts
):
    for query in (
        queries.consumption_trend,
        queries.consumption_cube,
        queries.state_peak_days,
        queries.consumption_spikes,
    ):
        plan_lines = physical_plan(query(spark, data_dir)).splitlines()
        scan_index = next(
            i
            for i, line in enumerate(plan_lines)
            if "FileScan" in line and "energy_consumed_mwh" in line
        )
        downstream_operator = next(
            line
            for line in reversed(plan_lines[:scan_index])
            if "Exchange" in line or "Aggregate" in line
        )
        assert "partial_sum" in downstream_operator
        assert "received_at" not in plan_lines[scan_index]


def test_filters_and_limits_are_pushed_down(spark, data_dir):
    assert "In(region, [QA,XB,ZD])" in physical_plan(
        queries.series_slice(spark, data_dir)
    )
    assert "row_number(), 5, Partial" in physical_plan(
        queries.top_consumers(spark, data_dir)
    )
