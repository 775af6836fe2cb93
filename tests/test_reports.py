from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import frame, rows, run_sql
from wattmart.functions.calendar import date_to_id
from wattmart.operators.dates import build_date_dimension
from wattmart.plans import dashboard, queries
from wattmart.quality import summaries
from wattmart.quality.profile import write_quality_report
from wattmart.quality.reconciliation import reconcile_prices
from wattmart.sources.warehouse import Warehouse
from wattmart.sqltext import load_shared_sql


def test_summaries_match_control_totals(spark):
    # Published annual subsidies for 16 states (USD millions), and the reported year ranges for three states.
    amounts = [1000, 732, 370, 296, 151, *[100] * 5, 19, 50, 75, None, None, None]
    subsidies_df = frame(spark, "annual_subsidy_millions decimal(10,2)", zip(amounts))
    year_ranges = {
        "IL": range(2020, 2025),
        "TX": range(2023, 2031),
        "VA": range(2022, 2025),
    }
    timeline_df = frame(
        spark,
        "state string, year int",
        [(state, year) for state in year_ranges for year in year_ranges[state]],
    )
    projections_df = frame(
        spark, "data_type string", zip(["actual"] * 5 + ["projection"] * 6)
    )
    assert rows(summaries.calendar_coverage(build_date_dimension(spark))) == [
        ("2020-01-01", "2035-12-31", 5844)
    ]
    assert rows(summaries.disclosed_subsidies(subsidies_df)) == [(13, "3193.00")]
    assert rows(summaries.timeline_coverage(timeline_df)) == [
        ("IL", 2020, 2024, 5),
        ("TX", 2023, 2030, 8),
        ("VA", 2022, 2024, 3),
    ]
    assert rows(summaries.projection_counts(projections_df)) == [
        ("actual", 5),
        ("projection", 6),
    ]


def test_formatted_amounts_round_half_to_even(spark, warehouse):
    tables = warehouse.read_all() | {
        "fact_electricity_prices": frame(
            spark,
            "electricity_prices",
            [{"price_cents_per_kwh": p} for p in ("0.125", "0.135")],
        ),
        "state_subsidies": frame(
            spark, "state_subsidies", [{"annual_subsidy_millions": "1234566.5"}]
        ),
    }
    report = dict(rows(summaries.verify_load(tables), "metric", "value"))
    assert (report["min_price"], report["max_price"], report["total_disclosed"]) == (
        "0.12",
        "0.14",
        "1,234,566",
    )


def test_quality_report_has_one_section_per_dataset(spark, tmp_path):
    sample_df = frame(
        spark, "a int, b double", [(1, None), (1, None), (2, 3.0), (3, float("nan"))]
    )
    path = tmp_path / "report.txt"
    write_quality_report({"sample": sample_df, "empty": sample_df.limit(0)}, str(path))
    assert path.read_text().split("\n\n")[1:] == [
        "empty:\n  Rows: 0\n  Columns: 2\n  Missing values: 0\n  Duplicate rows: 0",
        "sample:\n  Rows: 4\n  Columns: 2\n  Missing values: 3\n  Duplicate rows: 1\n",
    ]
    with pytest.raises(FileExistsError):
        write_quality_report({"sample": sample_df}, str(path))


def test_reconciliation_compares_value_frequencies(spark):
    def create_sales_df(**sales: list):
        records = [
            {"region": region, "date_id": 1, "sales_mwh": mwh}
            for region in sales
            for mwh in sales[region]
        ]
        return frame(spark, "electricity_prices", records)

    incoming_df = create_sales_df(
        same=[1, None, 1], recounted=[1, 1, 2], same_total=[1, 3], new=[1]
    )
    stored_df = create_sales_df(
        same=[None, 1, 1], recounted=[1, 2, 2], same_total=[2, 2], gone=[1]
    )
    assert dict(rows(reconcile_prices(incoming_df, stored_df), "region", "status")) == {
        "same": "same",
        "recounted": "changed",
        "same_total": "changed",
        "new": "only_feed",
        "gone": "only_stored",
    }


def test_export_replaces_previous_extract(spark, warehouse):
    facilities_df = frame(spark, "datacenters", [{"datacenter_id": 1}])
    prices_df = frame(spark, "electricity_prices", [])
    warehouse_dir = str(warehouse.location)
    for date_ids in ([1, 1500], [400, 1501]):
        readings_df = frame(
            spark,
            "energy_readings",
            [{"datacenter_id": 1, "date_id": date_id} for date_id in date_ids],
        )
        extract_df = dashboard.export_daily_extract(
            Warehouse(spark, warehouse_dir), readings_df, facilities_df, prices_df
        )
    assert rows(extract_df, "year") == [(2021,), (2024,)]
    assert rows(
        spark.read.parquet(f"{warehouse_dir}/dashboard_extract"), *extract_df.columns
    ) == rows(extract_df)
    assert rows(
        spark.read.parquet(f"{warehouse_dir}/dashboard_extract/year=2024"), "full_date"
    ) == [("2024-02-09",)]
    assert len(dashboard.list_past_extracts(warehouse)) == 1


def test_each_chart_matches_hand_calculated_value(spark, warehouse, caplog):
    date_id = date_to_id(date(2024, 1, 1))
    seed_data = {
        "dim_datacenters": (
            "datacenter_id location_state capacity_mw opening_date",
            [
                (1, "QA", 10, "2021-05-01"),
                (2, "QA", 5, "2024-01-01"),
                (3, "XB", 7, "2020-01-01"),
            ],
        ),
        "dim_energy_regions": (
            "region_name region_type grid_operator",
            [("QA", "state", "North")],
        ),
        "fact_electricity_prices": (
            "region date_id sector price_cents_per_kwh sales_mwh",
            [
                ("QA", date_id, "residential", 10, 100),
                ("QA", date_id, "commercial", 20, 300),
            ],
        ),
        "fact_energy_consumption": (
            "datacenter_id date_id energy_consumed_mwh renewable_energy_mwh",
            [
                (1, date_id, 20, 5),
                (2, date_id + 1, 10, 1),
                (1, date_id - 1, 3, 0),
                (3, date_id - 1, 9, 0),
            ],
        ),
        "state_subsidies": (
            "state annual_subsidy_millions subsidy_2020_millions subsidy_2024_millions roi_per_dollar",
            [("QA", 200, 40, 50, "0.25")],
        ),
        "subsidy_timeline": (
            "state year subsidy_millions",
            [("QA", 2020, 10), ("QA", 2024, 30)],
        ),
        "dc_consumption_projections": (
            "year us_dc_consumption_twh data_type",
            [(2030, 400, "projection")],
        ),
        "virginia_metrics": (
            "metric value unit year",
            [("jobs", 74, "thousand", 2023)],
        ),
        "price_projections": (
            "year national_avg_price_cents virginia_projected_increase_pct data_type",
            [(2024, 10, None, "actual"), (2030, 12, 25, "projection")],
        ),
        "public_health_impact": (
            "metric value_2023 value_2030_projected unit",
            [("cost", 80, 120, "million_usd")],
        ),
    }
    for name, (columns, records) in seed_data.items():
        target = warehouse.table(name)
        target.append(
            frame(
                spark,
                target.spec.schema,
                [dict(zip(columns.split(), row)) for row in records],
            )
        )
    expected = {
        ("prices", "monthly_price", "QA", "2024-01-01", "weighted_price_cents"): (
            10 * 100 + 20 * 300
        )
        / 400,
        ("prices", "price_by_sector", "QA", "2024-01-01", "commercial_cents"): 20,
        ("prices", "price_outlook", "projection", "2030-01-01", "increase_pct"): 20,
        ("consumption", "quarterly_energy", "QA", "2024-01-01", "renewable_share"): 6
        / 30,
        ("consumption", "open_capacity", "QA", "2024-01-01", "cumulative_mw"): 15,
        ("consumption", "grid_operators", "North", None, "energy_mwh"): 33,
        (
            "consumption",
            "consumption_outlook",
            "projection",
            "2030-01-01",
            "us_dc_consumption_twh",
        ): 400,
        ("subsidies", "subsidy_by_state", "QA", None, "pct_change"): 25,
        ("subsidies", "net_return", "QA", None, "net_millions"): -150,
        ("subsidies", "subsidy_timeline", "QA", "2021-01-01", "subsidy_millions"): 15,
        ("focus_state", "headline_metrics", "jobs", "2023-01-01", "value"): 74,
        ("focus_state", "grid_share", "QA", "2024-01-01", "share_pct"): 100 * 30 / 400,
        (
            "focus_state",
            "price_outlook",
            "projection",
            "2030-01-01",
            "virginia_projected_increase_pct",
        ): 25,
        ("public_health", "national_burden", "cost", None, "value_2030_projected"): 120,
        ("public_health", "cost_by_state", "cost/QA", None, "millions_2023"): 80
        * 3
        / 12,
    }
    actual = {
        row[:5]: row[-1]
        for row in rows(dashboard.refresh_pages(warehouse, "QA", "million_usd"))
    }
    assert {key: actual.get(key) for key in expected} == pytest.approx(expected)
    assert {key[:2] for key in actual} == {key[:2] for key in expected}

    assert "no health metric" not in caplog.text
    dashboard.refresh_pages(warehouse, "QA", "euros")
    assert "no health metric is in euros" in caplog.text


def test_dashboard_has_all_pages_and_reconciles_with_fact_table(spark, data_dir):
    dashboard_df = queries.dashboard_refresh(spark, data_dir)
    chart_counts = dict(
        rows(dashboard_df.groupBy("page").agg(F.count_distinct("chart")))
    )
    assert chart_counts == {
        "prices": 3,
        "consumption": 4,
        "subsidies": 3,
        "focus_state": 3,
        "public_health": 2,
    }
    assert dashboard_df.drop("unit", "value").distinct().count() == dashboard_df.count()

    fact_total = run_sql(
        data_dir,
        f"SELECT sum(energy_consumed_mwh)::DOUBLE FROM ({load_shared_sql('load_consumption')})",
    )
    chart_total_df = dashboard_df.filter(
        "chart = 'quarterly_energy' AND measure = 'energy_mwh'"
    ).agg(F.sum("value"))
    assert chart_total_df.first()[0] == pytest.approx(fact_total[0][0].as_py())
