"""Tests for household bills, monthly reports and date formats. All rows are synthetic."""

import pytest

from tests.support import evaluate_expression, frame, rows
from wattmart.analytics.monthly_report import state_monthly_report
from wattmart.analytics.queries import household_bill_impact
from wattmart.functions.cells import to_timestamp


def test_bill_impact_uses_latest_filing_per_utility(spark, tmp_path):
    columns = (
        "date",
        "utility",
        "published_at",
        "price_cents_per_kwh",
        "sales_mwh",
        "customers",
        "state",
        "sectorname",
    )
    filings = [
        ("2024-03-01", "A", None, "10", "100", "100"),
        ("2025-03-01", "A", "soon", "99", "100", "100"),
        ("2025-03-01", "A", "2025-04-01", "50", "100", "100"),
        *[("2025-03-09", "A", "2025-04-01 08:00:00", "20", "300", "150")] * 2,
        ("2025-03-01", "A", "2025-05-01", "70", "100", "many"),
        ("2025-03-01", "B", None, "12", "100", "50"),
        ("2025-03-01", "N/A", None, "80", "100", "50"),
    ]
    feed_df = frame(
        spark,
        "price_feed",
        [
            dict(zip(columns, (*row, "QA", "residential"), strict=True))
            for row in filings
        ],
    )
    feed_df.write.parquet(str(tmp_path / "price_feed.parquet"))
    bill_2024, bill_2025 = rows(household_bill_impact(spark, str(tmp_path)))
    assert bill_2024 == ("QA", "2024-03-01", 100, 1000, 10, 100, None, None)
    assert bill_2025 == pytest.approx(
        ("QA", "2025-03-01", 200, 2000, 18, 360, 100, 200)
    )


def test_monthly_report_warns_on_unmatched_state_and_sector(spark, caplog):
    readings_df = frame(
        spark,
        "energy_readings",
        [{"datacenter_id": 1, "date_id": date_id} for date_id in (31, 32)],
    )
    facilities_df = frame(
        spark, "datacenters", [{"datacenter_id": 1, "location_state": "QA"}]
    )
    prices_df = frame(
        spark, "electricity_prices", [{"region": "QA", "date_id": 1, "sector": "other"}]
    )
    report_df = state_monthly_report(
        readings_df,
        facilities_df,
        prices_df,
        ["QA", "qa"],
        "homes",
        last_month="2020-01",
    )
    assert rows(report_df) == [("QA", "2020-01-01", 1, 0, None, None)]
    assert "['qa']" in caplog.text and "homes" in caplog.text


def test_additional_date_formats_are_parsed_strictly(spark):
    formats = ["yyyy-MM", "M/d/yyyy", "d MMM yyyy[ 'at' HH:mm]"]
    valid = [
        " 2021-06 ",
        "6/1/2021",
        "06/01/2021",
        "2021-06-01",
        "1 Jun 2021",
        "1 Jun 2021 at 00:00",
    ]
    malformed = [
        "2021-6",
        "0000-06",
        "-2021-06",
        "006/1/2021",
        "6/1/21",
        "6/31/2021",
        "6/1/+12021",
        "6/1/2021 00:00",
    ]
    parsed = evaluate_expression(
        spark, valid + malformed, lambda col: to_timestamp(col, formats).cast("date")
    )
    assert parsed == ["2021-06-01"] * len(valid) + [None] * len(malformed)
