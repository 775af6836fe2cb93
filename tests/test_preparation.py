"""Tests for the facility cleaning and price extraction jobs that produce the loader's input files."""

import json

from tests.support import frame, rows
from wattmart.plans import loads
from wattmart.plans.api_prices import ExtractionReport, write_price_file
from wattmart.plans.cleaning import clean_facility_list
from wattmart.quality.profile import quality_profile
from wattmart.schema.tables import FACILITIES, PRICES
from wattmart.sources.csv import read_csv
from wattmart.sources.extracts import read_table


def test_cleaning_normalizes_deduplicates_and_imputes(spark):
    # These rows are intentionally malformed.
    raw_rows = [
        (
            "Hall\n A",
            "ACME",
            "Town",
            " qa",
            "41°12'N",
            "91.5",
            "1,200 MW",
            "6/1/2021",
            "yes",
            "65%",
        ),
        (
            "Hall B",
            "Acme",
            "Town",
            "QA",
            "43.2",
            "-93.5",
            "10",
            "2021-06-03",
            "0",
            "N/A",
        ),
        ("hall b", "Acme ", "Town", "QA", "NA", None, "99", None, None, "35"),
        ("Hall C", "Acme", "Town", "QA", "-97", "x", "-5", "TBD", "maybe", "1000"),
        (None, "Acme", "Town", "QA", *[None] * 6),
        ("Hall D", "Acme", None, "QAX", *[None] * 6),
    ]
    cleaned = clean_facility_list(frame(spark, "facility_feed", raw_rows))
    hall_a, hall_b, hall_c = rows(cleaned.facilities)
    assert hall_a[:10] == (
        "Hall A",
        "Acme",
        "Town",
        "QA",
        "41.20000000",
        "-91.50000000",
        "1200.00",
        "2021-06-01",
        True,
        "65.00",
    )
    assert hall_b[4:] == (
        "43.20000000",
        "-93.50000000",
        "10.00",
        "2021-06-03",
        False,
        "35.00",
        2,
        "company",
        "",
    )
    assert hall_c[4:10] == (
        "42.20000000",
        "-92.50000000",
        "605.00",
        "2021-06-02",
        False,
        "50.00",
    )
    assert (
        hall_c[-1]
        == "latitude,longitude,capacity_mw,opening_date,is_ai_focused,renewable_pct"
    )
    assert rows(cleaned.set_aside, "reason") == [
        ("name:required",),
        ("state:required",),
    ]
    changes = rows(cleaned.changed_cells(), "name", "column_name", "value", "change")
    assert {
        ("Hall C", "capacity_mw", "605.00", "imputed"),
        ("Hall A", "state", "QA", "repaired"),
    } <= set(changes)


def test_cleaned_facility_file_passes_strict_load(spark, data_dir, warehouse, tmp_path):
    raw_df = read_table(spark, data_dir, "facility_feed")
    cleaned = clean_facility_list(raw_df)
    cleaned.write(
        str(tmp_path / "facilities.csv"),
        str(tmp_path / "aside.csv"),
        str(tmp_path / "changes.csv"),
    )
    n_imputed = sum(
        len(list(filter(None, names.split(","))))
        for (names,) in rows(cleaned.facilities, "imputed")
    )
    assert (
        rows(read_csv(spark, str(tmp_path / "changes.csv")), "change").count(
            ("imputed",)
        )
        == n_imputed
        > 0
    )
    profile = quality_profile(
        {"clean": read_csv(spark, str(tmp_path / "facilities.csv"))}
    ).first()
    assert (profile.n_columns, profile.missing_values, profile.duplicate_rows) == (
        10,
        0,
        0,
    )
    assert (
        loads.load_folder(warehouse, str(tmp_path)).reports[FACILITIES.name].rows_stored
        == profile.n_rows
    )
    assert (
        cleaned.facilities.groupBy().sum("source_rows").first()[0]
        + cleaned.set_aside.count()
        == raw_df.count()
    )


def test_extracted_price_file_passes_strict_load(spark, warehouse, tmp_path):
    def make_response(response_id: int, fetched_at: str, *prices) -> tuple:
        data = [
            {
                "period": "2024-01",
                "stateid": "QA",
                "sectorName": "a, b",
                "price": p,
                "sales": "7",
            }
            for p in prices
        ]
        return (
            response_id,
            fetched_at,
            "retail",
            "request",
            200,
            json.dumps({"response": {"data": data}}),
        )

    # The last response body is intentionally truncated.
    responses = [
        make_response(1, "2024-03-01", 9, 10.005),
        make_response(2, "2024-02-01", 8),
        make_response(3, "2024-04-01", "withheld"),
    ]
    responses.append((4, "2024-05-01", "retail", "request", 200, '{"response": {"da'))
    report = write_price_file(
        frame(spark, "api_responses", responses), str(tmp_path / "prices.csv")
    )
    assert report == ExtractionReport(
        unreadable_bodies=1, unusable_records=1, rows_written=1
    )
    loads.load_folder(warehouse, str(tmp_path))
    assert rows(warehouse.read(PRICES)) == [
        (1, "QA", 1462, "0.1001", "10.0050", "7.00", "average", "a, b")
    ]
