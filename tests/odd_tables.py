"""Generate a small dataset of edge-case values. All data, including the corrupted text, is synthetic."""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import table
from wattmart.schema.inputs import EXTRACT_SCHEMAS

STATES = ["QA", "QA", "QA", "XB", "ZD", "qa", "Z "]
SECTORS = [
    "residential",
    "residential",
    "commercial",
    "commercial",
    "industrial",
    "Other",
    None,
]
NAMES = [
    "Hall 1",
    "hall-1",
    "Hal 1",
    "Hall 2",
    "Häll 1",
    "Halls 1",
    "1",
    " ",
    "Vault 🔌",
    "Vault 🔋",
    "VAULT",
    "Vaults!",
]
EDGE_DAYS = [
    1,
    60,
    366,
    367,
    800,
    1097,
    1461,
    1462,
    1492,
    1493,
    1552,
    1553,
    1827,
    1828,
    5844,
]
EDGE_CASE_NUMBERS = [
    "",
    "NA",
    None,
    " ",
    "1,5",
    "1e",
    "--1",
    "٣",
    "1\n",
    "1e400",
    "-0.004",
    "-0.005",
    "5.",
    "+.5e1",
    " 7 ",
]
EDGE_CASE_DATES = [
    *(
        "",
        "null",
        None,
        "2024-02-30",
        "0000-01-01",
        "0001-01-01",
        "2024-1-1",
        "2024-01-01\n",
        " 2024-02-29 ",
    ),
    *(
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:01",
        "2019-12-31",
        "2035-12-31",
        "2036-01-01",
    ),
]
EDGE_CASE_STRINGS = [
    "",
    "n/a",
    None,
    " ",
    "x" * 256,
    "x" + " " * 300,
    "é" * 100,
    "🔌" * 51,
    'say "hi", \\ ok',
    "two\nlines",
]
EDGE_CASE_RESPONSE_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        "<html>",
        '{"response": 3}',
        '{"response": {"data": {"price": 1}}}',
    ),
    *(
        '{"response": {"data": [1]}} tail',
        '{"response": {"data": [1]}}{}',
        '{"response": {"data": [1, 2',
    ),
    *(
        '{"seriess": [{"title": 7}]}',
        '{"seriess": [null, {"title": "late"}]}',
        '{"seriess": [{"title": ""}]}',
    ),
    *(
        '{"seriess": [{"title": "caf\\u00e9 \\"x\\""}, 3]}',
        "{'seriess': [{'title': 'quoted'}]}",
    ),
    *('[{"response": {"data": [1]}}]', '{"Response": {"data": [1]}}'),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    factory = _RowFactory(seed)
    tables = {
        "facility_feed": factory.with_repeats(factory.facility_cells, 400),
        "price_feed": factory.with_repeats(factory.price_cells, 500),
        "energy_readings": factory.with_repeats(factory.reading, 900),
        "datacenters": map(factory.facility, range(160)),
        "electricity_prices": map(factory.price, range(600)),
        "api_responses": map(factory.response, range(120)),
        "state_subsidies": factory.with_repeats(factory.subsidy, 16),
        "subsidy_timeline": factory.with_repeats(factory.subsidy_year, 40),
        "dc_consumption_projections": factory.with_repeats(
            factory.consumption_projection, 16
        ),
        "price_projections": factory.with_repeats(factory.price_projection, 24),
        "impact_metrics": factory.with_repeats(factory.metric, 32),
        "energy_regions": factory.with_repeats(factory.region, 16),
    }
    for name, records in tables.items():
        pq.write_table(
            table(EXTRACT_SCHEMAS[name], records), output_dir / f"{name}.parquet"
        )


class _RowFactory(random.Random):
    """Generate random test rows. Each row builder method takes the row index."""

    def with_repeats(self, build_row: Callable, count: int) -> list:
        records = [build_row(row_index) for row_index in range(count)]
        return records + self.choices(records, k=count // 8)

    def mostly(self, typical_value, *edge_cases):
        return (
            self.choice(edge_cases or [None]) if self.random() < 0.12 else typical_value
        )

    def amount(self, low: float, high: float, scale: int = 2) -> str:
        return f"{self.uniform(low, high):.{scale}f}"

    def moment(self, num_intervals: int) -> datetime:
        return datetime(2024, 11, 1) + timedelta(
            hours=36 * self.randrange(num_intervals)
        )

    def year(self):
        return self.mostly(self.randrange(2019, 2031), None, 1999, 2024)

    def tag(self):
        return self.mostly(
            self.choice(["actual", "projection"]), None, "Actual", "actual ", ""
        )

    def source(self):
        return self.mostly("Yearbook", None, "s" * 256)

    def money(self):
        return self.mostly(self.choice([7, 8, 9, self.amount(1, 2000)]), None, 0, -8)

    def facility_cells(self, _) -> dict:
        return {
            "name": self.mostly(self.choice(NAMES), *EDGE_CASE_STRINGS),
            "company": self.mostly(self.choice("AB"), *EDGE_CASE_STRINGS),
            "city": self.mostly("Town", *EDGE_CASE_STRINGS),
            "state": self.mostly(self.choice(STATES), "Z", "QA  ", "QAX", None),
            "latitude": self.mostly("40", *EDGE_CASE_NUMBERS),
            "longitude": self.mostly("-66", "-65.9"),
            "capacity_mw": self.mostly(self.choice(["10", "20"]), *EDGE_CASE_NUMBERS),
            "opening_date": self.mostly("2021-06-01", *EDGE_CASE_DATES),
            "is_ai_focused": self.choice(["TRUE", "0", "yes", "true ", None]),
            "renewable_pct": self.mostly("100.004", "100.005", "1000"),
        }

    def price_cells(self, _) -> dict:
        return {
            "date": self.mostly("2024-01-01", *EDGE_CASE_DATES),
            "state": self.mostly(self.choice(STATES), *EDGE_CASE_STRINGS),
            "sectorname": self.mostly(self.choice(SECTORS), *EDGE_CASE_STRINGS),
            "price_per_kwh": self.mostly("0.12345", *EDGE_CASE_NUMBERS),
            "price_cents_per_kwh": self.mostly("12.5", *EDGE_CASE_NUMBERS),
            "sales_mwh": self.mostly(self.amount(0, 9), *EDGE_CASE_NUMBERS),
            "utility": "Utility",
            "published_at": "NA",
            "batch_ref": self.mostly(f"batch {self.randrange(90)}", "", None),
        }

    def facility(self, row_index: int) -> dict:
        clustered_coords = (self.amount(40, 40.1, 8), self.amount(-100.1, -100, 8))
        latitude, longitude = self.choice(
            [(40, -100), (None, -100), (23, -100), (71, -180), *[clustered_coords] * 9]
        )
        opening_date = (
            f"{self.randrange(2018, 2026)}-0{self.choice('12')}-0{self.choice('12')}"
        )
        return {
            "datacenter_id": 3 * row_index + 1,
            "name": self.choice(NAMES),
            "company": self.choice("AAB"),
            "location_state": self.choice(STATES),
            "latitude": latitude,
            "longitude": longitude,
            "capacity_mw": self.mostly(self.choice([10, 20]), None, 0),
            "is_ai_focused": self.choice([True, False, None]),
            "opening_date": self.mostly(opening_date, None, "0001-01-01", "2036-06-01"),
            "renewable_energy_pct": self.mostly(self.amount(0, 100)),
            "last_updated": self.mostly(self.moment(6)),
        }

    def reading(self, row_index: int) -> dict:
        return {
            "consumption_id": row_index,
            "datacenter_id": self.mostly(
                self.choice([1, 1, 1, 4, 7, 10, 13]), None, 2, 31, 34
            ),
            "date_id": self.mostly(
                self.randrange(1420, 1500), self.choice(EDGE_DAYS), None, 0, 5845
            ),
            "energy_consumed_mwh": self.mostly(
                self.amount(100, 130), None, 0, -4, 2000
            ),
            "renewable_energy_mwh": self.mostly(self.amount(0, 110), None, -1),
            "pue_ratio": self.mostly(self.amount(1, 2), None, "0.99"),
            "source": self.mostly("meter", None, "m" * 101, "m" + " " * 120),
            "received_at": self.moment(600),
        }

    def price(self, row_index: int) -> dict:
        return {
            "price_id": 2 * row_index,
            "region": self.mostly(self.choice(STATES), "Grid", "🔌" * 100),
            "date_id": self.mostly(self.choice(EDGE_DAYS), 0, 5845),
            "price_per_kwh": self.mostly(self.amount(0, 1, 4)),
            "price_cents_per_kwh": self.mostly(self.amount(5, 20, 3), None, 0),
            "sales_mwh": self.mostly(self.amount(1, 99), None, 0, -9),
            "price_type": self.choice(["average", ""]),
            "sector": self.choice(SECTORS),
        }

    def record(self):
        fields = {
            "period": self.mostly("2024-01", "2024-13", "2024", 202401, "0000-01"),
            "stateid": self.mostly(self.choice(STATES), 5, "NA"),
            "sectorName": self.choice(SECTORS),
            "price": self.mostly(12.34565, "1e2", True, [1], 1e7),
            "sales": self.mostly(" 5 ", "x", {}),
        }
        return self.mostly(fields, None, 5, "text", [], {})

    def response(self, row_index: int) -> tuple:
        valid_body = json.dumps(
            {"response": {"data": [self.record() for _ in range(5)]}}
        )
        body = (
            EDGE_CASE_RESPONSE_BODIES[row_index // 2]
            if row_index < 2 * len(EDGE_CASE_RESPONSE_BODIES)
            else valid_body
        )
        return (
            row_index,
            self.moment(2),
            ["retail", "series"][row_index % 2],
            "request",
            self.mostly(200, None, 500),
            body,
        )

    def subsidy(self, _) -> tuple:
        state = (self.choice([*STATES, *"ZYWVU", None, "QAX"]), self.mostly("State"))
        amounts = (
            self.money(),
            self.year(),
            self.money(),
            self.money(),
            self.mostly(self.amount(0, 2)),
        )
        return *state, *amounts, self.source()

    def subsidy_year(self, _) -> tuple:
        return (
            self.mostly(self.choice(STATES)),
            self.year(),
            self.money(),
            self.source(),
        )

    def consumption_projection(self, _) -> tuple:
        return self.year(), self.money(), None, self.money(), self.tag(), self.source()

    def price_projection(self, _) -> tuple:
        return self.year(), self.money(), None, self.tag(), self.source()

    def metric(self, _) -> dict:
        return {
            "list_name": self.mostly(
                self.choice(["virginia_metrics", "public_health_impact"]), "other"
            ),
            "metric": self.mostly(f"metric {self.randrange(14)}", None, "m" * 101),
            "unit": self.choice(["usd_millions", "usd_millions", "cases", None]),
            "year": self.year(),
            "value": self.money(),
            "value_2023": self.money(),
            "value_2030_projected": self.money(),
        }

    def region(self, _) -> tuple:
        region_type = self.mostly("state", "iso_rto", "State", None)
        return (
            self.mostly(self.choice(STATES)),
            region_type,
            self.choice(["North", "South", None]),
            None,
        )
