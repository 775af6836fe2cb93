import uuid

import pyarrow.parquet as pq
import pytest

from tests.support import rows, table
from wattmart.cli import main
from wattmart.schema.tables import FACILITIES

# Synthetic test data; the negative price in prices.csv is intentional.
INPUT_FILES = {
    "state_subsidies.csv": "state,state_name,annual_subsidy_millions\nQA,Quaria,1200.5\nXB,Xebia,N/A\n",
    "subsidy_timeline.csv": "year,state,subsidy_millions\n2023,QA,10\n2024.0,QA,12\n",
    "facilities.csv": "name,company,state,capacity_mw\nHall,Acme,QA,1\n",
    "prices.csv": "date,state,sectorName,price_per_kwh,price_cents_per_kwh,sales_mwh\n2024-01-01,QA,other,-1,10,5\n",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args, status: int = 0, warehouse: str = "first") -> str:
        assert (
            main([*map(str, args), "--warehouse", str(tmp_path / warehouse)]) == status
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_prepare_load_and_maintenance_commands_run_end_to_end(run, data_root, tmp_path):
    sample_dir = data_root / "sf0.001"
    staging_dir = tmp_path / "ready"
    pq.read_table(sample_dir / "facility_feed.parquet").to_pandas().to_csv(
        tmp_path / "raw.csv", index=False
    )
    for command in (
        ("clean-facilities", "--input", tmp_path / "raw.csv", "--output", staging_dir),
        (
            "extract-prices",
            "--input",
            sample_dir / "api_responses.parquet",
            "--output",
            staging_dir,
        ),
        (
            "profile",
            staging_dir / "facilities.csv",
            staging_dir / "prices.csv",
            "--output",
            tmp_path / "report.txt",
        ),
    ):
        assert main(list(map(str, command))) == 0
    assert (tmp_path / "report.txt").read_text().count(
        "Missing values: 0\n  Duplicate rows: 0"
    ) == 2

    run("setup", "--input", staging_dir)
    run("load", "--input", staging_dir)
    assert "inserted" not in run(
        "upsert-facilities", "--input", staging_dir / "facilities.csv"
    )
    assert "|stored|" not in run(
        "restate-prices", "--input", staging_dir / "prices.csv"
    )
    assert "|0|" in run("remove-reloads")
    run("derive-columns")
    run("summarize-readings", "all", "--input", sample_dir / "energy_readings.parquet")
    assert "|prices|monthly_price|" in run("refresh-dashboard")
    assert "fact_electricity_prices/write_id=" in run("compact")
    assert "|days|NULL|5844|" in run("verify")


def test_loads_custom_date_formats_and_runs_parameterized_queries(run, tmp_path):
    (tmp_path / "facilities.csv").write_text(
        "name,company,state,opening_date\nHall,Acme,VA,6/1/2021\n"
    )
    (tmp_path / "prices.csv").write_text(
        INPUT_FILES["prices.csv"].replace(
            "2024-01-01,QA,other,-1", "2023-05,VA,other,1"
        )
    )
    run("setup", "--input", tmp_path)
    run("load", "--input", tmp_path, status=1)
    run(
        "load",
        "--input",
        tmp_path,
        "--date-format",
        "M/d/yyyy",
        "--date-format",
        "yyyy-MM",
    )
    assert "|2021-06-01|" in run("sql", "SELECT opening_date FROM dim_datacenters")
    query_args = ("--set", 'regions=["VA"]', "--set", "first_month=2023-01")
    assert "|1|VA|2023-05-01|other|5.00|" in run("query", "series_slice", *query_args)
    assert (
        run(
            "query", "capacity_buildout", "--set", "first=2021", "--set", "last=2022"
        ).count("|VA|")
        == 2
    )
    run("query", "json_records", status=1)


def test_backfills_unmatched_rows_and_merges_duplicate_facilities(run, tmp_path):
    (tmp_path / "facilities.csv").write_text(
        INPUT_FILES["facilities.csv"] + "hall,Acme,QA,2\n"
    )
    (tmp_path / "prices.csv").write_text(
        INPUT_FILES["prices.csv"].replace(
            "2024-01-01,QA,other,-1", "2019-05,QA,other,1"
        )
    )
    run("setup", "--input", tmp_path)
    run("load", "--input", tmp_path, "--date-format", "yyyy-MM", "--keep-unmatched")
    assert "|2019|365|-364|1|1|5.00|" in run("backfill", "--date-format", "yyyy-MM")
    assert "|2|2|2.00|0|0|NULL|" in run("merge-facilities")
    assert "|outcome|faulty_columns|count|" in run("replay")


def test_saves_query_result_as_parquet(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "facility_summary",
                "--input",
                data_dir,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "count",
        "companies",
        "states",
    ]
