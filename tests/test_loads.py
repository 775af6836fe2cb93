import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import Crash, crash, fail_first_task_attempt, frame, rows
from wattmart.errors import ConcurrentWriteError, LoadRejectedError, SchemaMismatchError
from wattmart.plans import derived, loads, merges, queries, retention
from wattmart.plans.batch import Batch, LoadReport, OnError
from wattmart.plans.monthly_summary import MONTHLY_CONSUMPTION, refresh_monthly_summary
from wattmart.quality.queries import load_refusal_preview
from wattmart.schema.tables import (
    CONSUMPTION,
    DATES,
    FACILITIES,
    PRICE_PROJECTIONS,
    PRICES,
    REGIONS,
)
from wattmart.sources.extracts import read_table
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse

QUARANTINE_OPTIONS = {"on_error": OnError.QUARANTINE}

# Both files are synthetic test data and intentionally include invalid rows.
FACILITY_CSV = "name,company,state,capacity_mw\nHall,Acme,QA,10\nShed,Acme,QA,-1\n"
PRICE_CSV = (
    "date,state,sectorName,price_per_kwh,price_cents_per_kwh,sales_mwh,remark\n"
    "2024-01-01,QA,commercial,0.12345,12.345,100,sound\n"
    "2019-12-31,QA,commercial,-1,1,1,unmatched whatever else it holds\n"
    "2024-13-01,QA,commercial,0.1,10,1,malformed\n"
)


@pytest.fixture
def input_dir(tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    (folder / "facilities.csv").write_text(FACILITY_CSV)
    (folder / "prices.csv").write_text(PRICE_CSV)
    return folder


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, str(warehouse.location))


def get_violated_rules(warehouse: Warehouse, table) -> list[list[str]]:
    return [rules for (rules,) in rows(warehouse.refused_rows(table), "broken_rules")]


def create_readings_df(spark, *records: tuple):
    columns = ("consumption_id", "datacenter_id", "date_id", "energy_consumed_mwh")
    return frame(
        spark, "energy_readings", [dict(zip(columns, record)) for record in records]
    )


def price_feed(spark, *records: tuple):
    return frame(
        spark,
        "price_feed",
        [dict(zip(("date", "state", "sales_mwh", "batch_ref"), r)) for r in records],
    )


def test_quarantine_load_reports_outcome_of_each_row(warehouse, input_dir, caplog):
    result = loads.load_folder(warehouse, str(input_dir), **QUARANTINE_OPTIONS)
    assert result.reports[PRICES.name] == LoadReport(
        PRICES.name, 3, rows_unmatched=1, rows_invalid=1, rows_stored=1
    )
    assert rows(warehouse.read(PRICES)) == [
        (1, "QA", 1462, "0.1235", "12.3450", "100.00", "average", "commercial")
    ]
    assert rows(warehouse.read(FACILITIES), "name", "is_ai_focused") == [
        ("Hall", False)
    ]
    assert (PRICES.name, "min_price", None, "12.34") in rows(result.verification)
    assert (
        "1 price rows have no day in dim_date; the input runs from 2019-12-31 00:00:00 to 2024-01-01"
        in caplog.text
    )
    quarantined_row = warehouse.refused_rows(PRICES).first()
    assert (
        quarantined_row.broken_rules == ["date:malformed"]
        and json.loads(quarantined_row.source_row)["date"] == "2024-13-01"
    )


def test_strict_load_rejects_entire_file_with_invalid_row(warehouse, input_dir):
    with pytest.raises(LoadRejectedError, match=r"capacity_mw:out_of_range \(1\)"):
        loads.load_folder(warehouse, str(input_dir))
    assert (
        warehouse.table(FACILITIES).row_count(),
        get_violated_rules(warehouse, FACILITIES),
    ) == (0, [])

    (input_dir / "facilities.csv").write_text(FACILITY_CSV.replace("-1", "1"))
    with pytest.raises(LoadRejectedError, match="date:malformed"):
        loads.load_folder(warehouse, str(input_dir))
    assert (
        warehouse.table(FACILITIES).row_count(),
        warehouse.table(PRICES).row_count(),
    ) == (2, 0)


def test_row_with_extra_fields_is_treated_as_invalid(warehouse, tmp_path):
    malformed_line = "2024-01-01,QA,commercial,0.1,10,1,234.5,an unquoted comma"
    (tmp_path / "prices.csv").write_text(
        "\n".join([*PRICE_CSV.splitlines()[:2], malformed_line])
    )
    with pytest.raises(LoadRejectedError, match=r"row:surplus_cells \(1\)"):
        loads.load_folder(warehouse, str(tmp_path))
    assert (
        loads.load_folder(warehouse, str(tmp_path), **QUARANTINE_OPTIONS)
        .reports[PRICES.name]
        .rows_stored
        == 1
    )
    assert (
        json.loads(warehouse.refused_rows(PRICES).first().source_row)["whole_line"]
        == malformed_line
    )


def test_missing_files_are_skipped_and_verification_still_runs(
    warehouse, tmp_path, caplog
):
    result = loads.load_folder(warehouse, str(tmp_path))
    assert result.found == {FACILITIES.name: False, PRICES.name: False}
    assert "prices.csv is absent" in caplog.text
    metrics = {
        (table, metric): value for table, metric, _, value in rows(result.verification)
    }
    assert (
        metrics[DATES.name, "days"],
        metrics[PRICES.name, "records"],
        metrics[PRICES.name, "max_price"],
    ) == ("5844", "0", None)


def test_unknown_facility_column_fails_load(warehouse, input_dir):
    (input_dir / "facilities.csv").write_text(
        "name,company,state,colour\nHall,Acme,QA,red\n"
    )
    with pytest.raises(SchemaMismatchError, match="colour"):
        loads.load_folder(warehouse, str(input_dir), **QUARANTINE_OPTIONS)


def test_load_resumes_with_load_id_and_appends_again_without_it(
    warehouse, input_dir, monkeypatch
):
    monkeypatch.setattr(warehouse.table(PRICES), "publish", crash)
    with pytest.raises(Crash):
        loads.load_folder(
            warehouse, str(input_dir), load_id="march", **QUARANTINE_OPTIONS
        )
    warehouse = reopen_warehouse(warehouse)
    assert (warehouse.read(FACILITIES).count(), warehouse.read(PRICES).count()) == (
        1,
        0,
    )

    for expected in ([0, 1], [0, 0]):
        result = loads.load_folder(
            warehouse, str(input_dir), load_id="march", **QUARANTINE_OPTIONS
        )
        assert [report.rows_stored for report in result.reports.values()] == expected
    assert (
        len(get_violated_rules(warehouse, PRICES))
        == len(get_violated_rules(warehouse, FACILITIES))
        == 1
    )

    loads.load_folder(warehouse, str(input_dir), **QUARANTINE_OPTIONS)
    assert rows(warehouse.read(PRICES), "price_id") == [(1,), (2,)]


def test_date_keys_are_looked_up_in_stored_date_dimension(spark, warehouse):
    retention.delete_with_cascade(warehouse, DATES, F.col("year") == 2020)
    report = loads.load_prices(
        warehouse, price_feed(spark, ("2020-06-01", "QA"), ("2021-01-01", "QA"))
    )
    assert (report.rows_unmatched, rows(warehouse.read(PRICES), "date_id")) == (
        1,
        [(367,)],
    )


def test_failed_delivery_writes_no_rows_and_does_not_block_others(spark, warehouse):
    day = "2024-01-01"
    feed_df = price_feed(
        spark,
        (day, "QA", "1", "a"),
        ("", "QA", "x", "a"),
        (day, "XB", "1"),
        (day, "XB", "x", "NA"),
    )
    for _ in range(2):
        results_df = loads.load_price_deliveries(
            warehouse, feed_df, token=Token("once")
        )
        assert rows(results_df) == [
            (None, 2, 0, 1, "failed", 0),
            ("a", 2, 1, 0, "loaded", 1),
        ]
        assert rows(warehouse.read(PRICES), "price_id", "region") == [(1, "QA")]
        assert get_violated_rules(warehouse, PRICES) == [["sales_mwh:malformed"]]


def test_unique_constraint_is_enforced_within_batch_and_against_table(spark, warehouse):
    def load_regions(*names: str) -> LoadReport:
        return loads.load_table(
            warehouse,
            REGIONS,
            frame(spark, "region_name string", zip(names)),
            **QUARANTINE_OPTIONS,
        )

    assert (
        load_regions("QA", "XB", "XB").rows_duplicate_key,
        load_regions("QA", "ZD").rows_duplicate_key,
    ) == (2, 1)
    assert rows(warehouse.read(REGIONS), "region_id", "region_name") == [
        (1, "QA"),
        (2, "ZD"),
    ]


def test_each_reading_is_stored_or_quarantined_once(spark, warehouse):
    warehouse.table(FACILITIES).append(
        frame(spark, "datacenters", [{"datacenter_id": 1}])
    )
    valid_row = (1, 1, 10, 5)
    invalid_row = (2, 9, 0, -5)
    batch_df = create_readings_df(
        spark,
        valid_row,
        valid_row,
        invalid_row,
        invalid_row,
        (3, 1, 10, 5),
        (3, 1, 10, 6),
    )
    assert loads.load_consumption(
        warehouse, batch_df, **QUARANTINE_OPTIONS
    ) == LoadReport(
        CONSUMPTION.name,
        rows_read=6,
        rows_copies=2,
        rows_invalid=1,
        rows_duplicate_key=2,
        rows_stored=1,
    )
    assert [
        "energy_consumed_mwh:out_of_range",
        "datacenter_id:no_parent",
        "date_id:no_parent",
    ] in get_violated_rules(warehouse, CONSUMPTION)

    second_report = loads.load_consumption(
        warehouse, create_readings_df(spark, valid_row, (4, 1, 11, 5))
    )
    assert (
        second_report.rows_copies,
        rows(warehouse.read(CONSUMPTION), "consumption_id"),
    ) == (1, [(1,), (4,)])


def test_all_conflicting_versions_of_a_reading_are_quarantined(spark, warehouse):
    warehouse.table(FACILITIES).append(
        frame(spark, "datacenters", [{"datacenter_id": 1}])
    )
    null_key_rows = [(None, 1, 10, energy) for energy in (1, 1, 2)]
    batch_df = create_readings_df(
        spark, *((7, 1, 10, energy) for energy in (1, 2, 2, 3, -4)), *null_key_rows
    )
    assert loads.load_consumption(
        warehouse, batch_df, **QUARANTINE_OPTIONS
    ) == LoadReport(
        CONSUMPTION.name,
        rows_read=8,
        rows_copies=2,
        rows_invalid=2,
        rows_duplicate_key=4,
    )
    assert loads.load_consumption(warehouse, create_readings_df(spark)) == LoadReport(
        CONSUMPTION.name
    )


def test_existing_reading_id_cannot_be_reused(spark, warehouse):
    warehouse.table(FACILITIES).append(
        frame(spark, "datacenters", [{"datacenter_id": 1}])
    )
    loads.load_consumption(warehouse, create_readings_df(spark, (1, 1, 10, 5)))
    loads.load_consumption(
        warehouse, create_readings_df(spark, (1, 1, 1500, 7)), **QUARANTINE_OPTIONS
    )
    assert rows(warehouse.read(CONSUMPTION), "consumption_id", "date_id") == [(1, 10)]


def test_only_suspect_readings_are_compared_by_id_and_staged(
    spark, warehouse, monkeypatch
):
    staged_batches = []
    monkeypatch.setattr(
        loads,
        "Batch",
        lambda *args: staged_batches.append(Batch(*args)) or staged_batches[-1],
    )
    warehouse.table(FACILITIES).append(
        frame(spark, "datacenters", [{"datacenter_id": 1}])
    )
    valid_rows = [(key, 1, 10, 5) for key in range(300)]
    batch_df = create_readings_df(
        spark,
        *valid_rows,
        valid_rows[0],
        (300, 9, 10, 5),
        (301, 1, 0, 5),
        (302, 1, 10, -5),
    )
    assert loads.load_consumption(
        warehouse, batch_df, **QUARANTINE_OPTIONS
    ) == LoadReport(
        CONSUMPTION.name, rows_read=304, rows_copies=1, rows_invalid=3, rows_stored=300
    )
    assert [batch.counts.total() for batch in staged_batches] == [4]


def test_facility_upsert_is_idempotent(spark, warehouse):
    common_fields = {"company": "Acme", "state": "QA"}
    loads.load_facilities(
        warehouse,
        frame(
            spark,
            "facility_feed",
            [common_fields | {"name": "Hall", "capacity_mw": "1"}],
        ),
    )
    feed_df = frame(
        spark,
        "facility_feed",
        [common_fields | {"name": "Hall"}, common_fields | {"name": "Annex"}],
    )
    first_run = rows(
        merges.upsert_facilities(warehouse, feed_df, loaded_at=datetime(2026, 3, 1))
    )
    second_run = rows(
        merges.upsert_facilities(warehouse, feed_df, loaded_at=datetime(2026, 4, 1))
    )
    assert [(row[0], row[1], row[-1]) for row in first_run] == [
        (1, "Hall", "updated"),
        (2, "Annex", "inserted"),
    ]
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]


def test_interrupted_restatement_preserves_data_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    loads.load_prices(
        warehouse,
        price_feed(spark, ("2024-02-01", "QA", "1"), ("2024-01-01", "QA", "2")),
    )
    february_files = warehouse.table(PRICES).read([202402]).inputFiles()
    feed_df = price_feed(spark, ("2024-01-01", "QA", "3"))
    monkeypatch.setattr(warehouse.table(PRICES), "publish", crash)
    with pytest.raises(Crash):
        merges.restate_prices(warehouse, feed_df)
    assert rows(warehouse.read(PRICES), "sales_mwh") == [("1.00",), ("2.00",)]
    for _ in range(2):
        assert rows(
            merges.restate_prices(reopen_warehouse(warehouse), feed_df), "sales_mwh"
        ) == [("1.00",), ("3.00",)]
    assert (
        february_files
        and warehouse.table(PRICES).read([202402]).inputFiles() == february_files
    )


def test_repeated_merge_quarantines_invalid_rows_once(spark, warehouse):
    for _ in range(2):
        merges.restate_prices(
            warehouse,
            price_feed(spark, ("2024-01-01", None)),
            token=Token("march"),
            **QUARANTINE_OPTIONS,
        )
    assert get_violated_rules(warehouse, PRICES) == [["region:required"]]


def test_merge_fails_on_concurrent_write(spark, warehouse, monkeypatch):
    def run_concurrent_load(batch) -> None:
        loads.load_prices(
            reopen_warehouse(warehouse), price_feed(spark, ("2024-02-01", "XB", "1"))
        )

    monkeypatch.setattr(merges, "warn_of_unmatched", run_concurrent_load)
    with pytest.raises(ConcurrentWriteError):
        merges.restate_prices(warehouse, price_feed(spark, ("2024-01-01", "QA", "2")))
    assert rows(warehouse.read(PRICES), "region") == [("XB",)]


def test_load_writes_each_row_exactly_once_despite_task_retries(spark, warehouse):
    feed_df = price_feed(
        spark, *(("2024-01-01", "QA", str(sales)) for sales in range(40))
    )
    assert (
        loads.load_prices(warehouse, fail_first_task_attempt(feed_df)).rows_stored == 40
    )
    stored_df = warehouse.read(PRICES)
    assert rows(stored_df, "price_id") == [(key,) for key in range(1, 41)]
    assert rows(stored_df, "sales_mwh") == [(f"{sales}.00",) for sales in range(40)]

    warehouse.table(PRICES).replace(fail_first_task_attempt(stored_df))
    assert rows(warehouse.read(PRICES)) == rows(stored_df)


def test_deduplication_is_idempotent(spark, warehouse):
    records = [
        {"price_id": key, "region": "QA", "date_id": date_id}
        for key, date_id in ((4, 1), (2, 1), (3, 1500))
    ]
    warehouse.table(PRICES).append(frame(spark, PRICES.schema, records))
    for expected_removed in (1, 0):
        assert rows(
            merges.deduplicate_reloaded_rows(warehouse), "price_id", "copies_removed"
        ) == [(2, expected_removed), (3, 0)]
        assert rows(warehouse.read(PRICES), "price_id") == [(2,), (3,)]


@pytest.mark.parametrize("stop_at", [CONSUMPTION, DATES], ids=lambda table: table.name)
def test_interrupted_cascade_delete_leaves_no_orphans_and_completes_on_retry(
    spark, warehouse, monkeypatch, stop_at
):
    for fact_table in (PRICES, CONSUMPTION):
        warehouse.table(fact_table).append(
            frame(
                spark,
                fact_table.schema,
                [{"date_id": date_id} for date_id in (1, 40, 400)],
            )
        )
    january_filter = F.col("full_date") < "2020-02-01"
    monkeypatch.setattr(warehouse.table(stop_at), "publish", crash)
    with pytest.raises(Crash):
        retention.delete_with_cascade(warehouse, DATES, january_filter)
    assert warehouse.table(DATES).row_count() == 5844

    retention.delete_with_cascade(reopen_warehouse(warehouse), DATES, january_filter)
    assert (
        rows(warehouse.read(PRICES), "date_id")
        == rows(warehouse.read(CONSUMPTION), "date_id")
        == [(40,), (400,)]
    )
    assert [
        result.rows_deleted
        for result in retention.delete_with_cascade(
            reopen_warehouse(warehouse), DATES, january_filter
        )
    ] == [0, 0, 0]


def test_incremental_summary_refresh_is_idempotent(spark, warehouse):
    refresh_monthly_summary(
        warehouse, create_readings_df(spark, (1, 1, 1, 5), (2, 1, 40, None)), "first"
    )
    february_files = warehouse.table(MONTHLY_CONSUMPTION).read([202002]).inputFiles()
    for _ in range(2):
        assert rows(
            refresh_monthly_summary(
                warehouse,
                create_readings_df(spark, (3, 1, 2, 1), (4, 1, 400, 2)),
                "late",
            )
        ) == [
            (1, "2020-01-01", 2, "6.00", "updated"),
            (1, "2020-02-01", 1, None, "unchanged"),
            (1, "2021-02-01", 1, "2.00", "inserted"),
        ]
    assert february_files and set(february_files) < set(
        warehouse.read(MONTHLY_CONSUMPTION).inputFiles()
    )


def test_projected_increases_are_stored(spark, warehouse):
    projections = [
        (2024, "13.73", None, "actual", None),
        (2030, "15.83", None, "projection", None),
    ]
    loads.load_table(
        warehouse, PRICE_PROJECTIONS, frame(spark, "price_projections", projections)
    )
    stored_df = derived.refresh_price_increases(warehouse)
    assert rows(stored_df, "year", "national_projected_increase_pct") == [
        (2024, "0.00"),
        (2030, "15.30"),
    ]


def test_overflowing_increase_is_rejected_or_quarantined(spark, warehouse):
    projections = [
        (2024, "0.01", None, "actual", None),
        (2030, "99999", None, "projection", None),
    ]
    loads.load_table(
        warehouse, PRICE_PROJECTIONS, frame(spark, "price_projections", projections)
    )
    with pytest.raises(
        LoadRejectedError, match="national_projected_increase_pct:overflow"
    ):
        derived.refresh_price_increases(warehouse)
    stored_df = derived.refresh_price_increases(warehouse, **QUARANTINE_OPTIONS)
    assert rows(stored_df, "year", "national_projected_increase_pct") == [
        (2024, "0.00"),
        (2030, None),
    ]
    assert "999989900" in warehouse.refused_rows(PRICE_PROJECTIONS).first().source_row


def test_warehouse_setup_job_count_is_bounded(spark, data_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "setup")
    try:
        queries.warehouse_setup(spark, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 20 < len(sc.statusTracker().getJobIdsForGroup("setup")) <= 53
