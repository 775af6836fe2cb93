"""Tests for backfills, replays and merges. All rows are synthetic, and some are intentionally invalid."""

import pytest

from tests.support import Crash, crash, frame, physical_plan, rows, count_rows_scanned
from wattmart.plans import bootstrap, loads
from wattmart.plans.batch import LoadReport, OnError
from wattmart.plans.facility_merge import MERGED_FACILITIES, merge_duplicate_facilities
from wattmart.plans.recovery import backfill_calendar, replay_readings
from wattmart.schema.inputs import UNMATCHED_PRICES
from wattmart.schema.tables import CONSUMPTION, FACILITIES, PRICES
from wattmart.session import settings


def crash_before_publish(monkeypatch, table, job, warehouse):
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(table, "publish", crash)
        job(warehouse)


def facilities(spark, *records):
    columns = ("datacenter_id", "name", "last_updated", "company", "location_state")
    return frame(
        spark,
        "datacenters",
        [dict(zip(columns, (*row, "Acme", "QA"), strict=True)) for row in records],
    )


def test_backfill_is_idempotent_after_crash_and_intervening_load(
    spark, warehouse, monkeypatch
):
    def load_filings(*filings):
        feed_df = frame(
            spark,
            "price_feed",
            [{"date": day, "state": state, "sales_mwh": "2"} for day, state in filings],
        )
        loads.load_prices(warehouse, feed_df, keep_unmatched=True)

    unmatchable_dates = [(None,), ("1999-12-31",), ("2010-01-01 12:00:00",)]
    load_filings(
        ("2020-01-01", "QA"),
        *[("2019-12-31", "QA")] * 2,
        ("2037-01-01", None),
        *((day, "QA") for (day,) in unmatchable_dates),
    )
    crash_before_publish(
        monkeypatch, warehouse.table(UNMATCHED_PRICES), backfill_calendar, warehouse
    )
    load_filings(("2018-12-31", "XB"))

    years = rows(backfill_calendar(warehouse))
    assert years[:3] == [
        (2018, 365, -729, 1, 1, "2.00"),
        (2019, 365, -364, 2, 0, "4.00"),
        (2020, 366, 1, 1, 0, "2.00"),
    ]
    assert years[-2:] == [(2036, 366, 5845, 0, 0, None), (2037, 365, 6211, 0, 0, None)]
    assert set(rows(backfill_calendar(warehouse), "backfilled_rows")) == {(0,)}
    assert rows(warehouse.read(PRICES), "price_id", "date_id") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, -365),
    ]
    assert rows(warehouse.refused_rows(PRICES), "broken_rules") == [
        (["region:required"],)
    ]
    assert rows(warehouse.read(UNMATCHED_PRICES), "date") == unmatchable_dates


def test_replay_recovers_each_reading_exactly_once_after_crash(
    spark, warehouse, monkeypatch
):
    records = [(1, 7, 5, "9999999999999.99"), (2, 7, 5, "much"), (3, 8, None, "1")]
    readings_df = frame(
        spark,
        "consumption_id long, datacenter_id long, date_id int, energy_consumed_mwh string",
        records,
    )
    loads.load_consumption(warehouse, readings_df, on_error=OnError.QUARANTINE)
    warehouse.table(FACILITIES).append(facilities(spark, (7, "Hall", None)))
    crash_before_publish(
        monkeypatch, warehouse.table(CONSUMPTION), replay_readings, warehouse
    )

    for outcome in ("recovered", "loaded"):
        assert rows(replay_readings(warehouse)) == [
            (1, 7, 5, "9999999999999.99", outcome, None),
            (2, 7, 5, None, "quarantined", "energy_consumed_mwh"),
            (3, 8, None, "1.00", "quarantined", "datacenter_id,date_id"),
        ]


def test_replay_distinguishes_recovered_from_loaded_readings_without_join(
    spark, warehouse
):
    warehouse.table(FACILITIES).append(facilities(spark, (7, "Hall", None)))
    readings_df = frame(
        spark,
        "consumption_id long, datacenter_id long, date_id int",
        [(1, 7, 5), (2, 8, 5), (3, 7, 6)],
    )
    loads.load_consumption(warehouse, readings_df, on_error=OnError.QUARANTINE)
    warehouse.table(FACILITIES).append(facilities(spark, (8, "Annex", None)))
    outcomes_df = replay_readings(warehouse)
    assert rows(outcomes_df, "consumption_id", "outcome") == [
        (1, "loaded"),
        (2, "recovered"),
        (3, "loaded"),
    ]
    assert "Join" not in physical_plan(outcomes_df)


def test_load_scans_input_three_times_and_replay_scans_fact_table_once(
    spark, warehouse, tmp_path
):
    warehouse.table(FACILITIES).append(facilities(spark, (7, "Hall", None)))
    row_count = 50_000
    path = str(tmp_path / "readings")
    orphan_rows = [(0, 8, 5), (row_count, 8, 5)]
    duplicate_row = (1, 7, 5)
    records = [
        *((key, 7, 5) for key in range(1, row_count)),
        *orphan_rows,
        duplicate_row,
    ]
    frame(
        spark, "consumption_id long, datacenter_id long, date_id int", records
    ).write.parquet(path)

    def load_readings():
        loads.load_consumption(
            warehouse,
            spark.read.parquet(path),
            on_error=OnError.QUARANTINE,
            rereadable=True,
        )

    load_rows_scanned = count_rows_scanned(spark, load_readings)
    warehouse.table(FACILITIES).append(facilities(spark, (8, "Annex", None)))
    replay_rows_scanned = count_rows_scanned(spark, lambda: replay_readings(warehouse))
    assert (load_rows_scanned // row_count, replay_rows_scanned // row_count) == (3, 1)
    assert (
        warehouse.table(CONSUMPTION).row_count(),
        warehouse.quarantine(CONSUMPTION).row_count(),
    ) == (row_count + 1, 0)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_replay_handles_null_and_duplicate_keys_with_and_without_broadcast(
    spark, warehouse, broadcast_limit
):
    def load_readings(*records) -> LoadReport:
        readings_df = frame(
            spark, "consumption_id long, datacenter_id long, date_id int", records
        )
        return loads.load_consumption(
            warehouse, readings_df, on_error=OnError.QUARANTINE
        )

    warehouse.table(FACILITIES).append(
        facilities(spark, (7, "Hall", None), (7, "Hall", None), (None, "Shed", None))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert load_readings(
            (1, 7, 5), *[(2, 8, 5), (None, 7, 5)] * 2, (3, None, 0), (4, 8, 5)
        ) == LoadReport(
            CONSUMPTION.name, rows_read=7, rows_copies=2, rows_invalid=4, rows_stored=1
        )
        load_readings((4, 7, 6))
        warehouse.table(FACILITIES).append(facilities(spark, (8, "Annex", None)))
        assert rows(replay_readings(warehouse).drop("energy_consumed_mwh")) == [
            (None, 7, 5, "quarantined", "consumption_id"),
            (1, 7, 5, "loaded", None),
            (2, 8, 5, "recovered", None),
            (3, None, 0, "quarantined", "datacenter_id,date_id"),
            (4, 7, 6, "loaded", None),
            (4, 8, 5, "quarantined", "consumption_id"),
        ]


def test_interrupted_merge_creates_no_orphans_and_later_merges_remap_old_keys(
    spark, warehouse, monkeypatch
):
    facilities_df = facilities(
        spark,
        (1, "North Hall", "2025-01-01"),
        (2, "north-hall", None),
        (3, "Hall 2", None),
    )
    readings = [
        {"consumption_id": i, "datacenter_id": key, "date_id": 40 * i}
        for i, key in enumerate([1, 2, 9, None])
    ]
    bootstrap.import_tables(
        warehouse,
        {
            FACILITIES.name: facilities_df,
            CONSUMPTION.name: frame(spark, "energy_readings", readings),
        },
    )
    crash_before_publish(
        monkeypatch, warehouse.table(FACILITIES), merge_duplicate_facilities, warehouse
    )
    assert rows(warehouse.read(CONSUMPTION), "datacenter_id") == [
        (None,),
        (1,),
        (1,),
        (9,),
    ]
    merge_duplicate_facilities(warehouse)
    assert rows(warehouse.read(FACILITIES), "datacenter_id") == [(1,), (3,)]

    warehouse.table(FACILITIES).append(
        facilities(spark, (4, "North Hall", "2025-01-01"))
    )
    merged = rows(
        merge_duplicate_facilities(warehouse),
        "datacenter_id",
        "entity_rows",
        "readings",
        "readings_moved",
    )
    assert merged == [(None, 0, 1, 0), (3, 1, 0, 0), (4, 2, 2, 2), (9, 0, 1, 0)]
    assert rows(warehouse.read(MERGED_FACILITIES)) == [(1, 4), (2, 4)]
