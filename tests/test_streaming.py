"""Streaming job tests, including recovery from a checkpoint after a mid-batch failure."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import crash, frame, physical_plan, rows, count_rows_scanned, table
from wattmart.plans.incremental import select_new_rows
from wattmart.schema.inputs import PRICE_FEED_COLUMNS, READINGS
from wattmart.schema.tables import PRICES
from wattmart.session import settings
from wattmart.sources.warehouse import Warehouse
from wattmart.streaming import alerts, landing, rollups, runner, sessions
from wattmart.streaming.runner import read_price_file_stream, read_meter_stream

START_TIME = datetime(2024, 1, 1)

# Crash either just before the table is published, or after publishing but before Spark commits the checkpoint.
parametrize_crash_points = pytest.mark.parametrize(
    "stop_in", ["publish", "discard_superseded"]
)


def reading(
    consumption_id: int, facility=1, day=1462, energy=10, hours: float = 0
) -> dict:
    return {
        "consumption_id": consumption_id,
        "datacenter_id": facility,
        "date_id": day,
        "energy_consumed_mwh": energy,
        "received_at": START_TIME + timedelta(hours=hours),
    }


@pytest.fixture
def facilities(spark):
    base_row = {
        "datacenter_id": 1,
        "company": "Acme",
        "location_state": "QA",
        "capacity_mw": 1,
    }
    return frame(
        spark,
        "datacenters",
        [base_row, base_row | {"datacenter_id": 2, "capacity_mw": 0}],
    )


@pytest.fixture
def run(spark, tmp_path, stop_in):
    """Run a job over two batches, crashing and restarting during the second, and return its output table."""
    input_dir = tmp_path / "landing"
    input_dir.mkdir()

    def run_with_restart(
        job,
        output_table,
        first_batch: list,
        second_batch: list,
        *static_dfs,
        crash_table=None,
    ):
        def run_stream(warehouse: Warehouse) -> None:
            job(
                warehouse,
                read_meter_stream(spark, str(input_dir)),
                *static_dfs,
                str(tmp_path / "progress"),
            ).awaitTermination()

        initial, failing, restarted = (
            Warehouse(spark, str(tmp_path / "warehouse")) for _ in range(3)
        )
        pq.write_table(table(READINGS.schema, first_batch), input_dir / "first.parquet")
        run_stream(initial)
        pq.write_table(
            table(READINGS.schema, second_batch), input_dir / "second.parquet"
        )
        setattr(failing.table(crash_table or output_table), stop_in, crash)
        with pytest.raises(StreamingQueryException, match="Crash"):
            run_stream(failing)
        run_stream(restarted)
        return restarted.read(output_table)

    return run_with_restart


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write a batch as a new input file, run a job to completion, and return the number of rows scanned."""
    input_dir = tmp_path / "landing"
    input_dir.mkdir()

    def process_batch(job, batch: list, *static_dfs) -> int:
        pq.write_table(
            table(READINGS.schema, batch),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        stream = read_meter_stream(spark, str(input_dir))
        checkpoint_dir = str(tmp_path / "progress")
        return count_rows_scanned(
            spark,
            lambda: job(
                warehouse, stream, *static_dfs, checkpoint_dir
            ).awaitTermination(),
        )

    return process_batch


@parametrize_crash_points
def test_drops_duplicates_regardless_of_lateness(run):
    first_batch = [reading(1, hours=-9000), reading(2), reading(2)]
    second_batch = [reading(1, hours=-9000), reading(3, None, None, None, hours=-20000)]
    landed = run(
        landing.land_readings, landing.LANDED_READINGS, first_batch, second_batch
    )
    assert rows(landed, "consumption_id") == [(1,), (2,), (3,)]


def test_scans_batch_once_for_write_and_once_for_id_range(deliver, without_broadcasts):
    first_batch, second_batch = (
        [reading(i) for i in range(start, 200, 2)] for start in (0, 1)
    )
    assert deliver(landing.land_readings, first_batch) == len(first_batch)
    assert deliver(landing.land_readings, second_batch) == 2 * len(second_batch) + len(
        first_batch
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_all_null_id_readings_and_ignores_empty_files(
    warehouse, deliver, broadcast_limit
):
    first_batch = [
        reading(None),
        reading(None),
        reading(0),
        reading(0),
        reading(1),
        reading(1, hours=-9000),
    ]
    with settings(
        warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        for batch in (
            first_batch,
            [],
            [reading(None)],
            [reading(None), reading(0), reading(2) | {"received_at": None}],
        ):
            deliver(landing.land_readings, batch)
    assert rows(warehouse.read(landing.LANDED_READINGS), "consumption_id") == [
        *[(None,)] * 4,
        (0,),
        (1,),
        (2,),
    ]


def test_new_rows_are_shuffled_once_without_null_key_skew(
    spark, warehouse, without_broadcasts, many_partitions
):
    landed = warehouse.table(landing.LANDED_READINGS).create()
    landed.append(frame(spark, READINGS.schema, [reading(1)]))
    new_rows = select_new_rows(
        landed, frame(spark, READINGS.schema, [reading(1), reading(None)] * 400)
    )
    assert physical_plan(new_rows).count("Exchange") == 2
    partition_sizes = [
        size for _, size in new_rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_small_batch_avoids_shuffling_stored_ids_in_its_range(spark, warehouse):
    landed = warehouse.table(landing.LANDED_READINGS).create()
    landed.append(frame(spark, READINGS.schema, [reading(i) for i in range(5000)]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        new_rows = select_new_rows(
            landed,
            frame(spark, READINGS.schema, [reading(0), reading(5000), reading(None)]),
        )
        assert "LeftSemi, BuildRight" in physical_plan(new_rows)
        assert rows(new_rows, "consumption_id") == [(None,), (5000,)]


@parametrize_crash_points
def test_late_reading_updates_total_for_its_event_date(run, facilities):
    first_batch = [reading(1, day=1), reading(2), reading(3, facility=9)]
    second_batch = [
        reading(4, facility=2, day=1, energy=-3),
        reading(5, day=2, energy=None),
        reading(6, day=0),
    ]
    assert rows(
        run(
            rollups.track_state_energy,
            rollups.STATE_DAILY_ENERGY,
            first_batch,
            second_batch,
            facilities,
        )
    ) == [
        ("QA", "2020-01-01", 2, "7.00", None),
        ("QA", "2020-01-02", 1, None, None),
        ("QA", "2024-01-01", 1, "10.00", None),
    ]


@pytest.mark.parametrize("stop_in", ["publish"])
def test_out_of_order_reading_does_not_overwrite_latest(run):
    first_batch = [reading(1, day=50), reading(2, facility=2, hours=1)]
    second_batch = [
        reading(3, day=49, hours=99),
        reading(4, facility=2, energy=None, hours=2),
        reading(5, day=9999),
    ]
    latest = run(
        rollups.track_latest_readings,
        rollups.LATEST_READINGS,
        first_batch,
        second_batch,
    )
    assert rows(latest, "datacenter_id", "consumption_id", "energy_consumed_mwh") == [
        (1, 1, "10.00"),
        (2, 4, None),
    ]


@parametrize_crash_points
def test_alerts_once_per_day_when_capacity_is_exceeded(run, facilities):
    first_batch = [
        reading(1, day=1, energy=25),
        reading(2, day=2, energy=20),
        reading(3, day=3, energy=24),
    ]
    second_batch = [
        reading(4, day=1),
        reading(5, day=2),
        reading(6, day=2, energy=-50),
        first_batch[2],
        reading(7, facility=2),
    ]
    job_and_table = (alerts.alert_over_capacity, alerts.CAPACITY_ALERTS)
    capacity_alerts = run(
        *job_and_table,
        first_batch,
        second_batch,
        facilities,
        crash_table=alerts.COUNTED_READINGS,
    )
    assert rows(capacity_alerts) == [
        (1, "2020-01-01", "Acme", "24.00"),
        (1, "2020-01-02", "Acme", "24.00"),
    ]


def test_scans_new_readings_only_to_aggregate_and_write(
    deliver, facilities, without_broadcasts
):
    first_batch, second_batch = (
        [reading(i) for i in range(start, 200, 2)] for start in (0, 1)
    )
    assert deliver(alerts.alert_over_capacity, first_batch, facilities) == 3 * len(
        first_batch
    )
    assert deliver(alerts.alert_over_capacity, second_batch, facilities) == 4 * len(
        second_batch
    ) + 2 * len(first_batch)


@pytest.mark.parametrize("broadcast_limit", ["10m", "2k", "-1"])
def test_alert_threshold_is_exact_with_extreme_and_incomplete_readings(
    warehouse, deliver, facilities, broadcast_limit
):
    # All readings are synthetic, and some are deliberately extreme or incomplete.
    at_limit = [
        reading(1000 * day + i, day=day, energy="0.10")
        for day in (1, 2)
        for i in range(240)
    ]
    extreme = [
        reading(10_000 + i, day=3, energy="9999999999999.99") for i in range(10_000)
    ]
    null_id = reading(None, day=4, energy=9)
    ignored = [
        reading(1, facility=None),
        reading(2, day=None),
        reading(3, energy=None),
        at_limit[0],
    ]
    last_batch = [
        reading(4, day=2, energy="0.01"),
        reading(5, day=3),
        reading(6, facility=9, day=1, energy=99),
        null_id,
    ]
    with settings(
        warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        for batch in ([], [*at_limit, *extreme, null_id, null_id], ignored, last_batch):
            deliver(alerts.alert_over_capacity, batch, facilities)
    capacity_alerts = warehouse.read(alerts.CAPACITY_ALERTS)
    assert rows(capacity_alerts) == [
        (1, f"2020-01-0{day}", "Acme", "24.00") for day in (2, 3, 4)
    ]


@parametrize_crash_points
def test_late_reading_merges_sessions_across_year_boundary(run):
    first_batch = [
        reading(1, hours=-72),
        reading(2, hours=72),
        reading(3, hours=144.001),
        reading(4, hours=-20000),
    ]
    reporting_sessions = run(
        sessions.track_sessions,
        sessions.REPORTING_SESSIONS,
        first_batch,
        [reading(5), reading(5)],
    )
    assert rows(reporting_sessions) == [
        (1, "2021-09-19 16:00:00", "2021-09-19 16:00:00", 1),
        (1, "2023-12-29 00:00:00", "2024-01-04 00:00:00", 4),
        (1, "2024-01-07 00:00:03.600000", "2024-01-07 00:00:03.600000", 1),
    ]


@parametrize_crash_points
def test_counts_each_arrival_in_seven_sliding_windows(run):
    first_batch = [reading(1, day=1455), reading(2, day=None, hours=24)]
    windows = run(
        rollups.monitor_arrivals,
        rollups.WEEKLY_ARRIVALS,
        first_batch,
        [reading(3, day=1454, energy=-1)],
    )
    assert [counts for _, *counts in rows(windows)] == [
        [2, 0, 1, 1],
        *[[3, 1, 1, 1]] * 6,
        [1, 1, 0, 0],
    ]
    assert rows(windows)[0][0] == "2023-12-26"


@parametrize_crash_points
def test_price_files_are_loaded_exactly_once(spark, warehouse, tmp_path, stop_in):
    input_dir = tmp_path / "landing"
    input_dir.mkdir()
    for name in ("a", "b"):
        lines = [
            ",".join(PRICE_FEED_COLUMNS),
            *(f"{day},QA,,,,,,,," for day in ("2024-01-01", "2024-01-01", "", "soon")),
        ]
        (input_dir / f"{name}.csv").write_text("\n".join(lines))

    def run_stream(target: Warehouse) -> None:
        stream = read_price_file_stream(spark, str(input_dir), files_per_batch=1)
        landing.ingest_prices(
            target, stream, str(tmp_path / "progress")
        ).awaitTermination()

    failing = Warehouse(spark, str(warehouse.location))
    setattr(failing.table(PRICES), stop_in, crash)
    with pytest.raises(StreamingQueryException, match="Crash"):
        run_stream(failing)
    run_stream(warehouse)
    assert rows(warehouse.read(PRICES), "price_id") == [(1,), (2,), (3,), (4,)]
    assert warehouse.quarantine(PRICES).row_count() == 2
    assert rows(warehouse.read(landing.PRICE_INGEST_LOG).drop("stream_id")) == [
        (0, 1, 1, 2),
        (1, 1, 1, 2),
    ]


def test_running_stream_compacts_small_folders(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_SECTION", 2)
    monkeypatch.setattr(runner, "KEPT_VERSIONS", 1)
    input_dir = tmp_path / "landing"
    input_dir.mkdir()
    for i in range(3):
        pq.write_table(table(READINGS.schema, [reading(i)]), input_dir / f"{i}.parquet")
    stream = read_meter_stream(spark, str(input_dir), files_per_batch=1)
    query = landing.land_readings(
        warehouse, stream, str(tmp_path / "progress"), every="1 second"
    )
    query.processAllAvailable()
    query.stop()
    landed = warehouse.table(landing.LANDED_READINGS)
    assert rows(landed.read(), "consumption_id") == [(0,), (1,), (2,)]
    assert (len(landed.current().parts), landed.unreferenced_folders()) == (1, [])


def test_streaming_price_parsing_matches_batch_load(spark, warehouse, tmp_path):
    def run_stream() -> None:
        stream = read_price_file_stream(spark, str(input_dir))
        landing.ingest_prices(
            warehouse, stream, str(tmp_path / "progress")
        ).awaitTermination()

    input_dir = tmp_path / "landing"
    input_dir.mkdir()
    header = "sales_mwh,price_cents_per_kwh,price_per_kwh,sectorName,state,date"
    (input_dir / "reordered [1] 5%.csv").write_text(
        f"{header}\n7,,,,QA,2024-01-01\n1,234.5,,,,QA,2024-01-01\n"
    )
    run_stream()
    assert rows(warehouse.read(PRICES), "region", "sales_mwh") == [("QA", "7.00")]
    assert "row:surplus_cells" in warehouse.refused_rows(PRICES).first().broken_rules

    (input_dir / "narrow.csv").write_text("date,state\n2024-01-01,QA\n")
    with pytest.raises(StreamingQueryException, match="narrow.csv lacks"):
        run_stream()


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (rollups.track_latest_readings, rollups.LATEST_READINGS),
        (sessions.track_sessions, sessions.REPORTING_SESSIONS),
    ],
    ids=["latest", "sessions"],
)
def test_single_reading_rewrites_only_its_bucket(
    spark, warehouse, tmp_path, job, result
):
    input_dir = tmp_path / "landing"
    file_snapshots = []
    input_dir.mkdir()
    for batch in (
        [reading(i, facility=i) for i in range(12)],
        [reading(99, facility=3, hours=1)],
    ):
        pq.write_table(
            table(READINGS.schema, batch), input_dir / f"{len(batch)}.parquet"
        )
        job(
            warehouse,
            read_meter_stream(spark, str(input_dir)),
            str(tmp_path / "progress"),
        ).awaitTermination()
        file_snapshots.append(set(warehouse.read(result).inputFiles()))
    assert (
        len(file_snapshots[0]) > 5 and len(file_snapshots[0] - file_snapshots[1]) == 1
    )
    assert rows(warehouse.read(result), "datacenter_id") == [(i,) for i in range(12)]
