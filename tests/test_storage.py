from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import frame, physical_plan, rows
from wattmart.errors import (
    ConcurrentWriteError,
    TableNotFoundError,
    SchemaMismatchError,
    WarehouseError,
)
from wattmart.plans import bootstrap
from wattmart.schema.spec import Table, integer
from wattmart.schema.tables import OBSOLETE_TABLES, PRICES, TABLES
from wattmart.scratch import CHECKPOINT_DIR_KEY, Scratch, get_shared_scratch_dir
from wattmart.sources.files import Location
from wattmart.sources.stored import StoredTable, Token
from wattmart.sources.warehouse import Warehouse

IN_2020, IN_2024 = 5, 1500
JANUARY_2020, FEBRUARY_2024 = 202001, 202402


def create_prices_df(spark, date_ids: dict[int, int | None]):
    return frame(
        spark,
        PRICES.schema,
        [{"price_id": key, "date_id": date_id} for key, date_id in date_ids.items()],
    )


def keys(df) -> list[int]:
    return [key for (key,) in rows(df, "price_id")]


def reopen_table(table: StoredTable) -> StoredTable:
    return StoredTable(table.spark, str(table.location), table.spec)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "price [fact]"), PRICES).create()
    stored_table.append(create_prices_df(spark, {1: IN_2020, 2: IN_2024, 3: None}))
    return stored_table


def test_rows_are_invisible_until_published(spark, table):
    staged_write = table.write(create_prices_df(spark, {9: IN_2024}))
    assert keys(reopen_table(table).read()) == [1, 2, 3]
    assert table.publish(staged_write) == 1
    assert (
        keys(reopen_table(table).read()),
        table.row_count(),
        table.greatest_key(),
    ) == ([1, 2, 3, 9], 4, 9)


def test_partition_overwrite_preserves_other_partitions_and_existing_snapshots(
    spark, table
):
    snapshot_df = table.read()
    files_2020 = table.read([JANUARY_2020]).inputFiles()
    table.replace(
        table.read([FEBRUARY_2024]).withColumn("price_id", F.lit(7)), [FEBRUARY_2024]
    )
    assert (keys(snapshot_df), keys(table.read())) == ([1, 2, 3], [1, 3, 7])
    assert table.read([JANUARY_2020]).inputFiles() == files_2020


def test_append_with_token_is_idempotent_across_restarts(spark, table):
    assert table.append(create_prices_df(spark, {4: IN_2020}), Token("stream", 1)) == 1
    assert [
        reopen_table(table).append(
            create_prices_df(spark, {5: IN_2020}), Token("stream", batch_id)
        )
        for batch_id in (0, 1, 2)
    ] == [0, 0, 1]


def test_publish_from_stale_version_raises_concurrent_write_error(spark, table):
    staged_write = table.write(create_prices_df(spark, {4: IN_2020}))
    reopen_table(table).append(create_prices_df(spark, {5: IN_2020}))
    with pytest.raises(ConcurrentWriteError):
        table.publish(staged_write)
    assert keys(table.read()) == [1, 2, 3, 5]


def test_append_resolves_columns_by_name(spark, table):
    table.append(
        create_prices_df(spark, {4: IN_2020}).select(*reversed(PRICES.columns))
    )
    assert (4, IN_2020) in rows(table.read(), "price_id", "date_id")
    with pytest.raises(SchemaMismatchError, match="colour"):
        table.append(
            create_prices_df(spark, {5: IN_2020}).withColumn("colour", F.lit("red"))
        )


def test_compaction_preserves_rows(spark, table):
    table.append(create_prices_df(spark, {4: IN_2020}))
    table.compact()
    assert keys(table.read()) == [1, 2, 3, 4]
    assert (len(table.current().parts), len(table.unreferenced_folders())) == (3, 2)


def test_compaction_skips_large_folder(spark, table):
    table.append(create_prices_df(spark, dict.fromkeys(range(10, 20), IN_2020)))
    large_part = table.current().parts[-1]
    table.append(create_prices_df(spark, {4: IN_2020}))
    table.compact(max_folders=3)
    assert len(table.current().parts_of([JANUARY_2020])) == 3
    table.compact(max_folders=2)
    assert rows(
        table.read([JANUARY_2020]).groupBy("_metadata.file_path").count(), "count"
    ) == [(2,), (10,)]
    assert large_part in table.current().parts


def test_replaced_files_are_retained_until_their_version_expires(spark, table):
    snapshot_df = table.read()
    table.replace(create_prices_df(spark, {9: IN_2020}))
    table.discard_superseded(keep_versions=2)
    assert keys(snapshot_df) == [1, 2, 3]
    table.discard_superseded(keep_versions=1)
    assert (keys(table.read()), table.unreferenced_folders()) == ([9], [])


def test_drop_deletes_only_files_written_by_current_run(spark, table):
    first_run_files = set(Path(str(table.location)).rglob("*.parquet"))
    second_run_table = reopen_table(table)
    second_run_table.append(create_prices_df(spark, {4: IN_2020}))
    second_run_table.drop()
    assert set(Path(str(table.location)).rglob("*.parquet")) == first_run_files
    assert len(second_run_table.unreferenced_folders()) == 3
    with pytest.raises(TableNotFoundError):
        table.read()
    assert keys(table.create().read()) == []


def test_scan_prunes_partitions_and_columns(spark, warehouse):
    warehouse.table(PRICES).append(
        create_prices_df(spark, {1: IN_2020, 2: IN_2024, 3: 1800})
    )
    scan_df = warehouse.scan(PRICES, ["price_id"], date(2024, 1, 1), date(2024, 3, 31))
    assert keys(scan_df) == [2]
    assert all("section=202402" in file for file in scan_df.inputFiles())
    assert "ReadSchema: struct<price_id:bigint,date_id:int>" in physical_plan(scan_df)
    assert "GreaterThanOrEqual(date_id,1462)" in physical_plan(scan_df)


def test_catalog_reflects_published_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "followed")
    for name in OBSOLETE_TABLES:
        warehouse.table(Table(name, (integer("id"),))).create().append(spark.range(2))
    fact_table = warehouse.table(PRICES).create()
    fact_table.append(create_prices_df(spark, {1: IN_2020, 2: IN_2024}))
    fact_table.write(create_prices_df(spark, {8: IN_2024}))
    fact_table.replace(create_prices_df(spark, {3: IN_2024}), [FEBRUARY_2024])
    assert keys(spark.sql(f"SELECT * FROM followed.{PRICES.name}")) == [1, 3]
    bootstrap.fill_calendar(Warehouse(spark, str(tmp_path), "followed"))
    assert spark.table("followed.dim_date").dtypes == warehouse.read("dim_date").dtypes
    assert keys(
        spark.sql(
            f"SELECT * FROM followed.{PRICES.name} NATURAL JOIN followed.dim_date"
        )
    ) == [1, 3]

    bootstrap.recreate_tables(warehouse)
    catalog_tables = {
        entry.name: entry.description
        for entry in spark.catalog.listTables("followed")
        if not entry.isTemporary
    }
    assert catalog_tables == {name: table.description for name, table in TABLES.items()}
    assert spark.table(f"followed.{PRICES.name}").count() == 0
    assert (
        "VARCHAR(50) DEFAULT 'average'"
        in spark.sql(f"SHOW CREATE TABLE followed_files.{PRICES.name}").first()[0]
    )
    assert rows(warehouse.describe(), "table_name", "n_rows") == [
        (name, 0) for name in sorted(TABLES)
    ]


def test_create_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ours"), "default")
    spark.range(3).write.saveAsTable("kept_by_others")
    with pytest.raises(WarehouseError, match="not registered"):
        warehouse.table(Table("kept_by_others", (integer("id"),))).create()
    assert spark.table("kept_by_others").count() == 3


def test_scratch_dir_is_created_under_shared_dir_and_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        scratch_dir = Location(spark, scratch.path(""))
        assert (
            str(scratch_dir).startswith(get_shared_scratch_dir(spark))
            and scratch_dir.exists()
        )
    assert (
        not scratch_dir.exists()
        and Location(spark, get_shared_scratch_dir(spark)).exists()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_scratch_dir(
            SimpleNamespace(
                conf={CHECKPOINT_DIR_KEY: "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(WarehouseError, match=CHECKPOINT_DIR_KEY):
        get_shared_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
