"""Append-only warehouse loads.

Each load validates its input before writing and commits atomically. By default, one rejected row
fails the load, as it would a database insert; ``OnError.QUARANTINE`` stores the valid rows and
quarantines the rest with their rejection reasons. A load with a ``token`` is idempotent. Without one,
a rerun appends every row again.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.operators.conform import SOURCE_ROW_COL, apply_defaults, conform, convert
from wattmart.operators.integrity import (
    Rule,
    flag_violations,
    is_valid,
    flag_missing_parent,
    find_orphan_keys,
    find_duplicate_keys,
)
from wattmart.operators.joins import fits_broadcast
from wattmart.operators.rows import observe_metrics, union_all
from wattmart.operators.sieve import sieve_of, sift
from wattmart.plans import feeds
from wattmart.plans.batch import (
    ACCEPTED,
    DUPLICATE,
    INVALID,
    UNMATCHED,
    VERDICT_COL,
    WITHHELD,
    Batch,
    LoadReport,
    OnError,
    has_verdict,
    with_verdict,
)
from wattmart.quality.summaries import verify_load
from wattmart.schema.inputs import (
    PRICE_COLUMN_MAPPING,
    UNMATCHED_PRICES,
    build_string_schema,
)
from wattmart.schema.spec import Table
from wattmart.schema.tables import CONSUMPTION, DATES, FACILITIES, PRICES
from wattmart.scratch import Scratch, materialize
from wattmart.session import run_concurrently
from wattmart.sources.files import Location
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Name of each table's file, or directory of files, within the input directory.
INPUT_FILES = {FACILITIES.name: "facilities.csv", PRICES.name: "prices.csv"}


@dataclass(frozen=True)
class LoadOutcome:
    """Per-table input availability and load reports, plus the warehouse verification results."""

    found: dict[str, bool]
    reports: dict[str, LoadReport]
    verification: DataFrame


def load_folder(
    warehouse: Warehouse,
    input_dir: str,
    *,
    files: Mapping[str, str] = INPUT_FILES,
    on_error: OnError = OnError.FAIL,
    load_id: str | None = None,
    loaded_at: datetime | None = None,
    truncate: bool = False,
    date_formats: Sequence[str] = (),
    keep_unmatched: bool = False,
) -> LoadOutcome:
    """Load the facility file, then the price file, and verify the warehouse. Missing files are skipped.

    Each table is committed separately and records ``load_id``, so retrying the same call after a failure
    loads only the remaining tables. ``date_formats`` are Spark patterns for non-ISO dates, such as
    ``yyyy-MM``; ``truncate`` truncates price timestamps to dates.
    """
    spark = warehouse.spark
    token = Token(load_id) if load_id else None
    paths = {
        name: Location(spark, input_dir) / file
        for name, file in (INPUT_FILES | dict(files)).items()
    }
    found = {name: path.exists() for name, path in paths.items()}
    for name, path in paths.items():
        if found[name]:
            log.info("found %s", path)
        else:
            log.warning("%s is absent, so nothing is loaded into %s", path, name)

    reports = {name: LoadReport(name) for name in paths}
    options = {"on_error": on_error, "token": token, "date_formats": date_formats}
    if found[FACILITIES.name]:
        feed = feeds.read_facility_file(spark, str(paths[FACILITIES.name]))
        reports[FACILITIES.name] = load_facilities(
            warehouse, feed, loaded_at=loaded_at, **options
        )
    if found[PRICES.name]:
        feed = feeds.read_price_file(spark, str(paths[PRICES.name]))
        reports[PRICES.name] = load_prices(
            warehouse, feed, truncate=truncate, keep_unmatched=keep_unmatched, **options
        )
    return LoadOutcome(found, reports, verify_load(warehouse.read_all()))


def load_table(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    *,
    on_error: OnError = OnError.FAIL,
    token: Token | None = None,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Append typed or string rows to any declared table, enforcing its validation rules and key constraints."""
    if warehouse.table(table).has_applied(token):
        return LoadReport(table.name)
    with Batch(
        warehouse, table, with_verdict(conform(rows, table, loaded_at))
    ) as batch:
        batch.check_keys(batch.target.read())
        return batch.append(on_error, token)


def load_facilities(
    warehouse: Warehouse,
    feed: DataFrame,
    *,
    on_error: OnError = OnError.FAIL,
    token: Token | None = None,
    loaded_at: datetime | None = None,
    date_formats: Sequence[str] = (),
) -> LoadReport:
    """Append a facility feed to ``dim_datacenters``, assigning new surrogate keys."""
    if warehouse.table(FACILITIES).has_applied(token):
        return LoadReport(FACILITIES.name)
    with Batch(
        warehouse, FACILITIES, feeds.validate_facilities(feed, loaded_at, date_formats)
    ) as batch:
        return batch.append(on_error, token)


def load_prices(
    warehouse: Warehouse,
    feed: DataFrame,
    *,
    on_error: OnError = OnError.FAIL,
    token: Token | None = None,
    truncate: bool = False,
    date_formats: Sequence[str] = (),
    keep_unmatched: bool = False,
) -> LoadReport:
    """Append a price feed to the price fact table, looking up date keys in the date dimension.

    Rows with no matching date are dropped with a warning and never fail the load. With
    ``keep_unmatched``, they are saved to ``unmatched_prices`` for ``recovery.backfill_calendar``.
    """
    if warehouse.table(PRICES).has_applied(token):
        return LoadReport(PRICES.name)
    validated_df = feeds.validate_prices(
        feed, warehouse.read(DATES), truncate=truncate, date_formats=date_formats
    )
    with Batch(warehouse, PRICES, validated_df) as batch:
        warn_of_unmatched(batch)
        if keep_unmatched and batch.counts[UNMATCHED]:
            batch.fail_if_strict(on_error)
            _quarantine_unmatched(batch, token)
        return batch.append(on_error, token)


def load_price_deliveries(
    warehouse: Warehouse,
    feed: DataFrame,
    delivery_col: str = "batch_ref",
    token: Token | None = None,
) -> DataFrame:
    """Load multiple deliveries in one pass. An invalid row fails only the delivery it belongs to.

    Returns one row per value of ``delivery_col``, with its row counts and status.
    """
    with Batch(
        warehouse,
        PRICES,
        feeds.validate_prices(feed, warehouse.read(DATES), carry=[delivery_col]),
    ) as batch:
        has_invalid_rows = F.count_if(has_verdict(INVALID)) > 0
        status_df = materialize(
            batch.rows.groupBy(delivery_col).agg(
                F.count("*").alias("rows_read"),
                F.count_if(has_verdict(UNMATCHED)).alias("rows_unmatched"),
                F.count_if(has_verdict(INVALID)).alias("rows_rejected"),
                F.when(has_invalid_rows, "failed").otherwise("loaded").alias("status"),
                F.when(has_invalid_rows, 0)
                .otherwise(F.count_if(has_verdict(ACCEPTED)))
                .alias("rows_stored"),
            )
        )
        if batch.counts[INVALID]:
            batch.set_aside(
                status_df.filter(F.col("status") == "failed").select(delivery_col),
                "failed_delivery",
                WITHHELD,
            )
        batch.append(OnError.QUARANTINE, token)
    return status_df


def load_consumption(
    warehouse: Warehouse,
    readings: DataFrame,
    *,
    on_error: OnError = OnError.FAIL,
    token: Token | None = None,
    rereadable: bool = False,
) -> LoadReport:
    """Append meter readings, keeping their collector-assigned ids.

    Collectors may redeliver readings, so exact duplicates are removed, both within the batch and against stored
    rows. Readings with the same id but different values are rejected. Suspect rows are identified from the key
    columns alone; only those are compared by id and staged, and the rest are written directly to the fact table.

    The input is read, cast and materialized once. Set ``rereadable`` to skip materialization when scanning the
    input is cheap and deterministic, as with a Parquet table.
    """
    if warehouse.table(CONSUMPTION).has_applied(token):
        return LoadReport(CONSUMPTION.name)
    key = CONSUMPTION.primary_key
    input_df = apply_defaults(readings.drop("received_at"), CONSUMPTION)
    with Scratch(warehouse.spark) as scratch:
        rows, id_range = conform(input_df, CONSUMPTION), None
        if not rereadable:
            rows, id_metrics = observe_metrics(
                rows, least=F.min(key), greatest=F.max(key)
            )
            rows, id_range = scratch.materialize(rows), (
                id_metrics.get["least"],
                id_metrics.get["greatest"],
            )
        valid_df, suspect_df, stored_matches_df = _split_readings(
            warehouse, rows, id_range, scratch
        )
        deduped_df, metrics = observe_metrics(
            _deduplicate_by_primary_key(suspect_df, stored_matches_df, CONSUMPTION),
            rows_read=F.sum("delivered"),
        )
        pending_df = deduped_df.filter(
            (F.col("delivered") > 0) & (F.col("disputed") | ~F.col("stored"))
        )
        with Batch(
            warehouse,
            CONSUMPTION,
            _validate_readings(pending_df.select(*input_df.columns, "disputed")),
        ) as batch:
            if batch.counts[DUPLICATE]:
                conflict_keys_df = batch.rows.filter(has_verdict(DUPLICATE)).select(
                    F.col(key).alias("_key")
                )
                conflicts_df = suspect_df.join(
                    conflict_keys_df,
                    _cast_to_table_types(input_df, CONSUMPTION)[key] == F.col("_key"),
                    "semi",
                )
                batch.substitute(
                    DUPLICATE,
                    _validate_readings(
                        conflicts_df.distinct().withColumn("disputed", F.lit(True))
                    ),
                )
            batch.check_keys(stored=None)
            report = batch.append(on_error, token, valid_df)
    duplicate_count = (metrics.get["rows_read"] or 0) - batch.counts.total()
    report = replace(
        report,
        rows_read=report.rows_read + duplicate_count,
        rows_copies=duplicate_count,
    )
    log.info("%s", report)
    return report


def _split_readings(
    warehouse: Warehouse, rows: DataFrame, id_range: tuple | None, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return valid new readings (conformed), suspect readings (raw), and stored rows that may share their ids.

    Every reading with a duplicate id is a suspect, and any stored row with that id is in the third result.
    ``id_range`` is the minimum and maximum id in ``rows``, if already known.
    """
    fact = warehouse.table(CONSUMPTION)
    key = CONSUMPTION.primary_key
    stored_df = fact.read()
    if fact.sections():
        # Ids increase over time, so a range filter lets the scan skip almost all of the fact table.
        stored_df = stored_df.filter(
            F.col(key).between(*(id_range or rows.agg(F.min(key), F.max(key)).first()))
        )

    existing_id = F.when(F.col("stored_rows") > 0, F.col(key))
    duplicate_keys_df, id_metrics = observe_metrics(
        find_duplicate_keys(rows, [key], stored_df),
        least=F.min(existing_id),
        greatest=F.max(existing_id),
    )
    suspect_keys = {key: duplicate_keys_df}
    flag_cols = {key: f"_suspect_{key}"}
    for fk in CONSUMPTION.foreign_keys:
        parent_df = warehouse.read(fk.parent).select(
            F.col(fk.parent.primary_key).alias(fk.column)
        )
        flag_cols[fk.column] = f"_suspect_{fk.column}"
        # Check small dimensions inline with a broadcast join. Only large ones justify a separate scan.
        if fits_broadcast(parent_df):
            rows = flag_missing_parent(rows, parent_df, fk.column, flag_cols[fk.column])
        else:
            suspect_keys[fk.column] = find_orphan_keys(rows, parent_df, [fk.column])
    filter_tasks = [
        partial(_materialize_key_filter, values, column, scratch)
        for column, values in suspect_keys.items()
    ]
    key_filters = dict(
        zip(suspect_keys, run_concurrently(warehouse.spark, filter_tasks), strict=True)
    )
    for column, key_filter in key_filters.items():
        flag_col = flag_cols[column]
        rows = (
            rows.withColumn(flag_col, F.lit(False))
            if key_filter is None
            else sift(rows, column, key_filter, flag_col)
        )

    stored_matches_df = stored_df.limit(0)
    if key_filters[key] is not None and id_metrics.get["least"] is not None:
        in_range_df = stored_df.filter(
            F.col(key).between(id_metrics.get["least"], id_metrics.get["greatest"])
        )
        stored_matches_df = (
            sift(in_range_df, key, key_filters[key], "_rival")
            .filter("_rival")
            .drop("_rival")
        )

    # Unlike a chain of ORs, greatest() is not split and pushed down below the casts, which would re-evaluate them.
    is_suspect = F.greatest(~is_valid(), *flag_cols.values())
    return (
        rows.filter(~is_suspect).select(*CONSUMPTION.columns),
        rows.filter(is_suspect).select(f"{SOURCE_ROW_COL}.*"),
        stored_matches_df,
    )


def _materialize_key_filter(
    values: DataFrame, column: str, scratch: Scratch
) -> DataFrame | None:
    """Build and materialize a membership filter for a column's values. Return None if there are no values."""
    filter_df, metrics = observe_metrics(sieve_of(values, column), words=F.count("*"))
    materialized_df = scratch.materialize(filter_df)
    return materialized_df if metrics.get["words"] else None


def _quarantine_unmatched(batch: Batch, token: Token | None) -> None:
    unmatched_table = batch.warehouse.table(UNMATCHED_PRICES).create()
    source_cols = F.inline(
        F.array(F.from_json(SOURCE_ROW_COL, build_string_schema(PRICE_COLUMN_MAPPING)))
    )
    version = F.lit(unmatched_table.current().number + 1).alias("kept_in")
    unmatched_table.append(
        batch.rows.filter(has_verdict(UNMATCHED)).select(source_cols, version), token
    )


def _cast_to_table_types(rows: DataFrame, table: Table) -> dict[str, Column]:
    return {
        field.name: convert(F.col(field.name), field.dataType, table.field(field.name))
        for field in rows.schema
    }


def _deduplicate_by_primary_key(
    incoming_df: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Return one row per primary key, with its ``delivered`` count and ``stored`` and ``disputed`` (conflict) flags.

    Rows are compared by a hash of their values cast to the table's types. Rows with a null key are grouped by that hash.
    """

    def select_key_and_hash(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
        typed_cols = _cast_to_table_types(rows, table)
        row_hash = F.xxhash64(
            *typed_cols.values(), *(F.col(name).isNull() for name in typed_cols)
        )
        return rows.select(
            typed_cols[table.primary_key].alias("_key"),
            row_hash.alias("_content"),
            *extra_cols,
        )

    combined_df = union_all(
        [
            select_key_and_hash(incoming_df, "*", F.lit(True).alias("_new")),
            select_key_and_hash(stored),
        ]
    )
    return combined_df.groupBy(
        "_key", F.when(F.col("_key").isNull(), F.col("_content"))
    ).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in incoming_df.columns),
        F.count("_new").alias("delivered"),
        (F.count("*") > F.count("_new")).alias("stored"),
        (F.min("_content") != F.max("_content")).alias("disputed"),
    )


def _validate_readings(readings: DataFrame) -> DataFrame:
    has_conflict = F.col("disputed")
    conformed_df = conform(
        readings.withColumn(SOURCE_ROW_COL, F.struct(*CONSUMPTION.columns)),
        CONSUMPTION,
        carry=["disputed"],
    )
    validated_df = with_verdict(
        flag_violations(
            conformed_df, [Rule(CONSUMPTION.primary_key, "duplicate_key", has_conflict)]
        )
    )
    return validated_df.withColumn(
        VERDICT_COL, F.when(has_conflict, DUPLICATE).otherwise(F.col(VERDICT_COL))
    ).drop("disputed")


def warn_of_unmatched(batch: Batch) -> None:
    """Log a warning with the number of price rows not matched in the date dimension and the batch's date range."""
    if unmatched_count := batch.counts[UNMATCHED]:
        min_date, max_date = batch.rows.agg(
            F.min("date").cast("string"), F.max("date").cast("string")
        ).first()
        log.warning(
            "%d price rows have no day in %s; the input runs from %s to %s",
            unmatched_count,
            DATES.name,
            min_date,
            max_date,
        )
