"""Set up, load, validate and query an electricity and datacenter warehouse."""

import argparse
import inspect
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.analytics import queries as analytics_queries
from wattmart.analytics.states import MONEY_UNIT
from wattmart.errors import WarehouseError
from wattmart.models import queries as model_queries
from wattmart.operators import queries as operator_queries
from wattmart.plans import (
    api_prices,
    bootstrap,
    cleaning,
    dashboard,
    derived,
    feeds,
    loads,
    merges,
    retention,
)
from wattmart.plans import queries as plan_queries
from wattmart.plans.batch import OnError
from wattmart.plans.facility_merge import merge_duplicate_facilities
from wattmart.plans.monthly_summary import refresh_monthly_summary
from wattmart.plans.publishing import describe_published, publish_tables
from wattmart.plans.recovery import backfill_calendar, replay_readings
from wattmart.quality import queries as quality_queries
from wattmart.quality.profile import write_quality_report
from wattmart.quality.summaries import verify_load
from wattmart.schema.tables import CONSUMPTION, FACILITIES, PRICES, TABLES
from wattmart.session import build_session
from wattmart.sources import queries as source_queries
from wattmart.sources.csv import read_csv
from wattmart.sources.files import Location
from wattmart.sources.jdbc import Database
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse
from wattmart.streaming import alerts, landing, rollups, sessions
from wattmart.streaming.runner import read_price_file_stream, read_meter_stream

log = logging.getLogger("wattmart")


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    operator_queries,
    source_queries,
    plan_queries,
    quality_queries,
    analytics_queries,
    model_queries,
)

# Read database credentials from the environment so they never appear in a process list.
CREDENTIAL_ENV_VARS = {"user": "WATTMART_DB_USER", "password": "WATTMART_DB_PASSWORD"}

_READING_STREAMS = {
    "readings": landing.land_readings,
    "latest": rollups.track_latest_readings,
    "arrivals": rollups.monitor_arrivals,
    "sessions": sessions.track_sessions,
}
_FACILITY_STREAMS = {
    "state-energy": rollups.track_state_energy,
    "alerts": alerts.alert_over_capacity,
}

_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--database": {"help": "also keep the tables in this database of Spark's catalog"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--output": {
        "required": True,
        "help": "file or folder to write; it must not exist",
    },
    "--on-error": {"type": OnError, "choices": list(OnError), "default": OnError.FAIL},
    "--load-id": {
        "help": "names the load, so that running it again finishes it and doubles nothing"
    },
    "--facility-file": {"default": loads.INPUT_FILES[FACILITIES.name]},
    "--price-file": {"default": loads.INPUT_FILES[PRICES.name]},
    "--date-format": {
        "action": "append",
        "default": [],
        "help": "also read dates like this, such as M/d/yyyy",
    },
    "--truncate": {
        "action": "store_true",
        "help": "ignore the time of day of a price, and do not drop its row",
    },
    "--keep-unmatched": {
        "action": "store_true",
        "help": "keep the prices without a calendar day for 'backfill'",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter, as text or JSON",
    },
    "--focus-state": {"default": dashboard.FOCUS_STATE},
    "--money-unit": {
        "default": MONEY_UNIT,
        "help": "how the health metrics spell millions of dollars",
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--replace": {"action": "store_true", "help": "delete the rows published earlier"},
    "--tables": {
        "nargs": "+",
        "choices": list(TABLES),
        "default": list(TABLES),
        "metavar": "TABLE",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder in which the stream saves its progress",
    },
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "--save": {
        "help": "write the result to this new Parquet folder and do not show it"
    },
    "increment_id": {"help": "names the readings, so that they are merged once"},
    "table": {"choices": list(TABLES), "metavar": "table"},
    "condition": {"help": "in SQL, such as 'year = 2020'"},
    "files": {"nargs": "+"},
    "statement": {},
    "job": {"choices": ["prices", *_READING_STREAMS, *_FACILITY_STREAMS]},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_WAREHOUSE_ARGS = ("--warehouse", "--database")
_LOAD_ARGS = (*_WAREHOUSE_ARGS, "--input", "--on-error")
_DATE_ARGS = ("--date-format", "--truncate")

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[Command, Sequence[str | tuple[str, ...]]] = {}


def _register_command(
    *arguments: str | tuple[str, ...]
) -> Callable[[Command], Command]:
    """Register a subcommand and its arguments. A tuple defines a required, mutually exclusive group."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


@_register_command(*_LOAD_ARGS)
def setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop and recreate all tables, then populate the calendar and load each <table>.csv in the input folder."""
    inputs = bootstrap.read_supplemental_files(spark, args.input)
    return bootstrap.set_up_warehouse(
        _open_warehouse(spark, args), inputs, args.on_error
    )


@_register_command(
    *_LOAD_ARGS,
    "--load-id",
    "--facility-file",
    "--price-file",
    "--keep-unmatched",
    *_DATE_ARGS,
)
def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the facility and price files in the input folder, then verify the warehouse."""
    return loads.load_folder(
        _open_warehouse(spark, args),
        args.input,
        files={FACILITIES.name: args.facility_file, PRICES.name: args.price_file},
        on_error=args.on_error,
        load_id=args.load_id,
        keep_unmatched=args.keep_unmatched,
        **_date_options(args),
    ).verification


@_register_command(*_LOAD_ARGS, "--load-id")
def load_readings(spark: SparkSession, args: Namespace) -> None:
    """Append Parquet files of meter readings to the consumption fact table."""
    warehouse = _open_warehouse(spark, args)
    readings = spark.read.parquet(args.input)
    loads.load_consumption(warehouse, readings, rereadable=True, **_load_options(args))


@_register_command(*_WAREHOUSE_ARGS, "--input", "increment_id")
def summarize_readings(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet files of newly arrived readings into the monthly summary."""
    refresh_monthly_summary(
        _open_warehouse(spark, args), spark.read.parquet(args.input), args.increment_id
    )


@_register_command(*_LOAD_ARGS, "--load-id", "--date-format")
def upsert_facilities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a facility file into the facility dimension."""
    feed = feeds.read_facility_file(spark, args.input)
    options = _load_options(args) | {"date_formats": args.date_format}
    return (
        merges.upsert_facilities(_open_warehouse(spark, args), feed, **options)
        .groupBy("action")
        .count()
    )


@_register_command(*_LOAD_ARGS, "--load-id", *_DATE_ARGS)
def restate_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the stored prices for the regions, days and sectors in a price file."""
    feed = feeds.read_price_file(spark, args.input)
    options = _load_options(args) | _date_options(args)
    return (
        merges.restate_prices(_open_warehouse(spark, args), feed, **options)
        .groupBy("origin")
        .count()
    )


@_register_command(*_WAREHOUSE_ARGS)
def remove_reloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate price rows that were loaded more than once."""
    return merges.deduplicate_reloaded_rows(_open_warehouse(spark, args)).agg(
        F.sum("copies_removed").alias("rows_removed")
    )


@_register_command(*_WAREHOUSE_ARGS)
def merge_facilities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate facilities and reassign their readings to the surviving row."""
    return merge_duplicate_facilities(_open_warehouse(spark, args)).filter(
        F.col("entity_rows") > 1
    )


@_register_command(*_WAREHOUSE_ARGS, *_DATE_ARGS)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extend the calendar to cover the years of the retained unmatched prices, then load those prices."""
    return backfill_calendar(_open_warehouse(spark, args), **_date_options(args)).sort(
        "year"
    )


@_register_command(*_WAREHOUSE_ARGS)
def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Revalidate quarantined readings and load those that now pass."""
    return (
        replay_readings(_open_warehouse(spark, args))
        .groupBy("outcome", "faulty_columns")
        .count()
    )


@_register_command(*_WAREHOUSE_ARGS, "--on-error")
def derive_columns(spark: SparkSession, args: Namespace) -> None:
    """Recompute the derived columns of the supplemental tables."""
    warehouse = _open_warehouse(spark, args)
    derived.refresh_subsidy_columns(warehouse, args.on_error)
    derived.refresh_price_increases(warehouse, on_error=args.on_error)


@_register_command("table", "condition", *_WAREHOUSE_ARGS)
def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the rows that match a condition, cascading to the fact rows that reference them."""
    retention.delete_with_cascade(
        _open_warehouse(spark, args), TABLES[args.table], F.expr(args.condition)
    )


@_register_command(*_WAREHOUSE_ARGS)
def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarize the stored tables."""
    return verify_load(_open_warehouse(spark, args).read_all())


@_register_command(*_WAREHOUSE_ARGS)
def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the tables with their sizes."""
    return _open_warehouse(spark, args).describe()


@_register_command(*_WAREHOUSE_ARGS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files and print the folders that no table references any more."""
    warehouse = _open_warehouse(spark, args)
    for name in TABLES:
        warehouse.table(name).compact()
    for name in warehouse.table_names():
        for folder in warehouse.table(name).unreferenced_folders():
            print(folder)
    for folder in dashboard.list_past_extracts(warehouse):
        print(folder)


@_register_command(*_WAREHOUSE_ARGS, "statement", "--save")
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over the tables."""
    warehouse = _open_warehouse(spark, args)
    for name in warehouse.table_names():
        warehouse.read(name).createOrReplaceTempView(name)
    return spark.sql(args.statement)


@_register_command(*_WAREHOUSE_ARGS, "--focus-state", "--money-unit")
def refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the daily extract and the chart data for every dashboard page."""
    warehouse = _open_warehouse(spark, args)
    dashboard.export_daily_extract(
        warehouse, *map(warehouse.read, (CONSUMPTION, FACILITIES, PRICES))
    )
    chart_data = dashboard.refresh_pages(warehouse, args.focus_state, args.money_unit)
    return chart_data.groupBy("page", "chart").count().sort("page", "chart")


@_register_command(*_WAREHOUSE_ARGS, "--url", "--replace", "--tables")
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert missing rows into a relational database, creating its tables with their declared constraints."""
    database = _open_database(spark, args)
    publish_tables(_open_warehouse(spark, args), database, args.tables, args.replace)
    return describe_published(database)


@_register_command(*_WAREHOUSE_ARGS, "--url", "--tables")
def adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import tables from a relational database with the same schema, preserving their keys."""
    warehouse = _open_warehouse(spark, args)
    database = _open_database(spark, args)
    bootstrap.create_tables(warehouse)
    bootstrap.import_tables(
        warehouse, {name: database.read(TABLES[name]) for name in args.tables}
    )
    return verify_load(warehouse.read_all())


@_register_command(
    "job", *_WAREHOUSE_ARGS, "--input", "--checkpoint", "--every", *_DATE_ARGS
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a folder of price files or meter reading files."""
    if args.job == "prices":
        start_query = partial(landing.ingest_prices, **_date_options(args))
        inputs = [read_price_file_stream(spark, args.input)]
    else:
        start_query = (_READING_STREAMS | _FACILITY_STREAMS)[args.job]
        inputs = [read_meter_stream(spark, args.input)]
    warehouse = _open_warehouse(spark, args)
    if args.job in _FACILITY_STREAMS:
        inputs.append(warehouse.read(FACILITIES))
    start_query(warehouse, *inputs, args.checkpoint, args.every).awaitTermination()


@_register_command("files", "--output")
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a data quality report for CSV files."""
    return write_quality_report(
        {path: read_csv(spark, path) for path in args.files}, args.output
    )


@_register_command("--input", "--output")
def clean_facilities(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw facility list and write it to a folder that 'load' accepts."""
    folder = Location(spark, args.output)
    cleaned = cleaning.clean_facility_list(feeds.read_facility_file(spark, args.input))
    file_names = (
        loads.INPUT_FILES[FACILITIES.name],
        "set_aside.csv",
        "changed_cells.csv",
    )
    cleaned.write(*(str(folder / name) for name in file_names))


@_register_command("--input", "--output")
def extract_prices(spark: SparkSession, args: Namespace) -> None:
    """Convert Parquet files of saved retail price API responses into a folder that 'load' accepts."""
    path = Location(spark, args.output) / loads.INPUT_FILES[PRICES.name]
    api_prices.write_price_file(spark.read.parquet(args.input), str(path))


@_register_command("name", ("--input", "--warehouse"), "--set", "--save")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an audit, analysis, model or trial job on a warehouse or a folder of <table>.parquet extracts."""
    parameters = {
        name: _parse_json_or_text(value)
        for name, _, value in (setting.partition("=") for setting in args.set)
    }
    return QUERIES[args.name](
        spark, args.input or Warehouse(spark, args.warehouse), **parameters
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except WarehouseError as error:
        log.error("%s", error)
        return 1
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if the job is not started by spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            if isinstance(argument, str):
                subparser.add_argument(argument, **_ARGUMENTS[argument])
            else:
                group = subparser.add_mutually_exclusive_group(required=True)
                for option in argument:
                    group.add_argument(option, help=_ARGUMENTS[option]["help"])
    return parser


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _load_options(args: Namespace) -> dict:
    return {
        "on_error": args.on_error,
        "token": Token(args.load_id) if args.load_id else None,
    }


def _date_options(args: Namespace) -> dict:
    return {"date_formats": args.date_format, "truncate": args.truncate}


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(spark, args.url, credentials)
    log.info("connected to %s", database.check())
    return database
