"""Build the two dashboard tables: a denormalized daily extract and the chart data for all pages."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from wattmart.analytics import consumption, outlook, prices, states, subsidies
from wattmart.analytics.facilities import capacity_buildout
from wattmart.functions.calendar import (
    date_key,
    date_from_key,
    is_weekend,
    month_start_from_key,
    in_calendar_range,
)
from wattmart.functions.measures import mean, total_mwh
from wattmart.operators.joins import lookup_join, materialize_for_size_stats
from wattmart.operators.rows import union_all
from wattmart.schema import tables as star
from wattmart.schema.spec import Field, Table, text
from wattmart.scratch import materialize
from wattmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FOCUS_STATE = "VA"

_CENTS_UNIT = "cents_per_kwh"
_MILLIONS_UNIT = states.MONEY_UNIT
_FACILITY_COLUMNS = ("name", "company", "location_state", "is_ai_focused")

# Warehouse subdirectories: one for the current extract, one for staged and archived extracts.
EXTRACT_FOLDER = "dashboard_extract"
PAST_EXTRACTS_FOLDER = "_past_extracts"

PAGE_FIGURES = Table(
    "dashboard_figures",
    (
        *map(text, ("page", "chart", "series")),
        Field("period_start", DateType()),
        *map(text, ("measure", "unit")),
        Field("value", DoubleType()),
    ),
    description="Every plotted figure of the dashboard, by page, chart, series and period",
    sorted_by=("page", "chart", "series", "period_start"),
)


def build_daily_extract(
    readings_df: DataFrame, facilities_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Build one denormalized row per facility and day. Prices are averaged by state and month before the join."""
    daily_df = (
        readings_df.filter(in_calendar_range())
        .groupBy("datacenter_id", "date_id")
        .agg(
            total_mwh(consumption.ENERGY_COL).alias("energy_mwh"),
            total_mwh(consumption.RENEWABLE_ENERGY_COL).alias("renewable_mwh"),
            mean("pue_ratio").alias("mean_pue"),
        )
    )
    monthly_prices_df = (
        prices.filter_valid_prices(prices_df)
        .groupBy(
            F.col("region").alias("location_state"),
            month_start_from_key().alias("month"),
        )
        .agg(mean(prices.PRICE_CENTS_COL).alias("state_price_cents"))
    )
    enriched_df = consumption.join_facility_attributes(
        daily_df, facilities_df, *_FACILITY_COLUMNS
    ).withColumns(
        {
            "full_date": date_from_key(),
            "year": F.year(date_from_key()),
            "is_weekend": is_weekend(date_from_key()),
            "month": month_start_from_key(),
        }
    )
    join_keys = ["location_state", "month"]
    extract_df = lookup_join(
        enriched_df,
        materialize_for_size_stats(monthly_prices_df),
        join_keys,
        "left",
        spread_by=["datacenter_id"],
    )
    measures = ("energy_mwh", "renewable_mwh", "mean_pue", "state_price_cents")
    return extract_df.select(
        "datacenter_id",
        "full_date",
        "year",
        "is_weekend",
        *_FACILITY_COLUMNS,
        *measures,
    )


def export_daily_extract(
    warehouse: Warehouse,
    readings_df: DataFrame,
    facilities_df: DataFrame,
    prices_df: DataFrame,
) -> DataFrame:
    """Replace and return the extract, stored as plain Parquet partitioned by year so that any tool can read it.

    The new extract is written to a staging directory and then swapped in. The previous one is archived
    rather than deleted, since this run did not write it; see ``list_past_extracts``.
    """
    target_dir = warehouse.location / EXTRACT_FOLDER
    archive_dir = warehouse.location / PAST_EXTRACTS_FOLDER
    extract_df = build_daily_extract(readings_df, facilities_df, prices_df)
    staging_dir = archive_dir / uuid.uuid4().hex
    sorted_df = extract_df.hint("rebalance", "year").sortWithinPartitions(
        "year", "location_state", "datacenter_id"
    )
    sorted_df.write.partitionBy("year").parquet(str(staging_dir))
    if target_dir.exists():
        target_dir.move_to(archive_dir / uuid.uuid4().hex)
    staging_dir.move_to(target_dir)
    return (
        warehouse.spark.read.schema(extract_df.schema)
        .parquet(target_dir.pattern)
        .select(*extract_df.columns)
    )


def list_past_extracts(warehouse: Warehouse) -> list[str]:
    """List the directories of archived or incomplete extracts, which an operator can delete when no job is running."""
    return sorted(map(str, (warehouse.location / PAST_EXTRACTS_FOLDER).matching("*")))


def refresh_pages(
    warehouse: Warehouse,
    focus_state: str = FOCUS_STATE,
    money_unit: str = _MILLIONS_UNIT,
) -> DataFrame:
    """Recompute the five pages from the eleven tables, commit the chart data atomically and return it.

    All table snapshots are resolved before any is scanned, so the pages are consistent with each other.
    Health metrics whose unit is ``money_unit`` are allocated across states.
    """
    tables = warehouse.read_all()
    tables[star.CONSUMPTION.name] = materialize(
        _aggregate_readings_by_quarter(tables[star.CONSUMPTION.name])
    )
    charts_by_page = {
        "prices": _price_charts(tables),
        "consumption": _consumption_charts(tables),
        "subsidies": _subsidy_charts(tables),
        "focus_state": _focus_state_charts(tables, focus_state),
        "public_health": _health_charts(tables, money_unit),
    }
    chart_dfs = [
        chart_df.withColumn("page", F.lit(page))
        for page in charts_by_page
        for chart_df in charts_by_page[page]
    ]
    figures_table = warehouse.table(PAGE_FIGURES).create()
    figures_table.replace(union_all(chart_dfs).hint("rebalance"))
    return figures_table.read()


def _aggregate_readings_by_quarter(readings_df: DataFrame) -> DataFrame:
    """Pre-aggregate the consumption fact by facility and quarter, so that four charts share a single scan.

    The charts only need energy totals. Readings that some charts filter out are grouped separately.
    """
    energy = F.col(consumption.ENERGY_COL)
    renewable = F.col(consumption.RENEWABLE_ENERGY_COL)
    quarter_key = date_key(F.trunc(date_from_key(), "quarter")).alias("date_id")
    return (
        readings_df.filter(in_calendar_range())
        .groupBy(
            "datacenter_id",
            quarter_key,
            (energy > 0).alias("drew_power"),
            renewable.isNull().alias("unsplit"),
        )
        .agg(
            total_mwh(energy).alias(consumption.ENERGY_COL),
            total_mwh(renewable).alias(consumption.RENEWABLE_ENERGY_COL),
        )
        .withColumn("pue_ratio", F.lit(None).cast("double"))
    )


def _price_charts(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    prices_df = tables[star.PRICES.name]
    months_df = (
        tables[star.DATES.name]
        .groupBy("year", "month")
        .agg(F.min("full_date").alias("period_start"))
    )
    trend_df = (
        prices.price_trend(prices_df)
        .filter(F.col("level") != "region_sector")
        .join(months_df, ["year", "month"])
    )
    sector_units = {f"{sector}_cents": _CENTS_UNIT for sector in prices.MAIN_SECTORS}
    projections_df = outlook.base_year_increase(tables[star.PRICE_PROJECTIONS.name])
    return [
        _to_chart_rows(
            "monthly_price",
            trend_df.fillna("national", "region"),
            "region",
            weighted_price_cents=_CENTS_UNIT,
        ),
        _to_chart_rows(
            "price_by_sector",
            prices.sector_price_matrix(prices_df),
            "region",
            **sector_units,
        ),
        _to_chart_rows(
            "price_outlook",
            projections_df,
            "data_type",
            national_avg_price_cents=_CENTS_UNIT,
            increase_pct="percent",
        ),
    ]


def _consumption_charts(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    readings_df = tables[star.CONSUMPTION.name]
    facilities_df = tables[star.FACILITIES.name]
    quarterly_df = consumption.consumption_trend(readings_df, facilities_df).filter(
        F.col("group_kind") == "state"
    )
    quarterly_df = quarterly_df.withColumn(
        "period_start", F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1))
    )
    capacity_df = capacity_buildout(facilities_df)
    operators_df = states.grid_operator_summary(
        tables[star.REGIONS.name], facilities_df, readings_df
    )
    projection_units = {
        "us_dc_consumption_twh": "twh",
        "us_dc_pct_of_total": "percent",
        "global_dc_consumption_twh": "twh",
    }
    return [
        _to_chart_rows(
            "quarterly_energy",
            quarterly_df,
            "group_name",
            energy_mwh="mwh",
            renewable_share="ratio",
        ),
        _to_chart_rows(
            "open_capacity",
            capacity_df,
            "location_state",
            cumulative_mw="mw",
            cumulative_ai_mw="mw",
        ),
        _to_chart_rows(
            "grid_operators",
            operators_df,
            "grid_operator",
            capacity_mw="mw",
            energy_mwh="mwh",
        ),
        _to_chart_rows(
            "consumption_outlook",
            tables[star.CONSUMPTION_PROJECTIONS.name],
            "data_type",
            **projection_units,
        ),
    ]


def _subsidy_charts(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    subsidies_df = tables[star.STATE_SUBSIDIES.name]
    growth_df = subsidies.period_growth(
        subsidies_df, "subsidy_2020_millions", "subsidy_2024_millions"
    )
    timeline_df = subsidies.interpolate_timeline(tables[star.SUBSIDY_TIMELINE.name])
    return [
        _to_chart_rows(
            "subsidy_by_state",
            growth_df,
            "state",
            annual_subsidy_millions=_MILLIONS_UNIT,
            pct_change="percent",
        ),
        _to_chart_rows(
            "net_return",
            subsidies.net_subsidy_return(subsidies_df),
            "state",
            net_millions=_MILLIONS_UNIT,
        ),
        _to_chart_rows(
            "subsidy_timeline", timeline_df, "state", subsidy_millions=_MILLIONS_UNIT
        ),
    ]


def _focus_state_charts(tables: Mapping[str, DataFrame], state: str) -> list[DataFrame]:
    grid_share_df = states.datacenter_grid_share(
        tables[star.CONSUMPTION.name],
        tables[star.FACILITIES.name].filter(F.col("location_state") == state),
        tables[star.PRICES.name].filter(F.col("region") == state),
    )
    projections_df = tables[star.PRICE_PROJECTIONS.name]
    return [
        _to_chart_rows(
            "headline_metrics",
            tables[star.FOCUS_STATE_METRICS.name],
            "metric",
            value=F.col("unit"),
        ),
        _to_chart_rows(
            "grid_share",
            grid_share_df,
            "state",
            datacenter_mwh="mwh",
            share_pct="percent",
        ),
        _to_chart_rows(
            "price_outlook",
            projections_df,
            "data_type",
            virginia_projected_increase_pct="percent",
        ),
    ]


def _health_charts(tables: Mapping[str, DataFrame], money_unit: str) -> list[DataFrame]:
    metrics_df = tables[star.HEALTH_IMPACT.name]
    unit_col = F.col("unit")
    readings_df = tables[star.CONSUMPTION.name]
    facilities_df = tables[star.FACILITIES.name]
    units = {
        unit for (unit,) in metrics_df.select(unit_col).dropna().distinct().collect()
    }
    if units and money_unit not in units:
        log.warning(
            "no health metric is in %s, so no cost is shared; the units are %s",
            money_unit,
            sorted(units),
        )
    state_costs_df = states.health_cost_by_state(
        metrics_df, readings_df, facilities_df, money_unit
    )
    state_costs_df = state_costs_df.withColumn(
        "share", F.concat_ws("/", "metric", "state")
    )
    return [
        _to_chart_rows(
            "national_burden",
            metrics_df,
            "metric",
            value_2023=unit_col,
            value_2030_projected=unit_col,
        ),
        _to_chart_rows(
            "cost_by_state",
            state_costs_df,
            "share",
            millions_2023=_MILLIONS_UNIT,
            millions_2030=_MILLIONS_UNIT,
        ),
    ]


def _to_chart_rows(
    chart_name: str, rows: DataFrame, series_col: str, **measure_units: Column | str
) -> DataFrame:
    """Unpivot measures to long format, dropping null values. ``measure_units`` maps each measure column to its unit."""
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(unit).alias("unit"),
            F.col(name).cast("double").alias("value"),
        )
        for name, unit in measure_units.items()
    ]
    id_cols = [
        F.lit(chart_name).alias("chart"),
        F.col(series_col).alias("series"),
        _period_start(rows).alias("period_start"),
    ]
    return rows.select(*id_cols, F.inline(F.array(*measure_structs))).dropna(
        subset=["value"]
    )


def _period_start(rows: DataFrame) -> Column:
    """Return ``period_start`` if present, else the first day of ``year``, else null for charts with no time axis."""
    if "period_start" in rows.columns:
        return F.col("period_start")
    if "year" in rows.columns:
        return F.when(
            F.col("year").between(1, 9999), F.make_date("year", F.lit(1), F.lit(1))
        )
    return F.lit(None).cast("date")
