"""Compute the supplemental tables' derived columns from stored values, so they need no manual entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.analytics.outlook import base_year_increase
from wattmart.analytics.subsidies import facility_presence, period_growth
from wattmart.operators.conform import coerce_types, preserve_source_row
from wattmart.plans.batch import Batch, OnError, with_verdict
from wattmart.schema.spec import Table
from wattmart.schema.tables import FACILITIES, PRICE_PROJECTIONS, STATE_SUBSIDIES
from wattmart.sources.warehouse import Warehouse


def refresh_subsidy_columns(
    warehouse: Warehouse, on_error: OnError = OnError.FAIL
) -> DataFrame:
    """Recompute and store each state's subsidy growth from 2020 to 2024, and whether it has a facility."""
    flagged_df = facility_presence(
        warehouse.read(STATE_SUBSIDIES), warehouse.read(FACILITIES)
    )
    growth_df = period_growth(
        flagged_df, "subsidy_2020_millions", "subsidy_2024_millions"
    )
    return _store(
        warehouse,
        STATE_SUBSIDIES,
        growth_df,
        "pct_change",
        "pct_change_2020_2024",
        on_error,
    )


def refresh_price_increases(
    warehouse: Warehouse, base_year: int = 2024, on_error: OnError = OnError.FAIL
) -> DataFrame:
    """Recompute and store each projected national price's percentage increase over the base year."""
    increases_df = base_year_increase(
        warehouse.read(PRICE_PROJECTIONS), base_year=base_year
    )
    return _store(
        warehouse,
        PRICE_PROJECTIONS,
        increases_df,
        "increase_pct",
        "national_projected_increase_pct",
        on_error,
    )


def _store(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    source_col: str,
    target_col: str,
    on_error: OnError,
) -> DataFrame:
    """Overwrite the table with ``df``, writing ``source_col`` to ``target_col``.

    A value that overflows the target column fails the job. In quarantine mode, the row is kept with a
    null in that column and the value is recorded in the quarantine table.
    """
    updated_df = preserve_source_row(
        df.withColumn(target_col, F.col(source_col)).drop(source_col)
    )
    typed_df = coerce_types(
        updated_df, table.as_input(table.name, {target_col: target_col})
    )
    with Batch(warehouse, table, with_verdict(typed_df)) as batch:
        batch.settle_refused(on_error)
        batch.target.replace(batch.rows.select(*table.columns), base=batch.base)
    return warehouse.read(table)
