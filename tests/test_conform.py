from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import frame, physical_plan, rows
from wattmart.errors import SchemaMismatchError
from wattmart.operators import conform, dates, integrity
from wattmart.operators.integrity import BROKEN_RULES_COL
from wattmart.schema import tables


def broken_rules(spark, table, column: str, values: list) -> list[str]:
    """Return the comma-separated rules on ``column`` violated by each string in ``values``."""
    batch_df = frame(spark, f"at int, {column} string", enumerate(values))
    validated_rows = rows(
        conform.conform(batch_df, table, carry=["at"]), "at", BROKEN_RULES_COL
    )
    return [
        ",".join(
            rule.split(":")[1]
            for rule in violations.split(",")
            if rule.startswith(f"{column}:")
        )
        for _, violations in validated_rows
    ]


def test_schema_declares_all_constraints():
    fields = [
        (table, field) for table in tables.TABLES.values() for field in table.fields
    ]
    assert len(tables.TABLES) == 11
    assert (
        sum(
            field.required and field.name != table.primary_key
            for table, field in fields
        )
        == 16
    )
    assert sum(field.minimum is not None for _, field in fields) == 14
    assert sum(bool(field.allowed) for _, field in fields) == 3
    assert sum(len(table.unique_columns) for table in tables.TABLES.values()) == 13
    assert sum(len(table.foreign_keys) for table in tables.TABLES.values()) == 3


@pytest.mark.parametrize(
    ("table", "column", "outcomes"),
    [
        (
            tables.FACILITIES,
            "latitude",
            {"24": "", "71": "", None: "", "23.99": "out_of_range", "100": "overflow"},
        ),
        (
            tables.FACILITIES,
            "location_state",
            {"V": "", None: "required", "VAX": "too_long"},
        ),
        (
            tables.FACILITIES,
            "opening_date",
            {"2021-06-01 09:30:00": "", "soon": "malformed"},
        ),
        (tables.FACILITIES, "is_ai_focused", {"perhaps": ""}),
        (
            tables.CONSUMPTION,
            "pue_ratio",
            {"0.995": "", "0.994": "out_of_range", "one": "malformed"},
        ),
        (tables.PRICES, "sales_mwh", {"-1": ""}),
        (
            tables.PRICE_PROJECTIONS,
            "data_type",
            {"actual": "", None: "", "Actual": "not_allowed"},
        ),
        (
            tables.PRICE_PROJECTIONS,
            "year",
            {"2024.0": "", "3e9": "overflow", None: "required", "x": "malformed"},
        ),
        (tables.DATES, "week", {"53": "", "54": "out_of_range"}),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rules_apply_after_type_coercion(spark, table, column, outcomes):
    assert broken_rules(spark, table, column, list(outcomes)) == list(outcomes.values())


def test_reports_all_violated_rules_per_row(spark):
    batch_df = frame(
        spark,
        "name string, location_state string, capacity_mw string",
        [("Hall", "VAX", "-1")],
    )
    (violations,) = (
        conform.conform(batch_df, tables.FACILITIES).select(BROKEN_RULES_COL).first()
    )
    assert sorted(violations.split(",")) == [
        "capacity_mw:out_of_range",
        "company:required",
        "location_state:too_long",
    ]


def test_typed_input_is_rounded_and_validated_like_strings(spark):
    batch_df = frame(
        spark,
        "year double, subsidy_millions decimal(20,3)",
        [(2023.5, "1.005"), (1e12, "123456789")],
    )
    assert rows(conform.coerce_types(batch_df, tables.SUBSIDY_TIMELINE)) == [
        (None, None, "year:overflow,subsidy_millions:overflow"),
        (2024, "1.01", ""),
    ]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    batch_df = frame(spark, "is_ai_focused boolean, name string", [(None, "Hall")])
    noon_utc = datetime(2026, 3, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    provided_df, omitted_df = (
        conform.apply_defaults(df, tables.FACILITIES, noon_utc)
        for df in (batch_df, batch_df.select("name"))
    )
    assert provided_df.columns == tables.FACILITIES.columns[1:]
    assert rows(provided_df, "is_ai_focused", "last_updated") == [
        (None, "2026-03-01 12:00:00")
    ]
    assert rows(omitted_df, "is_ai_focused", "latitude") == [(False, None)]


def test_unknown_column_raises_schema_mismatch(spark):
    with pytest.raises(SchemaMismatchError, match="colour"):
        conform.apply_defaults(
            frame(spark, "name string, colour string", []), tables.FACILITIES
        )


def test_checks_return_invalid_rows_with_rule_names(spark):
    readings_df = frame(
        spark,
        "consumption_id long, date_id int, pue_ratio decimal(4,2)",
        [(1, None, 0), (2, 5, None)],
    )
    columns = ("consumption_id", "rule_name")
    assert rows(
        integrity.check_not_null(readings_df, tables.CONSUMPTION), *columns
    ) == [(1, "date_id:required")]
    assert rows(integrity.check_ranges(readings_df, tables.CONSUMPTION), *columns) == [
        (1, "pue_ratio:out_of_range")
    ]
    assert rows(integrity.check_domains(readings_df, tables.CONSUMPTION)) == []


def test_unique_and_foreign_key_checks_ignore_null_keys(spark):
    batch_df = frame(spark, "k int", [(1,), (1,), (2,), (3,), (None,), (None,)])
    stored_df = frame(spark, "k int", [(2,), (4,), (4,), (None,)])
    assert rows(integrity.check_unique(batch_df, ["k"], stored_df), "k") == [
        (1,),
        (1,),
        (2,),
    ]
    assert rows(integrity.find_orphan_rows(batch_df, stored_df, ["k"]), "k") == [
        (1,),
        (1,),
        (3,),
    ]


def test_date_dimension_attributes(spark):
    dates_df = dates.build_date_dimension(spark)
    assert rows(
        dates_df.filter(F.col("date_id").isin(1, 60, 369, 1583, 1826, 5844))
    ) == [
        (1, "2020-01-01", 2020, 1, 1, "January  ", 1, 3, False),
        (60, "2020-02-29", 2020, 1, 2, "February ", 9, 6, True),
        (369, "2021-01-03", 2021, 1, 1, "January  ", 53, 7, True),
        (1583, "2024-05-01", 2024, 2, 5, "May      ", 18, 3, False),
        (1826, "2024-12-30", 2024, 4, 12, "December ", 1, 1, False),
        (5844, "2035-12-31", 2035, 4, 12, "December ", 1, 1, False),
    ]
    assert (
        conform.conform(dates_df, tables.DATES).filter(integrity.is_valid()).count()
        == 5844
    )
    assert rows(
        dates.build_date_dimension(spark, date(2024, 5, 1), date(2024, 5, 1)), "date_id"
    ) == [(1583,)]


def test_non_midnight_timestamp_matches_date_key_only_when_truncated(
    spark, without_broadcasts
):
    timestamps_df = frame(
        spark,
        "at timestamp_ntz",
        [(None,), ("2019-12-31",), ("2024-01-01",), ("2024-01-01 12:00:00",)],
    )
    exact_df, truncated_df = (
        dates.lookup_date_key(
            timestamps_df, dates.build_date_dimension(spark), "at", truncate
        )
        for truncate in (False, True)
    )
    assert [key for _, key in rows(exact_df)] == [None, None, 1462, None]
    assert [key for _, key in rows(truncated_df)] == [None, None, 1462, 1462]
    assert "BroadcastHashJoin" in physical_plan(exact_df)
