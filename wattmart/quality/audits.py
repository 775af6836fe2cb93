"""Data quality audits: validate inputs against table constraints and check stored rows for consistency.

Inputs are keyed by name, with missing-value tokens already converted to null.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattmart.functions.calendar import date_key, in_calendar_range
from wattmart.operators import integrity
from wattmart.operators.conform import coerce_types
from wattmart.operators.joins import lookup_join
from wattmart.operators.rows import union_all
from wattmart.schema.inputs import IMPACT_METRICS, INPUT_RULES, METRIC_TABLES
from wattmart.sources.files import Location

# Dollar prices have four decimal places, so rounding alone can cause a difference of this many cents.
CENTS_TOLERANCE = Decimal("0.005")

# Wide enough for the values of every range-constrained column.
_MEASURE_DECIMAL = DecimalType(23, 8)
_EXCESS_DECIMAL = DecimalType(20, 4)


def audit_required(inputs: Mapping[str, DataFrame], findings_path: str) -> DataFrame:
    """Count the nulls in each required column.

    Violating rows are serialized as JSON and written, with the rule name, to a new Parquet directory at ``findings_path``.
    """
    violation_dfs, row_count_dfs = [], []
    for name, df in inputs.items():
        table_name = F.lit(name).alias("table_name")
        source_row = F.to_json(F.struct(*df.columns)).alias("source_row")
        invalid_df = integrity.check_not_null(df, INPUT_RULES[name])
        violation_dfs.append(
            invalid_df.select(table_name, "column_name", "rule_name", source_row)
        )
        required_columns = [
            rule.column
            for rule in integrity.not_null_rules(INPUT_RULES[name], df.columns)
        ]
        count_df = df.agg(F.count("*").alias("rows_checked"))
        row_count_dfs.append(
            count_df.select(
                table_name,
                F.explode(F.lit(required_columns)).alias("column_name"),
                "rows_checked",
            )
        )

    violations_df = union_all(violation_dfs)
    violations_df.write.parquet(findings_path)
    spark = violations_df.sparkSession
    stored_violations_df = spark.read.schema(violations_df.schema).parquet(
        Location(spark, findings_path).pattern
    )
    return (
        union_all([*row_count_dfs, stored_violations_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.max("rows_checked").alias("rows_checked"),
            F.count("rule_name").alias("violations"),
        )
    )


def audit_ranges(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per value that is out of range after rounding to its column type."""
    violation_dfs = []
    for name, df in inputs.items():
        table = INPUT_RULES[name]
        rules = integrity.range_rules(table, df.columns)
        primary_key = (
            F.col(table.primary_key) if table.primary_key in df.columns else F.lit(None)
        )
        typed_df = coerce_types(
            df.select(
                primary_key.cast("long").alias("row_id"),
                *(rule.column for rule in rules)
            ),
            table,
        )
        check_results = [
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.when(rule.broken, F.col(rule.column).cast(_MEASURE_DECIMAL)).alias(
                    "bad_value"
                ),
            )
            for rule in rules
        ]
        violations = F.when(integrity.violates_any(rules), F.array(*check_results))
        violation_dfs.append(
            typed_df.select(
                F.lit(name).alias("table_name"), "row_id", F.inline(violations)
            )
        )
    return (
        union_all(violation_dfs)
        .dropna(subset=["bad_value"])
        .select("table_name", "column_name", "row_id", "bad_value")
    )


def audit_domains(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per value outside its column's allowed values, with the key of the source row."""
    violation_dfs = []
    for name, df in inputs.items():
        table = INPUT_RULES[name]
        key_column = next(
            column for column in table.unique_columns if column in df.columns
        )
        domain_columns = [
            rule.column for rule in integrity.domain_rules(table, df.columns)
        ]
        violation_dfs.append(
            integrity.check_domains(df, table).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col(key_column).cast("string").alias("row_key"),
                F.coalesce(
                    *(
                        F.when(F.col("column_name") == column, F.col(column))
                        for column in domain_columns
                    )
                ).alias("bad_value"),
            )
        )
    return union_all(violation_dfs)


def audit_keys(
    inputs: Mapping[str, DataFrame], stored_facilities_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per duplicate key value in each input.

    The facility feed has no key, so facility names are used instead and are also checked against the stored facilities.
    """
    duplicates = {}
    for name, df in inputs.items():
        if name == IMPACT_METRICS.name:
            for table in METRIC_TABLES:
                duplicates[table.name] = integrity.find_duplicate_keys(
                    df.filter(F.col("list_name") == table.name), ["metric"]
                )
        elif name == "facility_feed":
            duplicates[name] = integrity.find_duplicate_keys(
                df, ["name"], stored_facilities_df
            )
        else:
            key_columns = [
                column
                for column in INPUT_RULES[name].unique_columns
                if column in df.columns
            ]
            duplicates[name] = integrity.find_duplicate_keys(df, key_columns)
    return union_all(
        [
            df.select(
                F.lit(name).alias("table_name"),
                F.col(df.columns[0]).cast("string").alias("key_value"),
                "batch_rows",
                "stored_rows",
            )
            for name, df in duplicates.items()
        ]
    )


def audit_foreign_keys(
    prices_df: DataFrame,
    readings_df: DataFrame,
    facilities_df: DataFrame,
    calendar_df: DataFrame,
) -> DataFrame:
    """Return one row per fact ID and orphaned foreign key; ``copies`` counts the orphan rows with that ID and key."""
    checks = {
        "price_date": (prices_df, "price_id", "date_id", calendar_df),
        "consumption_date": (readings_df, "consumption_id", "date_id", calendar_df),
        "consumption_facility": (
            readings_df,
            "consumption_id",
            "datacenter_id",
            facilities_df,
        ),
    }
    orphan_dfs = [
        integrity.find_orphan_rows(
            child_df.select(id_column, foreign_key), parent_df, [foreign_key]
        ).select(
            F.lit(rule_name).alias("rule_name"),
            F.col(id_column).alias("row_id"),
            F.col(foreign_key).cast("long").alias("missing_key"),
        )
        for rule_name, (child_df, id_column, foreign_key, parent_df) in checks.items()
    ]
    return (
        union_all(orphan_dfs)
        .groupBy("rule_name", "row_id", "missing_key")
        .agg(F.count("*").alias("copies"))
    )


def audit_cross_fields(
    prices_df: DataFrame, readings_df: DataFrame, facilities_df: DataFrame
) -> DataFrame:
    """Return cross-field inconsistencies that no declared constraint covers, with the size of each discrepancy."""

    def find_violations(
        df: DataFrame,
        rule_name: str,
        id_column: str,
        excess: Column,
        tolerance: Decimal = Decimal(0),
    ) -> DataFrame:
        columns = [
            F.lit(rule_name).alias("rule_name"),
            F.col(id_column).alias("row_id"),
            excess.cast(_EXCESS_DECIMAL).alias("excess"),
        ]
        return df.filter(excess > tolerance).select(*columns)

    # Only a facility that opened after the first calendar date can have a reading before its opening date.
    opening_dates_df = facilities_df.select(
        "datacenter_id", date_key("opening_date").alias("opened")
    ).filter(F.col("opened") > 1)
    in_range_df = readings_df.filter(in_calendar_range()).select(
        "consumption_id", "datacenter_id", "date_id"
    )
    joined_df = lookup_join(in_range_df, opening_dates_df, ["datacenter_id"])
    price_diff_cents = F.abs(
        F.col("price_per_kwh") * 100 - F.col("price_cents_per_kwh")
    )
    renewable_excess = F.col("renewable_energy_mwh") - F.col("energy_consumed_mwh")
    return union_all(
        [
            find_violations(
                prices_df,
                "dollars_vs_cents",
                "price_id",
                price_diff_cents,
                CENTS_TOLERANCE,
            ),
            find_violations(
                readings_df, "renewable_above_total", "consumption_id", renewable_excess
            ),
            find_violations(
                joined_df,
                "before_opening",
                "consumption_id",
                F.col("opened") - F.col("date_id"),
            ),
        ]
    ).distinct()
