"""Profile inputs before loading: shape, missing values, duplicates and type conversions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from wattmart.functions import cells
from wattmart.operators.conform import conversion_rules, convert
from wattmart.operators.rows import union_all
from wattmart.schema.spec import Field, Table
from wattmart.scratch import materialize
from wattmart.session import create_local_dataframe
from wattmart.sources.files import Location

# Metrics included in the text report, mapped to their display labels.
REPORT_LABELS = {
    "n_rows": "Rows",
    "n_columns": "Columns",
    "missing_values": "Missing values",
    "duplicate_rows": "Duplicate rows",
}


def profile_shape(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each dataset."""
    return _profile_each_dataset(
        datasets,
        lambda df: df.agg(
            F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
        ),
    )


def profile_missing(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null or NaN values in each dataset."""
    return _profile_each_dataset(
        datasets,
        lambda df: df.agg(
            _sum_or_zero(_count_missing_cells(df)).alias("missing_values")
        ),
    )


def profile_duplicates(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicate rows in each dataset, excluding first occurrences. Nulls compare as equal."""
    return quality_profile(datasets).select("dataset", "duplicate_rows")


def quality_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the shape, missing value count and duplicate row count of each dataset in a single scan."""

    def compute_metrics(df: DataFrame) -> DataFrame:
        occurrences = F.col("_copies")
        distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        return distinct_df.agg(
            _sum_or_zero(occurrences).alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            _sum_or_zero(occurrences * _count_missing_cells(df)).alias(
                "missing_values"
            ),
            _sum_or_zero(occurrences - 1).alias("duplicate_rows"),
        )

    return _profile_each_dataset(datasets, compute_metrics)


def write_quality_report(datasets: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the quality profile to a new text file at ``path``, one section per dataset, and return the profile."""
    profile_df = materialize(quality_profile(datasets))
    sections = [
        "\n".join(
            [
                f"{row.dataset}:",
                *(
                    f"  {label}: {row[metric]}"
                    for metric, label in REPORT_LABELS.items()
                ),
            ]
        )
        for row in sorted(profile_df.collect())
    ]
    Location(profile_df.sparkSession, path).write_new(
        "\n\n".join(["Data quality report", *sections]) + "\n"
    )
    return profile_df


def count_column_values(df: DataFrame) -> DataFrame:
    """Return the value counts of every column as ``column_name``, ``raw_text`` and ``cells`` (the count)."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    unpivoted_df = string_df.unpivot([], df.columns, "column_name", "raw_text")
    return unpivoted_df.groupBy("column_name", "raw_text").agg(
        F.count("*").alias("cells")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's null, non-null and distinct counts, min and max length, and most frequent value."""
    raw_text = F.col("raw_text")
    frequency = F.col("cells")
    is_not_null = raw_text.isNotNull()
    most_frequent = F.min(
        F.when(is_not_null, F.struct((-frequency).alias("rank"), raw_text))
    )
    column_names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    return (
        union_all([count_column_values(df), column_names_df])
        .groupBy("column_name")
        .agg(
            _sum_or_zero(F.when(~is_not_null, frequency)).alias("missing_values"),
            _sum_or_zero(F.when(is_not_null, frequency)).alias("present_values"),
            F.count(raw_text).alias("distinct_values"),
            F.min(F.length(raw_text)).alias("min_length"),
            F.max(F.length(raw_text)).alias("max_length"),
            most_frequent["raw_text"].alias("top_value"),
            F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
        )
    )


def conversion_profile(feed_df: DataFrame, table: Table) -> DataFrame:
    """Return the type conversion ``outcome`` and ``stored_text`` for each distinct value in each feed column."""
    source_text = cells.nullify_missing("raw_text")
    converted_is_null = F.col("stored_text").isNull()

    def dispatch_by_column(build_expr: Callable[[Field], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("column_name") == field.name, build_expr(field))
                for field in table.fields
            )
        )

    def format_converted_value(field: Field) -> Column:
        value = convert(source_text, StringType(), field)
        return (
            cells.to_plain_string(value, field.dtype)
            if isinstance(field.dtype, DecimalType)
            else value.cast("string")
        )

    def classify_conversion(field: Field) -> Column:
        rules = conversion_rules(source_text, converted_is_null, field)
        return F.coalesce(
            *(F.when(rule.broken, rule.kind) for rule in rules), F.lit("ok")
        )

    converted_df = count_column_values(feed_df).withColumn(
        "stored_text", dispatch_by_column(format_converted_value)
    )
    validated_df = converted_df.withColumn(
        "outcome",
        F.when(source_text.isNull(), "missing").otherwise(
            dispatch_by_column(classify_conversion)
        ),
    )
    return validated_df.select(
        "column_name", "raw_text", "cells", "outcome", "stored_text"
    )


def _profile_each_dataset(
    datasets: Mapping[str, DataFrame], compute_metrics: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        [
            compute_metrics(df).select(F.lit(name).alias("dataset"), "*")
            for name, df in datasets.items()
        ]
    )


def _count_missing_cells(df: DataFrame) -> Column:
    def is_missing(name: str) -> Column:
        is_float = isinstance(df.schema[name].dataType, FloatType | DoubleType)
        return (
            F.col(name).isNull() | F.isnan(name) if is_float else F.col(name).isNull()
        )

    return sum(is_missing(name).cast("int") for name in df.columns)


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
