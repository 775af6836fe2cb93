"""Helpers for unioning, filtering, observing and repartitioning DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Catalyst pushes a regular filter below the projections it depends on and re-evaluates them for
    every column reference. A generator that emits zero or one row is not pushed down.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct("*")))))


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the first action on the returned DataFrame computes without an extra scan."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fan_out(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, which underestimates the work in such a step.
    """
    return df.repartition(get_shuffle_partitions(df), *partition_cols)
