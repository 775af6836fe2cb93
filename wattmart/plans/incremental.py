"""Incrementally update a stored table, touching only the partitions that the new rows belong to."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.operators.joins import prefilter
from wattmart.operators.rows import observe_metrics
from wattmart.scratch import Scratch
from wattmart.sources.stored import StoredTable, Token


def select_new_rows(table: StoredTable, incoming_df: DataFrame) -> DataFrame:
    """Deduplicate by primary key and drop rows already in the table. Rows with a null key always count as new.

    Null-key rows are salted with their position in ``incoming_df``, which avoids both a separate scan and
    skew. A retried task must receive its rows in the same order, as it does when reading from files.
    """
    primary_key = table.spec.primary_key
    null_key_salt = F.when(
        F.col(primary_key).isNull(), F.monotonically_increasing_id()
    ).otherwise(0)
    salted_df, existing_keys_df = (
        df.withColumn("_place", null_key_salt)
        for df in (incoming_df, _find_existing_keys(table, incoming_df))
    )
    # The deduplication and the anti join use the same keys, so they share one shuffle.
    join_keys = [primary_key, "_place"]
    return (
        salted_df.dropDuplicates(join_keys)
        .join(existing_keys_df, join_keys, "anti")
        .drop("_place")
    )


def merge_summary(
    table: StoredTable,
    increment_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    token: Token | None = None,
) -> None:
    """Merge ``increment_df`` into a summary table with the same schema. Idempotent per ``token``.

    ``combine`` receives the union of the existing and new rows and returns their replacement. Rows
    that it combines must belong to the same partition.
    """
    base_snapshot = table.current()
    if base_snapshot.includes(token):
        return
    with Scratch(table.spark) as scratch:
        increment_df, observation = observe_metrics(
            increment_df, sections=F.collect_set(table.section())
        )
        increment_df, partitions = (
            scratch.materialize(increment_df),
            observation.get["sections"],
        )
        table.replace(
            combine(table.read(partitions).unionByName(increment_df)),
            partitions,
            token,
            base_snapshot,
        )


def _find_existing_keys(table: StoredTable, incoming_df: DataFrame) -> DataFrame:
    """Return the stored primary keys that appear in ``incoming_df``, and possibly others within its key range.

    A redelivered row is identical to the original and lands in the same partition. The scan is therefore
    pruned to the incoming partitions, the key column, and the row groups overlapping the incoming key ranges.
    """
    primary_key = table.spec.primary_key
    if not table.sections():
        return table.read().select(primary_key)
    key_ranges = (
        incoming_df.dropna(subset=[primary_key])
        .groupBy(table.section())
        .agg(F.min(primary_key), F.max(primary_key))
        .collect()
    )
    in_key_range = reduce(
        or_,
        (
            F.col(primary_key).between(min_key, max_key)
            for _, min_key, max_key in key_ranges
        ),
        F.lit(False),
    )
    candidate_keys_df = (
        table.read({partition for partition, _, _ in key_ranges})
        .filter(in_key_range)
        .select(primary_key)
    )
    return prefilter(candidate_keys_df, incoming_df.select(primary_key))
