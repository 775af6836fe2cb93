"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.operators.rows import get_shuffle_partitions
from wattmart.scratch import materialize


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it is estimated too large to broadcast, so the planner sees its actual size.

    The planner estimates an aggregate's size from its input. It would shuffle an entire fact table to
    join a few thousand monthly prices, and only then discover that it could have broadcast them.
    """
    return df if fits_broadcast(df) else materialize(df)


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows of ``df`` with no match in ``keys_df`` before a shuffle, using a broadcast semi join.

    The filter applies only when ``keys_df`` can be broadcast and ``df`` cannot, so callers must not rely
    on it for correctness. A filter that needed its own shuffle would save nothing and would add another
    scan of ``keys_df``.
    """
    if fits_broadcast(keys_df) and not fits_broadcast(df):
        return df.join(F.broadcast(keys_df.distinct()), keys_df.columns, "semi")
    return df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    nulls_equal: bool = False,
    only_if: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key; ``how`` is inner, left, semi or anti.

    The lookup is broadcast if its estimated size is within the threshold. Otherwise hot keys, those with
    more than one shuffle partition's share of ``df``, are salted into one bucket per share, and only
    their lookup rows are replicated. Hot keys are detected once, in a separate job. The salt hashes
    ``spread_by`` (all columns by default) with the input partition ID, so even identical rows can be
    spread across buckets. ``only_if`` is an additional join condition.
    """
    renamed_df = lookup_df.withColumnsRenamed({key: f"_lookup_{key}" for key in keys})
    condition = _join_condition(keys, "_lookup_", nulls_equal)
    if only_if is not None:
        condition &= only_if
    if fits_broadcast(lookup_df):
        joined_df = df.join(F.broadcast(renamed_df), condition, how)
    else:
        hot_keys_df = F.broadcast(materialize(_find_hot_keys(df, keys)))
        num_buckets = F.coalesce("_ways", F.lit(1))
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *(spread_by or df.columns)), num_buckets
        )
        salted_df = df.join(
            hot_keys_df, _join_condition(keys, "_hot_", True), "left"
        ).select(*df.columns, salt.alias("_salt"))
        replicated_df = (
            lookup_df.join(hot_keys_df, _join_condition(keys, "_hot_", True), "left")
            .select(
                *lookup_df.columns, F.explode(F.sequence(F.lit(0), num_buckets - 1))
            )
            .toDF(*renamed_df.columns, "_copy")
        )
        joined_df = salted_df.join(
            replicated_df, condition & (F.col("_salt") == F.col("_copy")), how
        )
    return joined_df.drop("_salt", "_copy", *(f"_lookup_{key}" for key in keys))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than an average shuffle partition. There are always fewer such keys than partitions."""
    key_counts_df = df.groupBy(
        *(F.col(key).alias(f"_hot_{key}") for key in keys)
    ).count()
    rows_per_partition = key_counts_df.select(
        F.sum("count") / get_shuffle_partitions(df)
    ).scalar()
    return (
        key_counts_df.withColumn("_ways", F.ceil(F.col("count") / rows_per_partition))
        .filter(F.col("_ways") > 1)
        .drop("count")
    )


def _join_condition(keys: Sequence[str], prefix: str, nulls_equal: bool) -> Column:
    key_pairs = [(F.col(key), F.col(prefix + key)) for key in keys]
    return reduce(
        and_,
        (
            left.eqNullSafe(right) if nulls_equal else left == right
            for left, right in key_pairs
        ),
    )
