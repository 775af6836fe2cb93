"""Link strings within an edit distance of one, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.operators.rows import fan_out


def find_one_edit_links(
    df: DataFrame, node_col: str, text_col: str, blocking_cols: Sequence[str] = ()
) -> DataFrame:
    """Return edges connecting nodes whose strings differ by one insertion, deletion or substitution.

    ``df`` must have one row per string and ``blocking_cols`` value; only rows with equal ``blocking_cols``
    are linked. Each string is bucketed under every way of splitting it into a prefix, at most one
    wildcard character, and a suffix. Strings in a bucket are all one edit apart, so linking each to the
    bucket's minimum node yields the same connected components as linking every pair. They differ only
    in the wildcard character, so the alphabet bounds the bucket size no matter how many rows share a
    ``blocking_cols`` value.
    """
    split_index = F.col("_cut")
    prefix = F.substring(text_col, 1, F.shiftright(split_index, 1))
    suffix = F.substr(F.col(text_col), F.shiftright(split_index + 1, 1) + 1)
    hash_inputs = [*blocking_cols, F.shiftright(split_index, 1), prefix, suffix]
    # Group by two seeded hashes (128 bits) so shuffle size is linear in string length rather than quadratic.
    pattern_hashes = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"_pattern_{seed}")
        for seed in (1, 2)
    ]
    splits_df = fan_out(df, node_col).withColumn(
        "_cut", F.explode(F.sequence(F.lit(0), 2 * F.length(text_col)))
    )
    buckets_df = (
        splits_df.groupBy(*pattern_hashes)
        .agg(F.collect_list(node_col).alias("nodes"))
        .filter(F.size("nodes") > 1)
    )
    return buckets_df.select(F.array_min("nodes").alias("least"), "nodes").select(
        "least", F.explode("nodes").alias(node_col)
    )
