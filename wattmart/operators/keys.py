"""Generate gapless sequential surrogate keys without a single-partition sort.

Rows are first materialized in blocks, one Parquet file per task. A row's key is its index within its
file plus the row count of all preceding blocks. The files are immutable, so a retried task assigns
the same key to every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmart.errors import WarehouseError
from wattmart.operators.rows import observe_metrics
from wattmart.scratch import Scratch, materialize

BLOCK_ID_COL = "_block"


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str] = (),
    after: int = 0,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``after + 1``.

    With ``order_by``, keys follow that order (nulls first) regardless of the input partitioning.
    Without it, the order is arbitrary and no shuffle is needed.
    """
    scratch = scratch or Scratch(df.sparkSession)
    blocks_df = (
        sort_into_blocks(df, order_by, scratch)
        if order_by
        else scratch.materialize(with_block_id(df))
    )
    return assign_row_numbers(blocks_df, key_col, after)


def with_block_id(df: DataFrame) -> DataFrame:
    """Add the partition ID as the block ID. Each block becomes one file if written without repartitioning."""
    return df.withColumn(BLOCK_ID_COL, F.spark_partition_id())


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Sort ``df`` into materialized blocks of roughly equal size, with block IDs in sort order.

    The input partition ID is the tiebreaker, so even a long run of equal rows spreads across many blocks.
    """
    partitioned_df = with_block_id(df).repartitionByRange(*order_by, BLOCK_ID_COL)
    return scratch.materialize(
        with_block_id(partitioned_df).sortWithinPartitions(*order_by)
    )


def assign_row_numbers(blocks_df: DataFrame, key_col: str, after: int = 0) -> DataFrame:
    """Number rows from ``after + 1`` by joining per-block offsets. ``blocks_df`` must be a file scan of complete blocks."""
    indexed_df = blocks_df.select("*", F.col("_metadata.row_index").alias("_position"))
    row_count = F.col("_rows")
    block_sizes_df = indexed_df.groupBy(BLOCK_ID_COL).agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    offsets_df = block_sizes_df.withColumn(
        "_first",
        F.sum(row_count).over(Window.orderBy(BLOCK_ID_COL)) - row_count + after + 1,
    )
    offsets_df, observation = observe_metrics(
        offsets_df,
        torn=F.min(F.when(row_count != F.col("_last") + 1, F.col(BLOCK_ID_COL))),
    )
    offsets_df = materialize(offsets_df.select(BLOCK_ID_COL, "_first"))
    if (invalid_block_id := observation.get["torn"]) is not None:
        raise WarehouseError(
            f"block {invalid_block_id} is not one whole file, so its rows cannot be numbered by position"
        )
    joined_df = indexed_df.join(offsets_df, BLOCK_ID_COL)
    return joined_df.select(
        (F.col("_first") + F.col("_position")).alias(key_col),
        *blocks_df.drop(BLOCK_ID_COL).columns,
    )


def greatest_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum key in use, or 0 if ``df`` is empty."""
    return df.agg(F.max(key_col)).first()[0] or 0
