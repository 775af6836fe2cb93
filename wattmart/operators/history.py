"""Build slowly changing dimension (SCD Type 2) history from repeated snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmart.operators.keys import BLOCK_ID_COL, sort_into_blocks
from wattmart.scratch import Scratch


def build_version_history(
    snapshots: DataFrame, keys: Sequence[str], time_col: str, tracked_col: str
) -> DataFrame:
    """Keep the rows where ``tracked_col`` changes, adding ``version``, ``valid_from`` and ``valid_to``.

    ``snapshots`` must have one row per key and time, with no nulls in either. Rows are split into
    equal-sized blocks so that a very long history is spread across many tasks. One summary row per key
    and block then propagates version numbers and end dates across block boundaries.
    """
    block_window = Window.partitionBy(*keys, BLOCK_ID_COL).orderBy(time_col)
    is_first_row = F.row_number().over(block_window) == 1
    flagged = sort_into_blocks(
        snapshots, [*keys, time_col], Scratch(snapshots.sparkSession)
    ).withColumns(
        {
            "_leads": is_first_row,
            "_changed": ~is_first_row
            & ~F.col(tracked_col).eqNullSafe(F.lag(tracked_col).over(block_window)),
        }
    )
    version_starts = flagged.join(
        _summarize_block_boundaries(flagged, keys, time_col, tracked_col),
        [*keys, BLOCK_ID_COL],
    ).filter(F.col("_changed") | (F.col("_leads") & F.col("_opens")))
    return version_starts.select(
        *(name for name in snapshots.columns if name != time_col),
        (F.col("_earlier") + F.row_number().over(block_window))
        .cast("int")
        .alias("version"),
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(block_window), "_next_start").alias(
            "valid_to"
        ),
    )


def _summarize_block_boundaries(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_col: str
) -> DataFrame:
    """Return one summary row per key and block.

    ``_opens`` is whether the block's first row starts a new version, ``_earlier`` is the number of
    versions in preceding blocks, and ``_next_start`` is the first version start time in following blocks.
    """
    key_window = Window.partitionBy(*keys).orderBy(BLOCK_ID_COL)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    blocks = df.groupBy(*keys, BLOCK_ID_COL).agg(
        F.min(time_col).alias("first_time"),
        F.min_by(tracked_col, time_col).alias("first_value"),
        F.max_by(tracked_col, time_col).alias("last_value"),
        F.count_if("_changed").alias("changes"),
        F.min(F.when(F.col("_changed"), F.col(time_col))).alias("first_change"),
    )
    continues_version = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(key_window)
    )
    blocks = blocks.withColumn(
        "_opens", (F.row_number().over(key_window) == 1) | ~continues_version
    )
    version_count = F.col("changes") + F.col("_opens").cast("int")
    first_version_start = F.when(F.col("_opens"), F.col("first_time")).otherwise(
        F.col("first_change")
    )
    return blocks.select(
        *keys,
        BLOCK_ID_COL,
        "_opens",
        F.coalesce(F.sum(version_count).over(preceding_window), F.lit(0)).alias(
            "_earlier"
        ),
        F.min(first_version_start).over(following_window).alias("_next_start"),
    )
