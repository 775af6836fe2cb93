"""Split a corpus into size-bounded shards with extendible hashing, using only Spark SQL functions.

A row's bucket is identified by a prefix of its key hash. Only buckets over the byte limit are split,
on the next bit (Fagin et al., "Extendible Hashing", 1979). The shards therefore shuffle the corpus
independently of input order, and adding rows does not move any bucket that is still within the limit.

The directory grows with the corpus, so it is kept as a DataFrame. A bucket ID is its hash prefix with
a leading 1 bit: the root is 1, and the children of bucket b are 2b and 2b + 1.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmart.llm.tables import materialize
from wattmart.scratch import Scratch
from wattmart.sources.files import Location

MAX_SHARD_BYTES = 16 << 20

_HASH_BITS = 62
_BITS_PER_PASS = 12


def build_bucket_directory(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per non-empty bucket: bucket, depth, n_rows, n_bytes and largest_row.

    Sizes are UTF-8 bytes of ``text``. A bucket exceeds the limit only if all its rows have the same hash,
    so it cannot be split further. Each pass resolves twelve more bits for rows still in oversized buckets.
    """
    if max_bytes < 1:
        raise ValueError("the byte limit must be positive")
    scratch = Scratch(docs.sparkSession)
    pending_rows = materialize(
        docs.select(_key_hash(key_cols).alias("address"), _text_bytes().alias("size")),
        scratch,
    )
    leaf_dfs = []
    for min_depth in range(0, _HASH_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, _HASH_BITS)
        buckets = materialize(
            _expand_buckets(pending_rows, min_depth, max_depth, max_bytes), scratch
        )
        leaf_dfs.append(buckets.filter(~F.col("splits")).drop("splits"))
        oversized = buckets.filter(F.col("splits") & (F.col("depth") == max_depth))
        if oversized.isEmpty():
            break
        pending_rows = materialize(
            pending_rows.join(
                oversized,
                _bucket_at_depth(F.col("address"), max_depth) == F.col("bucket"),
                "semi",
            ),
            scratch,
        )
    return reduce(lambda acc, df: acc.union(df), leaf_dfs)


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or replace the ``shard`` column: the letter h followed by the hash prefix of the row's bucket.

    No shard exceeds ``max_bytes`` of text, unless it holds a single text that is over the limit.
    Rows with the same key, including a null key, share a bucket. If they exceed the limit they are split
    into overflow shards ``h<bits>-<partition>-<number>``, with each input partition handled by its own task.
    Null text counts as zero bytes, an empty input has no shards, and all other columns are unchanged.
    """
    directory = build_bucket_directory(docs, max_bytes, key_cols)
    page_depth, largest_bucket_bytes = (
        directory.agg(F.min("depth"), F.max("n_bytes")).na.fill(0).first()
    )

    # Index by the minimum depth rather than the maximum, so one deep split does not double the directory.
    page = F.call_function("shiftright", F.col("bucket"), F.col("depth") - page_depth)
    pages = directory.groupBy(page.alias("page")).agg(
        F.collect_list(F.struct("*")).alias("entries")
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        _key_hash(key_cols).alias("address"),
        F.spark_partition_id().alias("part"),
    )
    key_hash = F.col("address")
    matching_entries = F.filter(
        "entries",
        lambda entry: entry["bucket"] == _bucket_at_depth(key_hash, entry["depth"]),
    )
    bucketed = rows.join(
        pages, _bucket_at_depth(key_hash, page_depth) == F.col("page")
    ).select("row", "part", F.inline(matching_entries))

    shard_name = F.overlay(F.bin("bucket"), F.lit("h"), 1)
    sharded = bucketed.filter(F.col("n_bytes") <= max_bytes).select(
        "row", shard_name.alias("shard")
    )
    if largest_bucket_bytes > max_bytes:
        overflow_name = F.concat_ws(
            "-", shard_name, "part", _overflow_shard_index(max_bytes)
        )
        sharded = sharded.union(
            bucketed.filter(F.col("n_bytes") > max_bytes).select("row", overflow_name)
        )
    return sharded.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = MAX_SHARD_BYTES,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write one Parquet file per shard to ``<path>/shard=<name>`` and read them back. ``path`` must not exist."""
    spark = docs.sparkSession
    sharded = assign_shards(docs, max_bytes, key_cols)
    sharded.repartition("shard").write.option("maxRecordsPerFile", 0).parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(sharded.schema).parquet(Location(spark, path).pattern)


def _overflow_shard_index(max_bytes: int) -> Column:
    """Return each row's overflow shard index: its byte offset within its bucket and partition, divided by a stride.

    The stride leaves headroom for a row that crosses the shard boundary. A text over half the limit gets
    its own shard, so that it does not shrink the stride for the other rows.
    """
    size = _text_bytes("row.text")
    stride = max_bytes + 1 - F.least("largest_row", F.lit(max_bytes // 2))
    is_large = size > max_bytes // 2
    allocated_bytes = F.when(is_large, stride).otherwise(size)
    window = Window.partitionBy("bucket", "part").orderBy(is_large.desc(), "row.text")
    end_offset = F.sum(allocated_bytes).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.call_function("div", end_offset - allocated_bytes, stride)


def _expand_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from ``min_depth`` to ``max_depth`` whose parent splits, flagging those that also split."""

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    deepest_buckets = df.groupBy(_bucket_at_depth(F.col("address"), max_depth)).agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        F.max("size").alias("largest_row"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    aggregations = {
        "n_rows": F.sum,
        "n_bytes": F.sum,
        "largest_row": F.max,
        "low": F.min,
        "high": F.max,
    }
    buckets = (
        deepest_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            _bucket_at_depth(F.col("low"), F.col("depth")).alias("bucket"), "depth"
        )
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
    )
    sibling_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_splits = should_split(
        F.sum("n_bytes").over(sibling_window),
        F.min("low").over(sibling_window),
        F.max("high").over(sibling_window),
    )
    reachable = buckets.withColumn(
        "reached", (F.col("depth") == 0) | parent_splits
    ).filter("reached")
    bucket_splits = should_split(F.col("n_bytes"), F.col("low"), F.col("high"))
    return reachable.select(
        "bucket",
        "depth",
        "n_rows",
        "n_bytes",
        "largest_row",
        bucket_splits.alias("splits"),
    )


def _key_hash(key_cols: Sequence[str]) -> Column:
    """Hash the key columns to a bucket ID at the maximum depth."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - _HASH_BITS).bitwiseOR(
        F.lit(1 << _HASH_BITS)
    )


def _bucket_at_depth(key_hash: Column, depth: Column | int) -> Column:
    return F.call_function("shiftright", key_hash, F.lit(_HASH_BITS) - depth)


def _text_bytes(text_col: str = "text") -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
