"""Helpers to read corpus tables, materialize intermediate results and draw bounded training samples."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.scratch import Scratch
from wattmart.session import settings
from wattmart.sources.files import Location

_SAMPLE_HASH_RANGE = 1 << 52


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, where ``name`` is documents, labels or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action completes."""
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def materialize(
    df: DataFrame, scratch: Scratch, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Checkpoint ``df`` as Parquet in the shared scratch directory, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    path = scratch.path(uuid.uuid4().hex)
    with releasing_shuffles(spark):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(Location(spark, path).pattern)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_cols``, independent of how ``df`` is partitioned.

    A pre-filter reduces the table to about twice that many rows, which bounds the input to the final top-k.
    """
    sample_hash = F.pmod(F.xxhash64(*key_cols), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 20) / max(df.count(), 1))
    return (
        df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash, *df.columns)
        .limit(max_rows)
    )
