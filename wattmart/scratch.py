"""Materialize intermediate results in the cluster's shared checkpoint directory.

Writing a result truncates its lineage, fixes its row order and gives the optimizer accurate size statistics.
Unlike cached blocks, the files survive executor loss. Only directories created by this module are ever deleted.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattmart.errors import WarehouseError
from wattmart.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise WarehouseError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
    )


class Scratch:
    """A uniquely named temporary directory, deleted when its ``with`` block exits or, failing that, when the application ends."""

    def __init__(self, spark: SparkSession):
        self._folder = (
            Location(spark, get_shared_scratch_dir(spark))
            / f"wattmart-{uuid.uuid4().hex}"
        )
        self._folder.make_temporary_folder()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return a path inside the scratch directory, for jobs that take an output path."""
        return str(self._folder / name)

    def materialize(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as Parquet, one file per task and partition directory, and read it back."""
        output_dir = self._folder / uuid.uuid4().hex
        df.write.option("maxRecordsPerFile", 0).partitionBy(*partition_by).parquet(
            str(output_dir)
        )
        return df.sparkSession.read.schema(df.schema).parquet(output_dir.pattern)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a scratch directory that persists for the lifetime of the application."""
    return Scratch(df.sparkSession).materialize(df)
