"""File stream readers and a ``foreachBatch`` runner with exactly-once semantics.

These jobs do not use watermarks, because readings can arrive months late and must still be counted.
Long-lived state is kept in each job's partitioned tables rather than in an unbounded state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wattmart.schema.inputs import READINGS
from wattmart.sources.stored import StoredTable, Token

# Table maintenance: each stream compacts its small micro-batch directories, and deletes files that
# it both wrote and superseded once they fall outside the retained versions.
MAX_FOLDERS_PER_SECTION = 24
KEPT_VERSIONS = 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_meter_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream meter readings from the Parquet files that arrive in a directory."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(READINGS.schema)
        .parquet(path)
    )


def read_price_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file that arrives in a directory. Parsing is left to the batch reader."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(path)
        .select("path")
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Token], None],
    tables: Sequence[StoredTable],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "5 minutes"), or run until caught up if it is unset.

    Spark may replay the last micro-batch after a restart. ``batch_handler`` must write ``tables`` in order
    and pass its idempotency token to every write, so a replay completes missing writes without duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a query with a new checkpoint is not mistaken for a replay.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        token = Token(stream_id or checkpoint, batch_id)
        if tables[-1].has_applied(token):
            # Spark commits aggregation state only if the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch_handler(batch_df, token)
            for table in tables:
                table.compact(MAX_FOLDERS_PER_SECTION)
                table.discard_superseded(KEPT_VERSIONS)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
