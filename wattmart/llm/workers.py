"""Helpers to run NumPy and Arrow code in Spark tasks on size-bounded slices of record batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wattmart
from wattmart.llm.arrays import to_byte_buffer
from wattmart.llm.expressions import normalize_text
from wattmart.scratch import Scratch
from wattmart.sources.files import Location

SLICE_BYTES = 6 << 20


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors, once per application."""
    _ship_package_once(spark.sparkContext.applicationId)


@cache
def _ship_package_once(application_id: str) -> None:
    spark = SparkSession.active()
    root = Path(wattmart.__file__).parent
    if not root.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in root.rglob("*.py"):
            archive.writestr(str(module.relative_to(root.parent)), module.read_bytes())
    target = Location(spark, Scratch(spark).path(f"wattmart-{application_id}.zip"))
    target.write_new(buffer.getvalue())
    spark.sparkContext.addPyFile(str(target.qualified()))


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over row slices of about ``slice_bytes`` of ``column``. ``func`` returns the output columns."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[column], slice_bytes):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema=output_schema
                )

    return df.mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], fields_ddl: str
) -> DataFrame:
    """Return each row's doc_id and the columns in ``fields_ddl``, which ``func`` computes from the texts."""
    texts = docs.select("doc_id", normalize_text("text").alias("text"))
    return map_slices(
        texts,
        "text",
        lambda batch: [batch["doc_id"], *func(batch["text"])],
        schema_with_doc_id(texts, fields_ddl),
    )


def schema_with_doc_id(docs: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema of ``doc_id``, typed as in ``docs``, followed by the fields in ``fields_ddl``."""
    return StructType(
        [*docs.select("doc_id").schema.toNullable(), *StructType.fromDDL(fields_ddl)]
    )


def arrow_schema(spark: SparkSession, schema: StructType | str) -> pa.Schema:
    """Convert ``schema`` to the Arrow schema that this session expects for task output."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        prefers_large_types=use_large_types,
    )


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into even slices of up to about ``slice_bytes``, keeping each value whole."""
    _, offsets = to_byte_buffer(values)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // slice_bytes + 1, endpoint=False
    )
    boundaries = np.union1d(
        np.searchsorted(offsets, target_offsets), [len(values)]
    ).tolist()
    return map(slice, boundaries, boundaries[1:])
