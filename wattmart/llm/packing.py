"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

A single packing plan is computed from the corpus's length histogram (see ``packing_plan``). Chunks are
then ranked within each length, and a chunk's rank determines its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmart.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    expand_segments,
)
from wattmart.llm.expressions import normalize_text
from wattmart.llm.packing_plan import (
    MAX_PATTERN_DEPTH,
    PackingPattern,
    plan_packing_patterns,
)
from wattmart.llm.tables import materialize
from wattmart.llm.tokens import TOKEN_ID_DTYPE, broadcast_tokenizer
from wattmart.llm.workers import schema_with_doc_id, map_slices
from wattmart.operators.rows import get_shuffle_partitions
from wattmart.scratch import Scratch
from wattmart.session import create_local_dataframe

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

_ZSTD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and return one row per chunk: doc_id, piece, start, length and ids.

    ``eos_token_id`` is appended to each document, so a null or empty text yields one token. Only documents
    longer than ``capacity`` are split, and only their first chunk may be shorter than that. Duplicate rows
    and rows with a null id each produce their own chunks. Extra columns are ignored.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        data, byte_offsets = to_byte_buffer(get_tokenizer().encode(batch["text"]))
        token_offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(data.view(TOKEN_ID_DTYPE), token_offsets[1:], eos_token_id)
        doc_lengths = np.diff(token_offsets) + 1
        doc_index, chunk_index = expand_segments((doc_lengths - 1) // capacity + 1)
        end = (doc_lengths[doc_index] - 1) % capacity + 1 + chunk_index * capacity
        length = np.minimum(end, capacity)
        chunks = from_byte_buffer(
            ids.view(np.uint8), lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
        )
        return [
            batch["doc_id"].take(doc_index),
            chunk_index,
            end - length,
            length,
            chunks,
        ]

    texts = docs.select("doc_id", normalize_text("text").alias("text"))
    return map_slices(
        texts,
        "text",
        chunk_batch,
        schema_with_doc_id(texts, "piece int, start long, length long, ids binary"),
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    max_depth: int = MAX_PATTERN_DEPTH,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    overwritten; other columns are unchanged. Chunks of equal length are ordered by row hash, so packing is
    deterministic. Duplicate rows each get their own slot. Empty input produces no sequences.
    """
    # Salt by row position to spread duplicate rows, and materialize so that task retries see the same salts.
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        F.lit(get_shuffle_partitions(chunks)),
    )
    salted = chunks.select(
        F.struct("*").alias("row"), F.col("length").cast("long"), salt.alias("lane")
    )
    materialized = materialize(
        salted, Scratch(chunks.sparkSession), _ZSTD_WRITE_OPTIONS
    )
    patterns = plan_packing_patterns(
        _length_histogram(materialized, capacity), max_depth
    )
    placements = create_local_dataframe(
        chunks.sparkSession, _places(patterns), _PLACEMENT_SCHEMA
    )

    rank = F.col("rank")
    assigned = _rank_within_length(materialized).join(F.broadcast(placements), "length")
    assigned = assigned.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    slot_index = rank - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("copies")
    )
    offset = F.col("first_offset") + slot_index % F.col("copies") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its ``pieces`` (offset, length, doc_id, piece) for masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
            ).alias("ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count
    return histogram


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, salting by ``lane`` to avoid skew on common lengths."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        chunks.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy(F.xxhash64("row"))
        )
        - 1
    )
    ranked = chunks.withColumn("in_lane", local_rank).join(
        salt_offsets, ["length", "lane"]
    )
    return ranked.select(
        "row", "length", (F.col("before") + F.col("in_lane")).alias("rank")
    )


def _places(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement for each length in each pattern. The plan's size bounds the row count."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * pattern.repeats, copies, sequence_id, offset
            next_rank[length] += copies * pattern.repeats
            offset += copies * length
        sequence_id += pattern.repeats
