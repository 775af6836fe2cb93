"""Represent texts as sequences of hashed words and as sets of shingles.

Words are split on ASCII whitespace, with A to Z lowercased. Words and shingles are identified by
64-bit hashes, so the collision probability for any given pair is about 1 in 10^19.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.llm.arrays import lengths_to_offsets, mix, segment_sums, expand_segments
from wattmart.llm.blocks import (
    BLOCK_SCHEMA,
    ReceivedBlocks,
    ShuffleRouter,
    compress_columns,
    materialize_blocks,
    unpack,
)
from wattmart.llm.expressions import normalize_text
from wattmart.llm.workers import arrow_schema, ship_package, iter_slices
from wattmart.scratch import Scratch

IDS, WORDS = -1, -2
WORDS_PER_PARTITION = 1_500_000
FAN_OUT = 512


class Words(NamedTuple):
    """Dictionary-encoded texts: distinct word ``hashes``, indices into them (``places``) and word counts (``lengths``)."""

    hashes: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = encoded.indices.to_numpy()
        is_word = indices != pc.index(encoded.dictionary, b"").as_py()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return cls(
            hashes.view(np.int64),
            indices[is_word],
            segment_sums(is_word, word_lists.value_lengths().to_numpy()),
        )

    @classmethod
    def unpacked(cls, data: bytes) -> "Words":
        return cls(*unpack(data))

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes in one flat array, and the count per text.

        A text with fewer than ``size`` words yields one shingle, and a text with no words yields none.
        """
        pad_positions = np.repeat(np.cumsum(self.lengths), size - 1)
        padded = np.insert(self.hashes[self.places], pad_positions, 0)
        window_hashes = padded
        for step in range(1, size):
            window_hashes = mix(window_hashes[:-1], padded[step:])

        counts = np.maximum(self.lengths - (size - 1), self.lengths > 0)
        text_idx, position = expand_segments(counts)
        shingles = window_hashes[
            lengths_to_offsets(self.lengths + size - 1)[text_idx] + position
        ]
        offsets = lengths_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        is_first_occurrence = (position == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_first_occurrence], segment_sums(is_first_occurrence, counts)


@dataclass(frozen=True)
class WordBatches:
    """A corpus split into words once and materialized as ``blocks`` holding each batch's ``IDS`` and ``WORDS``.

    ``owners`` is the number of partitions to distribute keys across so that each partition stays small.
    """

    blocks: DataFrame
    owners: int

    def post(self, min_partitions: int = 0) -> ShuffleRouter:
        """Return a shuffle router between these batches and the key partitions of this or another corpus."""
        return ShuffleRouter(max(self.owners, min_partitions), FAN_OUT)

    @classmethod
    def of(cls, docs: DataFrame, scratch: Scratch) -> "WordBatches":
        spark = docs.sparkSession
        schema = f"{BLOCK_SCHEMA}, words long"
        ship_package(spark)
        output_schema = arrow_schema(spark, schema)

        def split_into_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sliced_batches = (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"])
            )
            for batch_id, rows in enumerate(
                sliced_batches, TaskContext.get().partitionId() << 32
            ):
                words = Words.of(rows["text"])
                doc_ids = _serialize_rows(rows.select(["doc_id"]))
                sizes = [len(rows), len(words.places)]
                yield pa.record_batch(
                    [
                        [batch_id] * 2,
                        [IDS, WORDS],
                        [doc_ids, compress_columns(*words)],
                        sizes,
                    ],
                    schema=output_schema,
                )

        texts = docs.select("doc_id", normalize_text("text").alias("text"))
        blocks = materialize_blocks(texts.mapInArrow(split_into_words, schema), scratch)
        total_size = blocks.agg(F.sum("words")).first()[0] or 0
        return cls(
            blocks.drop("words"),
            max(
                total_size // WORDS_PER_PARTITION + 1,
                spark.sparkContext.defaultParallelism,
            ),
        )


def read_document_ids(received: ReceivedBlocks) -> pa.ChunkedArray:
    """Read the ``doc_id`` of each text in a batch from the ``IDS`` block in ``received``."""
    return pa.ipc.open_stream(received.slots[IDS]).read_all()["doc_id"]


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write(batch)
    return sink.getvalue().to_pybytes()
