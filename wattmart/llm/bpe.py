"""Byte-level BPE encoding and decoding using a merge-rank file in the ``tiktoken`` format.

The segments of a pre-token form a linked list. Candidate merges of adjacent segments are stored in a bucket
queue keyed by rank, and a two-level bitmap over the buckets finds the lowest rank with two find-first-set
operations. Entries invalidated by an earlier merge are skipped when popped. Merges never rescan the
pre-token, so a megabyte without whitespace takes about as long per byte as a single word.

Rows are encoded within their input partitions, without a shuffle.
"""

import base64
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wattmart.llm.arrays import from_byte_buffer, to_byte_buffer
from wattmart.llm.tokens import TOKEN_ID_DTYPE, ChunkedEncoder, broadcast_vocabulary
from wattmart.llm.workers import schema_with_doc_id, map_slices, map_texts

# Pre-tokenization regex for the byte-level rank files; each match is one pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_BITS = 256
_MERGED = -1


class RankQueue:
    """Priority queue of positions, ordered by lowest rank and then by leftmost position."""

    def __init__(self, num_ranks: int):
        self._buckets: defaultdict[int, list[int]] = defaultdict(list)
        self._words = [0] * (num_ranks // _WORD_BITS + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        heappush(self._buckets[rank], position)
        word_index = rank // _WORD_BITS
        self._words[word_index] |= 1 << rank % _WORD_BITS
        self._summary |= 1 << word_index

    def drain(self) -> Iterator[tuple[int, int]]:
        """Yield (rank, position) until the queue is empty, including entries pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            word_index = (summary & -summary).bit_length() - 1
            bits = words[word_index]
            lowest_bit = bits & -bits
            rank = word_index * _WORD_BITS + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                words[word_index] = bits ^ lowest_bit
                if bits == lowest_bit:
                    self._summary = summary & (summary - 1)
            yield rank, position


class BytePairCodec:
    """BPE encoder and decoder built from a rank file with one Base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        tokens = [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = [len(token or b"") for token in tokens]
        self._queue = RankQueue(len(tokens))
        # This regex engine classifies letters as tiktoken does; the regex module uses a newer Unicode version.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self.encode = ChunkedEncoder(
            lambda chunks: list(map(self._encode_chunk, chunks))
        ).encode

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each value's token ids to bytes. Raises if an id is not in the vocabulary."""
        data, offsets = to_byte_buffer(encoded)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        tokens = self._tokens.take(
            np.require(data.view(TOKEN_ID_DTYPE), requirements="A")
        )
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        token_bytes, token_offsets = to_byte_buffer(tokens)
        return from_byte_buffer(
            token_bytes, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        for match, _ in self._split(chunk.decode()):
            piece = match.encode()
            ids += [self._ranks[piece]] if piece in self._ranks else self._merge(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a pre-token. Each segment is keyed by its start offset and ends where the next starts."""
        get_rank = self._ranks.get
        lengths = self._lengths
        push = self._queue.push
        size = len(piece)
        next_start = [*range(1, size + 1), _MERGED]
        prev_start = list(range(-1, size))
        for start in range(size - 1):
            if (rank := get_rank(piece[start : start + 2])) is not None:
                push(rank, start)

        for merge_rank, start in self._queue.drain():
            middle, end = next_start[start], start + lengths[merge_rank]
            if middle == _MERGED or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, _MERGED, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                push(rank, prev_start[start])
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                push(rank, start)

        return [
            get_rank(piece[start:end])
            for start, end in enumerate(next_start)
            if end != _MERGED
        ]


def encode(
    docs_df: DataFrame, ranks_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row of ``docs_df`` (doc_id, text) into ``n_tokens`` and ``ids``, without special tokens.

    ``with_decoded`` also returns the decoded bytes, computed in the same pass. Null or empty text produces
    no ids. Texts and pre-tokens are never truncated, and ties between equal pairs merge leftmost first.
    Duplicate rows and rows with a null ``doc_id`` are encoded like any other, and extra columns are ignored.
    """
    get_codec = _broadcast_codec(docs_df.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        columns = [np.diff(to_byte_buffer(ids)[1]) // TOKEN_ID_DTYPE.itemsize, ids]
        return [*columns, get_codec().decode(ids)] if with_decoded else columns

    return map_texts(
        docs_df,
        encode_batch,
        "n_tokens long, ids binary" + (", decoded binary" if with_decoded else ""),
    )


def decode(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode each row of ``encoded_df`` (doc_id, ids) into ``decoded`` bytes; null ``ids`` produce empty bytes.

    The result is binary because ids sliced from a longer text may end in the middle of a character.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, ranks_path)
    ids_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    schema = schema_with_doc_id(ids_df, "decoded binary")
    return map_slices(
        ids_df,
        "ids",
        lambda batch: [batch["doc_id"], get_codec().decode(batch["ids"])],
        schema,
    )


def _broadcast_codec(
    spark: SparkSession, ranks_path: str | None
) -> Callable[[], BytePairCodec]:
    rank_file = broadcast_vocabulary(spark, ranks_path, "byte_bpe_50k.tiktoken")
    return lambda: _load_codec(rank_file.value)


@lru_cache(maxsize=1)
def _load_codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)
