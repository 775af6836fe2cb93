"""Batched byte-level tokenization that encodes each distinct word only once.

Token IDs are packed into a binary value as little-endian unsigned 32-bit integers, the format trainers read.
"""

import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from wattmart.llm.arrays import lengths_to_offsets, from_byte_buffer, to_byte_buffer

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_CHUNKS = 600_000

_LETTER = 1
_OTHER_ASCII = 2
_BLANK = 4
_VISIBLE = 8
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_CHUNKS_PER_CALL = 256


def _classify_byte(byte: int) -> int:
    is_visible = 0x20 < byte < 0x7F or (
        byte >= 0xC0 and byte not in _WHITESPACE_LEAD_BYTES
    )
    ascii_class = _LETTER if bytes([byte]).isalpha() else _OTHER_ASCII * (byte < 0x80)
    return ascii_class | _BLANK * (byte in b" \n") | _VISIBLE * is_visible


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a vocabulary file, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    return spark.sparkContext.broadcast(file.read_bytes())


class ChunkedEncoder:
    """Splits texts at guaranteed pre-tokenizer boundaries and caches the token IDs of each chunk.

    The byte-level split regex never matches across an ASCII letter followed by an ASCII non-letter, and always
    splits before the last space or newline preceding a visible character. A text's IDs are therefore the
    concatenation of its chunks' IDs. Text with no such boundary is one long chunk: slower, but the same IDs.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[bytes]], Sequence[bytes]],
        capacity: int = MAX_CACHED_CHUNKS,
    ):
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed into one binary value per text."""
        data, offsets = to_byte_buffer(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = from_byte_buffer(data, boundaries).dictionary_encode()
        distinct_chunk_ids = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = to_byte_buffer(
            pa.array(distinct_chunk_ids, pa.large_binary()).take(chunks.indices)
        )
        return from_byte_buffer(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        chunk_ids = list(map(cache.get, chunks))
        misses = [i for i, ids in enumerate(chunk_ids) if ids is None]
        for i, ids in zip(
            misses, self._encode_chunks([chunks[i] for i in misses]), strict=True
        ):
            chunk_ids[i] = ids
            if len(chunks[i]) <= 32:
                cache[chunks[i]] = ids
        if len(cache) > self._capacity:
            # Evict the newest entries, since frequent chunks tend to be cached first.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return chunk_ids


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    left, right = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (left & _LETTER > 0) & (right & _OTHER_ASCII > 0)
    is_boundary[:-2] |= (left & _BLANK > 0) & (right & _VISIBLE > 0)
    # Don't split before a text's last byte: the lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ByteLevelTokenizer:
    """Wrapper for a byte-level ``tokenizers`` file. Special token strings are encoded as ordinary text."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if tokenizer.normalizer is not None or not is_supported:
            raise ValueError(
                "the tokenizer must be byte-level, without a normalizer or a prefix space"
            )
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self.encode = ChunkedEncoder(self._encode_chunks).encode

    def _encode_chunks(self, chunks: list[bytes]) -> Sequence[bytes]:
        words = [chunk.decode() for chunk in chunks]
        ids = []
        for start in range(0, len(words), _CHUNKS_PER_CALL):
            batch = [words[start : start + _CHUNKS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        flat_ids = np.array(ids, TOKEN_ID_DTYPE)
        chunk_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[flat_ids]),
            lengths_to_offsets(np.fromiter(map(len, chunks), np.int64)),
        )
        return from_byte_buffer(
            flat_ids.view(np.uint8), chunk_offsets * TOKEN_ID_DTYPE.itemsize
        ).to_numpy(zero_copy_only=False)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], ByteLevelTokenizer]:
    """Broadcast the tokenizer and return a getter for tasks. Each Python worker loads it once and reuses its cache."""
    definition = broadcast_vocabulary(spark, path, "byte_bpe_50k.json")
    return lambda: _load_tokenizer(definition.value)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> ByteLevelTokenizer:
    # Spark allocates one core per task, so the library's thread pool would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteLevelTokenizer(definition)
