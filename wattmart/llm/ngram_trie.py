"""One shard of an n-gram model, stored as an Elias-Fano trie in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
Each level stores a first-child pointer for every node in the parent level, along with the children's word
ids. Each run of siblings is offset by the last value of the previous run, so both sequences are
monotonic. A child is found by a successor search for its id relative to that offset.

A path consists of the last context word, the predicted word, and then the earlier context words in reverse
order. A single traversal therefore visits all the lower-order n-grams used for back-off. Word ids start at
1. Smoothed probabilities are stored as costs: their negative log10 in units of ``QUANTIZATION_STEP``.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from wattmart.llm.arrays import lengths_to_offsets, factorize
from wattmart.llm.elias_fano import EliasFano, PackedArray

QUANTIZATION_STEP = 1 / 256
NO_WORD_ID = 0


class TrieLevel(NamedTuple):
    """The nodes at one depth, sorted by parent and then by word."""

    parents: np.ndarray
    words: np.ndarray


class UnigramEntries(NamedTuple):
    """Per-word model entries. All four fields are 0 for out-of-vocabulary words."""

    ids: np.ndarray
    counts: np.ndarray
    costs: np.ndarray
    backoffs: np.ndarray


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Round probabilities to integer costs, which need about 12 bits and have a relative error of at most 0.5%."""
    return np.rint(-np.log10(probabilities) / QUANTIZATION_STEP).astype(np.int64)


def build_trie_levels(
    paths: Sequence[np.ndarray],
) -> tuple[list[TrieLevel], np.ndarray]:
    """Build a trie from columnar ``paths``, and return its levels and the leaf index of each path."""
    levels = []
    nodes = np.zeros(len(paths[0]), np.int64)
    for words in paths:
        bits = int(words.max(initial=0)).bit_length()
        nodes <<= bits
        nodes |= words
        keys, nodes = factorize(nodes)
        levels.append(TrieLevel(keys >> bits, keys & ((1 << bits) - 1)))
    return levels, nodes


def reconstruct_paths(levels: Sequence[TrieLevel]) -> list[np.ndarray]:
    """Return the path to each node in the last level, in columnar form."""
    paths = []
    for level in levels:
        paths = [*(words[level.parents] for words in paths), level.words]
    return paths


def write_trie(
    uri: str,
    hashes: np.ndarray,
    entries: UnigramEntries,
    levels: Sequence[TrieLevel],
    costs: Sequence[np.ndarray],
) -> None:
    """Write a shard: the sorted word ``hashes`` with their entries, and the trie levels with their costs.

    The write is atomic and idempotent: a retried task overwrites the file with identical bytes.
    """
    sections = [hashes.view(np.uint64), *map(PackedArray.encode, entries)]
    num_parents = 1
    for level, cost in zip(levels, costs, strict=True):
        pointers = lengths_to_offsets(np.bincount(level.parents, minlength=num_parents))
        is_last_sibling = np.diff(level.parents, append=num_parents) > 0
        values = (
            lengths_to_offsets((level.words + 1) * is_last_sibling)[:-1]
            + level.words
            + 1
        )
        # Prepend a zero so that the value at a node's pointer is the offset of its children.
        sections += (
            EliasFano.encode(pointers),
            EliasFano.encode(np.append(0, values)),
            PackedArray.encode(cost),
        )
        num_parents = len(level.words)

    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        for section in (
            np.array([len(sections), *map(len, sections)], np.uint64),
            *sections,
        ):
            stream.write(section.tobytes())
    filesystem.move(temp_path, path)


class NgramTrie:
    """A shard opened for lookups. Files on a mounted filesystem are memory-mapped; others are read into memory."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            buffer = np.frombuffer(file.read_buffer(), np.uint64)
        num_sections = int(buffer[0])
        hashes, *sections = np.split(
            buffer[1 + num_sections :],
            np.cumsum(buffer[1:num_sections], dtype=np.int64),
        )
        self._hashes = hashes.view(np.int64)
        self._entries = [PackedArray(section) for section in sections[:4]]
        self._pointers, self._values = (
            [EliasFano(section) for section in sections[start::3]] for start in (4, 5)
        )
        self._costs = [PackedArray(section) for section in sections[6::3]]

    def look_up_words(self, hashes: np.ndarray) -> UnigramEntries:
        # Deduplicate and sort: many batches request the same words, and sorted lookups have better cache locality.
        hashes, inverse = factorize(hashes)
        positions = np.searchsorted(self._hashes, hashes)
        found = np.flatnonzero(positions < len(self._hashes))
        found = found[self._hashes[positions[found]] == hashes[found]]
        return UnigramEntries(
            *(
                _scatter(column[positions[found]], found, len(hashes))[inverse]
                for column in self._entries
            )
        )

    def look_up_paths(
        self, paths: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each path matches a stored n-gram of two or more words, and the longest match's cost."""
        query_levels, leaves = build_trie_levels(paths)
        nodes = np.zeros(1, np.int64)
        matched = np.zeros(1, bool)
        cost = np.zeros(1, np.int64)
        for depth, level in enumerate(query_levels):
            found, children = self._descend(depth, nodes, level)
            nodes = _scatter(children + 1, found, len(level.words)) - 1
            matched = matched[level.parents]
            cost = cost[level.parents]
            matched[found], cost[found] = depth > 0, self._costs[depth][children]
        return matched[leaves], cost[leaves]

    def _descend(
        self, depth: int, parent_nodes: np.ndarray, query: TrieLevel
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``query`` nodes that exist in the trie, and their positions.

        ``parent_nodes`` maps each query parent to its trie node, or to -1 if it was not found.
        """
        pointers = self._pointers[depth]
        values = self._values[depth]
        found_parents = np.flatnonzero(parent_nodes >= 0)
        offset, max_value = (
            _scatter(
                values[pointers[parent_nodes[found_parents] + step]],
                found_parents,
                len(parent_nodes),
            )
            for step in (0, 1)
        )
        targets = offset[query.parents] + query.words + 1
        candidates = np.flatnonzero(
            (targets <= max_value[query.parents]) & (query.words != NO_WORD_ID)
        )
        positions, is_match = values.successors(targets[candidates])
        return candidates[is_match], positions[is_match] - 1


def _scatter(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    column = np.zeros(size, np.int64)
    column[indices] = values
    return column


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path, which is not percent-encoded and uses s3a for S3."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
