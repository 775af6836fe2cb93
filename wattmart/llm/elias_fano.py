"""Compressed integer arrays with vectorized, in-place random access.

Each structure is stored as a single array of 64-bit words, which may be a view of a memory-mapped file.
"""

from functools import cached_property

import numpy as np

from wattmart.llm.arrays import lengths_to_offsets

# Lookup table from (byte, rank) to the position of the set bit with that rank in the byte.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).ravel()
# Decoding this many values sequentially costs about as much as one random-access lookup.
_DECODED_PER_LOOKUP = 8


class PackedArray:
    """Integers bit-packed to the minimum width for their range, which must be less than 2^57."""

    def __init__(self, words: np.ndarray):
        self._width, self._least = words[:2].view(np.int64).tolist()
        # Overlapping 64-bit windows, one per byte offset, so that a single read covers any value.
        self._windows = np.ndarray(8 * len(words) - 23, "<i8", words, 16, (1,))

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - min_value).bit_length()
        if width > 57:
            raise ValueError("values must lie less than 2^57 apart")
        bit_offsets = np.arange(len(values)) * width + 128
        words = np.zeros(len(values) * width // 64 + 4, np.uint64)
        bits = (values - min_value).astype(np.uint64)
        shifts = (bit_offsets & 63).astype(np.uint64)
        np.add.at(words, bit_offsets >> 6, bits << shifts)
        np.add.at(words, (bit_offsets >> 6) + 1, bits >> 1 >> (63 - shifts))
        words[:2].view(np.int64)[:] = width, min_value
        return words

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        values = self._windows[bit_offsets >> 3]
        bit_offsets &= 7
        values >>= bit_offsets
        values &= (1 << self._width) - 1
        values += self._least
        return values


class EliasFano:
    """Elias-Fano encoding of n sorted integers up to u, in about 3 + log2(u / n) bits each including the select index.

    The low bits of each value are bit-packed. The high bits are unary-coded: value i sets bit ``high + i``.
    Large lookup batches decode the whole array in one pass; small batches read only the requested values.
    """

    def __init__(self, words: np.ndarray):
        self._size, self._low_bits, self._greatest, num_upper_words = words[:4].tolist()
        self._upper = words[4 : 4 + num_upper_words]
        index_slice = slice(
            4 + num_upper_words, 4 + num_upper_words + num_upper_words // 2
        )
        self._ones_before = words[index_slice].view(np.uint32)
        self._lower = PackedArray(words[index_slice.stop :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        size = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(size, 1)).bit_length() - 1, 0)
        bits = np.zeros(((max_value + 1 >> low_bits) + size) // 128 * 128 + 128, bool)
        bits[(values >> low_bits) + np.arange(size)] = True
        upper = np.packbits(bits, bitorder="little").view(np.uint64)
        ones_before = (
            lengths_to_offsets(np.bitwise_count(upper))[:-1]
            .astype(np.uint32)
            .view(np.uint64)
        )
        header = np.array([size, low_bits, max_value, len(upper)], np.uint64)
        return np.concatenate(
            [
                header,
                upper,
                ones_before,
                PackedArray.encode(values & ((1 << low_bits) - 1)),
            ]
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        if self._pays_to_decode(len(positions)):
            return self._decoded[positions]
        high = (
            _select(self._upper, self._ones_before, positions, of_zeros=False)
            - positions
        )
        return high << self._low_bits | self._lower[positions]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match.

        Zeros in the upper bits delimit the bucket of values sharing the target's high bits, which is binary searched.
        """
        if self._pays_to_decode(len(targets)):
            positions = np.searchsorted(self._decoded, targets)
            return positions, self._decoded.take(positions, mode="clip") == targets
        targets = np.minimum(targets, self._greatest + 1)
        high = targets >> self._low_bits
        low = targets & ((1 << self._low_bits) - 1)
        start = np.where(high > 0, self._values_up_to(np.maximum(high - 1, 0)), 0)
        end = self._values_up_to(high)
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            left = start[active]
            right = end[active]
            target_low = low[active]
            mid = (left + right) >> 1
            mid_low = self._lower[mid]
            is_match[active[mid_low == target_low]] = True
            left = np.where(mid_low < target_low, mid + 1, left)
            right = np.where(mid_low < target_low, right, mid)
            start[active], end[active] = left, right
            active = active[left < right]
        return start, is_match

    def _pays_to_decode(self, num_lookups: int) -> bool:
        return 0 < self._size <= num_lookups * _DECODED_PER_LOOKUP

    @cached_property
    def _decoded(self) -> np.ndarray:
        positions = np.arange(self._size)
        values = np.flatnonzero(
            np.unpackbits(self._upper.view(np.uint8), bitorder="little").view(bool)
        )
        values -= positions
        values <<= self._low_bits
        values |= self._lower[positions]
        return values

    def _values_up_to(self, high: np.ndarray) -> np.ndarray:
        return _select(self._upper, self._zeros_before, high, of_zeros=True) - high

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return np.arange(len(self._upper), dtype=np.uint32) * 64 - self._ones_before


def _select(
    words: np.ndarray, prefix_counts: np.ndarray, ranks: np.ndarray, of_zeros: bool
) -> np.ndarray:
    """Return the positions of the ones (or zeros) with the given ranks, using their count before each word."""
    index = np.searchsorted(prefix_counts, ranks.astype(np.uint32), "right") - 1
    word = ~words[index] if of_zeros else words[index]
    rank = (ranks - prefix_counts[index]).astype(np.uint8)
    bit_offset = np.zeros(len(ranks), np.uint8)
    for half_dtype in (np.uint32, np.uint16, np.uint8):
        popcount = np.bitwise_count(word.astype(half_dtype))
        in_upper_half = (rank >= popcount).view(np.uint8)
        shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
        word = (word >> shift).astype(half_dtype)
        rank = rank - in_upper_half * popcount
        bit_offset = bit_offset + shift
    return (index << 6) + bit_offset + _SELECT_IN_BYTE[word.astype(np.intp) << 3 | rank]
