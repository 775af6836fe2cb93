"""NumPy helpers for ragged and keyed arrays inside a task."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries in a row, without a copy, and the bounds between them."""
    wide = values.cast(pa.large_binary())
    _, bounds, data = wide.buffers()
    offsets = np.frombuffer(bounds, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``: the stretches of ``data`` between neighbouring offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    bounds[1:] = lengths
    return np.cumsum(bounds, out=bounds)


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these lengths, the number of its run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of the integers in each of the runs of these lengths."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit integers in ascending order, and each key's place among them."""
    if not len(keys):
        return np.unique(keys, return_inverse=True)
    # A plain sort of key and position in one integer is several times faster than an indirect sort.
    bits = len(keys).bit_length()
    cut = max(max(int(keys.max()), -int(keys.min())).bit_length() + bits - 63, 0)
    narrow = np.min_scalar_type(len(keys))
    both = (keys >> cut) << bits if cut else keys << bits
    both |= np.arange(len(keys), dtype=narrow)
    both.sort()
    order = both & ((1 << bits) - 1)
    # Memory sets the pace from here on, so arrays are used again and places are scattered as narrow integers.
    ordered = (
        keys.take(order, out=both, mode="clip")
        if cut
        else np.right_shift(both, bits, out=both)
    )
    if cut and (ordered[1:] < ordered[:-1]).any():
        # Only keys that differ in the bits cut off are out of place, and a merge sort soon settles those.
        settled = np.argsort(ordered, kind="stable")
        order, ordered = order[settled], ordered[settled]
    is_new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    ranks = is_new.astype(narrow)
    places = np.empty(len(keys), narrow)
    places[order] = np.cumsum(ranks, dtype=narrow, out=ranks)
    return ordered.compress(is_new), np.subtract(places, 1, out=order)


def scatter_sum(places: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    """The sum of the integer ``values`` at each place."""
    return np.bincount(places, values, size).astype(np.int64)


def mix(state: np.ndarray, value: np.ndarray | int = 0) -> np.ndarray:
    """One step of a 64-bit hash over a sequence of integers."""
    scrambled = state.view(np.uint64) * _GOLDEN_RATIO
    scrambled ^= scrambled >> 32
    mixed = scrambled.view(np.int64)
    mixed += value
    return mixed


def fast_mod(keys: np.ndarray, divisor: int) -> np.ndarray:
    """``keys % divisor`` by way of the quotient, which NumPy finds several times faster."""
    multiples = keys // divisor
    multiples *= divisor
    return np.subtract(keys, multiples, out=multiples)
