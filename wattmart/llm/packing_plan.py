"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate the
patterns of a few lengths that fill a sequence, solve for each pattern's repeat count, and round. To keep
the problem small, similar lengths are bucketed for the fit, and each pattern is then instantiated with
the exact lengths that fill it best. Chunks left over after rounding are packed by best-fit decreasing.

The planner works on counts only, so the problem size depends on the sequence length, not the corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

NUM_LENGTH_BUCKETS = 256
MAX_PATTERN_DEPTH = 3


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` sequences, with ``contents`` as ordered (length, copies) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def filled(self) -> int:
        return sum(length * copies for length, copies in self.contents)


def plan_packing_patterns(
    histogram: np.ndarray, max_depth: int = MAX_PATTERN_DEPTH
) -> list[PackingPattern]:
    """Return patterns with exactly ``histogram[n]`` slots of each length n. The last index is the capacity."""
    remaining = histogram.astype(np.int64)
    capacity = len(remaining) - 1
    num_buckets = min(NUM_LENGTH_BUCKETS, capacity)
    length_to_bucket = np.rint(np.arange(capacity + 1) * num_buckets / capacity).astype(
        np.int64
    )
    bucket_patterns = list(_integer_partitions(num_buckets, max_depth, num_buckets))

    packing_matrix = np.zeros((num_buckets + 1, len(bucket_patterns)))
    for column, bucket_pattern in enumerate(bucket_patterns):
        np.add.at(packing_matrix[:, column], list(bucket_pattern), 1)
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix, np.bincount(length_to_bucket, remaining)
        )
    ).astype(np.int64)

    patterns = []
    for column in np.flatnonzero(repeats):
        candidate_lengths = [
            np.flatnonzero(length_to_bucket == bucket)
            for bucket in bucket_patterns[column]
        ]
        patterns += _allocate_patterns(
            candidate_lengths, int(repeats[column]), remaining
        )
    return _best_fit_decreasing(remaining, patterns)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    The solution has at most as many positive entries as the matrix has rows, which limits rounding error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, np.int64)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    last_error = np.inf
    while True:
        residual = target - matrix[:, active] @ solution[active]
        neg_gradient = residual @ matrix
        error = residual @ residual
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance or error >= last_error:
            return solution
        active = np.append(active, neg_gradient.argmax())
        last_error = error
        while True:
            columns = matrix[:, active]
            current = solution[active]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (unconstrained > 0).all():
                solution[active] = unconstrained
                break
            # Step towards the unconstrained solution until a coefficient hits zero, then drop it from the active set.
            max_steps = np.where(
                unconstrained > 0,
                np.inf,
                current / np.maximum(current - unconstrained, 1e-30),
            )
            solution[active] = np.where(
                max_steps > max_steps.min(),
                current + max_steps.min() * (unconstrained - current),
                0,
            )
            active = active[max_steps > max_steps.min()]


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield each partition of ``total`` into at most ``max_parts`` non-increasing integers up to ``max_value``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def _allocate_patterns(
    candidate_lengths: list[np.ndarray], repeats: int, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Fill up to ``repeats`` sequences with one length per candidate array, fullest first. Mutates ``remaining``."""
    capacity = len(remaining) - 1
    while repeats:
        grid = [
            axis.ravel()
            for axis in np.meshgrid(
                *(lengths[remaining[lengths] > 0] for lengths in candidate_lengths)
            )
        ]
        available = reduce(
            np.minimum,
            (remaining[axis] // sum(other == axis for other in grid) for axis in grid),
        )
        filled = np.where((available > 0) & (sum(grid) <= capacity), sum(grid), 0)
        if not filled.any():
            return
        best = np.lexsort((available, filled))[-1]
        contents = Counter(int(axis[best]) for axis in grid)
        allocated = min(repeats, int(available[best]))
        for length, copies in contents.items():
            remaining[length] -= copies * allocated
        repeats -= allocated
        yield PackingPattern(tuple(contents.items()), allocated)


def _best_fit_decreasing(
    remaining: np.ndarray, patterns: list[PackingPattern]
) -> list[PackingPattern]:
    """Pack the ``remaining`` lengths, longest first, into the tightest fit, updating identical sequences in bulk."""
    capacity = len(remaining) - 1
    by_free_space: list[list[PackingPattern]] = [[] for _ in remaining]
    for pattern in patterns:
        by_free_space[capacity - pattern.filled].append(pattern)

    for length in range(capacity, 0, -1):
        pending = int(remaining[length])
        while pending:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            target = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else PackingPattern((), pending)
            )
            copies = min(free_space // length, pending)
            repeats = min(target.repeats, pending // copies)
            by_free_space[free_space - copies * length].append(
                PackingPattern((*target.contents, (length, copies)), repeats)
            )
            if target.contents and repeats < target.repeats:
                by_free_space[free_space].append(
                    PackingPattern(target.contents, target.repeats - repeats)
                )
            pending -= copies * repeats
    return [pattern for group in by_free_space for pattern in group]
