"""Interpolated modified Kneser-Ney estimates for the n-grams of one shard.

The formulas follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). N-grams are sharded by their last two words, so each shard can count left extensions
locally. Context totals span all shards: each shard emits partial sums by key and receives the global
totals.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from wattmart.llm.arrays import lengths_to_offsets, factorize, mix, scatter_sum
from wattmart.llm.ngram_trie import NO_WORD_ID, TrieLevel, reconstruct_paths, quantise

# Discounts are stored as fixed-point integers so that their sums are exact.
_FIXED_POINT_SCALE = 1000
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Smoothing:
    """Corpus-wide smoothing parameters. ``discounts[n - 2][c]`` applies to n-grams with count c, capped at 3."""

    discounts: tuple[tuple[int, ...], ...]
    bigrams: int
    vocabulary: int

    @classmethod
    def estimate(
        cls, counts_of_counts: Mapping[tuple[int, int], int], order: int
    ) -> "Smoothing":
        """Estimate the discounts from the number of n-grams for each (length, count)."""
        discounts = []
        for length in range(2, order + 1):
            n = [counts_of_counts.get((length, count), 0) for count in range(5)]
            estimates = [
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
                if all(n[1:])
            ]
            is_valid = estimates and min(estimates) > 1 / _FIXED_POINT_SCALE
            discounts.append(
                tuple(
                    round(_FIXED_POINT_SCALE * d)
                    for d in (0, *(estimates if is_valid else _DEFAULT_DISCOUNTS))
                )
            )
        vocab_size, num_bigrams = (
            sum(n for (length, _), n in counts_of_counts.items() if length == k)
            for k in (1, 2)
        )
        return cls(tuple(discounts), num_bigrams, vocab_size)

    def unigram(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities from continuation counts. Unknown words share one entry with count 0."""
        return (continuation_counts + 0.5) / (
            self.bigrams + 0.5 * (self.vocabulary + 1)
        )


def adjusted_counts(
    levels: Sequence[TrieLevel], leaf_counts: np.ndarray
) -> list[np.ndarray]:
    """Return the Kneser-Ney adjusted counts for bigrams and higher orders.

    Lower-order n-grams use their number of distinct left extensions. At the start of a text there are
    no left extensions, so raw occurrence counts are used instead.
    """
    counts = [leaf_counts]
    for level in reversed(levels[2:]):
        counts.insert(
            0,
            scatter_sum(
                level.parents, np.where(level.words == NO_WORD_ID, counts[0], 1)
            ),
        )
    return counts


class ShardEstimate:
    """Computes smoothed estimates for one shard's words and n-grams.

    The shard contributes a partial sum for each of its ``keys``, or 0 if it only needs to read the total.
    """

    def __init__(
        self,
        ids: np.ndarray,
        levels: Sequence[TrieLevel],
        leaf_counts: np.ndarray,
        smoothing: Smoothing,
    ):
        self._levels, self._smoothing = levels, smoothing
        self._tallies = contributions = {
            "word": (_word_key(ids), 0, 0),
            "word as context": (_context_key(ids), 0, 0),
            "predicted": (_word_key(levels[1].words), 1, 0),
        }
        for depth, count in enumerate(adjusted_counts(levels, leaf_counts), 1):
            previous, predicted, *earlier = reconstruct_paths(levels[: depth + 1])
            discount = np.array(smoothing.discounts[depth - 1])[np.minimum(count, 3)]
            # The first level holds each single-word context once, so its bigrams can share that key's index.
            context_keys = (
                _context_key(previous, *earlier)
                if earlier
                else _context_key(levels[0].words)
            )
            contributions["context", depth] = (context_keys, count, discount)
            if depth < len(levels) - 1:
                contributions["as context", depth] = (
                    _context_key(predicted, previous, *earlier),
                    0,
                    0,
                )

        # Single-word keys are small integers and the rest are hashes. Sorting each kind separately is faster.
        single_word_names = ["word", "word as context", "predicted", ("context", 1)]
        self.keys = np.zeros(0, np.int64)
        self._places = {}
        for names in filter(
            None,
            (
                single_word_names,
                [name for name in contributions if name not in single_word_names],
            ),
        ):
            keys, indices = factorize(
                np.concatenate([contributions[name][0] for name in names])
            )
            offsets = lengths_to_offsets(
                np.array([len(contributions[name][0]) for name in names])
            )
            self._places.update(
                zip(
                    names,
                    np.split(indices + len(self.keys), offsets[1:-1]),
                    strict=True,
                )
            )
            self.keys = np.append(self.keys, keys)
        self._places["context", 1] = self._places["context", 1][levels[1].parents]

    def shares(self) -> list[np.ndarray]:
        """Return this shard's partial sums of counts and discounts for each key."""
        counts, discounts = np.zeros((2, len(self.keys)), np.int64)
        for name, (_, count, discount) in self._tallies.items():
            for total, values in ((counts, count), (discounts, discount)):
                if np.any(values):
                    np.add.at(total, self._places[name], values)
        return [counts, discounts]

    def costs(
        self, counts: np.ndarray, discounts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Compute unigram costs, unigram back-off costs and per-level n-gram costs from the global totals.

        Each n-gram's cost includes its own back-off cost and subtracts the one already charged for its context.
        A text's total is unchanged, but each token can be scored without knowing what the previous one matched
        (Heafield, Koehn and Lavie, "Language Model Rest Costs and Space-Efficient Storage", 2012).
        """
        indices = self._places
        unigram = self._smoothing.unigram
        weights = np.divide(
            discounts,
            _FIXED_POINT_SCALE * counts,
            out=np.ones(len(counts)),
            where=discounts > 0,
        )
        backoffs = quantise(weights)
        net_backoff = np.zeros_like(self._levels[0].words)
        probability = unigram(counts[indices["predicted"]])
        costs = [net_backoff]
        for depth, level in enumerate(self._levels[1:], 1):
            (_, count, discount), context = (
                self._tallies["context", depth],
                indices["context", depth],
            )
            lower_order = probability[level.parents] if depth > 1 else probability
            probability = (count - discount / _FIXED_POINT_SCALE) / counts[
                context
            ] + weights[context] * lower_order
            ngram_backoff = (
                backoffs[indices["as context", depth]]
                if ("as context", depth) in indices
                else 0
            )
            net_backoff = net_backoff[level.parents] + ngram_backoff - backoffs[context]
            costs.append(quantise(probability) + net_backoff)
        return (
            quantise(unigram(counts[indices["word"]])),
            backoffs[indices["word as context"]],
            costs,
        )


def _word_key(ids: np.ndarray) -> np.ndarray:
    return 2 * ids + 1


def _context_key(last_ids: np.ndarray, *earlier_ids: np.ndarray) -> np.ndarray:
    return reduce(mix, earlier_ids, 2 * last_ids)
