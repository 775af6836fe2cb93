"""Train a smoothed word n-gram model on a full corpus and score documents with it.

The model is unpruned, so it grows with the corpus and is never loaded on a single machine. It is stored as
a directory of Elias-Fano tries (see ``ngram_trie``). Words are sharded by hash and n-grams by their last two
words, which spreads even the most frequent word's successors across all shards. Each batch of documents
sends its distinct words and n-grams to their shards and aggregates the responses.

A text's tokens are its words (see ``words``) plus one end token, which is also the first word's context.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.llm.arrays import (
    lengths_to_offsets,
    factorize,
    mix,
    fast_mod,
    segment_sums,
    scatter_sum,
)
from wattmart.llm.blocks import (
    Block,
    ReceivedBlocks,
    ShuffleRouter,
    shuffle_to_blocks,
    flat_map_blocks,
    compress_columns,
    shuffle_to_rows,
    filter_by_slot,
    materialize_blocks,
    unpack,
)
from wattmart.llm.kneser_ney import ShardEstimate, Smoothing, adjusted_counts
from wattmart.llm.ngram_trie import (
    QUANTIZATION_STEP,
    NO_WORD_ID,
    TrieLevel,
    NgramTrie,
    UnigramEntries,
    build_trie_levels,
    reconstruct_paths,
    quantise,
    write_trie,
)
from wattmart.llm.tables import releasing_shuffles
from wattmart.llm.words import IDS, WORDS, WordBatches, Words, read_document_ids
from wattmart.llm.workers import schema_with_doc_id
from wattmart.scratch import Scratch
from wattmart.sources.files import Location

NGRAM_ORDER = 3

_VOCABULARY = -3
_COUNTS = -4
_TOKENS = -5
_ROLL_CALL = -6
# Words never contain a newline, so they cannot be confused with the end token.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n")).view(np.int64)
_METADATA_FILE = "model.json"
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a saved model, including its training token count and vocabulary size."""

    path: str
    order: int
    shards: int
    tokens: int
    vocabulary: int
    unknown_cost: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        model_dir = Location(spark, path).qualified()
        return cls(
            **json.loads((model_dir / _METADATA_FILE).read_text())
            | {"path": str(model_dir)}
        )

    def shard_file(self, shard: int) -> str:
        return f"{self.path}/shard-{shard}.trie"

    def open_shard(self, shard: int) -> NgramTrie:
        return NgramTrie(self.shard_file(shard))


class _ShardCounts(NamedTuple):
    """A shard's vocabulary sorted by hash, its n-gram trie levels, and its highest-order n-gram counts."""

    hashes: np.ndarray
    ids: np.ndarray
    word_counts: np.ndarray
    ngram_counts: np.ndarray
    levels: list[TrieLevel]

    def packed(self) -> bytes:
        return compress_columns(
            *self[:-1], *(column for level in self.levels for column in level)
        )

    @classmethod
    def unpacked(cls, data: bytes) -> "_ShardCounts":
        columns = unpack(data)
        return cls(*columns[:4], list(map(TrieLevel, columns[4::2], columns[5::2])))


def fit(docs: DataFrame, path: str, order: int = NGRAM_ORDER) -> LanguageModel:
    """Count every n-gram in ``docs`` (doc_id, text) and write the model to a new directory at ``path``.

    A null text is treated as empty and contributes one end token. Duplicate rows are each counted. An
    empty input produces a model in which every token is out of vocabulary.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    model_dir = Location(docs.sparkSession, path).qualified()
    model_dir.make_folder()
    with Scratch(docs.sparkSession) as scratch:
        num_shards, router, shard_counts = _count_ngrams_by_shard(docs, order, scratch)
        num_tokens, smoothing = _estimate_smoothing(shard_counts, order)
        unknown_cost = int(quantise(smoothing.unigram(np.zeros(1)))[0])
        model = LanguageModel(
            str(model_dir),
            order,
            num_shards,
            num_tokens,
            smoothing.vocabulary,
            unknown_cost,
        )
        _write_shards(shard_counts, model, smoothing, router, scratch)
    (model_dir / _METADATA_FILE).write_new(json.dumps(asdict(model)))
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``score``, the log10 probability of the full text, for each row of ``docs`` (doc_id, text).

    Also returns ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``unigram_score``, the log10 probability
    under a unigram model with add-half smoothing. A null or empty text is scored as a single end token.
    Duplicate rows and null ids are scored like any other row, and extra columns are ignored.
    """

    def request_words(address: int, data: bytes) -> Iterator[Block]:
        hashes = _tokenize_with_end_tokens(data).hashes
        return router.send(address, fast_mod(hashes, model.shards), hashes)

    def look_up_words(received: ReceivedBlocks) -> Iterator[Block]:
        return router.reply(
            received,
            *model.open_shard(received.address).look_up_words(*received.columns(1)),
        )

    def pack_tokens(address: int, data: bytes) -> Iterator[Block]:
        hashes, indices, lengths = _tokenize_with_end_tokens(data)
        yield address, _TOKENS, compress_columns(
            indices, lengths, fast_mod(hashes, model.shards)
        )

    def attach_unigram_entries(received: ReceivedBlocks) -> Iterator[Block]:
        indices, lengths, shard_ids = unpack(received.slots[_TOKENS])
        yield received.address, IDS, received.slots[IDS]
        yield received.address, _TOKENS, compress_columns(
            indices, lengths, *received.answers(shard_ids, len(UnigramEntries._fields))
        )

    def request_ngrams(address: int, data: bytes) -> Iterator[Block]:
        indices, lengths, ids, *_ = unpack(data)
        paths, _ = _count_distinct_ngrams(ids, indices, lengths, model.order)
        return router.send(address, _assign_shards(paths, model.shards), *paths)

    def look_up_ngrams(received: ReceivedBlocks) -> Iterator[Block]:
        return router.reply(
            received,
            *model.open_shard(received.address).look_up_paths(
                received.columns(model.order)
            ),
        )

    scratch = Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as lookup_scratch:
        # Release the word hashes as soon as the lookups finish, before shuffling the tokens.
        with Scratch(docs.sparkSession) as hash_scratch:
            batches = WordBatches.of(docs, hash_scratch)
            router = batches.post(model.shards)
            words = filter_by_slot(batches.blocks, WORDS)
            responses = router.round_trip(
                flat_map_blocks(words, request_words), look_up_words
            )
            staged = materialize_blocks(
                filter_by_slot(batches.blocks, IDS)
                .union(flat_map_blocks(words, pack_tokens))
                .union(responses),
                lookup_scratch,
            )
        enriched = materialize_blocks(
            shuffle_to_blocks(staged, attach_unigram_entries), scratch
        )
    responses = materialize_blocks(
        router.round_trip(
            flat_map_blocks(filter_by_slot(enriched, _TOKENS), request_ngrams),
            look_up_ngrams,
        ),
        scratch,
    )
    return shuffle_to_rows(
        enriched.union(responses),
        lambda received: _aggregate_scores(received, model),
        schema_with_doc_id(docs, _SCORES_SCHEMA),
    )


def _count_ngrams_by_shard(
    docs: DataFrame, order: int, scratch: Scratch
) -> tuple[int, ShuffleRouter, DataFrame]:
    """Return the shard count, the shuffle router, and one block of counts per shard, including empty shards."""

    def send_word_counts(address: int, data: bytes) -> Iterator[Block]:
        hashes, indices, _ = _tokenize_with_end_tokens(data)
        return router.send(
            address, fast_mod(hashes, num_shards), hashes, np.bincount(indices)
        )

    def assign_word_ids(received: ReceivedBlocks) -> Iterator[Block]:
        received_hashes, partial_counts = received.columns(2)
        hashes, indices = factorize(received_hashes)
        counts = scatter_sum(indices, partial_counts)
        ids = np.empty_like(hashes)
        # Interleaving ids across shards gives frequent words small ids without a global sort.
        ids[np.argsort(-counts, kind="stable")] = (
            1 + received.address + num_shards * np.arange(len(ids))
        )
        yield received.address, _VOCABULARY, compress_columns(
            *(column[counts > 0] for column in (hashes, ids, counts))
        )
        yield from router.reply(received, ids[indices])

    def send_ngram_counts(received: ReceivedBlocks) -> Iterator[Block]:
        hashes, indices, lengths = _tokenize_with_end_tokens(received.slots[WORDS])
        (ids,) = received.answers(fast_mod(hashes, num_shards), 1)
        paths, counts = _count_distinct_ngrams(ids, indices, lengths, order)
        return router.send(
            received.address, _assign_shards(paths, num_shards), *paths, counts
        )

    def merge_ngram_counts(received: ReceivedBlocks) -> Iterator[Block]:
        *paths, counts = received.columns(order + 1)
        levels, leaves = build_trie_levels(paths)
        shard_counts = _ShardCounts(
            *unpack(received.slots[_VOCABULARY]), scatter_sum(leaves, counts), levels
        )
        yield received.address, _COUNTS, shard_counts.packed()

    with Scratch(docs.sparkSession) as temp_scratch:
        batches = WordBatches.of(docs, temp_scratch)
        num_shards = batches.owners
        router = batches.post()
        words = filter_by_slot(batches.blocks, WORDS)
        shard_placeholders = docs.sparkSession.range(num_shards).select(
            "id", F.lit(_ROLL_CALL), F.lit(b"")
        )
        routed = router.carry(flat_map_blocks(words, send_word_counts))
        word_id_blocks = materialize_blocks(
            shuffle_to_blocks(routed.union(shard_placeholders), assign_word_ids),
            temp_scratch,
        )
        routed = router.carry(
            shuffle_to_blocks(
                words.union(router.carry(word_id_blocks.filter(F.col("sender") >= 0))),
                send_ngram_counts,
            )
        )
        return (
            num_shards,
            router,
            materialize_blocks(
                shuffle_to_blocks(
                    routed.union(filter_by_slot(word_id_blocks, _VOCABULARY)),
                    merge_ngram_counts,
                ),
                scratch,
            ),
        )


def _estimate_smoothing(shard_counts: DataFrame, order: int) -> tuple[int, Smoothing]:
    """Return the number of training tokens and the smoothing parameters estimated from the counts of counts."""

    def build_count_histogram(
        _: int, data: bytes
    ) -> Iterator[tuple[int, int, int, int]]:
        shard = _ShardCounts.unpacked(data)
        for length, counts in enumerate(
            [shard.word_counts, *adjusted_counts(shard.levels, shard.ngram_counts)], 1
        ):
            buckets = np.minimum(counts, 5)
            for count, bucket_totals in enumerate(
                zip(np.bincount(buckets), scatter_sum(buckets, counts), strict=True)
            ):
                yield length, count, *bucket_totals

    histograms = flat_map_blocks(
        shard_counts,
        build_count_histogram,
        "length int, count int, ngrams long, occurrences long",
    )
    totals = (
        histograms.groupBy("length", "count").sum("ngrams", "occurrences").collect()
    )
    num_tokens = sum(occurrences for length, *_, occurrences in totals if length == 1)
    return num_tokens, Smoothing.estimate(
        {(length, count): ngrams for length, count, ngrams, _ in totals}, order
    )


def _write_shards(
    shard_counts: DataFrame,
    model: LanguageModel,
    smoothing: Smoothing,
    router: ShuffleRouter,
    scratch: Scratch,
) -> None:
    """Aggregate each context's partial sums across shards, then write one trie per shard."""

    def prepare_shard(data: bytes) -> tuple[_ShardCounts, ShardEstimate, np.ndarray]:
        shard = _ShardCounts.unpacked(data)
        estimate = ShardEstimate(shard.ids, shard.levels, shard.ngram_counts, smoothing)
        return shard, estimate, fast_mod(mix(estimate.keys), model.shards)

    def send_partial_sums(address: int, data: bytes) -> Iterator[Block]:
        _, estimate, shard_ids = prepare_shard(data)
        return router.send(address, shard_ids, estimate.keys, *estimate.shares())

    def write_shard(received: ReceivedBlocks) -> list[Block]:
        shard, estimate, shard_ids = prepare_shard(received.slots[_COUNTS])
        word_costs, backoffs, costs = estimate.costs(*received.answers(shard_ids, 2))
        entries = UnigramEntries(shard.ids, shard.word_counts, word_costs, backoffs)
        write_trie(
            model.shard_file(received.address),
            shard.hashes,
            entries,
            shard.levels,
            costs,
        )
        return []

    totals = materialize_blocks(
        router.totals(flat_map_blocks(shard_counts, send_partial_sums), values=2),
        scratch,
    )
    with releasing_shuffles(shard_counts.sparkSession):
        shuffle_to_blocks(shard_counts.union(totals), write_shard).write.format(
            "noop"
        ).mode("append").save()


def _aggregate_scores(received: ReceivedBlocks, model: LanguageModel) -> list:
    """Sum token costs per document. A token's cost is that of its longest stored n-gram plus its unigram back-off."""
    indices, lengths, *columns = unpack(received.slots[_TOKENS])
    unigrams = UnigramEntries(*columns)
    starts = lengths_to_offsets(lengths)[:-1]
    paths, ngram_indices = _distinct_ngrams(unigrams.ids, indices, lengths, model.order)
    matched, costs = (
        column[ngram_indices]
        for column in received.answers(_assign_shards(paths, model.shards), 2)
    )

    is_known = unigrams.counts > 0
    unigram_costs = np.where(is_known, unigrams.costs, model.unknown_cost)
    costs = (
        np.where(matched, costs, unigram_costs[indices]) + unigrams.backoffs[indices]
    )
    unigram_log_probs = np.log10(
        (unigrams.counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    )
    scores = np.add.reduceat(
        unigram_log_probs[indices], starts
    ), -QUANTIZATION_STEP * segment_sums(costs, lengths)
    return [
        read_document_ids(received),
        lengths,
        segment_sums(is_known[indices], lengths),
        *scores,
    ]


def _tokenize_with_end_tokens(data: bytes) -> Words:
    words = Words.unpacked(data)
    indices = np.insert(words.places, np.cumsum(words.lengths), len(words.hashes))
    return Words(np.append(words.hashes, _END_TOKEN_HASH), indices, words.lengths + 1)


def _distinct_ngrams(
    ids: np.ndarray, indices: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return trie paths for the distinct n-grams in ``ids[indices]``, and the index of the one ending at each token."""
    # Batch-local ranks are small enough to pack the last two words into a single sort key.
    vocabulary, (previous, words, *context) = _rank_encode_ngrams(
        ids, indices, lengths, order
    )
    bits = len(vocabulary).bit_length()
    levels, ngram_indices = build_trie_levels([previous << bits | words, *context])
    bigrams, *earlier = reconstruct_paths(levels)
    return [
        vocabulary[column]
        for column in (bigrams >> bits, bigrams & ((1 << bits) - 1), *earlier)
    ], ngram_indices


def _count_distinct_ngrams(
    ids: np.ndarray, indices: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the same paths as ``_distinct_ngrams``, with counts. Uses a single sort if a path fits in an int64."""
    vocabulary, columns = _rank_encode_ngrams(ids, indices, lengths, order)
    bits = len(vocabulary).bit_length()
    if bits * order > 63:
        paths, ngram_indices = _distinct_ngrams(ids, indices, lengths, order)
        return paths, np.bincount(ngram_indices)
    keys, counts = np.unique(
        reduce(lambda key, column: key << bits | column, columns), return_counts=True
    )
    return [
        vocabulary[keys >> bits * position & ((1 << bits) - 1)]
        for position in reversed(range(order))
    ], counts


def _rank_encode_ngrams(
    ids: np.ndarray, indices: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the batch's distinct ids and the rank-encoded path ending at each token. NO_WORD_ID maps to itself."""
    vocabulary, ranks = factorize(np.append(ids, NO_WORD_ID))
    words = ranks[indices]
    # Each text's end token also serves as the context for the first word of the next text.
    context = [np.roll(words, 1)]
    starts = lengths_to_offsets(lengths)[:-1]
    for _ in range(order - 2):
        context.append(np.roll(context[-1], 1))
        context[-1][starts] = NO_WORD_ID
    return vocabulary, [context[0], words, *context[1:]]


def _assign_shards(paths: list[np.ndarray], num_shards: int) -> np.ndarray:
    return fast_mod(mix(mix(paths[0], paths[1])), num_shards)
