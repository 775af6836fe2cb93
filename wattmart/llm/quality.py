"""Quality filtering with a hashed n-gram likelihood ratio, using only built-in Spark SQL functions.

Two multinomials over hashed unigrams and bigrams are fitted: one on trusted documents and one on the
whole raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A
document's score is its mean log-likelihood ratio per n-gram. A document is kept if it passes the length
and repetition heuristics and its score meets a fixed threshold; there is no random sampling.

The model is a single weight per hash bucket, so each row is scored independently.
"""

import math
import operator
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.llm.expressions import constant_array, let, total, normalize_text
from wattmart.llm.tables import releasing_shuffles

NUM_BUCKETS = 1 << 14
SMOOTHING_PRIOR = 10.0
SCORE_THRESHOLD = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Java regex matches a list of literal characters with one table lookup, but tests ranges and named classes one by one.
_SPACES = r" \t\n\x0B\f\r"
_PUNCTUATION = re.escape(string.punctuation)
_WORD_PATTERN = f"[^{_SPACES}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]+"
# A run of ASCII punctuation is a separate token, so that noise tokenizes the same way in every language.
_TOKEN_PATTERN = f"[^{_SPACES}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_REPEAT_NGRAM_SIZE = 3
# Weights are stored as fixed-point integers with this many units per nat, so their sums are exact.
_FIXED_POINT_SCALE = 10_000


@dataclass(frozen=True)
class QualityModel:
    """The log-ratio of trusted to raw n-gram probability for each hash bucket."""

    weights: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean trusted-to-raw log-likelihood ratio in nats per n-gram, or 0 if there are no n-grams."""
        weights = constant_array(self.weights)

        def ngram_weight(*ngram: Column) -> Column:
            return weights[_hash_bucket(len(self.weights), *ngram)]

        def mean_weight(tokens: Column) -> Column:
            bigram_weights = F.transform(
                _next_tokens(tokens), lambda token, i: ngram_weight(tokens[i], token)
            )
            return (
                (total(tokens, ngram_weight) + total(bigram_weights))
                / F.greatest(2 * F.size(tokens) - 1, F.lit(1))
                / _FIXED_POINT_SCALE
            )

        return let(_tokens(text), mean_weight)


def fit(
    trusted: DataFrame,
    raw: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    prior: float = SMOOTHING_PRIOR,
) -> QualityModel:
    """Fit a model on the n-grams in the ``text`` column of both tables. Collects at most two rows per bucket.

    Texts are deduplicated so that a good text is not penalized for being copied often. Both multinomials
    get the same additive smoothing, equivalent to ``prior`` pseudocounts per bucket of the smaller table.
    Sparse buckets therefore have weights near 0, and all weights are 0 if either table is empty.
    """
    texts = trusted.select("text", F.lit(True).alias("trusted")).union(
        raw.select("text", F.lit(False))
    )
    trusted_counts, raw_counts = _count_ngrams_by_bucket(texts.distinct(), num_buckets)
    return _model_from_counts(trusted_counts, raw_counts, prior)


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    prior: float = SMOOTHING_PRIOR,
) -> QualityModel:
    """Like ``fit``, with ``docs`` as the raw corpus and texts with any good, non-toxic label as the trusted set.

    ``labels`` has columns doc_id, quality and toxic; a null id matches no label. Texts are deduplicated by
    hash, so they are shuffled and tokenized only once.
    """
    trusted_ids = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    trusted_hashes = (
        hashed.join(trusted_ids.distinct(), "doc_id", "semi")
        .select("hash")
        .distinct()
        .withColumn("good", F.lit(True))
    )
    deduplicated = hashed.drop("doc_id").dropDuplicates(["hash"])
    texts = deduplicated.join(trusted_hashes, "hash", "left").select(
        "text", F.col("good").isNotNull().alias("trusted")
    )
    trusted_counts, other_counts = _count_ngrams_by_bucket(texts, num_buckets)
    return _model_from_counts(
        trusted_counts, list(map(operator.add, trusted_counts, other_counts)), prior
    )


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute text metrics, a ``score`` and a ``kept`` flag for each row of ``docs`` (doc_id, text).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a trigram that occurs more than once in the text.
    ``base_failed`` flags texts with fewer than 50 words or with more than half of their words repeated.

    A null text is treated as empty: its metrics are 0 and it is rejected. The threshold is inclusive.
    Duplicate rows and null ids are scored like any other row. Extra columns are ignored.
    """
    text = normalize_text("text")
    scored = docs.select(
        "doc_id",
        F.inline(F.array(let(text, _text_metrics))),
        model.score(text).alias("score"),
    )
    fails_heuristics = _fails_heuristics(F.col("n_words"), F.col("n_repeat_words"))
    is_kept = ~fails_heuristics & (F.col("score") >= threshold)
    return scored.select(
        *scored.columns[:-1],
        fails_heuristics.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_documents`` flags as ``kept``, with all columns unchanged."""
    text = normalize_text("text")
    fails_heuristics = let(
        _words(text),
        lambda words: _fails_heuristics(F.size(words), _count_repeated_words(words)),
    )
    return docs.filter(~fails_heuristics & (model.score(text) >= threshold))


def _count_ngrams_by_bucket(
    texts: DataFrame, num_buckets: int
) -> tuple[list[int], list[int]]:
    """Return per-bucket n-gram counts for the ``trusted`` texts and for the rest.

    Tokens are exploded before hashing because Spark uses codegen for row expressions but interprets lambdas.
    """
    token = F.col("token")
    next_token = F.col("follower")
    tokenized = texts.select(
        "trusted", F.explode(F.array(_tokens(normalize_text("text")))).alias("token")
    )
    pairs = tokenized.select(
        "trusted", F.inline(F.arrays_zip(token, _next_tokens(token).alias("follower")))
    )
    ngram_buckets = F.array(
        _hash_bucket(num_buckets, token),
        F.when(next_token.isNotNull(), _hash_bucket(num_buckets, token, next_token)),
    )
    ngrams = pairs.select("trusted", F.explode(ngram_buckets).alias("bucket")).filter(
        F.col("bucket").isNotNull()
    )
    counts = {True: [0] * num_buckets, False: [0] * num_buckets}
    with releasing_shuffles(texts.sparkSession):
        for is_trusted, bucket, count in (
            ngrams.groupBy("trusted", "bucket").count().collect()
        ):
            counts[is_trusted][bucket] = count
    return counts[True], counts[False]


def _model_from_counts(
    trusted_counts: list[int], raw_counts: list[int], prior: float
) -> QualityModel:
    trusted_total = sum(trusted_counts)
    raw_total = sum(raw_counts)
    if not trusted_total or not raw_total:
        return QualityModel((0,) * len(raw_counts))
    smoothing = prior / min(trusted_total, raw_total)
    ratios = (
        (trusted / trusted_total + smoothing) / (raw / raw_total + smoothing)
        for trusted, raw in zip(trusted_counts, raw_counts, strict=True)
    )
    return QualityModel(
        tuple(round(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios)
    )


def _fails_heuristics(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("long")
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _next_tokens(tokens: Column) -> Column:
    return F.slice(tokens, 2, F.size(tokens))


def _hash_bucket(num_buckets: int, *ngram: Column) -> Column:
    return F.pmod(F.hash(*ngram), F.lit(num_buckets))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _text_metrics(text: Column) -> Column:
    def compute_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, _SYMBOL_PATTERN, "")),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(_words(text), compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting (n-gram, position) entries to make duplicates adjacent.

    A cheap first pass on hashes leaves only a few candidates to compare word for word.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]

    def find_hash_duplicates(starts: Column) -> Column:
        entries = F.transform(
            starts,
            lambda start: F.shiftleft(F.hash(*ngram_at(start)).cast("long"), 32)
            + start,
        )
        duplicates = _filter_duplicate_prefixes(
            entries, lambda entry: F.shiftright(entry, 32)
        )
        return F.transform(
            duplicates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int")
        )

    def find_exact_duplicates(starts: Column) -> Column:
        entries = F.transform(
            starts,
            lambda start: F.concat_ws(" ", *ngram_at(start), start.cast("string")),
        )
        duplicates = _filter_duplicate_prefixes(
            entries, lambda entry: F.substring_index(entry, " ", _REPEAT_NGRAM_SIZE)
        )
        return F.transform(
            duplicates, lambda entry: F.substring_index(entry, " ", -1).cast("int")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(_REPEAT_NGRAM_SIZE)
                ),
            )
        )

    repeated_starts = F.sort_array(
        find_exact_duplicates(
            find_hash_duplicates(
                F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE)
            )
        )
    )
    return F.when(
        F.size(words) >= _REPEAT_NGRAM_SIZE, let(repeated_starts, count_covered_words)
    ).otherwise(0)


def _filter_duplicate_prefixes(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the entries that share a prefix with at least one other entry."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def keep_adjacent_duplicates(keys: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: (keys[i] == F.get(keys, i - 1))
                | (keys[i] == F.get(keys, i + 1)),
            )

        return let(
            F.transform(sorted_entries, lambda entry: get_prefix(entry)),
            keep_adjacent_duplicates,
        )

    return let(F.sort_array(entries), filter_sorted)
