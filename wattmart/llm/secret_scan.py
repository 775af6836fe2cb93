"""Detect and redact credentials, using only built-in Spark SQL functions.

Three regex rules detect secrets by their format or context. Any other long run of key characters is
scored by two first-order character Markov chains, one trained on random strings and one on ordinary
identifiers. It is flagged as a secret if it is much more likely under the first.

Each row is scanned independently, with no shuffle. Spans are code point offsets with an exclusive end.
"""

import codecs
import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.llm.expressions import (
    constant_array,
    let,
    match_spans,
    prefix_scan,
    total,
    normalize_text,
)

RANDOMNESS_THRESHOLD = 10.0
MASK = "[SECRET]"
RANDOM_KIND = "random"

# Each rule is (kind, regex, capture group containing the secret, minimum length of that group).
DETECTION_RULES = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
)

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = _KEY_CHARACTER + "{16,}"
_NUM_ASCII_CODES = 128
# Weights are stored as fixed-point integers with this many units per nat, so their sums are exact.
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class RandomnessModel:
    """The log-ratio of the two chains' transition probabilities for each pair of ASCII codes."""

    weights: tuple[int, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a run of key characters being random versus an identifier."""
        weights = constant_array(self.weights)
        return (
            total(_char_transitions(token), lambda transition: weights[transition])
            / _FIXED_POINT_SCALE
        )


def fit(samples: DataFrame, smoothing: float = 0.05) -> RandomnessModel:
    """Train both Markov chains on ``samples`` (text, is_random). Collects one count per label and transition.

    Transition probabilities are interpolated with a uniform distribution of weight ``smoothing``, which
    bounds the influence of a single rare character. Rows with a null text or label are ignored.
    """
    labelled = samples.filter(F.col("is_random").isNotNull())
    runs = F.regexp_extract_all(normalize_text("text"), F.lit(_KEY_CHARACTER + "+"), 0)
    tokens = labelled.select(
        F.col("is_random").cast("boolean"), F.explode(runs).alias("token")
    )
    transitions = tokens.select(
        "is_random", F.explode(_char_transitions(F.col("token"))).alias("step")
    )
    counts = {
        (label, transition): count
        for label, transition, count in transitions.groupBy("is_random", "step")
        .count()
        .collect()
    }

    def transition_probs(label: bool, row: list[int]) -> list[float]:
        row_counts = [
            counts.get((label, transition), 0) + 1 / len(row) for transition in row
        ]
        return [
            (1 - smoothing) * count / sum(row_counts) + smoothing / len(row)
            for count in row_counts
        ]

    weights = [0] * _NUM_ASCII_CODES**2
    for previous in (0, *map(ord, _ALPHABET)):
        row = [previous * _NUM_ASCII_CODES + ord(character) for character in _ALPHABET]
        for transition, p_random, p_identifier in zip(
            row, transition_probs(True, row), transition_probs(False, row), strict=True
        ):
            weights[transition] = round(
                _FIXED_POINT_SCALE * math.log(p_random / p_identifier)
            )
    return RandomnessModel(tuple(weights))


def scan(
    docs: DataFrame,
    model: RandomnessModel,
    threshold: float = RANDOMNESS_THRESHOLD,
    with_names: bool = False,
) -> DataFrame:
    """Find the secrets in each row of ``docs`` (doc_id, text) as ``spans``, an array of (kind, start, end).

    Spans are sorted by start, then by kind: ``DETECTION_RULES`` order, followed by ``random`` for model
    detections. Spans of different kinds may overlap. A run with no letters is treated as a number and is
    never ``random``. A null or empty text has no spans. Duplicate rows and null ids are scanned like any
    other row, long texts are never truncated, and extra columns are ignored.

    An ``assign`` span covers the assigned value, or the whole match including the name if ``with_names`` is set.
    """
    spans = let(
        normalize_text("text"),
        lambda text: _find_secret_spans(text, model, threshold, with_names),
    )
    return docs.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact(
    docs: DataFrame,
    model: RandomnessModel,
    threshold: float = RANDOMNESS_THRESHOLD,
    mask: str = MASK,
) -> DataFrame:
    """Replace the secrets that ``scan`` finds in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows are preserved, a null text stays null, and other columns are unchanged.
    """
    masked = let(
        normalize_text("text"),
        lambda text: let(
            _find_secret_spans(text, model, threshold), _make_span_masker(text, mask)
        ),
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def _char_transitions(token: Column) -> Column:
    """Encode each (previous, current) character pair as a transition index, using 0 as the start state."""

    def encode_transitions(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * _NUM_ASCII_CODES
            + code,
        )

    return let(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)),
        encode_transitions,
    )


def _find_secret_spans(
    text: Column, model: RandomnessModel, threshold: float, with_names: bool = False
) -> Column:
    def match_rule(pattern: str, group: int, min_length: int) -> Column:
        return F.filter(
            match_spans(text, pattern, group),
            lambda span: F.length(span["value"]) >= min_length,
        )

    def is_random(span: Column) -> Column:
        return span["value"].rlike("[A-Za-z]") & (
            model.log_ratio(span["value"]) >= threshold
        )

    def span_start(span: Column) -> Column:
        return span["start"] if with_names else span["end"] - F.length(span["value"])

    def with_rank(spans: Column, rank: int) -> Column:
        return F.transform(
            spans,
            lambda span: _fields(
                start=span_start(span), rank=F.lit(rank), end=span["end"]
            ),
        )

    spans_by_kind = {kind: match_rule(*rule) for kind, *rule in DETECTION_RULES}
    spans_by_kind[RANDOM_KIND] = F.filter(
        match_spans(text, _CANDIDATE_PATTERN), is_random
    )
    kinds = F.lit(list(spans_by_kind))
    sorted_spans = F.sort_array(
        F.concat(
            *(
                with_rank(spans, rank)
                for rank, spans in enumerate(spans_by_kind.values())
            )
        )
    )
    return F.transform(
        sorted_spans,
        lambda span: _fields(
            kind=kinds[span["rank"]], start=span["start"], end=span["end"]
        ),
    )


def _make_span_masker(text: Column, mask: str) -> Callable[[Column], Column]:
    """Return a function that masks spans in ``text``, slicing in UTF-32 for constant-time code point access."""

    def rebuild_text(spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (span["start"] > previous_end),
                F.concat(slice_text(previous_end, span["start"]), F.lit(mask)),
            )

        return F.concat_ws(
            "",
            F.transform(spans, render_gap_and_mask),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def mask_spans(spans: Column) -> Column:
        running_max_ends = let(spans["end"], lambda ends: prefix_scan(ends, F.greatest))
        redacted = let(
            running_max_ends,
            lambda max_ends: let(
                F.encode(text, "UTF-32"),
                lambda utf32: rebuild_text(spans, max_ends, utf32),
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return mask_spans


def _fields(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
