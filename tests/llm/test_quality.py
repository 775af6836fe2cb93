import math
import random
import re
import statistics
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose, words
from wattmart.llm import quality
from wattmart.llm.tables import read_corpus
from wattmart.session import create_local_dataframe

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
NEUTRAL_MODEL = quality.QualityModel((0,))


def expected_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "A",
        "1",
        "#",
        "\x01",
        "é😀",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\u00a0",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((i, "".join(rng.choices(fragments, k=3 * i))) for i in range(150)),
    ]
    unique_words = " ".join(map(str, range(25)))
    rows += [
        (200, f"{unique_words}{' x' * 25}"),
        (201, f"{unique_words}{' x' * 26}"),
        (202, f"{unique_words}{' x' * 24}"),
    ]
    actual = Counter(
        row[:-1]
        for row in quality.score_documents(
            create_documents_df(spark, rows), NEUTRAL_MODEL
        ).collect()
    )
    assert actual == Counter(
        (doc_id, *expected_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_filter_keeps_passing_rows_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = quality.filter_by_quality(docs_df, NEUTRAL_MODEL, threshold=0.0)
    assert Counter(filtered_df.collect()) == Counter(
        row for row in docs_df.collect() if expected_quality_metrics(row.text or "")[-1]
    )
    assert (
        quality.filter_by_quality(docs_df, NEUTRAL_MODEL, threshold=1e-9).count() == 0
    )


def test_score_is_length_normalized(spark):
    rows = [(1, "one"), (2, prose(1, 500)), (3, None)]
    scores_df = create_documents_df(spark, rows).select(
        quality.QualityModel((5000,)).score(F.coalesce("text", F.lit("")))
    )
    assert [score for (score,) in scores_df.collect()] == [0.5, 0.5, 0.0]


def test_scores_match_reference_ngram_log_ratios(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\s!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+", text, re.ASCII)
        return [*zip(tokens), *zip(tokens, tokens[1:])]

    texts = [
        "one two, one\x0btwo.",
        "two é😀\u00a0x one",
        f"one{string.punctuation}two && a^b\\c]",
        "two",
        "- -",
    ]
    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    smoothing = 1 / trusted_counts.total()
    log_ratios = {
        n: math.log(
            (trusted_counts[n] / trusted_counts.total() + smoothing)
            / (raw_counts[n] / raw_counts.total() + smoothing)
        )
        for n in raw_counts
    }

    docs_df = create_documents_df(spark, enumerate(texts))
    scored_df = quality.score_documents(
        docs_df, quality.fit(docs_df.filter("doc_id < 2"), docs_df, prior=1.0)
    ).orderBy("doc_id")
    expected = [
        statistics.mean(map(log_ratios.get, extract_ngrams(text))) for text in texts
    ]
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, prose(doc_id or 0, 30)) for doc_id in (1, 2, 3, 4, 5, 6, None)]
    )
    model = quality.fit_to_labels(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert model == quality.fit(docs_df.filter("doc_id IN (1, 5)"), docs_df) and any(
        model.weights
    )


def test_heavily_duplicated_high_quality_text_passes_filter(spark):
    docs_df = create_documents_df(
        spark, [(i, prose(min(i, 40), 150)) for i in range(1000)]
    )
    model = quality.fit_to_labels(
        docs_df,
        create_local_dataframe(spark, [(i, 1, 0) for i in range(40)], LABELS_SCHEMA),
    )
    assert quality.filter_by_quality(docs_df, model).count() == 1000


def test_empty_trusted_corpus_yields_zero_weights(spark):
    model = quality.fit(
        create_documents_df(spark, []), create_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert not any(model.weights)
    assert quality.score_documents(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicts_held_out_labels(spark, data_root, scale):
    docs_df, labels_df = (
        read_corpus(spark, str(data_root / scale), name)
        for name in ("documents", "labels")
    )
    model = quality.fit_to_labels(docs_df, labels_df.filter("doc_id % 2 = 0"))
    rows = (
        quality.score_documents(docs_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    eligible_rows = [row for row in rows if not row.base_failed]
    assert {row.quality for row in eligible_rows} == {0, 1}
    assert [row.kept for row in eligible_rows] == [
        row.quality == 1 for row in eligible_rows
    ]
