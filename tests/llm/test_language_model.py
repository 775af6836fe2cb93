import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, lower_words, prose
from wattmart.llm import language_model, queries
from wattmart.llm.elias_fano import EliasFano, PackedArray
from wattmart.llm.language_model import LanguageModel
from wattmart.llm.ngram_trie import QUANTIZATION_STEP

END_TOKEN = "\n"


class ReferenceKneserNey:
    """Dictionary-based reference Kneser-Ney model, stored without sharding or quantization."""

    def __init__(self, texts, order):
        self.order, counts = order, defaultdict(Counter)
        self.frequencies = Counter(
            token for text in texts for token in [*lower_words(text), END_TOKEN]
        )
        for text in texts:
            for ngram in self.ngrams(text):
                counts[len(ngram)][ngram] += 1
        self.discounts = {}
        start_ngram_counts = [
            item for n in range(2, order) for item in counts[n].items()
        ]
        for n in range(order, 1, -1):
            counts[n - 1].update(ngram[1:] for ngram in counts[n])
            count_of_counts = Counter(
                [
                    *counts[n].values(),
                    *(count for ngram, count in start_ngram_counts if len(ngram) < n),
                ]
            )
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                c - (c + 1) * y * count_of_counts[c + 1] / count_of_counts[c]
                for c in (1, 2, 3)
                if all(count_of_counts[k] for k in (1, 2, 3, 4))
            ]
            self.discounts[n] = (
                [0, *(round(d, 3) for d in estimates)]
                if estimates and min(estimates) > 0
                else [0, 0.5, 1, 1.5]
            )
        self.counts = counts
        self.totals = Counter()
        self.discounted = Counter()
        for n in range(2, order + 1):
            for ngram, count in counts[n].items():
                self.totals[ngram[:-1]] += count
                self.discounted[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def ngrams(self, text):
        tokens = (END_TOKEN, *lower_words(text), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not context:
            return (count + 0.5) / (
                len(self.counts[2]) + 0.5 * (len(self.frequencies) + 1)
            )
        lower_order_prob = self.probability(ngram[1:])
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.discounted[context] * lower_order_prob)
            / self.totals[context]
            if self.totals[context]
            else lower_order_prob
        )

    def cost(self, ngram):
        """Return the quantized negative log10 probability, backing off to the longest stored n-gram."""
        if len(ngram) == 1 or ngram in self.counts[len(ngram)]:
            return round(-math.log10(self.probability(ngram)) / QUANTIZATION_STEP)
        backoff_weight = (
            self.discounted[ngram[:-1]] / self.totals[ngram[:-1]]
            if self.totals[ngram[:-1]]
            else 1
        )
        return round(-math.log10(backoff_weight) / QUANTIZATION_STEP) + self.cost(
            ngram[1:]
        )


integer_lists = st.lists(st.integers(0, 300) | st.integers(0, 1 << 50), max_size=200)


@settings(deadline=None)
@given(integer_lists, integer_lists)
def test_compressed_array_lookups_match_numpy(values, targets):
    array = np.array(values, np.int64)
    indices = np.arange(len(values))
    assert PackedArray(PackedArray.encode(array))[indices].tolist() == values
    array = np.sort(array)
    search_keys = np.array(targets + values, np.int64)
    compressed = EliasFano(EliasFano.encode(array))
    assert compressed[indices].tolist() == array.tolist()
    positions, is_match = compressed.successors(search_keys)
    assert positions.tolist() == np.searchsorted(array, search_keys).tolist()
    assert is_match.tolist() == np.isin(search_keys, array).tolist()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 1 << 50), min_size=9),
    st.lists(st.integers(0, 1 << 51)),
)
def test_elias_fano_point_lookups_match_numpy(values, targets):
    array = np.sort(values)
    compressed = EliasFano(EliasFano.encode(array))
    assert [
        compressed[np.array([index])].item() for index in range(len(array))
    ] == array.tolist()
    for target in targets + values:
        position, is_match = compressed.successors(np.array([target]))
        assert (position.item(), is_match.item()) == (
            np.searchsorted(array, target),
            target in values,
        )


def test_elias_fano_bulk_lookups_decode_in_single_pass(monkeypatch):
    monkeypatch.setattr(
        "wattmart.llm.elias_fano._select",
        lambda *_, **__: pytest.fail("searched value by value"),
    )
    compressed = EliasFano(EliasFano.encode(np.arange(1000) * 70))
    indices = np.arange(0, 1000, 4)
    assert compressed[indices].tolist() == (indices * 70).tolist()
    assert compressed.successors(indices * 70 - 1)[0].tolist() == indices.tolist()


def test_elias_fano_uses_few_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 << 6, 100_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 6 + 4


@pytest.mark.parametrize(("order", "fan_out"), [(2, 512), (3, 3), (4, 512)])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order, fan_out):
    monkeypatch.setattr("wattmart.llm.words.FAN_OUT", fan_out)
    train_rows = [*EDGE_CASE_ROWS, *((i, prose(i % 25, 40 + i % 3)) for i in range(60))]
    eval_rows = [
        *EDGE_CASE_ROWS,
        (1, prose(3, 90)),
        (2, prose(777, 200)),
        (3, "never seen BA DE unseen"),
        (4, "ba"),
    ]
    language_model.fit(
        create_documents_df(spark, train_rows), str(tmp_path / "my model"), order
    )
    model = LanguageModel.load(spark, str(tmp_path / "my model"))
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    assert (model.tokens, model.vocabulary) == (
        reference.frequencies.total(),
        len(reference.frequencies),
    )
    for context in (ngram[:-1] for ngram in reference.ngrams(prose(3, 4))):
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.frequencies, "?"]
        ) == pytest.approx(1)

    def expected_row(doc_id, text):
        tokens = [*lower_words(text), END_TOKEN]
        smoothed_total = model.tokens + 0.5 * (model.vocabulary + 1)
        unigram_score = sum(
            math.log10((reference.frequencies[token] + 0.5) / smoothed_total)
            for token in tokens
        )
        cost = sum(map(reference.cost, reference.ngrams(text)))
        return (
            doc_id,
            len(tokens),
            sum(token in reference.frequencies for token in tokens),
            round(unigram_score, 5),
            cost,
        )

    rows = language_model.score(create_documents_df(spark, eval_rows), model).collect()
    actual = Counter(
        (*row[:3], round(row.unigram_score, 5), -row.score / QUANTIZATION_STEP)
        for row in rows
    )
    assert actual == Counter(expected_row(*row) for row in eval_rows)


def test_fit_and_score_handle_empty_input(spark, tmp_path):
    model = language_model.fit(create_documents_df(spark, []), str(tmp_path / "model"))
    assert language_model.score(create_documents_df(spark, []), model).count() == 0
    assert tuple(
        language_model.score(create_documents_df(spark, [(1, "a b")]), model).first()
    ) == (1, 3, 0, 0.0, 0.0)
    with pytest.raises(FileExistsError):
        language_model.fit(create_documents_df(spark, []), str(tmp_path / "model"))


def test_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, sample_texts
):
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out_ids = {
        doc_id
        for doc_id, _ in sample_texts
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids and len(
        rows
    ) == len(sample_texts)
    assert rows[0].train_tokens == sum(
        len(lower_words(text)) + 1 for i, text in sample_texts if i not in held_out_ids
    )
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.9 * len(
        held_out_ids
    )
