import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose, shingles
from tests.support import fail_first_task_attempt
from wattmart.llm import queries
from wattmart.llm.jaccard import JaccardJoin, deduplicate_by_similarity


def brute_force_similar_pairs(rows, size, threshold):
    shingle_sets = [shingles(text, size) for _, text in rows]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and min(len(left), len(right)) >= 0.99 * threshold * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if (
                similarity := Fraction(overlap, len(left) + len(right) - overlap)
            ) >= Fraction(str(threshold)):
                yield i, j, similarity


def expected_components(rows, size, threshold):
    components = [{i} for i in range(len(rows))]
    for i, j, _ in brute_force_similar_pairs(rows, size, threshold):
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (doc_id, len(shingles(text, size)), component_ids[i])
        for i, (doc_id, text) in enumerate(rows)
    )


def generate_near_duplicates(seed):
    """Generate texts by repeated small edits. Many are near the similarity threshold or share boilerplate."""
    rng = random.Random(seed)
    boilerplate = prose(-1, 40).split()
    texts = [
        prose(100 * seed + i, rng.choice((4, 12, 60, 90))).split()
        + boilerplate * (i % 3 == 0)
        for i in range(15)
    ]
    for _ in range(220):
        variant = list(rng.choice(texts))
        pos = rng.choice((0, len(variant), rng.randrange(len(variant) + 1)))
        variant[pos : pos + rng.randint(0, 2)] = prose(
            rng.randrange(30), rng.randint(0, 2)
        ).split()
        texts.append(variant)
    return list(
        zip(rng.sample(range(800), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    ("size", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_components_match_brute_force(spark, size, threshold):
    rows = [
        *generate_near_duplicates(size),
        *EDGE_CASE_ROWS,
        (950, "ONE"),
        (None, "one"),
        (951, "É"),
        (952, "é"),
    ]
    actual = (
        JaccardJoin(create_documents_df(spark, rows), size, threshold)
        .components()
        .collect()
    )
    assert Counter(map(tuple, actual)) == expected_components(rows, size, threshold)


def test_pairs_and_membership_cover_all_similar_pairs(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("wattmart.llm.words.FAN_OUT", 3)
    exactly_at_threshold = [
        (900 + n, " ".join(map(str, range(n)))) for n in (19, 20, 23)
    ]
    rows = generate_near_duplicates(9) + exactly_at_threshold
    join = JaccardJoin(create_documents_df(spark, rows), 4, 0.85)
    representative_by_id = dict(join.membership().collect())
    expected = set()
    for i, j, similarity in brute_force_similar_pairs(rows, 4, 0.85):
        left_id, right_id = sorted(representative_by_id[rows[k][0]] for k in (i, j))
        assert (left_id == right_id) == (similarity == 1)
        expected |= (
            {(left_id, right_id, float(similarity))} if similarity < 1 else set()
        )
    assert sorted(map(tuple, join.pairs().collect())) == sorted(expected)
    assert (920, 923, 0.85) in expected and len(representative_by_id) == len(rows)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(0)
    base_words = prose(0, 200).split()
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def make_variant(index: int) -> str:
        pos = rng.randrange(len(base_words))
        return " ".join(
            [*base_words[:pos], f"edit{index % 1500}", *base_words[pos + 1 :]]
        )

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    cluster_rows = [(i, make_variant(i)) for i in range(2000)] + [
        (i, prose(0, 200)) for i in range(2000, 3000)
    ]
    shared_prefix_rows = [
        (i, f"{prose(0, 170)} {prose(i, 30)}") for i in range(3000, 4000)
    ]
    actual = (
        JaccardJoin(
            fail_first_task_attempt(
                create_documents_df(spark, cluster_rows + shared_prefix_rows)
            )
        )
        .components()
        .collect()
    )
    assert {row.doc_id: row.component_id for row in actual} == {
        i: i * (i >= 3000) for i in range(4000)
    }
    assert sum(candidate_counts) < 5 * len(cluster_rows)


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 200)
    docs = create_documents_df(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (2, text + " more"),
            (None, text),
            *EDGE_CASE_ROWS,
        ],
    )
    expected = {
        row for row in docs.collect() if row[:2] not in ((3, text), (None, text))
    }
    assert Counter(deduplicate_by_similarity(docs).collect()) == Counter(expected)


def test_deduplicate_handles_empty_input(spark):
    assert deduplicate_by_similarity(create_documents_df(spark, [])).count() == 0


def test_sample_corpus_components_match_brute_force(spark, data_dir, sample_texts):
    actual = queries.near_duplicate_components(spark, data_dir).collect()
    assert Counter(map(tuple, actual)) == expected_components(sample_texts, 4, 0.85)
