import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose, shingles
from wattmart.llm import fingerprints
from wattmart.session import create_local_dataframe


def estimate_overlap_metrics(spark, pairs, k=fingerprints.SKETCH_SIZE):
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string").coalesce(1)
    sketches_df = pairs_df.select(
        *(fingerprints.compute_sketch(name, k).alias(name) for name in "ab")
    )
    a = F.col("a")
    b = F.col("b")
    estimates = fingerprints.estimate_jaccard(
        a, b, k
    ), fingerprints.estimate_containment(a, b, k)
    return list(
        map(
            tuple,
            sketches_df.select(
                *estimates, fingerprints.estimate_distinct_shingles(a, k)
            ).collect(),
        )
    )


def exact_overlap_metrics(text_a, text_b):
    a, b = shingles(text_a, 5), shingles(text_b, 5)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (prose(1, 30), prose(1, 60)),
        (prose(1, 60), prose(1, 30)),
        ("A b", " a\tB\n"),
        ("a b", "a b c"),
    ]
    assert estimate_overlap_metrics(spark, pairs) == [
        exact_overlap_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_large_sets(spark):
    pairs = [
        (f"{prose(1, overlap)} {prose(2, 6000 - overlap)}", prose(1, 9000))
        for overlap in (0, 1500, 4000, 6000)
    ]
    for actual, pair in zip(
        estimate_overlap_metrics(spark, pairs, k=1024), pairs, strict=True
    ):
        assert actual[:2] == pytest.approx(exact_overlap_metrics(*pair)[:2], abs=0.06)
        assert actual[2] == pytest.approx(exact_overlap_metrics(*pair)[2], rel=0.1)


def test_empty_texts_are_identical_and_contained_in_any_text(spark):
    assert estimate_overlap_metrics(spark, [(None, " "), ("", "a"), ("a", None)]) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    tokens = prose(3, 2000).split()
    chunks = [
        (1, " ".join(tokens[start : start + 304])) for start in range(0, 2000, 300)
    ]
    rows = [*chunks, *chunks, (1, None), (2, " ".join(tokens)), (None, "")]
    sketched_df = create_documents_df(spark, rows).withColumn(
        "sketch", fingerprints.compute_sketch("text")
    )
    merged = dict(fingerprints.merge_sketches_by_key(sketched_df, ["doc_id"]).collect())
    assert (
        merged[1] == merged[2]
        and len(merged[1]) == fingerprints.SKETCH_SIZE
        and merged[None] == []
    )

    halves_df = create_local_dataframe(
        spark,
        [(" ".join(tokens[:1004]), " ".join(tokens[1000:]))],
        "a string, b string",
    )
    half_sketches_df = halves_df.select(
        *(fingerprints.compute_sketch(name).alias(name) for name in "ab")
    )
    assert (
        half_sketches_df.select(
            fingerprints.merge_sketches(F.col("a"), F.col("b"))
        ).first()[0]
        == merged[2]
    )


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketched_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "sketch", fingerprints.compute_sketch("text")
    )
    rows = sketched_df.select(
        "text",
        "sketch",
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(F.col("sketch"))),
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, sketch, decoded in rows:
        assert sketch == decoded == sorted(set(sketch))
        assert len(sketch) == min(len(shingles(text, 5)), fingerprints.SKETCH_SIZE)
    assert (
        create_documents_df(spark, [])
        .select(fingerprints.compute_sketch("text"))
        .collect()
        == []
    )
