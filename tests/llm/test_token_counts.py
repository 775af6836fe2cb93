import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from wattmart.llm import queries, token_counts
from wattmart.llm.token_counts import BoundaryRule
from wattmart.session import create_local_dataframe

SECTIONED_DOCS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def collect_section_counts(spark, rows, rule=BoundaryRule.MOST_CHARACTERS):
    docs_df = create_local_dataframe(spark, rows, SECTIONED_DOCS_SCHEMA).coalesce(2)
    return token_counts.count_tokens_by_section(docs_df, F.col("parts"), rule).collect()


@pytest.mark.parametrize("rule", BoundaryRule)
def test_counts_match_reference_overlap_join_on_token_offsets(spark, tokenizer, rule):
    rng, rows = random.Random(0), []
    for doc_id in range(60):
        text = "".join(
            rng.choices(
                [" understanding", " ", "\n", "😀", "é", "中", prose(doc_id, 3)],
                k=doc_id,
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=doc_id))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", a, b)
                    for a, b in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )

    for (_, text, sections), row in zip(
        rows, collect_section_counts(spark, rows, rule), strict=True
    ):
        section_counts, crossing_counts, offsets = (
            Counter(),
            Counter(),
            tokenizer.encode(text).offsets,
        )
        for start, end in offsets:
            overlaps = {
                i: min(end, b) - max(start, a) for i, (_, a, b) in enumerate(sections)
            }
            overlaps = {i: overlap for i, overlap in overlaps.items() if overlap > 0}
            key_by_rule = {
                BoundaryRule.FIRST: lambda i: -i,
                BoundaryRule.LAST: None,
                BoundaryRule.MOST_CHARACTERS: overlaps.get,
            }
            section_index = max(overlaps, key=key_by_rule[rule], default=None)
            section_counts[section_index] += 1
            crossing_counts[section_index] += overlaps.get(section_index) != end - start
        assert (row.n_tokens, row.n_outside) == (len(offsets), section_counts[None])
        assert list(map(tuple, row.sections)) == [
            (*section, section_counts[i], crossing_counts[i])
            for i, section in enumerate(sections)
        ]


def test_sections_are_sorted_clipped_and_made_disjoint(spark):
    sections = [
        ("late", 8, 99),
        None,
        ("early", -5, 7),
        ("inner", 2, 5),
        ("backwards", 12, 3),
    ]
    rows = [
        (1, "one two three", sections),
        (2, "one two", None),
        (3, None, [("all", None, None)]),
    ]
    rows.append((4, "a", [(None, None, None)]))
    actual = [
        (row.n_tokens, row.n_outside, [section[:4] for section in row.sections])
        for row in collect_section_counts(spark, rows)
    ]
    assert actual == [
        (
            3,
            0,
            [
                ("early", 0, 7, 2),
                ("inner", 7, 7, 0),
                ("late", 8, 13, 1),
                ("backwards", 13, 13, 0),
            ],
        ),
        (2, 2, []),
        (0, 0, [("all", 0, 0, 0)]),
        (1, 0, [(None, 0, 1, 1)]),
    ]


def test_token_spanning_two_fields_is_counted_once(spark):
    records_df = create_local_dataframe(
        spark,
        [(1, "in", None, "formation")],
        "doc_id long, text string, fields string, body string",
    )
    (row,) = token_counts.count_tokens_by_field(
        records_df, ["text", "fields", "body"], separator=""
    ).collect()
    assert [
        (section.name, section.n_tokens, section.n_crossing) for section in row.sections
    ] == [
        ("text", 0, 0),
        ("fields", 0, 0),
        ("body", 1, 1),
    ]


def test_line_counts_sum_to_document_total_for_edge_cases(spark, tokenizer):
    rows = token_counts.count_tokens_by_section(
        create_documents_df(spark, EDGE_CASE_ROWS), token_counts.line_sections()
    ).collect()
    for (doc_id, text), row in zip(
        ((i, text or "") for i, text in EDGE_CASE_ROWS), rows, strict=True
    ):
        assert row.doc_id == doc_id
        assert [text[line.start : line.end] for line in row.sections] == list(
            filter(None, text.split("\n"))
        )
        assert (
            row.n_outside + sum(line.n_tokens for line in row.sections) == row.n_tokens
        )
        assert row.n_tokens == len(tokenizer.encode(text))
    assert (
        token_counts.count_tokens_by_section(
            create_documents_df(spark, []), token_counts.line_sections()
        ).count()
        == 0
    )


def test_sample_corpus_token_totals_match_tokenizer(
    spark, data_dir, sample_texts, tokenizer
):
    lines_df = queries.section_token_counts(spark, data_dir)
    totals_df = lines_df.groupBy("doc_id").agg(
        F.sum("n_tokens") + F.max("doc_tokens_outside")
    )
    assert dict(totals_df.collect()) == {
        doc_id: len(tokenizer.encode(text)) for doc_id, text in sample_texts
    }
