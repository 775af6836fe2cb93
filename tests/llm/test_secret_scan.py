"""Tests for secret scanning. All keys, tokens and passwords in this file are synthetic."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
)
from wattmart.llm import queries, secret_scan
from wattmart.llm.secret_samples import build_labelled_samples
from wattmart.session import create_local_dataframe

HEX_SECRET = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = ["token", "Api_Key", "SECRET", "to\u212aen", "=", ":", " ", '"', "\n"]
FRAGMENTS += ["😀", "\ufeff", "AKIA", "X7" * 6, HEX_SECRET, "ab."]
IDENTIFIERS = """
    getElementsByClassName AbstractSingletonProxyFactoryBean internationalization MAXIMUM_RETRY_ATTEMPTS_ALLOWED
    calculate_monthly_interest_rate usr/local/share/applications Donaudampfschifffahrtsgesellschaft
    how-to-bake-sourdough-bread-2024 XMLHttpRequestUpload convertUtf8ToBase64String 4000123412341234
    ------------------------ onWindowFocusChanged strawberry_milkshake_recipe
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.fit(
        build_labelled_samples(
            create_documents_df(
                spark, [*EDGE_CASE_ROWS, *((i, prose(i, 50)) for i in range(50))]
            )
        )
    )


def find_secrets_with_regex(text, group=2):
    spans = [
        (*match.span(group), 0, "assign")
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    spans += [
        (*match.span(), 1, "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        (*match.span(), 2, "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return tuple(
        (kind, start, end)
        for start, end, _, kind in sorted(spans, key=lambda span: span[::2])
    )


def generate_edge_case_rows():
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=40))) for i in range(200)]
    return [
        *rows,
        (300, "token=secret: abcdefghij"),
        (301, f"é {HEX_SECRET} " * 5000),
        (302, f"{HEX_SECRET}\ufeff{HEX_SECRET}\ufeff"),
    ]


def test_pattern_spans_match_reference_regex(spark, model):
    rows = [*EDGE_CASE_ROWS, *generate_edge_case_rows()]
    scanned_rows = secret_scan.scan(create_documents_df(spark, rows), model).collect()
    actual = Counter(
        (row.doc_id, tuple(tuple(s) for s in row.spans if s.kind != "random"))
        for row in scanned_rows
    )
    assert actual == Counter(
        (doc_id, find_secrets_with_regex(text or "")) for doc_id, text in rows
    )


def test_digest_uses_assignment_span_including_key_name(spark, tmp_path):
    rows = [(1, f'😀 Token = "{HEX_SECRET}"'), (2, "password=1234567"), (3, None)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secret_spans(spark, str(tmp_path)).select(
        "doc_id", "n_assign", "base_sha256"
    )
    spans_digest, empty_digest = (
        hashlib.sha256(spans).hexdigest() for spans in (b"assign:2:43,hex:11:43", b"")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, spans_digest),
        (2, 0, empty_digest),
        (3, 0, empty_digest),
    ]


def test_with_names_returns_full_match_spans(spark, model):
    rows = [*EDGE_CASE_ROWS, *generate_edge_case_rows()]
    scanned_rows = secret_scan.scan(
        create_documents_df(spark, rows), model, with_names=True
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(tuple(s) for s in row.spans if s.kind != "random"))
        for row in scanned_rows
    )
    assert actual == Counter(
        (doc_id, find_secrets_with_regex(text or "", group=0)) for doc_id, text in rows
    )


def test_model_detects_standalone_keys_and_ignores_identifiers(spark, model):
    rng, digits = random.Random(1), string.digits
    alphabets = [
        string.ascii_letters + digits + "+/",
        string.ascii_uppercase + digits,
        string.ascii_lowercase + digits,
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(24, 48)))
        for i in range(300)
    ]
    rows = list(enumerate(f"ünïcode {token}." for token in [*keys, *IDENTIFIERS]))
    spans = dict(secret_scan.scan(create_documents_df(spark, rows), model).collect())
    assert sum(
        ("random", 8, 8 + len(key)) in map(tuple, spans[i])
        for i, key in enumerate(keys)
    ) >= 0.97 * len(keys)
    assert [name for i, name in enumerate(IDENTIFIERS, len(keys)) if spans[i]] == []


def test_training_labels_determine_random_classification(spark):
    samples = [
        ("xyxyxyxyxy", True),
        ("ababababab", False),
        (None, True),
        ("abababab", None),
        ("", False),
    ]
    custom_model = secret_scan.fit(
        create_local_dataframe(spark, samples, "text string, is_random boolean")
    )
    (row,) = secret_scan.scan(
        create_documents_df(spark, [(1, f"{'ab' * 10} {'xy' * 10}")]), custom_model
    ).collect()
    assert list(map(tuple, row.spans)) == [("random", 21, 41)]


def test_redact_masks_exactly_the_detected_spans(spark, model):
    rows = [(900, None), (901, ""), (902, prose(1, 50)), *generate_edge_case_rows()]
    docs_df = create_documents_df(spark, rows)
    spans, redacted_df = dict(
        secret_scan.scan(docs_df, model).collect()
    ), secret_scan.redact(docs_df, model, mask="#")

    def expected_redaction(doc_id, text):
        masked_offsets = {
            i for span in spans[doc_id] for i in range(span.start, span.end)
        }
        return text and re.sub(
            "#+",
            "#",
            "".join("#" if i in masked_offsets else c for i, c in enumerate(text)),
        )

    assert redacted_df.columns == docs_df.columns
    assert sorted(map(tuple, redacted_df.collect())) == sorted(
        (i, expected_redaction(i, text), *COLLIDING_COLUMN_NAMES) for i, text in rows
    )


def test_fit_and_scan_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        secret_scan.scan(
            empty_df, secret_scan.fit(build_labelled_samples(empty_df))
        ).count()
        == 0
    )


def test_detects_sample_corpus_secrets_without_flagging_prose(
    spark, data_dir, sample_texts
):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.secret_spans(spark, data_dir).collect()
    }
    for doc_id, text in sample_texts:
        expected_spans, row = (
            find_secrets_with_regex(text, group=0),
            rows_by_doc_id[doc_id],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in expected_spans).encode()
            ).hexdigest()
        )
        assert Counter(
            assign=row.n_assign, access=row.n_access, hex=row.n_hex
        ) == Counter(span[0] for span in expected_spans)
        assert bool(row.n_random) == bool(expected_spans)
