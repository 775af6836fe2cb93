import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from wattmart.llm import bpe, queries
from wattmart.llm.tokens import ByteLevelTokenizer, ChunkedEncoder
from wattmart.session import create_local_dataframe

TEXT_FRAGMENTS = [
    *"ast'1. \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000é中😀—",
    "'ll",
    "'re",
    "  ",
    "the",
    "<|endoftext|>",
]
text_lists = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=4,
)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def library(rank_file):
    return build_tiktoken_encoding(
        {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
    )


@pytest.fixture(scope="module")
def codec(rank_file):
    return bpe.BytePairCodec(rank_file)


@pytest.fixture(scope="module")
def chunked(tokenizer_dir):
    return ByteLevelTokenizer((tokenizer_dir / "byte_bpe_50k.json").read_bytes())


def test_rank_queue_yields_in_order_including_entries_pushed_while_draining():
    queue, drained = bpe.RankQueue(100_000), []
    for entry in [(99_999, 1), (256, 9), (255, 4), (256, 2)]:
        queue.push(*entry)
    for entry in queue.drain():
        drained.append(entry)
        if entry == (256, 2):
            queue.push(0, 7)
    assert drained == [(255, 4), (256, 2), (0, 7), (256, 9), (99_999, 1)]


@settings(deadline=None, max_examples=400)
@given(texts=text_lists)
@example(texts=["\n\n", "a"])
@example(texts=["", "the end.\n\n", "", "é"])
def test_chunked_encoding_matches_tiktoken_and_hf_tokenizers(
    codec, library, chunked, tokenizer, texts
):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        ids_to_bytes(library.encode_ordinary(text)) for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]
    assert chunked.encode(pa.array(texts)).to_pylist() == [
        ids_to_bytes(tokenizer.encode(text).ids) for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_across_code_points(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    texts = [
        "".join(f"{chr(point)}'s" for point in code_points[start : start + 256])
        for start in range(0, len(code_points), 256)
    ]
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(t[0]))
        for t, ids in zip(texts, encoded)
        if ids != ids_to_bytes(library.encode_ordinary(t))
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    custom_codec = bpe.BytePairCodec(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()
        )
    )
    text = "".join(rng.choices("ab", k=300))
    assert custom_codec.encode(pa.array([text]))[0].as_py() == ids_to_bytes(
        build_tiktoken_encoding(ranks).encode_ordinary(text)
    )


def test_encodes_very_long_pre_token_without_splitting(codec, library):
    text = "".join(random.Random(0).choices("etaoinshr", k=60_000))
    assert codec.encode(pa.array([text]))[0].as_py() == ids_to_bytes(
        library.encode_ordinary(text)
    )
    assert (
        codec.decode(codec.encode(pa.array(["a" * 300_000])))[0].as_py()
        == b"a" * 300_000
    )


def test_full_cache_does_not_change_results():
    encoder = ChunkedEncoder(lambda chunks: chunks, capacity=4)
    text = " ".join(map(str, range(50)))
    assert [encoder.encode(pa.array([text]))[0].as_py() for _ in range(2)] == [
        text.encode()
    ] * 2


def test_decode_rejects_invalid_token_ids(codec):
    for ids in (ids_to_bytes([60_000]), b"\x01"):
        with pytest.raises((IndexError, ValueError)):
            codec.decode(pa.array([ids]))


def test_round_trip_handles_edge_case_rows_and_empty_input(spark, library):
    encoded_df = bpe.encode(create_documents_df(spark, EDGE_CASE_ROWS))
    expected = [
        (doc_id, library.encode_ordinary(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, encoded_df.collect())) == Counter(
        (i, len(ids), ids_to_bytes(ids)) for i, ids in expected
    )
    assert Counter(map(tuple, bpe.decode(encoded_df).collect())) == Counter(
        (i, (t or "").encode()) for i, t in EDGE_CASE_ROWS
    )
    assert bpe.decode(
        create_local_dataframe(spark, [("a", None)], "doc_id string, ids binary")
    ).first() == ("a", b"")
    assert bpe.encode(create_documents_df(spark, [])).count() == 0


def test_sample_corpus_encoding_matches_tiktoken(
    spark, data_dir, sample_texts, library
):
    def expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids_to_bytes(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = queries.bpe_round_trip(spark, data_dir).collect()
    assert set(map(tuple, actual)) == {expected_row(*row) for row in sample_texts}
