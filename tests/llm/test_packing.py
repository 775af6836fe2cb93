import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import fail_first_task_attempt
from wattmart.llm import packing, queries
from wattmart.llm.packing_plan import non_negative_least_squares, plan_packing_patterns
from wattmart.session import create_local_dataframe


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for chunk_index, end in enumerate(end_offsets):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.normal(5, 10, 12)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient * solution).max() < 1e-6
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_allocates_exactly_one_slot_per_chunk(counts):
    slots_by_length = Counter()
    for pattern in plan_packing_patterns(np.array([0, *counts])):
        assert 0 < pattern.filled <= len(counts) and pattern.repeats > 0
        for length, copies in pattern.contents:
            slots_by_length[length] += copies * pattern.repeats
    assert [slots_by_length[length] for length in range(1, len(counts) + 1)] == counts


def test_fitted_patterns_outperform_greedy_packing():
    # Greedy longest-first packing would pair the length-40 chunks and need 700 sequences.
    histogram = np.bincount([40] * 600 + [30] * 1200, minlength=101)
    assert sum(pattern.repeats for pattern in plan_packing_patterns(histogram)) == 600


def test_edge_case_rows_are_chunked_packed_and_assembled_losslessly(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, prose(i, i)) for i in range(60)),
        (70, " a" * 127),
        (71, " a" * 128),
        (72, " a" * 255),
    ]
    packed_df = packing.pack_chunks(
        fail_first_task_attempt(
            packing.chunk_documents(create_documents_df(spark, rows), 128)
        ),
        128,
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        expected_pieces(tokenizer, rows, 128)
    )
    sequences = validate_and_collect_sequences(packed_rows, 128)
    assembled = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in sequences.items()
    }


def test_duplicate_rows_with_skewed_length_get_distinct_slots(spark, many_partitions):
    rows = [(3, "mine", "old")] * 900 + [
        (length, "mine", "old") for length in range(1, 31)
    ]
    packed_rows = packing.pack_chunks(
        create_local_dataframe(spark, rows, "length int, lane string, offset string"),
        30,
    ).collect()
    assert len(packed_rows) == 930 and {row.lane for row in packed_rows} == {"mine"}
    assert len(validate_and_collect_sequences(packed_rows, 30)) <= 107


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        packing.pack_chunks(
            packing.chunk_documents(create_documents_df(spark, []))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_chunks(
            create_local_dataframe(spark, [(9,), (None,), (8,)], "length int"), 8
        )


def test_packs_sample_corpus_with_minimal_padding(
    spark, data_dir, sample_texts, tokenizer
):
    packed_rows = queries.sequence_packing(spark, data_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(tokenizer, sample_texts, 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert len(validate_and_collect_sequences(packed_rows, 2048)) <= 1.005 * math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )
