from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df
from wattmart.llm.arrays import factorize
from wattmart.llm.blocks import (
    BLOCK_SCHEMA,
    ShuffleRouter,
    compress_columns,
    shuffle_to_rows,
    unpack,
)
from wattmart.llm.tables import bounded_sample
from wattmart.llm.workers import iter_slices
from wattmart.session import create_local_dataframe

integers = st.lists(st.integers(0, 9)) | st.lists(
    st.integers(-(1 << 63), (1 << 63) - 1)
)


@settings(deadline=None)
@given(st.lists(integers, max_size=3))
def test_arrays_round_trip_through_compression_and_factorization(columns):
    arrays = [np.array(column, np.int64) for column in columns]
    assert [array.tolist() for array in unpack(compress_columns(*arrays))] == columns
    for array in arrays:
        uniques, codes = factorize(array)
        assert (
            uniques.tolist() == sorted(set(array))
            and uniques[codes].tolist() == array.tolist()
        )


def test_factorize_distinguishes_wide_keys_differing_only_in_low_bits():
    rng = np.random.default_rng(0)
    keys = rng.choice([-(1 << 63), -50, 1 << 40, (1 << 63) - 100], 5000) + rng.integers(
        0, 100, 5000
    )
    for actual, expected in zip(
        factorize(keys), np.unique(keys, return_inverse=True), strict=True
    ):
        assert actual.tolist() == expected.tolist()


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=30), min_size=1), st.integers(1, 40))
def test_slices_cover_every_value_once(values, limit):
    batches = [
        values[row_slice]
        for row_slice in iter_slices(pa.array(["dropped", *values])[1:], limit)
    ]
    assert sum(batches, []) == values
    assert all(batch and len("".join(batch[:-1])) <= limit for batch in batches)


@pytest.mark.parametrize("fan_out", [64, 8, 4])
def test_router_returns_key_totals_to_each_sender_for_any_hop_count(spark, fan_out):
    router = ShuffleRouter(60, fan_out)
    keys_by_sender = {
        sender << 32: np.random.default_rng(sender).permutation(300)[: 30 * sender]
        for sender in range(9)
    }
    blocks = [
        block
        for sender, keys in keys_by_sender.items()
        for block in router.send(sender, keys % 60, keys, keys * 0 + len(keys))
    ]
    assert max(Counter(sender for _, sender, _ in blocks).values()) <= fan_out
    totals_df = router.totals(
        create_local_dataframe(spark, blocks, BLOCK_SCHEMA), values=1
    )

    def pair_keys_with_totals(inbox):
        return [
            keys_by_sender[inbox.address],
            *inbox.answers(keys_by_sender[inbox.address] % 60, 1),
        ]

    expected = Counter(
        (key, sum(len(other) for other in keys_by_sender.values() if key in other))
        for keys in keys_by_sender.values()
        for key in keys
    )
    assert (
        Counter(
            map(
                tuple,
                shuffle_to_rows(
                    totals_df, pair_keys_with_totals, "key long, total long"
                ).collect(),
            )
        )
        == expected
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    docs = create_documents_df(spark, [(i, None) for i in range(500)])
    first, second = (
        bounded_sample(df, 20, "doc_id").collect() for df in (docs, docs.repartition(5))
    )
    assert first == second and len(first) == 20
