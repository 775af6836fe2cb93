import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.brute_force import components, is_within_one_edit
from tests.support import fail_first_task_attempt, frame, physical_plan, rows
from wattmart.operators import series
from wattmart.operators.components import label_components
from wattmart.operators.history import build_version_history
from wattmart.operators.joins import lookup_join
from wattmart.operators.keys import (
    BLOCK_ID_COL,
    sort_into_blocks,
    assign_surrogate_keys,
)
from wattmart.operators.matching import find_one_edit_links
from wattmart.scratch import Scratch


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, half with key 0 and a few with a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 10, F.col("id") % 500)
    return spark.range(6000, numPartitions=12).withColumn("k", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, without_broadcasts, how):
    lookup_df = frame(
        spark,
        "k long, label string",
        [(0, "hot"), (0, "hot too"), (7, "cold"), (None, "never")],
    )
    expected_df = skewed.join(lookup_df, "k", how)
    assert rows(
        lookup_join(skewed, lookup_df, ["k"], how), *expected_df.columns
    ) == rows(expected_df)


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, without_broadcasts, many_partitions
):
    joined_df = lookup_join(skewed, spark.range(500).toDF("k"), ["k"])
    partition_counts = rows(
        joined_df.filter("k = 0").groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_counts) > 1


def test_small_lookup_is_broadcast_and_supports_null_safe_join(spark, skewed):
    joined_df = lookup_join(
        skewed, frame(spark, "k long", [(None,)]), ["k"], "semi", nulls_equal=True
    )
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)
    assert joined_df.count() == 5


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_surrogate_keys_do_not_depend_on_partitioning(
    skewed, many_partitions, partitions
):
    batch_df = skewed.select("k").repartition(partitions)
    keyed_df = assign_surrogate_keys(batch_df, "key", ["k"], after=2**40)
    assert rows(keyed_df) == [
        (key, k) for key, (k,) in enumerate(rows(batch_df), start=2**40 + 1)
    ]
    assert "SinglePartition" not in physical_plan(keyed_df)


def test_unordered_surrogate_keys_are_gapless_and_stable(skewed):
    keyed_df = assign_surrogate_keys(skewed.repartition(5), "key", after=10)
    first_result = rows(keyed_df)
    assert [key for key, *_ in first_result] == list(range(11, 6011))
    assert rows(fail_first_task_attempt(keyed_df)) == first_result


def test_duplicate_sort_keys_are_spread_across_blocks(spark, skewed, many_partitions):
    blocks_df = sort_into_blocks(skewed.select("k"), ["k"], Scratch(spark))
    assert max(rows(blocks_df.groupBy(BLOCK_ID_COL).count(), "count")) < (1500,)


def test_version_history_is_merged_across_block_boundaries(spark, many_partitions):
    rng = random.Random(1)
    values_by_key = {
        "busy": [rng.choice([None, 1, 2]) for _ in range(150)],
        "quiet": [None] * 120 + [5] * 120 + [None],
        "single": [3],
    }
    snapshots = [
        (key, time, value)
        for key, history in values_by_key.items()
        for time, value in enumerate(history)
    ]
    expected = []
    for key, history in values_by_key.items():
        starts = [
            next(run) for _, run in groupby(range(len(history)), history.__getitem__)
        ]
        expected += [
            (key, version, start, end, history[start])
            for version, (start, end) in enumerate(zip(starts, [*starts[1:], None]), 1)
        ]
    versions_df = build_version_history(
        frame(spark, "key string, time int, value int", snapshots),
        ["key"],
        "time",
        "value",
    )
    assert (
        rows(versions_df, "key", "version", "valid_from", "valid_to", "value")
        == expected
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    labelled_df = label_components(
        spark.range(600), "id", frame(spark, "a long, b long", edges), "root"
    )
    assert dict(rows(labelled_df)) == components(range(600), edges)


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    rng = random.Random(3)
    words = sorted(
        {
            (rng.choice("xy"), "".join(rng.choices("ab🔌cé", k=rng.randrange(7))))
            for _ in range(300)
        }
    )
    texts_df = frame(
        spark,
        "id long, owner string, text string",
        [(i, *word) for i, word in enumerate(words)],
    )
    nodes = range(len(words))
    matching_pairs = [
        (a, b)
        for a in nodes
        for b in nodes
        if words[a][0] == words[b][0] and is_within_one_edit(words[a][1], words[b][1])
    ]
    edges = rows(find_one_edit_links(texts_df, "id", "text", ["owner"]))
    assert set(edges) <= set(matching_pairs)
    assert components(nodes, edges) == components(nodes, matching_pairs)


def test_interpolation_and_gap_detection(spark):
    observed_df = frame(
        spark,
        "k string, at int, v double",
        [("a", 1, 10.0), ("a", 5, 2.0), ("a", 6, 3.0), ("b", 9, 1.0)],
    )
    interpolated = rows(
        series.interpolate(observed_df, ["k"], "at", "v"), "at", "v", "is_interpolated"
    )
    assert interpolated == [
        (1, 10, False),
        (2, 8, True),
        (3, 6, True),
        (4, 4, True),
        (5, 2, False),
        (6, 3, False),
        (9, 1, False),
    ]
    assert rows(series.find_gaps(observed_df, ["k"], "at")) == [("a", 2, 4)]


def test_running_totals_include_events_before_range_and_exclude_events_after(spark):
    events_df = frame(
        spark,
        "k string, at int, n long",
        [("a", -50, 1), ("a", 2, 2), ("a", 2, None), ("b", 99, 4)],
    )
    assert rows(series.running_totals(events_df, ["k"], "at", ["n"], 1, 3)) == [
        *[("a", 1, 0, 1), ("a", 2, 2, 3), ("a", 3, 0, 3)],
        *[("b", 1, 0, 0), ("b", 2, 0, 0), ("b", 3, 0, 0)],
    ]


def test_as_of_join_returns_latest_value_with_unbounded_lookback(spark):
    prices_df = frame(
        spark,
        "k string, date_id int, v double",
        [("a", 10, 1.0), ("a", 12, 2.0), ("a", 70, 3.0)],
    )
    days_df = frame(
        spark,
        "k string, date_id int",
        [*(("a", date_id) for date_id in (9, 10, 11, 12, 69, 70, 5844)), ("b", 70)],
    )
    assert [v for *_, v in rows(series.as_of_join(days_df, prices_df, ["k"], "v"))] == [
        None,
        1,
        1,
        2,
        2,
        3,
        3,
        None,
    ]
