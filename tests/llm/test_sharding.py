from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from wattmart.llm import queries, sharding


def reference_shard_split(rows, max_bytes, prefix="h"):
    """Map each doc_id to a shard by recursively splitting (hash bits, doc_id, size) rows on the next bit."""
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: prefix for _, doc_id, _ in rows}
    halves = (
        reference_shard_split(
            [r for r in rows if r[0][len(prefix) - 1] == bit], max_bytes, prefix + bit
        )
        for bit in "01"
    )
    return next(halves) | next(halves)


def test_splits_only_oversized_buckets_at_any_depth(spark):
    docs_df = create_documents_df(spark, [(i, "é" * (i % 40)) for i in range(1500)])
    hashed_rows = docs_df.select(
        F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"), "doc_id", F.octet_length("text")
    ).collect()
    for max_bytes in (90, 4000):
        actual = dict(
            sharding.assign_shards(docs_df, max_bytes)
            .select("doc_id", "shard")
            .collect()
        )
        assert actual == reference_shard_split(hashed_rows, max_bytes)
    assert max(map(len, reference_shard_split(hashed_rows, 90).values())) > 13


def test_adding_rows_preserves_shard_name_prefix(spark):
    rows = [(i, prose(i, 20)) for i in range(300)]
    before, after = (
        dict(
            sharding.assign_shards(create_documents_df(spark, subset), 3000)
            .select("doc_id", "shard")
            .collect()
        )
        for subset in (rows[:200], rows)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_writes_hot_keys_and_edge_case_rows_intact_within_size_limit(
    spark, tmp_path, without_broadcasts
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(5, prose(5, 20))] * 200,
        *((None, prose(i, 15)) for i in range(100)),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("shard", F.lit(7))
    written_rows = sharding.write_shards(
        docs_df, str(tmp_path / "shards"), 2000
    ).collect()
    assert Counter(row[:-1] for row in written_rows) == Counter(
        row[:-1] for row in docs_df.collect()
    )
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 2000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert sorted(file.parent.name for file in tmp_path.rglob("*.parquet")) == sorted(
        f"shard={name}" for name in sizes_by_shard
    )


def test_long_texts_in_hot_key_do_not_inflate_shard_count(spark):
    rows = [(5, "x" * size) for size in (5000, 1000, 501, 500, *[10] * 900)]
    sharded_df = sharding.assign_shards(create_documents_df(spark, rows), 1000)
    shard_sizes = sharded_df.groupBy("shard").agg(F.sum(F.length("text"))).collect()
    assert len(shard_sizes) <= 25
    assert [size for _, size in shard_sizes if size > 1000] == [5000]


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(
            create_documents_df(spark, []), str(tmp_path / "shards")
        ).count()
        == 0
    )


def test_sample_corpus_round_trips_through_shards(spark, data_dir, sample_texts):
    assert sorted(
        row[:2] for row in queries.corpus_shards(spark, data_dir).collect()
    ) == sorted(sample_texts)
