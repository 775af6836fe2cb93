"""An exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Shingles are sorted by ascending document frequency across the corpus, so two sets that meet the threshold
must share a shingle in their prefixes. Sets with the same size and prefix form a group. Group pairs are
pruned by size and position, and only the remaining pairs are expanded to their members and verified
(Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012).

Three optimizations avoid quadratic cost on large clusters of duplicates:

- Identical sets are deduplicated into one node. Shingles unique to one document count towards set size but
  are omitted from the prefix, so near-duplicates that differ in such shingles still share a group.
- Each group is first compared with the leader (the most typical group) of each of its prefix shingles.
- The exhaustive search then only pairs groups that are not already in the same connected component.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.llm.arrays import lengths_to_offsets, factorize, segment_sums
from wattmart.llm.blocks import (
    Block,
    ReceivedBlocks,
    flat_map_blocks,
    shuffle_to_rows,
    filter_by_slot,
)
from wattmart.llm.tables import materialize
from wattmart.llm.words import WORDS, WordBatches, Words, read_document_ids
from wattmart.llm.workers import schema_with_doc_id
from wattmart.operators.components import label_components
from wattmart.scratch import Scratch

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8

_PROFILE_SCHEMA = "n_shingles long, set_id binary, group binary, typicality double, prefix array<long>, shared array<long>"
_TAG_BITS = 32
_HASH_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


class JaccardJoin:
    """Match rows of ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The threshold is inclusive. A text with fewer than ``shingle_words`` words is a single shingle. A text
    that is null or has no words has an empty set and never matches. Duplicate rows and null ids are
    treated like any other row, and extra columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_SIZE,
        threshold: float = SIMILARITY_THRESHOLD,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._scratch = Scratch(docs.sparkSession)
        with Scratch(docs.sparkSession) as temp_scratch:
            self._documents = self._store(
                _build_profiles(docs, shingle_words, self._threshold, temp_scratch)
            )
        distinct_sets = (
            self._documents.filter(F.col("group").isNotNull())
            .drop("doc_id")
            .dropDuplicates(["set_id"])
        )
        self._sets = self._store(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        self._postings = self._store(self._group_postings())

    def components(self) -> DataFrame:
        """Return each row's doc_id, ``n_shingles`` and ``component_id`` (the minimum id in its connected component)."""
        nodes = self._sets.select("set_id", "node", "group")
        initial_components = self._store(
            label_components(nodes, "node", self._links_to_leaders(), "component")
        )
        cross_edges = self._links_between_components(initial_components).select(
            "component", "other_component"
        )
        merged = self._store(
            label_components(
                initial_components, "component", cross_edges, "family"
            ).select("set_id", "family")
        )

        min_ids = (
            merged.join(self._representatives(), "set_id")
            .groupBy("family")
            .agg(F.min("doc_id").alias("least"))
        )
        labelled_sets = merged.join(self._store(min_ids), "family")
        docs = self._documents
        has_set = F.col("set_id").isNotNull()
        singletons = docs.filter(~has_set).select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        return singletons.union(
            docs.filter(has_set)
            .join(labelled_sets, "set_id")
            .select("doc_id", "n_shingles", "least")
        )

    def pairs(self) -> DataFrame:
        """Return the representative ids and ``similarity`` of every matching pair of distinct sets."""
        edges = self._links_between_components(
            self._sets.select("node", "group", F.col("node").alias("component"))
        )
        node_doc_ids = (
            self._sets.select("set_id", "node")
            .join(self._representatives(), "set_id")
            .select("node", "doc_id")
        )
        joined = edges.join(node_doc_ids, "node").join(
            _other(node_doc_ids), "other_node"
        )
        id_cols = "doc_id", "other_doc_id"
        return joined.select(
            F.least(*id_cols).alias("doc_id"),
            F.greatest(*id_cols).alias("other_doc_id"),
            "similarity",
        )

    def membership(self) -> DataFrame:
        """Return each row's doc_id and ``representative`` (the minimum id among rows with the same set)."""
        representatives = self._store(
            self._representatives().toDF("set_id", "representative")
        )
        docs = self._documents
        has_set = F.col("set_id").isNotNull()
        members = (
            docs.filter(has_set)
            .join(representatives, "set_id")
            .select("doc_id", "representative")
        )
        return members.union(docs.filter(~has_set).select("doc_id", "doc_id"))

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df, self._scratch, _HASH_WRITE_OPTIONS)

    def _representatives(self) -> DataFrame:
        return (
            self._documents.filter(F.col("set_id").isNotNull())
            .groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"))
        )

    def _group_postings(self) -> DataFrame:
        """Build the inverted index, with one row per group and prefix shingle.

        ``reach`` is the size of the largest set the group could match if this were their first shared
        shingle. At that shingle, the smaller set of a matching pair always has ``reach >= n_shingles``.
        """
        groups = self._sets.groupBy("group", "n_shingles").agg(
            F.max(F.struct("typicality", "node")).alias("head"),
            F.any_value("prefix").alias("prefix"),
        )
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        size = F.col("n_shingles")
        min_overlap = F.call_function(
            "div", numerator * size + denominator - 1, F.lit(denominator)
        )
        postings = groups.select(
            "*",
            F.size("prefix").alias("length"),
            F.posexplode("prefix").alias("at", "shingle"),
        )
        max_overlap = min_overlap - 1 + F.col("length") - F.col("at")
        max_match_size = (
            F.call_function(
                "div", max_overlap * (numerator + denominator), F.lit(numerator)
            )
            - size
        )
        return postings.select(
            "shingle", "group", "n_shingles", max_match_size.alias("reach"), "head"
        )

    def _links_to_leaders(self) -> DataFrame:
        """Verify each set against its group's most typical set (``head``) and the leaders of its prefix shingles."""
        indexed = self._postings.filter(_passes_self_size_filter())
        leaders = indexed.groupBy("shingle").agg(
            F.max(F.struct("head", "n_shingles", "reach")).alias("leader")
        )
        leaders = self._store(
            _other(leaders.select("shingle", "leader.*"), but="shingle")
        )
        group_leaders = (
            self._postings.join(leaders, "shingle")
            .filter(_passes_pair_size_filter())
            .select("group", "other_head.node")
        )
        group_candidates = (
            group_leaders.union(indexed.select("group", "head.node"))
            .distinct()
            .toDF("group", "other_node")
        )
        candidates = (
            self._sets.select("group", "node")
            .join(group_candidates, "group")
            .filter("node != other_node")
        )
        return self._verified(candidates.drop("group")).select("node", "other_node")

    def _links_between_components(self, nodes: DataFrame) -> DataFrame:
        """Return all matching pairs of ``nodes`` (node, group, component) that are in different components."""
        group_components = nodes.select("group", "component").distinct()
        postings = self._store(
            self._postings.drop("head").join(group_components, "group")
        )
        size_bounds = F.min("n_shingles").alias("n_shingles"), F.max("reach").alias(
            "reach"
        )
        components = self._store(
            postings.groupBy("shingle", "component").agg(*size_bounds)
        )

        # Pair components first, using their loosest size bounds, then expand to groups one side at a time.
        pairs = components.filter(_passes_self_size_filter()).join(
            _other(components, but="shingle"), "shingle"
        )
        pairs = pairs.filter(F.col("component") != F.col("other_component"))
        for col_prefix, groups in (
            ("", postings.filter(_passes_self_size_filter())),
            ("other_", _other(postings, but="shingle")),
        ):
            pairs = pairs.filter(_passes_pair_size_filter()).drop(
                f"{col_prefix}n_shingles", f"{col_prefix}reach"
            )
            pairs = pairs.join(groups, ["shingle", f"{col_prefix}component"])
        smaller_first = F.array("n_shingles", "component") < F.array(
            "other_n_shingles", "other_component"
        )
        group_pairs = pairs.filter(smaller_first & _passes_pair_size_filter()).select(
            *group_components.columns, *_other(group_components).columns
        )

        members = nodes.select("group", "component", "node")
        candidates = (
            group_pairs.distinct()
            .join(members, group_components.columns)
            .join(_other(members), _other(group_components).columns)
        )
        return self._verified(candidates.drop("group", "other_group"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the (``node``, ``other_node``) candidates that meet the threshold, with their ``similarity``."""
        sets = self._sets.select("node", "n_shingles", "shared")
        joined = candidates.join(_other(sets), "other_node").join(sets, "node")
        overlap = F.explode(
            F.array(F.size(F.array_intersect("shared", "other_shared")).cast("long"))
        )
        intersection_size = F.col("common")
        union_size = F.col("n_shingles") + F.col("other_n_shingles") - intersection_size
        matches = joined.withColumn("common", overlap).filter(
            self._threshold.denominator * intersection_size
            >= self._threshold.numerator * union_size
        )
        return matches.select(
            *candidates.columns, (intersection_size / union_size).alias("similarity")
        )


def deduplicate_by_similarity(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the minimum doc_id in each connected component, with all its columns. Null ids sort last.

    Texts without words are all kept. Rows with the same id and text are deduplicated to a single row.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text"),
    )
    labelled = JaccardJoin(
        docs.select(row_key.alias("doc_id"), "text"), shingle_words, threshold
    ).components()
    retained_keys = labelled.filter(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("identity")
    )
    keyed_rows = docs.select(
        row_key.alias("identity"), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return keyed_rows.join(retained_keys.distinct(), "identity", "semi").select("row.*")


def _build_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Compute each document's set size and, if enough of its shingles occur elsewhere, its set and prefix.

    Document frequencies are counted by truncated hash. Collisions inflate a shingle's frequency equally
    for all documents, which changes the shingle order but not the join result.
    """
    batches = WordBatches.of(docs, scratch)
    router = batches.post()
    hash_range = batches.owners << _TAG_BITS

    def send_shingle_counts(address: int, data: bytes) -> Iterator[Block]:
        shingles, _ = Words.unpacked(data).shingle_sets(shingle_words)
        short_hashes, counts = np.unique(shingles % hash_range, return_counts=True)
        return router.send(
            address,
            short_hashes >> _TAG_BITS,
            short_hashes & ((1 << _TAG_BITS) - 1),
            counts,
        )

    def profile_batch(received: ReceivedBlocks) -> list:
        shingles, sizes = Words.unpacked(received.slots[WORDS]).shingle_sets(
            shingle_words
        )
        # Sorted truncated hashes are already ordered by shard, so they line up with the responses.
        frequencies = received.columns(1)[0][factorize(shingles % hash_range)[1]]
        shared_counts = segment_sums(frequencies > 1, sizes)
        is_candidate = (sizes > 0) & (
            threshold.denominator * shared_counts >= threshold.numerator * sizes
        )
        rows = [(None,) * 5] * len(sizes)
        seen = set()
        offsets = lengths_to_offsets(sizes)
        for i in np.flatnonzero(is_candidate):
            doc_slice = slice(offsets[i], offsets[i + 1])
            set_id = xxhash.xxh3_128_digest(shingles[doc_slice])
            profile = (
                (None,) * 4
                if set_id in seen
                else _profile_shingle_set(
                    shingles[doc_slice], frequencies[doc_slice], threshold
                )
            )
            rows[i] = (set_id, *profile)
            seen.add(set_id)
        return [
            read_document_ids(received),
            pa.array(sizes),
            *map(list, zip(*rows, strict=True)),
        ]

    totals = router.totals(
        flat_map_blocks(filter_by_slot(batches.blocks, WORDS), send_shingle_counts),
        values=1,
    )
    return shuffle_to_rows(
        batches.blocks.union(totals),
        profile_batch,
        schema_with_doc_id(docs, _PROFILE_SCHEMA),
    )


def _profile_shingle_set(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple:
    """Return a set's group key, typicality (mean frequency of its rarest shingles), prefix and shared shingles."""
    rarest = np.argsort(frequencies, kind="stable")[
        : len(shingles) - math.ceil(threshold * len(shingles)) + 1
    ]
    prefix = shingles[rarest[frequencies[rarest] > 1]]
    group_key = xxhash.xxh3_128_digest(prefix, seed=len(shingles))
    return (
        group_key,
        float(frequencies[rarest].mean()),
        prefix,
        shingles[frequencies > 1],
    )


def _other(df: DataFrame, but: str | None = None) -> DataFrame:
    return df.toDF(*(name if name == but else f"other_{name}" for name in df.columns))


def _passes_self_size_filter() -> Column:
    return F.col("n_shingles") <= F.col("reach")


def _passes_pair_size_filter() -> Column:
    return (F.col("other_n_shingles") <= F.col("reach")) & (
        F.col("n_shingles") <= F.col("other_reach")
    )
