"""Bottom-k sketches of documents: the k smallest hashes of their word shingles.

The k smallest hashes of a union are a uniform sample of it and can be computed from the sketches of its
subsets. Sketches are therefore mergeable, and can estimate Jaccard similarity and containment (Broder, "On
the Resemblance and Containment of Documents", 1997) and the number of distinct shingles (Beyer et al., "On
Synopses for Distinct-Value Estimation Under Multiset Operations", 2007). The relative error is about
1 / sqrt(k), and results are exact when the sets involved have fewer than k shingles combined.

A sketch is an array of 64-bit integers in ascending order. Functions that take sketches treat null as an
empty sketch, and must be called with the same ``k`` that was used to build them.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmart.llm.arrays import lengths_to_offsets, expand_segments
from wattmart.llm.expressions import let, normalize_text
from wattmart.llm.words import Words
from wattmart.llm.workers import ship_package, iter_slices

SKETCH_SIZE = 128
SHINGLE_SIZE = 5


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_SIZE
) -> Column:
    """Compute the bottom-k sketch of a text of any length, without truncation.

    Null text or text with no words produces an empty sketch. Text with fewer than ``shingle_size`` words
    is treated as a single shingle. Texts that differ only in ASCII case and whitespace have equal sketches.
    """
    ship_package(SparkSession.active())

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = Words.of(texts).shingle_sets(shingle_size)
        doc_indices, positions = expand_segments(np.minimum(sizes, k))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.minimum(sizes, k)),
            shingles[lengths_to_offsets(sizes)[doc_indices] + positions],
        )

    @F.arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_batch(texts[row_slice])
                for row_slice in iter_slices(texts, 2 << 20)
            ]
        )

    return bottom_k(normalize_text(text))


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(
        F.sort_array(F.array_union(_coalesce_empty(left), _coalesce_empty(right))), 1, k
    )


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches grouped by ``keys``, including null keys, e.g. per source or per chunked document.

    Chunks of a document must overlap by the shingle size minus one word, or shingles that cross chunk
    boundaries are missed. Each task emits at most k hashes per key, so skewed keys are safe.
    """
    hashes_df = df.select(
        F.struct(*keys).alias("key"), F.explode_outer(sketch_col).alias("hash")
    ).distinct()
    hash_rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = hashes_df.withColumn("place", hash_rank).filter(F.col("place") <= k)
    merged_df = bottom_k_df.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged_df.select("key.*", F.col("hashes").alias(sketch_col))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both sketches are empty."""
    intersection = F.array_intersect(_coalesce_empty(left), _coalesce_empty(right))
    similarity = let(
        merge_sketches(left, right, k),
        lambda union: _overlap_fraction(union, intersection),
    )
    return F.coalesce(similarity, F.lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``; 1 if ``query`` is empty.

    Only hashes within the range covered by the ``reference`` sketch can be compared. Returns null if
    ``query`` is so much smaller that none of its hashes fall in that range.
    """
    max_hash = F.get(reference, k - 1)
    in_range_hashes = F.filter(query, lambda x: max_hash.isNull() | (x <= max_hash))
    return F.when(
        F.size(query) > 0,
        let(
            in_range_hashes,
            lambda sample: _overlap_fraction(sample, _coalesce_empty(reference)),
        ),
    ).otherwise(1.0)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the position of the k-th smallest hash in the hash range."""
    range_fraction = (F.get(sketch, k - 1).cast("double") + 2.0**63) / 2.0**64
    return F.coalesce(
        F.try_divide(F.lit(k - 1), range_fraction), F.size(_coalesce_empty(sketch))
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(_coalesce_empty(sketch), lambda x: F.lpad(F.hex(x), 16, "0")), ""
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a string produced by ``sketch_to_hex`` back into a sketch."""

    def parse_hash(digits: Column) -> Column:
        high, low = (
            F.conv(F.substring(digits, start, 8), 16, 10).cast("long")
            for start in (1, 9)
        )
        return F.shiftleft(high, 32).bitwiseOR(low)

    return F.transform(
        F.regexp_extract_all(normalize_text(fingerprint), F.lit(".{16}"), 0), parse_hash
    )


def _coalesce_empty(sketch: Column) -> Column:
    return F.coalesce(sketch, F.array().cast("array<long>"))


def _overlap_fraction(sample: Column, reference: Column) -> Column:
    return F.try_divide(F.size(F.array_intersect(sample, reference)), F.size(sample))
