"""Multi-start k-means over the full dataset, without sampling.

Outliers give k-means many poor local optima, so a single initialization is not enough. All runs are updated
in the same scan, and only per-cluster sums are shuffled. Coordinates must be decimals: their sums are
exact, so the result does not depend on how the rows are partitioned.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmart.functions.measures import safe_ratio
from wattmart.scratch import Scratch
from wattmart.session import create_local_dataframe

Centroids = tuple[tuple[float, ...], ...]

_RUNS_SCHEMA = "runs array<array<array<double>>>"
# Small enough for a block to fit in the CPU cache and for a double to sum its 32-bit integers exactly.
_BLOCK_ROWS = 4096


def fit_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    starts: int = 100,
    seed: int = 0,
) -> Centroids:
    """Return the converged centroids with the lowest squared error across ``starts`` k-means++ initializations.

    Lloyd's algorithm iterates until every run has converged. Fewer than ``k`` centroids are returned only
    if there are fewer than ``k`` distinct points.
    """

    def update_centroids(runs: Sequence[Centroids]) -> list[tuple[Centroids, float]]:
        """Run one Lloyd iteration and return each run's new centroids and explained sum of squares."""
        clusters = defaultdict(list)
        for run, _, size, *centroid in sorted(
            _compute_cluster_means(materialized, feature_cols, runs).collect()
        ):
            clusters[run].append(
                (tuple(centroid), size * sum(value * value for value in centroid))
            )
        return [
            (tuple(sorted(dict(stats))), sum(dict(stats).values()))
            for stats in clusters.values()
        ]

    explained_ss: dict[Centroids, float] = {}
    visited: set[Centroids] = set()
    with Scratch(points.sparkSession) as scratch:
        materialized = scratch.materialize(
            points.withColumn("point", _feature_vector(feature_cols))
        )
        if not (
            initial_centroids := _init_centroids(
                materialized, len(feature_cols), k, starts, seed
            )
        ):
            return ()
        active = {centroids for centroids, _ in update_centroids(initial_centroids)}
        # A run stops when it reaches centroids that any run has visited. A converged run repeats its own.
        while runs := sorted(active - visited):
            visited, updated = visited | active, update_centroids(runs)
            explained_ss |= {
                centroids: score for centroids, score in updated if centroids in visited
            }
            active = {centroids for centroids, _ in updated}
    return max(sorted(explained_ss), key=explained_ss.get, default=())


def assign_cluster(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return the zero-based index of the nearest centroid. Ties go to the lowest index."""
    centroids_lit = F.lit(list(map(list, centroids))).cast("array<array<double>>")
    return _argmin(
        _squared_distances(
            _feature_vector(feature_cols),
            centroids_lit,
            len(centroids) or 1,
            len(feature_cols),
        )
    )


def _compute_cluster_means(
    points: DataFrame, feature_cols: Sequence[str], runs: Sequence[Centroids]
) -> DataFrame:
    """Return the size and feature means per run and cluster. Each task computes partial sums for all runs at once."""
    scales = {
        f"sum_{i}": getattr(points.schema[feature].dataType, "scale", 0)
        for i, feature in enumerate(feature_cols)
    }
    sums_ddl = ", ".join(
        f"{name} decimal(38, {scale})" for name, scale in scales.items()
    )
    schema = StructType.fromDDL(f"run int, cluster int, size long, {sums_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def split_into_words(decimals: pa.Array) -> np.ndarray:
        """Split each 128-bit decimal into four 32-bit words, of which only the last is signed."""
        words = np.frombuffer(
            decimals.buffers()[1], "<u4", 4 * len(decimals), 16 * decimals.offset
        ).reshape(-1, 4)
        return np.column_stack([words[:, :3], words[:, 3].view("<i4")])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [
            np.zeros((len(centroids), 1 + 4 * len(scales)), np.int64)
            for centroids in runs
        ]
        for block in (
            batch.slice(offset, _BLOCK_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BLOCK_ROWS)
        ):
            coordinates = (
                block["point"].flatten().to_numpy().reshape(len(block), -1).T.copy()
            )
            summands = np.column_stack(
                [
                    np.ones(len(block)),
                    *(split_into_words(block[name]) for name in scales),
                ]
            )
            for centroids, total in zip(runs, totals, strict=True):
                distances = sum(
                    (x - c[:, None]) ** 2
                    for x, c in zip(coordinates, np.array(centroids).T)
                )
                membership = (
                    distances.argmin(axis=0) == np.arange(len(centroids))[:, None]
                )
                total += (membership.astype(float) @ summands).astype(np.int64)

        rows = []
        for run, total in enumerate(totals):
            unscaled = total[:, 1:].reshape(len(total), -1, 4).astype(object) @ [
                1,
                2**32,
                2**64,
                2**96,
            ]
            for cluster in np.flatnonzero(total[:, 0]):
                sums = (
                    Decimal(f"{value}e-{scale}")
                    for value, scale in zip(unscaled[cluster], scales.values())
                )
                rows.append(
                    dict(
                        zip(
                            arrow_schema.names,
                            (run, cluster, total[cluster, 0], *sums),
                            strict=True,
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    decimals = (
        F.col(feature).cast(schema[name].dataType).alias(name)
        for feature, name in zip(feature_cols, scales, strict=True)
    )
    partial_sums = points.select("point", *decimals).mapInArrow(
        compute_partial_sums, schema
    )
    return partial_sums.groupBy("run", "cluster").agg(
        F.sum("size"), *(safe_ratio(F.sum(name), F.sum("size")) for name in scales)
    )


def _init_centroids(
    points: DataFrame, dimensions: int, k: int, starts: int, seed: int
) -> list[Centroids]:
    """Sample each run's k-means++ centroids, weighting points by squared distance to the nearest chosen centroid.

    Each point gets a hash-derived exponential sampling key with its weight as the rate. The smallest key is selected.
    """
    weight = F.coalesce(
        F.array_min(
            _squared_distances(F.col("point"), F.col("centres"), k, dimensions)
        ),
        F.lit(1.0),
    )
    # Aggregate each coordinate separately: aggregating whole arrays would make Spark sort every (point, run) pair.
    sampled_coords = [F.min_by(F.col("point")[i], "rings") for i in range(dimensions)]
    runs: list[Centroids] = [()] * starts
    for draw in range(k):
        row_hash = F.xxhash64(
            F.lit(seed), F.lit(draw), F.col("run").cast("long"), *points.columns
        )
        uniform = (F.pmod(row_hash, F.lit(2**52)) + 0.5) / 2**52
        sampling_key = F.coalesce(
            F.try_divide(-F.log(uniform), weight), F.lit(float("inf"))
        )
        chosen_centroids = create_local_dataframe(
            points.sparkSession, [(runs,)], _RUNS_SCHEMA
        ).scalar()
        candidates = points.select(
            "*", F.posexplode(chosen_centroids).alias("run", "centres")
        ).withColumn("rings", sampling_key)
        runs = [
            (*runs[run], tuple(point))
            for run, *point in sorted(
                candidates.groupBy("run").agg(*sampled_coords).collect()
            )
        ]
    return runs


def _feature_vector(feature_cols: Sequence[str]) -> Column:
    return F.array(*(F.col(feature).cast("double") for feature in feature_cols))


def _squared_distances(
    point: Column, centroids: Column, k: int, dimensions: int
) -> Column:
    """Return the squared distances to the first ``k`` centroids, padded with nulls if there are fewer."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            diff * diff for diff in (point[i] - centroid[i] for i in range(dimensions))
        )

    return F.array(*(squared_distance(F.get(centroids, index)) for index in range(k)))


def _argmin(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
