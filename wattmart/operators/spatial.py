"""Exact neighbourhood queries on the sphere that avoid all-pairs comparisons in dense areas.

Points (columns ``x``, ``y``, ``z``) are indexed in cubic grid cells slightly more than twice as wide as
the search radius. Cells with more than ``MAX_LEAF_POINTS`` points are subdivided recursively. A search
traverses the tree level by level. It uses the aggregates of cells entirely within the radius, prunes
cells entirely outside it, and expands only those that intersect the boundary.
Sums use a dual-tree traversal, so all the points in a cell resolve their distant neighbours together.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.geo import AXES, EARTH_RADIUS_KM, chord_km, great_circle_km
from wattmart.operators.components import label_components
from wattmart.operators.joins import lookup_join
from wattmart.operators.rows import fan_out, union_all
from wattmart.scratch import Scratch

MAX_LEAF_POINTS = 128

_SPLITS_PER_AXIS = 4
_MILLIMETRE_KM = 1e-6
_AXIS_BITS = 21
_BBOX_COLUMNS = tuple(f"_{bound}_{axis}" for bound in ("low", "high") for axis in AXES)
_NODE_COLUMNS = (*_BBOX_COLUMNS, "_cell")
_PROBE_COLUMNS = tuple(f"_probe{name}" for name in _NODE_COLUMNS)


@dataclass(frozen=True)
class _SpatialTree:
    """A spatial index with one DataFrame of nodes per level.

    Each node has a parent cell (``_parent``) and a bounding box, and is either an expandable cell
    (``_cell``) or a single point (``_cell`` is null). The last level contains only points.
    """

    top_side: float
    levels: list[DataFrame]

    def enter(
        self,
        probes_df: DataFrame,
        chord_radius: float,
        bbox_cols: Sequence[str] = (*AXES, *AXES),
    ) -> DataFrame:
        """Pair each probe (a point, or the box in ``bbox_cols``) with the few top-level cells within ``chord_radius``."""
        for axis, low, high in zip(AXES, bbox_cols, bbox_cols[len(AXES) :]):
            first, last = (
                F.floor(bound / self.top_side)
                for bound in (F.col(low) - chord_radius, F.col(high) + chord_radius)
            )
            probes_df = probes_df.withColumn(
                f"_at_{axis}", F.explode(F.sequence(first, last))
            )
        parent = F.struct(*(F.col(f"_at_{axis}").alias(axis) for axis in AXES))
        return probes_df.withColumn("_parent", parent).drop(
            *(f"_at_{axis}" for axis in AXES)
        )


def sum_within_radius(
    points_df: DataFrame,
    radius_km: float,
    amount_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    leaf_size: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """For each distinct location, sum ``amount_cols`` over all points within the radius, including its own.

    Sums are computed separately for each ``group_cols`` value. Group and amount columns must not be null.
    """
    scratch = Scratch(points_df.sparkSession)
    chord_radius = chord_km(radius_km)
    location_cols = [*group_cols, *AXES]
    sums = {
        name: F.sum(name).cast(points_df.select(F.sum(name)).schema[0].dataType)
        for name in amount_cols
    }
    sum_exprs = [expr.alias(name) for name, expr in sums.items()]
    locations_df = scratch.materialize(
        points_df.groupBy(*location_cols).agg(*sum_exprs)
    )
    tree = _build_tree(
        locations_df, 2 * radius_km, group_cols, sums, leaf_size, scratch
    )

    # Each row pairs a probe node with a target node. A null target marks a resolved pair, whose amounts
    # apply to every point under the probe.
    pairs_df = None
    for nodes_df in tree.levels:
        probe_nodes_df = nodes_df.select(
            *group_cols,
            "_parent",
            *(F.col(name).alias(f"_probe{name}") for name in _NODE_COLUMNS),
        )
        if pairs_df is None:
            root_pairs_df = tree.enter(
                probe_nodes_df.drop("_parent"), chord_radius, _PROBE_COLUMNS
            ).withColumnRenamed("_parent", "_cell")
            pairs_df = fan_out(root_pairs_df, *group_cols, *_PROBE_COLUMNS).withColumns(
                dict.fromkeys([*_BBOX_COLUMNS, *amount_cols], F.lit(None))
            )
        else:
            pairs_df = _prune_and_resolve_pairs(
                _opened(
                    fan_out(pairs_df, *group_cols, *_PROBE_COLUMNS),
                    "_probe_cell",
                    probe_nodes_df,
                    group_cols,
                ),
                chord_radius,
            )
        if nodes_df is not tree.levels[-1]:
            pairs_df = _prune_and_resolve_pairs(
                _opened(pairs_df, "_cell", nodes_df, group_cols).dropna(
                    subset=list(amount_cols), how="all"
                ),
                chord_radius,
            )
            pairs_df = scratch.materialize(
                pairs_df.groupBy(*group_cols, *_PROBE_COLUMNS, *_NODE_COLUMNS).agg(
                    *sum_exprs
                )
            )

    # Most of the work is point-to-point at the leaf level, which needs a single distance and no bounding boxes.
    probes_df = pairs_df.select(
        *group_cols,
        *(F.col(f"_probe_low_{axis}").alias(axis) for axis in AXES),
        "_cell",
        *amount_cols,
    )
    leaf_renames = {"_parent": "_cell"} | {name: f"_own_{name}" for name in amount_cols}
    candidates_df = lookup_join(
        probes_df,
        nodes_df.drop("_cell").withColumnsRenamed(leaf_renames),
        [*group_cols, "_cell"],
        "left",
        spread_by=AXES,
    )
    distance = _euclidean_norm([F.col(f"_low_{axis}") - F.col(axis) for axis in AXES])
    in_range_df = candidates_df.filter(
        F.col("_cell").isNull() | (distance <= chord_radius)
    )
    return (
        in_range_df.withColumns(
            {name: F.coalesce(leaf_renames[name], name) for name in amount_cols}
        )
        .groupBy(*location_cols)
        .agg(*sum_exprs)
    )


def find_nearest_with_other_label(
    points_df: DataFrame,
    radius_km: float,
    id_col: str,
    label_col: str,
    leaf_size: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """For each location and label, find the nearest point within the radius that has a different label.

    Adds ``nearest_id`` and ``nearest_km``; locations with no such point are omitted. Distances are
    compared to the nearest millimetre, and ties are broken by lowest ID.
    """
    scratch = Scratch(points_df.sparkSession)
    chord_radius = chord_km(radius_km)
    probe_keys = [*AXES, label_col]
    probes_df = scratch.materialize(
        points_df.groupBy(*probe_keys).agg(F.min(id_col).alias("_id"))
    )

    # For any probe, the best match at a location is one of its two labels with the lowest IDs.
    ranked_df = probes_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*AXES).orderBy("_id"))
    )
    targets_df = ranked_df.filter(F.col("_rank") <= 2).select(
        *AXES, "_id", F.col(label_col).alias("_only_label")
    )
    single_label = F.when(
        F.min("_only_label") == F.max("_only_label"), F.min("_only_label")
    )
    tree = _build_tree(
        targets_df,
        2 * radius_km,
        (),
        {"_id": F.min("_id"), "_only_label": single_label},
        leaf_size,
        scratch,
    )

    frontier_df = tree.enter(
        probes_df.select(*probe_keys, F.lit(chord_radius).alias("_limit")), chord_radius
    )
    match_dfs = []
    within_limit = F.col("_near") <= F.col("_limit")
    for nodes_df in tree.levels:
        candidates_df = _join_frontier_to_nodes(
            frontier_df, nodes_df, probe_keys
        ).filter(within_limit & ~F.col("_only_label").eqNullSafe(F.col(label_col)))
        match_dfs.append(
            candidates_df.filter(F.col("_cell").isNull()).select(
                *probe_keys, "_id", "_near"
            )
        )
        if nodes_df is not tree.levels[-1]:
            # Each candidate cell contains a match, so its farthest corner is an upper bound on the nearest distance.
            upper_bound = (
                F.min("_far").over(Window.partitionBy(*probe_keys)) + 2 * _MILLIMETRE_KM
            )
            cells_df = candidates_df.filter(F.col("_cell").isNotNull()).withColumn(
                "_limit", F.least("_limit", upper_bound)
            )
            next_frontier_df = cells_df.filter(within_limit).select(
                *probe_keys, "_limit", F.col("_cell").alias("_parent")
            )
            frontier_df = scratch.materialize(next_frontier_df)

    distance = great_circle_km(F.col("_near"))
    sort_key = F.struct(
        F.rint(distance / _MILLIMETRE_KM),
        F.col("_id").alias("nearest_id"),
        distance.alias("nearest_km"),
    )
    nearest_df = (
        union_all(match_dfs).groupBy(*probe_keys).agg(F.min(sort_key).alias("_best"))
    )
    return nearest_df.select(*probe_keys, "_best.nearest_id", "_best.nearest_km")


def cluster_by_single_linkage(
    points_df: DataFrame,
    radius_km: float,
    label_col: str,
    leaf_size: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Add a cluster label in ``label_col``, shared by points connected through hops no longer than the radius.

    All points in a cube whose diagonal equals the radius belong to the same cluster. These cubes (patches)
    are the graph's vertices, and the search between two patches stops at the first edge found.
    """
    scratch = Scratch(points_df.sparkSession)
    chord_radius = chord_km(radius_km)
    patch_size = chord_radius / math.sqrt(3) * (1 - 1e-6)
    with_patch_df = points_df.withColumn("_patch", _packed_cell_id(patch_size))
    locations_df = scratch.materialize(with_patch_df.select(*AXES, "_patch").distinct())
    targets_df = locations_df.select(
        *AXES, F.col("_patch").alias("_other"), F.struct(*AXES).alias("_witness")
    )
    aggregates = {"_other": F.min("_other"), "_witness": F.min("_witness")}
    tree = _build_tree(
        targets_df, _SPLITS_PER_AXIS * patch_size, (), aggregates, leaf_size, scratch
    )

    frontier_df = tree.enter(locations_df, chord_radius)
    edge_dfs = []
    edge_cols = ["_patch", "_other"]
    for nodes_df in tree.levels:
        candidates_df = _join_frontier_to_nodes(frontier_df, nodes_df).filter(
            (F.col("_patch") < F.col("_other")) & (F.col("_near") <= chord_radius)
        )
        representative_in_range = (
            _euclidean_norm([F.col(axis) - F.col("_witness")[axis] for axis in AXES])
            <= chord_radius
        )
        edges_df = (
            candidates_df.filter(representative_in_range).select(*edge_cols).distinct()
        )
        if nodes_df is not tree.levels[-1]:
            edges_df = scratch.materialize(edges_df)
            cells_df = candidates_df.filter(F.col("_cell").isNotNull()).select(
                *AXES, *edge_cols, F.col("_cell").alias("_parent")
            )
            frontier_df = scratch.materialize(
                lookup_join(cells_df, edges_df, edge_cols, "anti").drop("_other")
            )
        edge_dfs.append(edges_df)
    return label_components(
        with_patch_df, "_patch", union_all(edge_dfs), label_col
    ).drop("_patch")


def _build_tree(
    points_df: DataFrame,
    top_cell_size: float,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    leaf_size: int,
    scratch: Scratch,
) -> _SpatialTree:
    """Build a spatial index of ``points_df``. ``aggregates`` maps each node attribute to its per-cell aggregate."""
    keys = [*group_cols, "_parent"]
    bound_to_axis = {f"_low_{axis}": axis for axis in AXES} | {
        f"_high_{axis}": axis for axis in AXES
    }
    point_node_cols = [
        *keys,
        *aggregates,
        *(F.col(axis).alias(bound) for bound, axis in bound_to_axis.items()),
    ]
    null_cell = F.lit(None).cast("struct<x: long, y: long, z: long>").alias("_cell")
    bbox_exprs = [F.min(axis).alias(f"_low_{axis}") for axis in AXES] + [
        F.max(axis).alias(f"_high_{axis}") for axis in AXES
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]

    levels, cell_size = [], top_cell_size
    while True:
        points_df = points_df.withColumn("_parent", _grid_cell(cell_size))
        dense_cells_df = (
            points_df.groupBy(*keys)
            .count()
            .filter(F.col("count") > leaf_size)
            .select(*keys)
        )
        if cell_size < _MILLIMETRE_KM / 10 or dense_cells_df.isEmpty():
            return _SpatialTree(
                top_cell_size, [*levels, points_df.select(*point_node_cols, null_cell)]
            )
        flagged_df = lookup_join(
            points_df,
            dense_cells_df.withColumn("_crowded", F.lit(True)),
            keys,
            "left",
            spread_by=AXES,
        )
        flagged_df = scratch.materialize(flagged_df)
        cell_size /= _SPLITS_PER_AXIS
        points_df = flagged_df.filter("_crowded").drop("_crowded")
        cells_df = points_df.groupBy(*keys, _grid_cell(cell_size).alias("_cell")).agg(
            *bbox_exprs, *agg_exprs
        )
        leaf_points_df = flagged_df.filter(F.col("_crowded").isNull()).select(
            *point_node_cols, null_cell
        )
        levels.append(scratch.materialize(cells_df.unionByName(leaf_points_df)))


def _opened(
    pairs_df: DataFrame,
    cell_col: str,
    children_df: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Expand each cell in ``cell_col`` into its child nodes. Rows with a null cell are unchanged."""
    child_cols = children_df.drop(*group_cols, "_parent").columns
    lookup_df = children_df.select(
        *group_cols,
        F.col("_parent").alias(cell_col),
        *(F.col(name).alias(f"_child{name}") for name in child_cols),
    )
    joined_df = lookup_join(
        pairs_df,
        lookup_df,
        [*group_cols, cell_col],
        "left",
        spread_by=[*_PROBE_COLUMNS, *_NODE_COLUMNS],
    )
    replacements = {
        name: F.when(F.col(cell_col).isNull(), F.col(name)).otherwise(
            F.col(f"_child{name}")
        )
        for name in child_cols
    }
    return joined_df.withColumns(replacements).select(*pairs_df.columns)


def _prune_and_resolve_pairs(pairs_df: DataFrame, chord_radius: float) -> DataFrame:
    """Drop pairs entirely beyond ``chord_radius``, and resolve those entirely within it by nulling their target."""
    bounds = [
        [
            F.col(f"{prefix}_{bound}_{axis}")
            for prefix in ("", "_probe")
            for bound in ("low", "high")
        ]
        for axis in AXES
    ]
    min_distance = _euclidean_norm(
        [
            F.greatest(low - probe_high, probe_low - high, F.lit(0.0))
            for low, high, probe_low, probe_high in bounds
        ]
    )
    max_distance = _euclidean_norm(
        [
            F.greatest(high - probe_low, probe_high - low)
            for low, high, probe_low, probe_high in bounds
        ]
    )
    pruned_df = pairs_df.filter(min_distance <= chord_radius).withColumn(
        "_on_rim", max_distance > chord_radius
    )
    return pruned_df.withColumns(
        {name: F.when(F.col("_on_rim"), F.col(name)) for name in _NODE_COLUMNS}
    ).drop("_on_rim")


def _join_frontier_to_nodes(
    frontier_df: DataFrame, nodes_df: DataFrame, probe_keys: Sequence[str] = AXES
) -> DataFrame:
    """Join probes to the child nodes of their frontier cells, adding the distance bounds ``_near`` and ``_far``."""
    joined_df = lookup_join(
        fan_out(frontier_df, *probe_keys), nodes_df, ["_parent"], spread_by=probe_keys
    )
    bbox_offsets = [
        (F.col(f"_low_{axis}") - F.col(axis), F.col(axis) - F.col(f"_high_{axis}"))
        for axis in AXES
    ]
    min_distance = _euclidean_norm(
        [F.greatest(below, above, F.lit(0.0)) for below, above in bbox_offsets]
    )
    max_distance = _euclidean_norm(
        [F.least(below, above) for below, above in bbox_offsets]
    )
    return joined_df.withColumns({"_near": min_distance, "_far": max_distance})


def _euclidean_norm(offsets: Sequence[Column]) -> Column:
    x, y, z = offsets
    return F.sqrt(x * x + y * y + z * z)


def _grid_cell(cell_size: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / cell_size).alias(axis) for axis in AXES))


def _packed_cell_id(cell_size: float) -> Column:
    """Pack the grid cell coordinates into a single 64-bit integer."""
    axis_offset = 1 << (_AXIS_BITS - 1)
    if EARTH_RADIUS_KM / cell_size >= axis_offset - 1:
        raise ValueError("the radius must be at least 11 metres")
    x, y, z = (F.floor(F.col(axis) / cell_size) + axis_offset for axis in AXES)
    return F.shiftleft(x, 2 * _AXIS_BITS) + F.shiftleft(y, _AXIS_BITS) + z
