"""Geospatial facility analytics: map grid aggregation, campus clustering and nearest-competitor search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.analytics.consumption import join_energy_totals
from wattmart.functions.geo import AXES, to_cartesian
from wattmart.functions.measures import MW_TOTAL_TYPE, total_mw, total_mwh
from wattmart.operators.integrity import violates_any, range_rules
from wattmart.operators.joins import lookup_join, materialize_for_size_stats
from wattmart.operators.rows import union_all
from wattmart.operators.spatial import (
    MAX_LEAF_POINTS,
    cluster_by_single_linkage,
    find_nearest_with_other_label,
    sum_within_radius,
)
from wattmart.schema.tables import FACILITIES
from wattmart.scratch import materialize
from wattmart.session import run_concurrently

KW_PER_MW = 1000

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def facility_map_grid(
    facilities: DataFrame, readings: DataFrame, zoom_levels: Sequence[int] = (1, 10)
) -> DataFrame:
    """Aggregate facility count, capacity and energy by grid cell at each zoom level (cells per degree)."""
    zoom = F.col("cells_per_degree")
    return (
        join_energy_totals(facilities.dropna(subset=_COORDINATE_COLUMNS), readings)
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            zoom,
            F.floor(F.col("latitude") * zoom).cast("int").alias("cell_row"),
            F.floor(F.col("longitude") * zoom).cast("int").alias("cell_col"),
        )
        .agg(
            F.count("*").alias("facilities"),
            F.count_if("is_ai_focused").alias("ai_facilities"),
            total_mw("capacity_mw").alias("capacity_mw"),
            total_mwh("energy_mwh").alias("energy_mwh"),
        )
    )


def nearest_competitor(
    facilities: DataFrame, radius_km: float = 10.0, leaf_points: int = MAX_LEAF_POINTS
) -> DataFrame:
    """Return each facility's competitor count, competitor capacity and nearest competitor within ``radius_km``.

    Competitor totals are the totals for all nearby sites minus those for the same company's nearby sites.
    Both can be aggregated without enumerating every pair of sites in a dense area.
    """
    # Integer kilowatts are as exact as the decimal capacity and several times faster to sum.
    capacity_kw = (F.zeroifnull("capacity_mw") * KW_PER_MW).cast("long").alias("kw")
    sites = facilities.filter(_has_valid_coordinates()).select(
        "datacenter_id",
        "company",
        *to_cartesian(),
        F.lit(1).alias("sites"),
        capacity_kw
    )
    measure_cols = ["sites", "kw"]
    spatial_queries = [
        lambda: materialize(
            sum_within_radius(sites, radius_km, measure_cols, (), leaf_points)
        ),
        lambda: materialize(
            sum_within_radius(sites, radius_km, measure_cols, ["company"], leaf_points)
        ),
        lambda: materialize(
            find_nearest_with_other_label(
                sites, radius_km, "datacenter_id", "company", leaf_points
            )
        ),
    ]
    all_totals, company_totals, nearest = run_concurrently(
        sites.sparkSession, spatial_queries
    )

    join_keys = [*AXES, "company"]
    neighbor_stats = lookup_join(
        company_totals, all_totals.toDF(*AXES, "all_sites", "all_kw"), AXES
    ).join(nearest, join_keys, "left")
    return lookup_join(
        sites.select("datacenter_id", *join_keys),
        materialize_for_size_stats(neighbor_stats),
        join_keys,
    ).select(
        "datacenter_id",
        (F.col("all_sites") - F.col("sites")).alias("rivals"),
        ((F.col("all_kw") - F.col("kw")).cast(MW_TOTAL_TYPE) / KW_PER_MW)
        .cast(MW_TOTAL_TYPE)
        .alias("rival_mw"),
        "nearest_id",
        "nearest_km",
    )


def campus_clusters(
    facilities: DataFrame, step_km: float = 1.0, leaf_points: int = MAX_LEAF_POINTS
) -> DataFrame:
    """Group facilities into campuses by single-linkage clustering with a distance threshold of ``step_km``.

    Facilities without valid coordinates form singleton clusters.
    """
    sites = facilities.filter(_has_valid_coordinates()).select(
        "datacenter_id", "capacity_mw", *to_cartesian()
    )
    members = materialize(
        cluster_by_single_linkage(sites, step_km, "cluster", leaf_points).drop(*AXES)
    )
    campuses = members.groupBy("cluster").agg(
        F.min("datacenter_id").alias("campus_id"),
        F.count("*").alias("campus_facilities"),
        total_mw("capacity_mw").alias("campus_mw"),
    )
    singletons = facilities.filter(~_has_valid_coordinates()).select(
        "datacenter_id",
        F.col("datacenter_id").alias("campus_id"),
        F.lit(1).alias("campus_facilities"),
        F.col("capacity_mw").alias("campus_mw"),
    )
    return union_all(
        [
            lookup_join(members, campuses, ["cluster"]).select(*singletons.columns),
            singletons,
        ]
    )


def _has_valid_coordinates() -> Column:
    """Return a predicate that both coordinates are non-null and pass the facility dimension's range checks."""
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return has_coordinates & ~violates_any(range_rules(FACILITIES, _COORDINATE_COLUMNS))
