"""Deduplicate facilities that repeated loads have stored under multiple surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wattmart.analytics.consumption import ENERGY_COL
from wattmart.analytics.facilities import resolve_entities
from wattmart.functions.measures import total_mwh
from wattmart.operators.joins import lookup_join
from wattmart.operators.rows import union_all
from wattmart.schema.spec import Field, Table
from wattmart.schema.tables import CONSUMPTION, FACILITIES
from wattmart.scratch import materialize
from wattmart.sources.warehouse import Warehouse

_FACILITY_KEY = FACILITIES.primary_key

MERGED_FACILITIES = Table(
    "merged_facilities",
    (Field(_FACILITY_KEY, LongType()), Field("kept_id", LongType())),
    description="For each facility key that a merge has deleted, the key that replaces it",
)


def merge_duplicate_facilities(warehouse: Warehouse) -> DataFrame:
    """Keep the latest row of each facility found by ``resolve_entities``, and remap its readings to that row's key.

    Readings are remapped before any facility row is deleted, so an interrupted job leaves no orphaned
    readings and a rerun can derive the remaining work from the dimension. Only monthly partitions with
    remapped readings are rewritten. Returns merged row counts and reading totals per key in either table.
    """
    dim_table = warehouse.table(FACILITIES)
    fact_table = warehouse.table(CONSUMPTION)
    base_snapshots = {table: table.current() for table in (dim_table, fact_table)}
    facilities_df = dim_table.read()
    readings_df = fact_table.read()
    key_mapping_df = materialize(_map_duplicates_to_survivors(facilities_df))
    if not key_mapping_df.isEmpty():
        _record(warehouse, key_mapping_df)
        if affected_months := fact_table.sections_of(
            lookup_join(
                readings_df.select(_FACILITY_KEY, "date_id"),
                key_mapping_df,
                [_FACILITY_KEY],
                "semi",
            )
        ):
            fact_table.replace(
                _remap_foreign_key(
                    fact_table.read(affected_months), _FACILITY_KEY, key_mapping_df
                ),
                affected_months,
                base=base_snapshots[fact_table],
            )
        dim_table.replace(
            facilities_df.join(key_mapping_df, _FACILITY_KEY, "anti"),
            base=base_snapshots[dim_table],
        )

    remapped_counts_df = key_mapping_df.join(
        readings_df.groupBy(_FACILITY_KEY).agg(F.count("*").alias("readings_moved")),
        _FACILITY_KEY,
        "left",
    )
    entity_row_marker = F.lit(1).alias("entity_rows")
    summary_inputs = [
        dim_table.read().select(_FACILITY_KEY, entity_row_marker, "capacity_mw"),
        remapped_counts_df.select(
            F.col("kept_id").alias(_FACILITY_KEY), entity_row_marker, "readings_moved"
        ),
        fact_table.read().select(
            _FACILITY_KEY, F.lit(True).alias("is_reading"), ENERGY_COL
        ),
    ]
    return (
        union_all(summary_inputs)
        .groupBy(_FACILITY_KEY)
        .agg(
            F.count("entity_rows").alias("entity_rows"),
            F.max("capacity_mw").alias("capacity_mw"),
            F.count("is_reading").alias("readings"),
            F.zeroifnull(F.sum("readings_moved")).alias("readings_moved"),
            total_mwh(ENERGY_COL).alias("energy_mwh"),
        )
    )


def _map_duplicates_to_survivors(facilities_df: DataFrame) -> DataFrame:
    """Map each duplicate key to the latest row's key, ``kept_id``. Null load times sort first; ties go to the highest key."""
    duplicates_df = resolve_entities(facilities_df).filter(F.col("entity_rows") > 1)
    candidates_df = materialize(
        duplicates_df.join(
            facilities_df.select(_FACILITY_KEY, "last_updated"), _FACILITY_KEY
        )
    )
    survivors_df = candidates_df.groupBy("master_id").agg(
        F.max(F.struct("last_updated", _FACILITY_KEY))[_FACILITY_KEY].alias("kept_id")
    )
    return (
        lookup_join(candidates_df, survivors_df, ["master_id"])
        .filter(F.col(_FACILITY_KEY) != F.col("kept_id"))
        .select(_FACILITY_KEY, "kept_id")
    )


def _record(warehouse: Warehouse, key_mapping_df: DataFrame) -> None:
    """Upsert the key mapping and remap entries from earlier merges, so a single lookup always resolves to a live key."""
    mapping_table = warehouse.table(MERGED_FACILITIES).create()
    previous_mapping_df = mapping_table.read().join(
        key_mapping_df, _FACILITY_KEY, "anti"
    )
    mapping_table.replace(
        _remap_foreign_key(previous_mapping_df, "kept_id", key_mapping_df).unionByName(
            key_mapping_df
        )
    )


def _remap_foreign_key(
    df: DataFrame, column: str, key_mapping_df: DataFrame
) -> DataFrame:
    joined_df = lookup_join(
        df, key_mapping_df.toDF(column, "_successor"), [column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("_successor", column)).drop(
        "_successor"
    )
