"""Facility dimension analytics: capacity growth, version history and entity resolution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.functions.calendar import FIRST_DAY, LAST_DAY
from wattmart.functions.measures import MW_TOTAL_TYPE
from wattmart.operators.components import label_components
from wattmart.operators.history import build_version_history
from wattmart.operators.joins import lookup_join
from wattmart.operators.matching import find_one_edit_links
from wattmart.operators.series import running_totals
from wattmart.schema.tables import FACILITY_NATURAL_KEY
from wattmart.scratch import materialize


def capacity_buildout(
    facilities: DataFrame,
    first_year: int = FIRST_DAY.year,
    last_year: int = LAST_DAY.year,
) -> DataFrame:
    """Compute openings, added capacity and cumulative capacity (total and AI-focused) per state and year."""
    openings = facilities.filter(F.col("opening_date").isNotNull()).select(
        "location_state",
        F.year("opening_date").alias("year"),
        F.lit(1).alias("opened"),
        F.col("capacity_mw").alias("mw"),
        F.when(F.col("is_ai_focused"), F.col("capacity_mw")).alias("ai_mw"),
    )
    return running_totals(
        openings,
        ["location_state"],
        "year",
        ["opened", "mw", "ai_mw"],
        first_year,
        last_year,
    ).select(
        "location_state",
        "year",
        "opened",
        F.col("mw").cast(MW_TOTAL_TYPE).alias("added_mw"),
        F.col("running_mw").cast(MW_TOTAL_TYPE).alias("cumulative_mw"),
        F.col("running_ai_mw").cast(MW_TOTAL_TYPE).alias("cumulative_ai_mw"),
    )


def facility_history(facilities: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each facility's capacity from the rows written by successive loads.

    If a load contains duplicate rows for a facility, the one with the highest surrogate key is used.
    """
    deduplicated = (
        facilities.filter(F.col("last_updated").isNotNull())
        .groupBy(*FACILITY_NATURAL_KEY, "last_updated")
        .agg(
            F.max("datacenter_id").alias("datacenter_id"),
            F.max_by("capacity_mw", "datacenter_id").alias("capacity_mw"),
        )
    )
    versions = build_version_history(
        deduplicated, FACILITY_NATURAL_KEY, "last_updated", "capacity_mw"
    )
    return versions.select(
        "datacenter_id",
        *FACILITY_NATURAL_KEY,
        "version",
        "capacity_mw",
        "valid_from",
        "valid_to"
    )


def resolve_entities(facilities: DataFrame) -> DataFrame:
    """Map duplicate rows and name variants of a facility to its lowest surrogate key.

    Rows with the same company and state match if their names are within an edit distance of one, ignoring
    case, spaces and hyphens. Digits must match exactly, since "Hall 1" and "Hall 2" are different facilities.
    """
    blocking_keys = ["company", "location_state", "digits"]
    normalized = facilities.select(
        "datacenter_id",
        "company",
        "location_state",
        F.regexp_replace("name", "[^0-9]+", "").alias("digits"),
        F.translate("name", ascii_uppercase + " -", ascii_lowercase).alias("plain"),
    )
    variant_keys = [*blocking_keys, "plain"]
    name_variants = materialize(
        normalized.groupBy(*variant_keys).agg(
            F.min("datacenter_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    edges = find_one_edit_links(name_variants, "first_id", "plain", blocking_keys)
    resolved = label_components(name_variants, "first_id", edges, "master_id")
    entity_sizes = resolved.groupBy("master_id").agg(F.sum("rows").alias("entity_rows"))
    entities = lookup_join(
        resolved, entity_sizes, ["master_id"], spread_by=["first_id"]
    )
    mapped = lookup_join(
        normalized, entities, variant_keys, spread_by=["datacenter_id"]
    )
    return mapped.select("datacenter_id", "master_id", "entity_rows")
