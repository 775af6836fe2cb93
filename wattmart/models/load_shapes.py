"""Segment facilities by weekly load profile, such as flat loads and office-hours loads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattmart.analytics.consumption import daily_totals
from wattmart.functions.calendar import date_from_key, iso_weekday
from wattmart.functions.measures import mean, middle_sum, safe_ratio
from wattmart.models.k_means import fit_centroids, assign_cluster
from wattmart.scratch import materialize

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Profiles are exact decimals, so their sums, and hence the segments, do not depend on partitioning.
_PROFILE_DECIMAL = DecimalType(15, 14)


@dataclass(frozen=True)
class Segmentation:
    """``facilities`` has each facility's segment; ``segments`` has each segment's size and mean profile."""

    facilities: DataFrame
    segments: DataFrame


def build_weekly_profiles(readings: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Return each facility's median energy per weekday, normalized by the mean of the seven medians.

    A facility is dropped unless every weekday has at least ``min_weeks`` daily totals and a positive median.
    """
    totals = F.col("totals")
    is_usable = (F.size(totals) >= min_weeks) & (middle_sum(totals) > 0)
    # Repartition by facility so each list is collected in one task instead of merged from partial aggregates.
    medians = (
        daily_totals(readings)
        .repartition("datacenter_id")
        .groupBy("datacenter_id", iso_weekday(date_from_key()).alias("weekday"))
        .agg(F.sort_array(F.collect_list("energy_mwh")).alias("totals"))
        .select(
            "datacenter_id",
            "weekday",
            F.when(is_usable, middle_sum(totals)).alias("median"),
        )
    )

    def normalized_load(weekday: int) -> Column:
        median = F.max(F.when(F.col("weekday") == weekday, F.col("median")))
        return safe_ratio(median * len(WEEKDAYS), F.sum("median")).cast(
            _PROFILE_DECIMAL
        )

    profile_cols = (
        normalized_load(weekday).alias(day)
        for weekday, day in enumerate(WEEKDAYS, start=1)
    )
    return medians.groupBy("datacenter_id").agg(*profile_cols).dropna()


def segment_load_profiles(
    readings: DataFrame, segments: int = 4, seed: int = 0
) -> Segmentation:
    """Cluster the weekly profiles with k-means. Segments are numbered by ascending weekend load."""
    profiles = materialize(build_weekly_profiles(readings))
    centroids = sorted(
        fit_centroids(profiles, WEEKDAYS, segments, seed=seed),
        key=lambda centroid: sum(centroid[-2:]),
    )
    segment = assign_cluster(WEEKDAYS, centroids).alias("segment")
    weekend_level = ((F.col("saturday") + F.col("sunday")).cast("double") / 2).alias(
        "weekend_level"
    )
    return Segmentation(
        profiles.select("datacenter_id", weekend_level, segment),
        profiles.groupBy(segment).agg(
            F.count("*").alias("facilities"),
            *(mean(day).alias(day) for day in WEEKDAYS)
        ),
    )
