"""Entry points that fit each model on the tables in a data directory. Evaluation metrics are logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wattmart.models import causal, facility_models, load_shapes, panel, price_outlook
from wattmart.sources.extracts import read_table, read_tables

log = logging.getLogger(__name__)


def price_linear_projection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Project yearly prices per region and sector to 2030 using a linear trend."""
    return price_outlook.project_prices(
        read_table(spark, data_dir, "electricity_prices"), **options
    )


def price_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast monthly 2024 prices from 2020-2023 data and return them alongside the actual prices."""
    return price_outlook.forecast_prices(
        read_table(spark, data_dir, "electricity_prices"), **options
    ).predictions


def price_capacity_panel_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each sector's price on operating capacity, with region and month fixed effects."""
    return panel.fit_price_on_capacity(
        *read_tables(spark, data_dir, "electricity_prices", "datacenters")
    )


def causal_price_effect(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate how much of each state's residential price increase is attributable to datacenter growth."""
    tables = read_tables(
        spark, data_dir, "electricity_prices", "datacenters", "energy_readings"
    )
    return causal.estimate_causal_price_effect(*tables, **options)


def consumption_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each facility's daily energy from its attributes and return it alongside the metered value."""
    tables = read_tables(spark, data_dir, "datacenters", "energy_readings")
    return facility_models.estimate_consumption(*tables).predictions


def ai_focus_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's probability of being AI-focused and its flag, imputed where null."""
    tables = read_tables(spark, data_dir, "datacenters", "energy_readings")
    return facility_models.classify_ai_focus(*tables).predictions


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each facility to a segment based on its weekly load profile."""
    segmentation = load_shapes.segment_load_profiles(
        read_table(spark, data_dir, "energy_readings")
    )
    for segment in sorted(segmentation.segments.collect()):
        log.info("load segment %s", segment.asDict())
    return segmentation.facilities


def load_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean weekly profile of each load segment."""
    return load_shapes.segment_load_profiles(
        read_table(spark, data_dir, "energy_readings")
    ).segments
