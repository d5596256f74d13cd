"""Denormalized views of the readings, so consumers don't have to join the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.temperature import temp_range
from skyledger.operators.star import StarSchema


def build_dashboard_rows(star: StarSchema) -> DataFrame:
    """Return the readings with the columns that the dashboard displays and filters on."""
    name_cols = ("city_name", "country_name", "condition_name")
    return star.readings().select(
        "temperature_id",
        "temp",
        "full_date",
        *name_cols,
        temp_range().alias("temp_range"),
    )


def full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with their date attributes, city, country and condition.

    Facts are unique by date and city, so no deduplication is needed.
    """
    date_cols = ("full_date", "year", "month", "day", "weekday", "is_weekend")
    dimension_cols = ("city_name", "country_name", "condition_name", "description")
    return (
        StarSchema.open(spark, data_dir)
        .readings()
        .select(*date_cols, *dimension_cols, "temp", "insert_time")
    )


def dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with their city, country, condition and temperature range."""
    return build_dashboard_rows(StarSchema.open(spark, data_dir))


def city_lookup(
    spark: SparkSession, data_dir: str, city: str = "Quorvenna"
) -> DataFrame:
    """Return a city's weather history by exact name, or an empty DataFrame if there is no match."""
    readings_df = StarSchema.open(spark, data_dir).only_cities([city]).readings()
    return readings_df.select(
        "full_date",
        "city_name",
        "country_name",
        "condition_name",
        "description",
        "temp",
    )
