"""Find new dimension members. Existing rows are never updated, and strings must match exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import CALENDAR_DAYS, CALENDAR_START, calendar_attributes


def find_missing_dates(dim_date: DataFrame) -> DataFrame:
    """Return calendar days missing from `dim_date`, with `day_no` 1 at the calendar's start."""
    calendar_df = dim_date.sparkSession.range(CALENDAR_DAYS, numPartitions=1).select(
        (F.col("id") + 1).alias("day_no"),
        F.date_add(F.lit(CALENDAR_START), F.col("id").cast("int")).alias("full_date"),
    )
    missing_df = calendar_df.join(dim_date, "full_date", "left_anti")
    return missing_df.withColumns(calendar_attributes("full_date"))


def find_missing_countries(staged: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Return staged countries missing from `dim_country`."""
    countries_df = (
        staged.select(F.col("country").alias("country_name")).dropna().distinct()
    )
    return _exclude_existing_members(countries_df, dim_country, "country_name")


def count_city_country_pairs(staged: DataFrame) -> DataFrame:
    """Count staged rows per city and country. The result is enough to load both dimensions."""
    return staged.groupBy(F.col("city").alias("city_name"), "country").count()


def find_missing_cities(
    pair_counts_df: DataFrame, dim_country: DataFrame, dim_city: DataFrame
) -> DataFrame:
    """Return cities that have a known country and are missing from `dim_city`.

    `pair_counts_df` is the output of `count_city_country_pairs`. A city staged with several known
    countries is assigned the most frequent one.
    """
    cities_df = (
        pair_counts_df.join(dim_country, F.col("country") == F.col("country_name"))
        .groupBy("city_name")
        .agg(F.max_by("country_id", F.struct("count", "country")).alias("country_id"))
    )
    return _exclude_existing_members(cities_df, dim_city, "city_name")


def find_missing_conditions(staged: DataFrame, dim_conditions: DataFrame) -> DataFrame:
    """Return staged conditions not in `dim_conditions`, each with its most frequent description."""
    conditions_df = (
        staged.filter(F.col("conditions").isNotNull())
        .groupBy(F.col("conditions").alias("condition_name"), "description")
        .count()
        .groupBy("condition_name")
        .agg(
            F.max_by("description", F.struct("count", "description")).alias(
                "description"
            )
        )
    )
    return _exclude_existing_members(conditions_df, dim_conditions, "condition_name")


def _exclude_existing_members(
    members_df: DataFrame, dimension_df: DataFrame, natural_key: str
) -> DataFrame:
    return members_df.join(dimension_df.select(natural_key), natural_key, "left_anti")
