"""Reconcile staging with the fact table to preview a full reload before it overwrites data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import in_calendar
from skyledger.operators.groups import get_latest_per_key
from skyledger.operators.merge import has_required_values
from skyledger.schemas import DIM_CITY, DIM_CONDITIONS, DIM_DATE, FACTS, STAGING
from skyledger.sources.warehouse import Snapshot, open_tables

_KEY = ["city_name", "full_date"]


def reconcile_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per city that a reload from staging would drop, add, leave as is or update.

    A reload assigns new surrogate keys, so facts are joined on city name and date. `first_lost` and
    `last_lost` bound the history that cannot be restored from staging. Nothing is written.
    """
    snapshot = open_tables(spark, data_dir)
    # Deduplicate both sides by city and date first to avoid skewed join keys.
    stored_df, staged_df = (
        get_latest_per_key(df, _KEY, ["id"]).select(
            *_KEY, F.struct("temp", "condition").alias(side)
        )
        for side, df in (
            ("old", _read_stored_facts(snapshot)),
            ("new", _read_staged_rows(snapshot)),
        )
    )
    with_country_df = snapshot.read(STAGING).dropna(subset="country")
    known_cities_df = with_country_df.selectExpr("city AS city_name").distinct()
    is_lost = F.isnull("new")
    lost_date = F.when(F.isnull("new"), F.col("full_date"))
    return (
        stored_df.join(
            staged_df.join(known_cities_df, "city_name", "left_semi"),
            _KEY,
            "full_outer",
        )
        .groupBy("city_name")
        .agg(
            F.count_if(is_lost).alias("lost_count"),
            F.count_if(F.isnull("old")).alias("added_count"),
            F.count_if(F.col("old") == F.col("new")).alias("same_count"),
            F.count_if(F.col("old") != F.col("new")).alias("changed_count"),
            F.min(lost_date).alias("first_lost"),
            F.max(lost_date).alias("last_lost"),
        )
    )


def _read_stored_facts(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot.read(FACTS)
        .join(snapshot.read(DIM_DATE), "date_id")
        .join(snapshot.read(DIM_CONDITIONS), "condition_id", "left")
        .join(snapshot.read(DIM_CITY), "city_id")
        .selectExpr(
            *_KEY, "temperature_id AS id", "temp", "condition_name AS condition"
        )
    )


def _read_staged_rows(snapshot: Snapshot) -> DataFrame:
    valid_df = snapshot.read(STAGING).filter(
        has_required_values() & in_calendar("date")
    )
    return valid_df.selectExpr(
        "city AS city_name",
        "date AS full_date",
        "id",
        "temp",
        "conditions AS condition",
    )
