"""Coverage audits that find missing dates per city and plan backfill requests."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import WINDOW_DAYS, run_window
from skyledger.functions.temperature import nan_to_null
from skyledger.operators.merge import has_required_values
from skyledger.operators.star import city_date_window, prune_facts_by_date
from skyledger.schemas import DIM_CITY, DIM_DATE, FACTS, STAGING, TRACKED_CITIES
from skyledger.sources.warehouse import Snapshot, open_tables


def audit_missing_days(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 2, 28)
) -> DataFrame:
    """Return the tracked cities and dates in the run window that have no valid staging row.

    The gap type is 'absent' if nothing was staged, and 'incomplete' if every staged row is missing
    its temperature or conditions.
    """
    snapshot = open_tables(spark, data_dir)
    start, end = run_window(run_date)
    staged_dates_df = (
        snapshot.read(STAGING)
        .filter(F.col("date").between(start, end))
        .groupBy("city")
        .agg(
            F.collect_set("date").alias("staged"),
            F.collect_set(F.when(has_required_values(), F.col("date"))).alias("usable"),
        )
    )
    missing_dates = F.array_except(
        F.sequence(F.lit(start), F.lit(end)), F.coalesce("usable", F.array())
    )
    gap_type = F.when(
        F.array_contains("staged", F.col("date")), "incomplete"
    ).otherwise("absent")
    return (
        tracked_cities(snapshot)
        .join(staged_dates_df, "city", "left")
        .withColumn("date", F.explode(missing_dates))
        .select("city", "date", gap_type.alias("gap_type"))
    )


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's date range, counts of loaded and missing days, and longest gap.

    Returns one row per stored or tracked city. For a tracked city, a stale `last_date` means the
    API has stopped returning its data, and a null one means it has never been loaded.
    """
    snapshot = open_tables(spark, data_dir)
    gap_days = (
        F.datediff("full_date", F.lag("full_date").over(city_date_window())).cast(
            "bigint"
        )
        - 1
    )
    coverage_df = (
        _get_days_with_readings(snapshot.read(FACTS), snapshot.read(DIM_DATE))
        .withColumn("gap", gap_days)
        .groupBy("city_id")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            F.count("*").alias("days_held"),
            F.sum("gap").alias("days_missing"),
            F.max("gap").alias("longest_gap"),
        )
    )
    tracked_df = tracked_cities(snapshot).selectExpr(
        "city AS city_name", "true AS is_tracked"
    )
    cities_df = (
        snapshot.read(DIM_CITY)
        .join(tracked_df, "city_name", "full_outer")
        .fillna(False)
    )
    return (
        cities_df.join(coverage_df, "city_id", "left")
        .drop("city_id", "country_id")
        .fillna(0)
    )


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 1, 1),
    last_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Plan the API requests needed to backfill the tracked cities over a date range.

    A date is missing unless it has a fact with a temperature. Each gap is split from its start into
    requests of at most five days, so requests never overlap or include dates already loaded.
    """
    snapshot = open_tables(spark, data_dir)
    dates_df = snapshot.read(DIM_DATE).filter(
        F.col("full_date").between(first_date, last_date)
    )
    loaded_dates_df = (
        _get_days_with_readings(
            prune_facts_by_date(snapshot.read(FACTS), dates_df), dates_df
        )
        .groupBy("city_id")
        .agg(F.sort_array(F.collect_list("full_date")).alias("held"))
        .join(snapshot.read(DIM_CITY), "city_id")
    )
    # Find gaps between consecutive loaded dates, using the days just outside the range as sentinels.
    loaded_dates = F.coalesce("held", F.array())
    one_day = timedelta(days=1)
    date_pairs = F.arrays_zip(
        F.array_prepend(loaded_dates, first_date - one_day).alias("before"),
        F.array_append(loaded_dates, last_date + one_day).alias("after"),
    )
    gap_start = F.date_add("before", 1)
    gap_end = F.date_sub("after", 1)
    start_dates = F.sequence(
        gap_start, gap_end, F.make_interval(days=F.lit(WINDOW_DAYS))
    )
    end_date = F.least(F.date_add("start_date", WINDOW_DAYS - 1), gap_end)
    return (
        tracked_cities(snapshot)
        .join(loaded_dates_df, F.col("city") == F.col("city_name"), "left")
        .select("city", F.inline(date_pairs))
        .filter(gap_start <= gap_end)
        .withColumn("start_date", F.explode(start_dates))
        .select("city", "start_date", end_date.alias("end_date"))
        .withColumn("day_count", F.datediff("end_date", "start_date") + 1)
    )


def tracked_cities(snapshot: Snapshot) -> DataFrame:
    """Return the distinct cities in the manually maintained tracking list."""
    return snapshot.read(TRACKED_CITIES).distinct()


def _get_days_with_readings(facts_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    return facts_df.filter(nan_to_null().isNotNull()).join(dates_df, "date_id")
