"""Reports on temperature extremes: daily swings, anomalies, hot spells and record highs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_six_decimals
from skyledger.functions.temperature import TOP_RANGE_START
from skyledger.operators.groups import get_top_n_per_group
from skyledger.operators.star import (
    COUNTRY_DAY_KEY,
    StarSchema,
    city_date_window,
    previous_day_value,
)


def largest_daily_swings(
    spark: SparkSession, data_dir: str, per_city: int = 3
) -> DataFrame:
    """Return each city's largest day-over-day changes, breaking ties by earliest date."""
    star = StarSchema.open(spark, data_dir)
    swings = (
        star.measured_facts()
        .withColumn("previous_temp", previous_day_value("temp"))
        .dropna(subset="previous_temp")
        .withColumn("temp_change", F.col("temp") - F.col("previous_temp"))
    )
    order_by = [to_six_decimals(F.abs("temp_change")).desc(), "full_date"]
    top_swings = get_top_n_per_group(
        swings, ["city_id"], order_by, per_city, "swing_rank"
    )
    return star.with_city(top_swings).select(
        "city_name", "swing_rank", "full_date", "previous_temp", "temp", "temp_change"
    )


def temperature_anomalies(
    spark: SparkSession, data_dir: str, min_z_score: float = 3.0, min_readings: int = 20
) -> DataFrame:
    """Return readings that are z-score outliers for their city and month of year.

    Months with fewer than `min_readings` readings or zero variance have no baseline and are skipped.
    """
    star = StarSchema.open(spark, data_dir).with_date_columns(
        month=F.month("full_date")
    )
    month_window = Window.partitionBy("city_id", "month")
    has_variance = F.min("temp").over(month_window) < F.max("temp").over(month_window)
    baseline_cols = {
        "normal_temp": F.avg("temp").over(month_window),
        "normal_stddev": F.stddev_samp("temp").over(month_window),
    }
    return star.by_city_name(
        star.measured_facts()
        .withColumns(
            baseline_cols
            | {
                "has_normal": has_variance
                & (F.count("*").over(month_window) >= min_readings)
            }
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("temp") - F.col("normal_temp"), "normal_stddev"),
        )
        .filter(
            F.col("has_normal") & (to_six_decimals(F.abs("z_score")) >= min_z_score)
        )
        .select("city_id", "full_date", "temp", *baseline_cols, "z_score")
    )


def hot_spells(
    spark: SparkSession,
    data_dir: str,
    min_temp: float = TOP_RANGE_START,
    min_days: int = 3,
) -> DataFrame:
    """Return each city's spells of consecutive hot days and their peaks. Gaps end a spell."""
    star = StarSchema.open(spark, data_dir)
    # Gaps and islands: date minus row number is constant across consecutive hot days.
    spell_id = F.unix_date("full_date") - F.row_number().over(city_date_window())
    peak_date = F.min_by("full_date", F.struct(-F.col("temp"), "full_date"))
    return star.by_city_name(
        star.measured_facts()
        .filter(F.col("temp") >= min_temp)
        .withColumn("spell", spell_id)
        .groupBy("city_id", "spell")
        .agg(
            F.min("full_date").alias("start_date"),
            F.max("full_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.max("temp").alias("peak_temp"),
            peak_date.alias("peak_date"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("spell")
    )


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city set a new record high, with the previous record."""
    star = StarSchema.open(spark, data_dir)
    previous_max = F.max("temp").over(
        city_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return star.by_city_name(
        star.measured_facts()
        .select("city_id", "full_date", "temp", previous_max.alias("previous_temp"))
        .filter(F.isnull("previous_temp") | (F.col("temp") > F.col("previous_temp")))
        .withColumn("previous_date", F.lag("full_date").over(city_date_window()))
        .dropna(subset="previous_date")
    )


def hottest_cities_per_day(
    spark: SparkSession, data_dir: str, per_day: int = 3
) -> DataFrame:
    """Return the hottest cities per country and day, breaking ties by city name."""
    readings = StarSchema.open(spark, data_dir).measured_readings()
    order_by = [F.desc("temp"), "city_name"]
    return get_top_n_per_group(
        readings, COUNTRY_DAY_KEY, order_by, per_day, "temp_rank"
    ).select(
        "country_name", "full_date", "temp_rank", "city_name", "temp", "condition_name"
    )
