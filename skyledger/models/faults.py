"""Sensor fault detection: persistent level shifts and individual outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import clip, to_six_decimals
from skyledger.operators.medians import compute_group_medians
from skyledger.operators.star import COUNTRY_DAY_KEY, StarSchema, city_date_window
from skyledger.sources.scratch import Scratch

# No place on Earth has had a daily mean outside these temperatures, in °C.
COLDEST_POSSIBLE, HOTTEST_POSSIBLE = -90.0, 55.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Readings further than this from their city's normal, in °C, are excluded from the day effect.
_MAX_PLAUSIBLE_DEVIATION = 20.0


def detect_level_shifts(
    spark: SparkSession, data_dir: str, min_readings: int = 60
) -> DataFrame:
    """Find each city's strongest change point relative to its country's daily median.

    Each split with at least `min_readings` on both sides is scored by the sum of squares that a step
    there would explain. `temp_shift` is the step size. Every city with enough readings has a best
    split; a high `score` distinguishes a real sensor shift from noise.
    """
    star = StarSchema.open(spark, data_dir)
    readings = star.measured_readings().select(
        "city_id", *COUNTRY_DAY_KEY, "full_date", "temp"
    )
    # Temperatures have 0.1-degree precision, so buckets of that width usually determine the median.
    temp_bucket = F.rint(clip(F.col("temp"), 150.0) * 10)
    medians = compute_group_medians(
        readings, COUNTRY_DAY_KEY, "temp", temp_bucket, Scratch(spark)
    )

    deviation = F.col("temp") - F.col("median")
    preceding_window = city_date_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = city_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = readings.join(medians, COUNTRY_DAY_KEY).select(
        "city_id",
        F.col("full_date").alias("shift_date"),
        F.count("*").over(preceding_window).alias("earlier"),
        F.count("*").over(full_window).alias("days"),
        F.sum(deviation).over(preceding_window).alias("earlier_sum"),
        F.sum(deviation).over(full_window).alias("all_sum"),
    )
    sort_key = F.struct(-to_six_decimals(F.col("score")), "shift_date")
    return star.by_city_name(
        splits.withColumn("later", F.col("days") - F.col("earlier"))
        .filter(F.least("earlier", "later") >= min_readings)
        .withColumn(
            "temp_shift",
            F.expr("(all_sum - earlier_sum) / later - earlier_sum / earlier"),
        )
        .withColumn("score", F.expr("temp_shift * temp_shift * earlier * later / days"))
        .groupBy("city_id")
        .agg(
            F.min_by(F.struct("shift_date", "temp_shift", "score"), sort_key).alias(
                "best"
            )
        )
        .select("city_id", "best.*")
    )


def detect_faulty_readings(
    spark: SparkSession,
    data_dir: str,
    min_error: float = 12.0,
    min_spreads: float = 4.0,
) -> DataFrame:
    """Return readings that are outliers for their city, season and day, with the likely fault type.

    `expected_temp` is the city's median for the calendar month, adjusted by that day's anomaly in
    the rest of the country. A reading is flagged if it is physically impossible, or deviates from
    that by more than both `min_error` °C and `min_spreads` times the city's robust spread.

    `fault` is 'fahrenheit' if converting the value makes it plausible, else 'placeholder' if it is
    impossible, else 'spike'. `suggested_temp` is the converted or the expected temperature.
    """
    star = StarSchema.open(spark, data_dir)
    scratch = Scratch(spark)
    readings = scratch.materialize(_with_normals(star))
    temp = F.col("temp")
    expected = F.col("expected_temp")
    anomaly = temp - F.col("normal_temp")
    plausible_anomaly = F.when(F.abs(anomaly) <= _MAX_PLAUSIBLE_DEVIATION, anomaly)
    daily_stats = readings.groupBy(*COUNTRY_DAY_KEY).agg(
        F.sum(plausible_anomaly).alias("anomaly_sum"),
        F.count(plausible_anomaly).alias("witnesses"),
    )
    n_others = F.col("witnesses") - plausible_anomaly.isNotNull().cast("int")
    # Leave-one-out mean, with a pseudocount of 1 to shrink small samples towards zero anomaly.
    day_effect = (F.zeroifnull("anomaly_sum") - F.zeroifnull(plausible_anomaly)) / (
        n_others + 1
    )

    tolerance = F.greatest(F.col("spread") * min_spreads, F.lit(min_error))
    is_possible = temp.between(COLDEST_POSSIBLE, HOTTEST_POSSIBLE)
    converted = (temp - 32) / 1.8
    is_fahrenheit = F.abs(converted - expected) <= tolerance
    fault = (
        F.when(is_fahrenheit, "fahrenheit")
        .when(is_possible, "spike")
        .otherwise("placeholder")
    )
    flagged = (
        readings.join(scratch.materialize(daily_stats), COUNTRY_DAY_KEY)
        .withColumn("expected_temp", F.col("normal_temp") + day_effect)
        .filter(~is_possible | (F.abs(temp - expected) > tolerance))
    )
    return flagged.join(star.dim_city, "city_id").select(
        "temperature_id",
        "city_name",
        "full_date",
        "temp",
        "expected_temp",
        fault.alias("fault"),
        F.when(is_fahrenheit, converted).otherwise(expected).alias("suggested_temp"),
    )


def _with_normals(star: StarSchema) -> DataFrame:
    """Return readings with the median and IQR-based spread for their city and calendar month."""
    city_month_window = Window.partitionBy("city_id", F.month("full_date"))
    valid_temp = F.when(
        F.col("temp").between(COLDEST_POSSIBLE, HOTTEST_POSSIBLE), F.col("temp")
    )
    quartiles = F.col("quartiles")
    return (
        star.measured_readings()
        .withColumn(
            "quartiles",
            F.percentile(valid_temp, [0.25, 0.5, 0.75]).over(city_month_window),
        )
        .select(
            "temperature_id",
            "city_id",
            *COUNTRY_DAY_KEY,
            "full_date",
            "temp",
            quartiles[1].alias("normal_temp"),
            ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread"),
        )
    )
