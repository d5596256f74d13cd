"""Per-city temperature time series: moving averages, smoothing and gap filling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import WINDOW_DAYS
from skyledger.operators.star import StarSchema, city_date_window

# A weight this small is far below double precision, so it cannot affect a sum.
_NEGLIGIBLE_WEIGHT = 1e-60


def moving_average(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each reading with its city's trailing average over `days` calendar days.

    The window includes the current day. Missing days reduce the number of readings in it, which
    is reported as `window_count`.
    """
    star = StarSchema.open(spark, data_dir)
    unix_day = F.unix_date("full_date")
    trailing_window = (
        Window.partitionBy("city_id").orderBy(unix_day).rangeBetween(1 - days, 0)
    )
    return star.by_city_name(
        star.measured_facts().select(
            "city_id",
            "full_date",
            "temp",
            F.count("*").over(trailing_window).cast("int").alias("window_count"),
            F.avg("temp").over(trailing_window).alias("window_avg"),
        )
    )


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day from a city's first reading to its last, linearly interpolating gaps."""
    star = StarSchema.open(spark, data_dir)
    days_to_next = F.datediff(F.lead("full_date").over(city_date_window()), "full_date")
    intervals = star.measured_facts().select(
        "city_id",
        "full_date",
        "temp",
        F.coalesce(days_to_next, F.lit(1)).alias("days"),
        (F.lead("temp").over(city_date_window()) - F.col("temp")).alias("rise"),
    )
    day_offset = F.col("step")
    temp_offset = F.when(
        day_offset > 0, F.col("rise") * day_offset / F.col("days")
    ).otherwise(0.0)
    return (
        star.with_city(intervals)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .select(
            "city_name",
            F.date_add("full_date", day_offset).alias("full_date"),
            (F.col("temp") + temp_offset).alias("temp"),
            (day_offset > 0).alias("is_filled"),
        )
    )


def smoothed_temperature(
    spark: SparkSession, data_dir: str, retention: float = 0.7
) -> DataFrame:
    """Return each reading with its city's exponentially smoothed temperature.

    After a gap of g days, the previous smoothed value has weight `retention` ** g and the new
    reading has the remainder. The recurrence unrolls to a running sum of weighted readings, each
    divided by its date's decay factor. To avoid overflow, the sum restarts every epoch. Epochs are
    long enough that anything older than the previous one is negligible at double precision.
    """
    if not 0 < retention < 1:
        raise ValueError("retention must lie between 0 and 1")
    epoch_days = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, retention))
    star = StarSchema.open(spark, data_dir).with_date_columns(
        epoch=F.floor(F.unix_date("full_date") / epoch_days),
        decay=F.pow(retention, F.pmod(F.unix_date("full_date"), epoch_days)),
    )
    city_window = Window.partitionBy("city_id")
    previous_date = F.lag("full_date").over(city_window.orderBy("epoch", "full_date"))
    weight = 1 - F.zeroifnull(F.pow(retention, F.datediff("full_date", previous_date)))
    epoch_window = Window.partitionBy("city_id", "epoch").orderBy("full_date")
    previous_epoch_window = city_window.orderBy("epoch").rangeBetween(-1, -1)
    carryover = (
        F.zeroifnull(F.sum("inflated").over(previous_epoch_window))
        * retention**epoch_days
    )
    smoothed = (F.sum("inflated").over(epoch_window) + carryover) * F.col("decay")
    return star.by_city_name(
        star.measured_facts()
        .withColumn("inflated", weight * F.col("temp") / F.col("decay"))
        .select("city_id", "full_date", "temp", smoothed.alias("smoothed_temp"))
    )
