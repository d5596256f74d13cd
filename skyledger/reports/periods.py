"""Temperature reports by month, year and day type. Readings without a temperature are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_start
from skyledger.operators import tallies
from skyledger.operators.star import StarSchema


def monthly_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min, max and sample standard deviation per city and month."""
    star = StarSchema.open(spark, data_dir).with_date_columns(month_start=month_start())
    grouped = star.measured_facts().groupBy("city_id", "month_start")
    return star.by_city_name(
        grouped.agg(
            F.count("*").alias("reading_count"),
            F.avg("temp").alias("avg_temp"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.stddev_samp("temp").alias("stddev_temp"),
        )
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly mean with the same month of the prior year, if available."""
    star = StarSchema.open(spark, data_dir).with_date_columns(month_start=month_start())
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("city_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    return star.by_city_name(
        star.measured_facts()
        .groupBy("city_id", "month_start")
        .agg(F.avg("temp").alias("avg_temp"))
        .withColumn("prior_avg_temp", F.first("avg_temp").over(prior_year_window))
        .withColumn("temp_change", F.col("avg_temp") - F.col("prior_avg_temp"))
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reading count, city count and mean temperature by country, year and month.

    The result includes subtotals and a grand total. `depth` is the number of those three columns
    that a row is grouped by; the rest are null.
    """
    star = StarSchema.open(spark, data_dir).with_date_columns(
        year=F.year("full_date"), month=F.month("full_date")
    )
    levels = ("country_name", "year", "month")
    depth = len(levels) - sum(F.grouping(level).cast("int") for level in levels)
    return (
        tallies.aggregate_by_city(star, star.measured_facts(), "year", "month")
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.count_distinct("city_id").alias("city_count"),
            *tallies.rollup_aggregates(),
        )
        .withColumnRenamed("record_count", "reading_count")
        .select("depth", *levels, "reading_count", "city_count", tallies.mean_temp())
    )


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's weekend and weekday means, excluding dates with a null `is_weekend`."""
    star = StarSchema.open(spark, data_dir)
    weekend_temp = F.when(F.col("is_weekend"), F.col("temp"))
    weekday_temp = F.when(~F.col("is_weekend"), F.col("temp"))
    return star.by_city_name(
        star.measured_facts()
        .filter(F.isnotnull("is_weekend"))
        .groupBy("city_id")
        .agg(
            F.count(weekend_temp).alias("weekend_count"),
            F.avg(weekend_temp).alias("weekend_avg"),
            F.count(weekday_temp).alias("weekday_count"),
            F.avg(weekday_temp).alias("weekday_avg"),
        )
        .withColumn("temp_difference", F.col("weekend_avg") - F.col("weekday_avg"))
    )
