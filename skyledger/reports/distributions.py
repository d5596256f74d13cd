"""Reports on temperature distributions within cities and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import percentile_of_sorted
from skyledger.functions.temperature import TEMP_RANGES, temp_range_index
from skyledger.operators.star import COUNTRY_DAY_KEY, StarSchema
from skyledger.sources.scratch import Scratch

_CITY_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Minimum sample size and standard deviation (of both series) for a meaningful correlation.
_MIN_DAYS, _MIN_STDDEV = 3, 1e-6


def temp_range_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per country in each of the five temperature ranges, including empty ones."""
    star = StarSchema.open(spark, data_dir)
    per_city = (
        star.facts().groupBy("city_id", temp_range_index().alias("range_no")).count()
    )
    counts = (
        F.expr(f"sum(if(range_no = {i}, count, 0))") for i in range(len(TEMP_RANGES))
    )
    by_range = F.map_from_arrays(F.lit(list(TEMP_RANGES)), F.array(*counts))
    return (
        star.with_city(per_city)
        .groupBy("country_name")
        .agg(F.sum("count").alias("total"), by_range.alias("by_range"))
        .select(
            "country_name",
            "total",
            F.explode("by_range").alias("temp_range", "record_count"),
        )
        .withColumn("share", F.col("record_count") / F.col("total"))
        .drop("total")
    )


def city_temp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's exact 10th, 50th and 90th percentiles, which are robust to outliers."""
    star = StarSchema.open(spark, data_dir)
    # A city has one reading per date, so the collected list is bounded by the number of dates.
    sorted_temps = F.sort_array(F.collect_list("temp")).alias("temps")
    per_city = star.with_city(
        star.measured_facts().groupBy("city_id").agg(sorted_temps)
    )
    return per_city.select(
        "city_name",
        F.size("temps").cast("bigint").alias("reading_count"),
        *(
            percentile_of_sorted("temps", p).alias(name)
            for name, p in _CITY_PERCENTILES.items()
        ),
    )


def approx_temp_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and month of year.

    Each estimate's rank is off by at most `rank_error` times the group's reading count.
    """
    star = StarSchema.open(spark, data_dir).with_date_columns(
        month=F.month("full_date")
    )
    quantiles = F.percentile_approx(
        "temp", list(_BAND_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        star.measured_readings()
        .groupBy("country_name", "month")
        .agg(F.count("*").alias("reading_count"), quantiles.alias("band"))
        .withColumns({name: F.col("band")[i] for i, name in enumerate(_BAND_QUANTILES)})
        .drop("band")
    )


def city_vs_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city with the rest of its country by mean difference and correlation.

    The mean temperature of the other cities is derived from the daily total minus the city's own
    reading, which avoids a pairwise self-join. Days with no other reporting city are excluded.
    """
    star = StarSchema.open(spark, data_dir)
    readings = star.measured_readings()
    daily_totals = readings.groupBy(*COUNTRY_DAY_KEY).agg(
        F.sum("temp").alias("total"), (F.count("*") - 1).alias("peers")
    )
    days_with_peers = Scratch(spark).materialize(
        daily_totals.filter(F.col("peers") > 0)
    )
    city_stddev = F.stddev_samp("temp")
    peer_stddev = F.stddev_samp("peer_mean")
    correlation = F.when(
        (F.count("*") >= _MIN_DAYS)
        & (F.least(city_stddev, peer_stddev) >= _MIN_STDDEV),
        F.covar_samp("temp", "peer_mean") / (city_stddev * peer_stddev),
    )
    per_city = (
        readings.join(days_with_peers, COUNTRY_DAY_KEY)
        .withColumn("peer_mean", (F.col("total") - F.col("temp")) / F.col("peers"))
        .groupBy("city_id")
        .agg(
            F.count("*").alias("day_count"),
            F.avg(F.col("temp") - F.col("peer_mean")).alias("avg_difference"),
            correlation.alias("correlation"),
        )
    )
    return star.with_city(per_city).select(
        "city_name", "country_name", "day_count", "avg_difference", "correlation"
    )
