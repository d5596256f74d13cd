"""Two-way fixed effects model for comparing cities whose readings cover different dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.star import COUNTRY_DAY_KEY, StarSchema
from skyledger.sources.scratch import Scratch

_READINGS_PER_TASK = 4_000_000


def city_and_day_effects(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Decompose temperatures into a level per country-day and an offset per city.

    Offsets are initialized to 0. Each backfitting sweep fits the levels given the offsets, then the
    offsets given the levels. `residual_rms` is the root mean square of a city's residuals.

    The readings are partitioned by city once and cached, so only the levels are exchanged. Levels
    are materialized after each sweep, so losing an executor never recomputes an earlier sweep.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    star = StarSchema.open(spark, data_dir)
    scratch = Scratch(spark)
    measured = star.measured_readings()
    # Use each country-day's minimum reading id as a surrogate key: one numeric key joins fastest.
    initial_aggs = F.min("temperature_id").alias("day_id"), F.avg("temp").alias("level")
    levels = scratch.materialize(measured.groupBy(*COUNTRY_DAY_KEY).agg(*initial_aggs))
    readings = measured.join(levels, COUNTRY_DAY_KEY).select(
        "city_id", "day_id", "temp"
    )
    # AQE does not resize the partitions of cached data, so set the partition count explicitly.
    min_partitions = star.fact_observation.count() // _READINGS_PER_TASK
    n_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    readings = readings.repartition(n_partitions, "city_id").persist()
    try:
        for _ in range(sweeps - 1):
            levels = scratch.materialize(
                _fit_levels(readings, _fit_offsets(readings, levels))
            )
        offsets = scratch.materialize(_fit_offsets(readings, levels))
    finally:
        readings.unpersist()
    return star.with_city(offsets).select(
        "city_name", "country_name", "reading_count", "city_offset", "residual_rms"
    )


def _fit_levels(readings: DataFrame, offsets: DataFrame) -> DataFrame:
    # Both sides are already partitioned by city, so the hint only avoids sorting the readings.
    by_day = readings.join(offsets.hint("shuffle_hash"), "city_id").groupBy("day_id")
    return by_day.agg(F.expr("avg(temp - city_offset) AS level"))


def _fit_offsets(readings: DataFrame, levels: DataFrame) -> DataFrame:
    by_city = readings.join(levels, "day_id").groupBy("city_id")
    return by_city.agg(
        F.expr("count(*) AS reading_count"),
        F.expr("avg(temp - level) AS city_offset"),
        F.expr("stddev_pop(temp - level) AS residual_rms"),
    )
