"""Reports on the frequency, location and transitions of weather conditions.

Readings without a temperature are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_start
from skyledger.functions.temperature import nan_to_null
from skyledger.operators import tallies
from skyledger.operators.star import StarSchema, previous_day_value
from skyledger.schemas import Table
from skyledger.sources.scratch import Scratch
from skyledger.sources.warehouse import Warehouse

CITY_SKETCHES = Table(
    "condition_city_sketches",
    {
        "condition_name": "string",
        "month_start": "date",
        "record_count": "bigint",
        "cities": "binary",
    },
    key=("condition_name", "month_start"),
)

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14


def condition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading count, share of total, city count and temperature stats per condition."""
    star = StarSchema.open(spark, data_dir)
    min_max_aggs = F.min(nan_to_null()).alias("min_temp"), F.max(nan_to_null()).alias(
        "max_temp"
    )
    per_city = (
        star.facts()
        .groupBy("city_id", "condition_id")
        .agg(*tallies.partial_aggregates(), *min_max_aggs)
    )
    summary = Scratch(spark).materialize(
        star.with_city(per_city)
        .groupBy("condition_id")
        .agg(
            *tallies.rollup_aggregates(),
            F.count("*").alias("city_count"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
        )
    )
    share = F.col("record_count") / summary.agg(F.sum("record_count")).scalar()
    return summary.join(star.dim_conditions, "condition_id").select(
        "condition_name",
        "record_count",
        "city_count",
        share.alias("share"),
        tallies.mean_temp(),
        "min_temp",
        "max_temp",
    )


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day condition transition counts and probabilities per country."""
    star = StarSchema.open(spark, data_dir)
    transitions = star.facts().withColumn("from_id", previous_day_value("condition_id"))
    condition_names = star.dim_conditions.select("condition_id", "condition_name")
    # Each window partition holds only one row per condition.
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("country_id", "from_id")
    )
    return (
        star.with_city(transitions)
        .groupBy("country_id", "from_id", "condition_id")
        .agg(F.count("*").alias("transition_count"))
        .withColumn("probability", F.col("transition_count") / outgoing_total)
        .join(star.dim_country, "country_id")
        .join(condition_names.toDF("from_id", "from_condition"), "from_id")
        .join(condition_names.toDF("condition_id", "to_condition"), "condition_id")
        .select(
            "country_name",
            "from_condition",
            "to_condition",
            "transition_count",
            "probability",
        )
    )


def dominant_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent condition per city and month, breaking ties by name."""
    star = StarSchema.open(spark, data_dir).with_date_columns(month_start=month_start())
    most_frequent = F.min_by(
        "condition_name", F.struct(-F.col("count"), "condition_name")
    )
    return star.by_city_name(
        star.facts()
        .groupBy("city_id", "month_start", "condition_id")
        .count()
        .join(star.dim_conditions, "condition_id")
        .groupBy("city_id", "month_start")
        .agg(
            most_frequent.alias("condition_name"),
            F.max("count").alias("day_count"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
    )


def condition_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per city, year and phenomenon. A label like 'Showers, Mist' counts for both."""
    star = StarSchema.open(spark, data_dir).with_date_columns(year=F.year("full_date"))
    parts = F.transform(F.split("condition_name", ","), lambda part: F.trim(part))
    phenomena = star.dim_conditions.select(
        "condition_id",
        F.explode(F.array_remove(F.array_distinct(parts), "")).alias("phenomenon"),
    )
    return star.by_city_name(
        star.facts()
        .groupBy("city_id", "year", "condition_id")
        .count()
        .withColumn(
            "all_days", F.sum("count").over(Window.partitionBy("city_id", "year"))
        )
        .join(phenomena, "condition_id")
        .groupBy("city_id", "year", "phenomenon")
        .agg(
            F.sum("count").alias("day_count"),
            (F.sum("count") / F.max("all_days")).alias("share"),
        )
    )


def approx_city_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cities per condition, by month and overall (null `month_start`).

    The monthly sketches are published so that `merge_monthly_sketches` can aggregate any set of
    months without rescanning the fact table.
    """
    star = StarSchema.open(spark, data_dir).with_date_columns(month_start=month_start())
    city_sketch = F.hll_sketch_agg("city_id", _SKETCH_PRECISION_BITS).alias("cities")
    grouped = star.unplaced_readings().groupBy(*CITY_SKETCHES.key)
    sketches = Warehouse(spark, warehouse_dir).publish_table(
        CITY_SKETCHES, grouped.agg(F.count("*").alias("record_count"), city_sketch)
    )
    monthly = sketches.withColumn(
        "approx_cities", F.hll_sketch_estimate("cities")
    ).drop("cities")
    return monthly.unionByName(
        merge_monthly_sketches(sketches), allowMissingColumns=True
    )


def merge_monthly_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `CITY_SKETCHES` rows into a reading count and distinct city estimate per condition."""
    return sketches.groupBy("condition_name").agg(
        F.sum("record_count").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("approx_cities"),
    )
