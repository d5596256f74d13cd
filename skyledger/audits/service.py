"""Weather API audits: failed requests, revised values and payload schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.audits.coverage import tracked_cities
from skyledger.functions.json_values import json_type
from skyledger.functions.temperature import is_finite
from skyledger.operators import extract
from skyledger.operators.groups import get_latest_per_key
from skyledger.schemas import API_RESPONSES
from skyledger.sources.scratch import Scratch
from skyledger.sources.warehouse import open_tables, read_table


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API calls, failures, city coverage and the most frequent error for each run.

    Coverage counts cities with a successful response and tracked cities without one. Success
    depends only on the status code, so response bodies are never read.
    """
    snapshot = open_tables(spark, data_dir)
    tracked_df = tracked_cities(snapshot)
    status_counts_df = (
        snapshot.read(API_RESPONSES)
        .groupBy("run_date", "status_code", "city")
        .agg(F.count_distinct("response_id").alias("calls"))
        .join(tracked_df.withColumn("is_tracked", F.lit(True)), "city", "left")
        .groupBy("run_date", "status_code")
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("cities"),
            F.count("is_tracked").alias("tracked"),
        )
    )
    is_success = extract.is_successful()
    tracked_count = tracked_df.agg(F.count("*")).scalar()
    error_sort_key = F.when(~is_success, F.struct(-F.col("calls"), "status_code"))
    return (
        status_counts_df.groupBy("run_date")
        .agg(
            F.sum("calls").alias("call_count"),
            F.sum(F.when(~is_success, F.col("calls")).otherwise(0)).alias(
                "failed_count"
            ),
            F.sum(F.when(is_success, F.col("cities")).otherwise(0)).alias(
                "cities_answered"
            ),
            F.sum(F.when(is_success, F.col("tracked")).otherwise(0)).alias(
                "tracked_answered"
            ),
            F.min_by("status_code", error_sort_key).alias("top_error"),
        )
        .select(
            "run_date",
            "call_count",
            "failed_count",
            "cities_answered",
            (tracked_count - F.col("tracked_answered")).alias("cities_missed"),
            "top_error",
        )
    )


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of API temperature revisions by observation age in days.

    At every age, a run's latest observation for a city and date is compared with the previous
    run's. Revisions at an age of five days or more indicate that the run window is too short.
    """
    # Observations are counted before deduplication, so materialize them to avoid parsing twice.
    observations_df = Scratch(spark).materialize(
        extract.get_distinct_observations(read_table(spark, data_dir, API_RESPONSES))
        .withColumn("age_days", F.datediff("run_date", "date"))
        .filter(is_finite())
        .select("city", "date", "age_days", "temp", *extract.REPORT_ORDER)
    )
    previous_temp = F.lag("temp").over(
        Window.partitionBy("date", "city").orderBy("age_days")
    )
    return (
        get_latest_per_key(
            observations_df, ["date", "city", "age_days"], extract.REPORT_ORDER
        )
        .withColumn("change", F.abs(F.col("temp") - previous_temp))
        .dropna(subset="change")
        .groupBy("age_days")
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(F.col("change") > 0).alias("revised_count"),
            F.avg("change").alias("avg_change"),
            F.max("change").alias("max_change"),
        )
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of day objects containing each field and JSON type, per run.

    Exposes schema drift (added fields, removed fields or type changes) before it corrupts a load.
    """
    responses_df = read_table(spark, data_dir, API_RESPONSES).filter(
        extract.is_successful()
    )
    days_df = (
        extract.with_days(
            extract.deduplicate_responses(responses_df), "map<string, variant>"
        )
        .select("run_date", F.explode_outer("days").alias("day"))
        .filter(F.col("day").isNotNull())
    )
    fields_df = days_df.selectExpr(
        "run_date", "posexplode_outer(day) AS (place, field_name, value)"
    )
    # Count each day object once: at its first key, or at the null row emitted for an empty object.
    field_counts_df = Scratch(spark).materialize(
        fields_df.groupBy(
            "run_date", "field_name", json_type("value").alias("json_type")
        ).agg(
            F.count("*").alias("day_count"),
            F.count_if(F.zeroifnull("place") == 0).alias("objects"),
        )
    )
    run_totals_df = field_counts_df.groupBy("run_date").agg(
        F.sum("objects").alias("all_objects")
    )
    return (
        field_counts_df.filter(F.col("field_name").isNotNull())
        .join(run_totals_df, "run_date")
        .withColumn("share", F.col("day_count") / F.col("all_objects"))
        .select("run_date", "field_name", "json_type", "day_count", "share")
    )
