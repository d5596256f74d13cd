"""Staging audits: dropped or overwritten rows, conflicting dimension values and key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import in_calendar
from skyledger.operators.groups import (
    ROWS_PER_TASK,
    detect_skewed_keys,
    with_group_values,
)
from skyledger.operators.joins import skew_aware_left_join
from skyledger.operators.merge import has_required_values
from skyledger.operators.spellings import get_spelling_stats
from skyledger.operators.versions import build_version_history
from skyledger.schemas import STAGING, Table
from skyledger.session import run_concurrently
from skyledger.sources.warehouse import Warehouse, read_table

DROPPED_ROWS = Table(
    "dropped_rows",
    {"id": "bigint", "city": "string", "date": "date", "reason": "string"},
    key=("id",),
)


def audit_dropped_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Quarantine the staged rows that a full reload would drop, with the first matching reason.

    Reasons are checked in order: 'null_temp', 'null_conditions', 'date_out_of_range',
    'unknown_city' (never staged with a country) and 'superseded' (a later valid row exists).
    """
    staged_df = read_table(spark, data_dir, STAGING)
    validation_error = (
        F.when(F.isnull("temp"), "null_temp")
        .when(F.isnull("conditions"), "null_conditions")
        .when(~in_calendar("date"), "date_out_of_range")
    )
    checked_df = staged_df.select(
        "id", "city", "date", validation_error.alias("defect")
    )
    cities_df = staged_df.groupBy("city").agg(
        F.bool_and(F.isnull("country")).alias("is_unknown")
    )
    drop_reason = F.coalesce(
        "defect",
        F.when(F.col("is_unknown"), "unknown_city"),
        F.when(F.col("id") < F.col("last_id"), "superseded"),
    )
    with Warehouse(spark, warehouse_dir).begin() as txn:
        is_skewed, unknown_cities_df = run_concurrently(
            spark,
            lambda: detect_skewed_keys(checked_df, STAGING.key, rows_per_task),
            lambda: txn.scratch.materialize(cities_df.filter("is_unknown")),
        )
        flagged_df = _with_last_loadable_id(
            skew_aware_left_join(checked_df, unknown_cities_df, "city", "id"), is_skewed
        )
        txn.replace(
            DROPPED_ROWS,
            flagged_df.withColumn("reason", drop_reason).dropna(subset="reason"),
        )
        return txn.publish().read(DROPPED_ROWS)


def audit_dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged cities with multiple countries and conditions with multiple descriptions.

    Returns each conflicting value with its row count and its share of the dimension member's rows.
    """
    attributes_df = read_table(spark, data_dir, STAGING).selectExpr(
        "stack(2, 'city', city, country, 'condition', conditions, description)"
        " AS (dimension, member, attribute)"
    )
    counts_df = (
        attributes_df.dropna()
        .groupBy(*attributes_df.columns)
        .agg(F.count("*").alias("row_count"))
    )
    # Descriptions are free text, so their cardinality per condition is unbounded.
    totals_df = with_group_values(
        counts_df, ["dimension", "member"], "attribute", total=(F.sum, "row_count")
    )
    conflicts_df = totals_df.filter(F.col("row_count") < F.col("total"))
    return conflicts_df.withColumn("share", F.col("row_count") / F.col("total")).drop(
        "total"
    )


def audit_city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that load as separate cities but differ only in case, accents or whitespace.

    `main_spelling` is the most frequent variant and therefore the likely canonical name.
    """
    variants_df = get_spelling_stats(read_table(spark, data_dir, STAGING)).filter(
        F.col("spelling_count") > 1
    )
    return variants_df.select("city", "folded_name", "row_count", "main_spelling")


def approx_heavy_cities(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find cities with at least `min_share` of the staging rows, which would skew a naive load.

    Counts are exact, although callers only need estimates. Each task emits one partial count per
    city and, unlike frequency sketches, these are merged in parallel.
    """
    staged_df = read_table(spark, data_dir, STAGING)
    return (
        staged_df.groupBy("city")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", staged_df.agg(F.count("*")).scalar())
        .filter(F.col("approx_rows") / F.col("total_rows") >= min_share)
    )


def reading_revisions(
    spark: SparkSession, data_dir: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the version history of readings per city and date, which the upsert would overwrite.

    A version is valid from `from_id` until `next_id`. The current version has a null `next_id`.
    """
    staged_df = read_table(spark, data_dir, STAGING).filter(has_required_values())
    return build_version_history(
        staged_df, STAGING.key, ["temp", "conditions"], rows_per_task
    )


def _with_last_loadable_id(df: DataFrame, is_skewed: Column | None) -> DataFrame:
    """Add `last_id`, the maximum id among valid rows with the same city and date."""
    valid_id = F.when(F.isnull("defect"), F.col("id"))
    last_id = F.max(valid_id).over(Window.partitionBy(*STAGING.key))
    if is_skewed is None:
        return df.withColumn("last_id", last_id)
    salted_df = with_group_values(
        df.filter(is_skewed), STAGING.key, "id", last_id=(F.max, valid_id)
    )
    return df.filter(~is_skewed).withColumn("last_id", last_id).unionByName(salted_df)
