"""Aggregations for the dashboard's two charts and summary metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temperature import nan_to_null
from skyledger.operators import tallies
from skyledger.operators.numbering import rank_descending
from skyledger.operators.star import StarSchema
from skyledger.schemas import STAR_TABLES, Table
from skyledger.sources.scratch import Scratch
from skyledger.sources.warehouse import Warehouse, open_tables

PANELS = Table(
    "dashboard_panels",
    {"panel": "string", "label": "string", "figure": "double"},
    key=("panel", "label"),
)

# Round averages before ranking so that floating-point summation order cannot break ties.
_RANK_DECIMALS = 9

_PANELS_SOURCE = "dashboard_panels_source"


def avg_temp_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by average temperature, warmest first, for the bar chart.

    Ties share a rank, and cities with no temperatures share the last rank.
    """
    star = StarSchema.open(spark, data_dir)
    averages_df = tallies.aggregate_by_city(star, star.facts()).select(
        "city_name", tallies.mean_temp()
    )
    scored_df = averages_df.withColumn(
        "score", F.round(nan_to_null("avg_temp"), _RANK_DECIMALS)
    )
    ranked_df = rank_descending(
        scored_df, Scratch(spark), "score", unique_by="city_name"
    )
    chart_df = ranked_df.select(
        "city_name", "avg_temp", F.col("rank").alias("temp_rank")
    )
    return chart_df.orderBy("temp_rank", "city_name")


def avg_temp_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily average temperature across all cities, oldest first, for the line chart."""
    grouped_by_date = (
        StarSchema.open(spark, data_dir).unplaced_readings().groupBy("full_date")
    )
    return grouped_by_date.agg(F.avg(nan_to_null()).alias("avg_temp")).orderBy(
        "full_date"
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish both charts and the summary metrics from a single warehouse snapshot.

    If the star schema tables are unchanged, return the published panels without recomputing them.
    """
    snapshot = open_tables(spark, data_dir)
    fingerprint = snapshot.fingerprint(*STAR_TABLES)
    with Warehouse(spark, warehouse_dir).begin() as txn:
        if txn.manifest.notes.get(_PANELS_SOURCE) != fingerprint:
            txn.replace(PANELS, _build_panels(StarSchema.of(snapshot), txn.scratch))
            txn.manifest.notes[_PANELS_SOURCE] = fingerprint
            txn.publish()
        return txn.read(PANELS)


def _build_panels(star: StarSchema, scratch: Scratch) -> DataFrame:
    grouped = star.unplaced_readings().groupingSets(
        [["city_id"], ["date_id"]], "city_id", "date_id"
    )
    aggregates_df = scratch.materialize(
        grouped.agg(*tallies.partial_aggregates())
    ).select("*", tallies.mean_temp())
    by_city_df = aggregates_df.join(star.dim_city, "city_id").selectExpr(
        "'by_city'", "city_name", "avg_temp"
    )
    by_date_df = aggregates_df.join(star.dim_date, "date_id").selectExpr(
        "'by_date'", "string(full_date)", "avg_temp"
    )
    metrics_df = (
        aggregates_df.filter(F.isnotnull("city_id"))
        .agg(F.count("*").alias("cities"), *tallies.rollup_aggregates())
        .select(
            "cities", F.zeroifnull("record_count").alias("records"), tallies.mean_temp()
        )
        .unpivot([], ["cities", "records", "avg_temp"], "label", "figure")
        .selectExpr("'metrics'", "label", "figure")
    )
    return by_city_df.union(by_date_df).union(metrics_df).toDF(*PANELS.columns)
