"""Streaming weather analytics over staging rows. Rows without a temperature are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import in_calendar
from skyledger.functions.temperature import is_finite
from skyledger.operators.changes import filter_newer_rows
from skyledger.operators.groups import get_latest_per_key
from skyledger.operators.joins import skew_aware_left_join
from skyledger.operators.merge import has_required_values
from skyledger.operators.star import StarSchema
from skyledger.plans.steps import log_changes, materialize_with_blocks
from skyledger.schemas import STAGING, Table
from skyledger.sources.warehouse import LoadTransaction, read_table
from skyledger.streaming.runner import TriggerOptions, StreamJob

LATEST_TEMPS = Table(
    "latest_temps",
    {"city": "string", "date": "date", "id": "bigint", "temp": "double"},
    key=("city", "date"),
    block_by="unix_date(date)",
)

DAILY_MEANS = Table(
    "daily_means",
    {"date": "date", "city_count": "bigint", "avg_temp": "double"},
    key=("date",),
)

CURRENT_WEATHER = Table(
    "current_weather",
    {
        "city": "string",
        "id": "bigint",
        "date": "date",
        "temp": "double",
        "conditions": "string",
    },
    key=("city",),
)

CITY_RECORDS = Table(
    "city_records",
    {"city": "string", "lowest": "double", "highest": "double"},
    key=("city",),
)


def stream_avg_by_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain the daily mean temperature across cities; corrections replace a city's old value.

    Each micro-batch writes only the affected temperatures and means.
    """
    job = StreamJob(spark, "avg_by_date", warehouse_dir, pace)
    staging_df = job.read(data_dir, STAGING).filter(
        is_finite() & has_required_values() & in_calendar("date")
    )
    temps_df = staging_df.select(*LATEST_TEMPS.columns)
    return job.load(temps_df, _update_daily_means, LATEST_TEMPS, DAILY_MEANS).read(
        DAILY_MEANS
    )


def stream_city_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain each city's current weather: the latest staging row for its most recent date.

    Backfilled history never overwrites it, and rows dated after their fetch date are ignored.
    """
    job = StreamJob(spark, "city_latest", warehouse_dir, pace)
    is_not_future_dated = F.col("date") <= F.col("insert_time").cast("date")
    staging_df = job.read(data_dir, STAGING).filter(is_finite() & is_not_future_dated)

    def upsert_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        key_cols = CURRENT_WEATHER.key
        order_cols = ["date", "id"]
        latest_df = get_latest_per_key(batch_df, key_cols, order_cols)
        if load.has_rows(CURRENT_WEATHER):
            latest_df = load.scratch.materialize(latest_df)
            latest_df = filter_newer_rows(
                latest_df, load.read(CURRENT_WEATHER), key_cols, order_cols
            )
        log_changes(load, CURRENT_WEATHER, latest_df)

    updates_df = staging_df.select(*CURRENT_WEATHER.columns)
    return job.load(updates_df, upsert_batch, CURRENT_WEATHER).read(CURRENT_WEATHER)


def stream_record_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Append an alert for each row that breaks its city's record high or low; return all alerts.

    The thresholds are computed from stored readings on the job's first run and are not updated.
    Alerts are written to the warehouse's `record_alerts` directory.
    """
    job = StreamJob(spark, "record_alerts", warehouse_dir, pace)
    if not job.warehouse.current().holds(CITY_RECORDS):
        job.warehouse.publish_table(
            CITY_RECORDS, _get_city_temp_extremes(StarSchema.open(spark, data_dir))
        )
    extremes_df = job.warehouse.current().read(CITY_RECORDS)
    stream_df = job.read(data_dir, STAGING)
    static_df = read_table(spark, data_dir, STAGING)
    is_high = F.col("temp") > F.col("highest")
    alerts_df = (
        skew_aware_left_join(
            stream_df.filter(is_finite()),
            extremes_df,
            "city",
            spread_by="id",
            typical_rows=static_df,
        )
        .filter(is_high | (F.col("temp") < F.col("lowest")))
        .withColumn("alert_type", F.when(is_high, "high").otherwise("low"))
        .withColumn(
            "record_temp", F.when(is_high, F.col("highest")).otherwise(F.col("lowest"))
        )
        .select("id", "city", "date", "temp", "alert_type", "record_temp")
    )
    output_path = f"{job.warehouse.root}/record_alerts"
    job.run(alerts_df.writeStream.format("parquet").option("path", output_path))
    return spark.read.schema(alerts_df.schema).parquet(output_path)


def _update_daily_means(load: LoadTransaction, temps: DataFrame) -> None:
    key_cols = LATEST_TEMPS.key
    latest_df, blocks = materialize_with_blocks(
        load, LATEST_TEMPS, get_latest_per_key(temps, key_cols, ["id"])
    )
    updates_df = filter_newer_rows(
        latest_df, load.read(LATEST_TEMPS, blocks), key_cols, ["id"]
    )
    log_changes(load, LATEST_TEMPS, updates_df)
    affected_dates_df = latest_df.select("date").distinct()
    temps_by_date = (
        load.read(LATEST_TEMPS, blocks)
        .join(affected_dates_df, "date", "left_semi")
        .groupBy("date")
    )
    means_df = temps_by_date.agg(
        F.count("*").alias("city_count"), F.avg("temp").alias("avg_temp")
    )
    log_changes(load, DAILY_MEANS, means_df)


def _get_city_temp_extremes(star: StarSchema) -> DataFrame:
    facts_by_city = star.measured_facts().groupBy("city_id")
    extremes_df = facts_by_city.agg(
        F.min("temp").alias("lowest"), F.max("temp").alias("highest")
    )
    return star.with_city(extremes_df).withColumnRenamed("city_name", "city")
