"""Streaming jobs that monitor weather API responses for failures and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators import extract
from skyledger.operators.changes import diff_snapshots
from skyledger.plans.steps import log_changes
from skyledger.schemas import API_RESPONSES, Table
from skyledger.sources.warehouse import LoadTransaction
from skyledger.streaming.runner import TriggerOptions, StreamJob, deduplicate_deliveries

COUNTED_CALLS = Table(
    "counted_calls",
    {"response_id": "bigint", "fetched_at": "timestamp_ntz", "status_code": "int"},
    key=("response_id",),
)

HOURLY_CALLS = Table(
    "hourly_calls",
    {
        "window_start": "timestamp_ntz",
        "call_count": "bigint",
        "failed_count": "bigint",
        "failure_rate": "double",
    },
    key=("window_start",),
)

FAILED_CALLS = Table(
    "failed_calls",
    {"response_id": "bigint", "city": "string", "fetched_at": "timestamp_ntz"},
    key=("response_id",),
)

OUTAGES = Table(
    "outages",
    {
        "city": "string",
        "first_failure": "timestamp_ntz",
        "last_failure": "timestamp_ntz",
        "failure_count": "bigint",
    },
    key=("city", "first_failure"),
)


def stream_fetch_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain hourly call counts, failure counts and failure rates, including all late data."""
    job = StreamJob(spark, "fetch_windows", warehouse_dir, pace)
    calls_df = job.read(data_dir, API_RESPONSES).select(*COUNTED_CALLS.columns)
    return job.load(calls_df, _update_hourly_calls, COUNTED_CALLS, HOURLY_CALLS).read(
        HOURLY_CALLS
    )


def stream_outage_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    gap_hours: int = 36,
) -> DataFrame:
    """Sessionize each city's failed calls into outages, split by gaps longer than `gap_hours`.

    Each new failure starts as its own session and is merged with the city's existing outages, so a
    late failure can bridge two of them. Each micro-batch writes only changed outages.
    """
    job = StreamJob(spark, "outage_sessions", warehouse_dir, pace)
    failed_df = job.read(data_dir, API_RESPONSES).filter(~extract.is_successful())

    def update_outages(load: LoadTransaction, deliveries: DataFrame) -> None:
        new_failures_df = _insert_new_calls(load, FAILED_CALLS, deliveries).selectExpr(
            "city",
            "fetched_at AS first_failure",
            "fetched_at AS last_failure",
            "1 AS failure_count",
        )
        existing_df = load.read(OUTAGES).join(
            new_failures_df.select("city").distinct(), "city", "left_semi"
        )
        existing_df = load.scratch.materialize(existing_df)
        merged_df = _merge_outages(existing_df.unionByName(new_failures_df), gap_hours)
        log_changes(load, OUTAGES, diff_snapshots(existing_df, merged_df, OUTAGES.key))

    calls_df = failed_df.select(*FAILED_CALLS.columns)
    return job.load(calls_df, update_outages, FAILED_CALLS, OUTAGES).read(OUTAGES)


def _insert_new_calls(
    load: LoadTransaction, calls_table: Table, deliveries: DataFrame
) -> DataFrame:
    """Insert responses not already in `calls_table` and return the inserted rows."""
    load.append(calls_table, deduplicate_deliveries(deliveries, load, calls_table))
    return load.appended(calls_table)


def _update_hourly_calls(load: LoadTransaction, deliveries: DataFrame) -> None:
    new_calls_df = _insert_new_calls(load, COUNTED_CALLS, deliveries).select(
        F.window("fetched_at", "1 hour")["start"].alias("window_start"),
        F.lit(1).alias("call_count"),
        (~extract.is_successful()).cast("int").alias("failed_count"),
    )
    hourly_df = (
        load.read(HOURLY_CALLS)
        .join(
            new_calls_df.select("window_start").distinct(), "window_start", "left_semi"
        )
        .unionByName(new_calls_df, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            F.sum("call_count").alias("call_count"),
            F.sum("failed_count").alias("failed_count"),
        )
        .withColumn("failure_rate", F.col("failed_count") / F.col("call_count"))
    )
    log_changes(load, HOURLY_CALLS, hourly_df)


def _merge_outages(outages_df: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each city's outages that overlap or are within `gap_hours` of each other.

    Outages starting in the same `gap_hours`-wide time bucket always merge. Pre-aggregating them
    limits the window input to one row per bucket, even for a city with very frequent failures.
    """
    agg_exprs = (
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        F.sum("failure_count").alias("failure_count"),
    )
    gap = f"INTERVAL {gap_hours} HOURS"
    time_bucket = F.expr(
        f"(first_failure - TIMESTAMP_NTZ '0001-01-01') div {gap}"
    ).alias("slot")
    city_window = Window.partitionBy("city").orderBy("slot")
    previous_failure = F.max("last_failure").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        outages_df.groupBy("city", time_bucket)
        .agg(*agg_exprs)
        .withColumn(
            "starts_anew", F.col("first_failure") - previous_failure > F.expr(gap)
        )
        .withColumn("outage_no", F.count_if("starts_anew").over(city_window))
        .groupBy("city", "outage_no")
        .agg(*agg_exprs)
    )
