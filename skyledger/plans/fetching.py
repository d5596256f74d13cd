"""Build and send the weather API requests for a daily run."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import run_window
from skyledger.schemas import API_RESPONSES, TRACKED_CITIES
from skyledger.sources.service import call_service
from skyledger.sources.warehouse import Warehouse, read_table

_NUMBERED_RESPONSES = replace(API_RESPONSES, identity="response_id")


def run_requests(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 3, 25)
) -> DataFrame:
    """Build one request per tracked city, covering the five days ending on `run_date`."""
    start_date, end_date = run_window(run_date)
    cities = read_table(spark, data_dir, TRACKED_CITIES).distinct()
    return cities.withColumns(
        {"start_date": F.lit(start_date), "end_date": F.lit(end_date)}
    )


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    url_template: str,
    run_date: date,
    connections: int = 8,
    timeout_seconds: int = 30,
) -> DataFrame:
    """Send a run's requests and publish the responses to the warehouse's `api_responses` table.

    `url_template` is the API URL with `{city}`, `{start_date}` and `{end_date}` placeholders. The
    responses, including failures, overwrite the previous run's and are ready for `daily_load`.
    """
    requests = run_requests(spark, data_dir, run_date)
    raw_responses = call_service(requests, url_template, connections, timeout_seconds)
    responses = raw_responses.withColumn("run_date", F.lit(run_date))
    return Warehouse(spark, warehouse_dir).publish_table(_NUMBERED_RESPONSES, responses)
