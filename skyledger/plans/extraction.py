"""Extract observations and failures from raw weather API responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import in_calendar
from skyledger.operators import extract
from skyledger.operators.merge import has_required_values
from skyledger.schemas import API_RESPONSES, Table
from skyledger.sources.warehouse import LoadTransaction, Warehouse, read_table

OBSERVATIONS = Table(
    "observations",
    {
        "response_id": "bigint",
        "day_index": "int",
        "city": "string",
        "country": "string",
        "date": "date",
        "temp": "double",
        "conditions": "string",
        "description": "string",
    },
    key=("response_id", "day_index"),
)

QUARANTINED_RESPONSES = Table(
    "quarantined_responses",
    {
        "response_id": "bigint",
        "day_index": "int",
        "city": "string",
        "status_code": "int",
        "reason": "string",
        "body": "string",
    },
    key=("response_id", "day_index"),
)

# Cumulative ingestion tables: all observations, with fetch time and run date, and all failures.
INGESTED_OBSERVATIONS = OBSERVATIONS.with_columns(
    fetched_at="timestamp_ntz", run_date="date"
)
INGEST_FAILURES = replace(QUARANTINED_RESPONSES, name="ingest_failures")


def ingest_responses(load: LoadTransaction, responses: DataFrame) -> None:
    """Append the observations from already deduplicated responses and quarantine the failures."""
    tables = observation_table, failure_table = INGESTED_OBSERVATIONS, INGEST_FAILURES
    target_table = F.when(F.isnotnull("date"), observation_table.name).when(
        F.isnotnull("reason"), failure_table.name
    )
    load.append_routed(extract.flatten_responses(responses), target_table, *tables)


def extract_valid_observations(
    load: LoadTransaction, responses: DataFrame
) -> DataFrame:
    """Return the observations loadable as facts, materialized to parse each body once per load."""
    observations = load.scratch.materialize(
        extract.get_distinct_observations(responses)
    )
    return observations.filter(has_required_values() & in_calendar("date"))


def extract_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the successful responses into one typed row per reported day.

    A value of the wrong JSON type becomes null, and a day without a valid date is dropped;
    neither affects the rest of its response. `day_index` is the day's position in the response.
    """
    responses = read_table(spark, data_dir, API_RESPONSES)
    return extract.get_distinct_observations(responses).select(*OBSERVATIONS.columns)


def extract_failures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine failed requests, malformed bodies and days without a valid date, with the reason.

    'http_error', 'bad_body' and 'bad_days' apply to a whole response, which is stored with its body
    under `day_index` -1. 'bad_date' applies to the day at `day_index`.
    """
    # Failures are rare, so deduplicate after filtering to avoid shuffling valid response bodies.
    failures = extract.select_failures(
        extract.flatten_responses(read_table(spark, data_dir, API_RESPONSES))
    )
    distinct_failures = failures.select(*QUARANTINED_RESPONSES.columns).distinct()
    return Warehouse(spark, warehouse_dir).publish_table(
        QUARANTINED_RESPONSES, distinct_failures
    )
