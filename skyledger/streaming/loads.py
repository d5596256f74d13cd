"""Streaming load jobs whose results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import utc_now
from skyledger.operators import extract
from skyledger.operators.merge import has_required_values
from skyledger.operators.star import StarSchema
from skyledger.plans.extraction import (
    INGEST_FAILURES,
    INGESTED_OBSERVATIONS,
    ingest_responses,
    extract_valid_observations,
)
from skyledger.plans.steps import extend_dimensions, log_newer_facts
from skyledger.schemas import (
    API_RESPONSES,
    FACTS,
    STAGING,
    STAR_TABLES,
    FACTS_WITH_LINEAGE,
)
from skyledger.sources.warehouse import LoadTransaction, open_tables
from skyledger.streaming.runner import TriggerOptions, StreamJob, deduplicate_deliveries


def stream_stage_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Ingest each incoming response's observations exactly once and return the resulting table.

    Failed responses and invalid daily records are quarantined. Redelivered responses are skipped.
    """
    job = StreamJob(spark, "stage_ingest", warehouse_dir, pace)
    tables = INGESTED_OBSERVATIONS, INGEST_FAILURES

    def ingest_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        ingest_responses(load, deduplicate_deliveries(batch_df, load, *tables))

    snapshot = job.load(job.read(data_dir, API_RESPONSES), ingest_batch, *tables)
    return snapshot.read(INGESTED_OBSERVATIONS).drop("run_date")


def stream_daily_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally load responses into the star schema and return its readings with their ids.

    Each micro-batch inserts new dimension rows and then upserts facts. The most recently fetched
    observation per city and date is kept, and ids never change once assigned.
    """
    job = StreamJob(spark, "daily_load", warehouse_dir, pace)

    def upsert_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        observations_df = extract_valid_observations(load, batch_df)
        extend_dimensions(load, observations_df)
        log_newer_facts(load, observations_df, utc_now(), extract.REPORT_ORDER)

    star = StarSchema.of(
        job.load(job.read(data_dir, API_RESPONSES), upsert_batch, *STAR_TABLES)
    )
    dimension_cols = ("city_name", "full_date", "country_name", "condition_name")
    return star.readings().select(
        "temperature_id", "city_id", "condition_id", *dimension_cols, "temp"
    )


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert incoming staging rows into the fact table and return it.

    The row with the highest staging id per date and city is kept, and that id is stored as
    `stage_id`. Dimensions are not modified, and each micro-batch writes only changed facts.
    """
    job = StreamJob(spark, "fact_upsert", warehouse_dir, pace)
    job.warehouse.adopt(open_tables(spark, data_dir))
    staging_df = job.read(data_dir, STAGING).filter(has_required_values())

    def upsert_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        log_newer_facts(load, batch_df, utc_now())

    updates_df = staging_df.select("id", "city", "date", "temp", "conditions")
    facts_df = job.load(updates_df, upsert_batch).read(FACTS_WITH_LINEAGE)
    return facts_df.select(*FACTS.columns, "stage_id").drop("insert_time")
