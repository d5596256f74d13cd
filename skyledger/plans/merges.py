"""Merge staged rows into an existing fact table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import run_window, utc_now
from skyledger.operators.merge import (
    find_conflicting_keys,
    detect_fact_changes,
    get_latest_facts,
    with_date_ids,
)
from skyledger.operators.star import prune_facts_by_date
from skyledger.plans.steps import (
    extend_dimensions,
    check_no_duplicate_keys,
    upsert_facts,
)
from skyledger.schemas import DIM_CITY, DIM_CONDITIONS, DIM_DATE, FACTS, STAGING, Table
from skyledger.sources.warehouse import Warehouse, open_for_update, open_tables

MERGE_CONFLICTS = Table(
    "merge_conflicts",
    {
        "city": "string",
        "date": "date",
        "row_count": "bigint",
        "variant_count": "bigint",
        "first_id": "bigint",
        "last_id": "bigint",
    },
    key=("city", "date"),
)

BATCH_VALIDATION = Table(
    "batch_verdict", {"is_refused": "boolean", "conflict_count": "bigint"}
)


def merge_staged(
    warehouse: Warehouse, staged: DataFrame, load_time: datetime, strict: bool = False
) -> DataFrame:
    """Upsert staged rows using the existing dimensions; return all facts with their merge action.

    Rows are deduplicated by date and city, keeping the highest id. A `strict` merge instead raises
    `DuplicateKeyError` before writing anything.
    """
    with warehouse.begin() as load:
        if strict:
            check_no_duplicate_keys(load, staged)
        merge_result = upsert_facts(load, staged, load_time)
        load.publish()
    return merge_result.facts()


def merge_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = datetime(2025, 3, 1),
    strict: bool = False,
) -> DataFrame:
    """Upsert all staged rows into the fact table by date and city, leaving dimensions unchanged.

    A matched fact is 'updated' and keeps its id, an unmatched row is 'inserted', and both are
    timestamped with `load_time`. All other facts are 'kept'. Staged rows without a temperature, or
    with a date, city or condition missing from the dimensions, are skipped.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    return merge_staged(warehouse, source.read(STAGING), load_time, strict)


def rolling_window_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = date(2025, 1, 2),
    load_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert only the five days ending on `run_date`, and return the facts for those days.

    No other day is rewritten. With `strict`, a window with duplicate (city, date) keys is rejected.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    dim_date = warehouse.current().read(DIM_DATE)
    date_range = run_window(run_date)
    staged = source.read(STAGING).filter(F.col("date").between(*date_range))
    window_dates = dim_date.filter(F.col("full_date").between(*date_range))
    # Collect the five date ids so that the filter can be pushed down to the fact scan.
    date_ids = [date_id for (date_id,) in window_dates.select("date_id").collect()]
    return (
        merge_staged(warehouse, staged, load_time or utc_now(), strict)
        .filter(F.col("date_id").isin(date_ids))
        .join(window_dates, "date_id")
        .select(
            "temperature_id",
            "full_date",
            "city_id",
            "condition_id",
            "temp",
            "merge_action",
        )
    )


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert missing dimension rows from staging, then upsert the facts, in one transaction.

    Returns the facts with a matching date and city, with dimension names and `merge_action`.
    Orphaned facts stay in the table. With `strict`, a batch with duplicate (city, date) keys is
    rejected.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    staged = source.read(STAGING)
    with warehouse.begin() as load:
        extend_dimensions(load, staged)
        if strict:
            check_no_duplicate_keys(load, staged)
        merge_result = upsert_facts(load, staged, load_time or utc_now())
        snapshot = load.publish()
    return (
        merge_result.facts()
        .join(snapshot.read(DIM_DATE), "date_id")
        .join(snapshot.read(DIM_CITY), "city_id")
        .join(snapshot.read(DIM_CONDITIONS), "condition_id", "left")
        .select(
            "temperature_id",
            "city_name",
            "full_date",
            "condition_name",
            "temp",
            "merge_action",
        )
    )


def merge_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the (city, date) merge keys that have multiple source rows.

    The conflicts are published with a validation result that sets `is_refused` if there are any.
    """
    source = open_tables(spark, data_dir)
    with Warehouse(spark, warehouse_dir).begin() as load:
        load.replace(
            MERGE_CONFLICTS, find_conflicting_keys(source.read(STAGING), source)
        )
        summary = load.read(MERGE_CONFLICTS).agg(F.count("*").alias("conflict_count"))
        load.replace(
            BATCH_VALIDATION,
            summary.withColumn("is_refused", F.col("conflict_count") > 0),
        )
        return load.publish().read(MERGE_CONFLICTS)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the facts a merge would insert or actually change, with old and new values."""
    source = open_tables(spark, data_dir)
    staged = source.read(STAGING)
    facts = prune_facts_by_date(source.read(FACTS), with_date_ids(staged, source))
    return detect_fact_changes(get_latest_facts(staged, source), facts)
