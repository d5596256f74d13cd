"""Validate the warehouse tables against their declared constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import constraints
from skyledger.operators.groups import union_all
from skyledger.schemas import STAR_TABLES, WAREHOUSE_TABLES
from skyledger.session import run_concurrently
from skyledger.sources.warehouse import open_tables


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's id and natural key are unique.

    Returns one row per constraint, whether it passes or fails. Staging is checked for uniqueness
    by city and date, which shows how many duplicates a merge will drop.
    """
    snapshot = open_tables(spark, data_dir)
    report_tasks = (
        partial(constraints.key_report, snapshot, table) for table in WAREHOUSE_TABLES
    )
    return union_all(run_concurrently(spark, *report_tasks))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys in the city and fact tables. Null foreign keys are allowed."""
    snapshot = open_tables(spark, data_dir)
    return union_all(
        constraints.find_orphan_keys(snapshot, table)
        for table in STAR_TABLES
        if table.parents
    )


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in every column, and flag the non-nullable columns."""
    snapshot = open_tables(spark, data_dir)
    return union_all(
        constraints.build_null_report(snapshot, table) for table in WAREHOUSE_TABLES
    )
