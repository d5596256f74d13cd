"""Idempotent, insert-only loads of individual dimensions.

Each load inserts the missing rows, leaves existing rows unchanged, and returns the table with
`is_new` flagging the inserted rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import steps
from skyledger.schemas import (
    DIM_CITY,
    DIM_CONDITIONS,
    DIM_COUNTRY,
    DIM_DATE,
    STAGING,
    Table,
)
from skyledger.sources.warehouse import LoadTransaction, open_for_update, read_table


def load_dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert any missing dates from 2000-01-01 to 2099-01-01 into the date dimension."""
    return _load_dimension(
        spark, data_dir, warehouse_dir, DIM_DATE, steps.grow_calendar
    )


def load_dim_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new countries from staging into the country dimension."""
    insert_missing = partial(
        steps.grow_countries, staged=read_table(spark, data_dir, STAGING)
    )
    return _load_dimension(spark, data_dir, warehouse_dir, DIM_COUNTRY, insert_missing)


def load_dim_city(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new cities from staging into the city dimension, if their country is known."""
    insert_missing = partial(
        steps.grow_cities, staged=read_table(spark, data_dir, STAGING)
    )
    return _load_dimension(spark, data_dir, warehouse_dir, DIM_CITY, insert_missing)


def load_dim_conditions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new conditions from staging into the condition dimension, each with a description."""
    insert_missing = partial(
        steps.grow_conditions, staged=read_table(spark, data_dir, STAGING)
    )
    return _load_dimension(
        spark, data_dir, warehouse_dir, DIM_CONDITIONS, insert_missing
    )


def _load_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: Table,
    insert_missing: Callable[[LoadTransaction], None],
) -> DataFrame:
    _, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    with warehouse.begin() as load:
        load.create(table, *table.parents)
        is_new = F.col(table.identity) > load.last_id(table)
        insert_missing(load)
        return load.publish().read(table).withColumn("is_new", is_new)
