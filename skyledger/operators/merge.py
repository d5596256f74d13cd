"""Surrogate key lookups and upserts for loading staged rows into the fact table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.groups import get_latest_per_key
from skyledger.operators.joins import fits_broadcast
from skyledger.schemas import DIM_CITY, DIM_CONDITIONS, DIM_DATE, Table
from skyledger.sources.warehouse import Snapshot

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def has_required_values() -> Column:
    """Return a predicate for rows with non-null temperature and conditions. NaN is accepted."""
    return F.col("temp").isNotNull() & F.col("conditions").isNotNull()


def get_latest_facts(
    staged: DataFrame,
    snapshot: Snapshot,
    order_by: Sequence[str] = ("id",),
    *aggregates: Column,
) -> DataFrame:
    """Return the latest loadable row per date and city, with names resolved to surrogate keys.

    A row is loadable if it has the required values and its date, city and conditions exist in the
    dimensions.
    """

    def select_latest(df: DataFrame, city_column: str) -> DataFrame:
        candidates_df = df.select(
            "date_id", city_column, "condition_id", "temp", *order_by
        )
        return get_latest_per_key(
            candidates_df, ["date_id", city_column], order_by, *aggregates
        )

    return _aggregate_loadable_rows(staged, snapshot, select_latest)


def find_conflicting_keys(staged: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return city and date pairs with multiple loadable rows, and their distinct value counts."""

    def summarize_conflicts(df: DataFrame, city_column: str) -> DataFrame:
        return (
            df.groupBy(city_column, "date", "condition_id", "temp")
            .agg(
                F.count("*").alias("rows"),
                F.min("id").alias("first"),
                F.max("id").alias("last"),
            )
            .groupBy(city_column, "date")
            .agg(
                F.sum("rows").alias("row_count"),
                F.count("*").alias("variant_count"),
                F.min("first").alias("first_id"),
                F.max("last").alias("last_id"),
            )
            .filter(F.col("row_count") > 1)
        )

    cities_df = _read_id_lookup(snapshot, DIM_CITY, "city")
    return (
        _aggregate_loadable_rows(staged, snapshot, summarize_conflicts)
        .join(cities_df, "city_id")
        .drop("city_id")
    )


def detect_fact_changes(latest_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the rows that would insert or update a fact, with their old and new values."""
    new_df = latest_df.withColumnsRenamed(
        {"id": "stage_id", "temp": "new_temp", "condition_id": "new_condition_id"}
    )
    old_df = facts_df.withColumnsRenamed(
        {"temp": "old_temp", "condition_id": "old_condition_id"}
    )
    same_temp = F.equal_null("old_temp", "new_temp")
    same_condition = F.equal_null("old_condition_id", "new_condition_id")
    change_type = F.when(F.col("temperature_id").isNull(), "insert").otherwise("update")
    return (
        new_df.join(old_df, ["date_id", "city_id"], "left")
        .filter(~(same_temp & same_condition))
        .select(
            "date_id",
            "city_id",
            change_type.alias("change_type"),
            "stage_id",
            "temperature_id",
            "old_temp",
            "new_temp",
            "old_condition_id",
            "new_condition_id",
        )
    )


def update_matched_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    table: Table,
    order_by: Sequence[str],
    only_newer: bool,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return all existing rows, updated from matching incoming rows, with a `merge_action`.

    Both inputs must be unique on the table's key. A match overwrites every column it provides, even
    with null. With `only_newer`, it applies only if it is newer by `order_by`, where an existing
    null sorts first. The `order_by` columns themselves are only ever updated by a newer row.
    `carry` lists additional incoming columns to pass through.
    """

    def sort_key(side: str) -> Column:
        return F.struct(*(f"{side}.{column}" for column in order_by))

    def merge_column(column: str) -> Column:
        if column in table.key or column not in incoming_df.columns:
            return F.col(column)
        new_value = F.when(
            is_newer if column in order_by else should_update, F.col(f"new.{column}")
        )
        return new_value.otherwise(F.col(f"old.{column}")).alias(column)

    is_newer = F.col("is_incoming") & (sort_key("new") > sort_key("old"))
    should_update = is_newer if only_newer else F.col("is_incoming")
    action = F.when(should_update, UPDATED).otherwise(KEPT)
    flagged_df = incoming_df.withColumn("is_incoming", F.lit(True))
    return (
        existing_df.alias("old")
        .join(flagged_df.alias("new"), list(table.key), "left")
        .select(*map(merge_column, table.columns), action.alias("merge_action"), *carry)
    )


def with_date_ids(staged: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add `date_id` to staged rows, dropping those whose date is not in the date dimension."""
    return staged.join(_read_id_lookup(snapshot, DIM_DATE, "date"), "date")


def _read_id_lookup(
    snapshot: Snapshot, dimension: Table, staged_column: str
) -> DataFrame:
    (natural_key,) = dimension.key
    return snapshot.read(dimension).select(
        dimension.identity, F.col(natural_key).alias(staged_column)
    )


def _aggregate_loadable_rows(
    staged: DataFrame, snapshot: Snapshot, agg_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Aggregate loadable rows with `agg_fn(df, city_column)`, returning rows with `city_id`.

    A small city dimension is joined first, as ids group faster than names. One too large to
    broadcast is joined last, after aggregation has reduced any skewed city to one row per day.
    """
    dated_df = with_date_ids(staged.filter(has_required_values()), snapshot)
    df = dated_df.join(
        _read_id_lookup(snapshot, DIM_CONDITIONS, "conditions"), "conditions"
    )
    cities_df = _read_id_lookup(snapshot, DIM_CITY, "city")
    if fits_broadcast(cities_df):
        return agg_fn(df.join(cities_df, "city"), "city_id")
    return agg_fn(df, "city").join(cities_df, "city").drop("city")
