"""Change data capture for keyed tables: inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.groups import get_latest_per_key


def apply_changes(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the upsert or delete with the highest `version` for each key."""
    upserts_df = get_latest_per_key(changes_df, key, ["version"]).filter(
        "NOT is_removed"
    )
    unchanged_df = base_df.join(changes_df.select(*key), list(key), "left_anti")
    return unchanged_df.select(*base_df.columns).union(
        upserts_df.select(*base_df.columns)
    )


def filter_newer_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return incoming rows that have a new key or are newer than the existing row by `order_by`.

    Existing rows are semi-joined to the incoming keys first, so a small batch never shuffles them.
    """
    matched_df = existing_df.select(*key, *order_by).join(
        incoming_df.select(*key), list(key), "left_semi"
    )
    old_df = matched_df.toDF(*(f"old_{column}" for column in matched_df.columns))
    join_conditions = [F.col(column) == F.col(f"old_{column}") for column in key]
    if order_by:
        join_conditions.append(
            F.struct(*order_by) <= F.struct(*old_df.columns[len(key) :])
        )
    return incoming_df.join(old_df, join_conditions, "left_anti")


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows inserted or updated in `after_df`, plus deleted keys flagged `is_removed`."""
    value_columns = [column for column in before_df.columns if column not in key]
    old_df = before_df.select(*key, F.struct(*value_columns).alias("old"))
    new_df = after_df.select(*key, F.struct(*value_columns).alias("new"))
    changed_df = old_df.join(new_df, list(key), "full_outer").filter(
        ~F.equal_null("old", "new")
    )
    return changed_df.select(*key, "new.*", F.isnull("new").alias("is_removed"))
