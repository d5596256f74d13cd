"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.groups import union_all
from skyledger.sources.scratch import Scratch

_FINER_BUCKETS = 1024


def compute_group_medians(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    initial_bucket: Column,
    scratch: Scratch,
) -> DataFrame:
    """Compute the exact `median` of each group's finite values.

    For an even count, the median is the mean of the two middle values. Tasks hold only a group's
    histogram, never all its values. If the median bucket contains several distinct values, it is
    subdivided in another pass.

    Args:
        initial_bucket: bucket expression for the first histogram. It must have bounded cardinality
            and be non-decreasing in the value. One pass is enough if the bucket width matches the
            precision of the values.
    """
    resolved_dfs = []
    bucketed_df = df.withColumn("bucket", initial_bucket)
    finer_bucket = F.when(
        F.col(value_column) > F.col("high"), _FINER_BUCKETS + 2
    ).otherwise(F.width_bucket(value_column, "low", "high", _FINER_BUCKETS))
    while True:
        bounds_df = scratch.materialize(
            _find_median_buckets(bucketed_df, group_by, value_column)
        )
        resolved_dfs.append(
            bounds_df.dropna(subset="median").select(*group_by, "median")
        )
        unresolved_df = bounds_df.filter(F.isnull("median"))
        if unresolved_df.isEmpty():
            return union_all(resolved_dfs)
        bucketed_df = df.join(unresolved_df, list(group_by)).withColumn(
            "bucket", finer_bucket
        )


def _find_median_buckets(
    bucketed_df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's median bucket bounds (`low`, `high`) and its `median`, if resolved."""
    ordered_window = Window.partitionBy(*group_by).orderBy("bucket")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.sum("size").over(ordered_window)
    midpoint = F.sum("size").over(group_window) / 2
    # With two median buckets, the middle values are the lower one's max and the upper one's min.
    is_resolved = (F.count("*") == 2) | (F.min("low") == F.max("high"))
    return (
        bucketed_df.groupBy(*group_by, "bucket")
        .agg(
            F.count("*").alias("size"),
            F.min(value_column).alias("low"),
            F.max(value_column).alias("high"),
        )
        .withColumn(
            "is_middle", midpoint.between(running_count - F.col("size"), running_count)
        )
        .filter("is_middle")
        .groupBy(*group_by)
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.when(is_resolved, (F.min("high") + F.max("low")) / 2).alias("median"),
        )
    )
