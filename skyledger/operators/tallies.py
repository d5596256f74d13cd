"""Additive aggregates: counts and temperature sums that can be rolled up.

Reports pre-aggregate the facts per city and then roll up the results. This reduces the data before
the city dimension is joined, and turns exact distinct counts of cities into plain counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temperature import nan_to_null
from skyledger.operators.star import StarSchema


def partial_aggregates() -> list[Column]:
    """Return aggregate expressions for the record count, temperature count and temperature sum."""
    return [
        F.count("*").alias("record_count"),
        F.count(nan_to_null()).alias("temp_count"),
        F.sum(nan_to_null()).alias("temp_sum"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll partial aggregates up to a coarser grain."""
    return [
        F.sum(name).alias(name) for name in ("record_count", "temp_count", "temp_sum")
    ]


def mean_temp() -> Column:
    """Compute the mean temperature from its sum and count, or null if the count is zero."""
    return F.try_divide("temp_sum", "temp_count").alias("avg_temp")


def aggregate_by_city(
    star: StarSchema, facts: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Aggregate facts by city and `group_by`, then inner join the city and country dimensions."""
    return star.with_city(
        facts.groupBy("city_id", *group_by).agg(*partial_aggregates())
    )
