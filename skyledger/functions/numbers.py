"""Numeric helpers."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_six_decimals(value: Column) -> Column:
    """Round to six decimals so that floating-point noise cannot break ties in comparisons.

    Spark's `round` converts every value to a decimal string, which is many times slower.
    """
    return F.rint(value * 1e6) / 1e6


def clip(value: Column, limit: float) -> Column:
    """Clip the value to the range [-limit, limit]."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def percentile_of_sorted(column: str, fraction: float) -> Column:
    """Compute a percentile of a sorted, non-empty array using linear interpolation."""
    position = (F.size(column) - 1) * fraction
    lower, upper = (
        F.get(column, round_fn(position).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))


def array_literal(values: list, element_type: str) -> Column:
    """Build one literal from a flat or nested numeric list, avoiding an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
