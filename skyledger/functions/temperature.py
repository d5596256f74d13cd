"""Helpers for handling missing temperatures and binning into the dashboard's ranges."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard range labels and their exclusive upper bounds in degrees Celsius.
UNKNOWN_RANGE = "Unknown"
BOUNDED_RANGES = {"<10°C": 10, "10–20°C": 20, "20–30°C": 30}
TOP_RANGE = "≥30°C"

TEMP_RANGES = (UNKNOWN_RANGE, *BOUNDED_RANGES, TOP_RANGE)
TOP_RANGE_START = float(max(BOUNDED_RANGES.values()))


def nan_to_null(column: str = "temp") -> Column:
    """Replace NaN with null so that aggregates skip it instead of returning NaN."""
    return F.when(~F.isnan(column), F.col(column))


def is_finite(column: str = "temp") -> Column:
    """Check whether the value is finite. This excludes NaN, which Spark orders above infinity."""
    return F.abs(column) < math.inf


def temp_range(column: str = "temp", labels: Sequence = TEMP_RANGES) -> Column:
    """Return the label of the temperature's range. `labels` follows the order of `TEMP_RANGES`."""
    unknown_label, *bounded_labels, top_label = labels
    label_expr = F.when(nan_to_null(column).isNull(), unknown_label)
    for label, upper_bound in zip(bounded_labels, BOUNDED_RANGES.values()):
        label_expr = label_expr.when(F.col(column) < upper_bound, label)
    return label_expr.otherwise(top_label)


def temp_range_index(column: str = "temp") -> Column:
    """Return the range's index in `TEMP_RANGES`, which is faster to group by than its label."""
    return temp_range(column, range(len(TEMP_RANGES)))
