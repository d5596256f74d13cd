"""Per-key version history, with support for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.groups import ROWS_PER_TASK, detect_skewed_keys
from skyledger.operators.numbering import range_partition_and_sort
from skyledger.sources.scratch import Scratch

_SPAN_COLUMNS = ("from_id", "next_id", "row_count")


def build_version_history(
    df: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_columns` into one row per version.

    Rows are ordered by their unique `id`. Returns the key, a 1-based `version_no`, the values,
    `from_id`, `next_id` (the start of the next version) and `row_count`. Skewed keys are split into
    partitions of `rows_per_task` rows that are processed independently.
    """
    is_skewed = detect_skewed_keys(df, key, rows_per_task)
    df = df.select(*key, "id", F.struct(*value_columns).alias("value"))
    if is_skewed is None:
        versions = _collapse_consecutive_rows(df, key)
    else:
        partition_id = F.expr(f"monotonically_increasing_id() div {rows_per_task}")
        partitioned = range_partition_and_sort(df.filter(is_skewed), "id").withColumn(
            "part", partition_id
        )
        skewed_versions = _merge_partition_versions(
            _collapse_consecutive_rows(partitioned, ["part", *key]), key
        )
        versions = _collapse_consecutive_rows(df.filter(~is_skewed), key).unionByName(
            skewed_versions
        )
    return versions.select(*key, "version_no", "value.*", *_SPAN_COLUMNS)


def _collapse_consecutive_rows(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy("id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = df.withColumns(
        {
            "rows_left": F.count("*").over(unbounded_window)
            - F.row_number().over(window)
            + 1,
            "is_repeat": F.equal_null("value", F.lag("value").over(window)),
        }
    )
    return flagged.filter(~F.col("is_repeat")).select(
        *group_by,
        F.row_number().over(window).alias("version_no"),
        "value",
        F.col("id").alias("from_id"),
        F.lead("id").over(window).alias("next_id"),
        (F.col("rows_left") - F.lead("rows_left", default=0).over(window)).alias(
            "row_count"
        ),
    )


def _merge_partition_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Renumber versions across a key's partitions, merging those split by a partition boundary.

    Only the first and last version of each partition are shuffled.
    """
    scratch = Scratch(versions.sparkSession)
    # Materialize because range boundaries depend on sampling and must be the same for each use.
    versions = scratch.materialize(versions).withColumn(
        "at_border", (F.col("version_no") == 1) | F.isnull("next_id")
    )
    boundaries = scratch.materialize(
        _get_partition_boundaries(versions.filter("at_border"), key)
    )
    renumbered = versions.join(boundaries, [*key, "part"]).withColumn(
        "version_no", F.col("version_no") + F.col("shift")
    )
    merged = (
        renumbered.filter("at_border")
        .groupBy(*key, "version_no", "value")
        .agg(
            F.min("from_id").alias("from_id"),
            F.max_by(F.coalesce("next_id", "next_part_id"), "from_id").alias("next_id"),
            F.sum("row_count").alias("row_count"),
        )
    )
    return merged.union(renumbered.filter("NOT at_border").select(*merged.columns))


def _get_partition_boundaries(
    boundary_versions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each partition's version number offset (`shift`) and the next partition's first id."""
    partitions = boundary_versions.groupBy(*key, "part").agg(
        F.max("version_no").alias("stretches"),
        F.min("from_id").alias("first_id"),
        F.min_by("value", "from_id").alias("first_value"),
        F.max_by("value", "from_id").alias("last_value"),
    )
    window = Window.partitionBy(*key).orderBy("part")
    is_continuation = F.equal_null("first_value", F.lag("last_value").over(window))
    return partitions.withColumn(
        "begun", F.col("stretches") - is_continuation.cast("int")
    ).select(
        *key,
        "part",
        (F.sum("begun").over(window) - F.col("stretches")).cast("int").alias("shift"),
        F.lead("first_id").over(window).alias("next_part_id"),
    )
