"""Global row numbers and ranks without shuffling the table into a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import array_literal
from skyledger.operators.groups import with_group_values
from skyledger.sources.scratch import Scratch


def range_partition_and_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows into similarly sized partitions and sort within each one."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame, scratch: Scratch, output_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in the current partition and row order.

    Each task numbers its own rows, then an offset derived from the partition sizes is added. The
    rows are materialized in between, so their numbers stay stable if executors are lost.
    """
    indexed_df = scratch.materialize(
        df.withColumns(
            {"slice": F.spark_partition_id(), "slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("slice").agg(F.min("slot"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["slice"] + 1 if partition_stats else 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = array_literal(offsets, "bigint")[F.col("slice")]
    return indexed_df.withColumn(output_column, F.col("slot") + offset).drop(
        "slice", "slot"
    )


def rank_descending(
    df: DataFrame, scratch: Scratch, score_column: str, unique_by: str
) -> DataFrame:
    """Add `rank` by descending score, nulls last. Ties share a rank, as with SQL `RANK`."""
    numbered_df = number_rows(
        range_partition_and_sort(df, F.desc_nulls_last(score_column), unique_by),
        scratch,
        "row_no",
    )
    return with_group_values(
        numbered_df, [score_column], unique_by, rank=(F.min, "row_no")
    ).drop("row_no")
