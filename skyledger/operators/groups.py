"""Per-group operations that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 1024

# Maximum number of rows from one group that a single task should sort.
ROWS_PER_TASK = 2**17

_PROBE_BUCKETS = 2**14

# Spark's default bypass merge threshold: shuffle writes are streamed up to this many partitions and
# buffered above it. Partitions may therefore grow by a factor of `_MAX_SHARE_GROWTH` before their
# count exceeds the threshold.
_STREAMED_PARTITIONS = 200
_MAX_SHARE_GROWTH = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the latest row for each key, plus any `aggregates` over all of the key's rows.

    Rows that tie on `order_by` must be exact duplicates. With string values or multiple ordering
    columns, each task sorts all its rows, and one split of a compressed file can hold many
    millions. In those cases the rows are counted eagerly, which costs a scan of the key columns,
    and repartitioned into small partitions.
    """
    value_columns = [column for column in df.columns if column not in key]
    if len(order_by) == 1 and "string" not in (
        dict(df.dtypes)[column] for column in value_columns
    ):
        # A separate `max_by` per column lets Spark use fast hash aggregation for numeric tables.
        latest_exprs = [
            F.max_by(column, order_by[0]).alias(column) for column in value_columns
        ]
        subsets = [df]
    else:
        latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
        latest_exprs = [latest[column].alias(column) for column in value_columns]
        subsets = _partition_for_sorting(df, key, order_by, rows_per_task)
    return union_all(
        subset_df.groupBy(*key).agg(*latest_exprs, *aggregates) for subset_df in subsets
    )


def detect_skewed_keys(
    df: DataFrame, key: Sequence[str], max_rows: int = ROWS_PER_TASK
) -> Column | None:
    """Return a predicate that matches skewed keys, or None if there are none.

    Rows are counted eagerly in a fixed number of hash buckets, which costs a scan but very little
    shuffle. Keys that hash to the same bucket as a skewed key are also treated as skewed.
    """
    skewed_buckets = _find_skewed_buckets(_count_rows_per_bucket(df, key), max_rows)
    return _hash_bucket(key).isin(skewed_buckets) if skewed_buckets else None


def compute_salt(column: str) -> Column:
    """Hash a column uniformly to one of `NUM_SALTS` salts, stable across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(NUM_SALTS))


def with_group_values(
    df: DataFrame,
    group_by: Sequence[str],
    spread_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Each aggregate is a pair of `F.sum`, `F.min` or `F.max` and its input. Groups are salted by
    `spread_by`, and only the partial aggregates per salt are combined.
    """
    salted_df = df.withColumn("salt", compute_salt(spread_by))
    group_window = Window.partitionBy(*group_by)
    totals_df = (
        salted_df.groupBy(*group_by, "salt")
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    join_conditions = [
        F.col(f"own.{c}").eqNullSafe(F.col(f"total.{c}")) for c in (*group_by, "salt")
    ]
    joined_df = salted_df.alias("own").join(totals_df.alias("total"), join_conditions)
    return joined_df.select("own.*", *aggregates).drop("salt")


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_column`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each partition to
    `n` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def _partition_for_sorting(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], rows_per_task: int
) -> list[DataFrame]:
    """Split the rows into DataFrames with disjoint keys and partitions of bounded size.

    A non-skewed key stays in one partition, so aggregating it needs no further shuffle. A skewed
    key is also partitioned by `order_by`, and only one of its rows per partition is shuffled again.
    """

    def repartition_by_size(
        subset_df: DataFrame, row_count: int, *columns: str
    ) -> DataFrame:
        ideal_partitions = max(1, ceil(row_count / rows_per_task))
        num_partitions = max(
            min(ideal_partitions, _STREAMED_PARTITIONS),
            ceil(ideal_partitions / _MAX_SHARE_GROWTH),
        )
        return subset_df.repartition(num_partitions, *columns)

    bucket_sizes = _count_rows_per_bucket(df, key)
    total_rows = sum(bucket_sizes.values())
    if total_rows <= rows_per_task:
        return [df]
    skewed_buckets = _find_skewed_buckets(bucket_sizes, rows_per_task)
    if not skewed_buckets:
        return [repartition_by_size(df, total_rows, *key)]
    is_skewed = _hash_bucket(key).isin(skewed_buckets)
    skewed_rows = sum(bucket_sizes[bucket] for bucket in skewed_buckets)
    return [
        repartition_by_size(df.filter(~is_skewed), total_rows - skewed_rows, *key),
        repartition_by_size(df.filter(is_skewed), skewed_rows, *key, *order_by),
    ]


def _hash_bucket(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(_PROBE_BUCKETS))


def _count_rows_per_bucket(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    counts = df.groupBy(_hash_bucket(key).alias("bucket")).count().toArrow().to_pydict()
    return dict(zip(counts["bucket"], counts["count"]))


def _find_skewed_buckets(bucket_sizes: dict[int, int], max_rows: int) -> list[int]:
    threshold = max(max_rows, 4 * sum(bucket_sizes.values()) / _PROBE_BUCKETS)
    return [bucket for bucket, size in bucket_sizes.items() if size > threshold]
