"""Helpers for reading corpus tables and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Shuffle partitions are sized for full texts, but intermediate tables are much narrower. Without
# adaptive partition coalescing, each partition would be written as a small file.
_PARTITIONS_PER_FILE = 16


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table at `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so that the Spark optimizer cannot inline it.

    Otherwise, a downstream filter would copy the expression into every lambda that references it
    and re-evaluate it for each element.
    """
    return F.explode(F.array(value))


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Deduplicate by `id_column`, keeping the row with the greatest `content_column` value.

    All rows with a null ID are kept. Only the IDs are shuffled unless duplicates exist.
    """
    non_null_df = df.filter(F.col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    sort_key = F.struct(content_column, F.to_json(F.struct("*")))
    deduplicated_df = non_null_df.groupBy(id_column).agg(
        F.max_by(F.struct("*"), sort_key).alias("chosen")
    )
    return deduplicated_df.select("chosen.*").union(
        df.filter(F.col(id_column).isNull())
    )


class Workspace(Scratch):
    """Shared scratch storage that cleans up shuffle files after writing each intermediate table.

    This bounds a job's local disk usage by its largest step rather than the sum of all steps.
    """

    def materialize(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        n_files = int(conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_FILE
        if (
            n_files
            and conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false"
        ):
            df = df.repartition(n_files)
        previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().materialize(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
