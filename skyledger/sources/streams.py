"""Streaming source that reads Parquet files as they arrive under `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import Table
from skyledger.sources import files


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream the table's files with its declared schema, oldest first."""
    path = f"{data_dir}/{table.name}.parquet"
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so wrap a single file in a brace glob.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
