"""Read the landing zone: one JSON line per delivered response, partitioned by `run_date`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import API_RESPONSES
from skyledger.sources import files


def list_landed_runs(spark: SparkSession, landing_dir: str) -> list[date]:
    """List run dates from the partition directory names, without opening any files."""
    return [
        date.fromisoformat(run_date)
        for run_date in files.list_partitions(spark, landing_dir, "run_date")
    ]


def read_runs(
    spark: SparkSession, landing_dir: str, run_dates: Sequence[date]
) -> DataFrame:
    """Read only the given runs, capturing malformed or incomplete records in `damaged_line`."""
    reader = spark.read.schema(f"{API_RESPONSES.ddl}, damaged_line string").options(
        basePath=landing_dir, columnNameOfCorruptRecord="damaged_line"
    )
    raw_df = reader.json(
        [f"{landing_dir}/run_date={run_date}" for run_date in run_dates]
    )
    is_incomplete = F.expr(
        " OR ".join(f"{column} IS NULL" for column in API_RESPONSES.required)
    )
    incomplete_json = F.when(is_incomplete, F.to_json(F.struct(*API_RESPONSES.columns)))
    return raw_df.withColumn(
        "damaged_line", F.coalesce("damaged_line", incomplete_json)
    )
