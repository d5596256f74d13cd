"""Table previews and samples for exploring the warehouse."""

from __future__ import annotations

import logging
from functools import partial
from itertools import chain

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.groups import get_top_n_per_group
from skyledger.operators.star import StarSchema
from skyledger.schemas import WAREHOUSE_TABLES, Table
from skyledger.session import run_concurrently
from skyledger.sources.scratch import Scratch
from skyledger.sources.warehouse import Snapshot, open_tables

log = logging.getLogger(__name__)

_PREVIEW_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "row_no": pa.int32(),
        "row_id": pa.int64(),
        "row_json": pa.string(),
    }
)

# Oversample to an expected 2m + 100 rows, so the probability of getting fewer than m is below 1e-40.
_SPARE_FACTOR, _SPARE_READINGS = 2, 100


def table_preview(
    spark: SparkSession, data_dir: str, rows_per_table: int = 500
) -> DataFrame:
    """Return the first rows of each warehouse table as JSON objects, for the table explorer.

    Unreadable tables are logged and skipped.
    """
    snapshot = open_tables(spark, data_dir)
    preview_tasks = (
        partial(_fetch_preview_rows, snapshot, table, rows_per_table)
        for table in WAREHOUSE_TABLES
    )
    preview_rows = list(chain.from_iterable(run_concurrently(spark, *preview_tasks)))
    return spark.createDataFrame(pa.Table.from_pylist(preview_rows, _PREVIEW_SCHEMA))


def stratified_preview(
    spark: SparkSession, data_dir: str, per_country: int = 200, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each country's measured readings, with sampling weights.

    Readings are sampled by a hash of their id, so the result is independent of storage layout.
    Only the rows with the lowest hashes are shuffled and sorted, regardless of country size.
    """
    readings_df = StarSchema.open(spark, data_dir).measured_readings()
    country_counts_df = Scratch(spark).materialize(
        readings_df.groupBy("country_id").count()
    )
    id_hash = F.xxhash64("temperature_id", F.lit(seed))
    normalized_hash = id_hash / float(2**64) + 0.5
    candidates_df = readings_df.join(country_counts_df, "country_id").filter(
        normalized_hash * F.col("count")
        <= _SPARE_FACTOR * per_country + _SPARE_READINGS
    )
    order_cols = [id_hash, "temperature_id"]
    sample_df = get_top_n_per_group(
        candidates_df, ["country_id"], order_cols, per_country, "sample_no"
    )
    weight = (F.col("count") / F.least("count", F.lit(per_country))).alias("weight")
    return sample_df.select(
        "country_name",
        "sample_no",
        weight,
        "temperature_id",
        "city_name",
        "full_date",
        "temp",
    )


def _fetch_preview_rows(source: Snapshot, table: Table, count: int) -> list[dict]:
    """Fetch up to `count` rows eagerly, so only the needed files are read and errors surface here."""
    json_col = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
    try:
        rows = source.read(table).select(table.identity, json_col).take(count)
    except (PySparkException, Py4JJavaError) as error:
        log.error("cannot read %s: %s", table.name, error)
        return []
    return [
        {
            "table_name": table.name,
            "row_no": row_no,
            "row_id": row_id,
            "row_json": row_json,
        }
        for row_no, (row_id, row_json) in enumerate(rows, start=1)
    ]
