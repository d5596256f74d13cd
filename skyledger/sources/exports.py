"""File exports for use outside Spark. Each export writes to a new folder and never overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from skyledger.functions.temperature import nan_to_null

# Spreadsheet-compatible RFC 4180: quotes are escaped by doubling and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files, each with a header. Null and NaN become empty fields."""
    double_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    cleaned = rows.withColumns({name: nan_to_null(name) for name in double_cols})
    cleaned.write.options(**_CSV_DIALECT, emptyValue="").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output. Empty fields become '' in string columns and null elsewhere."""
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(folder).fillna("")


def write_json(rows: DataFrame, folder: str) -> None:
    """Write rows as JSON Lines, including null fields."""
    rows.write.option("ignoreNullFields", False).json(folder)


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines files written by `write_json`."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(folder)
