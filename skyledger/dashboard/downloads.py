"""Export readings as downloadable files. Each job reads back and returns the exported data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.dashboard.filters import Choices, filtered_readings
from skyledger.functions.temperature import nan_to_null
from skyledger.operators.star import StarSchema
from skyledger.sources import exports
from skyledger.sources.scratch import new_output_path


def export_filtered_csv(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    conditions: Choices = ("Bright", "Fair", "Showers, Patchy cloud"),
    countries: Choices = (
        "Varendor",
        "Osmarrea",
        "Quelvania",
        "Ulmarro, Free State of",
    ),
    cities: Choices = None,
    temp_ranges: Choices = ("Unknown", "20–30°C", "≥30°C"),
) -> DataFrame:
    """Write the readings that match all four filters to a directory of CSV files."""
    filtered_df = filtered_readings(
        spark, data_dir, conditions, countries, cities, temp_ranges
    )
    output_dir = export_dir or new_output_path(spark, "readings-csv")
    exports.write_csv(filtered_df, output_dir)
    return exports.read_csv(spark, output_dir, filtered_df.schema)


def all_cities_feed(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per city, containing all its readings sorted by date."""
    star = StarSchema.open(spark, data_dir)
    daily_reading = F.struct("full_date", nan_to_null().alias("temp"), "condition_name")
    # A city has one reading per date, so the size of the date dimension bounds the collected list.
    city_readings_df = (
        star.facts()
        .groupBy("city_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.sort_array(F.collect_list(daily_reading)).alias("days"),
        )
    )
    feed_df = star.with_city(city_readings_df).select(
        "city_name", "country_name", "reading_count", "days"
    )
    output_dir = export_dir or new_output_path(spark, "city-feed")
    exports.write_json(feed_df, output_dir)
    return exports.read_json(spark, output_dir, feed_df.schema)
