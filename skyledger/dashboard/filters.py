"""Available values for the dashboard's four filters, and metrics for the matching readings.

A filter is a list of values to match exactly. An unset filter (None, or null in a saved selection)
matches all rows, and an empty list matches none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.dashboard.read_models import build_dashboard_rows
from skyledger.functions.temperature import TEMP_RANGES, nan_to_null, temp_range_index
from skyledger.operators import tallies
from skyledger.operators.groups import NUM_SALTS, compute_salt
from skyledger.operators.joins import fits_broadcast
from skyledger.operators.star import StarSchema
from skyledger.schemas import DASHBOARD_FILTERS, Table
from skyledger.sources.warehouse import Warehouse, open_tables

Choices = Sequence[str] | None

# Maps each filter to the readings column it applies to, most selective first.
FILTERED_COLUMNS = {
    "cities": "city_name",
    "countries": "country_name",
    "conditions": "condition_name",
    "temp_ranges": "temp_range",
}

# Default filter values for trial runs.
_EXAMPLE_SELECTION = {
    "cities": ("Quorvenna", "Drumvaskel", "São Brizhalo", "Istrel d'Orvane"),
    "countries": ("Varendor", "Quelvania"),
    "conditions": ("Bright", "Fair", "Grey sky", "Drizzle, Grey sky"),
    "temp_ranges": ("Unknown", "10–20°C", "20–30°C"),
}

# Placeholders shown for the average when there are no readings, or none has a temperature.
NO_READINGS_TEXT = "–"
NO_TEMPERATURE_TEXT = "nan"

FILTER_CUBE = Table(
    "filter_cube",
    {
        "condition_name": "string",
        "country_name": "string",
        "temp_range": "string",
        "city_count": "bigint",
        "record_count": "bigint",
        "avg_temp": "double",
    },
    key=("condition_name", "country_name", "temp_range"),
)


def matches_filters(**filters: Choices) -> Column:
    """Build a predicate that matches all the given filters, keyed as in `FILTERED_COLUMNS`."""
    predicate = F.lit(True)
    for filter_name, values in filters.items():
        if values is not None:
            predicate &= F.col(FILTERED_COLUMNS[filter_name]).isin(*values)
    return predicate


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values present in the readings for each filter."""
    filter_value_map = F.create_map(
        *(
            expr
            for column in FILTERED_COLUMNS.values()
            for expr in (F.lit(column.removesuffix("_name")), F.col(column))
        )
    )
    cells_df = _aggregate_cube_cells(StarSchema.open(spark, data_dir))
    return cells_df.select(
        F.explode(filter_value_map).alias("filter_name", "choice")
    ).distinct()


def filtered_readings(
    spark: SparkSession,
    data_dir: str,
    conditions: Choices = _EXAMPLE_SELECTION["conditions"],
    countries: Choices = _EXAMPLE_SELECTION["countries"],
    cities: Choices = _EXAMPLE_SELECTION["cities"],
    temp_ranges: Choices = _EXAMPLE_SELECTION["temp_ranges"],
) -> DataFrame:
    """Return the readings that match all four filters, for the dashboard's data table.

    The city filter is pushed down to the fact table scan so it can skip other cities.
    """
    star = StarSchema.open(spark, data_dir)
    readings_df = build_dashboard_rows(
        star if cities is None else star.only_cities(cities)
    )
    return readings_df.filter(
        matches_filters(
            conditions=conditions, countries=countries, temp_ranges=temp_ranges
        )
    )


def selection_metrics(
    spark: SparkSession,
    data_dir: str,
    conditions: Choices = _EXAMPLE_SELECTION["conditions"],
    countries: Choices = _EXAMPLE_SELECTION["countries"],
    cities: Choices = _EXAMPLE_SELECTION["cities"],
    temp_ranges: Choices = _EXAMPLE_SELECTION["temp_ranges"],
) -> DataFrame:
    """Compute the city count, reading count and average temperature for an ad hoc selection."""
    filtered_df = filtered_readings(
        spark, data_dir, conditions, countries, cities, temp_ranges
    )
    return _compute_summary_metrics(
        filtered_df.agg(
            F.count_distinct("city_name").alias("city_count"),
            *tallies.partial_aggregates(),
        )
    )


def filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the city count, reading count and average temperature for every saved selection.

    The fact table is scanned once. `avg_text` is the average formatted for display.
    """
    snapshot = open_tables(spark, data_dir)
    selections_df = snapshot.read(DASHBOARD_FILTERS)
    cells_df = _aggregate_cube_cells(StarSchema.of(snapshot))
    totals_df = (
        match_cells_to_selections(cells_df, selections_df)
        .groupBy("filter_id", "city_id")
        .agg(*tallies.rollup_aggregates())
        .groupBy(F.col("filter_id").alias("total_id"))
        .agg(F.count("*").alias("city_count"), *tallies.rollup_aggregates())
    )
    # Selections with no filters set get a null join key, which matches the grand total.
    join_key = F.when(F.coalesce(*FILTERED_COLUMNS).isNotNull(), F.col("filter_id"))
    selection_totals_df = selections_df.join(
        totals_df, join_key.eqNullSafe(F.col("total_id")), "left"
    )
    return _compute_summary_metrics(selection_totals_df, "filter_id")


def filter_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a metrics cube over condition, country and temperature range (null means all)."""
    dimension_cols = ["condition_name", "temp_range"]
    location_cols = ["city_id", "country_name"]
    city_totals_df = (
        _aggregate_cube_cells(StarSchema.open(spark, data_dir))
        .groupingSets(
            [
                location_cols + subset
                for subset in (
                    dimension_cols,
                    dimension_cols[:1],
                    dimension_cols[1:],
                    [],
                )
            ],
            *location_cols,
            *dimension_cols,
        )
        .agg(*tallies.rollup_aggregates())
    )
    # Each city belongs to one country, so it is counted once for that country and once overall.
    cube_df = city_totals_df.groupingSets(
        [[*dimension_cols, "country_name"], dimension_cols],
        *dimension_cols,
        "country_name",
    ).agg(F.count("*").alias("city_count"), *tallies.rollup_aggregates())
    metrics_df = cube_df.select("*", tallies.mean_temp())
    return Warehouse(spark, warehouse_dir).publish_table(FILTER_CUBE, metrics_df)


def _aggregate_cube_cells(star: StarSchema) -> DataFrame:
    """Pre-aggregate facts at the finest filter grain: city, condition and temperature range."""
    cells_df = tallies.aggregate_by_city(
        star, star.facts(), "condition_id", temp_range_index().alias("range_no")
    )
    range_label = F.get(F.lit(list(TEMP_RANGES)), "range_no")
    return cells_df.join(star.dim_conditions, "condition_id").withColumn(
        "temp_range", range_label
    )


def match_cells_to_selections(
    cells_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Return each cube cell once per matching selection, plus once with a null `filter_id`.

    Each selection is exploded on its most selective filter and equi-joined to the cells, so a cell
    is never compared with selections for other cities or countries. If the selections are too
    large to broadcast, join keys shared by many cities are salted by city.
    """
    num_salts = 1 if fits_broadcast(selections_df) else NUM_SALTS
    salts_per_key = F.when(F.col("label") == "cities", 1).otherwise(num_salts)
    active_filter_names = (
        F.when(F.col(filter_name).isNotNull(), filter_name)
        for filter_name in FILTERED_COLUMNS
    )
    exploded_selections_df = (
        selections_df.withColumn("label", F.coalesce(*active_filter_names))
        .withColumn("name", F.explode(F.array_distinct(F.coalesce(*FILTERED_COLUMNS))))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1)))
    )
    join_keys = (
        F.struct(F.lit(filter_name).alias("label"), F.col(column).alias("name"))
        for filter_name, column in FILTERED_COLUMNS.items()
    )
    # The null key never matches. Salting spreads it across partitions, and the left join keeps it.
    exploded_cells_df = cells_df.select("*", F.inline(F.array(*join_keys, F.lit(None))))
    exploded_cells_df = exploded_cells_df.withColumn(
        "salt", compute_salt("city_id") % salts_per_key
    )
    joined_df = exploded_cells_df.join(
        exploded_selections_df, ["label", "name", "salt"], "left"
    )
    joined_df = joined_df.filter(F.isnull("label") | F.isnotnull("filter_id"))
    # Skip the first filter: when set, it is always the join key and has already been applied.
    for filter_name, column in list(FILTERED_COLUMNS.items())[1:]:
        joined_df = joined_df.filter(
            F.col(filter_name).isNull() | F.array_contains(filter_name, F.col(column))
        )
    return joined_df


def _compute_summary_metrics(totals_df: DataFrame, *key_cols: str) -> DataFrame:
    metrics_df = totals_df.select(
        *key_cols,
        F.zeroifnull("city_count").alias("city_count"),
        F.zeroifnull("record_count").alias("record_count"),
        tallies.mean_temp(),
    )
    formatted_avg = F.format_string("%.2f", "avg_temp")
    avg_text = (
        F.when(F.col("record_count") == 0, NO_READINGS_TEXT)
        .when(nan_to_null("avg_temp").isNull(), NO_TEMPERATURE_TEXT)
        .otherwise(F.replace(formatted_avg, F.lit("Infinity"), F.lit("inf")))
    )
    return metrics_df.withColumn("avg_text", avg_text)
