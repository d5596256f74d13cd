"""Tests for dashboard sort order, filters, downloads and previews."""

import csv
import json
import math
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.dashboard import charts, downloads, filters, previews, read_models
from skyledger.functions.temperature import nan_to_null
from skyledger.schemas import DASHBOARD_FILTERS, WAREHOUSE_TABLES
from skyledger.sources.warehouse import Warehouse, read_table
from tests import odd_tables
from tests.support import collect_sorted_rows, run_sql, write_series, write_tables

NO_FILTERS = dict.fromkeys(filters.FILTERED_COLUMNS)


@pytest.mark.usefixtures("as_if_large")
def test_chart_rows_are_sorted(spark, odd_dir):
    ranks = [row.temp_rank for row in charts.avg_temp_by_city(spark, odd_dir).collect()]
    dates = [row.full_date for row in charts.avg_temp_by_date(spark, odd_dir).collect()]
    assert ranks == sorted(ranks) and dates == sorted(dates)


def test_temp_ranges_include_lower_bound(spark, tmp_path):
    data_dir = write_series(
        tmp_path, {"Alba": [math.nan, 9.999, 10, 19.999, 20, 29.999, 30]}
    )
    ranges = [
        row[-1]
        for row in collect_sorted_rows(read_models.dashboard_model(spark, data_dir))
    ]
    assert ranges == [
        "Unknown",
        "<10°C",
        "10–20°C",
        "10–20°C",
        "20–30°C",
        "20–30°C",
        "≥30°C",
    ]


def test_panels_are_cached_until_source_tables_change(spark, tmp_path, warehouse_dir):
    def refresh():
        panels_df = charts.dashboard_refresh(spark, str(tmp_path), warehouse_dir)
        avg_temp = panels_df.where("label = 'avg_temp'").first().figure
        return avg_temp, Warehouse(spark, warehouse_dir).current().manifest.version

    write_series(tmp_path, {"Alba": [1, 3]})
    assert refresh() == refresh() == (2.0, 1)
    write_series(tmp_path, {"Alba": [1, 3, 8]})
    assert refresh() == (4.0, 2)


@pytest.mark.parametrize(
    "selection, metrics",
    [
        ({}, (2, 4, 15.0, "15.00")),
        ({"cities": []}, (0, 0, None, "–")),
        ({"cities": ["alba"]}, (0, 0, None, "–")),
        ({"temp_ranges": ["Unknown"]}, (1, 1, None, "nan")),
        ({"cities": ["Alba"], "countries": ["Varendor"]}, (1, 2, 7.5, "7.50")),
    ],
)
def test_selection_metrics_apply_filters(spark, tmp_path, selection, metrics):
    data_dir = write_series(tmp_path, {"Alba": [5, 10], "Brava": [30, math.nan]})
    assert collect_sorted_rows(
        filters.selection_metrics(spark, data_dir, **NO_FILTERS | selection)
    ) == [metrics]


def test_city_lookup_pushes_filter_down_to_fact_scan(spark, odd_dir, capsys):
    read_models.city_lookup(spark, odd_dir, "Alone").explain("formatted")
    assert "EqualTo(city_id,10)" in capsys.readouterr().out
    assert read_models.city_lookup(spark, odd_dir, "Nowhere").isEmpty()


def test_city_list_pushes_filter_down_to_fact_scan(spark, odd_dir, capsys):
    selection = NO_FILTERS | {
        "cities": ["Alone", None, "Quorvenna", "Alone", "Nowhere"]
    }
    readings_df = filters.filtered_readings(spark, odd_dir, **selection)
    readings_df.explain("formatted")
    assert "In(city_id, [1,10])" in capsys.readouterr().out
    assert set(collect_sorted_rows(readings_df, "city_name")) == {
        ("Alone",),
        ("Quorvenna",),
    }


@pytest.mark.usefixtures("as_if_large")
def test_joining_cells_to_saved_selections_avoids_partition_skew(spark, tmp_path):
    data_dir = write_tables(tmp_path, dashboard_filters=[(1,), (2, None, ["Varendor"])])
    cells_df = spark.range(8000).selectExpr(
        "id AS city_id",
        "string(id) AS city_name",
        "'Varendor' AS country_name",
        "'Fair' AS condition_name",
        "'Unknown' AS temp_range",
    )
    matched_df = filters.match_cells_to_selections(
        cells_df, read_table(spark, data_dir, DASHBOARD_FILTERS)
    )
    partition_sizes = Counter(collect_sorted_rows(matched_df, F.spark_partition_id()))
    assert (
        partition_sizes.total() == 2 * 8000 and max(partition_sizes.values()) < 2 * 1300
    )


def test_saved_selections_share_single_fact_scan(spark, odd_dir, capsys):
    filters.filter_metrics(spark, odd_dir).explain("formatted")
    assert capsys.readouterr().out.count("fact_observation.parquet") == 1


def test_csv_export_is_readable_without_spark(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "download"
    downloads.export_filtered_csv(
        spark, odd_dir, str(output_dir), None, None, None, None
    )
    readings_df = filters.filtered_readings(spark, odd_dir, **NO_FILTERS)
    exported_rows = []
    for path in output_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == readings_df.columns
        for row_id, temp, full_date, *names in records:
            parsed_temp = float(temp) if temp else None
            exported_rows.append(
                (int(row_id), parsed_temp, date.fromisoformat(full_date), *names)
            )
    assert sorted(exported_rows) == collect_sorted_rows(
        readings_df.withColumn("temp", nan_to_null())
    )


def test_export_does_not_overwrite_existing_directory(spark, odd_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        downloads.all_cities_feed(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "kept"


def test_feed_is_written_as_json_lines(spark, tmp_path):
    data_dir = write_series(tmp_path, {"Alba": [math.nan, None, 3]})
    downloads.all_cities_feed(spark, data_dir, str(tmp_path / "feed"))
    (line,) = "".join(
        path.read_text() for path in tmp_path.glob("feed/*.json")
    ).splitlines()
    assert json.loads(line)["days"] == [
        {"full_date": "2024-01-01", "temp": None, "condition_name": "Fair"},
        {"full_date": "2024-01-03", "temp": 3.0, "condition_name": "Fair"},
    ]


def test_preview_returns_complete_rows_for_every_table(spark, odd_dir):
    preview_rows = previews.table_preview(spark, odd_dir).collect()
    rows_by_table = odd_tables.make_all_rows()
    for table in WAREHOUSE_TABLES:
        table_rows = [row for row in preview_rows if row.table_name == table.name]
        expected_by_id = {
            row[0]: dict(zip(table.columns, row)) for row in rows_by_table[table.name]
        }
        assert sorted(row.row_no for row in table_rows) == list(
            range(1, min(500, len(expected_by_id)) + 1)
        )
        for row in table_rows:
            actual, expected = json.loads(row.row_json), expected_by_id.pop(row.row_id)
            assert list(actual) == list(table.columns)
            comparable_cols = [
                name
                for name, sql_type in table.columns.items()
                if sql_type in ("bigint", "string")
            ]
            assert [actual[name] for name in comparable_cols] == [
                expected.get(name) for name in comparable_cols
            ]


def test_preview_skips_unreadable_table(spark, tmp_path, caplog):
    data_dir = write_series(tmp_path, {"Alba": [1]})
    # Deliberately corrupted for the test.
    Path(data_dir, "dim_city.parquet").write_text("no Parquet file")
    previewed_tables = {
        row.table_name for row in previews.table_preview(spark, data_dir).collect()
    }
    assert previewed_tables == {
        "fact_observation",
        "dim_date",
        "dim_country",
        "dim_conditions",
    }
    assert "cannot read dim_city" in caplog.text


def test_stratified_sample_is_representative_of_each_country(spark, sample_dir):
    sample_pdf = previews.stratified_preview(spark, sample_dir).toArrow().to_pandas()
    readings_pdf = run_sql(sample_dir, "FROM ${measured_readings}").to_pandas()
    assert sample_pdf.temperature_id.is_unique and len(
        sample_pdf.merge(readings_pdf)
    ) == len(sample_pdf)
    for country, temps in readings_pdf.groupby("country_name").temp:
        sampled_temps = sample_pdf.temp[sample_pdf.country_name == country]
        assert abs(sampled_temps.mean() - temps.mean()) <= 5 * temps.std() / math.sqrt(
            len(sampled_temps)
        )


def test_stratified_sample_is_independent_of_row_order(spark, odd_dir, tmp_path):
    reversed_rows = {
        name: rows[::-1] for name, rows in odd_tables.make_all_rows().items()
    }
    data_dirs = odd_dir, write_tables(tmp_path, **reversed_rows)
    first, second = (
        collect_sorted_rows(previews.stratified_preview(spark, data_dir))
        for data_dir in data_dirs
    )
    assert first == second
