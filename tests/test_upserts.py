"""Tests for upsert consistency and write amplification when jobs share a warehouse."""

from datetime import date, datetime, timedelta
from random import Random

import pytest

from skyledger.plans import admission, catch_up, merges, staging
from skyledger.schemas import API_RESPONSES, DIM_CITY, DIM_COUNTRY, FACTS, STAGING
from skyledger.sources.warehouse import (
    ConstraintViolation,
    LoadTransaction,
    Warehouse,
    read_table,
)
from skyledger.streaming import loads
from tests.support import (
    day,
    make_response,
    collect_sorted_rows,
    write_file,
    write_series,
    write_tables,
)

START = date(2024, 1, 1)
FETCHED = datetime(2030, 1, 1)


def make_staging_row(row_id, day_offset, temp, city="Alba"):
    return (
        row_id,
        city,
        "Varendor",
        START + timedelta(day_offset),
        temp,
        "Fair",
        "",
        FETCHED,
    )


def deliver(folder, table, file_stem, rows):
    write_file(folder / f"{table.name}.parquet" / f"{file_stem}.parquet", table, rows)


def read_fact_temps(spark, warehouse_dir):
    facts_df = read_table(spark, warehouse_dir, FACTS)
    return [temp for *_, temp in collect_sorted_rows(facts_df, *FACTS.key, "temp")]


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of each warehouse write."""
    original_write = LoadTransaction._write
    row_counts = []

    def spy_write(*args, **kwargs):
        folder, row_count = original_write(*args, **kwargs)
        row_counts.append(row_count)
        return folder, row_count

    monkeypatch.setattr(LoadTransaction, "_write", spy_write)
    return row_counts


def make_temp_response(response_id, temp):
    return make_response(
        response_id, [day("2024-01-01", temp)], run_date=START + timedelta(response_id)
    )


@pytest.mark.parametrize(
    "job, table, newer, older",
    [
        (
            loads.stream_fact_upsert,
            STAGING,
            make_staging_row(100, 0, 20.0),
            make_staging_row(50, 0, -1.0),
        ),
        (
            loads.stream_daily_load,
            API_RESPONSES,
            make_temp_response(100, 20),
            make_temp_response(50, -1),
        ),
        (
            catch_up.replay_daily_runs,
            API_RESPONSES,
            make_temp_response(100, 20),
            make_temp_response(50, -1),
        ),
    ],
)
def test_late_row_does_not_overwrite_newer_row_after_batch_merge(
    spark, tmp_path, warehouse_dir, job, table, newer, older
):
    deliver(tmp_path, table, "first", [newer])
    data_dir = write_series(tmp_path, {"Alba": [5, 5], "Brava": [5, 5]})
    batch_dir = write_series(tmp_path / "batch", {"Alba": [5, 5], "Brava": [5, 5]})
    merges.merge_fact(spark, batch_dir, warehouse_dir)
    job(spark, data_dir, warehouse_dir)

    write_tables(
        tmp_path / "batch", stage_observation=[make_staging_row(1, 0, 7.0, "Brava")]
    )
    merges.merge_fact(spark, batch_dir, warehouse_dir)
    deliver(tmp_path, table, "late", [older])
    job(spark, data_dir, warehouse_dir)
    assert read_fact_temps(spark, warehouse_dir) == [20, 7, 5, 5]


def test_adopted_change_log_is_applied_and_superseded_by_later_upserts(
    spark, tmp_path, warehouse_dir
):
    deliver(
        tmp_path,
        STAGING,
        "first",
        [make_staging_row(1, 0, 1.0), make_staging_row(2, 1, 2.0)],
    )
    loads.stream_fact_upsert(
        spark, write_series(tmp_path, {"Alba": [5] * 9}), warehouse_dir
    )
    warehouse_copy = Warehouse(spark, str(tmp_path / "copy"))
    warehouse_copy.adopt(Warehouse(spark, warehouse_dir).current())
    deliver(tmp_path, STAGING, "second", [make_staging_row(3, 1, 3.0)])
    loads.stream_fact_upsert(spark, str(tmp_path), warehouse_copy.root)
    assert read_fact_temps(spark, warehouse_copy.root) == [1, 3, *[5] * 7]


def make_random_staging_row(row_id, rng):
    return make_staging_row(
        row_id, rng.randrange(500), rng.random(), f"City {rng.randrange(100)}"
    )


def make_random_failure(response_id, rng):
    run_date = START + timedelta(rng.randrange(500))
    return make_response(
        response_id, "busy", f"City {rng.randrange(100)}", run_date, status=503
    )


def make_random_response(response_id, rng):
    days = [day(str(START + timedelta(rng.randrange(500))), response_id)]
    return make_response(response_id, days, f"City {rng.randrange(100)}")


def test_large_change_log_is_compacted_into_base_table(spark, tmp_path, warehouse_dir):
    for batch_id, expect_change_log in enumerate([True, False]):
        deliver(
            tmp_path,
            STAGING,
            batch_id,
            [make_staging_row(2 * batch_id + n, batch_id + n, 9.0) for n in (0, 1)],
        )
        loads.stream_fact_upsert(
            spark, write_series(tmp_path, {"Alba": [5] * 6}), warehouse_dir
        )
        assert (
            Warehouse(spark, warehouse_dir).current().holds(FACTS.change_log)
            == expect_change_log
        )
    assert read_fact_temps(spark, warehouse_dir) == [9, 9, 9, 5, 5, 5]


@pytest.mark.usefixtures("as_if_large")
def test_rolling_window_merge_writes_only_window_rows_and_assigns_contiguous_ids(
    spark, tmp_path, rows_written
):
    write_series(tmp_path, {f"City {n}": [5] * 60 + [None] for n in range(20)})
    rows = [
        make_staging_row(n, 56 + n // 20, 9.0, f"City {n % 20}") for n in range(100)
    ]
    data_dir = write_tables(tmp_path, stage_observation=rows)
    merged_df = merges.rolling_window_merge(
        spark, data_dir, run_date=START + timedelta(60)
    )
    assert rows_written == [100]
    new_ids = collect_sorted_rows(
        merged_df.filter("merge_action = 'inserted'"), "temperature_id"
    )
    assert new_ids == [(n,) for n in range(1219, 1239)]


def test_cities_differing_only_in_case_keep_separate_histories(
    spark, tmp_path, warehouse_dir
):
    write_series(tmp_path, {"Alba": [1], "ALBA": [2], "Brava": [3]})
    names = [
        "Alba",
        "Alba",
        "ALBA",
        "alba",
        "BRAVA ",
        "BRAVA ",
        "Cinza",
        "Cinza",
        "cinza",
    ]
    rows = [make_staging_row(n, 0, 10.0 + n, name) for n, name in enumerate(names)]
    data_dir = write_tables(tmp_path, stage_observation=rows)
    normalized_rows = collect_sorted_rows(
        staging.unify_city_spellings(spark, data_dir, warehouse_dir), "id", "city"
    )
    assert [name for _, name in normalized_rows] == [
        *names[:4],
        *["Brava"] * 2,
        *["Cinza"] * 3,
    ]
    merges.merge_fact(spark, warehouse_dir, warehouse_dir)
    assert read_fact_temps(spark, warehouse_dir) == [11, 12, 15]


def test_enforce_constraints_quarantines_invalid_rows_and_rejects_later_violations(
    spark, tmp_path, warehouse_dir
):
    write_series(tmp_path, {"Alba": [1], "Brava": [2], "Cinza": [3]})
    data_dir = write_tables(
        tmp_path, dim_city=[(0, "Alba", 7), (1, "Alba", 1), (2, "Alba", None)]
    )
    admission.enforce_constraints(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(
        read_table(spark, warehouse_dir, admission.get_quarantine_table(DIM_CITY))
    ) == [
        (0, "Alba", 7, "missing_country"),
        (2, "Alba", None, "duplicate"),
    ]
    rerun_df = admission.enforce_constraints(spark, warehouse_dir)
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {("admitted",)}

    warehouse = Warehouse(spark, warehouse_dir)
    manifest_before = warehouse.current().manifest
    for table, sql, expected_error in [
        (
            DIM_CITY,
            "SELECT explode(array('Twin', 'Twin')) city_name, 1 country_id",
            "repeated",
        ),
        (DIM_COUNTRY, "SELECT 'Elsewhere' country_name", "unknown country_id"),
    ]:
        with pytest.raises(ConstraintViolation, match=expected_error):
            warehouse.publish_table(table, spark.sql(sql))
    assert warehouse.current().manifest == manifest_before

    write_tables(tmp_path, stage_observation=[make_staging_row(1, 0, 8.0)])
    merges.merge_fact(spark, data_dir, warehouse_dir)
    assert read_fact_temps(spark, warehouse_dir) == [8]
