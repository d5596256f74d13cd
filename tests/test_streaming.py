"""Tests that streams match batch results regardless of arrival order, batching or crashes."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from random import Random

import pytest

from skyledger.plans.extraction import INGEST_FAILURES, extract_failures
from skyledger.schemas import API_RESPONSES, FACTS, STAGING
from skyledger.sources.warehouse import read_table
from skyledger.streaming import loads, service, weather
from skyledger.streaming.runner import TriggerOptions
from tests import odd_tables
from tests.support import (
    assert_matches_sql_definition,
    collect_sorted_rows,
    write_file,
    write_tables,
)

TABLE_JOBS = [
    (loads.stream_stage_ingest, API_RESPONSES),
    (loads.stream_daily_load, API_RESPONSES),
    (service.stream_fetch_windows, API_RESPONSES),
    (service.stream_outage_sessions, API_RESPONSES),
    (loads.stream_fact_upsert, STAGING),
    (weather.stream_avg_by_date, STAGING),
    (weather.stream_city_latest, STAGING),
]

ONE_FILE_PER_BATCH = TriggerOptions(files_per_batch=1)


class FileStreamSource:
    """Write the edge-case tables, delivering one as a stream of three files of shuffled rows."""

    def __init__(self, folder, table):
        rows_by_table = odd_tables.make_all_rows()
        self._table = table
        self._rows = rows_by_table.pop(table.name)
        Random(4).shuffle(self._rows)
        self._folder = folder / f"{table.name}.parquet"
        self._folder.mkdir()
        self.data_dir = write_tables(folder, **rows_by_table)

    def deliver(self, *parts):
        """Publish each part file atomically. Part 2's modification time is backdated to 1970."""
        for part in parts:
            temp_file = self._folder / f".{part}"
            write_file(temp_file, self._table, self._rows[part::3])
            if part == 2:
                os.utime(temp_file, (86400, 86400))
            temp_file.rename(self._folder / f"{part}.parquet")


def test_batch_replay_does_not_duplicate_alerts(spark, tmp_path):
    job = weather.stream_record_alerts
    source = FileStreamSource(tmp_path, STAGING)
    warehouse_path = tmp_path / "warehouse"
    checkpoint_path = warehouse_path / "_streams" / "record_alerts"
    assert job(spark, source.data_dir, str(warehouse_path)).count() == 0
    source.deliver(0)
    job(spark, source.data_dir, str(warehouse_path))
    # Simulate a crash between writing the alerts and committing the batch to the checkpoint.
    shutil.rmtree(checkpoint_path / "commits")
    source.deliver(1, 2)
    assert_matches_sql_definition(
        job,
        job(spark, source.data_dir, str(warehouse_path), ONE_FILE_PER_BATCH),
        source.data_dir,
    )


@pytest.mark.parametrize(
    "job, table",
    [(loads.stream_daily_load, API_RESPONSES), (loads.stream_fact_upsert, STAGING)],
)
def test_fact_ids_are_stable_across_batches(spark, tmp_path, warehouse_dir, job, table):
    source = FileStreamSource(tmp_path, table)
    ids = []
    for parts in ([0], [1, 2]):
        source.deliver(*parts)
        job(spark, source.data_dir, warehouse_dir)
        ids.append(
            collect_sorted_rows(
                read_table(spark, warehouse_dir, FACTS), "temperature_id", *FACTS.key
            )
        )
    assert set(ids[0]) < set(ids[1])
    assert len({temperature_id for temperature_id, *_ in ids[1]}) == len(ids[1])


def test_ingest_quarantines_each_failure_once(spark, tmp_path, warehouse_dir):
    source = FileStreamSource(tmp_path, API_RESPONSES)
    source.deliver(0, 1, 2)
    # Failures recorded by another job in the same warehouse must not count as already ingested.
    extract_failures(spark, source.data_dir, warehouse_dir)
    loads.stream_stage_ingest(spark, source.data_dir, warehouse_dir, ONE_FILE_PER_BATCH)
    quarantined_df = read_table(spark, warehouse_dir, INGEST_FAILURES)
    assert_matches_sql_definition(extract_failures, quarantined_df, source.data_dir)


def test_polling_stream_processes_files_until_stopped(spark, tmp_path, warehouse_dir):
    job = weather.stream_city_latest
    source = FileStreamSource(tmp_path, STAGING)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, spark, source.data_dir, warehouse_dir, TriggerOptions(poll_seconds=1)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for parts in ([0], [1, 2]):
                source.deliver(*parts)
                # The first call may return based on a directory listing that predates the new files.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql_definition(job, future.result(), source.data_dir)


def test_late_failure_merges_two_outage_sessions(spark, tmp_path, warehouse_dir):
    def ingest_and_get_session_sizes(filename, *hours):
        start = datetime(2025, 3, 1)
        failed_calls = [
            (h, "Alba", start.date(), start + timedelta(hours=h), 503) for h in hours
        ]
        write_file(
            tmp_path / "api_responses.parquet" / filename, API_RESPONSES, failed_calls
        )
        outages_df = service.stream_outage_sessions(spark, str(tmp_path), warehouse_dir)
        return [count for *_, count in collect_sorted_rows(outages_df)]

    assert ingest_and_get_session_sizes("first.parquet", 0, 36, 73) == [2, 1]
    assert ingest_and_get_session_sizes("late.parquet", 37) == [4]
