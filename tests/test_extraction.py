"""Tests for fetching, parsing and ingesting API responses. Malformed bodies are synthetic."""

import json
from datetime import date
from io import BytesIO
from urllib.error import HTTPError

import pytest

from skyledger.plans import catch_up
from skyledger.plans.catch_up import DAMAGED_LINES, ingest_landing_folder
from skyledger.plans.extraction import (
    INGESTED_OBSERVATIONS,
    QUARANTINED_RESPONSES,
    extract_failures,
    extract_observations,
)
from skyledger.plans.fetching import fetch_responses
from skyledger.schemas import API_RESPONSES
from skyledger.sources.service import NO_RESPONSE_STATUS
from skyledger.sources.warehouse import read_table
from tests.support import (
    assert_matches_sql_definition,
    changed_settings,
    day,
    failing_call,
    make_response,
    collect_sorted_rows,
    write_tables,
)

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


def test_fetches_each_tracked_city_once_and_records_failures(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path, tracked_cities=[("São Luz?",), ("São Luz?",), ("Misspelt",)]
    )
    # Stub the API with a local file.
    body = json.dumps({"days": [day("2025-03-02", 7)]})
    (tmp_path / "São Luz?_2025-02-26_2025-03-02").write_text(body)
    url_template = tmp_path.as_uri() + "/{city}_{start_date}_{end_date}"
    responses_df = fetch_responses(
        spark, data_dir, warehouse_dir, url_template, SECOND, connections=2
    )
    assert collect_sorted_rows(
        responses_df, "city", "run_date", "status_code", "body"
    ) == [
        ("Misspelt", SECOND, NO_RESPONSE_STATUS, "URLError"),
        ("São Luz?", SECOND, 200, body),
    ]
    assert collect_sorted_rows(
        extract_observations(spark, warehouse_dir), "date", "temp"
    ) == [(SECOND, 7.0)]


def test_records_http_error_status_and_body(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, BytesIO(b"slow down"))

    monkeypatch.setattr("skyledger.sources.service.urlopen", raise_http_error)
    data_dir = write_tables(tmp_path, tracked_cities=[("Alba",)])
    responses_df = fetch_responses(
        spark, data_dir, warehouse_dir, "https://weather.example/{city}", FIRST
    )
    assert collect_sorted_rows(responses_df, "status_code", "body") == [
        (429, "slow down")
    ]


def test_values_with_wrong_json_type_become_null(spark, tmp_path):
    days = [
        day("2025-03-01", *values) for values in ((1.5, "Fair"), ("1.5", 7), (True, []))
    ]
    data_dir = write_tables(tmp_path, api_responses=[make_response(1, days)])
    assert collect_sorted_rows(
        extract_observations(spark, data_dir), "day_index", "temp", "conditions"
    ) == [
        (0, 1.5, "Fair"),
        (1, None, None),
        (2, None, None),
    ]


def test_description_falls_back_to_conditions_only_when_absent(spark, tmp_path):
    days = [
        day("2025-03-01"),
        *(day("2025-03-01", description=text) for text in (None, "", "Sun")),
    ]
    data_dir = write_tables(tmp_path, api_responses=[make_response(1, days)])
    descriptions = collect_sorted_rows(
        extract_observations(spark, data_dir), "day_index", "description"
    )
    assert descriptions == [(0, "Fair"), (1, None), (2, ""), (3, "Sun")]


def test_duplicate_json_key_keeps_last_value(spark, tmp_path):
    body = '{"days": [{"datetime": "2025-03-01", "temp": 1, "temp": 2}]}'
    data_dir = write_tables(tmp_path, api_responses=[make_response(1, body)])
    assert collect_sorted_rows(extract_observations(spark, data_dir), "temp") == [
        (2.0,)
    ]


@pytest.mark.parametrize("lenient", ["true", "false"])
def test_duplicate_keys_and_injected_sentinel_parse_consistently_across_settings(
    spark, tmp_path, lenient
):
    day_json = '{"datetime": "2025-03-01", "description": "\\"a\\":", "hours": [{"h": 1, "h" : 2}]}'
    bodies = [
        f'{{"days": 0, "d\\u0061ys": [{day_json}, 7, {{"datetime": "2025-03-02"}}]}}',
        f'{{"days": [{day_json}]}} junk',
        '{"days": [{"datetime": "2025-03-01"}]}, "end of document"] junk',
        '{"days": [], "days": null}',
        '{"a": 1, "a": 2}',
        f"[{day_json}]",
    ]
    data_dir = write_tables(
        tmp_path, api_responses=[make_response(*item) for item in enumerate(bodies)]
    )
    with changed_settings(spark, {"spark.sql.variant.allowDuplicateKeys": lenient}):
        observations = collect_sorted_rows(
            extract_observations(spark, data_dir), "day_index", "description"
        )
        failures = collect_sorted_rows(
            extract_failures(spark, data_dir), "response_id", "reason"
        )
    assert observations == [(0, '"a":'), (2, None)]
    expected_reasons = {
        0: "bad_date",
        1: "bad_body",
        2: "bad_body",
        3: "bad_days",
        5: "bad_body",
    }
    assert failures == list(expected_reasons.items())


def test_failures_are_quarantined_once_with_first_matching_reason(
    spark, tmp_path, warehouse_dir
):
    responses = [
        make_response(1, "<html>", status=500),
        make_response(2, '{"days": []} junk'),
        make_response(3, '{"days": null}'),
        make_response(4, [day("2025-03-01"), day("2025-02-30")]),
        make_response(5, "{}"),
    ]
    extract_failures(
        spark, write_tables(tmp_path, api_responses=responses * 2), warehouse_dir
    )
    quarantined_df = read_table(spark, warehouse_dir, QUARANTINED_RESPONSES)
    assert collect_sorted_rows(
        quarantined_df, "response_id", "day_index", "reason", "body"
    ) == [
        (1, -1, "http_error", "<html>"),
        (2, -1, "bad_body", '{"days": []} junk'),
        (3, -1, "bad_days", '{"days": null}'),
        (4, 1, "bad_date", None),
    ]


@pytest.fixture
def landing(tmp_path):
    ok_response = make_response(
        1, [day("2025-02-27"), day("2025-03-01", None)], run_date=FIRST
    )
    error_response = make_response(2, [day("2025-03-02")], run_date=SECOND, status=503)
    for run_date, responses in (
        (FIRST, [ok_response, ok_response]),
        (SECOND, [error_response]),
    ):
        partition_dir = tmp_path / "landing" / f"run_date={run_date}"
        partition_dir.mkdir(parents=True)
        lines = (
            json.dumps(dict(zip(API_RESPONSES.columns, row)), default=str)
            for row in responses
        )
        (partition_dir / "responses.json").write_text("\n".join(lines))
    return tmp_path / "landing"


EXPECTED_LEDGER = [
    (FIRST, 2, 1, 2, 1, date(2025, 2, 27), FIRST),
    (SECOND, 1, 1, 0, 0, None, None),
]


def test_ingest_skips_completed_runs(spark, landing, warehouse_dir):
    assert (
        collect_sorted_rows(ingest_landing_folder(spark, str(landing), warehouse_dir))
        == EXPECTED_LEDGER
    )
    (landing / f"run_date={FIRST}" / "unreadable.json.gz").write_text("no archive")
    assert (
        collect_sorted_rows(ingest_landing_folder(spark, str(landing), warehouse_dir))
        == EXPECTED_LEDGER
    )


def test_interrupted_ingest_resumes_after_last_committed_run(
    spark, landing, warehouse_dir
):
    with failing_call(catch_up, "ingest_responses", number=2):
        ingest_landing_folder(spark, str(landing), warehouse_dir, runs_per_commit=1)
    assert (
        collect_sorted_rows(read_table(spark, warehouse_dir, catch_up.INGESTED_RUNS))
        == EXPECTED_LEDGER[:1]
    )
    assert (
        collect_sorted_rows(ingest_landing_folder(spark, str(landing), warehouse_dir))
        == EXPECTED_LEDGER
    )
    assert read_table(spark, warehouse_dir, INGESTED_OBSERVATIONS).count() == 2


def test_malformed_lines_are_quarantined(spark, landing, warehouse_dir):
    (landing / f"run_date={SECOND}/cut.json").write_text(
        '{"response_id": 9, "ci\n{"city": "A"}'
    )
    ledger_df = ingest_landing_folder(spark, str(landing), warehouse_dir)
    assert collect_sorted_rows(ledger_df, "line_count", "response_count") == [
        (2, 1),
        (3, 1),
    ]
    assert read_table(spark, warehouse_dir, DAMAGED_LINES).count() == 2


def test_ingested_observations_match_extraction_sql_definition(
    spark, odd_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    responses_df = read_table(spark, odd_dir, API_RESPONSES)
    responses_df.write.partitionBy("run_date").json(landing_dir)
    ledger_df = ingest_landing_folder(spark, landing_dir, warehouse_dir)
    lines_per_run = collect_sorted_rows(responses_df.groupBy("run_date").count())
    assert collect_sorted_rows(ledger_df, "run_date", "line_count") == lines_per_run
    ingested_df = read_table(spark, warehouse_dir, INGESTED_OBSERVATIONS).drop(
        "fetched_at", "run_date"
    )
    assert_matches_sql_definition(extract_observations, ingested_df, odd_dir)
