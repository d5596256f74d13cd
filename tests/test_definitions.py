"""Test each job against its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from skyledger.definitions import get_sql_definition
from skyledger.jobs import ALL_JOBS
from skyledger.plans.fetching import fetch_responses
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql_definition,
    changed_settings,
)

JOBS_WITH_SQL = [
    job
    for job in ALL_JOBS
    if get_sql_definition(job) or get_sql_definition(job, partial=True)
]
JOBS_WITHOUT_SQL = [job for job in ALL_JOBS if job not in JOBS_WITH_SQL]

# Some API call timestamps in the edge-case dataset fall in New York's spring DST gap.
SETTINGS_BY_DATASET = {
    "sample_dir": {},
    "odd_dir": LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}

# Physical operators that compare every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def checked(request, spark):
    """Map each selected job to a future of its validated result. Jobs run concurrently for speed."""
    data_dir = request.getfixturevalue(request.param)
    test_items = [
        item for item in request.session.items if "checked" in item.fixturenames
    ]
    selected_jobs = {item.callspec.params["job"] for item in test_items}

    def run_and_validate(job):
        result_df = job(spark, data_dir)
        assert_matches_sql_definition(job, result_df, data_dir)
        # Return an unexecuted copy so broadcasts from all jobs don't accumulate in memory.
        return result_df.select("*")

    with changed_settings(
        spark, SETTINGS_BY_DATASET[request.param]
    ), ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_and_validate, job)
            for job in JOBS_WITH_SQL
            if job in selected_jobs
        }


@parametrize_jobs(JOBS_WITH_SQL)
def test_job_matches_sql_definition_and_avoids_unscalable_operators(
    checked, capsys, job
):
    checked[job].result().explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@parametrize_jobs(JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, warehouse_dir, job
):
    extra_args = (
        (warehouse_dir, "file:///{city}", date(2025, 3, 1))
        if job is fetch_responses
        else ()
    )
    assert job(spark, empty_dir, *extra_args).collect() == []
