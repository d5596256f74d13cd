"""End-to-end CLI tests, from loading a warehouse to querying it."""

from pathlib import Path

import pytest

from skyledger.cli import build_parser, main
from skyledger.jobs import ALL_JOBS
from tests.support import day, make_response, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_loads_and_queries_warehouse(tmp_path, warehouse_dir, capsys):
    days = [day("2025-03-01", 8), day("2025-03-02", 31)]
    data_dir = write_tables(tmp_path, api_responses=[make_response(1, days)])
    main(["daily_load", data_dir, "--warehouse-dir", warehouse_dir, "--show", "0"])
    assert capsys.readouterr().out == ""

    main(["selection_metrics", warehouse_dir, "--temp-ranges", "<10°C", "Unknown"])
    assert "8.00" in capsys.readouterr().out

    main(
        [
            "avg_temp_by_city",
            warehouse_dir,
            "--output",
            f"{tmp_path}/chart",
            "--format",
            "csv",
        ]
    )
    (chart_path,) = tmp_path.glob("chart/*.csv")
    assert chart_path.read_text() == "city_name,avg_temp,temp_rank\nAlba,19.5,1\n"


def test_streaming_job_accepts_files_per_batch_option(odd_dir, warehouse_dir, capsys):
    main(
        [
            "stream_city_latest",
            odd_dir,
            "--warehouse-dir",
            warehouse_dir,
            "--files-per-batch=1",
        ]
    )
    assert "Quorvenna" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job, option",
    [("merge_fact", "--warehouse-dir"), ("audit_missing_days", "--run-date")],
)
def test_exits_when_required_option_is_missing(job, option, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "tables"])
    assert f"required: {option}" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [job.__name__ for job in ALL_JOBS if f"`{job.__name__}`" not in readme] == []
