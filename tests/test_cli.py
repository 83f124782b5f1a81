"""End-to-end CLI tests, from an empty directory to the dashboard."""

import json
import re

import pytest

from forecourt.cli import main
from forecourt.jobs import JOBS
from forecourt.sources.storage import get_table_path
from tests.support import make_weather_payload, list_file_names, write_raw_files, values


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, **options):
        flags = [f"--{name}={value}" for name, value in options.items()]
        exit_code = main([*args, *flags])
        return exit_code, capsys.readouterr().out

    return run_cli


def test_generate_refresh_watch_and_query(spark, run, awkward_dir, tmp_path):
    response = {
        "location": "Alvermo",
        "http_status": 200,
        "payload": make_weather_payload([8, 9, 10]),
    }
    write_raw_files(tmp_path, {"responses.json": json.dumps(response)})
    warehouse = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    load_options = {
        "warehouse": warehouse,
        "inbox": inbox,
        "responses": tmp_path / "responses.json",
    }
    generate_options = {
        "inbox": inbox,
        "catalogue": get_table_path(awkward_dir, "vehicle_catalogue"),
        "locations": get_table_path(awkward_dir, "weather_locations"),
    }

    run("generate", **generate_options, rows=40, clock="2026-03-02T10:15:04")
    assert list_file_names(inbox) == ["listings_drop_20260302_101504.csv"]
    exit_code, stdout = run("refresh", **load_options)
    steps = [json.loads(line) for line in stdout.splitlines()]
    assert exit_code == 0 and [step.get("rows_submitted") for step in steps] == [
        40,
        3,
        None,
    ]

    run("generate", **generate_options, rows=2, clock="2026-03-02T10:20:04")
    assert (
        run("watch", "--drain", **load_options)[0]
        == run("compact", warehouse=warehouse)[0]
        == 0
    )
    total_sql = "SELECT sum(listings_cnt) AS total FROM fact_listings_weather_hourly"
    run("sql", total_sql, warehouse=warehouse, output=tmp_path / "total")
    assert values(spark.read.parquet(str(tmp_path / "total"))) == [(42,)]
    assert "Brintuna" in run("dashboard", "locations", warehouse=warehouse)[1]
    assert (
        "Brintuna"
        not in run("dashboard", "latest", warehouse=warehouse, pick="Alvermo")[1]
    )


def test_jobs_run_on_warehouse_with_default_reference_data(spark, run, tmp_path):
    warehouse = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    run("init", warehouse=warehouse)
    for minute in (15, 20):
        run("generate", inbox=inbox, rows=30, clock=f"2026-03-02T10:{minute}")
        assert run("load", warehouse=warehouse, inbox=inbox)[0] == 0
    files_before = list_file_names(warehouse)

    def run_job(job, *columns):
        run("run", job, data=warehouse, output=tmp_path / job)
        return values(spark.read.parquet(str(tmp_path / job)), *columns)

    assert run_job("listing_plausibility_audit") == run_job("unmatched_locations") == []
    assert sum(count for (count,) in run_job("refresh_models", "listings_cnt")) == 60
    assert list_file_names(warehouse) == files_before


def test_jobs_run_after_merging_only_listings(run, awkward_dir, tmp_path):
    run(
        "merge",
        warehouse=tmp_path,
        listings=get_table_path(awkward_dir, "listing_updates"),
    )
    exit_code, stdout = run("run", "dashboard_latest_rows", data=tmp_path)
    assert exit_code == 0 and "Alvermo" in stdout


def test_help_describes_each_job(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--help")
    stdout = capsys.readouterr().out
    assert all(re.search(rf"^  {name}\n +[A-Z].*\.$", stdout, re.M) for name in JOBS)


def test_failed_load_exits_with_status_one(run, tmp_path):
    write_raw_files(tmp_path / "inbox", {"a.csv": ""})
    exit_code, stdout = run(
        "load", warehouse=tmp_path / "warehouse", inbox=tmp_path / "inbox"
    )
    assert exit_code == 1 and json.loads(stdout)["faulty_inputs"] == 1


def test_missing_fact_table_is_reported(run, tmp_path):
    with pytest.raises(SystemExit, match="holds no fact yet"):
        run("dashboard", "feed", warehouse=tmp_path)
