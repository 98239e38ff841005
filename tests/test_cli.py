"""The command line lists the jobs and runs one with parameters."""

from __future__ import annotations

import datetime as dt

from fieldwatch import cli
from fieldwatch.plans import monitoring


def test_jobs_cover_every_plan_function():
    names = cli.jobs()
    assert "consent_aging" in names and "failure_alert_stream" in names and "manifest_export" in names
    assert "export_parquet" not in names


def test_parameters_take_the_default_type():
    params = cli.parse_params(monitoring.icf_snapshot_lookup, ["run_dates=2024-01-05, 2024-01-07"])
    assert params == {"run_dates": ("2024-01-05", "2024-01-07")}
    assert cli.parse_params(monitoring.run_history_capped, ["cap=20"]) == {"cap": 20}
    assert cli.parse_params(monitoring.late_status_events, ["lag=60"]) == {"lag": dt.timedelta(seconds=60)}


def test_run_writes_the_result(spark, data_dir, scratch, capsys):
    out = f"{scratch}/lookup"
    assert cli.main(["run", "icf_snapshot_lookup", "--tables", f"{data_dir}/sf0.001", "--output", out,
                     "--param", "run_dates=2024-01-05"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and {r.run_date for r in written.collect()} == {"2024-01-05"}
    assert "rows written" in capsys.readouterr().out


def test_explain_prints_the_plan(spark, data_dir, capsys):
    assert cli.main(["explain", "icf_snapshot_lookup", "--tables", f"{data_dir}/sf0.001"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters" in out
