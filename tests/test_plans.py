"""Physical plans: filters reach the scan, per-run work does not shuffle, and no Python runs on rows."""

from __future__ import annotations

from fieldwatch.plans import monitoring


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_lookup_pushes_day_filter(spark, data_dir):
    text = plan(monitoring.icf_snapshot_lookup(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [In(run_date" in text
    assert "ReadSchema: struct<run_date:string,extid:string,most_recent_visit:string,starting_safety_status:string>" in text


def test_form_file_filter_reaches_scan(spark, data_dir):
    text = plan(monitoring.submission_summary(spark, f"{data_dir}/sf0.001"))
    assert "StringStartsWith(path,clean-form/)" in text
    assert "fields_json" not in text.split("ReadSchema")[1].split("\n")[0]


def test_per_run_jobs_do_not_shuffle(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (monitoring.run_event_rows, monitoring.run_current_state, monitoring.run_history_capped,
                monitoring.run_time_bounds, monitoring.step_outcomes, monitoring.consent_aging):
        assert "Exchange" not in plan(job(spark, folder)), job.__name__


def test_no_python_evaluation_on_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("anomaly_completion", "consent_aging", "submission_summary", "step_outcomes", "failure_report",
                 "form_field_profile", "household_size", "recovery_conflicts", "late_status_events"):
        text = plan(getattr(monitoring, name)(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_latest_snapshot_filter_reaches_scan(spark, data_dir):
    text = plan(monitoring.consent_aging_latest(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in text


def test_recent_worker_filter_reaches_scan(spark, data_dir):
    text = plan(monitoring.top_workers_p7d(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(todays_date,2024-01-19)" in text


def test_person_id_index_is_not_broadcast(spark, scratch):
    """The roster is small as a file, its index of shortened ids is not."""
    ids = spark.createDataFrame([(f"ABC-{n:07}-01",) for n in range(50)], "extid string")
    for name in ("member_rows", "participants"):
        ids.write.parquet(f"{scratch}/{name}.parquet")
    assert "BroadcastExchange" not in plan(monitoring.extid_typo_matches(spark, scratch))
