"""Streams over a growing feed: a restart after new files neither loses nor repeats output."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fieldwatch.operators.reports import failure_report
from fieldwatch.plans.sql import reference_sql
from fieldwatch.streaming import form_feed, status_feed

from .comparison import duckdb_rows, spark_rows


@pytest.fixture()
def feed(data_dir, scratch):
    """The odd status table split in two arrival batches, the second added later."""
    table = pq.read_table(f"{data_dir}/odd/status_changes.parquet").sort_by("received_at")
    half = table.num_rows // 2
    folder = f"{scratch}/feed"
    os.makedirs(folder)
    pq.write_table(table.slice(0, half), f"{folder}/part-0.parquet")

    def add_rest():
        pq.write_table(table.slice(half), f"{folder}/part-1.parquet")

    return folder, add_rest


def run_twice(feed, job, **paths):
    folder, add_rest = feed
    job(folder, **paths)
    add_rest()
    return job(folder, **paths)


def test_dedup_stream_restart_keeps_first_arrival(spark, data_dir, scratch, feed):
    out = run_twice(feed, lambda f, **p: status_feed.status_event_dedup_stream(spark, f, **p),
                    table=f"{scratch}/o", checkpoint=f"{scratch}/c")
    _, expected = duckdb_rows(f"{data_dir}/odd", reference_sql()["status_event_dedup_stream"])
    assert spark_rows(out) == expected


def test_latest_status_stream_restart(spark, data_dir, scratch, feed):
    out = run_twice(feed, lambda f, **p: status_feed.run_status_latest_stream(spark, f, **p),
                    table=f"{scratch}/t", checkpoint=f"{scratch}/c")
    _, expected = duckdb_rows(f"{data_dir}/odd", reference_sql()["run_status_latest_stream"])
    assert spark_rows(out) == expected


def test_hourly_stream_restart(spark, data_dir, scratch, feed):
    out = run_twice(feed, lambda f, **p: status_feed.run_status_hourly_stream(spark, f, **p),
                    table=f"{scratch}/t", checkpoint=f"{scratch}/c")
    _, expected = duckdb_rows(f"{data_dir}/odd", reference_sql()["run_status_hourly_stream"])
    assert spark_rows(out) == expected


def test_alert_stream_one_message_per_failed_run(spark, data_dir, scratch, feed):
    histories = spark.read.parquet(f"{data_dir}/odd/run_histories.parquet")
    out = run_twice(feed, lambda f, **p: status_feed.failure_alert_stream(spark, f, lambda: histories, **p),
                    outbox=f"{scratch}/box", checkpoint=f"{scratch}/c")
    got = {r.message_key: r.payload for r in out.collect()}
    assert len(got) == out.count()
    status = spark.read.parquet(f"{data_dir}/odd/status_changes.parquet")
    expected = {r.execution_arn: r.payload for r in failure_report(status, histories).collect()}
    assert got == expected
    for payload in got.values():
        blocks = json.loads(payload)["blocks"]
        assert blocks[0]["text"]["text"].endswith("Failure Report*\nRun: " +
                                                  blocks[-1]["elements"][0]["value"])
        assert [b["type"] for b in blocks].count("divider") == 2


def test_failure_report_matches_run_bounds(spark, data_dir):
    status = spark.read.parquet(f"{data_dir}/sf0.01/status_changes.parquet")
    histories = spark.read.parquet(f"{data_dir}/sf0.01/run_histories.parquet")
    reports = failure_report(status, histories).collect()
    failed = {r.detail.executionArn for r in status.collect()
              if r.source == "aws.states" and r.detail.status == "FAILED"
              and r.detail.stateMachineArn.rsplit(":", 1)[-1] in
              ("form-batch", "report-render", "server-backup", "anomaly-sheets-sync", "metadata-update")}
    assert {r.execution_arn for r in reports} == failed
    for r in reports:
        sections = [b["text"]["text"] for b in json.loads(r.payload)["blocks"] if b["type"] == "section"]
        assert sections[1] == f"*Start time:* {r.start_time}" and sections[2] == f"*End time:* {r.end_time}"
        assert len(sections) == 3 + len(r.steps)
    assert Counter(len(r.steps) > 0 for r in reports)[True] > 0


def test_earlier_arrival_in_a_later_batch_wins(spark, data_dir, scratch):
    table = pq.read_table(f"{data_dir}/odd/status_changes.parquet").sort_by([("received_at", "descending")])
    half, folder = table.num_rows // 2, f"{scratch}/late"
    os.makedirs(folder)
    for k, part in enumerate([table.slice(0, half), table.slice(half)]):
        pq.write_table(part, f"{folder}/part-{k}.parquet")
        out = status_feed.status_event_dedup_stream(spark, folder, table=f"{scratch}/t", checkpoint=f"{scratch}/c")
    _, expected = duckdb_rows(f"{data_dir}/odd", reference_sql()["status_event_dedup_stream"])
    assert spark_rows(out) == expected


def test_running_alert_stream_sees_histories_that_arrive_later(spark, data_dir, scratch):
    """The run fails, and its history is fetched, after the stream has started."""
    events = pq.read_table(f"{data_dir}/odd/status_changes.parquet")
    status = spark.read.parquet(f"{data_dir}/odd/status_changes.parquet")
    histories = pq.read_table(f"{data_dir}/odd/run_histories.parquet")
    run = next(r.execution_arn for r in failure_report(
        status, spark.read.parquet(f"{data_dir}/odd/run_histories.parquet")).collect() if r.steps)
    of_run = [d["executionArn"] == run for d in events["detail"].to_pylist()]
    for name in ("events", "histories"):
        os.makedirs(f"{scratch}/{name}")
    pq.write_table(events.filter([not x for x in of_run]), f"{scratch}/events/0.parquet")
    own = [a == run for a in histories["execution_arn"].to_pylist()]
    pq.write_table(histories.filter([not x for x in own]), f"{scratch}/histories/0.parquet")
    query = status_feed.start_failure_alerts(
        status_feed.read_feed(spark, f"{scratch}/events"), lambda: spark.read.parquet(f"{scratch}/histories"),
        f"{scratch}/box", f"{scratch}/c", trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        pq.write_table(histories.filter(own), f"{scratch}/histories/1.parquet")
        pq.write_table(events.filter(of_run), f"{scratch}/events/1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    payloads = [r.payload for r in spark.read.parquet(f"{scratch}/box").where(f"message_key = '{run}'").collect()]
    assert len(payloads) == 1
    assert len([b for b in json.loads(payloads[0])["blocks"] if b["type"] == "section"]) > 3


def test_form_refresh_does_not_depend_on_order(spark, data_dir, scratch):
    """Newest rows first, in two batches: the latest version of each key stays."""
    rows = pq.read_table(f"{data_dir}/odd/form_rows.parquet").sort_by([("submission_date", "descending")])
    half, folder = rows.num_rows // 2, f"{scratch}/forms"
    os.makedirs(folder)
    for k, part in enumerate([rows.slice(0, half), rows.slice(half)]):
        pq.write_table(part, f"{folder}/part-{k}.parquet")
        out = form_feed.clean_form_refresh_stream(spark, folder, table=f"{scratch}/t", checkpoint=f"{scratch}/c")
    best = {}
    for r in rows.to_pylist():
        rank = [(r[c] is not None, r[c]) for c in form_feed.VERSION_ORDER]
        if r["key"] not in best or rank > best[r["key"]][0]:
            best[r["key"]] = rank, r
    got = {r.key: r for r in out.collect()}
    assert got.keys() == best.keys() and out.count() == len(best)
    assert all(got[k].fields_json == r["fields_json"] and got[k].path == r["path"] for k, (_, r) in best.items())


@pytest.mark.parametrize("job", ["run_status_latest_stream", "run_status_hourly_stream", "failure_alert_stream",
                                 "failed_status_stream"])
def test_first_batch_without_relevant_events(spark, data_dir, scratch, job):
    """A stream that starts on events it ignores works once relevant ones arrive."""
    table = pq.read_table(f"{data_dir}/odd/status_changes.parquet")
    relevant = [s == "aws.states" for s in table["source"].to_pylist()]
    folder = f"{scratch}/quiet"
    os.makedirs(folder)
    pq.write_table(table.filter([not r for r in relevant]), f"{folder}/part-0.parquet")
    extra = [lambda: spark.read.parquet(f"{data_dir}/odd/run_histories.parquet")] if job == "failure_alert_stream" else []
    run = getattr(status_feed, job)
    place = {"outbox" if extra else "output" if job == "failed_status_stream" else "table": f"{scratch}/out", "checkpoint": f"{scratch}/c"}
    assert run(spark, folder, *extra, **place).count() == 0
    pq.write_table(table.filter(relevant), f"{folder}/part-1.parquet")
    assert run(spark, folder, *extra, **place).count() > 0
