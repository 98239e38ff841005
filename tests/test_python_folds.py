"""Consent aging, status transitions and submission counts against plain Python over random rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from fieldwatch.operators import consent, submissions

SNAPSHOT = ("run_date string, extid string, safety_icf_status string, efficacy_icf_status string, "
            "efficacy_status string, safety_date string, efficacy_date string, safety_verification_date string, "
            "efficacy_verification_date string, most_recent_visit string, starting_safety_status string")
STATUSES = (None, "Verified", "Rectification", "Lost-Not Found", "rectification")
# date texts, some malformed on purpose
DATES = (None, "NA", "", "2023-12-01", "2023-11-15", "2024-01-02", "2023-2-3", "2023-02-30", "2023-12-01 10:00:00",
         "2023-10-20", "2023-12-31")


def iso(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def random_snapshots(n=1500, seed=4):
    rng = random.Random(seed)
    days = ["2024-01-02", "2024-01-03", "2024-01-05", "2024-01-06"]
    return [(rng.choice(days), f"E{rng.randrange(120)}", rng.choice(STATUSES), rng.choice(STATUSES),
             rng.choice((None, "in")), rng.choice(DATES), rng.choice(DATES), rng.choice(DATES), rng.choice(DATES),
             "V1", "in") for _ in range(n)]


def python_aging(rows):
    out = Counter()
    for r in rows:
        run, extid, s, e, es, sd, ed, svd, evd = r[:9]
        hits = []
        if s == "Rectification":
            hits.append(("Safety ICF Unresolved", "Safety ICF", svd))
        if e == "Rectification" and es is not None:
            hits.append(("Efficacy ICF Unresolved", "Efficacy ICF", evd))
        if s is None and sd is not None:
            hits.append(("Safety ICF Unverified", "Safety ICF", sd))
        if e is None and es is not None and ed is not None:
            hits.append(("Efficacy ICF Unverified", "Efficacy ICF", ed))
        if s == "Lost-Not Found":
            hits.append(("Safety ICF Missing", "Safety ICF", sd))
        if e == "Lost-Not Found" and es is not None:
            hits.append(("Efficacy ICF Missing (Lost-Not Found)", "Efficacy ICF", ed))
        for metric, source, anchor in hits:
            a = iso(anchor)
            age = (iso(run) - a).days if a else None
            label = None
            for m, above, text in consent.AGING_BUCKETS:
                if metric == m and age is not None and age > above:
                    label = text
                    break
            out[(iso(run), metric, label, source, extid, age)] += 1
    return out


def test_consent_aging_matches_python(spark):
    rows = random_snapshots()
    got = Counter(tuple(r) for r in consent.consent_aging(spark.createDataFrame(rows, SNAPSHOT)).collect())
    assert got == python_aging(rows)


def test_status_transitions_match_python(spark):
    rows = random_snapshots(800, seed=9)
    per_day = {}
    for r in rows:
        key = (r[1], iso(r[0]))
        slot = per_day.setdefault(key, ({"safety": set(), "efficacy": set()}))
        slot["safety"].add(r[2])
        slot["efficacy"].add(r[3])
    expected = Counter()
    for extid in {k[0] for k in per_day}:
        days = sorted(d for e, d in per_day if e == extid)
        for prev, cur in zip(days, days[1:]):
            for field in ("safety", "efficacy"):
                for old in per_day[(extid, prev)][field]:
                    for new in per_day[(extid, cur)][field]:
                        if old != new:
                            expected[(extid, cur, prev, field, old, new)] += 1
    df = spark.createDataFrame(rows, SNAPSHOT)
    got = Counter(tuple(r) for r in consent.icf_status_transitions(df).collect())
    assert got == expected


VISITS = (None, "NA", "", "2024-01-18", "2024-01-19", "2024-01-25", "2024-01-26", "2024-01-25 23:59:59",
          "2024-01-19 00:00:00", "2024-1-19", "2024-01-32", "2024-01-19T08:00:00", "2024-01-19 8:00", "19/01/2024")


def visit(text):
    if text is None:
        return None
    if len(text) == 19:
        try:
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        text = text[:10]
    return iso(text)


def test_submission_counts_match_python(spark):
    rng = random.Random(8)
    paths = ["clean-form/a/a.csv", "clean-form/b/b.csv", "clean-form/b/b-repeat_x.csv", "clean-form/c/c.json"]
    rows = [(rng.choice(paths), f"k{i}", rng.choice(VISITS), dt.datetime(2024, 1, 26), "w", None, "{}")
            for i in range(2000)]
    files = [(p, 1) for p in paths + ["clean-form/d/d.csv"]]
    as_of = dt.datetime(2024, 1, 25, 21, 0, tzinfo=dt.timezone.utc)
    cutoff = as_of - dt.timedelta(days=7)
    expected = {}
    for p in ("clean-form/a/a.csv", "clean-form/b/b.csv", "clean-form/d/d.csv"):
        mine = [visit(r[2]) for r in rows if r[0] == p]
        expected[p] = (len(mine), sum(1 for v in mine if v == as_of.date()),
                       sum(1 for v in mine if v and dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc) >= cutoff))
    cols = ("path string, key string, todays_date string, submission_date timestamp, wid string, hhid string, "
            "fields_json string")
    got = {r.path: (r.submissions_total, r.submissions_today, r.submissions_p7d)
           for r in submissions.form_file_row_counts(spark.createDataFrame(rows, cols),
                                                     spark.createDataFrame(files, "path string, size_bytes bigint"),
                                                     as_of).collect()}
    assert got == expected


def test_failure_report_payload_matches_python(spark, data_dir):
    import json

    from fieldwatch.operators.reports import BUTTON_TEXT, RUN_LINK, failure_report

    folder = f"{data_dir}/odd"
    status = spark.read.parquet(f"{folder}/status_changes.parquet")
    histories = {r.execution_arn: r.events for r in spark.read.parquet(f"{folder}/run_histories.parquet").collect()}
    watched = (":form-batch", ":report-render", ":server-backup", ":anomaly-sheets-sync", ":metadata-update")
    regions = {}
    for r in status.collect():
        d = r.detail
        if (r.source == "aws.states" and r.detail_type == "Step Functions Execution Status Change"
                and d.status == "FAILED" and d.stateMachineArn.endswith(watched)):
            regions[d.executionArn] = max(regions.get(d.executionArn, r.region), r.region)

    def text(ts):
        return "" if ts is None else ts.strftime("%d-%m-%Y %H:%M:%S")

    def section(t):
        return {"type": "section", "text": {"type": "mrkdwn", "text": t}}

    expected = {}
    for arn, region in regions.items():
        events = sorted(histories.get(arn) or [], key=lambda e: e.id)
        start = end = None
        state, steps = "", []
        for e in events:
            if e.state_entered is not None:
                state = e.state_entered.name or ""
            if e.type == "ExecutionStarted":
                start = e.timestamp
            if e.type in ("ExecutionSucceeded", "ExecutionFailed"):
                end = e.timestamp
            if e.type in ("TaskSucceeded", "TaskFailed"):
                steps.append((state, "Succeeded" if e.type == "TaskSucceeded" else "Failed"))
        pipeline = arn.split(":")[-2]
        url = RUN_LINK.replace("{region}", region).replace("{arn}", arn)
        blocks = [section(f"*{pipeline} Failure Report*\nRun: {arn}"),
                  section(f"*Start time:* {text(start)}"), section(f"*End time:* {text(end)}"), {"type": "divider"}]
        for step, status_text in steps:
            mark = " :white_check_mark:" if status_text == "Succeeded" else " :x:"
            blocks.append(section(f"*Step:* {step} - *Status:* {status_text}{mark}"))
        blocks += [{"type": "divider"}, {"type": "actions", "elements": [{
            "type": "button", "text": {"type": "plain_text", "text": BUTTON_TEXT, "emoji": True},
            "value": arn, "url": url}]}]
        expected[arn] = {"blocks": blocks}
    got = {r.execution_arn: json.loads(r.payload) for r in failure_report(
        status, spark.read.parquet(f"{folder}/run_histories.parquet")).collect()}
    assert got == expected


def test_status_feed_queries_match_python(spark, data_dir):
    from fieldwatch.operators import status as st

    folder = f"{data_dir}/odd"
    df = spark.read.parquet(f"{folder}/status_changes.parquet")
    events = df.collect()
    counted = [e for e in events if e.source == "aws.states"
               and e.detail_type == "Step Functions Execution Status Change"]

    def ms(x):
        return None if x is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=x)

    finished = {}
    for e in counted:
        d = e.detail
        if d.status in ("SUCCEEDED", "FAILED", "TIMED_OUT", "ABORTED"):
            key = (e.time, d.status, d.stateMachineArn or "", d.startDate or -1, d.stopDate or -1)
            if d.executionArn not in finished or key > finished[d.executionArn][0]:
                finished[d.executionArn] = (key, e)
    expected = Counter()
    for arn, (_, e) in finished.items():
        d = e.detail
        duration = None if d.startDate is None or d.stopDate is None else (d.stopDate - d.startDate) / 1000
        expected[(arn, d.stateMachineArn.rsplit(":", 1)[-1], d.status, ms(d.startDate), ms(d.stopDate), duration)] += 1
    assert Counter(tuple(r) for r in st.run_durations(df).collect()) == expected

    first = {}
    for e in counted:
        key = (e.received_at, e.time, e.detail.stateMachineArn or "")
        if e.id not in first or key < first[e.id][0]:
            first[e.id] = (key, e)
    per_pipeline = {}
    for _, e in first.values():
        lag = (e.received_at - e.time).total_seconds()
        p = per_pipeline.setdefault(e.detail.stateMachineArn.rsplit(":", 1)[-1], [0, 0, None])
        p[0] += 1
        p[1] += lag > 3600
        p[2] = lag if p[2] is None else max(p[2], lag)
    got = {r.pipeline: [r.events, r.late, r.max_lag_seconds] for r in st.late_status_events(df).collect()}
    assert got.keys() == per_pipeline.keys()
    for k, v in per_pipeline.items():
        assert got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-6
