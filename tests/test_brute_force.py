"""Run-history logic against a plain Python fold over random event sequences."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from fieldwatch.operators import runs

EVENTS = ("execution_arn string, state_machine_arn string, fetched_at timestamp, events array<struct<"
          "id:bigint,previous_event_id:bigint,type:string,timestamp:timestamp,state_entered:struct<name:string,"
          "input:string>,state_exited:struct<name:string,output:string>,task_failed:struct<error:string,"
          "cause:string>>>")
TYPES = ("ExecutionStarted", "TaskStateEntered", "ChoiceStateEntered", "TaskScheduled", "TaskSucceeded",
         "TaskFailed", "TaskTimedOut", "TaskStateExited", "ExecutionSucceeded", "ExecutionFailed")
NAMES = ("Extract", "Clean", "Load", None)


def random_runs(n_runs=300, seed=11):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    out = []
    for r in range(n_runs):
        events = []
        for i in range(1, rng.randrange(0, 60) + 1):
            kind = rng.choice(TYPES)
            name = rng.choice(NAMES)
            entered = (name, None) if kind.endswith("Entered") else None
            exited = (name, None) if kind == "TaskStateExited" else None
            failed = (rng.choice(["E1", "E2", None]), None) if kind in ("TaskFailed", "TaskTimedOut") else None
            ts = base + dt.timedelta(seconds=rng.randrange(0, 10_000))
            events.append((i, i - 1, kind, ts, entered, exited, failed))
        rng.shuffle(events)
        out.append((f"arn:x:states:r:0:execution:p{r % 3}:run{r}", f"arn:x:stateMachine:p{r % 3}", base, events))
    return out


def fold(events):
    """Current state, step results, bounds and step pairs of one run, by walking its events."""
    events = sorted(events, key=lambda e: e[0])
    state, states, steps = "", [], []
    start = end = None
    for e in events:
        if e[4] is not None:
            state = e[4][0] or ""
        states.append((e[0], state))
        if e[2] in ("TaskSucceeded", "TaskFailed"):
            steps.append((e[0], state, "Succeeded" if e[2] == "TaskSucceeded" else "Failed"))
        if e[2] == "ExecutionStarted":
            start = e[3]
        if e[2] in ("ExecutionSucceeded", "ExecutionFailed"):
            end = e[3]
    pairs = []
    for i, e in enumerate(events):
        if e[2] != "TaskStateEntered":
            continue
        name = e[4][0]
        seconds = None
        for later in events[i + 1:]:
            if later[2] == "TaskStateEntered" and name is not None and later[4][0] == name:
                break
            if later[2] == "TaskStateExited" and name is not None and later[5][0] == name:
                seconds = (later[3] - e[3]).total_seconds()
                break
        pairs.append((name, seconds))
    return states, steps, start, end, pairs


@pytest.fixture(scope="module")
def histories(spark):
    data = random_runs()
    return data, spark.createDataFrame(data, EVENTS)


def test_current_state_and_steps_match_fold(histories):
    data, df = histories
    expected_states, expected_steps, bounds = {}, {}, {}
    for arn, _, _, events in data:
        states, steps, start, end, _ = fold(events)
        expected_states[arn] = states
        expected_steps[arn] = steps
        bounds[arn] = (start, end)
    got_states = defaultdict(list)
    for r in runs.run_current_state(df).collect():
        got_states[r.execution_arn].append((r.id, r.current_state))
    assert {k: sorted(v) for k, v in got_states.items()} == {k: v for k, v in expected_states.items() if v}
    got_steps = defaultdict(list)
    for r in runs.step_outcomes(df).collect():
        got_steps[r.execution_arn].append((r.id, r.step, r.status))
    assert {k: sorted(v) for k, v in got_steps.items()} == {k: v for k, v in expected_steps.items() if v}
    got_bounds = {r.execution_arn: (r.start_ts, r.end_ts) for r in runs.run_time_bounds(df).collect()}
    assert got_bounds == bounds


def test_step_pairing_matches_fold(histories):
    data, df = histories
    stats = defaultdict(lambda: [0, 0, 0.0, None])
    for arn, _, _, events in data:
        pipeline = arn.split(":")[-2]
        for name, seconds in fold(events)[4]:
            s = stats[(pipeline, name)]
            s[0] += 1
            if seconds is not None:
                s[1] += 1
                s[2] += seconds
                s[3] = seconds if s[3] is None else max(s[3], seconds)
    got = {(r.pipeline, r.step): (r.entries, r.completed, r.avg_seconds, r.max_seconds)
           for r in runs.step_duration_stats(df).collect()}
    assert set(got) == set(stats)
    for key, (entries, completed, total, longest) in stats.items():
        g = got[key]
        assert g[0] == entries and g[1] == completed and g[3] == longest
        assert (g[2] is None and completed == 0) or abs(g[2] - total / completed) < 1e-9


def pandas_completion(det, res, exclude=("v0demography", "v0demography-repeat_individual")):
    import pandas as pd

    d = det[~det.form_id.isin(exclude) & det.form_id.notna()].groupby("form_id")["resolution_id"].nunique()
    r = res[~res.form_id.isin(exclude) & res.form_id.notna()].groupby("form_id")["resolution_id"].nunique()
    merged = pd.DataFrame({"anomalies": d}).join(pd.DataFrame({"resolved": r}), how="left")
    share = 100 * (merged.resolved / (merged.anomalies + merged.resolved))
    merged["completion"] = share.fillna(0).map("{:.1f}%".format)
    return merged, d.sum(), r.sum()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_anomaly_summaries_match_pandas(spark, data_dir, scale):
    import pandas as pd

    from fieldwatch.operators import anomalies

    folder = f"{data_dir}/{scale}"
    det_pd = pd.read_parquet(f"{folder}/anomaly_detections.parquet")
    res_pd = pd.read_parquet(f"{folder}/anomaly_resolutions.parquet")
    det = spark.read.parquet(f"{folder}/anomaly_detections.parquet")
    res = spark.read.parquet(f"{folder}/anomaly_resolutions.parquet")
    merged, total_a, total_r = pandas_completion(det_pd, res_pd)
    expected = {k: (int(v.anomalies), None if pd.isna(v.resolved) else int(v.resolved), v.completion)
                for k, v in merged.iterrows()}
    got = {r.form_id: (r.anomalies, r.resolved, r.completion)
           for r in anomalies.anomaly_completion(det, res).collect()}
    assert got == expected
    burn = anomalies.anomaly_burn_rate(det, res).first()
    assert (burn.anomalies, burn.resolved) == (total_a, total_r)
    assert burn.burn_rate == "{:.1f}%".format(100 * total_r / (total_a + total_r))
    for key in ("anomalies_id", "anomalies_reports_to_wid"):
        counts = det_pd[det_pd[key].notna()].groupby(key)["resolution_id"].nunique()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        got_top = [(r[key], r.anomalies) for r in anomalies.top_by_distinct(det, key).orderBy("rank").collect()]
        assert got_top == [(k, int(v)) for k, v in ranked]


def test_household_components_match_union_find(spark):
    from fieldwatch.operators import households

    rng = random.Random(21)
    links = set()
    for _ in range(600):
        links.add((f"H{rng.randrange(400):03d}", f"P{rng.randrange(500):03d}"))
    links |= {(f"C{i:03d}", f"Q{i}") for i in range(60)} | {(f"C{i + 1:03d}", f"Q{i}") for i in range(59)}
    links |= {(f"S{i:03d}", "P-HOT") for i in range(150)}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_person = defaultdict(list)
    for h, p in links:
        by_person[p].append(h)
        find(h)
    for members in by_person.values():
        for h in members[1:]:
            a, b = find(members[0]), find(h)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for h in parent:
        groups[find(h)].append(h)
    expected = {(h, min(g), len(g)) for g in groups.values() if len(g) > 1 for h in g}
    df = spark.createDataFrame(sorted(links), "hhid string, extid string")
    got = {tuple(r) for r in households.household_components(df).collect()}
    assert got == expected


def test_anomaly_digest_tables_equal_the_queries(spark, data_dir, scratch):
    import json

    from fieldwatch.plans import messages, monitoring

    folder = f"{data_dir}/sf0.01"
    text = json.loads(messages.anomaly_digest(spark, folder, outbox=f"{scratch}/box").first().payload)["text"]
    blocks = text.split("```")
    completion = [line.split() for line in blocks[1].strip().splitlines()[2:]]
    types = [line.split() for line in blocks[3].strip().splitlines()[2:]]
    workers = [line.split() for line in blocks[5].strip().splitlines()[2:]]
    rows = sorted(monitoring.anomaly_completion(spark, folder).collect(), key=lambda r: r.form_id)
    assert completion == [[r.form_id, str(r.anomalies), *([str(r.resolved)] if r.resolved is not None else []),
                           r.completion] for r in rows]
    assert types == [[r.anomalies_id, str(r.anomalies)]
                     for r in monitoring.top_anomaly_types(spark, folder).orderBy("rank").collect()]
    assert workers == [[r.anomalies_reports_to_wid, str(r.anomalies)]
                       for r in monitoring.top_anomaly_workers(spark, folder).orderBy("rank").collect()]
    burn = monitoring.anomaly_burn_rate(spark, folder).first()
    assert f"Total anomalies: {burn.anomalies}\nTotal resolved: {burn.resolved}\nAnomalies Burn Rate: {burn.burn_rate}" in text
