"""Three-way merges, counts in periods, failure bursts and refreshed site records, against plain Python.

All submissions, failures and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from fieldwatch.operators.anomaly_periods import counts_in_periods, daily_summaries
from fieldwatch.operators.three_way_merge import three_way_merge
from fieldwatch.plans import store
from fieldwatch.sources.tables import load
from fieldwatch.streaming.failure_bursts import failure_bursts_stream

UTC = dt.timezone.utc
FORM = "path string, key string, todays_date string, submission_date timestamp, wid string, hhid string, fields_json string"
BACKUP = dt.datetime(2024, 1, 25, 21, tzinfo=UTC)
ORDER = ("submission_date", "todays_date", "fields_json", "path", "wid", "hhid")


# ---- three-way merge ---------------------------------------------------------

def answers_of(text):
    try:
        found = json.loads(text or "", parse_int=str, parse_float=str)
    except json.JSONDecodeError:
        return {}
    return {f"answers.{k}": v for k, v in found.items() if v is not None}


def best(rows):
    return max(rows, key=lambda r: [(r[c] is not None, r[c] or "") if c != "submission_date" else r[c] for c in ORDER], default=None)


def merged_in_python(old, new):
    """Per key the merged fields and the conflicts."""
    def fields(row):
        return {} if row is None else {c: row[c] for c in ("path", "todays_date", "wid", "hhid") if row[c] is not None} | answers_of(row["fields_json"])

    sides = {}
    for number, rows in enumerate(([r for r in old if r["submission_date"] <= BACKUP], old, new)):
        for row in rows:
            sides.setdefault(row["key"], ([], [], []))[number].append(row)
    out = {}
    for key, (b, o, n) in sides.items():
        base, mine, theirs = fields(best(b)), fields(best(o or n)), fields(best(n or o))
        merged, conflicts = {}, []
        for name in {*base, *mine, *theirs}:
            was, left, right = base.get(name), mine.get(name), theirs.get(name)
            merged[name] = right if left == was else left if right == was else right
            if left != was and right != was and left != right:
                conflicts.append((name, left, right))
        out[key] = {k: v for k, v in merged.items() if v is not None}, sorted(conflicts)
    return out


def merged_by_spark(df):
    return {r.key: ({c: r[c] for c in ("path", "todays_date", "wid", "hhid") if r[c] is not None}
                    | {f"answers.{a.name}": a.value for a in r.answers}, [tuple(c) for c in r.conflicts]) for r in df.collect()}


def python_rows(df):
    return [r.asDict() | {"submission_date": r.submission_date.astimezone(UTC)} for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_of_the_tables_equals_python(spark, data_dir, scale):
    old, new = (load(spark, f"{data_dir}/{scale}", t) for t in ("form_rows", "restored_rows"))
    got = three_way_merge(old, new)
    assert merged_by_spark(got) == merged_in_python(python_rows(old), python_rows(new))
    assert all([a.name for a in r.answers] == sorted(a.name for a in r.answers) for r in got.collect())


def test_edits_on_both_sides_survive(spark):
    before, after = "2024-01-20 08:00:00", "2024-01-26 08:00:00"
    old = [("f", "both", "2024-01-20", before, "w1", "h1", '{"a": 1, "b": "x", "c": true, "d": "y"}'),
           ("f", "both", "2024-01-20", after, "w2", "h1", '{"a": 2, "b": "x", "c": false, "e": "new"}'),
           ("f", "old only", None, after, None, None, '{"a": null, "n": -3.98034712345678, "o": {"p": [1, "q"]}}'),
           ("f", "no base", None, after, "w", None, '{"a": 1, "same": 5}'),
           ("f", "broken", None, before, "w", None, "{'a': 1}"), ("f", "twice", None, before, "w", None, '{"a": 1, "a": 2}')]
    new = [("f", "both", "2024-01-21", "2024-01-25 22:00:00", "w3", "h1", '{"a": 1, "b": "z", "c": null, "d": "y"}', "ok"),
           ("f", "no base", None, before, "w", None, '{"a": 2, "same": 5}', None), ("f", "new only", None, before, "w", None, None, "open")]

    def stamp(rows):
        return [(*r[:3], dt.datetime.fromisoformat(r[3]).replace(tzinfo=UTC), *r[4:]) for r in rows]

    found = three_way_merge(spark.createDataFrame(stamp(old), FORM), spark.createDataFrame(stamp(new), FORM + ", review_state string"))
    rows = {r.key: r for r in found.collect()}
    both = rows["both"]
    assert [tuple(a) for a in both.answers] == [("a", "2"), ("b", "z"), ("e", "new")]
    assert [tuple(c) for c in both.conflicts] == [("answers.c", "false", None), ("wid", "w2", "w3")]
    assert (both.todays_date, both.wid, both.review_state) == ("2024-01-21", "w3", "ok")
    assert both.submission_date.astimezone(UTC).day == 26
    assert [tuple(a) for a in rows["old only"].answers] == [("n", "-3.98034712345678"), ("o", '{"p":[1,"q"]}')]
    assert [tuple(c) for c in rows["no base"].conflicts] == [("answers.a", "1", "2")]
    assert rows["broken"].answers == [] and rows["new only"].answers == [] and rows["new only"].review_state == "open"
    assert [tuple(a) for a in rows["twice"].answers] == [("a", "2")] and len(rows) == 6


# ---- counts in any period ----------------------------------------------------

def test_any_period_is_answered_from_the_stored_summaries(spark, scratch):
    rng = random.Random(4)
    days = [f"2024-01-{d:02}" for d in range(1, 29)]

    def ledger(n):
        return [(rng.choice(["a", "b", "v0demography", None]), rng.choice([None, *[f"i{k}" for k in range(25)]]),
                 rng.choice([*days, "2024-02-30", "NA", "2024-01-05 10:00:00", None])) for _ in range(n)]

    found, solved = ledger(400), ledger(150)
    daily_summaries(spark.createDataFrame(found, "form_id string, resolution_id string, created_date string"),
                    spark.createDataFrame(solved, "form_id string, resolution_id string, resolved_date string")
                    ).write.parquet(f"{scratch}/days")
    periods = [tuple(sorted(rng.choices(days, k=2))) for _ in range(40)]
    expected = {}
    for first, last in periods:
        for form in ("a", "b"):
            counts = tuple(len({i for f, i, d in rows if f == form and i and d in days and first <= d <= last}) for rows in (found, solved))
            if any(counts):
                expected[first, last, form] = counts
    got = counts_in_periods(spark.read.parquet(f"{scratch}/days"), periods + periods[:3]).collect()   # asked twice, answered once
    assert {(str(r.first_day), str(r.last_day), r.form_id): (r.anomalies, r.resolved) for r in got} == expected
    assert len(got) == len(expected)


# ---- failure bursts ----------------------------------------------------------

EVENT = ("id string, source string, detail_type string, time timestamp, received_at timestamp, "
         "detail struct<executionArn:string,stateMachineArn:string,status:string>")


def bursts_in_python(events, gap, lateness):
    out = []
    for machine in {e[5][1] for e in events}:
        mine = sorted((e[3], e[5][0]) for e in events if e[5][1] == machine and e[5][2] == "FAILED" and e[4] - e[3] <= lateness)
        groups = []
        for time, run in mine:
            if groups and time - groups[-1][-1][0] <= gap:
                groups[-1].append((time, run))
            else:
                groups.append([(time, run)])
        out += [(machine, g[0][0], g[-1][0], len({run for _, run in g})) for g in groups]
    return sorted(out)


def test_bursts_do_not_depend_on_batches_and_restarts(spark, scratch):
    rng = random.Random(11)
    gap, lateness, origin = dt.timedelta(hours=2), dt.timedelta(hours=9), dt.datetime(2024, 1, 1, tzinfo=UTC)
    events = []
    for n in range(150):
        time = origin + dt.timedelta(hours=rng.randint(0, 150), minutes=rng.choice([0, 0, 30]))   # many gaps of exactly two hours
        machine = "arn:" + rng.choice(["form-batch", "form-batch", "server-backup"])
        delay = dt.timedelta(hours=rng.choice([0, 0, 1, 8, 9, 10]))
        events.append((f"e{n}", "aws.states", "Step Functions Execution Status Change", time, time + delay,
                       (f"run{rng.randint(0, 90)}", machine, rng.choice(["FAILED", "FAILED", "SUCCEEDED"]))))
    events += [(*e[:4], e[4] + dt.timedelta(hours=1), e[5]) for e in events[:30]]   # delivered again
    events.sort(key=lambda e: e[4])
    options = {"gap": gap, "lateness": lateness}

    def rows(df):
        return sorted((r[0], r[1].astimezone(UTC), r[2].astimezone(UTC), r[3]) for r in df.collect())

    for part in range(5):   # each part is a new start from the checkpoint
        spark.createDataFrame(events[part * 36:part * 36 + 36], EVENT).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        got = failure_bursts_stream(spark, f"{scratch}/feed", table=f"{scratch}/a", checkpoint=f"{scratch}/a-progress", **options)
        assert rows(got) == bursts_in_python(events[:part * 36 + 36], gap, lateness)
    kept = spark.read.parquet(f"{scratch}/a/open").where("batch = 4 and state_machine_arn is not null").count()
    assert kept < 25   # the failures of final bursts are forgotten
    whole = failure_bursts_stream(spark, f"{scratch}/feed", table=f"{scratch}/b", checkpoint=f"{scratch}/b-progress", **options)
    assert rows(whole) == rows(got)


# ---- site records from changed files only ------------------------------------

def test_only_new_and_changed_files_are_parsed(spark, scratch, monkeypatch):
    parsed = []

    def watched(files, read=store.read_site_files):
        parsed.append(sorted(r.path for r in files.select("path").collect()))
        return read(files)

    monkeypatch.setattr(store, "read_site_files", watched)
    path = "site/clean-form/{0}/{0}.csv".format

    def refresh(files):
        parsed.clear()
        rows = store.refresh_site_records(spark.createDataFrame([(path(n), t) for n, t in files.items()], "path string, content string"), f"{scratch}/t")
        found = sorted((r.path, r.record, [f.value for f in r.fields], r.delivery) for r in rows.collect())
        return found, [p for call in parsed for p in call]

    first = {"a": "x,y\n1,2\n3,4\n", "b": "x\n1\n", "c": "x\n7\n8,9\n", "none": None}
    rows, read = refresh(first)
    assert read == [path(n) for n in first] and len(rows) == 4 and {r[-1] for r in rows} == {1}
    second = {"a": "x,y\n1,2\n", "c": first["c"], "d": "x\n5\n", "none": None}
    expected = [(path("a"), 1, ["1", "2"], 2), (path("c"), 1, ["7"], 1), (path("d"), 1, ["5"], 2)]
    assert refresh(second) == (expected, [path("a"), path("d")])
    assert refresh(second) == (expected, [])
    assert refresh({"c": first["c"]}) == ([(path("c"), 1, ["7"], 1)], [])
    # A file that comes back with its old content is read anew.
    assert refresh({"c": first["c"], "a": first["a"]})[1] == [path("a")]
    surplus = spark.read.parquet(f"{scratch}/t/records").where("kind = 'surplus'").select("path", "record").distinct().collect()
    assert [tuple(r) for r in surplus] == [(path("c"), 2)]
