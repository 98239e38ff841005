"""A hot key holding a third of the rows: results stay exact and independent of partitioning."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from fieldwatch.operators import anomalies, households, submissions

ROWS = ("path string, key string, todays_date string, submission_date timestamp, wid string, hhid string, "
        "fields_json string")


def skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        wid = "W-HOT" if i % 3 == 0 else f"W{rng.randrange(200):03d}"
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(30))
        text = day.isoformat() if i % 17 else rng.choice(["NA", "", None, day.isoformat() + " 08:00:00"])
        out.append(("clean-form/f/f.csv", f"uuid:{i % 2500}", text, dt.datetime(2024, 1, 31), wid,
                    f"H{i % 300}", "{}"))
    return out


def test_top_workers_exact_under_skew(spark):
    data = skewed_rows()
    expected_hot = sum(1 for r in data if r[4] == "W-HOT" and r[2] and r[2][:10] >= "2024-01-19"
                       and r[2] not in ("NA", ""))
    for parts in (1, 13):
        rows = spark.createDataFrame(data, ROWS).repartition(parts)
        top = submissions.top_workers_p7d(rows, "2024-01-25 21:00:00").collect()
        assert top[0].wid == "W-HOT" and top[0].submissions == expected_hot


def test_duplicate_keys_independent_of_partitioning(spark):
    data = skewed_rows() + [skewed_rows()[0]] * 500
    copies = Counter(r[1] for r in data)
    results = []
    for parts in (1, 13):
        rows = spark.createDataFrame(data, ROWS).repartition(parts, "wid")
        results.append({r.key: (r.copies, r.versions) for r in submissions.duplicate_submissions(rows).collect()})
    assert results[0] == results[1]
    assert {k: v[0] for k, v in results[0].items()} == {k: c for k, c in copies.items() if c > 1}
    assert results[0]["uuid:0"] == (502, 2)


def test_hot_household_and_hot_form(spark):
    members = spark.createDataFrame(
        [("clean-form/safety/safety-repeat_individual.csv", "uuid:hot", f"m{i}", f"X{i % 400}", i, "{}")
         for i in range(1200)] +
        [("clean-form/safety/safety-repeat_individual.csv", f"uuid:{i}", f"n{i}", f"Y{i}", 1, "{}") for i in range(300)],
        "path string, parent_key string, key string, extid string, member_no int, details_json string")
    parents = spark.createDataFrame(
        [("clean-form/safety/safety.csv", "uuid:hot", "2024-01-01", dt.datetime(2024, 1, 2), "w", "H-HOT", "{}")] * 3 +
        [("clean-form/safety/safety.csv", f"uuid:{i}", "2024-01-01", dt.datetime(2024, 1, 2), "w", f"H{i}", "{}")
         for i in range(300)], ROWS)
    sizes = {r.hhid: r.members for r in households.household_size(parents, members.repartition(7)).collect()}
    assert sizes["H-HOT"] == 400 and len(sizes) == 301
    ledger = spark.createDataFrame(
        [("hot", f"R{i}", "t", "w") for i in range(3000)] + [("cold", f"R{i}", "t", "w") for i in range(10)],
        "form_id string, resolution_id string, anomalies_id string, anomalies_reports_to_wid string")
    resolved = ledger.where(F.col("resolution_id").isin("R1", "R2")).select("form_id", "resolution_id")
    got = {r.form_id: (r.anomalies, r.resolved) for r in anomalies.anomaly_completion(ledger, resolved).collect()}
    assert got == {"hot": (3000, 2), "cold": (10, 2)}


def test_duplicates_of_a_hot_key_match_counting_in_python(spark):
    from fieldwatch.operators.cleaning import clean_submissions

    data = skewed_rows() + [skewed_rows()[0]] * 300
    rows = spark.createDataFrame(data, ROWS)
    key = [c.split()[0] for c in ROWS.split(", ")].index("key")
    copies, versions = Counter(r[key] for r in data), Counter(r[key] for r in set(data))
    got = {r.key: (r.copies, r.versions) for r in submissions.duplicate_submissions(rows).collect()}
    assert got == {k: (n, versions[k]) for k, n in copies.items() if n > 1}
    cleaned = {r.key: (r.copies, r.versions) for r in clean_submissions(rows).collect()}
    assert cleaned == {k: (n, versions[k]) for k, n in copies.items()}
