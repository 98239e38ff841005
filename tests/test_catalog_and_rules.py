"""The form catalog's views and the anomaly detection rules against direct computations."""

from __future__ import annotations

import json

import pandas as pd

from fieldwatch.operators.cleaning import clean_submissions
from fieldwatch.operators.detection import detect_anomalies
from fieldwatch.plans import monitoring


def test_form_views_hold_each_files_rows_and_answers(spark, data_dir):
    folder = f"{data_dir}/odd"
    listing = {r.table: r for r in monitoring.clean_form_load(spark, folder).collect()}
    rows = pd.read_parquet(f"{folder}/form_rows.parquet")
    members = pd.read_parquet(f"{folder}/member_rows.parquet")
    assert len({r.path for r in listing.values()}) == len(listing)
    for table, entry in listing.items():
        source = members if entry.kind == "repeat" else rows
        expected = int((source.path == entry.path).sum())
        assert entry.rows == expected
        assert spark.table(table).count() == expected
    safety = spark.table("safety").limit(50)
    raw = {r.key: r.fields_json for r in spark.read.parquet(f"{folder}/form_rows.parquet")
           .where("path = 'clean-form/safety/safety.csv'").collect()}
    for r in safety.collect():
        answers = json.loads(raw[r.key]) if raw[r.key] else {}
        for field, value in answers.items():
            if field in r.asDict() and field not in ("key", "path", "wid", "hhid", "todays_date"):
                shown = r[field]
                if value is None:
                    assert shown is None
                elif isinstance(value, str):
                    assert shown == value
    pk = [t for t, e in listing.items() if e.path.endswith("/pk.csv")]
    assert len(pk) == 2 and len(set(pk)) == 2


def test_detection_rules_match_direct_counts(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/form_rows.parquet")
    members = spark.read.parquet(f"{folder}/member_rows.parquet")
    roster = spark.read.parquet(f"{folder}/participants.parquet")
    clean = clean_submissions(rows)
    ledger = detect_anomalies(clean, members, roster)
    counts = {r.anomalies_id: r["count"] for r in ledger.groupBy("anomalies_id").count().collect()}
    c = clean.toPandas()
    assert counts.get("missing_visit_date", 0) == int(c.visit_date.isna().sum())
    assert counts.get("changed_resubmission", 0) == int((c.versions > 1).sum())
    assert counts.get("visit_after_receipt", 0) == int(c.clock_ahead.sum())
    m = members.toPandas().drop_duplicates(["path", "key", "parent_key", "extid"])
    m = m[m.parent_key.isin(set(c.key))]
    known = set(roster.toPandas().extid)
    assert counts.get("missing_extid", 0) == int(m.extid.isna().sum())
    assert counts.get("unknown_extid", 0) == int((m.extid.notna() & ~m.extid.isin(known)).sum())
    assert ledger.select("resolution_id").distinct().count() == ledger.count()
