"""Form files of many sites, written out here by hand."""

from __future__ import annotations

import datetime as dt
import json

from fieldwatch.operators.metadata import participant_metadata
from fieldwatch.operators.site_forms import household_moves, schema_catalog
from fieldwatch.operators.submissions import form_history
from fieldwatch.plans import store
from fieldwatch.sources.site_files import csv_records, read_site_files


def test_records_of_odd_csv_text():
    text = '﻿a,b\r\n"x ""y""\n,z",1\r\n\r\n\\,"",\n""\nlast'
    assert list(csv_records(text)) == [["a", "b"], ['x "y"\n,z', "1"], ["\\", "", ""], [""], ["last"]]
    assert list(csv_records("")) == list(csv_records("\n\r\n")) == []
    assert list(csv_records("a,")) == [["a", ""]]


def site_records(spark, files):
    return read_site_files(spark.createDataFrame(files, "path string, content string"))


def test_surplus_and_missing_values(spark):
    rows = site_records(spark, [("s/clean-form/f/f.csv", "key,n\nk1\nk2,1,2\nk3,NA\n"), ("s/clean-form/f/f.json", "{}"),
                                ("s/clean-form/g/g.csv", None)]).collect()
    assert {(r.kind, r.record): [tuple(f) for f in r.fields] for r in rows} == {
        ("header", 0): [("key", None), ("n", None)], ("record", 1): [("key", "k1"), ("n", None)],
        ("surplus", 2): [], ("record", 3): [("key", "k3"), ("n", None)]}


def test_narrowest_types(spark):
    found = schema_catalog(site_records(spark, [
        ("s/clean-form/f/f.csv", "i,d,day,t,code,none\n1,1.5,2024-01-02,2024-01-02 10:00:00,007,\n-2,3,2024-02-29,2024-01-03,1,NA"),
        ("t/clean-form/f/f.csv", "day,i\n"), ("t/clean-form/g/g.csv", "day\n2023-02-29")]))
    assert {(r.fid, r.column): (r.files, r.filled, r.type) for r in found.collect()} == {
        ("f", "i"): (2, 2, "bigint"), ("f", "d"): (1, 2, "double"), ("f", "day"): (2, 2, "date"),
        ("f", "t"): (1, 2, "timestamp"), ("f", "code"): (1, 2, "string"), ("f", "none"): (1, 0, "string"),
        ("g", "day"): (1, 1, "string")}


def test_moves_and_double_enrolment(spark):
    parents = "key,hhid,todays_date\n1,A,2024-01-01\n2,B,2024-01-05 08:00:00\n3,A,2024-01-09\n4,C,2024-02-01\n5,D,soon\n"
    people = "parent_key,extid\n1,p\n2,P \n3,p\n4,p\n5,p\n1,q\n3,q\n3,q\n1,\n"
    found = household_moves(site_records(spark, [("s/clean-form/f/f.csv", parents),
                                                 ("s/clean-form/f/f-repeat_m.csv", people),
                                                 ("other/clean-form/f/f-repeat_m.csv", "parent_key,extid\n4,q\n")]))
    day = dt.date
    assert sorted(map(tuple, found.collect())) == [
        ("P", "A", day(2024, 1, 1), day(2024, 1, 9), 2, True), ("P", "B", day(2024, 1, 5), day(2024, 1, 5), 1, True),
        ("P", "C", day(2024, 2, 1), day(2024, 2, 1), 1, False)]


FORM_ROWS = "key string, path string, todays_date string, wid string, hhid string, fields_json string, submission_date timestamp"


def test_form_history_leaves_out_unchanged_versions(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [("k", "f.csv", None, "w", None, answer, at) for answer, at in
            [("a", t[0]), ("a", t[0]), ("a", t[1]), ("b", t[2]), ("c", t[2]), ("a", t[3])]]
    found = form_history(spark.createDataFrame(rows, FORM_ROWS)).orderBy("valid_from").collect()
    assert [(r.fields_json, r.valid_from, r.valid_to) for r in found] == [
        ("a", t[0], t[2]), ("c", t[2], t[3]), ("a", t[3], None)]


def test_participant_metadata(spark):
    at = dt.datetime(2024, 1, 9)
    rows = [("1", "f/safety.csv", "2024-01-01", "w", "A", '{"consent":"yes"}', at),
            ("2", "f/pk.csv", "2024-01-05", "w", "A", '{"consent":"NA"}', at)]
    people = [("P", "A", "C1", "in", None, "2023-10-01"), ("P", "A", "C1", "out", None, "2023-11-01"),
              ("Q", "B", "C2", "in", "in", None)]
    found = participant_metadata(
        spark.createDataFrame(people, "extid string, hhid string, cluster string, starting_safety_status string, "
                                      "starting_efficacy_status string, enrolled_date string"),
        spark.createDataFrame([("1", "p "), ("2", "P"), ("2", None)], "parent_key string, extid string"),
        spark.createDataFrame(rows, FORM_ROWS)).collect()
    assert {r.extid: (r.starting_safety_status, r.visits, str(r.last_visit), r.last_form, r.consent) for r in found} == {
        "P": ("out", 2, "2024-01-05", "pk", "yes"), "Q": ("in", 0, "None", None, None)}


def test_file_jobs(spark, scratch, tmp_path):
    (tmp_path / "store" / "other").mkdir(parents=True)
    (tmp_path / "store" / "other" / "note.txt").write_text("no form")
    assert store.submission_summary_from_store(spark, f"{scratch}/store").count() == 0
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "0.json").write_text(json.dumps({"executionArn": "a:b", "events": [{"type": "ExecutionStarted"}]}))
    assert store.run_histories_from_json(spark, f"{scratch}/runs").first().events[0].id == 1
