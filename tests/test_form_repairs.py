"""Rows that forms and their files bring in odd shapes."""

from __future__ import annotations

import datetime as dt

from fieldwatch.operators import submissions
from fieldwatch.operators.cleaning import clean_submissions
from fieldwatch.operators.consent import consent_verification_lag
from fieldwatch.session import work_path
from fieldwatch.sources.catalog import load_form_tables

ROWS = ("path string, key string, todays_date string, submission_date timestamp, wid string, hhid string, "
        "fields_json string")
MEMBERS = "path string, parent_key string, key string, extid string, member_no int, details_json string"
RECEIVED = dt.datetime(2024, 1, 20)


def row(path="clean-form/a/a.csv", key="k", day="2024-01-20", wid="w", hhid="h", answers="{}"):
    return (path, key, day, RECEIVED, wid, hhid, answers)


def test_a_visit_after_the_reporting_day_does_not_hide_a_stale_form(spark):
    rows = spark.createDataFrame([row(day="2023-12-01"), row(day="2024-01-26")], ROWS)
    files = spark.createDataFrame([("clean-form/a/a.csv",)], "path string")
    assert submissions.stale_form_files(rows, files, "2024-01-25 21:00:00").first().stale


def test_form_files_with_similar_names_get_their_own_views(spark):
    names = ["clean-form/x/a-b.csv", "clean-form/x/a_b.csv", "clean-form/x/A_b.csv"]
    files = spark.createDataFrame([(n,) for n in names], "path string")
    rows = spark.createDataFrame([row(path=n, key=n) for n in names], ROWS)
    found = load_form_tables(spark, files, rows, spark.createDataFrame([], MEMBERS)).collect()
    assert {spark.table(r.table).first().key for r in found} == set(names)


def test_field_profile_counts_a_repeated_field_once_and_skips_broken_objects(spark):
    rows = spark.createDataFrame([row(answers='{"a": null, "a": 1}'), row(answers='{"a": 2} x'), row(answers="[1]")], ROWS)
    assert [tuple(r) for r in submissions.form_field_profile(rows).collect()] == [("clean-form/a/a.csv", "a", 1, 1)]


def test_missing_value_tokens_may_have_spaces_around(spark):
    cleaned = clean_submissions(spark.createDataFrame([row(wid=" NA ", hhid=" h1 ")], ROWS)).first()
    assert (cleaned.wid, cleaned.hhid) == (None, "h1")


def test_worker_form_mix_lists_pairs_that_never_met(spark):
    rows = spark.createDataFrame([row(wid="w1"), row(wid="w1", hhid="NA"), row(path="clean-form/b/b.csv", wid="w2"),
                                  row(wid="NA"), row(wid="w3", day="2023-01-01")], ROWS)
    files = spark.createDataFrame([("clean-form/a/a.csv",), ("clean-form/b/b.csv",)], "path string")
    got = {(r.wid, r.fid): (r.submissions, r.households)
           for r in submissions.worker_form_mix(rows, files, "2024-01-25 21:00:00").collect()}
    assert got == {("w1", "a"): (2, 1), ("w1", "b"): (0, 0), ("w2", "a"): (0, 0), ("w2", "b"): (1, 1)}


def test_consent_verification_lag(spark):
    columns = ["run_date", "extid", "safety_icf_status", "safety_date", "safety_verification_date",
               "efficacy_status", "efficacy_icf_status", "efficacy_date", "efficacy_verification_date"]
    done = ("2024-01-01", "2024-01-05")
    rows = [("d", "p", "Verified", *done, None, "Verified", *done), ("d", "p", "Verified", *done, None, None, None, None),
            ("d", "q", "Verified", "2024-01-01", "2024-01-02", "in", "Verified", "NA", "2024-01-02"),
            ("d", "r", "Rectification", *done, "in", "Verified", *done)]
    snapshots = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert {tuple(r) for r in consent_verification_lag(snapshots).collect()} == {
        ("d", "safety", 2, 2.5, 2.5, 4), ("d", "efficacy", 1, 4.0, 4.0, 4)}


def test_default_outputs_lie_in_the_named_folder(spark, scratch):
    spark.conf.set("fieldwatch.work.dir", scratch)
    try:
        assert work_path(spark, "outbox") == f"{scratch}/fieldwatch/outbox"
    finally:
        spark.conf.unset("fieldwatch.work.dir")


def test_field_profile_takes_exactly_one_json_object(spark):
    # Deliberately odd or broken answer texts, made up for the test.
    texts = ['{"a": 1}', ' {"a": null}\n', '\t{"a": {"b": [1, 2]}}\t', '{"a": 1}}', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '[{"a": 1}]',
             "{'a': 1}", '{"a": 1', '"a"', "7", "null", "", None, "{}", '{"c": "}", "a": "x"}', '{"a": 1} x']
    rows = spark.createDataFrame([("p", t) for t in texts], "path string, fields_json string")
    assert {tuple(r) for r in submissions.form_field_profile(rows).collect()} == {("p", "a", 4, 3), ("p", "c", 1, 1)}
