"""Column expressions against Python, and job results that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fieldwatch.functions.dates import utc_date, utc_hour, utc_text
from fieldwatch.functions.text import file_stem, percent_text
from fieldwatch.plans import monitoring

UTC = dt.timezone.utc


def test_utc_expressions_match_python(spark):
    rng = random.Random(3)
    stamps = [dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), dt.datetime(2024, 2, 29, 0, 0, tzinfo=UTC)]
    stamps += [dt.datetime(1960, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=rng.randrange(0, 3_000_000_000))
               for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(F.unix_micros("ts").alias("us"), utc_date("ts").alias("d"),
                            F.unix_micros(utc_hour("ts")).alias("h"), utc_text("ts").alias("t")).collect()
            for r in got:
                s = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=r.us)
                assert r.d == s.date()
                hour = s.replace(minute=0, second=0, microsecond=0)
                assert r.h == (hour - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
                assert r.t == s.strftime("%d-%m-%Y %H:%M:%S")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_percent_text_matches_python_format(spark):
    rng = random.Random(5)
    pairs = [(a, b) for a in range(0, 60) for b in range(0, 60) if a + b > 0]
    pairs += [(rng.randrange(1, 10**6), rng.randrange(0, 10**6)) for _ in range(500)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", percent_text(F.lit(100.0) * (F.col("b") / (F.col("a") + F.col("b")))).alias("p"))
    for r in got.collect():
        assert r.p == "{:.1f}%".format(100 * (r.b / (r.a + r.b)))


def test_file_stem_matches_splitext(spark):
    names = ["clean-form/a/a.csv", "x/y.tar.gz", "x/.hidden", "x/noext", "a.b.c/d.e", "x/y.", "x/..csv", "plain.csv"]
    got = spark.createDataFrame([(n,) for n in names], "p string").select("p", file_stem("p").alias("s")).collect()
    for r in got:
        assert r.s == os.path.splitext(os.path.basename(r.p))[0], r.p


ZONE_JOBS = ("submission_summary", "late_submissions", "top_workers_p7d", "machine_daily_failure_rate",
             "failure_report", "run_durations", "late_status_events", "approx_submission_delay_quantiles",
             "consent_aging", "form_rows_parsed", "stale_form_files")


def as_instants(df):
    cols = [F.unix_micros(c).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f, c in zip(df.schema.fields, df.columns)]
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(tuple(x) if isinstance(x, list) else x for x in r))
    return Counter(out)


@pytest.mark.parametrize("name", ZONE_JOBS)
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = as_instants(getattr(monitoring, name)(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = as_instants(getattr(monitoring, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert base == other
