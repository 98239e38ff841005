"""Approximate answers stay within their stated error against brute-force exact values."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from fieldwatch.plans import monitoring


def exact_visit_day(text):
    if not isinstance(text, str) or len(text) not in (10, 19):
        return None
    try:
        day = dt.date.fromisoformat(text[:10])
    except ValueError:
        return None
    if len(text) == 19:
        try:
            dt.datetime.strptime(text[10:], " %H:%M:%S")
        except ValueError:
            return None
    return day


def test_distinct_members_within_five_percent(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        got = {r.path: r.people_approx for r in monitoring.approx_distinct_members_per_form(spark, folder).collect()}
        members = pd.read_parquet(f"{folder}/member_rows.parquet")
        exact = members.groupby("path")["extid"].nunique()
        assert set(got) == set(exact.index)
        for path, n in exact.items():
            assert abs(got[path] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = pd.read_parquet(f"{folder}/form_rows.parquet")
    rows["day"] = rows["todays_date"].map(exact_visit_day)
    rows = rows[rows["day"].notna()]
    start = pd.to_datetime(rows["day"].astype(str)).dt.tz_localize("UTC")
    rows["delay"] = (rows["submission_date"] - start).dt.total_seconds() / 3600
    got = {r.path: r for r in monitoring.approx_submission_delay_quantiles(spark, folder).collect()}
    for path, group in rows.groupby("path"):
        values = sorted(group["delay"])
        n = len(values)
        assert got[path].rows == n
        for q, value in ((0.5, got[path].p50_hours), (0.9, got[path].p90_hours)):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo - 1e-9 <= value <= hi + 1e-9
