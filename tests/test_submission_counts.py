"""Submission counts from a stream equal a full recount after every batch.  The submissions are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from fieldwatch.streaming.form_feed import FORM_SCHEMA
from fieldwatch.streaming.submission_counts import submission_counts, submission_counts_refresh

DATES = ["2024-01-05", "2024-01-05 10:00:00", "2024-01-06", "2024-02-30", "NA", None]


def recount(rows):
    """The latest version of each key, nulls lowest, counted by file and date."""
    best = {}
    for path, key, day, at, wid, hhid, answers in rows:
        rank = tuple((v is not None, v or "") for v in (at, day, answers, path, wid, hhid))
        best[key] = max(best.get(key, ()), (*rank, path, day))
    valid = {"2024-01-05", "2024-01-05 10:00:00", "2024-01-06"}
    return Counter((v[-2], v[-1][:10] if v[-1] in valid else None) for v in best.values())


def test_counts_follow_edits_late_versions_and_repeats(spark, scratch):
    rng = random.Random(9)
    seen = []
    for batch in range(4):
        new = [(rng.choice(["a", "b"]), f"k{rng.randint(0, 60)}", rng.choice(DATES), f"2024-03-0{rng.randint(1, 4)} 00:00:00",
                rng.choice([None, "w"]), None, rng.choice([None, "{}", '{"x": 1}'])) for _ in range(60)]
        new += rng.sample(seen, min(len(seen), 20))   # repeated and old versions arrive again
        seen += new
        (spark.createDataFrame(new, FORM_SCHEMA.replace("timestamp", "string")).withColumn("submission_date", F.col("submission_date").cast("timestamp"))
         .coalesce(1).write.mode("append").parquet(f"{scratch}/feed"))
        # Every round is a new start from the checkpoint.
        got = submission_counts_refresh(spark, f"{scratch}/feed", table=f"{scratch}/table", checkpoint=f"{scratch}/progress")
        assert {(r.path, r.visit_date and str(r.visit_date)): r.submissions for r in got.collect()} == recount(seen)
    again = submission_counts_refresh(spark, f"{scratch}/feed", table=f"{scratch}/table", checkpoint=f"{scratch}/progress")
    assert sum(r.submissions for r in again.collect()) == len({r[1] for r in seen})
    # The same rows in batches of one file each, in a stream of its own.
    single = submission_counts_refresh(spark, f"{scratch}/feed", table=f"{scratch}/table2", checkpoint=f"{scratch}/progress2",
                                       max_files_per_trigger=1)
    assert single.exceptAll(submission_counts(spark, f"{scratch}/table")).isEmpty() and single.count() == again.count()

