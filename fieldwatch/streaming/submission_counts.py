"""Submission counts per form file and visit date, kept current as submissions arrive and are edited.

Stream state remembers the version that counts for each submission.  When a newer one arrives, it takes the old
version's place in the counts: one change takes it back, another adds the new one.  Every batch stores such
changes only, summed per file and date, and the counts are the sum of all changes.

Submissions are dealt by their key into slices that share one state entry, since calling Python for each
submission takes far longer than comparing its versions.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fieldwatch.functions.dates import visit_date
from fieldwatch.streaming.form_feed import VERSION_ORDER
from fieldwatch.streaming.sinks import read_batches, write_batch
from fieldwatch.streaming.status_feed import places, read_feed, start

CHANGES = "path string, visit_date date, change bigint"
SLICES = 16_384
_PLACE = ["path", "visit_day"]
_VERSION = [*VERSION_ORDER, "visit_day"]


def _rank(version: list) -> tuple:
    """Nulls come before every value."""
    return tuple((v is not None, v or "") for v in version)


def count_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new rows of one slice change: nothing, unless one outranks the version that counts for its submission."""
    held = dict(json.loads(state.get[0])) if state.exists else {}
    replaced = {}
    for batch in batches:
        for submission, *version in zip(*[batch[c].array for c in ("key", *_VERSION)]):
            best = held.get(submission)
            if best is None or _rank(version) > _rank(best):
                replaced.setdefault(submission, best)
                held[submission] = version
    if not replaced:
        return
    state.update((json.dumps(list(held.items())),))
    path, changes = _VERSION.index("path"), Counter()
    for submission, before in replaced.items():
        changes[held[submission][path], held[submission][-1]] += 1
        if before is not None:
            changes[before[path], before[-1]] -= 1
    moved = [(*place, n) for place, n in changes.items() if n]
    if moved:
        yield pd.DataFrame(moved, columns=[*_PLACE, "change"])


def start_submission_counts(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                            slices: int = SLICES) -> StreamingQuery:
    """Store how each batch of ``feed`` changes the counts; ``submission_counts`` adds the changes up.

    The state holds one version of every submission.  Use the RocksDB state store for long-running feeds.
    A batch rewrites the state of the slices it has rows for: more ``slices`` suit more submissions, up to some
    thousands in each.  Their number must stay the same as long as a checkpoint is used.
    """
    received = F.lpad((F.unix_micros("submission_date") + (1 << 62)).cast("string"), 19, "0")   # sorts like the time
    versions = feed.select(F.pmod(F.xxhash64("key"), F.lit(slices)).alias("slice"), "key",
                           received.alias("submission_date"), *VERSION_ORDER[1:],
                           visit_date("todays_date").cast("string").alias("visit_day"))
    changes = versions.groupBy("slice").applyInPandasWithState(
        count_changes, "path string, visit_day string, change bigint", "versions string", "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, number: int) -> None:
        summed = batch.groupBy(*_PLACE).agg(F.sum("change").alias("change")).where("change != 0")
        write_batch(summed.select("path", F.col("visit_day").cast("date").alias("visit_date"), "change"), table, number)

    return start(changes.writeStream.outputMode("update").foreachBatch(store), checkpoint, trigger)


def submission_counts(spark: SparkSession, table: str) -> DataFrame:
    """Submissions per file and visit date as they stand; date null for those without one."""
    return (read_batches(spark, table, CHANGES).groupBy("path", "visit_date").agg(F.sum("change").alias("submissions"))
            .where("submissions > 0"))


def submission_counts_refresh(spark: SparkSession, source: str, file_glob: str | None = None, table: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts over all submissions received so far."""
    table, checkpoint = places(spark, "submission_counts_in_slices", source, file_glob, table, checkpoint)
    feed = read_feed(spark, source, file_glob, max_files_per_trigger)
    start_submission_counts(feed, table, checkpoint).awaitTermination()
    return submission_counts(spark, table)
