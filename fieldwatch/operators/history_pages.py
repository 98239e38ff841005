"""Run histories put together from the pages in which they were fetched.

A workflow service returns a long history page by page, and a run that was fetched while it was still going is
fetched again later.  So the pages of one run overlap, and some are missing or unreadable.  Every event
is kept once; gaps in the event numbers, and pages that point to further ones, tell what is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.sources.histories import PAGE_SCHEMA, run_events

FINAL_TYPES = ("ExecutionSucceeded", "ExecutionFailed", "ExecutionTimedOut", "ExecutionAborted")


def page_events(pages: DataFrame) -> DataFrame:
    """``pages`` with ``events`` (null if the response is cut off or holds an error message) and ``goes_on``."""
    parsed = F.from_json("response", PAGE_SCHEMA, {"columnNameOfCorruptRecord": "unreadable", "mode": "PERMISSIVE"})
    pages = pages.withColumn("parsed", parsed)
    whole = F.col("parsed.unreadable").isNull() & F.col("parsed.events").isNotNull()
    # An event without a number cannot be placed.
    placed = F.filter(run_events(F.col("parsed.events")), lambda e: e["id"].isNotNull())
    return (pages.withColumn("events", F.when(whole, placed))
            .withColumn("goes_on", whole & F.col("parsed.nextToken").isNotNull()).drop("parsed"))


def missing_ranges(ids: Column, known: Column) -> Column:
    """Ranges (first, last) absent from the ascending ``ids``, which should run from 1 to ``known``.

    ``last`` is null for the range at the end, since nobody knows how many events follow.
    """
    before = F.concat(F.array(F.lit(0).cast("bigint")), F.slice(ids, 1, F.greatest(F.size(ids) - 1, F.lit(0))))
    gaps = F.filter(F.zip_with(ids, before, lambda i, b: F.struct((b + 1).alias("first"), (i - 1).alias("last"))),
                    lambda g: g["first"] <= g["last"])
    end = F.coalesce(F.array_max(ids), F.lit(0))
    tail = F.array(F.struct((end + 1).alias("first"), F.lit(None).cast("bigint").alias("last")))
    return F.when(known > end, F.concat(gaps, tail)).otherwise(gaps)


def assemble_histories(pages: DataFrame) -> DataFrame:
    """One row per run in ``pages`` (execution_arn, page, fetched_at, response), in the layout that all run jobs read.

    Further columns: ``finished`` (the history holds the run's end), ``missing`` (ranges of event numbers that are
    known to exist but were not received), ``complete`` (finished and nothing missing) and
    ``unreadable_pages`` (distinct responses that were cut off or held no events).  If copies of an event differ, the
    one fetched last counts.  A run without any readable page has no events and misses them all.
    """
    read = page_events(pages.where(F.col("execution_arn").isNotNull()))
    last = F.coalesce(F.array_max(F.transform("events", lambda e: e["id"])), F.lit(0))
    runs = (read.groupBy("execution_arn").agg(
        F.max("fetched_at").alias("fetched_at"),
        # A page that goes on proves that one more event exists; so does an unreadable page that none precedes.
        F.max(last + F.when(F.col("goes_on"), 1).otherwise(0)).alias("known"),
        F.count_distinct(F.when(F.col("events").isNull(), F.xxhash64("page", "fetched_at", "response"))).alias("unreadable_pages")))
    # Copies are merged on every mapper first: a run that was fetched very often is no burden for one task.
    events = (read.select("execution_arn", "fetched_at", F.explode("events").alias("event"))
              .groupBy("execution_arn", F.col("event.id").alias("id"))
              .agg(F.max(F.struct("fetched_at", "event"))["event"].alias("event"))
              .groupBy("execution_arn").agg(F.array_sort(F.collect_list("event")).alias("events")))
    joined = runs.join(events, "execution_arn", "left").withColumn("events", F.coalesce("events", F.array()))
    ids = F.transform("events", lambda e: e["id"])
    finished = F.exists("events", lambda e: e["type"].isin(*FINAL_TYPES))
    known = F.greatest("known", F.when((F.col("unreadable_pages") > 0) & (F.size("events") == 0), 1).otherwise(0))
    machine = F.replace(F.substring_index("execution_arn", ":", 7), F.lit(":execution:"), F.lit(":stateMachine:"))
    return (joined.withColumns({"finished": finished, "missing": missing_ranges(ids, known)})
            .select("execution_arn", machine.alias("state_machine_arn"), "fetched_at", "events", "finished", "missing",
                    (F.col("finished") & (F.size("missing") == 0)).alias("complete"), "unreadable_pages"))
