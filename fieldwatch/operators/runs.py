"""Workflow run histories: events, current state, step outcomes, timings, causes.

A fetched history is one row per run with its ``events`` array.  Everything that
follows a run's own event order (current state, step results, start and end
times, step pairing) is computed inside that row with array functions, in linear
time per run, so no event is shuffled to bring a run back together.  Only the
cross-run summaries aggregate, and they aggregate small per-step rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.dates import seconds_between
from fieldwatch.functions.text import second_last_field

# Task result event types and the step status they report.
STEP_STATUS = {"TaskSucceeded": "Succeeded", "TaskFailed": "Failed"}
START_TYPES = ("ExecutionStarted",)
END_TYPES = ("ExecutionSucceeded", "ExecutionFailed")
ERROR_TYPES = ("TaskFailed", "TaskTimedOut")


def ordered_events(events: Column | str = "events") -> Column:
    """The events of a run in id order (``id`` is the first struct field)."""
    return F.sort_array(F.col(events) if isinstance(events, str) else events)


def current_states(events: Column) -> Column:
    """For each event of an id-ordered list, the name of the last state entered so far.

    Entered states are listed with their positions; each one is repeated until the
    next entry (or the end), after a run of '' for the events before the first.
    Arrays are combined with ``zip_with`` over a shifted copy rather than indexed
    inside a lambda, so the work is linear in the number of events.
    """
    n = F.size(events)
    entries = F.filter(
        F.transform(events, lambda e, i: F.struct(
            i.alias("pos"), F.coalesce(e["state_entered"]["name"], F.lit("")).alias("name"),
            e["state_entered"].isNotNull().alias("hit"))),
        lambda s: s["hit"])
    positions = F.transform(entries, lambda s: s["pos"])
    next_positions = F.slice(F.concat(positions, F.array(n)), 2, n + 1)
    before_first = F.array_repeat(F.lit(""), F.coalesce(F.get(positions, 0), n))
    spans = F.zip_with(entries, next_positions, lambda s, nxt: F.array_repeat(s["name"], nxt - s["pos"]))
    return F.concat(before_first, F.flatten(spans))


def with_states(histories: DataFrame) -> DataFrame:
    """Each run's events in id order as (id, type, ts, current_state) structs."""
    ordered = histories.select("execution_arn", ordered_events().alias("ev"))
    states = ordered.select("execution_arn", "ev", current_states(F.col("ev")).alias("cs"))
    return states.select("execution_arn", F.zip_with("ev", "cs", lambda e, c: F.struct(
        e["id"].alias("id"), e["type"].alias("type"), e["timestamp"].alias("ts"),
        c.alias("current_state"))).alias("ev"))


def run_event_rows(histories: DataFrame) -> DataFrame:
    """One row per event: execution_arn, id, type, event_ts, state_name."""
    return histories.select("execution_arn", F.inline(F.transform("events", lambda e: F.struct(
        e["id"].alias("id"), e["type"].alias("type"), e["timestamp"].alias("event_ts"),
        e["state_entered"]["name"].alias("state_name")))))


def run_current_state(histories: DataFrame) -> DataFrame:
    """One row per event with the name of the last state entered at or before it ('' if none)."""
    return with_states(histories).select("execution_arn", F.inline(F.transform("ev", lambda e: F.struct(
        e["id"].alias("id"), e["type"].alias("type"), e["current_state"].alias("current_state")))))


def run_history_capped(histories: DataFrame, cap: int = 300) -> DataFrame:
    """The first ``cap`` events of each run, as a paged history fetch returns them."""
    return histories.select("execution_arn", F.inline(F.transform(
        F.slice(ordered_events(), 1, cap),
        lambda e: F.struct(e["id"].alias("id"), e["type"].alias("type"), e["timestamp"].alias("event_ts")))))


def _last_of_types(types) -> Column:
    return F.array_max(F.filter("events", lambda e: e["type"].isin(*types)))["timestamp"]


def run_time_bounds(histories: DataFrame) -> DataFrame:
    """Per run: timestamp of the last start event and of the last success or failure event."""
    return histories.select("execution_arn", _last_of_types(START_TYPES).alias("start_ts"),
                            _last_of_types(END_TYPES).alias("end_ts"))


def step_results(status_by_type=STEP_STATUS) -> Column:
    """Per run, the task results in id order as (id, step, status) structs; needs ``with_states``."""
    mapping = F.create_map(*[F.lit(x) for kv in status_by_type.items() for x in kv])
    return F.transform(
        F.filter("ev", lambda e: e["type"].isin(*status_by_type)),
        lambda e: F.struct(e["id"].alias("id"), e["current_state"].alias("step"),
                           mapping[e["type"]].alias("status")))


def step_outcomes(histories: DataFrame, status_by_type=STEP_STATUS) -> DataFrame:
    """One row per task result: execution_arn, pipeline, id, step, status."""
    return (with_states(histories)
            .select("execution_arn", second_last_field("execution_arn").alias("pipeline"),
                    F.inline(step_results(status_by_type))))


def step_failure_counts(outcomes: DataFrame) -> DataFrame:
    """Per (pipeline, step): attempts, failed attempts, runs with a failure, runs with a retry."""
    per_run = (outcomes.groupBy("pipeline", "step", "execution_arn")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Failed").alias("nf")))
    return (per_run.groupBy("pipeline", "step")
            .agg(F.sum("n").cast("long").alias("attempts"), F.sum("nf").cast("long").alias("failed"),
                 F.count_if(F.col("nf") > 0).alias("runs_failed"),
                 F.count_if(F.col("n") > 1).alias("runs_retried")))


def step_duration_stats(histories: DataFrame) -> DataFrame:
    """Per (pipeline, step): entries, completed entries, mean and max seconds to exit.

    An entry pairs with the first later exit of the same state name, unless
    another entry of that name comes first.  Sorting a run's entry and exit
    events by (name, id) puts each entry right before its candidate: the entry is
    completed exactly when the next element has the same name and is an exit.
    """
    marks = F.transform(
        F.filter("events", lambda e: e["type"].isin("TaskStateEntered", "TaskStateExited")),
        lambda e: F.struct(
            F.when(e["type"] == "TaskStateEntered", e["state_entered"]["name"])
             .otherwise(e["state_exited"]["name"]).alias("name"),
            e["id"].alias("id"), (e["type"] == "TaskStateEntered").alias("entry"),
            e["timestamp"].alias("ts")))
    runs = histories.select(second_last_field("execution_arn").alias("pipeline"),
                            F.sort_array(marks).alias("m"))
    following = F.slice("m", 2, F.size("m"))
    pairs = F.filter(F.zip_with("m", following, lambda x, y: F.struct(
        x["name"].alias("step"), x["entry"].alias("entry"),
        F.when((y["name"] == x["name"]) & ~y["entry"], seconds_between(x["ts"], y["ts"])).alias("seconds"))),
        lambda p: p["entry"])
    return (runs.select("pipeline", F.inline(pairs))
            .groupBy("pipeline", "step")
            .agg(F.count(F.lit(1)).alias("entries"), F.count("seconds").alias("completed"),
                 F.avg("seconds").alias("avg_seconds"), F.max("seconds").alias("max_seconds")))


def failure_causes_top(histories: DataFrame, k: int = 3) -> DataFrame:
    """Per pipeline, the k commonest task error codes, ranked; ties by error."""
    errors = histories.select(
        second_last_field("execution_arn").alias("pipeline"),
        F.explode(F.transform(
            F.filter("events", lambda e: e["type"].isin(*ERROR_TYPES) & e["task_failed"]["error"].isNotNull()),
            lambda e: e["task_failed"]["error"])).alias("error"))
    counts = errors.groupBy("pipeline", "error").agg(F.count(F.lit(1)).alias("events"))
    order = Window.partitionBy("pipeline").orderBy(F.col("events").desc(), F.col("error").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("pipeline", "rank", "error", "events"))
