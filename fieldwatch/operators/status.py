"""Batch summaries of the workflow status-change feed.

The feed carries redeliveries (an event id again, received later), late events
and events from other sources.  Per-run and per-event choices are made with a
``max`` over a struct, a partial aggregate, rather than a sort per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.dates import MICROS_PER_SECOND, utc_date
from fieldwatch.functions.text import any_of_suffixes, last_field

STATUS_SOURCE = "aws.states"
STATUS_DETAIL_TYPE = "Step Functions Execution Status Change"
TERMINAL_STATUSES = ("SUCCEEDED", "FAILED", "TIMED_OUT", "ABORTED")
# Pipelines whose failures raise an alert (state machine names).
WATCHED_PIPELINES = ("form-batch", "report-render", "server-backup", "anomaly-sheets-sync", "metadata-update")


def is_status_change() -> Column:
    """Events of the workflow service's execution status change type."""
    return (F.col("source") == STATUS_SOURCE) & (F.col("detail_type") == STATUS_DETAIL_TYPE)


def is_watched_failure(watch=WATCHED_PIPELINES) -> Column:
    """A FAILED status change of a watched state machine (ARN ends in ':<name>')."""
    return (is_status_change() & (F.col("detail.status") == "FAILED")
            & any_of_suffixes(F.col("detail.stateMachineArn"), [":" + p for p in watch]))


def failed_watched_runs(status: DataFrame, watch=WATCHED_PIPELINES) -> DataFrame:
    """Distinct execution ARNs of qualifying failure events, with one region for the run."""
    return (status.where(is_watched_failure(watch))
            .groupBy(F.col("detail.executionArn").alias("execution_arn"))
            .agg(F.max("region").alias("region")))


def failed_run_histories(status: DataFrame, histories: DataFrame, watch=WATCHED_PIPELINES) -> DataFrame:
    """Fetched histories of failed watched runs, with the number of events."""
    runs = failed_watched_runs(status, watch).select("execution_arn")
    return (histories.join(runs, "execution_arn", "left_semi")
            .select("execution_arn", "state_machine_arn", "fetched_at",
                    F.size("events").cast("long").alias("n_events")))


def run_durations(status: DataFrame) -> DataFrame:
    """Finished runs from their latest terminal event (ties: greatest status text)."""
    last = (status.where(is_status_change() & F.col("detail.status").isin(*TERMINAL_STATUSES))
            .groupBy(F.col("detail.executionArn").alias("execution_arn"))
            .agg(F.max(F.struct(
                F.col("time"), F.col("detail.status").alias("status"),
                F.col("detail.stateMachineArn").alias("sm"),
                F.col("detail.startDate").alias("start"), F.col("detail.stopDate").alias("stop"))).alias("e")))
    return last.select(
        "execution_arn", last_field("e.sm").alias("pipeline"), F.col("e.status").alias("status"),
        F.timestamp_millis("e.start").alias("start_time"), F.timestamp_millis("e.stop").alias("stop_time"),
        ((F.col("e.stop") - F.col("e.start")) / F.lit(1000.0)).alias("duration_seconds"))


def machine_daily_failure_rate(durations: DataFrame) -> DataFrame:
    """Per pipeline and UTC day of stop: finished runs, failed runs and their share."""
    return (durations.where(F.col("stop_time").isNotNull())
            .groupBy("pipeline", utc_date("stop_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "FAILED").alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("runs")))


def late_status_events(status: DataFrame, lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per pipeline: distinct events, events first received more than ``lag`` after their time,
    and the largest such delay in seconds."""
    first = (status.where(is_status_change())
             .groupBy("id")
             .agg(F.min(F.struct("received_at", "time", F.col("detail.stateMachineArn").alias("sm"))).alias("f")))
    delay = F.unix_micros("f.received_at") - F.unix_micros("f.time")
    limit = int(lag.total_seconds() * MICROS_PER_SECOND)
    return (first.select(last_field("f.sm").alias("pipeline"), delay.alias("delay"))
            .groupBy("pipeline")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("delay") > limit).alias("late"),
                 (F.max("delay") / F.lit(float(MICROS_PER_SECOND))).alias("max_lag_seconds")))
