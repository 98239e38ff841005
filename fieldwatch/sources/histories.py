"""Reading workflow run histories as fetched from the workflow service's API.

Fetched histories are JSON documents, one per run, holding the run's ARN and
the ``events`` list with the service's own field names.  They are read with an
explicit schema (no inference pass) and renamed to the layout the run jobs use;
an event without ``id`` takes its 1-based position in the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_RAW_EVENTS = (
    "events array<struct<"
    "id:bigint, previousEventId:bigint, type:string, timestamp:timestamp, "
    "stateEnteredEventDetails:struct<name:string, input:string>, "
    "stateExitedEventDetails:struct<name:string, output:string>, "
    "taskFailedEventDetails:struct<error:string, cause:string>, "
    "taskTimedOutEventDetails:struct<error:string, cause:string>>>")
RAW_HISTORY_SCHEMA = f"executionArn string, stateMachineArn string, fetchedAt timestamp, {_RAW_EVENTS}"
# One page of a history; ``unreadable`` takes the text of a response that is no JSON object.
PAGE_SCHEMA = f"{_RAW_EVENTS}, nextToken string, unreadable string"


def run_events(raw: Column) -> Column:
    """Events under the service's field names, in the layout of the run jobs."""
    return F.transform(raw, lambda e: F.struct(
        e["id"].alias("id"), e["previousEventId"].alias("previous_event_id"), e["type"].alias("type"),
        e["timestamp"].alias("timestamp"),
        e["stateEnteredEventDetails"].alias("state_entered"),
        e["stateExitedEventDetails"].alias("state_exited"),
        F.coalesce(e["taskFailedEventDetails"], e["taskTimedOutEventDetails"]).alias("task_failed")))


def read_raw_histories(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Run histories from JSON (one run per line, or one document per file with ``multi_line``)."""
    raw = spark.read.schema(RAW_HISTORY_SCHEMA).option("multiLine", multi_line).json(path)
    events = F.transform(run_events(F.col("events")), lambda e, i: e.withField("id", F.coalesce(e["id"], (i + 1).cast("long"))))
    return raw.select(F.col("executionArn").alias("execution_arn"),
                      F.col("stateMachineArn").alias("state_machine_arn"),
                      F.col("fetchedAt").alias("fetched_at"),
                      F.coalesce(events, F.array().cast(f"array<{_event_type()}>")).alias("events"))


def _event_type() -> str:
    return ("struct<id:bigint,previous_event_id:bigint,type:string,timestamp:timestamp,"
            "state_entered:struct<name:string,input:string>,state_exited:struct<name:string,output:string>,"
            "task_failed:struct<error:string,cause:string>>")
