"""Failure reports for failed workflow runs, as chat block messages.

A report lists the run's start and end time and each task attempt's outcome
with the state it ran in.  Histories are joined to the failed runs, not the
other way round, and each report is computed inside its run's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.dates import utc_text
from fieldwatch.functions.text import second_last_field
from fieldwatch.operators.runs import END_TYPES, START_TYPES, STEP_STATUS, step_results, with_states
from fieldwatch.operators.status import WATCHED_PIPELINES, failed_watched_runs

# Link to a run in the workflow service console; {region} and {arn} are filled in.
RUN_LINK = "https://console.aws.amazon.com/states/home?region={region}#/executions/details/{arn}"
BUTTON_TEXT = "Open this run"

_TEXT = "struct<type:string,text:string,emoji:boolean>"
_BLOCK = (f"struct<type:string,text:{_TEXT},accessory:struct<type:string,image_url:string,alt_text:string>,"
          f"elements:array<struct<type:string,text:{_TEXT},value:string,url:string>>>")


def _block(kind: str, text: Column | None = None, accessory: Column | None = None,
           elements: Column | None = None) -> Column:
    text_struct = (F.struct(F.lit("mrkdwn").alias("type"), text.alias("text"),
                            F.lit(None).cast("boolean").alias("emoji")) if text is not None else F.lit(None))
    return F.struct(F.lit(kind).alias("type"), text_struct.alias("text"),
                    (accessory if accessory is not None else F.lit(None)).alias("accessory"),
                    (elements if elements is not None else F.lit(None)).alias("elements")).cast(_BLOCK)


def step_line(step: Column, status: Column) -> Column:
    """'*Step:* <step> - *Status:* <status>' with a check mark for success, a cross for failure."""
    marker = (F.when(status.contains("Succeeded"), " :white_check_mark:")
              .when(status.contains("Failed"), " :x:").otherwise(""))
    return F.concat(F.lit("*Step:* "), step, F.lit(" - *Status:* "), status, marker)


def report_payload(image_url: str | None = None, link: str = RUN_LINK) -> Column:
    """JSON text {"blocks": [...]} from columns pipeline, execution_arn, region, start_time,
    end_time and steps."""
    image = (F.struct(F.lit("image").alias("type"), F.lit(image_url).alias("image_url"),
                      F.lit("Workflow status").alias("alt_text")) if image_url else None)
    title = F.concat(F.lit("*"), F.col("pipeline"), F.lit(" Failure Report*\nRun: "),
                     F.col("execution_arn"))
    url = F.replace(F.replace(F.lit(link), F.lit("{region}"), F.coalesce("region", F.lit(""))),
                    F.lit("{arn}"), F.col("execution_arn"))
    button = F.array(F.struct(
        F.lit("button").alias("type"),
        F.struct(F.lit("plain_text").alias("type"), F.lit(BUTTON_TEXT).alias("text"),
                 F.lit(True).alias("emoji")).alias("text"),
        F.col("execution_arn").alias("value"), url.alias("url")))
    blocks = F.concat(
        F.array(_block("section", title, accessory=image),
                _block("section", F.concat(F.lit("*Start time:* "), F.col("start_time"))),
                _block("section", F.concat(F.lit("*End time:* "), F.col("end_time"))),
                _block("divider")),
        F.transform("steps", lambda s: _block("section", step_line(s["step"], s["status"]))),
        F.array(_block("divider"), _block("actions", elements=button)))
    return F.to_json(F.struct(blocks.alias("blocks")))


def failure_reports(runs: DataFrame, histories: DataFrame, status_by_type=STEP_STATUS,
                    image_url: str | None = None, link: str = RUN_LINK) -> DataFrame:
    """Reports for the given runs (execution_arn, region); runs without history get empty times
    and no steps."""
    states = with_states(histories.join(runs.select("execution_arn"), "execution_arn", "left_semi"))

    def last_time(types) -> Column:
        return F.array_max(F.filter("ev", lambda e: e["type"].isin(*types)))["ts"]

    per_run = states.select(
        "execution_arn", last_time(START_TYPES).alias("start_ts"), last_time(END_TYPES).alias("end_ts"),
        F.transform(step_results(status_by_type),
                    lambda s: F.struct(s["step"].alias("step"), s["status"].alias("status"))).alias("steps"))
    joined = runs.join(per_run, "execution_arn", "left").select(
        "execution_arn", "region",
        second_last_field("execution_arn").alias("pipeline"),
        F.coalesce(utc_text("start_ts"), F.lit("")).alias("start_time"),
        F.coalesce(utc_text("end_ts"), F.lit("")).alias("end_time"),
        F.coalesce("steps", F.array().cast("array<struct<step:string,status:string>>")).alias("steps"))
    return joined.select("execution_arn", "pipeline", "start_time", "end_time", "steps",
                         report_payload(image_url, link).alias("payload"))


def failure_report(status: DataFrame, histories: DataFrame, watch=WATCHED_PIPELINES,
                   status_by_type=STEP_STATUS) -> DataFrame:
    """One report per distinct failed watched run named in the status feed."""
    return failure_reports(failed_watched_runs(status, watch), histories, status_by_type)
