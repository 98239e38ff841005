"""Daily chat digests: submissions per form and anomaly progress.

A digest is one message row (message_key, channel, payload).  Its parts (title,
totals, tables, link) are small one-row DataFrames that are stacked and joined
into the message text with one global aggregation, ordered by part number; the
inputs they summarise are aggregated in Spark beforehand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.dates import to_utc_datetime
from fieldwatch.functions.texttable import text_table

DIGEST_CHANNEL = "digests"
# Where the full anomaly report is published; shown as the digest's last line.
ANOMALY_REPORT_LINK = "https://reports.example.org/anomalies/anomalies_report.html"


def _part(df: DataFrame, number: int, text: Column) -> DataFrame:
    return df.select(F.lit(number).alias("part"), text.alias("text"))


def assemble(parts: list[DataFrame], message_key: str, channel: str = DIGEST_CHANNEL) -> DataFrame:
    """Join (part, text) rows in part order into one message with a JSON payload {"text": ...}."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "text"))),
                                    lambda x: x["text"]), "")
    return stacked.agg(text.alias("text")).select(
        F.lit(message_key).alias("message_key"), F.lit(channel).alias("channel"),
        F.to_json(F.struct(F.col("text").alias("text"))).alias("payload"))


def _fenced(table: DataFrame, number: int, before: str, after: str = "") -> DataFrame:
    return _part(table, number, F.concat(F.lit(before + "```\n"), F.col("table"), F.lit("\n```" + after)))


def form_submission_digest(summary: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Digest of active form files: fid, total, today, past seven days, most recent first."""
    day = to_utc_datetime(as_of).date().isoformat()
    columns = ["fid", "submissions_total", "submissions_today", "submissions_p7d"]
    table = text_table(summary, columns, [-F.col("submissions_p7d"), F.col("path")])
    title = f"*{day} Daily Form Updates (with submissions past 7 days):*\n"
    return assemble([_fenced(table, 0, title)], f"form_digest:{day}")


def anomaly_digest(burn: DataFrame, completion: DataFrame, top_types: DataFrame, top_workers: DataFrame,
                   as_of: str | dt.datetime, report_link: str = ANOMALY_REPORT_LINK) -> DataFrame:
    """Digest with anomaly totals and burn rate, completion per form and the two top-ten lists.

    Each input summary feeds exactly one part, so its plan appears once in the
    message's plan.
    """
    day = to_utc_datetime(as_of).date().isoformat()
    totals = F.concat(
        F.lit(f"*{day} Daily Anomalies Updates:*\n\nTotal anomalies: "),
        F.col("anomalies").cast("string"),
        F.lit("\nTotal resolved: "), F.col("resolved").cast("string"),
        F.lit("\nAnomalies Burn Rate: "), F.coalesce(F.col("burn_rate"), F.lit("n/a")), F.lit("\n\n"))
    parts = [
        _part(burn, 0, totals),
        _fenced(text_table(completion, ["form_id", "anomalies", "resolved", "completion"], [F.col("form_id")]),
                1, ""),
        _fenced(text_table(top_types, ["anomalies_id", "anomalies"], [F.col("rank")]),
                2, "\n\n*Most frequent anomaly types*\n"),
        _fenced(text_table(top_workers, ["anomalies_reports_to_wid", "anomalies"], [F.col("rank")]),
                3, "\n\n*Workers with most anomalies reported to them*\n",
                f"\n\nDetails: {report_link}"),
    ]
    return assemble(parts, f"anomaly_digest:{day}")
