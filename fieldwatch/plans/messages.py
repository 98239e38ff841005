"""Jobs that queue messages: the two daily digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.operators import anomalies, digests, submissions
from fieldwatch.plans.outbox import append_new_messages
from fieldwatch.session import source_tag, work_path
from fieldwatch.sources.tables import load


def default_outbox(spark: SparkSession, folder: str) -> str:
    """The outbox used when none is given: one per input folder below the shared folder."""
    return work_path(spark, "outbox", source_tag(folder))


def form_submission_digest(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF,
                           outbox: str | None = None) -> DataFrame:
    """Queue the daily form digest for ``as_of`` once; returns its outbox row."""
    summary = submissions.submission_summary(load(spark, folder, "form_rows"), load(spark, folder, "form_files"),
                                             as_of)
    message = digests.form_submission_digest(summary, as_of)
    return append_new_messages(message, outbox or default_outbox(spark, folder))


def anomaly_digest(spark: SparkSession, folder: str, as_of=submissions.DEFAULT_AS_OF,
                   outbox: str | None = None) -> DataFrame:
    """Queue the daily anomaly digest for ``as_of`` once; returns its outbox row."""
    detected = load(spark, folder, "anomaly_detections")
    resolved = load(spark, folder, "anomaly_resolutions")
    message = digests.anomaly_digest(
        anomalies.anomaly_burn_rate(detected, resolved), anomalies.anomaly_completion(detected, resolved),
        anomalies.top_anomaly_types(detected), anomalies.top_anomaly_workers(detected), as_of)
    return append_new_messages(message, outbox or default_outbox(spark, folder))
