"""Stream jobs bound to a folder of tables, reading ``status_changes`` or ``form_rows`` as the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.sources.storage import is_folder
from fieldwatch.sources.tables import load, table_path
from fieldwatch.streaming import failure_bursts, form_feed, status_feed, submission_counts

FEED = "status_changes"


def feed_place(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Folder that a stream watches for a table, and the name of the files it takes there (None: all).

    A table of several files is a folder of its own; one in a single file is picked from those beside it.
    """
    path = table_path(folder, table)
    return (path, None) if is_folder(spark, path) else (folder, f"{table}.parquet")


def failed_status_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Failure events of watched workflows, passed through a checkpointed stream."""
    return status_feed.failed_status_stream(spark, *feed_place(spark, folder, FEED), **options)


def status_event_dedup_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Status events without redeliveries, from a checkpointed stream."""
    return status_feed.status_event_dedup_stream(spark, *feed_place(spark, folder, FEED), **options)


def run_status_latest_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Latest status per run, upserted by a checkpointed stream."""
    return status_feed.run_status_latest_stream(spark, *feed_place(spark, folder, FEED), **options)


def run_status_hourly_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Hourly status counts per workflow from a checkpointed stream."""
    return status_feed.run_status_hourly_stream(spark, *feed_place(spark, folder, FEED), **options)


def failure_alert_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Failure-report messages for failed watched runs, queued once each."""
    source, file_glob = feed_place(spark, folder, FEED)
    return status_feed.failure_alert_stream(spark, source, lambda: load(spark, folder, "run_histories"), file_glob,
                                            **options)


def clean_form_refresh_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Latest version of every submission, kept current by a checkpointed stream."""
    return form_feed.clean_form_refresh_stream(spark, *feed_place(spark, folder, "form_rows"), **options)


def submission_counts_refresh(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Submissions per form file and visit date, kept current by a checkpointed stream."""
    return submission_counts.submission_counts_refresh(spark, *feed_place(spark, folder, "form_rows"), **options)


def failure_bursts_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Outages of watched workflows: failures that follow each other closely, from a checkpointed stream."""
    return failure_bursts.failure_bursts_stream(spark, *feed_place(spark, folder, FEED), **options)
