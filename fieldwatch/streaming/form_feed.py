"""The table of clean submissions, kept current as new and edited ones arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldwatch.operators.versions import best_rows
from fieldwatch.streaming.sinks import read_batches, write_batch
from fieldwatch.streaming.status_feed import places, read_feed, start

FORM_SCHEMA = ("path string, key string, todays_date string, submission_date timestamp, wid string, "
               "hhid string, fields_json string")
VERSION_ORDER = ("submission_date", "todays_date", "fields_json", "path", "wid", "hhid")


def start_form_refresh(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the latest version of the submissions in each batch; ``current_forms`` picks the latest of all."""
    def store(batch: DataFrame, number: int) -> None:
        write_batch(best_rows(batch, ["key"], VERSION_ORDER), table, number)

    columns = [c.split()[0] for c in FORM_SCHEMA.split(", ")]
    return start(feed.select(*columns).writeStream.foreachBatch(store), checkpoint, trigger)


def current_forms(spark: SparkSession, table: str) -> DataFrame:
    """One row per submission key: its latest version, however late or often it arrived."""
    return best_rows(read_batches(spark, table, FORM_SCHEMA), ["key"], VERSION_ORDER)


def clean_form_refresh_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                              table: str | None = None, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest version of every submission received so far."""
    table, checkpoint = places(spark, "current_forms", source, file_glob, table, checkpoint)
    feed = read_feed(spark, source, file_glob, max_files_per_trigger)
    start_form_refresh(feed, table, checkpoint).awaitTermination()
    return current_forms(spark, table)
