"""Streaming jobs over the workflow status-change feed.

The feed is a folder of Parquet files that grows as events arrive; each job
reads it with a file stream source and keeps its progress in a checkpoint, so a
restarted job continues where it stopped; ``max_files_per_trigger`` bounds the
files taken per micro-batch when a large backlog arrives.

Every job comes in two forms.  ``start_...`` starts the stream and returns the running query, with any
trigger: by default it takes what has arrived and stops; ``{"processingTime": "1 minute"}`` goes on until
the query is stopped.  The job named ``..._stream`` processes what has arrived, waits, and returns the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwatch.functions.dates import utc_hour
from fieldwatch.functions.text import last_field
from fieldwatch.operators.reports import failure_reports
from fieldwatch.operators.status import WATCHED_PIPELINES, is_status_change, is_watched_failure
from fieldwatch.operators.versions import best_rows
from fieldwatch.plans.outbox import MESSAGE_COLUMNS, OUTBOX_SCHEMA
from fieldwatch.session import source_tag, work_path
from fieldwatch.streaming.sinks import read_batches, write_batch


def read_feed(spark: SparkSession, source: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a streaming DataFrame (schema taken from the files present)."""
    batch_reader = spark.read
    stream_reader = spark.readStream
    if file_glob:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        stream_reader = stream_reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream_reader = stream_reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream_reader.schema(batch_reader.parquet(source).schema).parquet(source)


def places(spark: SparkSession, job: str, source: str, file_glob: str | None, output: str | None,
           checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders, by default the same ones for a source in every session."""
    state = work_path(spark, "streams", f"{job}-{source_tag(f'{source}|{file_glob}')}")
    return output or f"{state}/table", checkpoint or f"{state}/progress"


def start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


FAILED_SCHEMA = ("id string, execution_arn string, state_machine_arn string, time timestamp, "
                 "received_at timestamp")


def start_failed_status(feed: DataFrame, output: str, checkpoint: str, watch=WATCHED_PIPELINES,
                        trigger: dict | None = None) -> StreamingQuery:
    """Pass failure events of watched workflows (redeliveries kept) to a Parquet folder.

    The file sink commits each batch with the checkpoint, so a restart neither loses nor repeats rows.
    """
    events = feed.where(is_watched_failure(watch)).select(
        "id", F.col("detail.executionArn").alias("execution_arn"),
        F.col("detail.stateMachineArn").alias("state_machine_arn"), "time", "received_at")
    return start(events.writeStream.format("parquet").option("path", output), checkpoint, trigger)


def failed_status_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                         output: str | None = None, checkpoint: str | None = None,
                         watch=WATCHED_PIPELINES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Failure events of watched workflows received so far."""
    output, checkpoint = places(spark, "failed_status", source, file_glob, output, checkpoint)
    feed = read_feed(spark, source, file_glob, max_files_per_trigger)
    start_failed_status(feed, output, checkpoint, watch).awaitTermination()
    return spark.read.schema(FAILED_SCHEMA).parquet(output)


ARRIVAL_SCHEMA = ("id string, source string, detail_type string, time timestamp, execution_arn string, "
                  "status string, received_at timestamp")
ARRIVAL_ORDER = ("received_at", "time", "status", "execution_arn", "source", "detail_type")


def start_first_arrivals(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the first arrival of every event id in each batch; ``first_arrivals`` picks the first of all."""
    events = feed.select("id", "source", "detail_type", "time", F.col("detail.executionArn").alias("execution_arn"),
                         F.col("detail.status").alias("status"), "received_at")

    def store(batch: DataFrame, number: int) -> None:
        write_batch(best_rows(batch, ["id"], ARRIVAL_ORDER, least=True), table, number)

    return start(events.writeStream.foreachBatch(store), checkpoint, trigger)


def first_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """Each event once: the arrival that is smallest by time of receipt, whatever batch it came in."""
    return best_rows(read_batches(spark, table, ARRIVAL_SCHEMA), ["id"], ARRIVAL_ORDER, least=True)


def status_event_dedup_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                              table: str | None = None, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Status events received so far, without redeliveries."""
    table, checkpoint = places(spark, "first_arrivals", source, file_glob, table, checkpoint)
    feed = read_feed(spark, source, file_glob, max_files_per_trigger)
    start_first_arrivals(feed, table, checkpoint).awaitTermination()
    return first_arrivals(spark, table)


LATEST_SCHEMA = ("execution_arn string, state_machine_arn string, status string, "
                 "start_time timestamp, stop_time timestamp, updated_at timestamp")


def _latest(rows: DataFrame) -> DataFrame:
    """The latest status per run: greatest event time, then one other than RUNNING, then the greatest status."""
    return best_rows(rows, ["execution_arn"], ["updated_at", F.col("status") != "RUNNING", "status"])


def start_latest_status(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the latest status of the runs in each batch; ``latest_status`` picks the latest of all."""
    def store(batch: DataFrame, number: int) -> None:
        write_batch(_latest(batch.where(is_status_change()).select(
            F.col("detail.executionArn").alias("execution_arn"),
            F.col("detail.stateMachineArn").alias("state_machine_arn"),
            F.col("detail.status").alias("status"),
            F.timestamp_millis("detail.startDate").alias("start_time"),
            F.timestamp_millis("detail.stopDate").alias("stop_time"),
            F.col("time").alias("updated_at"))), table, number)

    return start(feed.writeStream.foreachBatch(store), checkpoint, trigger)


def latest_status(spark: SparkSession, table: str) -> DataFrame:
    """One row per run with its latest status; late events count only if they are newer."""
    return _latest(read_batches(spark, table, LATEST_SCHEMA))


def run_status_latest_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                             table: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest status of every run seen so far."""
    table, checkpoint = places(spark, "latest_status", source, file_glob, table, checkpoint)
    feed = read_feed(spark, source, file_glob, max_files_per_trigger)
    start_latest_status(feed, table, checkpoint).awaitTermination()
    return latest_status(spark, table)


HOURLY_SCHEMA = "pipeline string, hour timestamp, status string, events bigint"
HOURLY_KEYS = ["pipeline", "hour", "status"]


def start_hourly_counts(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count distinct status events per (pipeline, UTC hour, status).

    Redeliveries are dropped by streaming deduplication on (event id, group) and the counts are a streaming
    aggregation, both kept in the state store with no watermark, so events count however late they arrive.
    Each batch stores the counts it changed.  Use the RocksDB state store for long-running feeds.
    """
    counts = (feed.where(is_status_change())
              .select("id", last_field("detail.stateMachineArn").alias("pipeline"),
                      utc_hour("time").alias("hour"), F.col("detail.status").alias("status"))
              .dropDuplicates(["id", *HOURLY_KEYS])
              .groupBy(*HOURLY_KEYS).agg(F.count(F.lit(1)).alias("events")))
    return start(counts.writeStream.outputMode("update").foreachBatch(lambda b, n: write_batch(b, table, n)),
                 checkpoint, trigger)


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts as they stand: they only grow, so the greatest is the last."""
    return read_batches(spark, table, HOURLY_SCHEMA).groupBy(*HOURLY_KEYS).agg(F.max("events").alias("events"))


def run_status_hourly_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                             table: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of distinct status events received so far."""
    table, checkpoint = places(spark, "hourly_counts", source, file_glob, table, checkpoint)
    feed = read_feed(spark, source, file_glob, max_files_per_trigger)
    start_hourly_counts(feed, table, checkpoint).awaitTermination()
    return hourly_counts(spark, table)


def start_failure_alerts(feed: DataFrame, histories: Callable[[], DataFrame], outbox: str, checkpoint: str,
                         watch=WATCHED_PIPELINES, trigger: dict | None = None) -> StreamingQuery:
    """Queue one failure-report message per failed watched run.

    Stream state remembers the runs already reported, so redeliveries and restarts queue nothing twice.
    ``histories`` is called in every batch and thus sees files that arrived after the start.  The
    ``outbox`` folder belongs to this stream: its messages lie in one partition per batch.
    """
    runs = (feed.where(is_watched_failure(watch))
            .select(F.col("detail.executionArn").alias("execution_arn"), "region")
            .dropDuplicates(["execution_arn"]))

    def queue(batch: DataFrame, number: int) -> None:
        write_batch(failure_reports(batch, histories()).select(
            F.col("execution_arn").alias("message_key"), "payload", F.lit("alerts").alias("channel")), outbox, number)

    return start(runs.writeStream.foreachBatch(queue), checkpoint, trigger)


def failure_alert_stream(spark: SparkSession, source: str, histories: Callable[[], DataFrame],
                         file_glob: str | None = None, outbox: str | None = None, checkpoint: str | None = None,
                         watch=WATCHED_PIPELINES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Failure-report messages of the failed watched runs received so far."""
    outbox, checkpoint = places(spark, "alert_messages", source, file_glob, outbox, checkpoint)
    feed = read_feed(spark, source, file_glob, max_files_per_trigger)
    start_failure_alerts(feed, histories, outbox, checkpoint, watch).awaitTermination()
    return read_batches(spark, outbox, OUTBOX_SCHEMA).select(*MESSAGE_COLUMNS)
