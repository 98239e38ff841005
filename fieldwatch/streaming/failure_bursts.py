"""Outages: failures of one workflow that follow each other closely, from the status feed.

The failures of bursts that may still change are kept from batch to batch.  Once the feed has moved on so far that
no event within the allowed lateness can reach a burst, its row is final and its failures are forgotten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwatch.operators.status import WATCHED_PIPELINES, is_watched_failure
from fieldwatch.streaming.sinks import write_batch
from fieldwatch.streaming.status_feed import places, read_feed, start

BURSTS = "state_machine_arn string, first_failure timestamp, last_failure timestamp, failures bigint"
# Times are microseconds.  A row without a workflow marks a batch, which may have left no failures.
OPEN = "state_machine_arn string, slot bigint, execution_arn string, first bigint, last bigint"
GAP, LATENESS = dt.timedelta(hours=24), dt.timedelta(days=3)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _with_bursts(failures: DataFrame, gap: int) -> DataFrame:
    """Add the start and end of each failure's burst.

    Failures in one slot, as long as the gap, belong together in any case.  Only slots are put in order, so a
    workflow with very many failures is no more work than the time it covers.
    """
    slots = failures.groupBy("state_machine_arn", "slot").agg(F.min("first").alias("slot_first"), F.max("last").alias("slot_last"))
    in_order = Window.partitionBy("state_machine_arn").orderBy("slot")
    opens = F.coalesce(F.col("slot_first") - F.lag("slot_last").over(in_order) > gap, F.lit(True))
    started = slots.withColumn("start", F.when(opens, F.col("slot_first"))).withColumn(
        "start", F.last("start", ignorenulls=True).over(in_order))
    ended = started.withColumn("end", F.max("slot_last").over(Window.partitionBy("state_machine_arn", "start")))
    return failures.join(ended.select("state_machine_arn", "slot", "start", "end"), ["state_machine_arn", "slot"])


def _bursts(failures: DataFrame) -> DataFrame:
    return (failures.groupBy("state_machine_arn", "start", "end").agg(F.count_distinct("execution_arn").alias("failures"))
            .select("state_machine_arn", F.timestamp_micros("start").alias("first_failure"),
                    F.timestamp_micros("end").alias("last_failure"), "failures"))


def _open_failures(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{OPEN}, batch int").parquet(f"{table}/open")


def start_failure_bursts(feed: DataFrame, table: str, checkpoint: str, gap: dt.timedelta = GAP,
                         lateness: dt.timedelta = LATENESS, watch=WATCHED_PIPELINES,
                         trigger: dict | None = None) -> StreamingQuery:
    """Store the final bursts of each batch, and the failures of those that may still change.

    The feed must come in the order of receipt.  Events received later than ``lateness`` after their time are left out.
    """
    width, late = _micros(gap), _micros(lateness)
    time = F.unix_micros("time")

    def store(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        new = (batch.where(is_watched_failure(watch) & (F.unix_micros("received_at") - time <= late))
               .select(F.col("detail.stateMachineArn").alias("state_machine_arn"), F.floor(time / width).alias("slot"),
                       F.col("detail.executionArn").alias("execution_arn"), time.alias("first"), time.alias("last")))
        if number:
            before = _open_failures(spark, table).where((F.col("batch") == number - 1) & F.col("state_machine_arn").isNotNull())
            new = new.unionByName(before.drop("batch"))
        failures = (new.groupBy("state_machine_arn", "slot", "execution_arn")
                    .agg(F.min("first").alias("first"), F.max("last").alias("last")))
        received = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        final = F.lit(False) if received is None else F.col("end") + width < received - late
        judged = _with_bursts(failures, width)
        write_batch(_bursts(judged.where(final)), f"{table}/final", number)
        marker = spark.createDataFrame([(None,) * 5], OPEN)
        write_batch(judged.where(~final).select(*marker.columns).unionByName(marker), f"{table}/open", number)

    return start(feed.writeStream.foreachBatch(store), checkpoint, trigger)


def failure_bursts(spark: SparkSession, table: str, gap: dt.timedelta = GAP) -> DataFrame:
    """All bursts as they stand: the final ones, and those that later events may still extend or join."""
    final = spark.read.schema(f"{BURSTS}, batch int").parquet(f"{table}/final").drop("batch")
    kept = _open_failures(spark, table)
    last = kept.agg(F.max("batch")).first()[0]
    still_open = kept.where((F.col("batch") == last) & F.col("state_machine_arn").isNotNull())
    return final.unionByName(_bursts(_with_bursts(still_open, _micros(gap))))


def failure_bursts_stream(spark: SparkSession, source: str, file_glob: str | None = None, table: str | None = None,
                          checkpoint: str | None = None, gap: dt.timedelta = GAP, lateness: dt.timedelta = LATENESS,
                          watch=WATCHED_PIPELINES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of failures in the events received so far."""
    table, checkpoint = places(spark, "failure_bursts", source, file_glob, table, checkpoint)
    feed = read_feed(spark, source, file_glob, max_files_per_trigger)
    start_failure_bursts(feed, table, checkpoint, gap, lateness, watch).awaitTermination()
    return failure_bursts(spark, table, gap)
