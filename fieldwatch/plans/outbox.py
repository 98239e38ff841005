"""The message outbox: finished messages waiting to be delivered.

Messages are rows (message_key, channel, payload) appended to a Parquet folder
partitioned by channel.  A message is appended only if its key is not already
there, so reruns and replayed stream batches never queue a message twice; the
check reads only the channel partitions being written (a handful of channel
names is all that reaches the driver).  A
separate sender delivers rows to the chat webhook or queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.session import shared_dir
from fieldwatch.sources import storage

MESSAGE_COLUMNS = ("message_key", "channel", "payload")
# Given to every read, as an outbox without messages has no file to take it from.
OUTBOX_SCHEMA = "message_key string, payload string, channel string"


def append_new_messages(messages: DataFrame, outbox: str) -> DataFrame:
    """Append messages whose key is new to the outbox; return the outbox rows of these keys."""
    spark = messages.sparkSession
    shared_dir(spark)
    batch = messages.select(*MESSAGE_COLUMNS).dropDuplicates(["message_key"])
    if storage.exists(spark, outbox):
        channels = [r["channel"] for r in batch.select("channel").distinct().collect()]
        known = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox).where(F.col("channel").isin(*channels)).select("message_key")
        batch = batch.join(known, "message_key", "left_anti")
    # The new rows are materialised before the append so the scan of the outbox
    # above does not see files of this write.
    batch = batch.checkpoint()
    batch.write.mode("append").partitionBy("channel").parquet(outbox)
    return (spark.read.schema(OUTBOX_SCHEMA).parquet(outbox)
            .join(messages.select("message_key").distinct(), "message_key", "left_semi")
            .select(*MESSAGE_COLUMNS))


def read_outbox(spark, outbox: str, channel: str | None = None) -> DataFrame:
    out = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox)
    if channel is not None:
        out = out.where(F.col("channel") == channel)
    return out.select(*MESSAGE_COLUMNS)
