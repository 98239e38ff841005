"""Daily snapshot history tables partitioned by run date.

A snapshot adds one copy of a table per day under ``run_date=<day>``.  Writing
uses dynamic partition overwrite, so a rerun replaces its own day and leaves the
other days untouched; Spark stages the new files before swapping the partition.
Lookups by day filter on the partition column, so only the chosen days' files
are listed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_snapshot(df: DataFrame, history: str, run_date: str) -> None:
    """Store ``df`` as the ``run_date`` partition of the history table at ``history``."""
    (df.withColumn("run_date", F.lit(run_date))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy("run_date").parquet(history))


def read_history(spark: SparkSession, history: str, schema: StructType) -> DataFrame:
    """The history table with ``run_date`` kept as text (no date inference on the partition)."""
    return spark.read.schema(StructType([*schema.fields, StructField("run_date", StringType())])).parquet(history)


def snapshot_lookup(history: DataFrame, run_dates, columns) -> DataFrame:
    """Rows of the chosen days (exact text), with ``run_date`` first and the chosen columns."""
    return history.where(F.col("run_date").isin(*run_dates)).select("run_date", *columns)
