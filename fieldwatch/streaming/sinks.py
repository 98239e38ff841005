"""A table for ``foreachBatch`` that keeps one row per key.

Every micro-batch is written to a partition of its own, so its work follows the batch and not the
table.  A batch replayed after a failure replaces its partition and changes nothing.  The row that
counts for a key is picked when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Write the rows of micro-batch number ``batch``, replacing those of an earlier attempt."""
    (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all batches; ``schema`` is given because a table may have no file yet."""
    rows = spark.read.schema(schema).parquet(table)
    return rows.drop("batch")
