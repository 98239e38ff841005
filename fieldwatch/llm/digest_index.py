"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of (digest, keep_id), bucketed and sorted by digest,
so that a new batch is compared with it by a sort-merge join that never moves the
index.  Digests the index lacks are appended; the index is never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.session import shared_dir
from fieldwatch.sources.storage import exists


def text_digest(text: Column) -> Column:
    """SHA-256 of the unchanged UTF-8 text as 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def open_index(spark: SparkSession, path: str, buckets: int) -> tuple[str, int]:
    """Name the index at ``path`` in this session's catalog, creating one with ``buckets`` buckets if there is none.

    An index is only found by the number of buckets it was written with, so that number is stored beside it.
    """
    layout = f"{path}/layout"
    if exists(spark, f"{layout}/_SUCCESS"):
        buckets = spark.read.schema("buckets int").json(layout).first().buckets
    else:
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").json(layout)
    name = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(f"""CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                  LOCATION '{path}/digests'""")
    return name, buckets


def deduplicate(docs: DataFrame, index_path: str, buckets: int | None = None) -> DataFrame:
    """Add the batch ``docs`` (doc_id, text) to the index and tell which rows stay.

    Returns one row per input row: doc_id, digest, keep_id, group_size (equal texts in
    the batch) and kept.  Of equal texts new to the index the largest doc_id stays.  A text
    the index already holds stays with the document that brought it, so repeating a batch
    changes nothing.  Rows that repeat the kept doc_id are all marked as kept.  A null doc_id
    stays only in a group without any other, and then shows as kept.  Other columns are ignored.
    An empty batch gives no rows.  ``buckets`` counts for a new index only; an existing one keeps its own number.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    groups = (digests.groupBy("digest")
              .agg(F.max("doc_id").alias("newest_id"), F.count(F.lit(1)).alias("group_size")))
    index, buckets = open_index(spark, index_path, buckets)
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    # Dealt like the index, so that every task writes one bucket.
    (fresh.select("digest", F.col("newest_id").alias("keep_id")).repartition(buckets, "digest")
     .write.insertInto(index))
    spark.catalog.refreshTable(index)
    # Written down so that the join below reads plain exchanges, whose large keys Spark can split.
    known = (groups.join(spark.table(index).hint("merge"), "digest")
             .select("digest", "keep_id", "group_size").checkpoint())
    spark.sql(f"DROP TABLE {index}")   # an external table: its files stay
    return (digests.join(known, "digest")
            .select("doc_id", "digest", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))
