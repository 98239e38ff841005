"""From raw documents to token ids: the corpus operators as a pipeline of stages.

Each stage takes (spark, docs, folder), where docs is what the stage before kept and folder
holds the tables.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.llm import digest_index, near_duplicates, pieces, queries, toxicity
from fieldwatch.llm.words import unused, word_count
from fieldwatch.session import work_path
from fieldwatch.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    [score] = unused(docs.columns, "score")
    scored = toxicity.score_documents(docs, queries.toxicity_model(spark, docs, folder), score)
    return scored.where(F.col(score) < 0.5).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of the documents with equal text, also if rows repeat an id or have none."""
    judged = digest_index.deduplicate(docs, work_path(spark, "digest_index", uuid.uuid4().hex))
    [digest] = unused(docs.columns, "digest")
    copies = judged.where("not kept").select(F.col("doc_id").alias("copy_id"), F.col("digest").alias("copy_digest"))
    copies = copies.toDF(*unused([*docs.columns, digest], "copy_id", "copy_digest"))
    same = F.col("doc_id").eqNullSafe(F.col(copies.columns[0])) & (F.col(digest) == F.col(copies.columns[1]))
    return (docs.withColumn(digest, digest_index.text_digest(F.col("text"))).join(copies, same, "left_anti")
            .dropDuplicates([digest]).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    dropped = near_duplicates.find_near_duplicates(docs).where("not kept").select("doc_id").checkpoint()
    return near_duplicates.without_ids(docs, dropped)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents so that sources reach their shares of words.

    Documents are not cut: the one where a source reaches its target goes in whole if at least half of it is wanted.
    """
    row, drawn, times, copy = unused(docs.columns, "row", "drawn", "times", "copy")
    copies = (queries.mix_documents(spark, docs, folder)
              .select(F.struct("doc_id", "source", "size").alias(drawn),
                      F.round(F.try_divide("taken", "size")).cast("int").alias(times)).where(F.col(times) > 0).distinct())
    # Rows that share an id, or have none, are told apart by source and size; those equal in all three share their fate.
    own = F.struct("doc_id", "source", word_count(F.col("text")).cast("bigint").alias("size"))
    return (docs.withColumn(row, own).join(copies, F.col(row).eqNullSafe(F.col(drawn)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every text by its token ids."""
    return pieces.encode_documents(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written before the next stage reads it."""
    docs = load(spark, folder, "documents")
    out = work_path(spark, "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
