"""Importance resampling: draw the documents that look most like a target corpus.

Texts are reduced to hashed n-grams of words.  Separators are collapsed to single spaces, so an n-gram is one span
of the text: an overlapped scan for runs of n words finds all spans, and their checksums pick the buckets.
The log ratio of target to corpus frequency of its buckets weighs a document, and Gumbel noise on the
weights turns "take the highest" into sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.llm.near_duplicates import chunks
from fieldwatch.session import shared_dir

# ASCII letters in lower case, digits and all other characters from U+0080 on form words; the rest separates them.
_WORD_BYTES = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 0x20 for b in range(256))


def span_pattern(n: int) -> regex.Pattern:
    """Runs of ``n`` whole words in a text with single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def hashed_spans(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every n-gram."""
    words = text.translate(PLAIN).split()
    line = b" ".join(words)
    found = [crc32(m[0]) % buckets for p in patterns for m in p.finditer(line, overlapped=True)]
    return len(words), np.array(found, "<u4")


def features(docs: DataFrame, n: int, buckets: int) -> DataFrame:
    """doc_id, n_words, n_features and the buckets of all runs of 1 to ``n`` words, as 32-bit numbers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [span_pattern(k) for k in range(1, n + 1)]
        for batch in batches:
            done = 0
            for texts in chunks(batch["text"].to_pylist()):
                found = [hashed_spans(t, patterns, buckets) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(texts)), pa.array([w for w, _ in found], pa.int64()),
                     pa.array([len(f) for _, f in found], pa.int64()), pa.array([f.tobytes() for _, f in found], pa.binary())],
                    ["doc_id", "n_words", "n_features", "features"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id bigint, n_words bigint, n_features bigint, features binary")


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4")


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of ``found`` fall into each bucket; every task adds up its own first."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch["features"]), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in (found.select("features").mapInArrow(rows, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    buckets = len(corpus)
    ratio = ((target + 1.0) * (corpus.sum() + buckets)) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """``found`` with weight, the mean gain of a document's features rounded down, in place of its features."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n_features"].to_numpy()
            sums = np.r_[0, np.cumsum(gains[_numbers(batch["features"])])]
            ends = np.cumsum(n)
            weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], batch["n_features"], pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return found.mapInArrow(rows, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that the seed and the id decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, n: int = 2, buckets: int = 10_000, min_words: int = 20,
             percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, favouring those like ``target``.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored.  Returns one row per document: doc_id,
    n_words, n_features, weight, score and rank, which counts the drawn ones from 1 on and is null for the
    others.  A null text has no words, and a document without features has weight 0.  Equal scores
    go to the smaller doc_id, null last; rows that repeat an id get one place each.  With an empty target all buckets
    are smoothed alike.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    found = features(docs, n, buckets).checkpoint()
    wanted = features(target.select(F.lit(0).alias("doc_id"), "text"), n, buckets)
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))
    scored = (weigh(found, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
              .withColumn("fit", F.col("n_words") >= min_words).checkpoint())
    # Scores are whole numbers within narrow bounds: places are counted per score first, then among equal ones.
    counts = scored.where("fit").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(F.col("score").desc())) - F.col("n")
    wanted_n = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    levels = counts.select("score", before.alias("before"), wanted_n.alias("wanted"))
    among = F.row_number().over(Window.partitionBy("score").orderBy(F.col("fit").desc(), F.col("doc_id").asc_nulls_last()))
    place = F.col("before") + among
    return (scored.join(levels, "score", "left").withColumn("place", place)
            .select("doc_id", "n_words", "n_features", "weight", "score",
                    F.when(F.col("fit") & (F.col("place") <= F.col("wanted")), F.col("place")).alias("rank")))
