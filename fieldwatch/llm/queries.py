"""The corpus operators applied to a folder of tables.

Every function takes (spark, folder) and covers the whole table.  Results are digests: ids, counts
and verdicts; the operators themselves also give texts, spans and files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.llm import (alignment, digest_index, licenses, mixing, near_duplicates, packing, pieces, quality, resampling,
                            shards, token_files, toxicity, url_templates)
from fieldwatch.llm.words import word_count
from fieldwatch.session import work_path
from fieldwatch.sources.tables import load


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each of ``docs`` (doc_id, source, text).

    Documents labelled as good are drawn twice as eagerly as unlabelled ones, bad ones half as eagerly.
    """
    labels = load(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    quality_weight = F.when(F.col("good") == 1, 2.0).when(F.col("good") == 0, 0.5).otherwise(1.0)
    return mixing.mix_sources(sized.join(labels, "doc_id", "left").withColumn("quality", quality_weight))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return mix_documents(spark, load(spark, folder, "documents"), folder)


def deduplicate_exact(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of equal text that stays, from a new digest index."""
    index = work_path(spark, "digest_index", uuid.uuid4().hex)
    return (digest_index.deduplicate(load(spark, folder, "documents"), index)
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, on pairs of words at a similarity of 0.8."""
    return near_duplicates.find_near_duplicates(load(spark, folder, "documents"), words=2)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts; short or very repetitive documents fail whatever the other rules say."""
    judged = quality.judge_quality(load(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"),
                         "n_lines", "stop_words")


def shard_documents(spark: SparkSession, folder: str, n: int = 40) -> DataFrame:
    """Shard and place of every document, with shards near equal in bytes.

    A document weighs its text in UTF-8 plus 16 bytes for its record header.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    crc = F.coalesce(F.crc32(F.encode("text", "utf-8")), F.lit(0)).cast("bigint")
    docs = load(spark, folder, "documents").select("doc_id", "text", size.alias("size"), crc.alias("text_crc32"))
    return (shards.shard_documents(docs, n, F.col("size"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json",
                      end_id: int = 2) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from newly written token files."""
    path = work_path(spark, "token_files", uuid.uuid4().hex)
    token_files.write_token_files(load(spark, folder, "documents"), path, tokenizer_file(tokenizer), end_id)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", (F.octet_length("ids") / token_files.PLANES).cast("bigint").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is never learned from, so that scores can be checked on it."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "utf-8")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Model:
    """Fit the grammar on the labelled documents that are not held out."""
    labels = load(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.fit(docs, labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encode_pieces(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document in SentencePiece ids and back: number and hash of the ids, and whether the text returned."""
    path = tokenizer_file(model)
    docs = load(spark, folder, "documents").select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("before"))
    encoded = pieces.encode_documents(docs, path).withColumns(
        {"n_pieces": F.size("ids"), "ids_hash": F.xxhash64("ids")})
    return pieces.decode_documents(encoded, path).select(
        "doc_id", "n_pieces", "ids_hash", (F.xxhash64("text") == F.col("before")).alias("restored"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url.

    The number in a page's path names the document made from it, whose quality label serves as the page's.
    """
    labels = load(spark, folder, "labels").select(F.col("doc_id").alias("number"), (1 - F.col("quality")).alias("bad"))
    number = F.try_to_number(F.regexp_extract("url", r"/(\d{1,18})(?:[/.?#]|$)", 1), F.lit("9" * 18)).cast("bigint")
    pages = load(spark, folder, "pages").select("page_id", "url", number.alias("number"))
    return url_templates.judge_urls(pages.join(labels, "number", "left"), URL_RULES)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan_licenses(load(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json", capacity: int = 2048) -> DataFrame:
    """Place and checksum of every piece of all documents in packed sequences."""
    pieces_found = packing.token_pieces(load(spark, folder, "documents"), tokenizer_file(tokenizer), capacity)
    # The ids themselves need not travel to their sequence here.
    return packing.place_pieces(pieces_found.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words resemble the benchmark's."""
    drawn = resampling.resample(load(spark, folder, "documents"), load(spark, folder, "benchmark"), n=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def align_tokenizers(spark: SparkSession, folder: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    return alignment.compare_tokenizers(load(spark, folder, "documents"), tokenizer_file(a), tokenizer_file(b))
