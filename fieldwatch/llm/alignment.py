"""Aligning two tokenizers: which of their tokens cover the same bytes, and which pairs are usual in a corpus.

A and B cut the same text into tokens that end at different bytes.  Merging both lists of ends gives the spans that lie
in one token of each, so every span links one A token with one B token; where both end, a group of tokens closes.
The merge is divided along its path: binary searches on diagonals give pieces of equal work, which
are merged independently, and groups that cross a piece boundary are joined afterwards.

How many documents hold a pair is counted over the whole corpus.  Texts are handled in blocks that refer to a short list
of their distinct pairs, so only these lists meet the counts, not every single link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldwatch.llm.byte_pairs import BytePairs, Pieces, byte_pairs, pieces
from fieldwatch.session import shared_dir, work_path

BLOCK_BYTES = 2 << 20     # text of a block; a longer document is a block of its own
PIECE_ENDS = 1 << 16      # token ends merged in one piece


def path_point(a: np.ndarray, b: np.ndarray, diagonal: int) -> tuple[int, int]:
    """How many of the first ``diagonal`` ends, merged in order, come from ``a`` and from ``b``.

    Equal ends stay on one side of the point, so it may lie one further.
    """
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        i = (low + high) // 2
        if a[i] <= b[diagonal - i - 1]:
            low = i + 1
        else:
            high = i
    i, j = low, diagonal - low
    return (i, j + 1) if i and j < len(b) and a[i - 1] == b[j] else (i, j)


def merge_piece(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct end of two pieces: the A and the B token that the span before it lies in, and whether both end."""
    ends = np.union1d(a, b)
    in_a, in_b = np.searchsorted(a, ends), np.searchsorted(b, ends)
    both = np.isin(ends, a, assume_unique=True) & np.isin(ends, b, assume_unique=True)
    return in_a, in_b, both


@dataclass(frozen=True)
class Alignment:
    """Aligned tokens of some texts, one after the other; ``*_doc`` holds the text of each token or link."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_doc: np.ndarray
    b_doc: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    link_a: np.ndarray      # position in a_ids
    link_b: np.ndarray
    groups: np.ndarray      # number of groups of each text


def align_texts(texts: list[str | None], a: BytePairs, b: Pieces) -> Alignment:
    """Align the tokens of ``texts``, each with a space before it.

    A text that is null or empty, or that B does not give back byte for byte, has no tokens.
    """
    ids: tuple[list, list] = ([], [])
    for text in texts:
        of_a = of_b = []
        if text:
            of_b = b.encode(text)
            if b"".join(map(b.tokens.__getitem__, of_b)) == b" " + text.encode():
                of_a = a.encode(" " + text)
            else:
                of_b = []
        ids[0].append(np.array(of_a, np.int64))
        ids[1].append(np.array(of_b, np.int64))
    a_ids, b_ids = np.concatenate(ids[0]), np.concatenate(ids[1])
    a_doc, b_doc = (np.repeat(np.arange(len(texts)), [len(x) for x in side]) for side in ids)
    # Both sides cover the same bytes of every text, so ends can be counted over all texts.
    a_end, b_end = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
    found, i, j, diagonal = [], 0, 0, 0
    while i < len(a_end) or j < len(b_end):
        diagonal = min(diagonal + PIECE_ENDS, len(a_end) + len(b_end))
        to_i, to_j = path_point(a_end, b_end, diagonal)
        in_a, in_b, both = merge_piece(a_end[i:to_i], b_end[j:to_j])
        found.append((in_a + i, in_b + j, both))
        i, j = to_i, to_j
    link_a, link_b, both = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    both = both.astype(bool)
    # A link's group is the number of groups closed before it, in whatever piece that happened.
    group = np.cumsum(both) - both
    a_group, b_group = np.empty(len(a_ids), np.int64), np.empty(len(b_ids), np.int64)
    a_group[link_a], b_group[link_b] = group, group
    return Alignment(a_ids, b_ids, a_doc, b_doc, a_group, b_group, link_a, link_b,
                     np.bincount(a_doc[link_a[both]], minlength=len(texts)))


def group_texts(aligned: Alignment) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    n_docs = len(aligned.groups)
    # In each group the A tokens come first: a token moves behind those of the other side that precede it.
    order = np.argsort(np.r_[2 * aligned.a_group, 2 * aligned.b_group + 1], kind="stable")
    ids = np.r_[aligned.a_ids, aligned.b_ids][order]
    place = np.r_[2 * aligned.a_group, 2 * aligned.b_group + 1][order]
    doc = np.r_[aligned.a_doc, aligned.b_doc][order]
    last = np.r_[place[1:] != place[:-1], True][:len(place)]
    kind = np.where(last, 1 + place % 2, 0)   # followed by a comma, a bar or a semicolon
    size = int(ids.max(initial=0)) + 1
    wanted, at = np.unique(kind * size + ids, return_inverse=True)
    written = [b"%d%c" % (x % size, b",|;"[x // size]) for x in wanted.tolist()]
    ends = np.searchsorted(doc, np.arange(n_docs + 1))
    at = at.tolist()
    return [b"".join(map(written.__getitem__, at[x:y]))[:-1] for x, y in zip(ends.tolist(), ends[1:].tolist())]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts in lists that hold about ``BLOCK_BYTES`` of text."""
    ids: list = []
    texts: list = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= BLOCK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """doc_id and groups (the ids of A and of B that cover the same bytes) of every row of ``docs`` (doc_id, text)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            aligned = align_texts(texts, byte_pairs(a_path), pieces(b_path))
            n = int(aligned.groups.sum())
            sides = [pa.ListArray.from_arrays(pa.array(np.searchsorted(group, np.arange(n + 1)), pa.int32()), pa.array(x, pa.int32()))
                     for group, x in ((aligned.a_group, aligned.a_ids), (aligned.b_group, aligned.b_ids))]
            groups = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(aligned.groups)], pa.int32()),
                                              pa.StructArray.from_arrays(sides, ["a", "b"]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), groups], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id bigint, groups array<struct<a:array<int>,b:array<int>>>")


# One row per block.  The lists of documents have one entry each.  A document's distinct pairs are references to
# ``pairs``, whose ``docs`` counts the documents of the block; ``times`` holds how many links each one stands for.
_NUMBERS = pa.list_(pa.int64())
BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", _NUMBERS), ("n_a", _NUMBERS), ("n_b", _NUMBERS), ("n_groups", _NUMBERS),
    ("n_links", _NUMBERS), ("n_pairs", _NUMBERS), ("groups_sha256", pa.list_(pa.string())), ("references", pa.binary()),
    ("times", pa.binary()), ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())])))])
PER_DOC = ("n_a", "n_b", "n_groups", "n_links")
RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")


def squeeze(numbers: np.ndarray) -> bytes:
    """32-bit numbers as compressed differences, with their high bytes together."""
    steps = np.diff(numbers.astype("<u4"), prepend=np.uint32(0))
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes())


def expand(data: bytes) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def block_row(part: int, block: int, ids: list, aligned: Alignment) -> dict:
    """A row of ``BLOCK`` for some aligned documents."""
    n = len(ids)
    doc = aligned.a_doc[aligned.link_a]
    link = aligned.a_ids[aligned.link_a] << 32 | aligned.b_ids[aligned.link_b]
    pairs, at = np.unique(link, return_inverse=True)
    held, times = np.unique(doc * max(1, len(pairs)) + at, return_counts=True)
    holder, reference = np.divmod(held, max(1, len(pairs)))
    docs = np.bincount(reference, minlength=len(pairs))
    return {"part": part, "block": block, "doc_ids": ids, "n_a": np.bincount(aligned.a_doc, minlength=n),
            "n_b": np.bincount(aligned.b_doc, minlength=n), "n_groups": aligned.groups, "n_links": np.bincount(doc, minlength=n),
            "n_pairs": np.bincount(holder, minlength=n),
            "groups_sha256": [sha256(g).hexdigest() if g else "" for g in group_texts(aligned)],
            "references": squeeze(reference), "times": squeeze(times),
            "pairs": [{"a": p >> 32, "b": p & 0xFFFFFFFF, "docs": d} for p, d in zip(pairs.tolist(), docs.tolist())]}


def compare_tokenizers(docs: DataFrame, a_path: str, b_path: str, store: str | None = None) -> DataFrame:
    """How the tokens of A and B meet in every document, and how usual its pairs are in all ``docs`` (doc_id, text).

    A is a byte-level vocabulary, B a SentencePiece one.  A link is an A token and a B token that share bytes;
    its count is the number of documents that hold its pair of ids linked.  Returns doc_id, n_a, n_b (tokens), n_groups,
    n_links, n_best (links whose count no other partner of their A id exceeds), count_sum (over all links) and
    groups_sha256, the hash of the groups written as ``a1,a2|b1;a3|b2,b3``.  A text that is null or empty, or that B does not give
    back byte for byte, has zeros and an empty hash.  Repeated rows count as documents of their own; other
    columns are ignored; an empty table gives no rows.  The blocks are written to the new folder ``store``.
    """
    spark = docs.sparkSession
    shared_dir(spark)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for k, (ids, texts) in enumerate(blocks(batches)):
            aligned = align_texts(texts, byte_pairs(a_path), pieces(b_path))
            yield pa.RecordBatch.from_pylist([block_row(part, k, ids, aligned)], BLOCK)

    store = store or work_path(spark, "token_links", uuid4().hex)
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .mapInArrow(rows, from_arrow_schema(BLOCK)).write.parquet(store))
    stored = spark.read.parquet(store)
    counts = (stored.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("docs").alias("docs"))
              .withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a"))))
    known = (stored.select("part", "block", F.posexplode("pairs").alias("at", "pair"))
             .select("part", "block", "at", "pair.a", "pair.b").join(counts, ["a", "b"])
             .groupBy("part", "block").agg(F.array_sort(F.collect_list(F.struct("at", "docs", "best"))).alias("known"))
             .select("part", "block", F.col("known.docs").alias("docs"), F.col("known.best").alias("best")))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch[c][k] for c in batch.schema.names}
                column = {c: row[c].values for c in ("doc_ids", *PER_DOC, "groups_sha256")}
                ends = np.cumsum(row["n_pairs"].values.to_numpy())
                starts = ends - row["n_pairs"].values.to_numpy()
                sums = []
                for value in ("best", "docs"):
                    each = np.array(row[value].values if row[value].is_valid else [], np.int64)
                    links = each[expand(row["references"].as_py())] * expand(row["times"].as_py())
                    total = np.r_[0, np.cumsum(links, dtype=np.int64)]
                    sums.append(pa.array(total[ends] - total[starts]))
                yield pa.RecordBatch.from_arrays(
                    [column["doc_ids"], *[column[c] for c in PER_DOC], *sums, column["groups_sha256"]],
                    ["doc_id", *PER_DOC, "n_best", "count_sum", "groups_sha256"])

    return (stored.drop("pairs").join(known, ["part", "block"], "left").mapInArrow(results, RESULT))
