"""Packing tokenized documents into training sequences with hardly any padding.

Which lengths share a sequence depends only on how many pieces of each length there are.  So the plan is made
from the counts of all lengths, whose number the sequence size bounds: for every gap it looks up one,
two or three lengths that fill it exactly, and uses such a combination as often as pieces last.  Only what has
no exact complement goes by best fit.  Pieces then find their place by their number among those of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwatch.llm.byte_pairs import byte_pairs
from fieldwatch.llm.words import unused
from fieldwatch.session import shared_dir

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ROWS = 1000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The token ids of every document of ``docs`` (doc_id, text) with ``end_id`` behind them, as little-endian 32-bit numbers.

    Documents of more than ``capacity`` tokens are cut from the end, so that only their first piece (piece 0) may be
    shorter.  ``start`` counts the tokens before the piece.  A null text leaves only the end id.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(tokenizer_path).encode
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                              ["doc_id", "piece", "start", "length", "ids"])

        found: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    found.append((doc_id.as_py(), k, a, b - a, ids[a:b].tobytes()))
                    if len(found) == ROWS:
                        yield batch_of(found)
                        found = []
        if found:
            yield batch_of(found)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(rows, PIECES)


class Complements:
    """Finds available lengths that add up to a gap, for counts that only ever fall.

    For every sum the index holds the largest part not yet ruled out.  A combination that has run out never comes
    back, so each search goes on where the last one for that sum stopped.
    """

    def __init__(self, counts: list[int]):
        self.counts = counts
        self.pair_part = list(range(-1, len(counts) - 1))
        self.triple_part = list(range(-2, len(counts) - 2))

    def available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.counts[n] >= lengths.count(n) for n in lengths)

    def pair(self, total: int) -> tuple[int, ...]:
        part = self.pair_part[total]
        while 2 * part >= total > part > 0 and not self.available((part, total - part)):
            part -= 1
        self.pair_part[total] = part
        return (part, total - part) if 2 * part >= total > part > 0 else ()

    def triple(self, total: int) -> tuple[int, ...]:
        part = self.triple_part[total]
        while 3 * part >= total and part > 0:
            rest = self.pair(total - part) if self.counts[part] else ()
            if rest and self.available((part, *rest)):
                self.triple_part[total] = part
                return (part, *rest)
            part -= 1
        self.triple_part[total] = part
        return ()

    def fill(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths that fill ``gap`` exactly, or none."""
        return (gap,) if self.counts[gap] else self.pair(gap) or self.triple(gap)


@dataclass(frozen=True)
class Plan:
    """Places for all pieces: runs of them, ordered by length and number within the length.

    ``first`` is a run's first piece, counted over all lengths.  In each sequence from ``sequence`` on the run
    puts ``times`` pieces next to each other, from ``offset`` on.
    """

    length_start: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray
    n_sequences: int


def plan_sequences(tally: dict[int, int], capacity: int) -> Plan:
    """Combine pieces (length to count) to sequences of at most ``capacity`` tokens."""
    counts = [0] * (capacity + 1)
    for length, n in tally.items():
        counts[length] = n
    length_start = np.r_[0, np.cumsum(counts)]
    used = [0] * (capacity + 1)
    index = Complements(counts)
    runs: list[tuple[int, int, int, int]] = []
    sequences = 0
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            chosen, gap, below = [longest], capacity - longest, longest
            while gap:
                exact = index.fill(gap)
                if not exact:   # the longest that fits
                    below = min(below, gap)
                    while below and not counts[below]:
                        below -= 1
                    exact = (below,) if below else ()
                if not exact:
                    break
                for n in exact:
                    counts[n] -= 1
                chosen += exact
                gap -= sum(exact)
            times = Counter(chosen)
            more = min(counts[n] // k for n, k in times.items())   # the same again while pieces last
            offset = 0
            for n, k in times.items():
                counts[n] -= more * k
                runs.append((int(length_start[n]) + used[n], sequences, k, offset))
                used[n] += (more + 1) * k
                offset += n * k
            sequences += more + 1
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(length_start, *columns, sequences)


def numbered(pieces: DataFrame, part: str, nth: str) -> DataFrame:
    """``pieces`` with the task that saw each row, and its number among rows of equal length in that task."""
    schema = T.StructType([*pieces.schema.fields, T.StructField(part, T.LongType()), T.StructField(nth, T.LongType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            length = batch["length"].to_numpy()
            if not len(length):
                continue
            seen = np.r_[seen, np.zeros(max(0, length.max() + 1 - len(seen)), np.int64)]
            order = np.argsort(length, kind="stable")
            count = np.bincount(length, minlength=len(seen))
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - (np.cumsum(count) - count)[length[order]]
            number += seen[length]
            seen += count
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task)), pa.array(number)], schema.names)

    return pieces.mapInArrow(rows, schema)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of at most ``capacity`` tokens.

    ``pieces`` has length, from 1 to ``capacity``, and any other columns, which pass through; those named
    sequence_id or offset are replaced.  Every sequence is filled from offset 0 without gaps.  Repeated rows get
    places of their own, and an empty table stays empty.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("bigint"))
    carried = pieces.columns
    part, nth, base = unused(carried, "part", "nth", "base")
    rows = numbered(pieces, part, nth).checkpoint()
    tallies = rows.groupBy(part, "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    earlier = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = tallies.select(part, "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(base))
    # At most one row for each possible length.
    plan = plan_sequences({r.length: r.n for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy()
            number = plan.length_start[length] + batch[base].to_numpy() + batch[nth].to_numpy()
            run = np.searchsorted(plan.first, number, "right") - 1
            sequence, within = np.divmod(number - plan.first[run], plan.times[run])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carried), pa.array(plan.sequence[run] + sequence),
                 pa.array(plan.offset[run] + within * length)], schema.names)

    return rows.join(bases, [part, "length"]).mapInArrow(placed, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place them: the columns of ``token_pieces``, sequence_id and offset."""
    return place_pieces(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (bytes) and the documents in them, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))   # at most one per token
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda out, p: F.concat(out, p["ids"])).alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))
