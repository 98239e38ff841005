"""Splitting a corpus into shards of near-equal bytes by histogram sort.

Documents are ordered by a key of 32 hex digits: 16 from the hash of the text, 16
from the hash of the id.  Exact byte counts below candidate boundaries are taken in
rounds, each one refining only the ranges that hold a boundary, until every boundary is
within the tolerance.  Then the rows are exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.llm.words import unused
from fieldwatch.session import shared_dir

KEY_DIGITS = 32
FIRST_DIGITS = 3   # 4,096 ranges in the first round
MORE_DIGITS = 2    # each range that is refined falls into 256
AFTER_ALL = "g"    # sorts after every hex digit


@dataclass(frozen=True)
class Range:
    """The keys that start with ``prefix``, their bytes, and the bytes of all smaller keys."""

    prefix: str
    below: int
    size: int
    common: str


def shard_key(text: Column, doc_id: Column) -> Column:
    """The sort key; equal texts lie next to each other."""
    digits = [F.lpad(F.lower(F.hex(F.xxhash64(c))), 16, "0") for c in (text, doc_id)]
    return F.concat(*digits)


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Boundaries that cut ``keys`` (sort_key, size) into ``shards`` parts of near-equal size.

    A boundary is placed at the nearer edge of a range of at most ``tolerance`` times a
    shard's even share, or of a single key.  Each round brings at most
    ``shards * 16 ** MORE_DIGITS`` sums to the driver (the first: ``16 ** FIRST_DIGITS``).
    """
    def count(rows: DataFrame, digits: int) -> list:
        prefix = F.substring("sort_key", 1, digits).alias("prefix")
        return (rows.groupBy(prefix)
                .agg(F.sum("size").alias("size"), F.min("sort_key").alias("low"), F.max("sort_key").alias("high"))
                .orderBy("prefix").collect())

    def ranges(found: list, below: int) -> list[Range]:
        out = []
        for r in found:
            out.append(Range(r.prefix, below, r.size, commonprefix([r.low, r.high])))
            below += r.size
        return out

    level = ranges(count(keys, FIRST_DIGITS), 0)
    total = level[-1].below + level[-1].size if level else 0
    share = total / shards
    edges: dict[int, str] = {}
    open_at = {i: level for i in range(1, shards)} if total else {}
    while open_at:
        wanted: dict[str, tuple[Range, list[int]]] = {}
        for i, candidates in open_at.items():
            aim = i * share
            at = next((r for r in candidates if r.below + r.size > aim), candidates[-1])
            if at.size <= tolerance * share or len(at.common) == KEY_DIGITS:
                nearer_start = aim - at.below <= at.below + at.size - aim
                edges[i] = at.prefix if nearer_start else at.prefix + AFTER_ALL
            else:
                wanted.setdefault(at.common, (at, []))[1].append(i)
        open_at = {}
        for digits in {min(KEY_DIGITS, len(p) + MORE_DIGITS) for p in wanted}:
            here = {p: w for p, w in wanted.items() if min(KEY_DIGITS, len(p) + MORE_DIGITS) == digits}
            inside = F.lit(False)
            for p in here:
                inside = inside | F.col("sort_key").startswith(p)
            found = count(keys.where(inside), digits)
            for p, (at, boundaries) in here.items():
                finer = ranges([r for r in found if r.prefix.startswith(p)], at.below)
                open_at |= dict.fromkeys(boundaries, finer)
    return [edges[i] for i in sorted(edges)]


def shard_of(sort_key: Column, edges: list[str], first: int = 0) -> Column:
    """The number of boundaries at or below the key, found by halving."""
    if not edges:
        return F.lit(first)
    mid = len(edges) // 2
    return (F.when(sort_key < edges[mid], shard_of(sort_key, edges[:mid], first))
            .otherwise(shard_of(sort_key, edges[mid + 1:], first + mid + 1)))


def shard_documents(docs: DataFrame, shards: int, size: Column, tolerance: float = 0.01) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``shard`` and ``slot``, the gapless place in the shard.

    ``size`` is what to balance.  Equal texts share a shard unless a boundary falls into a group
    larger than ``tolerance`` times a shard's share; such a group is cut by the hash of the id.
    One document is never cut, so a shard can miss its share by half a document besides the
    tolerance.  A null text sorts as one group of its own.  Rows that repeat a doc_id and
    text stay together.  Columns named shard or slot are replaced; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    key = shard_key(F.col("text"), F.col("doc_id"))
    keys = docs.select(key.alias("sort_key"), size.cast("bigint").alias("size")).checkpoint()
    edges = splitters(keys, shards, tolerance)
    # Places are dealt by the hash of the id, which spreads equal texts: 4,096 runs a shard.
    docs = docs.drop("shard", "slot")
    order, run, start = unused(docs.columns, "order", "run", "start")
    placed = docs.withColumns({"shard": shard_of(key, edges).cast("int"), order: F.substring(key, 17, 16),
                               run: F.substring(key, 17, 3)})
    counts = (keys.select(shard_of(F.col("sort_key"), edges).cast("int").alias("shard"),
                          F.substring("sort_key", 17, 3).alias(run))
              .groupBy("shard", run).agg(F.count(F.lit(1)).alias("rows")))
    earlier = Window.partitionBy("shard").orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", run, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(start))
    within = Window.partitionBy("shard", run).orderBy(order, "doc_id")
    return (placed.join(starts, ["shard", run])
            .withColumn("slot", F.col(start) + F.row_number().over(within) - 1)
            .drop(order, run, start))
