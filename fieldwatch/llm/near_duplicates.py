"""Near-duplicate documents by HyperMinHash signatures, confirmed on their full shingle sets.

A signature has ``REGISTERS`` buckets.  The hash of a shingle picks its bucket, and the bucket keeps the
smallest remaining hash in compressed form: its number of leading zeros and the mantissa bits
that follow.  Bands of registers bring similar documents together; the similarity estimated
from all registers, corrected for chance collisions of compressed values, drops hopeless pairs; the
others are compared exactly.

Groups may be of any size.  Documents with equal sets are first reduced to one.  In every band bucket
all documents are compared with its most central member only, which links nearly all true groups.
Where a bucket still holds several classes, every pair of documents from different ones is compared by
size and signature, and exactly if these do not rule it out.  A bitmap of its shingles goes with each
signature: small sets, whose few registers say little, are told apart by it.  So a large group costs little, whereas
documents assembled from common passages are compared with all others that share a band with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.llm.words import unused
from fieldwatch.session import shared_dir

BAND_ROWS = 5
BANDS = 30           # two documents of similarity 0.8 share no band with probability 7e-6
REGISTERS = BAND_ROWS * BANDS
MANTISSA_BITS = 10
CHUNK_BYTES = 1 << 20
SHINGLE_BYTES = 1 << 18   # text whose shingles are made at once, at about 100 times its size in memory
BITMAP_BYTES = 256
ERRORS = 4.5         # standard errors of the estimate allowed for; passed by chance once in 300,000 pairs

BLOCK = 1024         # documents of a large bucket that are compared in one piece
FIRST_PAIRS = 1024   # pairs of two classes in one piece that are compared before the classes are joined
FILTER_ROWS = 1 << 18   # rows of 64 bits in the table that finds the texts to compare

_U = np.uint64
BASE = _U(0x9E3779B97F4A7C15)   # an odd multiplier, so that it has an inverse modulo 2 ** 64
INVERSE = _U(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.cumprod(out, dtype=_U)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all runs of ``words`` words, and the number of them in each text.

    A-Z counts as a-z.  A text with fewer words has its whole sequence as one shingle, and none without words.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    data = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is its polynomial value, from running sums over the whole chunk.
    sums = np.r_[_U(0), np.cumsum((data.astype(_U) + _U(1)) * powers(BASE, len(data)), dtype=_U)]
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts] if len(starts) else sums[:0])
    owner = np.searchsorted(text_ends, starts, "right")
    n_words = np.bincount(owner, minlength=len(texts))
    firsts = np.r_[0, np.cumsum(n_words)][:-1]
    if len(hashes) == 0:
        return hashes, n_words
    # Runs of the full length; short texts get one run of what they have.
    length = np.minimum(n_words, words)
    is_start = (np.arange(len(hashes)) - firsts[owner]) <= (n_words - length)[owner]
    at, own = np.flatnonzero(is_start), owner[is_start]
    value = np.zeros(len(at), _U)
    for k in range(words):
        part = k < length[own]
        value[part] = mix(value[part] * BASE + hashes[at[part] + k] + _U(1))
    order = np.lexsort((value, own))
    value, own = value[order], own[order]
    new = np.r_[True, (value[1:] != value[:-1]) | (own[1:] != own[:-1])]
    return value[new], np.bincount(own[new], minlength=len(texts))


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Registers of each set as 16-bit numbers (leading zeros and mantissa), one row per set.

    Buckets that a small set leaves empty borrow from others by a fixed sequence of jumps.
    """
    n = len(counts)
    owner = np.repeat(np.arange(n), counts)
    rest = mix(values + BASE)
    cell = owner * REGISTERS + (values % _U(REGISTERS)).astype(np.int64)
    least = np.full(n * REGISTERS, np.iinfo(_U).max, _U)
    order = np.lexsort((rest, cell))
    first = order[np.r_[True, cell[order][1:] != cell[order][:-1]]] if len(order) else order
    least[cell[first]] = rest[first]
    filled = np.zeros(n * REGISTERS, bool)
    filled[cell] = True
    least, filled = least.reshape(n, REGISTERS), filled.reshape(n, REGISTERS)
    out, todo = least.copy(), ~filled & (counts > 0)[:, None]
    step, registers = 0, np.arange(REGISTERS, dtype=_U)
    while todo.any():
        step += 1
        donor = (mix(registers + _U(step * REGISTERS)) % _U(REGISTERS)).astype(np.int64)
        take = todo & filled[:, donor]
        out[take] = mix(least[:, donor][take] + _U(step))
        todo &= ~take
    # Floating point gives both parts at once: the exponent counts leading zeros, the mantissa follows.
    top = (out >> _U(11)).astype(np.float64) + 0.5
    bits = top.view(_U)
    zeros = _U(1023 + 53) - (bits >> _U(52))
    return ((zeros << _U(MANTISSA_BITS)) | ((bits >> _U(52 - MANTISSA_BITS)) & _U((1 << MANTISSA_BITS) - 1))).astype("<u2")


def bitmaps(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``BITMAP_BYTES`` for each set, with the bit of every hash set."""
    bits = np.zeros((len(counts), 8 * BITMAP_BYTES), bool)
    bits[np.repeat(np.arange(len(counts)), counts), (mix(values + INVERSE) % _U(8 * BITMAP_BYTES)).astype(np.int64)] = True
    return np.packbits(bits, axis=1)


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in lists of bounded size, so that working memory follows the longest text and not the batch."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (equal for equal sets) and the signature: registers, then bitmap, as bytes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(batch["text"].to_pylist(), SHINGLE_BYTES):
                values, counts = shingle_sets(texts, words)
                sums = np.r_[_U(0), np.cumsum(mix(values ^ BASE), dtype=_U)]
                ends = np.cumsum(counts)
                signature = np.hstack([signatures(values, counts).view(np.uint8), bitmaps(values, counts)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(texts)), pa.array(counts, pa.int64()),
                     pa.array((sums[ends] - sums[ends - counts]).view(np.int64)),
                     pa.array([s.tobytes() for s in signature], pa.binary())],
                    ["doc_id", "n_shingles", "set_hash", "signature"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id bigint, n_shingles bigint, set_hash bigint, signature binary")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and all distinct shingle hashes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(batch["text"].to_pylist(), SHINGLE_BYTES):
                values, counts = shingle_sets(texts, words)
                ends = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(texts)),
                     pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))], ["doc_id", "shingles"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, shingles array<bigint>")


def id_bits(ids: DataFrame) -> tuple[DataFrame, Column, Column]:
    """A table (row, bits) with one bit for every hash value of an id in ``ids`` (doc_id), and an id's row and bit in it.

    It has at most ``FILTER_ROWS`` rows at any size of the input, so that it can always be broadcast.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_ROWS))
    row, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    bits = (ids.select(row.alias("row"), bit.alias("bit")).groupBy("row")
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("bits")))
    return bits, row, bit


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``wanted`` (doc_id, distinct).

    Most other texts are left out before anything is shuffled; ids that share a bit are told apart by the join.
    """
    bits, row, bit = id_bits(wanted)
    return (docs.select("doc_id", "text", row.alias("row"), bit.alias("bit")).join(F.broadcast(bits), "row")
            .where(F.getbit("bits", "bit") == 1).select("doc_id", "text")
            .join(wanted, "doc_id"))   # a semi-join would be moved below the filter


def without_ids(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` (doc_id, ...; stored) but for those in ``unwanted`` (doc_id; stored); a null id stays.

    Only rows that share a bit with an unwanted id are shuffled; all others, with their texts, stay where they are.
    """
    bits, row, bit = id_bits(unwanted)
    its_row, its_bits, gone = unused(docs.columns, "row", "bits", "gone")
    marked = docs.join(F.broadcast(bits.toDF(its_row, its_bits)), row == F.col(its_row), "left")
    shares = F.coalesce(F.getbit(its_bits, bit) == 1, F.lit(False))
    # An anti-join would be moved below the filter.
    told_apart = (marked.where(shares).join(unwanted.select("doc_id", F.lit(True).alias(gone)), "doc_id", "left")
                  .where(F.col(gone).isNull()))
    return marked.where(~shares).select(docs.columns).unionByName(told_apart.select(docs.columns))


def with_sketches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) with set size and signature of both."""
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("signature").alias(f"signature_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b")


def alike(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which signature pairs may reach ``percent``, and the estimated similarity of all.

    Two unequal hashes agree in compressed form with a probability of about 2 ** -MANTISSA_BITS / 3, which the
    estimate takes off.  A pair is ruled out only ``ERRORS`` standard errors below the threshold; small sets fill
    few registers, so their error counts their shingles.  No overlap can suffice if one set is too small beside the other.
    """
    chance, similarity = 2.0 ** -MANTISSA_BITS / 3, percent / 100
    a, b = (side[:, :2 * REGISTERS].view("<u2") for side in (left, right))
    estimate = (np.count_nonzero(a == b, axis=1) / REGISTERS - chance) / (1 - chance)
    smaller, larger = np.minimum(n_left, n_right), np.maximum(n_left, n_right)
    error = np.sqrt(similarity * (1 - similarity) / np.minimum(REGISTERS, smaller))
    fit = (100 * smaller >= percent * larger) & (estimate >= similarity - ERRORS * error)
    fit[fit] = may_overlap(left[fit], right[fit], n_left[fit], n_right[fit], percent)
    return fit, estimate


def may_overlap(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, percent: int) -> np.ndarray:
    """False where the bitmaps prove that two sets are less similar than ``percent``.

    Every bit that only one side has stands for at least one shingle that the other lacks.
    """
    a, b = (np.ascontiguousarray(side[:, 2 * REGISTERS:]).view(_U) for side in (left, right))
    only_left, only_right = (np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64) for x, y in ((a, b), (b, a)))
    shared = np.minimum(n_left - only_left, n_right - only_right)
    union = np.maximum(n_left + only_right, n_right + only_left)
    return 100 * shared >= percent * union


def signatures_of(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch[column].to_pylist()), np.uint8).reshape(-1, 2 * REGISTERS + BITMAP_BYTES)


def promising(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs from ``with_sketches`` that neither size nor signature rules out."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit, _ = alike(signatures_of(batch, "signature_a"), signatures_of(batch, "signature_b"),
                           batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(fit))

    return pairs.select("a", "b", "signature_a", "signature_b", "n_a", "n_b").mapInArrow(rows, "a bigint, b bigint")


def linked(likely: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the candidate pairs ``likely`` (a, b, ...; stored) whose full sets are similar enough."""
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    sets = full_sets(with_ids(docs, needed), words).checkpoint()
    both = (likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return (both.withColumn("shared", shared).where(100 * F.col("shared") >= percent * union).select(likely.columns))


def with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` (doc_id, ...) with the root of their class; a document without links is its own."""
    return (members.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .withColumn("root", F.coalesce("root", "doc_id")))


def closest(tile: pa.Table, percent: int, most: int | None) -> pa.RecordBatch:
    """Pairs (a, b) of different classes that share a tile and may be similar, with their classes.

    Of two classes only the ``most`` similar pairs are given, and ``cut`` tells whether there are others.

    The rows of a tile follow each other.  Row i meets row i + 1 in all tiles at once, then row i + 2, and so on.
    """
    ids, root, n, block = (tile[c].to_numpy() for c in ("doc_id", "root", "n_shingles", "block"))
    keys = np.stack([tile[c].to_numpy() for c in ("bucket", "low", "high")])
    signature = signatures_of(tile, "signature")
    first = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
    end = np.repeat(np.r_[first[1:], len(ids)], np.diff(np.r_[first, len(ids)]))
    inner = keys[1] == keys[2]   # pairs within one block meet in the tile of that block only
    here, found, step = np.arange(len(ids)), [], 0
    while len(here):
        step += 1
        here = here[here + step < end[here]]
        i = here[(root[here] != root[here + step]) & (inner[here] | (block[here] != block[here + step]))]
        fit, estimate = alike(signature[i], signature[i + step], n[i], n[i + step], percent)
        found.append((i[fit], i[fit] + step, estimate[fit]))
    i, j, estimate = (np.concatenate(x) for x in zip(*found))
    i, j = np.where(root[i] < root[j], i, j), np.where(root[i] < root[j], j, i)
    cut = np.zeros(len(i), bool)
    if most and len(i):
        order = np.lexsort((-estimate, root[j], root[i]))
        i, j = i[order], j[order]
        first = np.flatnonzero(np.r_[True, (root[i][1:] != root[i][:-1]) | (root[j][1:] != root[j][:-1])])
        size = np.diff(np.r_[first, len(i)])
        kept = np.arange(len(i)) - np.repeat(first, size) < most
        i, j, cut = i[kept], j[kept], np.repeat(size > most, size)[kept]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[i], ids[j], root[i], root[j], cut)],
                                      ["a", "b", "root_a", "root_b", "cut"])


def across_classes(members: DataFrame, roots: DataFrame, sketches: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Pairs of different classes within the buckets of ``members`` (doc_id, bucket) that may be similar.

    All such pairs are compared by size and signature.  A large bucket is dealt into blocks of about ``BLOCK``
    documents, and every two blocks meet in a tile of their own.  With ``most``, each
    tile gives that many pairs of every two classes, and ``cut`` tells whether there are others.
    """
    classed = with_roots(members.select("doc_id", "bucket"), roots).checkpoint()
    mixed = (classed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("n"))
             .where("least != most").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tiles = (classed.join(mixed, "bucket").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id")
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "doc_id", "root", "n_shingles", "signature")
             .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            last = np.stack([held[c].to_numpy() for c in ("bucket", "low", "high")])
            whole = np.flatnonzero((last != last[:, -1:]).any(0))   # the last tile may go on in the next batch
            if len(whole):
                yield closest(held.slice(0, whole[-1] + 1), percent, most)
                held = held.slice(whole[-1] + 1)
        if held is not None and held.num_rows:
            yield closest(held, percent, most)

    return (tiles.mapInArrow(rows, "a bigint, b bigint, root_a bigint, root_b bigint, cut boolean")
            .groupBy("a", "b", "root_a", "root_b").agg(F.max("cut").alias("cut")))


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable (root) for every id that occurs in ``links`` (a, b; stored).

    Every round hooks each id's label to the smallest label among its neighbours and then follows
    labels one step further, which about halves the distance left.
    """
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("id"), F.least("a", "near").alias("root")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "root"), "b")
                .groupBy("a").agg(F.min("root").alias("near")))
        # The old root learns of a smaller neighbouring root too, not only the id that saw it.
        seen = labels.join(near.withColumnRenamed("a", "id"), "id")
        hooks = seen.where(F.col("near") < F.col("root")).groupBy("root").agg(F.min("near").alias("hook"))
        hooked = (seen.join(hooks, "root", "left")
                  .select("id", F.least("root", "near", "hook").alias("next"), F.col("root").alias("old"))
                  .checkpoint())
        if hooked.where(F.col("next") != F.col("old")).isEmpty():
            return labels
        further = hooked.select(F.col("id").alias("next"), F.col("next").alias("beyond"))
        labels = (hooked.join(further, "next", "left")
                  .select("id", F.least("next", "beyond").alias("root")).checkpoint())


def join_classes(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (id, root) after ``links`` (root_a, root_b; stored) have joined some of the classes.

    Only those classes are searched again, by their roots, and not all links that led to them.
    """
    joined = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moved = (roots.join(joined.select(F.col("id").alias("root"), F.col("root").alias("least")), "root", "left")
             .select("id", F.coalesce("least", "root").alias("root")))
    # A document that had no link before was its own class, which roots does not list.
    return moved.unionByName(joined.join(roots, "id", "left_anti")).checkpoint()


def find_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has doc_id (unique) and text; other columns are ignored.  Returns one row per document: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept (doc_id = component_id).  A null
    text or one without words has no shingles and links with nothing.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    sketches = sketch(docs, words).checkpoint()
    with_words = sketches.where("n_shingles > 0")
    # Equal sets are one document from here on.
    same = (with_words.groupBy("set_hash", "n_shingles")
            .agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("set_hash", "n_shingles", "copies", "first.*").checkpoint())

    def band(k: int) -> Column:
        return F.xxhash64(F.lit(k), F.substring("signature", 2 * BAND_ROWS * k + 1, 2 * BAND_ROWS))

    buckets = same.select("doc_id", F.explode(F.array(*[band(k) for k in range(BANDS)])).alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = buckets.join(sizes, "bucket").checkpoint()
    # The member that meets most others is the likeliest to be near all of them.
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    central = (members.join(met, "doc_id").groupBy("bucket")
               .agg(F.max_by("doc_id", F.struct("met", -F.col("doc_id"))).alias("central")))
    pairs = (members.join(central, "bucket").where("doc_id != central")
             .select(F.least("doc_id", "central").alias("a"), F.greatest("doc_id", "central").alias("b"))
             .distinct().checkpoint())
    likely = promising(with_sketches(pairs, same), percent).checkpoint()
    links = linked(likely, docs, words, percent).checkpoint()
    roots = components(links)
    # First the most similar pairs of every two classes, which joins most of those that belong together.
    best = across_classes(members, roots, same, percent, FIRST_PAIRS).checkpoint()
    more = linked(best.drop("cut"), docs, words, percent).checkpoint()
    unsettled = best.where("cut").select(F.explode(F.array("root_a", "root_b")).alias("root")).distinct().checkpoint()
    before = roots
    if not more.isEmpty():
        roots = join_classes(roots, more)
    if not unsettled.isEmpty():   # then all pairs of classes that have further ones
        left = with_roots(members.select("doc_id", "bucket"), before).join(unsettled, "root", "left_semi")
        more = linked(across_classes(left, roots, same, percent, None).drop("cut").checkpoint(), docs, words, percent).checkpoint()
        if not more.isEmpty():
            roots = join_classes(roots, more)
    classes = (same.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .select("set_hash", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")).checkpoint())
    return (sketches.join(classes, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
